"""gridiron: fantasy-football play analytics on Apache Spark.

Flattens nested game documents into plays, decodes the live play feed,
scores players and user rosters, names a winner for every 30-second
micro-league, keeps running totals and score history per player, ranks
position leaders and picks lineups under a salary budget, in batch and
with Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
