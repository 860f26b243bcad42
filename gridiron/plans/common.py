"""Shared pieces of the DuckDB statements that restate the queries.

``PLAYS_CTE_SQL`` defines ``plays`` from the raw ``play_feed`` table by the
same rules as the Spark decoder: once per msg_seq, a JSON object with string
player_id, player_name, position and timestamp, an integer yards, a
zero-padded yyyy-MM-dd_HH:mm:ss time (UTC), and touchdown 0 when missing.
``ROSTERS_CTE_SQL`` defines ``roster`` as distinct non-null pairs.
"""

PLAYS_CTE_SQL = """
feed_once AS (
    SELECT msg_seq, any_value(value) AS value, any_value(ingest_ts) AS ingest_ts,
           any_value(feed_partition) AS feed_partition, any_value(routing_key) AS routing_key
    FROM play_feed GROUP BY msg_seq
),
feed_json AS (
    SELECT msg_seq AS seq, ingest_ts, feed_partition, routing_key,
           CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
    FROM feed_once
),
plays AS (
    SELECT seq,
           strptime(j->>'$.timestamp', '%Y-%m-%d_%H:%M:%S') AS play_ts,
           j->>'$.player_id' AS player_id,
           j->>'$.player_name' AS player_name,
           j->>'$.position' AS position,
           CAST(j->>'$.yards' AS INTEGER) AS yards,
           CASE WHEN json_type(j, '$.touchdown') IN ('BIGINT', 'UBIGINT')
                THEN CAST(j->>'$.touchdown' AS INTEGER) ELSE 0 END AS touchdown,
           CAST(timezone('UTC', ingest_ts) AS TIMESTAMP) AS ingest_ts,
           CASE WHEN json_type(j, '$.epoch_timestamp') IN ('BIGINT', 'UBIGINT')
                THEN CAST(j->>'$.epoch_timestamp' AS BIGINT) END AS epoch_sent,
           feed_partition, routing_key
    FROM feed_json
    WHERE j IS NOT NULL
      AND json_type(j, '$.player_id') = 'VARCHAR'
      AND json_type(j, '$.player_name') = 'VARCHAR'
      AND json_type(j, '$.position') = 'VARCHAR'
      AND json_type(j, '$.timestamp') = 'VARCHAR'
      AND json_type(j, '$.yards') IN ('BIGINT', 'UBIGINT')
      AND TRY_CAST(j->>'$.yards' AS INTEGER) IS NOT NULL
      AND regexp_full_match(j->>'$.timestamp', '[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(j->>'$.timestamp', '%Y-%m-%d_%H:%M:%S') IS NOT NULL
)"""

# Plays whose only fault may be their time: the timestamp field is ignored.
PLAYS_UNTIMED_CTE_SQL = PLAYS_CTE_SQL.replace(
    """      AND json_type(j, '$.timestamp') = 'VARCHAR'
""", "").replace(
    """      AND regexp_full_match(j->>'$.timestamp', '[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(j->>'$.timestamp', '%Y-%m-%d_%H:%M:%S') IS NOT NULL
""", "").replace("strptime(j->>'$.timestamp', '%Y-%m-%d_%H:%M:%S') AS play_ts",
                 "try_strptime(j->>'$.timestamp', '%Y-%m-%d_%H:%M:%S') AS play_ts")

ROSTERS_CTE_SQL = """
roster AS (
    SELECT DISTINCT user_id, player_name FROM rosters WHERE player_name IS NOT NULL
)"""


def with_ctes(*ctes: str, body: str) -> str:
    """Assemble ``WITH cte, cte ... body``."""
    return "WITH " + ",".join(ctes) + "\n" + body
