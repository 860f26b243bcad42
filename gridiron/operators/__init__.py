"""DataFrame-to-DataFrame operators: league, history, lineup, extraction, audits."""
