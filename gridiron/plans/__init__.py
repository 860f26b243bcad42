"""Named queries: each takes a session and the folder of input tables and
returns a DataFrame. Modules with SQL constants state the same result in
DuckDB SQL over the raw tables, for testing."""
