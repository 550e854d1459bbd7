"""Row-level column expressions implemented with built-in Spark functions."""
