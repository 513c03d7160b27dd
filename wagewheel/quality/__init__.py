"""Data quality checks. Each takes the `location` of a warehouse or a directory of tables."""
