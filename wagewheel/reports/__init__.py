"""Read-only report queries. Each takes the `location` of a warehouse or a directory of tables."""
