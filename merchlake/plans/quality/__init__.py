"""Data quality checks for the lake: daily replication and referential integrity."""
