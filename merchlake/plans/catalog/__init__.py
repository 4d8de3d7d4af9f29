"""Data catalog jobs: table profiling, schema document generation and parsing, and catalog sync."""
