"""Output sinks: CSV exports and sets of Parquet tables."""
