"""Multi-step pipelines: refreshes, ingestion and incrementally maintained tables."""
