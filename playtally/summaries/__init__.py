"""Keyed summary tables, and the logic to validate reports and upsert them into those tables."""
