"""Readers for source tables, raw feeds and saved reports."""
