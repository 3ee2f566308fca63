"""Tests for the corpus operators. All text, including insults, is synthetic test data."""
