"""Listening analytics beyond the five core reports: genres, audiences, charts and sessions."""
