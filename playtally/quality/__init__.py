"""Data quality audits that show how cleaning, joining and loading affect the data."""
