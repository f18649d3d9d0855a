"""Data sources: CSV and JSON files in the landing zone, and exported bronze tables."""
