"""Parquet tables with atomic appends and overwrites, so readers never see a partial write."""
