"""Incremental Structured Streaming jobs for the bronze layer, silver layer and live views."""
