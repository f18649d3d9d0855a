"""Table maintenance jobs: upserts, history tracking, exports and compaction."""
