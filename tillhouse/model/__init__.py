"""The warehouse data model: entities, gold tables and their data quality rules."""
