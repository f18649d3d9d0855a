"""Warehouse audit reports covering ingested data, data loss and its causes."""
