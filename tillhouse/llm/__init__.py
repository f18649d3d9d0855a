"""Preparing a text corpus for training a language model: archiving, filtering, deduplication and packing."""
