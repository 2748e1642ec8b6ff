"""Incremental updates to a store between refreshes. Every job is safe to rerun."""
