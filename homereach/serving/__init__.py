"""Serving layer: ZIP lookups and top-N lists by state, for single requests or whole request logs."""
