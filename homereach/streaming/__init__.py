"""Structured Streaming jobs over the update feed, the request log and file deliveries."""
