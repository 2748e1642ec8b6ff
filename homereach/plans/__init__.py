"""Batch jobs that load raw inputs into a store, and downstream jobs that read from it."""
