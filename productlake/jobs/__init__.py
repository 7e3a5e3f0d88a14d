"""Batch jobs that write to a store. Each is safe to rerun after a failure."""
