"""Structured Streaming jobs that keep a store up to date as feed data arrives."""
