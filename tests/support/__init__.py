"""Test utilities: synthetic data, brute-force reference implementations of queries, and comparison helpers."""
