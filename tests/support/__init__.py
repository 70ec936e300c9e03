"""Test tables, comparison helpers and brute-force reference implementations of the jobs."""
