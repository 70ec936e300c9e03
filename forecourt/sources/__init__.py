"""Readers and writers for input tables, JSON envelopes, results and persisted state."""
