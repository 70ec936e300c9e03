"""Structured Streaming jobs.

Every job processes the files that have arrived since its last run, updates its tables in
``out_dir`` and returns its main output table. Rerun it with the same ``out_dir`` to resume from the checkpoint.
"""
