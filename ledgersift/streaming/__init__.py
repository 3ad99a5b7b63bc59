"""Structured Streaming jobs over the live feed.

Each job processes the available files, updates its tables in ``output_dir`` and returns the main table. When rerun
with the same ``output_dir``, it resumes from its checkpoint and reuses the baseline or models from its first run.
"""
