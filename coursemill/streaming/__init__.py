"""Structured Streaming jobs.

Each job watches the raw directories and stores its tables and checkpoint under ``output``. When
restarted with the same output, it resumes from the checkpoint without losing or duplicating rows.
"""
