"""Ingestion jobs for the raw change logs: landing, compaction, parsing, cleansing and enrichment."""
