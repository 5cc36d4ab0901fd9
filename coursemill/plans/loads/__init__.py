"""Idempotent batch loads that keep a stored dimension up to date."""
