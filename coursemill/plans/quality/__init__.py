"""Data quality audits for dropped, duplicated and inconsistent rows in the feeds and builds."""
