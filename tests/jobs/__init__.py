"""End-to-end job tests, from raw files to stored results."""
