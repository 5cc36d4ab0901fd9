"""Dimension tables and the jobs that build each of them in a single run."""
