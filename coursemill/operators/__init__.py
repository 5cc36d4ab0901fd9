"""Skew-resistant DataFrame operators. None of them sends all rows of one key to a single task."""
