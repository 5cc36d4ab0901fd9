"""Dimension history: SCD Type 2 versions, point-in-time snapshots, diffs and late-arriving data."""
