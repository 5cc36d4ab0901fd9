"""Column expressions. All are built from native Spark functions and never fail on bad data."""
