"""Build, maintain and audit a conformed course dimension from raw change feeds with Spark."""

__version__ = "0.1.0"
