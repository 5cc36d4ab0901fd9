"""The raw zone: declared schemas, readers for tables, batches and streams, and code maps."""
