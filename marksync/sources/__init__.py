"""Table schemas, loading with validation, and sinks."""
