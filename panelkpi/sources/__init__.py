"""Table schemas, scans, ingestion, file folders and sinks."""
