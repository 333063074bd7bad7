"""Table readers, raw-to-typed ingest and CSV report files."""
