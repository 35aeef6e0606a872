"""Bronze: ingest delivered files as raw rows and quarantine malformed files."""
