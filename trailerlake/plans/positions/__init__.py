"""Position table ingestion, staging, backup and per-position facts."""
