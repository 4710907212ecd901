"""Jobs: reports, integrity checks, feed ingestion, analytics, generation and table management."""
