"""Structured Streaming jobs: ingest, bounded de-duplication, monitors and view refresh."""
