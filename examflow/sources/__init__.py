"""Readers for the event tables and event-line files, and writers for the job outputs."""
