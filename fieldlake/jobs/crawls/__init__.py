"""Audits of ingested API crawls, to run before overwriting a table with their data."""
