"""Fish-tag reader station jobs: ingest the three feeds and analyze tag detections."""
