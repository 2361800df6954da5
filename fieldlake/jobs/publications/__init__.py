"""Bibliographic records: loading, enrichment, exports and co-authorship analysis."""
