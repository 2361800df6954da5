"""Data catalog jobs that derive resource metadata from datasets and publish catalog outputs."""
