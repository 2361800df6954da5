"""Taxonomic backbone jobs: import, name search and hierarchy traversal."""
