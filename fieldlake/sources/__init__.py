"""Readers for landed tables, API pages, directory trees, ZIP archives and delimited text."""
