"""Batch jobs, organised into one package per domain.

Each package's domain modules contain DataFrame transformations and the entry points that write
their results. ``queries`` runs every job on a directory of input tables with its standard
parameters, and ``sql`` provides equivalent DuckDB queries to cross-check the results.
"""
