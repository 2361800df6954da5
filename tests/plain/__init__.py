"""Slow, pure-Python reference implementations for testing jobs that cannot be expressed in SQL."""
