"""Shared code for building and publishing metadata server and map server documents."""
