"""Service registry jobs: build tables, dashboards and dependencies from YAML descriptions."""
