"""Staff data jobs: business system exports and employee portraits."""
