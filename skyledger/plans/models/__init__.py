"""Statistical models fitted to flight data."""
