"""Data quality audits of the flight data."""
