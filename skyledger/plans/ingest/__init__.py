"""Jobs that ingest ZIP, CSV and JSON files into Bronze and the airport reference table."""
