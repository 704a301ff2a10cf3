"""Warehouse loads from staged Gold files, and the full refresh from raw files."""
