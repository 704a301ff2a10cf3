"""Readers and writers for source files, storage layers and warehouse tables."""
