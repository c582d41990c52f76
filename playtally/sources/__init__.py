"""Schemas, readers and writers for input data, persisted state and published reports."""
