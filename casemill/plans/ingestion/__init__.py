"""Ingestion jobs: load extracted release files into tables, or run end to end from archives to unique cases."""
