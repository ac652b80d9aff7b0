"""Ingestion jobs for delivered files, stations, monthly punctuality and hourly counts."""
