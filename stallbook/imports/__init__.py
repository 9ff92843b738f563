"""Ingestion of uploaded CSV exports into the listings table."""
