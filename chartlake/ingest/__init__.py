"""Ingestion of exports and change feeds into the raw tables."""
