"""Readers and writers for table folders, NDJSON exports, the warehouse and scratch space."""
