"""Structured Streaming jobs with results unaffected by arrival order, duplicates or restarts."""
