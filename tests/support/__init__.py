"""Synthetic record builders and result comparison helpers."""
