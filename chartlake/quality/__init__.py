"""Data quality: key tests, plausibility checks and structure validation."""
