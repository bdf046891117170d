"""MLlib models trained on patient records."""
