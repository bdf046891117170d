"""Identity resolution: find the records that belong to the same person."""
