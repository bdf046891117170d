"""PII detection and redaction using strict patterns and a classifier for loose pattern matches."""
