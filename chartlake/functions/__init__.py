"""Column expressions: JSON fields, times, references, numbers and clinical definitions."""
