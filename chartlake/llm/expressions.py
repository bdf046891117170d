"""Column expressions shared by several operators."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # ``translate`` is much slower than ``lower``, so use ``lower`` when the text is pure ASCII.
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def logistic(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))
