"""Row keys for joining results computed on narrow tables back to the documents.

``doc_id`` may be null or duplicated, so a row is identified by its id and a hash of its text.
Unlike a row number, this key is deterministic across scans and retries. Rows with the same id and
text hash get the same results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.operators.joins import broadcast_if_small


def row_key() -> Column:
    """Build a document's join key. Using a struct keeps joins null-safe on the id."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_key")


def pack_with_row_key(docs: DataFrame) -> DataFrame:
    """Select ``row_key`` and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key(), F.struct("*").alias("row"))


def drop_rows_by_key(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Anti-join the documents on ``row_key`` against the materialized table ``keys_to_drop``."""
    keys = broadcast_if_small(keys_to_drop.select("row_key"))
    return pack_with_row_key(docs).join(keys, "row_key", "left_anti").select("row.*")
