"""Detect hot keys: skewed keys with too many rows for one task."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.session import HOT_KEY_ROWS, get_setting, get_shuffle_partitions
from chartlake.sources.files import Folder

# Only the largest keys are split, which bounds the list sent to the tasks. Any other key holds
# at most 1/10,000 of the rows and is processed without splitting.
_MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for the smallest hot key, enough to estimate its size within 5%.
_SAMPLED_ROWS = 500

# Splits can hash to the same partition; using more, smaller splits evens out the load.
_SPLITS_PER_TASK = 4

# Skip sampling for a few files whose total size is at most about one hot key's narrow rows.
_SMALL_SCAN_MAX_FILES = 16
_STORED_ROW_BYTES = 30


@dataclass(frozen=True)
class HotKeys:
    """A predicate for hot-key rows, with split counts for the largest key and for all hot keys."""

    matches: Column
    pieces_of_largest: int
    pieces_of_all: int


def find_hot_keys(
    df: DataFrame, key: Sequence[str], row_threshold: int | None = None
) -> HotKeys | None:
    """Find keys with over ``row_threshold`` rows (default: ``spark.chartlake.hotKeyRows``), if any.

    Reads the key columns once and shuffles only a sample of their hashes. Misclassifying a key in
    either direction affects load balancing but not the result.
    """
    row_threshold = row_threshold or get_setting(df.sparkSession, HOT_KEY_ROWS)
    if _is_small_scan(df, row_threshold * _STORED_ROW_BYTES):
        return None
    fraction = min(1.0, _SAMPLED_ROWS / row_threshold)
    key_hash = F.xxhash64(*key)
    sample_threshold = fraction * row_threshold
    counts = (
        df.select(key_hash.alias("hash"))
        .sample(fraction, seed=0)
        .groupBy("hash")
        .count()
    )
    hot_counts = dict(
        counts.filter(F.col("count") > sample_threshold)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    if not hot_counts:
        return None
    num_partitions = get_shuffle_partitions(df.sparkSession)

    def count_splits(sampled_rows: int) -> int:
        return _SPLITS_PER_TASK * min(
            num_partitions, math.ceil(sampled_rows / sample_threshold)
        )

    return HotKeys(
        key_hash.isin(*hot_counts),
        count_splits(max(hot_counts.values())),
        count_splits(sum(hot_counts.values())),
    )


def _is_small_scan(df: DataFrame, limit: int) -> bool:
    files = df.inputFiles()
    sizes = (Folder(df.sparkSession, unquote(file)).size() for file in files)
    return 0 < len(files) <= _SMALL_SCAN_MAX_FILES and sum(sizes) <= limit
