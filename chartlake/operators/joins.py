"""Join helpers that minimize shuffled data and mitigate skew by salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.numbers import coalesce_zero
from chartlake.operators.bloom import BloomFilter, bloom_words
from chartlake.operators.hot_keys import find_hot_keys
from chartlake.session import MAX_BROADCAST_BYTES, get_setting

_HASH_BYTES = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df``, measured as text, fits in ``spark.chartlake.maxBroadcastBytes``."""
    (size_bytes,) = df.agg(
        coalesce_zero(F.sum(F.octet_length(F.struct("*").cast("string"))))
    ).first()
    return size_bytes <= get_setting(df.sparkSession, MAX_BROADCAST_BYTES)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits. Otherwise the join shuffles, so avoid skewed keys."""
    return F.broadcast(df) if fits_broadcast(df) else df


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    hot_rows: int | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` (inner, left, semi or anti), salting hot keys.

    ``rows`` may be arbitrarily skewed, including on null keys. Rows with a hot key are salted by
    the ``spread_by`` column, such as their id, and the matching lookup rows are replicated once per
    salt. Other keys add no overhead. The key columns of ``rows`` are read twice, so they should be
    materialized. Set ``hot_rows`` below the session's threshold if the lookup has many rows per key.
    """
    hot_keys = find_hot_keys(rows, key, hot_rows)
    if not hot_keys:
        return rows.join(lookup, list(key), how)
    num_salts = F.when(hot_keys.matches, hot_keys.pieces_of_largest).otherwise(1)
    salted = rows.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def join_small_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Use a broadcast join if the lookup fits, otherwise fall back to ``join_lookup``."""
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(key), how)
    return join_lookup(rows, lookup, key, how, spread_by=spread_by)


def bloom_anti_join(rows: DataFrame, keys: DataFrame, bloom: BloomFilter) -> DataFrame:
    """Run an exact anti join, shuffling only the rows that pass a Bloom filter of ``keys``.

    Both DataFrames are read twice, so they should be materialized.
    """
    bitset = bloom.of(keys)
    might_contain = F.expr(bloom.passes_sql)
    false_positives = rows.join(bitset, might_contain, "left_semi").join(
        keys, list(bloom.key), "left_anti"
    )
    return false_positives.unionByName(rows.join(bitset, might_contain, "left_anti"))


class KeySet:
    """The join keys of a materialized DataFrame, used to prefilter a much larger table.

    The keys are counted once. If their hashes fit in ``spark.chartlake.maxBroadcastBytes``, the
    hashes are broadcast and the large table is filtered without a shuffle.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str]):
        self._key = key
        self._hashes = rows.select(F.xxhash64(*key).alias("_key_hash"))
        self._count = rows.count()
        self._fits = self._count * _HASH_BYTES <= get_setting(
            rows.sparkSession, MAX_BROADCAST_BYTES
        )

    def prefilter(self, rows: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Drop most non-matching rows if possible without a shuffle. An exact join must follow.

        Pass ``key`` if the key columns have different names in ``rows``.
        """
        if not self._fits:
            return rows
        hash_matches = F.xxhash64(*(key or self._key)) == F.col("_key_hash")
        return rows.join(F.broadcast(self._hashes), hash_matches, "left_semi")


class LargeKeySet(KeySet):
    """A ``KeySet`` that falls back to a Bloom filter when its hashes are too large to broadcast.

    Building the filter shuffles a few bytes per key, which is worthwhile when rows are wide or
    need parsing.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str]):
        super().__init__(rows, key)
        self._rows = rows
        self._words = 0 if self._fits else bloom_words(rows.sparkSession, self._count)

    def prefilter(self, rows: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        if not self._words:
            return super().prefilter(rows, key)
        might_contain = F.expr(BloomFilter(key or self._key, self._words).passes_sql)
        return rows.join(
            BloomFilter(self._key, self._words).of(self._rows),
            might_contain,
            "left_semi",
        )
