"""Detect benchmark contamination in training documents using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every n-gram of ``gram`` words and selects
the smallest hash in each window of words as a fingerprint. Two texts that share a window select the
same fingerprint at the same offset in it. Joining document and benchmark fingerprints and extending
each match word by word in both directions therefore finds every shared window. Words are compared
rather than their hashes, so the result is exact.

Texts are read once and never shuffled. A fingerprint enters the join with a few context words, and
only if it passes a Bloom filter of the benchmark's fingerprints. The filter's size is capped; a
larger benchmark causes more false positives in the join input but does not change the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from chartlake.functions.arrays import bind_once
from chartlake.llm.rows import row_key, drop_rows_by_key
from chartlake.llm.workers import apply_text_udf
from chartlake.operators.joins import join_small_lookup
from chartlake.session import MAX_BROADCAST_BYTES, get_setting
from chartlake.sources.scratch import Scratch, materialize

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_WORD_TRANSLATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()
_GRAM_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOOM_PROBES = 4

# ``before`` and ``after`` hold the context words used to extend a match, nearest first.
_SEED_TYPE = pa.struct(
    {
        "fingerprint": pa.int64(),
        "window": pa.int32(),
        "position": pa.int32(),
        "gram": pa.list_(pa.binary()),
        "before": pa.list_(pa.binary()),
        "after": pa.list_(pa.binary()),
    }
)
_WINNOWED_TYPE = pa.struct({"n_words": pa.int64(), "seeds": pa.list_(_SEED_TYPE)})


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    gram: int = 8,
    min_percent: int = 5,
) -> DataFrame:
    """Measure each document's (``doc_id, text``) overlap with the benchmark (``item_id, text``).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A word is
    matched if it lies in an occurrence of ``window`` consecutive words of an item, or of a whole
    item that is shorter. Returns ``doc_id``, ``row_key``, ``n_words``, ``n_hit``, the matched
    ``spans`` (zero-based word positions, end exclusive), the sorted matching ``item_ids``, and
    ``contaminated``: at least one word, and at least ``min_percent`` percent of all words, matched.
    ``gram`` affects only performance.

    Each input row produces one output row, even if it is a duplicate or has no id; other columns
    are ignored. Null and empty texts have no words. Item ids are deduplicated, and an item without
    an id still matches words but is not listed.
    """
    spark = docs.sparkSession
    with Scratch(spark) as scratch:
        winnow_items = partial(_winnow_items, gram=gram, window=window)
        seeds_col = apply_text_udf(
            spark, winnow_items, from_arrow_type(_WINNOWED_TYPE)
        )["seeds"]
        item_seeds = scratch.keep(
            benchmark.select("item_id", F.inline(seeds_col)).drop("position").distinct()
        )
        counts_by_window = dict(item_seeds.groupBy("window").count().collect())
        bloom_filter = _BloomFilter.of(item_seeds, sum(counts_by_window.values()))
        winnow = partial(
            _winnow, gram=gram, windows=sorted(counts_by_window), sieve=bloom_filter
        )
        winnowed = apply_text_udf(spark, winnow, from_arrow_type(_WINNOWED_TYPE)).alias(
            "winnowed"
        )
        doc_seeds = scratch.keep(
            docs.select(row_key(), winnowed).select("row_key", "winnowed.*")
        )

        hits = _extend_hits(doc_seeds.select("row_key", F.inline("seeds")), item_seeds)
        hit_words = F.coalesce("hit_words", F.array())
        n_hit = F.size(hit_words).cast("bigint")
        return materialize(
            doc_seeds.join(hits, "row_key", "left").select(
                "row_key.doc_id",
                "row_key",
                "n_words",
                n_hit.alias("n_hit"),
                bind_once(hit_words, _consecutive_runs).alias("spans"),
                F.coalesce("item_ids", F.array()).alias("item_ids"),
                ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
                    "contaminated"
                ),
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, preserving all columns."""
    return drop_rows_by_key(
        docs, find_contamination(docs, benchmark, **options).where("contaminated")
    )


@dataclass(frozen=True)
class _BloomFilter:
    """Bloom filter with 64 bits per fingerprint, up to ``spark.chartlake.maxBroadcastBytes``."""

    cells: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame, seed_count: int) -> "_BloomFilter":
        size = max(
            1,
            min(seed_count, get_setting(seeds.sparkSession, MAX_BROADCAST_BYTES) // 8),
        )
        low = F.col("fingerprint").bitwiseAND(0xFFFFFFFF)
        high = F.shiftright("fingerprint", 32)
        probes = [
            F.pmod(low + probe * high, 64 * size) for probe in range(_BLOOM_PROBES)
        ]
        cell_masks = (
            seeds.select(F.explode(F.array(*probes)).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("cell"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
            .toArrow()
        )
        cells = np.zeros(size, np.int64)
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(cells)

    def may_hold(self, fingerprints: np.ndarray) -> np.ndarray:
        low = fingerprints & 0xFFFFFFFF
        high = fingerprints >> 32
        bits = (low + np.arange(_BLOOM_PROBES)[:, None] * high) % (64 * len(self.cells))
        return ((self.cells[bits >> 6] >> (bits & 63)) & 1).all(axis=0)


def _winnow_items(texts: list[bytes], gram: int, window: int) -> pa.Array:
    """Winnow each benchmark item, capping the window length at the item's word count."""
    lengths = (min(window, len(_words(text))) or window for text in texts)
    winnowed = [_winnow([text], gram, [length]) for text, length in zip(texts, lengths)]
    return pa.chunked_array(winnowed, _WINNOWED_TYPE).combine_chunks()


def _winnow(
    texts: list[bytes],
    gram: int,
    windows: Sequence[int],
    sieve: _BloomFilter | None = None,
) -> pa.Array:
    """Return each text's word count and its seeds for every window length."""
    words = [_words(text) for text in texts]
    word_counts = np.fromiter(map(len, words), np.int64)
    end_offsets = np.cumsum(word_counts)
    hashes = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64)
    words_remaining = np.repeat(end_offsets, word_counts) - np.arange(len(hashes))

    seeds = [[] for _ in texts]
    for window in (window for window in windows if window <= len(hashes)):
        ngram_size = min(gram, window)
        context_size = window - ngram_size
        ngram_hashes = _hash_ngrams(hashes, ngram_size)
        min_indices = _sliding_argmin(ngram_hashes, context_size + 1)
        min_indices = min_indices[words_remaining[: len(min_indices)] >= window]
        selected = min_indices[np.diff(min_indices, prepend=-1) > 0]
        if sieve:
            selected = selected[sieve.may_hold(ngram_hashes[selected])]
        text_indices = np.searchsorted(end_offsets, selected, side="right")
        positions = word_counts[text_indices] - words_remaining[selected]
        for fingerprint, text_idx, start in zip(
            *(x.tolist() for x in (ngram_hashes[selected], text_indices, positions))
        ):
            tokens, end = words[text_idx], start + ngram_size
            before = tokens[max(0, start - context_size) : start][::-1]
            after = tokens[end : end + context_size]
            seeds[text_idx].append(
                (fingerprint, window, start, tokens[start:end], before, after)
            )
    return pa.array(list(zip(word_counts.tolist(), seeds)), _WINNOWED_TYPE)


def _words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_TRANSLATION_TABLE).split()


def _hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    num_ngrams = len(word_hashes) - ngram_size + 1
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes += word_hashes[offset : offset + num_ngrams]
        ngram_hashes *= _GRAM_MULTIPLIER
    return ngram_hashes.view(np.int64)


def _sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window, taking the first on ties."""
    num_windows = len(values) - window_size + 1
    minima = values[:num_windows].copy()
    offsets = np.zeros(num_windows, np.int32)
    for offset in range(1, window_size):
        candidates = values[offset : offset + num_windows]
        np.maximum(offsets, (candidates < minima) * np.int32(offset), out=offsets)
        np.minimum(minima, candidates, out=minima)
    return np.arange(num_windows) + offsets


def _extend_hits(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Return sorted ``hit_words`` and ``item_ids`` for each ``row_key`` with a shared window."""
    item_seeds = item_seeds.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    hits = join_small_lookup(
        doc_seeds, item_seeds, ["fingerprint", "window", "gram"], spread_by="row_key"
    )
    first = F.col("position") - _common_prefix_length("before", "item_before")
    last = (
        F.col("position")
        + F.size("gram")
        - 1
        + _common_prefix_length("after", "item_after")
    )
    extended = hits.withColumns({"first": first, "last": last}).where(
        "last - first + 1 >= window"
    )
    spans = F.collect_set(F.struct("first", "last"))
    positions = F.flatten(
        F.transform(spans, lambda span: F.sequence(span["first"], span["last"]))
    )
    return extended.groupBy("row_key").agg(
        F.sort_array(F.array_distinct(positions)).alias("hit_words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two word array columns."""
    matches = F.array_append(
        F.zip_with(left_col, right_col, lambda a, b: a.eqNullSafe(b)), False
    )
    return F.array_position(matches, False) - 1


def _consecutive_runs(positions: Column) -> Column:
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end"))
    )
