"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

Each bit of a document's 64-bit fingerprint is the majority of that bit among the hashes of its word
shingles (Charikar, 2002), so similar texts differ in few bits.

Multi-index hashing (Norouzi, Punjani and Fleet, 2012) finds every pair within a Hamming distance.
Fingerprints are indexed in one table per bit segment. A close pair is within a smaller distance in
at least one segment, so each fingerprint probes a small Hamming ball around each of its segments
and verifies the full distance to each candidate. Only distinct fingerprints are indexed, so exact
duplicates share one entry. Hot buckets caused by near-duplicates get a secondary index on the
remaining bits, and buckets that are still skewed are spread across several tasks.
"""

from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chartlake.llm.components import with_component_minimum
from chartlake.llm.rows import pack_with_row_key, row_key, drop_rows_by_key
from chartlake.llm.workers import apply_text_udf
from chartlake.operators.hot_keys import find_hot_keys
from chartlake.operators.joins import broadcast_if_small, join_lookup
from chartlake.operators.ranking import first_per_key
from chartlake.sources.scratch import Scratch, materialize

_BITS = 64
_BIT_MASKS = [1 << bit for bit in range(_BITS)]
_SEED = 42

# Join cost is quadratic in bucket size, so keep the split threshold low.
_BUCKET_SIZE = 2_000

# Each secondary index of a hot bucket is keyed by this many parts of the bits outside its segment.
_UNCHANGED_PARTS = 2


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of a UTF-8 text as a signed integer.

    Words are split on ASCII whitespace, with A to Z lowercased. Shingles are hashed with XXH64,
    including duplicates, and a tied bit is 0. A text shorter than a shingle is treated as one
    shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), "<u8"
    )
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(votes > len(hashes) // 2).tobytes(), "little", signed=True
    )


def find_close_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 2,
    segments: int = 2,
    bucket_size: int = _BUCKET_SIZE,
) -> DataFrame:
    """Find pairs ``a, b`` of distinct, materialized ``fingerprint`` values within ``max_distance`` bits.

    Each pair is returned at least once. The other parameters only affect performance; see
    ``probe_segment_tables``.
    """
    candidates = probe_segment_tables(fingerprints, max_distance, segments, bucket_size)
    verified = candidates.filter(
        f"(flips != 0 OR a < b) AND bit_count(a ^ b) <= {max_distance:d}"
    )
    return verified.select("a", "b")


def probe_segment_tables(
    fingerprints: DataFrame, max_distance: int, segments: int, bucket_size: int
) -> DataFrame:
    """Return the candidates ``a`` that each fingerprint ``b`` matches with ``flips`` in a segment.

    Fewer ``segments`` mean more probes into smaller buckets. A bucket with over ``bucket_size``
    entries gets a secondary index on the bits outside its segment, so a probe fetches only a small
    subset that still includes all entries within ``max_distance``.
    """
    # With max_distance = radius * segments + remainder, a pair is within the radius in one of the
    # first remainder + 1 segments, or else within radius - 1 in one of the others.
    radius, remainder = divmod(max_distance, segments)
    index_variants = []
    probe_variants = []
    inner_masks = []
    for segment, (low, high) in enumerate(
        pairwise(np.linspace(0, _BITS, segments + 1, dtype=int))
    ):
        bits = _BIT_MASKS[low:high]
        index_variants.append((segment, sum(bits), 0))
        for distance in range(radius + (segment <= remainder)):
            probe_variants += [
                (segment, sum(bits), sum(flips))
                for flips in combinations(bits, distance)
            ]
        inner_masks.append(
            _build_covering_masks(_BIT_MASKS[:low] + _BIT_MASKS[high:], max_distance)
        )

    def assign_buckets(variants: list[tuple[int, int, int]], column: str) -> DataFrame:
        variants_sql = ", ".join(
            f"({segment}, {_to_bigint_literals(masks)})" for segment, *masks in variants
        )
        inline_sql = f"inline(array({variants_sql})) AS (segment, mask, flips)"
        df = fingerprints.selectExpr(f"fingerprint AS {column}", inline_sql)
        return df.withColumn("bucket", F.expr(f"({column} ^ flips) & mask"))

    # Probe each pair from one side only: the one with the larger segment, or larger fingerprint.
    index = assign_buckets(index_variants, "a").select("a", "segment", "bucket")
    probes = assign_buckets(probe_variants, "b").filter("bucket <= (b & mask)")
    join_keys = ["segment", "bucket"]
    hot_keys = find_hot_keys(index, join_keys, bucket_size)
    if not hot_keys:
        return index.join(probes, join_keys).select("a", "b", "flips")

    masks_by_segment = F.array(
        *(F.expr(f"array({_to_bigint_literals(masks)})") for masks in inner_masks)
    )
    masks = F.when(hot_keys.matches, masks_by_segment[F.col("segment")]).otherwise(
        F.expr("array(0L)")
    )

    def split_hot_buckets(df: DataFrame, column: str) -> DataFrame:
        masked = df.withColumn("inner_mask", F.explode(masks))
        return masked.withColumn("inner_bucket", F.expr(f"{column} & inner_mask"))

    index = split_hot_buckets(index, "a")
    probes = split_hot_buckets(probes, "b")
    join_keys += ["inner_mask", "inner_bucket"]
    candidates = join_lookup(
        index, probes, join_keys, spread_by="a", hot_rows=bucket_size
    )
    return candidates.select("a", "b", "flips")


def group_by_simhash(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, segments: int = 2
) -> DataFrame:
    """Group documents (``doc_id, text``) into connected components of close fingerprints.

    Returns ``doc_id``, ``row_key``, ``fingerprint``, ``component_id`` (the group's smallest id) and
    ``kept``, which flags the group's first document.

    Each input row produces one output row and is grouped by its own text, even if its id is
    duplicated or null; other columns are ignored. Null, empty and blank texts form one group. Null
    ids sort last within a group, so ``component_id`` is null only if all of its ids are null.
    """
    spark = docs.sparkSession
    fingerprints = apply_text_udf(
        spark, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )
    with Scratch(spark) as scratch:
        hashed = scratch.keep(docs.select(row_key(), fingerprints.alias("fingerprint")))
        sort_key = F.struct(F.isnull("row_key.doc_id").alias("lacks_id"), "row_key")
        distinct = scratch.keep(
            hashed.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        edges = find_close_fingerprints(distinct, max_distance, segments)
        nodes = distinct.withColumnRenamed("fingerprint", "node")
        representatives = with_component_minimum(
            nodes, edges, "first", scratch
        ).selectExpr("node AS fingerprint", "minimum.row_key AS leader")
        return materialize(
            join_lookup(
                hashed, representatives, ["fingerprint"], spread_by="row_key"
            ).selectExpr(
                "row_key.doc_id",
                "row_key",
                "fingerprint",
                "leader.doc_id AS component_id",
                "row_key = leader AS kept",
            )
        )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep exactly one row per ``group_by_simhash`` group, preserving all columns."""
    key_counts = group_by_simhash(docs, **options).groupBy("row_key", "kept").count()
    duplicates = materialize(key_counts.filter("NOT kept OR count > 1"))
    unique_docs = drop_rows_by_key(docs, duplicates)
    tied_keys = duplicates.filter("kept").select("row_key")
    if tied_keys.isEmpty():
        return unique_docs
    tied_rows = pack_with_row_key(docs).join(
        broadcast_if_small(tied_keys), "row_key", "left_semi"
    )
    deduplicated = first_per_key(tied_rows, ["row_key"], [F.col("row").cast("string")])
    return unique_docs.union(deduplicated.select("row.*"))


def _build_covering_masks(bits: list[int], distance: int) -> list[int]:
    """Build masks over ``bits`` such that any ``distance`` bit flips miss at least one mask."""
    num_parts = distance + _UNCHANGED_PARTS
    parts = [sum(bits[offset::num_parts]) for offset in range(num_parts)]
    return sorted(set(map(sum, combinations(parts, _UNCHANGED_PARTS))))


def _to_bigint_literals(masks: list[int]) -> str:
    """Format 64-bit masks as comma-separated signed SQL BIGINT literals."""
    return ", ".join(f"{mask}L" for mask in np.array(masks, np.uint64).view(np.int64))


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> pa.Array:
    return pa.array([fingerprint(text, shingle_words) for text in texts], pa.int64())
