"""Near-duplicate embedding detection by multi-pass sorted random projections.

Each vector gets a bit sketch, the concatenated signs of random projections. Each pass sorts the
sketches lexicographically from a different bit offset and compares each with a window of neighbours
(Charikar, 2002). Only vectors with a similar sketch in their window are fetched to verify cosine
similarity, so a pass shuffles a few dozen bytes per vector regardless of the embedding dimension.

A fixed window would miss links in dense regions, so each window extends over all vectors that share
the sort key prefix. The prefix length is chosen to match about one window of vectors on average.
The probability that a pair at the threshold shares a prefix determines the number of passes.

Each task sorts one bucket (the ``stretch`` column), a key range a few windows long. Skewed buckets
are split into blocks, and a task compares at most two blocks. A link is counted in the first pass
in which its vectors share a prefix, and that task returns only a count and one link per vector. The
few links that never share a prefix are returned as pairs and deduplicated across passes. Exact
duplicates are compared once. Counting links in a dense cluster of distinct vectors still takes
quadratic time, but the work is spread over many tasks.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.numbers import coalesce_zero
from chartlake.llm.components import compute_component_roots, with_component_minimum
from chartlake.llm.workers import prepare_workers
from chartlake.operators.joins import KeySet, join_lookup, join_small_lookup
from chartlake.sources.scratch import Scratch, materialize

_KEY_BITS = 62
_MIN_SKETCH_BITS = 256
_SKETCH_SCHEMA = "sketch binary, stretches array<bigint>"

# The bucket key omits the last bits of the prefix, so a bucket holds up to four windows on average.
_FREE_PREFIX_BITS = 2
_WINDOWS_PER_BLOCK = 8

# A comparison group is a bucket or a pair of its blocks. ``home`` is a vector's assigned block.
_COMPARISON_GROUP_KEY = ["pass", "stretch", "earlier_block", "later_block"]
_CANDIDATE_COLUMNS = [
    *_COMPARISON_GROUP_KEY,
    "home",
    "node",
    "position",
    "last_in_reach",
]
_LINK_SCHEMA = "node bigint, links bigint, relative bigint, is_pair boolean"


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    window: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Link same-label rows (``vec_id, label, embedding``) with cosine similarity >= ``threshold``.

    Returns ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id``
    (the smallest id in the connected component) and ``kept`` (whether the row has that id).
    Similarity is verified in double precision. A pair exactly at the threshold is found with
    probability ``recall``, and more similar pairs with higher probability. ``vectors`` is scanned
    three times, so it should be a materialized table.

    Each input row produces one output row, so duplicate rows link to each other; other columns are
    ignored. Vectors that are null, empty or zero, contain a null or non-finite value, or have no
    label get no links. Vectors of different dimensions never link. A row with a null id is not kept.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and window above 0"
        )
    prepare_workers(vectors.sparkSession)
    hashed = _with_digest(vectors.select("vec_id", "label", "embedding"))
    valid = hashed.filter("digest IS NOT NULL")
    with Scratch(vectors.sparkSession) as scratch:
        members = scratch.keep(hashed.drop("embedding"))
        sizes = members.groupBy("label", "width").agg(
            F.count_distinct("digest").alias("size")
        )
        (max_size,) = sizes.agg(F.max("size")).first()
        search = _Search.planned(max_size or 1, threshold, recall, window, seed)

        nodes = scratch.keep(_build_distinct_sketches(valid, search))
        candidates = scratch.keep(
            _find_candidates(_build_comparison_groups(nodes, search, scratch), search)
        )
        matches = scratch.keep(
            _verify_candidates(_with_vectors(candidates, nodes, valid, scratch), search)
        )

        links = matches.filter("NOT is_pair").union(
            matches.filter("is_pair").distinct()
        )
        node_counts = nodes.select("node", "digest", "first_id", "copies")
        components = (
            with_component_minimum(
                node_counts, matches.select("node", "relative"), "first_id", scratch
            )
            .join(
                links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            .select("digest", "copies", "links", "minimum")
        )
        joined = join_lookup(
            members, components, ["digest"], "left", spread_by="vec_id"
        )
        component_id = F.coalesce("minimum", "vec_id").cast("bigint")
        return materialize(
            joined.select(
                "vec_id",
                (coalesce_zero("links") + coalesce_zero(F.col("copies") - 1)).alias(
                    "n_links"
                ),
                component_id.alias("component_id"),
                F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
            )
        )


def plan_passes(
    num_vectors: int, threshold: float, recall: float, window: int
) -> tuple[int, int]:
    """Return the prefix length in bits and the pass count for a label with ``num_vectors``."""
    prefix_bits = max(0, math.ceil(math.log2(num_vectors / window)))
    miss_prob = 1 - (1 - _bit_flip_probability(threshold)) ** prefix_bits
    return prefix_bits, math.ceil(math.log(1 - recall, miss_prob)) if miss_prob else 1


def max_hamming_distance(num_bits: int, threshold: float, max_miss_prob: float) -> int:
    """Return the Hamming distance cutoff for comparing sketches.

    A pair at ``threshold`` exceeds it with probability at most ``max_miss_prob``.
    """
    flip_prob = _bit_flip_probability(threshold)
    distance_pmf = np.polynomial.polynomial.polypow(
        [1 - flip_prob, flip_prob], num_bits
    )
    return int(np.count_nonzero(np.cumsum(distance_pmf[::-1]) > max_miss_prob)) - 1


def _bit_flip_probability(cosine: float) -> float:
    """Return the probability that two vectors at this cosine project to different signs."""
    return math.acos(cosine) / math.pi


@dataclass(frozen=True)
class _Search:
    """Search parameters. Each pass takes its prefix from a disjoint range of sketch bits."""

    threshold: float
    window: int
    seed: int
    passes: int
    prefix_bits: int
    sketch_bits: int
    tolerance: int

    @classmethod
    def planned(
        cls, num_vectors: int, threshold: float, recall: float, window: int, seed: int
    ) -> "_Search":
        prefix_bits, passes = plan_passes(num_vectors, threshold, recall, window)
        sketch_bits = max(_MIN_SKETCH_BITS, 64 * math.ceil(passes * prefix_bits / 64))
        miss_prob = (
            1 - (1 - _bit_flip_probability(threshold)) ** prefix_bits
        ) ** passes
        # The sketch filter may use 1% of the false-negative budget left over by the passes.
        tolerance = max_hamming_distance(
            sketch_bits, threshold, (1 - recall - miss_prob) / 100
        )
        return cls(threshold, window, seed, passes, prefix_bits, sketch_bits, tolerance)

    def keys(self, signs: np.ndarray, pass_index: int, num_bits: int) -> np.ndarray:
        """Return the first ``num_bits`` of each row's sort key for the given pass."""
        offsets = np.arange(num_bits)
        key_bits = signs.take(
            pass_index * self.prefix_bits + offsets, axis=1, mode="wrap"
        )
        return key_bits @ (1 << offsets[::-1])


def _with_digest(df: DataFrame) -> DataFrame:
    """Add ``width`` and a 128-bit ``digest`` for exact deduplication (null for invalid vectors)."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.isnotnull("label") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    hashes = (
        F.xxhash64(F.lit(name), "label", "embedding").alias(name)
        for name in ("high", "low")
    )
    digest = F.when(is_valid, F.struct(*hashes))
    return df.withColumns({"width": F.size("embedding"), "digest": digest})


def _build_distinct_sketches(vectors: DataFrame, search: _Search) -> DataFrame:
    """Return one ``node`` per distinct vector, with its ``sketch`` and its bucket in each pass."""
    bucket_bits = max(0, search.prefix_bits - _FREE_PREFIX_BITS)

    def compute_sketches(embeddings: pa.Array) -> pa.Array:
        signs = np.zeros((len(embeddings), search.sketch_bits), bool)
        widths = pc.list_value_length(embeddings).to_numpy()
        for width in np.unique(widths):
            planes = np.random.default_rng(search.seed).normal(
                size=(width, search.sketch_bits)
            )
            signs[widths == width] = (
                _rescale_embeddings(embeddings.filter(widths == width)) @ planes > 0
            )
        bucket_keys = np.column_stack(
            [search.keys(signs, n, bucket_bits) for n in range(search.passes)]
        )
        offsets = np.arange(len(bucket_keys) + 1) * search.passes
        buckets = pa.ListArray.from_arrays(offsets, bucket_keys.ravel())
        packed = pa.array(map(bytes, np.packbits(signs, axis=1)), pa.binary())
        return pa.StructArray.from_arrays([packed, buckets], ["sketch", "stretches"])

    sketched = vectors.withColumn(
        "own", F.arrow_udf(compute_sketches, _SKETCH_SCHEMA)("embedding")
    )
    distinct = sketched.groupBy(
        "digest", F.xxhash64("label", "width").alias("space")
    ).agg(
        F.min("vec_id").alias("first_id"),
        F.count("*").alias("copies"),
        F.min("own").alias("own"),
    )
    return distinct.select(
        "*", "own.*", F.monotonically_increasing_id().alias("node")
    ).drop("own")


def _build_comparison_groups(
    nodes: DataFrame, search: _Search, scratch: Scratch
) -> DataFrame:
    """Explode each sketch to one row per pass, replicated once per block in skewed buckets."""
    block_size = _WINDOWS_PER_BLOCK * search.window
    bucket_key = ["pass", "stretch"]
    entries = nodes.selectExpr("*", "posexplode(stretches) AS (pass, lead)").selectExpr(
        "bigint(pass) AS pass", "xxhash64(space, lead) AS stretch", "node", "sketch"
    )
    block_counts = entries.groupBy(bucket_key).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    skewed_buckets = scratch.keep(block_counts.filter("blocks > 1"))
    return (
        join_small_lookup(entries, skewed_buckets, bucket_key, "left", spread_by="node")
        .fillna({"blocks": 1})
        .withColumn("home", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("visited", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .selectExpr(
            *(*bucket_key, "home", "node", "sketch"),
            "least(home, visited) AS earlier_block",
            "greatest(home, visited) AS later_block",
        )
    )


def _find_candidates(comparison_groups: DataFrame, search: _Search) -> DataFrame:
    """Sort each comparison group and keep nodes within the Hamming tolerance of a neighbour."""

    def filter_group(rows: pa.Table) -> pa.Table:
        signs = np.unpackbits(_sketch_bytes(rows), axis=1)
        keys = search.keys(signs, rows["pass"][0].as_py(), _KEY_BITS)
        order = np.lexsort([rows["node"].to_numpy(), keys])
        positions = np.arange(len(rows))
        prefixes = keys[order] >> (_KEY_BITS - search.prefix_bits)
        prefix_ends = np.searchsorted(prefixes, prefixes, side="right") - 1
        window_ends = np.maximum(positions + search.window, prefix_ends)
        rows = rows.take(order).append_column("position", [positions])
        rows = rows.append_column("last_in_reach", [window_ends])
        words = np.ascontiguousarray(_sketch_bytes(rows).view(np.uint64).T)

        def are_close(left: slice, right: slice) -> np.ndarray:
            distances = (
                np.bitwise_count(word[left, None] ^ word[right]) for word in words
            )
            return sum(distances, np.uint32(0)) <= search.tolerance

        is_candidate = np.zeros(len(rows), bool)
        for prefix_pairs, window_only_pairs in _iter_close_pairs(
            rows, search, are_close
        ):
            is_candidate[prefix_pairs] = is_candidate[window_only_pairs] = True
        return rows.select(_CANDIDATE_COLUMNS).filter(is_candidate)

    schema = ", ".join(f"{name} bigint" for name in _CANDIDATE_COLUMNS)
    return comparison_groups.groupBy(_COMPARISON_GROUP_KEY).applyInArrow(
        filter_group, schema
    )


def _with_vectors(
    candidates: DataFrame, nodes: DataFrame, vectors: DataFrame, scratch: Scratch
) -> DataFrame:
    candidate_nodes = nodes.join(
        candidates.select("node").distinct(), "node", "left_semi"
    )
    lookup = scratch.keep(candidate_nodes.select("node", "digest", "copies", "sketch"))
    prefiltered = KeySet(lookup, ["digest"]).prefilter(vectors).drop("vec_id")
    return candidates.join(
        lookup.join(prefiltered.dropDuplicates(["digest"]), "digest"), "node"
    )


def _verify_candidates(candidates: DataFrame, search: _Search) -> DataFrame:
    """Verify candidates by cosine similarity.

    Returns, per comparison group and node, the number of newly linked rows and the local component
    root (``relative``). Pairs that never share a prefix are appended with ``is_pair`` set.
    """

    def verify_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        nodes = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        vectors = _rescale_embeddings(rows["embedding"])
        norms = np.linalg.norm(vectors, axis=1)

        def are_close(left: slice, right: slice) -> np.ndarray:
            dot_products = vectors[left] @ vectors[right].T
            return (
                dot_products / np.outer(norms[left], norms[right]) >= search.threshold
            )

        def build_links(
            src: np.ndarray, counts: np.ndarray, dst: np.ndarray, is_pair: bool
        ) -> pa.Table:
            columns = [nodes[src], counts, nodes[dst], np.full(len(src), is_pair)]
            return pa.table(columns, ["node", "links", "relative", "is_pair"])

        link_counts = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        pair_tables = []
        for prefix_pairs, window_only_pairs in _iter_close_pairs(
            rows, search, are_close
        ):
            np.add.at(
                link_counts, prefix_pairs.ravel(), copies[prefix_pairs[::-1].ravel()]
            )
            roots = compute_component_roots(len(rows), *roots[prefix_pairs])[roots]
            neighbours = window_only_pairs[::-1].ravel()
            pair_tables.append(
                build_links(
                    window_only_pairs.ravel(), copies[neighbours], neighbours, True
                )
            )
        linked = np.flatnonzero(link_counts)
        return pa.concat_tables(
            [
                build_links(linked, link_counts[linked], roots[linked], False),
                *pair_tables,
            ]
        )

    return candidates.groupBy(*_COMPARISON_GROUP_KEY, "label", "width").applyInArrow(
        verify_group, _LINK_SCHEMA
    )


def _iter_close_pairs(
    rows: pa.Table, search: _Search, are_close: Callable[[slice, slice], np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the close pairs in a sorted comparison group, excluding those another group counts.

    Each window yields two ``(2, n)`` arrays of row indices: the pairs that first share a prefix in
    this pass, and the window-only pairs that share no prefix in any pass.
    """
    current_pass, _, earlier_block, later_block = (
        rows[name][0].as_py() for name in _COMPARISON_GROUP_KEY
    )
    block_ids = rows["home"].to_numpy()
    signs = np.unpackbits(_sketch_bytes(rows), axis=1)
    prefixes = [
        search.keys(signs, pass_index, search.prefix_bits)
        for pass_index in range(search.passes)
    ]
    ends = np.searchsorted(
        rows["position"].to_numpy(), rows["last_in_reach"].to_numpy(), "right"
    )
    for start in range(0, len(rows), search.window):
        left = slice(start, start + search.window)
        a, b = pairs = start + np.array(
            np.nonzero(are_close(left, slice(start, ends[left].max())))
        )
        belongs_to_group = (block_ids[a] != block_ids[b]) | (
            earlier_block == later_block
        )
        pairs = pairs[:, (a < b) & (b < ends[a]) & belongs_to_group]
        for pass_index, prefix in enumerate(prefixes):
            shares_prefix = prefix[pairs[0]] == prefix[pairs[1]]
            if pass_index == current_pass:
                prefix_pairs = pairs[:, shares_prefix]
            pairs = pairs[:, ~shares_prefix]
        yield prefix_pairs, pairs


def _sketch_bytes(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows["sketch"].to_numpy()), np.uint8).reshape(
        len(rows), -1
    )


def _rescale_embeddings(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert embeddings to float64 and scale each by a power of two.

    This preserves cosine similarity and prevents overflow or underflow when computing norms.
    """
    vectors = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .reshape(len(embeddings), -1)
        .astype(np.float64)
    )
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)
