"""Tests that SimHash and embedding clusters match a brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from chartlake.llm.components import with_component_minimum
from chartlake.llm.embedding_dedup import (
    group_similar_embeddings,
    plan_passes,
    max_hamming_distance,
)
from chartlake.llm.queries import near_copy_groups, similar_embedding_groups
from chartlake.llm.simhash import (
    find_close_fingerprints,
    drop_near_duplicates,
    group_by_simhash,
    probe_segment_tables,
)
from chartlake.sources.scratch import Scratch
from tests.llm.support import (
    row_counts,
    documents,
    make_df,
    reference_components,
    random_text,
    smallest_id,
    read_table_rows,
)

VECTORS_SCHEMA = "vec_id bigint, label int, embedding array<double>"


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(1, len(words) - 2)) if words]
    hashes = [f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_simhash_clusters(docs):
    fingerprints = [reference_simhash(text) for _, text in docs]
    pairs = combinations(range(len(docs)), 2)
    edges = (
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    components = reference_components(len(docs), edges)
    return [
        (doc_id, fingerprint, smallest_id(docs[member][0] for member in component))
        for (doc_id, _), fingerprint, component in zip(docs, fingerprints, components)
    ]


def reference_embedding_clusters(rows):
    vectors = np.array([row[2] for row in rows], float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([row[1] for row in rows])
    adjacency = (vectors @ vectors.T >= 0.93) & (labels == labels[:, None])
    components = reference_components(len(rows), zip(*np.nonzero(adjacency)))
    min_ids = [min(rows[member][0] for member in component) for component in components]
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (row[0], degree, min_id, row[0] == min_id)
        for row, degree, min_id in zip(rows, degrees, min_ids)
    ]


def test_connected_components_of_long_paths_across_tasks(spark, as_if_large):
    node_ids = random.Random(1).sample(range(-60, 60), 120)
    edges = [
        (a, b) for i, (a, b) in enumerate(zip(node_ids, node_ids[1:-1])) if i % 40 != 39
    ]
    nodes_df = make_df(
        spark, [(node, 100 - node) for node in node_ids], "node bigint, value bigint"
    )
    with Scratch(spark) as scratch:
        edges_df = make_df(spark, edges, "a long, b long")
        result_df = with_component_minimum(
            nodes_df, edges_df, "value", scratch, links_per_task=32
        )
        paths = [node_ids[:40], node_ids[40:80], node_ids[80:119], node_ids[119:]]
        assert row_counts(result_df, "node", "minimum") == {
            (n, 100 - max(p)): 1 for p in paths for n in p
        }


@pytest.mark.parametrize("bucket_size", [2, 2_000])
@pytest.mark.parametrize(
    ("distance", "segments"), [(0, 2), (1, 2), (2, 2), (3, 2), (4, 3), (2, 1)]
)
def test_multi_index_hashing_matches_brute_force(
    spark, distance, segments, bucket_size
):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bit_masks = [1 << bit for bit in (0, 1, 20, 21, 31, 32, 42, 43, 62, 63)]
    unsigned = {
        centre ^ sum(rng.sample(bit_masks, rng.randrange(5))) for centre in centres * 50
    }
    signed_df = make_df(
        spark, [((n + 2**63) % 2**64 - 2**63,) for n in unsigned], "fingerprint long"
    )
    pairs = find_close_fingerprints(
        signed_df, distance, segments, bucket_size
    ).collect()
    all_pairs = combinations(sorted(unsigned), 2)
    expected = {(a, b) for a, b in all_pairs if (a ^ b).bit_count() <= distance}
    assert {tuple(sorted((a % 2**64, b % 2**64))) for a, b in pairs} == expected


def test_skewed_bucket_keeps_all_matches_without_pairwise_comparison(spark):
    rng = random.Random(3)
    fingerprints = {rng.getrandbits(31) << 32 | 7 for _ in range(3_000)}
    bit_masks = [1 << bit for bit in range(63)]
    fingerprints |= {
        fp ^ rng.choice(bit_masks) ^ rng.choice(bit_masks)
        for fp in sorted(fingerprints)[::3]
    }
    values = np.array(sorted(fingerprints))
    expected = values[
        np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values) <= 2, 1))
    ]
    fingerprints_df = make_df(spark, [(fp,) for fp in fingerprints], "fingerprint long")
    pairs = {
        tuple(sorted(pair))
        for pair in find_close_fingerprints(fingerprints_df).collect()
    }
    assert pairs == set(map(tuple, expected.tolist())) and len(pairs) > 900
    reindexed_df, unsplit_df = (
        probe_segment_tables(fingerprints_df, 2, 2, size) for size in (2_000, 100_000)
    )
    assert 50 * reindexed_df.count() < unsplit_df.count()


def test_edge_case_rows_and_transitive_near_duplicates(spark, as_if_large):
    rng = random.Random(2)
    words = random_text(rng, 1_500).split()
    long_text = random_text(rng, 40_000)
    docs = [
        (100 - offset, " ".join(words[offset : offset + 1_400])) for offset in range(60)
    ]
    docs += [(doc_id, "The  SAME\ttext") for doc_id in range(200, 240)] + [
        (200, "the same text")
    ]
    docs += [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "one"),
        (None, "ONE"),
        (None, "a b"),
    ]
    docs += [(4, "a b"), (5, "É"), (5, "é"), (6, "twice"), (6, "twice")]
    docs += [(8, long_text), (7, f"{long_text} more")]
    expected = reference_simhash_clusters(docs)
    result_rows = group_by_simhash(documents(spark, docs)).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result_rows
    )
    assert actual == Counter(expected)
    assert len({fp for _, fp, component_id in expected if component_id == 41}) > 3

    deduped_df = drop_near_duplicates(documents(spark, docs, "kept"))
    expected_counts = Counter(
        {component_id for _, _, component_id in expected}
    ) + Counter([5])
    assert row_counts(deduped_df, "doc_id", "kept") == {
        (doc_id, "kept"): count for doc_id, count in expected_counts.items()
    }


def test_sample_document_clusters_match_reference(spark, sample_data):
    docs = read_table_rows(sample_data / "sf0.001", "documents", "doc_id", "text")
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in reference_simhash_clusters(docs)
    ]
    assert row_counts(
        near_copy_groups(spark, str(sample_data / "sf0.001")), "*"
    ) == Counter(expected)


def test_cluster_larger_than_window_keeps_all_edges(spark, as_if_large):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(150, 24))
    dense_cluster = centres[0] + 0.03 * rng.normal(size=(150, 24))
    neighbours = centres[1:30] + 0.05 * rng.normal(size=(29, 24))
    vectors = np.concatenate(
        [centres, dense_cluster, neighbours, np.repeat(dense_cluster[:2], 30, axis=0)]
    )
    rows = [
        (1_000 - n, int(n % 7 == 0), vector)
        for n, vector in enumerate(vectors.tolist())
    ]
    result_df = group_similar_embeddings(make_df(spark, rows, VECTORS_SCHEMA), window=8)
    assert row_counts(result_df, "*") == Counter(reference_embedding_clusters(rows))


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(4)
    rows = []
    for pair_id in range(1_000):
        first, orthogonal = np.linalg.qr(rng.normal(size=(48, 2)))[0].T
        cosine = 0.930_001 if pair_id % 2 else 0.929_999
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (2 * pair_id, 0, first.tolist()),
            (2 * pair_id + 1, 0, (3 * second).tolist()),
        ]
    result_rows = group_similar_embeddings(
        make_df(spark, rows, VECTORS_SCHEMA), recall=0.97, window=16
    ).collect()
    assert not any(row.n_links for row in result_rows if row.vec_id // 2 % 2 == 0)
    assert np.mean([row.n_links for row in result_rows if row.vec_id // 2 % 2]) >= 0.95


def test_windows_find_edges_across_prefixes_without_double_counting(spark):
    rng = np.random.default_rng(5)
    rows = []
    for pair_id in range(1_000):
        first, orthogonal = np.linalg.qr(rng.normal(size=(48, 2)))[0].T
        second = (0.931 * first + math.sqrt(1 - 0.931**2) * orthogonal).tolist()
        rows += [
            (3 * pair_id + n, 0, vector)
            for n, vector in enumerate([first.tolist(), second, second])
        ]
    # Two passes with 2-bit prefixes miss 5% of these pairs; a window this wide recovers most.
    assert plan_passes(2_000, 0.93, 0.94, 999) == (2, 2)
    result_rows = group_similar_embeddings(
        make_df(spark, rows, VECTORS_SCHEMA), recall=0.94, window=999
    ).collect()
    assert max(row.n_links for row in result_rows) == 2
    assert np.mean([row.n_links == 2 for row in result_rows]) >= 0.98
    assert all(
        row.component_id == row.vec_id // 3 * 3
        for row in result_rows
        if row.n_links == 2
    )


def test_max_hamming_distance_is_minimal_for_false_negative_rate():
    p_flip = math.acos(0.93) / math.pi
    max_distance = max_hamming_distance(256, 0.93, 1e-5)
    pmf = [
        math.comb(256, n) * p_flip**n * (1 - p_flip) ** (256 - n) for n in range(257)
    ]
    assert sum(pmf[max_distance + 1 :]) <= 1e-5 < sum(pmf[max_distance:])
    assert max_hamming_distance(256, 1.0, 1e-5) == 0


def test_edge_case_vectors(spark):
    cases = [
        (1, 0, [1.0, 0.0], 5, 1),
        (2, 0, [1.0, -0.0], 5, 1),
        (2, 0, [1.0, -0.0], 5, 1),
        (3, 0, [1e300, 1e299], 5, 1),
        (4, 0, [1e-300, 0.0], 5, 1),
        (None, 0, [2.0, 0.0], 5, 1),
        (5, 0, [1.0, 0.0, 0.0], 0, 5),
        (6, 1, [1.0, 0.0], 0, 6),
        (None, 2, [1.0, 0.0], 0, None),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    invalid_rows = [
        (None, [1.0, 0.0]),
        *((0, vector) for vector in invalid_vectors),
    ] * 2
    cases += [(vec_id, *row, 0, vec_id) for vec_id, row in enumerate(invalid_rows, 10)]
    base_df = make_df(spark, [case[:3] for case in cases], VECTORS_SCHEMA)
    vectors_df = base_df.selectExpr("*", "1 AS node", "2 AS copies")
    expected = [
        (n, degree, min_id, n is not None and n == min_id)
        for n, *_, degree, min_id in cases
    ]
    assert row_counts(group_similar_embeddings(vectors_df), "*") == Counter(expected)


def test_sample_embedding_clusters_match_reference(spark, sample_data):
    rows = read_table_rows(
        sample_data / "sf0.01", "embeddings", "vec_id", "label", "embedding"
    )
    result_df = similar_embedding_groups(spark, str(sample_data / "sf0.01"))
    assert row_counts(result_df, "*") == Counter(reference_embedding_clusters(rows))


def test_pass_count_grows_slowly_with_vector_count():
    assert plan_passes(200, 0.93, 0.999, 256) == (0, 1)
    assert plan_passes(10**9, 0.93, 0.95, 1024) == (20, 37)


def test_empty_tables(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
    assert group_similar_embeddings(make_df(spark, [], VECTORS_SCHEMA)).count() == 0
