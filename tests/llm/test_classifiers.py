"""Tests for the toxicity and quality classifiers on held-out labels and edge cases."""

import random
import re
import string
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chartlake.llm.quality import drop_low_quality, score_quality, train_quality_model
from chartlake.llm.queries import quality_scores, toxicity_scores
from chartlake.llm.tables import QUALITY, TOXICITY
from chartlake.llm.toxicity import hash_terms, score_toxicity, train_toxicity_model
from chartlake.llm.training import fit_platt_scaling, sample_labelled_texts, sigmoid
from chartlake.sources.scratch import Scratch
from tests.llm.support import (
    row_counts,
    documents,
    make_df,
    random_text,
    read_table_rows,
)

LABELS_SCHEMA = "doc_id bigint, label int"
CLASSIFIERS = [
    (train_toxicity_model, score_toxicity),
    (train_quality_model, score_quality),
]


@pytest.mark.parametrize(
    ("query", "task", "least_recalls"),
    [
        (toxicity_scores, TOXICITY, (0.99, 0.85)),
        (quality_scores, QUALITY, (0.93, 0.98)),
    ],
)
def test_recall_on_held_out_documents(spark, sample_data, query, task, least_recalls):
    data_dir = sample_data / "sf0.1"
    true_labels = dict(read_table_rows(data_dir, "labels", "doc_id", task.column))
    rows = query(spark, str(data_dir)).collect()
    assert len(rows) == len(read_table_rows(data_dir, "documents", "doc_id"))
    held_out_ids = {row.doc_id for row in rows if row.held_out}
    for row in rows:
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % task.folds == task.fold
        )
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= task.threshold)
    assert held_out_ids.isdisjoint(
        dict(task.training_labels(spark, data_dir).collect())
    )
    for label, min_recall in enumerate(least_recalls):
        class_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) >= min_recall


@given(
    st.lists(
        st.text("abAÉé界7 ,_\n", max_size=60) | st.text("ab"), min_size=2, max_size=2
    )
)
def test_texts_share_one_hash_per_common_word_or_prefix(texts):
    def extract_terms(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {word[:length] for word in words for length in (3, 4, 5, 6, 7, 8, None)}

    left_hashes, right_hashes = (hash_terms(text.encode()).tolist() for text in texts)
    assert left_hashes == sorted(set(left_hashes)) and len(left_hashes) == len(
        extract_terms(texts[0])
    )
    assert len(set(left_hashes) & set(right_hashes)) == len(
        extract_terms(texts[0]) & extract_terms(texts[1])
    )


def test_toxicity_model_learns_word_pair_interactions(spark):
    # Each synthetic word is equally frequent in both classes, so no linear model separates them.
    rng = random.Random(1)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(1_500)]
    insults = ("glorp", "snarf")
    groups = ("zibs", "quons")
    texts = [f"{insults[a]} {random_text(rng, 15, 300)} {groups[b]}" for a, b in pairs]
    labels = [(doc_id, int(a == b)) for doc_id, (a, b) in enumerate(pairs)]
    docs = documents(spark, enumerate(texts))
    model = train_toxicity_model(docs, make_df(spark, labels[:1_200], LABELS_SCHEMA))
    scores = dict(score_toxicity(docs, model).select("doc_id", "score").collect())
    assert (
        np.mean([(scores[doc_id] >= 0.5) == label for doc_id, label in labels[1_200:]])
        >= 0.97
    )


def test_toxicity_model_learns_rare_word_pairs_among_frequent_terms(spark):
    # Synthetic words: each group appears in 1% of the texts, and each filler word in 2.5%.
    rng = random.Random(1)
    words = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(902)]
    insults = words[:2]
    groups = words[2:102]
    filler = words[102:]
    pairs = [(doc_id // 100 % 2, doc_id % 100) for doc_id in range(9_000)]
    texts = [
        " ".join([insults[a], groups[b], *rng.sample(filler, 20)]) for a, b in pairs
    ]
    labels = [(doc_id, int(a == b % 2)) for doc_id, (a, b) in enumerate(pairs)]
    docs = documents(spark, enumerate(texts))
    model = train_toxicity_model(docs, make_df(spark, labels[:8_000], LABELS_SCHEMA))
    scores = dict(score_toxicity(docs, model).select("doc_id", "score").collect())
    assert (
        np.mean([(scores[doc_id] >= 0.5) == label for doc_id, label in labels[8_000:]])
        >= 0.97
    )


@pytest.mark.parametrize(("train", "score"), CLASSIFIERS)
def test_edge_case_scores_depend_only_on_text(spark, train, score):
    rng = random.Random(2)
    rows = [
        (n, random_text(rng, 60, 50) if n % 2 else "$$$ zzz ### " * (n + 5))
        for n in range(40)
    ]
    labels = [(n, n % 2) for n in range(40)] + [
        (None, 1),
        (41, None),
        (42, 1),
        (43, 0),
        (99, 7),
    ]
    edge_cases = [
        (None, rows[1][1]),
        (1, rows[1][1]),
        (41, random_text(rng, 200_000, 50)),
    ]
    edge_cases += [(42, None), (43, "")]
    docs = documents(spark, rows + edge_cases, "score", "label", "terms")
    scored_df = score(docs, model := train(docs, make_df(spark, labels, LABELS_SCHEMA)))
    assert scored_df.columns == docs.columns
    counts = row_counts(scored_df, "doc_id", "score")
    scores = dict(counts.keys())
    assert counts.total() == 45 and len(scores) == len(counts) == 44
    assert scores[None] == scores[1] > 0.7 and scores[41] > 0.7 and scores[0] < 0.3
    assert 0 <= scores[42] == scores[43] <= 1
    assert score(docs.limit(0), model).count() == 0


@pytest.mark.parametrize(
    ("classifier", "without_labels"), list(zip(CLASSIFIERS, (0, 1)))
)
def test_training_with_empty_or_single_class_labels(spark, classifier, without_labels):
    train, score = classifier
    docs = documents(spark, [(1, "some text")])
    opposite_label = 1 - without_labels
    for labels, expected in (
        ([], without_labels),
        ([(1, opposite_label)], opposite_label),
    ):
        model = train(docs, make_df(spark, labels, LABELS_SCHEMA))
        assert score(docs, model).first().score == pytest.approx(expected, abs=1e-3)


def test_quality_filter_drops_empty_texts_and_preserves_columns(spark):
    docs = documents(spark, [(1, "text"), (1, "text"), (2, ""), (None, None)], "score")
    filtered_df = drop_low_quality(
        docs, train_quality_model(docs, make_df(spark, [], LABELS_SCHEMA))
    )
    assert row_counts(filtered_df, "doc_id", "score") == {(1, "score"): 2}


def test_training_sample_is_bounded_and_excludes_conflicting_labels(spark):
    rows = [(n, f"text {n:05}") for n in range(100)] + [(1, "z"), (100, "text 00002")]
    docs = documents(spark, rows)
    labels = make_df(
        spark, [(n, 1) for n in range(200)] + [(0, 0), (1, 1)], LABELS_SCHEMA
    )
    with Scratch(spark) as scratch:
        full_sample = row_counts(
            sample_labelled_texts(docs, labels, 1_000, 10_000, scratch), "text", "label"
        )
        assert full_sample == {(f"text {n:05}", 1): 1 for n in range(1, 100)}
        assert sample_labelled_texts(docs, labels, 20, 10_000, scratch).count() <= 20
        assert sample_labelled_texts(docs, labels, 1_000, 305, scratch).count() == 30


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(3)
    scores = rng.normal(size=(20_000, 1)) / 100
    calibration = fit_platt_scaling(
        scores, rng.random(20_000) < sigmoid(300 * scores[:, 0] - 1)
    )
    assert (*calibration.slopes, calibration.intercept) == pytest.approx(
        (300, -1), rel=0.05
    )
