"""Tests that winnowing matches a brute-force comparison of every window."""

import random
import re
from collections import Counter

import pytest

from chartlake.llm.decontamination import drop_contaminated, find_contamination
from chartlake.llm.queries import benchmark_contamination
from tests.llm.support import (
    assert_matches_duckdb,
    row_counts,
    documents,
    make_df,
    random_text,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text):
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_contamination(docs, items, window=13):
    for doc_id, text in docs:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for item_id, item_text in items:
            item_words = split_words(item_text)
            size = min(window, len(item_words))
            ngrams = {
                item_words[i : i + size]
                for i in range(len(item_words) - size + 1)
                if size
            }
            for i in range(len(words) - size + 1):
                if words[i : i + size] in ngrams:
                    hit_positions.update(range(i, i + size))
                    matched_ids.add(item_id)
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), frozenset(hit_positions), tuple(
            sorted(matched_ids - {None})
        ), is_contaminated


def collect_contamination(spark, docs, items, **options):
    tables = documents(spark, docs, "n_hit"), make_df(spark, items, ITEMS_SCHEMA)
    result_df = find_contamination(*tables, **options)
    for row in result_df.collect():
        hit_positions = frozenset(
            i for span in row.spans for i in range(span.start, span.end)
        )
        assert len(hit_positions) == row.n_hit
        yield row.doc_id, row.n_words, hit_positions, tuple(
            row.item_ids
        ), row.contaminated


def test_edge_case_rows_and_window_boundaries(spark):
    rng = random.Random(1)
    item_words = [f"item{i}" for i in range(30)]
    window_text = " ".join(item_words[5:18])
    items = [
        (10, " ".join(item_words)),
        (10, window_text),
        (9, window_text),
        (None, "Étoile d'or"),
        (3, "?!"),
    ]
    items += [(4, None), (5, "solo")]
    docs = [
        (1, window_text.upper().replace(" ", "_\n-")),
        (2, " ".join(item_words[5:17])),
        (3, f"{random_text(rng, 247)} {window_text}"),
        (4, f"{random_text(rng, 248)} {window_text}"),
        (5, f"{random_text(rng, 60_000)} {' '.join(item_words)}"),
        (6, "étoile d or, Étoile D'OR"),
        (6, "a solo"),
        (6, "a solo"),
        (7, " ".join(item_words[:7])),
        (8, " ".join(item_words[7:14])),
        (None, "solo"),
        (9, None),
        (10, ""),
    ]
    actual = Counter(collect_contamination(spark, docs, items))
    assert actual == Counter(reference_contamination(docs, items))
    assert {row[0] for row in actual if row[-1]} == {1, 3, 6, None}


@pytest.mark.parametrize(("window", "gram"), [(13, 8), (6, 2)])
def test_repetitive_texts_with_tied_hashes(spark, as_if_large, window, gram):
    rng = random.Random(window)
    items = [(n, random_text(rng, rng.randrange(5, 40), 2)) for n in range(12)] + [
        (12, "w0 " * 30)
    ]
    docs = [(n, random_text(rng, rng.randrange(150), 2)) for n in range(60)] + [
        (60, "w0 " * 200)
    ]
    actual = Counter(
        collect_contamination(spark, docs, items, window=window, gram=gram)
    )
    assert actual == Counter(reference_contamination(docs, items, window))


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = documents(
        spark, [(1, "a test item"), (1, "clean"), (None, "A test item"), (None, None)]
    )
    items = make_df(spark, [(1, "test item")], ITEMS_SCHEMA)
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    expected = {(1, "clean", "row_key"): 1, (None, None, "row_key"): 1}
    assert row_counts(clean_df, "doc_id", "text", "row_key") == expected
    assert drop_contaminated(docs, items.limit(0)).count() == 4
    assert drop_contaminated(docs.limit(0), items).count() == 0


def test_query_matches_duckdb(spark, sample_data):
    assert_matches_duckdb(spark, benchmark_contamination, sample_data / "sf0.01")
