"""Tests that lines are kept only in the first document containing them, regardless of batching."""

import random
from collections import Counter

import pytest

from chartlake.errors import MissingInputError
from chartlake.llm.line_dedup import (
    SortedRunStore,
    drop_repeated_lines,
    drop_seen_lines,
)
from chartlake.llm.queries import deduplicated_lines
from tests.llm.support import assert_matches_duckdb, row_counts, documents
from tests.support.results import get_physical_plan


def reference_line_dedup(docs):
    first_doc_by_line = {}
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is None, doc[0])):
        lines, kept_lines = (text or "").split("\n"), []
        for line in lines:
            key = line.encode().strip().lower().decode()
            if len(key) < 10 or first_doc_by_line.setdefault(key, doc_id) == doc_id:
                kept_lines.append(line)
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def test_edge_case_rows(spark):
    cases = [
        (5, "Shared line\nshort\nshared LINE", "Shared line\nshort\nshared LINE", 3, 0),
        (
            7,
            "\t shared line\r\nshort\n\nown line of seven\n",
            "short\n\nown line of seven\n",
            5,
            1,
        ),
        (7, "own line of seven", "own line of seven", 1, 0),
        (8, "shared line", "", 1, 1),
        (8, "shared line", "", 1, 1),
        (9, "ÉÉÉÉÉÉÉÉÉÉ\n😀😀😀😀😀😀😀😀😀", "ÉÉÉÉÉÉÉÉÉÉ\n😀😀😀😀😀😀😀😀😀", 2, 0),
        (
            10,
            "éééééééééé\n😀😀😀😀😀😀😀😀😀\nÉÉÉÉÉÉÉÉÉÉ",
            "éééééééééé\n😀😀😀😀😀😀😀😀😀",
            3,
            1,
        ),
        (11, "shared line\n" * 50_000 + "end", "end", 50_001, 50_000),
        (None, "shared line\nline without an id", "line without an id", 2, 1),
        (None, "line without an id", "line without an id", 1, 0),
        (1, None, None, 1, 0),
        (2, "", "", 1, 0),
    ]
    docs = documents(spark, [case[:2] for case in cases], "n_lines")
    deduped_df = drop_repeated_lines(docs, counts=True)
    assert deduped_df.columns == [*docs.columns, "n_dropped"]
    actual = row_counts(deduped_df, "doc_id", "text", "n_lines", "n_dropped", "dropped")
    assert actual == Counter(
        (doc_id, *expected, "dropped") for doc_id, _, *expected in cases
    )


@pytest.mark.parametrize(("batches", "fanout"), [(1, 2), (5, 2), (4, 3)])
def test_batching_does_not_change_the_result(spark, as_if_large, batches, fanout):
    rng = random.Random(batches)
    lines = ["the commonest line"] * 100 + [f"line number {i}" for i in range(200)]
    docs = [
        (rng.randrange(-50, 50), "\n".join(rng.choices(lines, k=5))) for _ in range(90)
    ]
    deduped_df = drop_repeated_lines(
        documents(spark, docs), batches=batches, fanout=fanout, counts=True
    )
    assert row_counts(deduped_df, "doc_id", "text", "n_lines", "n_dropped") == Counter(
        reference_line_dedup(docs)
    )


def test_incremental_dedup_compacts_runs_and_supports_replay(
    spark, tmp_path, as_if_large
):
    def process_batch(batch_id):
        text = "\n".join(f"line of batch {i}" for i in range(batch_id + 1))
        run_store = SortedRunStore(spark, str(tmp_path / "line runs"))
        return (
            drop_seen_lines(documents(spark, [(-batch_id, text)]), run_store, batch_id)
            .first()
            .text
        )

    assert [process_batch(batch_id) for batch_id in (0, 1, 2, 1)] == [
        f"line of batch {n}" for n in (0, 1, 2, 1)
    ]
    compacted_df, latest_df = SortedRunStore(
        spark, str(tmp_path / "line runs")
    ).runs_before(3)
    assert (compacted_df.count(), latest_df.count()) == (2, 1)
    plan = get_physical_plan(
        latest_df.join(compacted_df, ["hash_high", "hash_low"], "left_anti")
    )
    assert "SortMergeJoin" in plan and "Exchange" not in plan and "Sort (" not in plan
    with pytest.raises(MissingInputError):
        process_batch(4)


def test_empty_corpus(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_query_matches_duckdb(spark, sample_data):
    assert_matches_duckdb(spark, deduplicated_lines, sample_data / "sf0.01")
