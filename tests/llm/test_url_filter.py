"""Tests for URL filter rules and the trained classifier. All URLs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from chartlake.llm.queries import URL_RULES, url_verdicts
from chartlake.llm.url_filter import classify_urls, train_url_model
from tests.llm.support import row_counts, make_df, read_table_rows
from tests.support.results import get_physical_plan

LABELLED_SCHEMA = "url string, verdict string"


@pytest.fixture(scope="module")
def allow_all(spark):
    return train_url_model(make_df(spark, [], LABELLED_SCHEMA))


def test_longest_matching_rule_takes_precedence(spark, allow_all):
    cases = [
        (
            "http://Example.COM/en/a?x=/y",
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        (
            "x://a.www.example.com/en/#",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("x://net/es/\nb://c", "net", "/es/\nb://c", "net/es/", "block"),
        ("http://example.com?q=/en/", "example.com", "", None, "allow"),
        ("http://É.net:80/fr/", "É.net:80", "/fr/", None, "allow"),
        ("example.net/fr/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = make_df(spark, [case[:1] for case in cases], "url string")
    name_collision_df = pages_df.withColumns(
        dict.fromkeys(["host", "rule", "verdict", "grams"], F.lit(7))
    )
    classified_df = classify_urls(name_collision_df, allow_all, URL_RULES)
    assert sorted(
        row_counts(classified_df, "url", "host", "path", "rule", "verdict").elements(),
        key=repr,
    ) == (sorted(cases, key=repr))
    assert row_counts(classified_df, "grams") == {(7,): len(cases)}


def test_model_generalizes_to_unseen_urls(spark):
    rng = random.Random(1)
    words_by_verdict = {
        "block": ["casino", "poker", "pills", "jackpot", "betting", "loans"],
        "allow": ["library", "garden", "physics", "recipes", "museum", "weather"],
    }
    rows = [
        ("https://{}-{}{}.example/{}/{}".format(*rng.choices(words, k=4), i), verdict)
        for i in range(250)
        for verdict, words in words_by_verdict.items()
    ]
    model = train_url_model(
        make_df(spark, [*rows[:300], (None, "block"), ("a", None)], LABELLED_SCHEMA)
    )
    long_url = ("https://a.example/" + "é/casino/poker" * 10_000, "block")
    holdout_df = make_df(spark, [*rows[300:], long_url], "url string, truth string")
    assert classify_urls(holdout_df, model).filter("verdict != truth").count() == 0


def test_single_class_training_data_yields_constant_prediction(spark):
    model = train_url_model(
        make_df(spark, [("http://a.example/", "block")], LABELLED_SCHEMA)
    )
    pages_df = make_df(spark, [("http://b.example/",), (None,)], "url string")
    assert row_counts(classify_urls(pages_df, model), "verdict") == {("block",): 2}
    assert classify_urls(pages_df.limit(0), model).count() == 0


def test_classifies_every_page_without_python_udfs_or_shuffles(spark, sample_data):
    classified_df = url_verdicts(spark, str(sample_data / "sf0.01"))
    assert not any(
        term in get_physical_plan(classified_df)
        for term in ("Python", "Exchange", "html")
    )
    rows = classified_df.collect()
    assert len(rows) == len(read_table_rows(sample_data / "sf0.01", "pages", "page_id"))
    assert {row.verdict for row in rows if row.rule is None} == {"allow", "block"}
    assert all(
        (row.block_score >= 0.5) == (row.verdict == "block") for row in rows if row.rule
    )
