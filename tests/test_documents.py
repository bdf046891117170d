"""Tests for extracting fields from JSON strings. The malformed documents are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from chartlake.functions import documents
from chartlake.functions.documents import Field
from chartlake.operators.frames import literal_frame
from tests.support.results import get_physical_plan, collect_sorted_rows

INVALID_JSON_OBJECTS = [
    "",
    "  ",
    "[]",
    "null",
    '"text"',
    '[{"a": "x"}]',
    '{"a": "x"',
    '{"a": "x",}',
    '{"a": "x"} trailing',
    '{"a": "x"}{"a": "x"}',
    '{"a": "x"},{"a": "x"}',
    '{"a": "x"}]',
    '{"a": "x"}]}',
    '{"a": "y"}],"items":[{"a": "x"}',
    '{"a": "x"},{"_end":""}]} junk',
    '{"a": "x"},"_end"] junk',
    "{'a': 'x'}",
    '{a: "x"}',
    '{"a": "x", "b": NaN}',
    '{"a": "x", "b": 01}',
    '{"a": "x", "b": "raw\ttab"}',
    '{"a": "x" /* remark */}',
]


@pytest.fixture
def texts(spark):
    return lambda *values: literal_frame(
        spark, [(value,) for value in values], "json string"
    )


@pytest.fixture
def assert_reads(texts):
    def check(field: Field, expected: dict) -> None:
        result_df = documents.with_fields(texts(*expected), "json", value=field)
        assert dict(collect_sorted_rows(result_df)) == expected

    return check


def test_text_resolves_path_only_through_matching_json_types(assert_reads):
    expected = {
        '{"a": [{"b": "first"}, {"b": "second"}]}': "first",
        '{"a": [{"b": " \\u00e9\\"\\n"}]}': ' é"\n',
        '{"a": [{"b": ""}]}': "",
        '{"a": [{"b": 140}]}': "140",
        '{"a": [{"b": [true]}]}': "[true]",
        '{"a": [{"b": null}]}': None,
        '{"a": [{"B": "x"}]}': None,
        '{"A": [{"b": "x"}]}': None,
        '{"a": {"b": "x"}}': None,
        '{"a": ["b"]}': None,
        '{"a": []}': None,
        "{}": None,
    }
    assert_reads(documents.text("a[0].b"), expected)


def test_duplicate_keys_use_last_value(assert_reads):
    assert_reads(
        documents.text("a"),
        {'{"a": "1", "a": "2"}': "2", '{"a": "1", "a": null}': None},
    )
    nested = {'{"a": {"b": "1", "b": "2"}}': "2", '{"a": {"b": "1"}, "a": {}}': None}
    assert_reads(documents.text("a.b"), nested)


def test_parsing_requires_single_strict_json_object(assert_reads, texts):
    padded = ' \t{"a": "x"}\r\n'
    assert_reads(
        documents.is_object(),
        dict.fromkeys(INVALID_JSON_OBJECTS, False) | {padded: True},
    )
    assert_reads(
        documents.text("a"), dict.fromkeys(INVALID_JSON_OBJECTS) | {padded: "x"}
    )
    valid_df = texts(padded, *INVALID_JSON_OBJECTS).filter(
        documents.parse_json_object("json").isNotNull()
    )
    assert collect_sorted_rows(valid_df) == [(padded,)]


def test_json_text_preserves_quotes_and_distinguishes_null_from_missing(assert_reads):
    expected = {
        '{"a": "Sm"}': '"Sm"',
        '{"a": "\\u00e9\\/\\"\\\\\\t"}': '"é/\\"\\\\\\t"',
        '{"a": null}': "null",
        "{}": None,
    }
    assert_reads(documents.json_text("a"), expected)


def test_number_returns_null_for_non_numeric_json_types(assert_reads):
    values = {"72": 72.0, "-0.50": -0.5, "1e2": 100.0, "1" + "0" * 40: 1e40}
    values |= dict.fromkeys(['"72"', '"<72"', "true", "null", "[72]", '{"value": 72}'])
    assert_reads(
        documents.number("a"), {f'{{"a": {text}}}': n for text, n in values.items()}
    )


def test_stored_version_requires_one_to_eighteen_digits(assert_reads):
    versions = {
        "7": 7,
        "007": 7,
        "9" * 18: 10**18 - 1,
        "9" * 19: 0,
        "-1": 0,
        "7\n": 0,
        None: 0,
    }
    expected = {
        json.dumps({"meta": {"versionId": text}}): n for text, n in versions.items()
    }
    assert_reads(documents.stored_version(), expected)


def test_extracts_fields_after_large_attachment(spark):
    attachment = F.repeat(F.lit("QUJD"), 6_000_000)
    large_json = F.concat(
        F.lit('{"data": "'), attachment, F.lit('", "code": {"text": "end"}}')
    )
    df = spark.range(1).select(F.when(F.col("id") == 0, large_json).alias("json"))
    result_df = documents.with_fields(df, "json", code=documents.text("code.text"))
    assert collect_sorted_rows(result_df, "code") == [("end",)]


def test_prefilter_matches_literal_and_escaped_strings(texts):
    matching_docs = ['{"code": "2093-3"}', '{"code": "2093\\u002d3"}']
    result_df = texts(*matching_docs, '{"code": "2089-1"}').filter(
        documents.may_hold("json", "2093-3")
    )
    assert collect_sorted_rows(result_df) == [(text,) for text in matching_docs]


def test_kind_identifies_each_json_type(texts):
    values_by_type = {
        "object": {},
        "array": [],
        "string": "1",
        "number": 1,
        "boolean": False,
    }
    fields_df = texts(json.dumps(values_by_type | {"null": None})).select(
        F.explode(documents.parse_json_object("json"))
    )
    actual = collect_sorted_rows(fields_df.select("key", documents.kind("value")))
    assert actual == [
        (json_type, json_type) for json_type in sorted([*values_by_type, "null"])
    ]


def test_fingerprints_match_if_and_only_if_json_values_are_equal(texts):
    groups = [
        [
            '{"a":2.5,"b":"é"}',
            ' { "b" : "\\u00e9", "a" : 2.50 } ',
            '{"a":0,"b":"é","a":25e-1}',
        ],
        ['{"a":[100]}', '{"a":[100.0]}', '{"a":[1e2]}'],
        ['{"a":0.0000001}', '{"a":1E-7}'],
        ['{"a":"[100.0]"}'],
        ['{"a":"[100]"}'],
        ['{"a":[1,2]}'],
        ['{"a":[2,1]}'],
        ['{"A":[2,1]}'],
        ['{"a":12345678901234567890.1}'],
        ['{"a":12345678901234567890.2}'],
        ['{"a":null}'],
        ["{}"],
        ["{} trailing"],
        ["{cut"],
    ]
    df = texts(*[document for group in groups for document in group])
    grouped_df = df.groupBy(documents.fingerprint("json")).agg(F.collect_list("json"))
    assert sorted(sorted(group) for _, group in grouped_df.collect()) == sorted(
        map(sorted, groups)
    )


def test_filtering_on_extracted_fields_parses_once(spark):
    df = spark.range(3).selectExpr("to_json(struct(id AS a, id AS b)) AS json")
    fields_df = documents.extract(
        df, "json", a=documents.text("a"), b=documents.number("b")
    )
    assert (
        get_physical_plan(fields_df.filter("a != '0' AND b > 1")).count("from_json(")
        == 1
    )
