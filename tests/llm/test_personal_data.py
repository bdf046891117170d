"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chartlake.llm.personal_data.detection import (
    find_personal_data,
    redact_personal_data,
    train_span_model,
)
from chartlake.llm.personal_data.examples import generate_synthetic_annotations
from chartlake.llm.queries import personal_data_spans
from tests.llm.support import row_counts, documents, read_table_rows
from tests.support.results import get_physical_plan

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(generate_synthetic_annotations(spark))


def test_strict_spans_match_reference_patterns(spark, model):
    rng = random.Random(1)
    fragments = [
        *"@@...+ -_(1é😀\n",
        "ab",
        "a@b.c",
        "0",
        "255",
        "256",
        "1.2.3",
        "4111111111111111",
    ]
    fragments += ["+1 (212) 555-0100", "3782 822463 10005"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3_000)]
    for row in find_personal_data(documents(spark, enumerate(texts)), model).collect():
        assert [
            span[:3] for span in row.spans if span.is_strict
        ] == reference_pii_spans(row.text)
        assert [span.start for span in row.spans] == sorted(
            span.start for span in row.spans
        )


def test_redacts_loose_formats_without_false_positives(spark, model):
    redactions = {
        "Ring (415) 555-0134 or 415.555.0199 tonight": "Ring [PHONE] or [PHONE] tonight",
        "Phone: 4155550134": "Phone: [PHONE]",
        "Ask pat.q [at] nowhere [dot] org.": "Ask [EMAIL].",
        "It was 078-05-1120, I think": "It was [NATIONAL_ID], I think",
        "Pay to DE89 3704 0044 0532 0130 00 soon": "Pay to [IBAN] soon",
        "They were born on 1984-03-12.": "They were born on [BIRTH_DATE].",
        "From 2001:db8:85a3::8a2e:370:7334 again": "From [IP] again",
        "+1 (269) 555-0196 4111111111111111": "[PHONE] [CARD]",
        "\ufeff😀 x@192.0.2.1 é\ufeff 192.0.2.7": "\ufeff😀 [EMAIL] é\ufeff [IP]",
    }
    non_pii_texts = [
        "Order 4155550134 was published 1984-03-12 at 10:30:15.",
        "ISBN 978-3-16-148410-0 costs 1 250 000 € in 1990-1995.",
        "We looked at it. Then at that, and at 3.14159265 or 4111111111111112.",
        "",
        None,
    ]
    texts = [*redactions, *non_pii_texts] * 2
    docs = documents(
        spark, [(None, text) for text in texts], "spans", "strict", "loose"
    )
    result_df = redact_personal_data(docs, model)
    assert result_df.columns == docs.columns
    assert row_counts(result_df, "text") == Counter(
        (text,) for text in [*redactions.values(), *non_pii_texts] * 2
    )


def test_context_keyword_applies_beyond_first_number(spark, model):
    redactions = {
        "Phone: 4155550134, 4155550199": "Phone: [PHONE], [PHONE]",
        "😀é " * 20
        + "Fax 4155550134 or 4155550199.": "😀é " * 20
        + "Fax [PHONE] or [PHONE].",
        "Order: 4155550134, 4155550199": "Order: 4155550134, 4155550199",
    }
    result_df = redact_personal_data(documents(spark, enumerate(redactions)), model)
    assert dict(result_df.select("doc_id", "text").collect()) == dict(
        enumerate(redactions.values())
    )


def test_precision_and_recall_on_unseen_sentences(spark, model):
    held_out_df = generate_synthetic_annotations(
        spark, 2_000, seed=1
    ).withColumnRenamed("spans", "truth")
    rows = list(enumerate(find_personal_data(held_out_df, model).collect()))
    true_spans = {(i, *span) for i, row in rows for span in row.truth}
    predicted_spans = {
        (i, *span[:3]): span.is_strict for i, row in rows for span in row.spans
    }
    loose_spans = {span for span, is_strict in predicted_spans.items() if not is_strict}
    assert len(true_spans & predicted_spans.keys()) >= 0.95 * len(true_spans)
    assert len(true_spans & loose_spans) >= 0.95 * len(loose_spans) and len(
        loose_spans
    ) > 0.5 * len(true_spans)


def test_long_character_runs_and_many_spans(spark, model):
    texts = [
        "a" * 200_000 + " @.x",
        "1 " * 100_000,
        "7" * 200_000,
        "a@b" + ".c" * 100_000,
    ]
    texts += ["é 192.0.2.1, " * 10_000]
    result_df = redact_personal_data(documents(spark, enumerate(texts)), model)
    expected = [*texts[:3], "[EMAIL]", "é [IP], " * 10_000]
    assert [
        text for _, text in sorted(result_df.select("doc_id", "text").collect())
    ] == expected


def test_finds_only_strict_spans_without_annotations(spark):
    model = train_span_model(generate_synthetic_annotations(spark, 0))
    result_df = find_personal_data(
        documents(spark, [(1, "a@b.c (415) 555-0134")]), model
    )
    assert result_df.select(F.col("spans.kind")).first()[0] == ["email"]
    assert find_personal_data(documents(spark, []), model).count() == 0


def test_query_matches_reference_without_python_udfs_or_shuffle(spark, sample_data):
    result_df = personal_data_spans(spark, str(sample_data / "sf0.01"))
    assert not any(
        operator in get_physical_plan(result_df) for operator in ("Python", "Exchange")
    )
    texts = dict(read_table_rows(sample_data / "sf0.01", "documents", "doc_id", "text"))
    for row in result_df.collect():
        spans = reference_pii_spans(texts.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and (
            spans or not row.spans
        )
    assert not texts
