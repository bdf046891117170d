"""Candidate PII span detection and feature extraction for the classifier.

All patterns run in time linear in the text length. Repeated groups use possessive or bounded
quantifiers, because Java's regex engine otherwise recurses once per repetition.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlake.functions.arrays import bind_once, prefix_scan

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "birth_date")

# Context keywords that precede each kind of PII, in English, German, French and Spanish.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "courriel", "correo"),
    "ip": (
        "ip",
        "ipv6",
        "host",
        "client",
        "logged in from",
        "address",
        "adresse",
        "dirección",
    ),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": (
        "ssn",
        "social security",
        "national id",
        "tax id",
        "steuer-id",
        "nif",
    ),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "birth_date": (
        "born",
        "birth",
        "birthday",
        "dob",
        "geboren",
        "naissance",
        "nacimiento",
    ),
}

# Preceding keywords and trailing units that suggest a number is not PII.
NON_PERSONAL_CUES = (
    *(
        "version",
        "release",
        "build",
        "order",
        "invoice",
        "isbn",
        "serial",
        "part",
        "model",
        "sku",
    ),
    *(
        "total",
        "price",
        "page",
        "pages",
        "section",
        "published",
        "updated",
        "timestamp",
        "visit",
    ),
    *("bestellung", "rechnung", "commande", "facture", "pedido", "factura"),
)
UNITS = (
    "€",
    "$",
    "%",
    "usd",
    "eur",
    "km",
    "kg",
    "ms",
    "bytes",
    "views",
    "people",
    "units",
)

_CONTEXT_CHARS = 32
_AT = r"(?: ?[\[({]at[\])}] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[({](?:dot|\.)[\])}] ?| dot |\.)"
_NUMBER_START = r"(?<![0-9A-Za-z])(?<![0-9][.,/-])"
_NUMBER_END = r"(?![0-9A-Za-z]|[.,/-][0-9])"

# UTF-32 is fixed-width, so substrings can be sliced by offset without scanning from the start.
_CODE_POINT_BYTES = 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"

# Cheap prefilters that skip most patterns for most texts. No pattern matches without its trigger.
_TRIGGERS = {
    "at_sign": lambda text: text.contains("@"),
    "colon": lambda text: text.contains(":"),
    "digit": lambda text: text.rlike("[0-9]"),
    "inner_dot": lambda text: text.rlike(
        r"(?i)[.d](?:(?<=\.)[\w\])}-]|(?<=d)ot[ \])}])"
    ),
}


@dataclass(frozen=True)
class CandidateGenerator:
    """A pattern whose leftmost, non-overlapping matches are candidates if they pass ``check``."""

    kind: str
    trigger: str
    pattern: str
    check: Callable[[Column], Column] | None = None


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _largest_number(value: Column) -> Column:
    return F.array_max(
        F.regexp_extract_all(value, F.lit("[0-9]+"), 0).cast("array<double>")
    )


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        code = F.ascii(char)
        with_letter = remainder * 100 + code - ord("A") + 10
        with_digit = remainder * 10 + code - ord("0")
        return F.when(code >= ord("A"), with_letter).otherwise(with_digit) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


# High-precision patterns whose matches are always treated as PII.
STRICT_GENERATORS = (
    CandidateGenerator(
        "email",
        "at_sign",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip",
        "digit",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: _largest_number(value) <= 255,
    ),
    CandidateGenerator(
        "card",
        "digit",
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: F.length(_extract_digits(value)).between(14, 19)
        & _passes_luhn(value),
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
)


def _number(kind: str, pattern: str) -> CandidateGenerator:
    """Build a generator for numbers that are not part of a longer word or number."""
    return CandidateGenerator(
        kind, "digit", f"(?=[0-9+(]){_NUMBER_START}(?:{pattern}){_NUMBER_END}"
    )


# High-recall patterns that may overlap and rely on the classifier to reject false positives.
LOOSE_GENERATORS = (
    CandidateGenerator(
        "email",
        "inner_dot",
        rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,6}}",
    ),
    CandidateGenerator(
        "ip", "colon", r"(?i)(?<![\w:])[0-9a-f]{1,4}+(?:::?[0-9a-f]{1,4}+){2,7}(?!:?\w)"
    ),
    _number("ip", rf"(?i)[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}"),
    _number("card", r"[0-9]{12,19}"),
    _number(
        "card",
        r"[0-9]{4}([ .-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{1,4}|[0-9]{6}\1[0-9]{4,5})",
    ),
    _number(
        "phone", r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
    ),
    _number(
        "phone",
        r"(?=(?:[ ()./+-]{0,2}[0-9]){7})(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{1,5}\) ?)?"
        r"[0-9]{1,12}(?:[ ./-][0-9]{2,8}){0,4}",
    ),
    _number("national_id", r"[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}"),
    CandidateGenerator(
        "iban",
        "digit",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    _number(
        "birth_date",
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([./-])[0-9]{1,2}\1[0-9]{4}",
    ),
)


def find_candidate_spans(
    text: Column, generators: Sequence[CandidateGenerator]
) -> Column:
    """Return the spans (``kind, start, end, value``) matched by the given generators.

    Offsets are zero-based and measured in code points; ``end`` is exclusive.
    """

    def run_generators(trigger_flags: Column) -> Column:
        matches = F.array(
            *(
                F.when(trigger_flags[gen.trigger], _find_matches(text, gen))
                for gen in generators
            )
        )
        return F.flatten(F.filter(matches, lambda spans: spans.isNotNull()))

    triggers = sorted({gen.trigger for gen in generators})
    return bind_once(
        F.struct(*(_TRIGGERS[name](text).alias(name) for name in triggers)),
        run_generators,
    )


def with_context(text: Column, spans: Column) -> Column:
    """Add the text immediately ``before`` and ``after`` each span; it may include other spans."""

    def add_context_to_spans(span_array: Column, code_points: Column) -> Column:
        def add_context(span: Column) -> Column:
            context_start = F.greatest(span["start"] - _CONTEXT_CHARS, F.lit(0))
            before = text_between(code_points, context_start, span["start"])
            after = text_between(code_points, span["end"], span["end"] + _CONTEXT_CHARS)
            return span.withField("before", before).withField("after", after)

        return F.transform(span_array, add_context)

    def encode_and_add_context(span_array: Column) -> Column:
        code_points = F.when(F.size(span_array) > 0, F.encode(text, "UTF-32"))
        return bind_once(
            code_points, lambda encoded: add_context_to_spans(span_array, encoded)
        )

    return bind_once(spans, encode_and_add_context)


def text_between(code_points: Column, start: Column, end: Column) -> Column:
    """Return the substring ``[start, end)`` of UTF-32 encoded text."""
    num_bytes = F.greatest(end - start, F.lit(0)) * _CODE_POINT_BYTES
    byte_slice = F.substr(code_points, start * _CODE_POINT_BYTES + 1, num_bytes)
    return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")


def features(span: Column) -> Column:
    """Encode the format and context of a ``with_context`` span as an array of small integers."""
    kind = span["kind"]
    value = span["value"]
    before = span["before"]
    numbers = F.regexp_extract_all(value, F.lit("[0-9]+"), 0)
    has_kind_cue = F.coalesce(
        *(F.when(kind == k, before.rlike(_build_cue_pattern(CUES[k]))) for k in KINDS)
    )
    count_patterns = (
        "[0-9]",
        "[A-Za-z]",
        " ",
        r"\.",
        "-",
        ":",
        "/",
        r"[\[({]",
        "@",
        r"(?i)\bdot\b",
    )
    feature_cols = [
        *(kind == k for k in KINDS),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in count_patterns),
        F.size(numbers),
        *(F.length(F.try_element_at(numbers, F.lit(index))) for index in (1, 2, -1)),
        F.when(F.ascii(value) <= ord("9"), F.ascii(value)),
        _largest_number(value) <= 255,
        F.when(kind == "card", _passes_luhn(value)).when(
            kind == "iban", _passes_mod_97(value)
        ),
        value.contains("::"),
        value.rlike(r"(?i)\b(?:com|org|net|edu|gov|info|io|co|uk|de|fr|es)$"),
        has_kind_cue,
        before.rlike(_build_cue_pattern(NON_PERSONAL_CUES) + r"|[$€£#] ?$"),
        span["after"].rlike(
            rf"(?i)^ ?(?:{'|'.join(map(re.escape, UNITS))})(?!\p{{L}})"
        ),
    ]
    return F.array(
        *(F.coalesce(feature.cast("int"), F.lit(0)) for feature in feature_cols)
    )


def _build_cue_pattern(cues: Iterable[str]) -> str:
    """Build a regex matching text that ends with a cue followed by at most three words."""
    return rf"(?iu)(?<!\p{{L}})(?:{'|'.join(cues)})(?:\P{{L}}+\p{{L}}+){{0,3}}\P{{L}}*$"


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return the generator's spans, or null if its pattern does not match.

    Offsets are the cumulative lengths of the matches and the gaps between them.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            return F.struct(
                F.lit(generator.kind).alias("kind"),
                (end - F.length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
            )

        lengths = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(prefix_scan(lengths, lambda a, b: a + b), build_span)

    def build_spans_if_matched(values: Column) -> Column:
        gaps = F.split(text, generator.pattern)
        return F.when(
            F.size(values) > 0,
            bind_once(gaps, lambda bound_gaps: build_spans(values, bound_gaps)),
        )

    spans = bind_once(
        F.regexp_extract_all(text, F.lit(generator.pattern), 0), build_spans_if_matched
    )
    if generator.check:
        return F.filter(spans, lambda span: generator.check(span["value"]))
    return spans
