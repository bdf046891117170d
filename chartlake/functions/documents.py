"""Typed access to JSON documents that are stored as text.

Callers declare the fields they need, and each document is parsed once for all of them::

    with_fields(rows, "resource", status=text("status"), value=number("valueQuantity.value"))

Only the top-level members referenced by the fields are decoded; the parser validates and skips the
rest, including large attachments. A field is null if the member is missing or a JSON null, if its
path traverses a value of the wrong type, or if the text is not exactly one strict JSON object.

Fields are rendered as SQL text, so the same declarations also define catalog views.
"""

import re
import secrets
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions import times
from chartlake.functions.arrays import bind_once
from chartlake.operators.frames import with_pushdown_barrier
from chartlake.session import configure

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    f"'maxStringLen', '{2**31 - 1}', 'columnNameOfCorruptRecord', 'broken')"
)

# Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is
# wrapped in an array followed by a sentinel, which only parses as expected after a single, complete
# value. The array's key and the sentinel are random, so no input can close the array and inject them.
_MARKER = f"_{secrets.token_hex(12)}"
_DOCUMENT_SQL = (
    f"CASE WHEN _parsed.broken IS NULL AND array_size(_parsed.{_MARKER}) = 2 "
    f"AND get(_parsed.{_MARKER}, 1)._end = '{_MARKER}' THEN get(_parsed.{_MARKER}, 0) END"
)
_JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"|-?\d[\d.E-]*+|[^"\d-]++'


@dataclass(frozen=True)
class Field:
    """The JSON value at ``path``, read as ``sql_type`` and transformed by the SQL ``template``."""

    path: str
    sql_type: str = "string"
    template: str = "{0}"

    @property
    def member(self) -> str:
        """The top-level member at which the path starts."""
        return re.match(r"\w*", self.path).group()


def text(path: str) -> Field:
    """Read a string unescaped, or any other value as its JSON text."""
    return Field(path)


def non_empty(path: str) -> Field:
    """Like ``text``, but treat the empty string as null."""
    return Field(path, template="nullif({0}, '')")


def json_text(path: str) -> Field:
    """Read any value as JSON text: strings keep their quotes, and JSON null is the text ``null``."""
    return Field(path, "variant", "to_json({0})")


def number(path: str) -> Field:
    """Read a JSON number as a double. Quoted numbers return null."""
    template = (
        "CASE WHEN schema_of_variant({0}) NOT IN ('STRING', 'BOOLEAN') "
        "THEN try_cast({0} AS double) END"
    )
    return Field(path, "variant", template)


def instant(path: str) -> Field:
    """Read an ISO 8601 time as a timestamp, or null if invalid."""
    return Field(path, template=times.INSTANT_TEMPLATE)


def date(path: str) -> Field:
    """Read the date of an ISO 8601 time without time zone conversion, or null if invalid."""
    return Field(path, template=times.DATE_TEMPLATE)


def items(path: str) -> Field:
    """Read a JSON array as an array of variants."""
    return Field(path, "array<variant>")


def stored_version() -> Field:
    """Read a resource's version from ``meta.versionId``, or 0 unless it is 1 to 18 digits."""
    template = (
        r"CASE WHEN {0} RLIKE r'^\d{{1,18}}\z' THEN cast({0} AS bigint) ELSE 0L END"
    )
    return Field("meta.versionId", template=template)


def is_object() -> Field:
    """Check whether the text is exactly one strict JSON object."""
    return Field("", template="{0} IS NOT NULL")


def with_fields(rows: DataFrame, source: str, /, **fields: Field) -> DataFrame:
    """Add ``fields`` from the JSON text column ``source``, replacing columns with the same names.

    The result is a plain projection, so Catalyst prunes the parsing when no field is used. It
    also repeats the parsing in every filter on a field; ``extract`` prevents that.
    """
    configure(rows.sparkSession)
    passthrough_columns = [f"`{name}`" for name in rows.columns if name not in fields]
    parse_expr, field_exprs = _render_fields_sql(source, fields)
    document_expr = f"{_DOCUMENT_SQL} AS _document"
    return (
        rows.selectExpr("*", parse_expr)
        .selectExpr("*", document_expr)
        .selectExpr(*passthrough_columns, *field_exprs)
    )


def extract(rows: DataFrame, source: str, /, **fields: Field) -> DataFrame:
    """Like ``with_fields``, but parse exactly once. Use it for fields in filters or join keys."""
    return with_pushdown_barrier(with_fields(rows, source, **fields), *fields)


def select_fields_sql(relation: str, source: str, fields: dict[str, Field]) -> str:
    """Build the SQL statement that adds ``fields`` to a catalog table, as ``with_fields`` does."""
    parse_expr, field_exprs = _render_fields_sql(source, fields)
    subquery = f"SELECT *, {_DOCUMENT_SQL} AS _document FROM (SELECT *, {parse_expr} FROM {relation})"
    return f"SELECT * EXCEPT (_parsed, _document), {', '.join(field_exprs)} FROM ({subquery})"


def may_hold(source: str, *substrings: str) -> Column:
    """Build a cheap prefilter, false only if the JSON has none of ``substrings``, even escaped."""
    return reduce(
        or_, (F.col(source).contains(substring) for substring in (*substrings, "\\"))
    )


def variant_field(column_name: str, field: Field) -> Column:
    """Extract a field from the named variant column, such as an exploded ``items`` element."""
    value_expr = f"try_variant_get({column_name}, '$.{field.path}', '{field.sql_type}')"
    return F.expr(field.template.format(value_expr))


def variant_text(variant: Column | str, path: str) -> Column:
    """Extract the text at ``path`` from a variant expression, for use in higher-order functions."""
    return F.try_variant_get(variant, f"$.{path}", "string")


def members(variant: Column | str) -> Column:
    """Return an object's members as a map of variants, or null for any other type."""
    return F.try_variant_get(variant, "$", "map<string,variant>")


def elements(variant: Column | str) -> Column:
    """Return an array's elements as variants, or null for any other type."""
    return F.try_variant_get(variant, "$", "array<variant>")


def parse_json_value(source: str) -> Column:
    """Parse JSON text as a variant, with no string length limit; null unless exactly one value.

    An object over Spark's 128 MiB variant size limit fails the job instead of silently becoming null.
    """

    def unwrap_single_value(parsed: Column) -> Column:
        items = parsed[_MARKER]
        is_single = (F.array_size(items) == 2) & (
            variant_text(F.get(items, 1), "_end") == _MARKER
        )
        return F.when(parsed["broken"].isNull() & is_single, F.get(items, 0))

    validation_expr = _build_parse_sql(source, "struct<_end string>")
    is_valid = F.expr(
        f"exists(array({validation_expr}), _parsed -> {_DOCUMENT_SQL} IS NOT NULL)"
    )
    size_error = F.raise_error(
        F.concat(F.lit("too large to examine: "), F.left(source, F.lit(200)))
    )
    value = bind_once(F.expr(_build_parse_sql(source, "variant")), unwrap_single_value)
    return F.coalesce(value, F.when(is_valid, size_error).cast("variant"))


def parse_json_object(source: str) -> Column:
    """Parse JSON text into a map of its top-level members; null unless it is exactly one object."""
    return members(parse_json_value(source))


def kind(variant: Column | str) -> Column:
    """Return the JSON type of a variant: object, array, string, number, boolean or null."""
    variant_schema = F.schema_of_variant(variant)
    return (
        F.when(members(variant).isNotNull(), "object")
        .when(elements(variant).isNotNull(), "array")
        .when(variant_schema == "STRING", "string")
        .when(variant_schema == "BOOLEAN", "boolean")
        .when(variant_schema == "VOID", "null")
        .when(variant_schema.isNotNull(), "number")
    )


def fingerprint(source: str) -> Column:
    """Hash the canonical form of JSON text, so that equal values match regardless of formatting.

    Serializing a variant normalizes key order, whitespace, escapes and trailing zeros. Numbers
    written with an exponent are serialized as doubles (``100.0``, ``1.0E-7``) and then converted to
    plain decimal notation. This costs several times as much as parsing, so compare raw text first.
    Text that cannot be parsed is hashed as is.
    """
    decimal_format = F.lit("0." + "#" * 340)

    def normalize_number(token: Column) -> Column:
        formatted = F.call_function(
            "format_number", token.try_cast("double"), decimal_format
        )
        return F.when(token.rlike(r"^-?\d+\.(0\z|\d+E)"), formatted).otherwise(token)

    def canonicalize(serialized: Column) -> Column:
        tokens = F.transform(
            F.regexp_extract_all(serialized, F.lit(_JSON_TOKEN), 0), normalize_number
        )
        has_doubles = serialized.rlike(r"(\.0|E-?\d+)([],}]|$)")
        return F.when(has_doubles, F.array_join(tokens, "")).otherwise(serialized)

    canonical_json = bind_once(F.to_json(parse_json_value(source)), canonicalize)
    return F.unhex(F.sha2(F.coalesce(canonical_json, source), 256))


def _build_parse_sql(source: str, element_type: str) -> str:
    wrapped_json = (
        f"""concat('{{"{_MARKER}":[', `{source}`, ',{{"_end":"{_MARKER}"}}]}}')"""
    )
    return f"from_json({wrapped_json}, '{_MARKER} array<{element_type}>, broken string', {_STRICT_JSON_OPTIONS})"


def _render_fields_sql(source: str, fields: dict[str, Field]) -> tuple[str, list[str]]:
    """Return the SQL expression that parses ``source``, and those that extract each field."""
    path_fields = [field for field in fields.values() if field.path]
    variant_members = {
        f.member for f in path_fields if f.path != f.member or f.sql_type != "string"
    }
    member_types = {
        f.member: "variant" if f.member in variant_members else "string"
        for f in path_fields
    }
    members_ddl = "".join(
        f"`{member}` {sql_type}, " for member, sql_type in member_types.items()
    )

    def render_accessor(field: Field) -> str:
        if not field.path:
            return "_document"
        if field.member not in variant_members:
            return f"_document.`{field.member}`"
        subpath = field.path.removeprefix(field.member)
        return f"try_variant_get(_document.`{field.member}`, '${subpath}', '{field.sql_type}')"

    field_exprs = [
        f"{field.template.format(render_accessor(field))} AS `{name}`"
        for name, field in fields.items()
    ]
    return (
        f"{_build_parse_sql(source, f'struct<{members_ddl}_end string>')} AS _parsed",
        field_exprs,
    )
