"""Validate exported resources against the structure rules in ``structures``.

Resources are traversed breadth-first. Each level explodes objects into their members, joins them
to the static rule table, and keeps the violations and nested objects, all without a shuffle.
Contained resources are validated like top-level ones. Codes that need a terminology service are
not checked, and the only value-comparison invariants checked are period and range ordering.

The ``rule`` of a violation is one of ``malformed``, ``unknown_resource_type``,
``missing_element``, ``excluded_element``, ``unknown_element``, ``several_choices``,
``expected_list``, ``unexpected_list``, ``null_value``, ``empty_value``, ``wrong_kind``,
``bad_format``, ``code_not_allowed``, ``bad_reference`` and ``ends_before_start``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions import documents
from chartlake.ingest.screening import is_blank
from chartlake.operators.frames import (
    with_pushdown_barrier,
    literal_frame,
    repartition_small_scan,
    union_all,
)
from chartlake.quality import structures
from chartlake.sources.export import file_type
from chartlake.sources.scratch import materialize

_ORIGIN_COLUMNS = ["line_id", "file_name", "resource_type", "resource_id"]
_PRESENCE_RULES_SCHEMA = (
    "array<struct<element string, rule string, names array<string>, least bigint, most bigint, "
    "only_with string>>"
)

# This nesting depth covers nearly all resources. Deeper ones need additional passes.
_LEVELS_PER_PASS = 4

# Sentinel rule value for a contained resource whose JSON text is parsed in the next pass.
_CONTAINED = "contained"

_LOCAL_OR_SEARCH_REF_PATTERN = r"^(#|urn:(uuid|oid):)|^[A-Z][A-Za-z]+\?"
_LITERAL_REF_PATTERN = (
    r"(?:^|/)([A-Z][A-Za-z]+)/[A-Za-z0-9.-]{1,64}(?:/_history/[A-Za-z0-9.-]{1,64})?\z"
)


def violations(lines: DataFrame) -> DataFrame:
    """Return one row per violation, with its source line, ``path``, ``rule`` and ``value``."""
    rules = F.broadcast(_build_member_rules(lines.sparkSession))
    typed_lines = repartition_small_scan(lines).withColumn("resource_type", file_type())
    resource_lines = typed_lines.filter((F.col("resource_type") != "") & ~is_blank())
    nodes = _to_resource_nodes(
        resource_lines, "line", F.col("resource_type")
    ).withColumns(
        {
            "resource_id": F.col("members")["id"].try_cast("string"),
            "path": F.col("resource_type"),
        }
    )
    violation_dfs = []
    while True:
        for _ in range(_LEVELS_PER_PASS):
            nodes = _expand_nodes(nodes, rules)
        materialized = materialize(nodes)
        is_violation = F.coalesce(F.col("rule") != _CONTAINED, F.lit(False))
        violation_dfs.append(
            materialized.filter(is_violation).select(
                *_ORIGIN_COLUMNS, "path", "rule", "value"
            )
        )
        if materialized.filter(~is_violation).isEmpty():
            return union_all(violation_dfs)
        contained = materialized.filter(F.col("rule") == _CONTAINED).select(
            *_ORIGIN_COLUMNS, "path", "value"
        )
        contained_type = F.col("members")["resourceType"].try_cast("string")
        contained_nodes = _to_resource_nodes(contained, "value", contained_type)
        nodes = union_all([materialized.filter("rule IS NULL"), contained_nodes])


def summarize_violations(violations_df: DataFrame) -> DataFrame:
    """Count violations per element and rule, with the first affected line as an example."""
    element = F.regexp_replace("path", r"\[\d+]", "").alias("element")
    return violations_df.groupBy("resource_type", element, "rule").agg(
        F.count("*").alias("violations"),
        F.count_distinct("line_id").alias("lines"),
        F.min("line_id").alias("first_line_id"),
    )


def _serialize_presence_rules() -> dict[str, list[dict]]:
    structure_rules = structures.build_presence_rules().items()
    return {
        structure: [rule._asdict() for rule in rules]
        for structure, rules in structure_rules
    }


def _build_member_rules(spark: SparkSession) -> DataFrame:
    get_presence_rules = _serialize_presence_rules().get
    rows = [
        (
            m.structure,
            m.name,
            m.type,
            m.json_kind,
            m.is_list,
            m.codes,
            m.targets,
            get_presence_rules(m.type),
        )
        for m in structures.members()
    ]
    schema = (
        "structure string, key string, type string, json_kind string, is_list boolean, "
        f"codes array<string>, member_targets array<string>, member_presence {_PRESENCE_RULES_SCHEMA}"
    )
    return literal_frame(spark, rows, schema)


def _to_resource_nodes(df: DataFrame, json_column: str, type_name: Column) -> DataFrame:
    """Parse resources into nodes: objects pending validation, or violations if ``rule`` is set."""
    presence_rules = _serialize_presence_rules()
    base_structure = structures.ANY_RESOURCE
    structure_by_type = {
        t: t if t in structures.RESOURCES else base_structure
        for t in structures.STANDARD_TYPES
    }
    known_types = literal_frame(
        df.sparkSession,
        [
            (name, structure, presence_rules[structure])
            for name, structure in structure_by_type.items()
        ],
        f"type_name string, structure string, presence {_PRESENCE_RULES_SCHEMA}",
    )
    base_names = [
        member.name
        for member in structures.members()
        if member.structure == base_structure
    ]
    base_members = F.map_filter("members", lambda name, _: name.isin(*base_names))
    rule = F.when(F.col("members").isNull(), "malformed").when(
        F.col("structure").isNull(), "unknown_resource_type"
    )
    return (
        with_pushdown_barrier(
            df.withColumn("members", documents.parse_json_object(json_column)),
            "members",
        )
        .join(F.broadcast(known_types), type_name == F.col("type_name"), "left")
        .withColumns(
            {
                "members": F.coalesce(
                    F.when(F.col("structure") == base_structure, base_members),
                    "members",
                ),
                "targets": F.lit(None).cast("array<string>"),
                "rule": rule,
                "value": F.lit(None).cast("string"),
            }
        )
    )


def _expand_nodes(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Expand each object into its violations and nested objects, keeping existing violations."""
    entries = nodes.withColumn("member_names", F.map_keys("members")).select(
        *_ORIGIN_COLUMNS,
        "path",
        "structure",
        "targets",
        "rule",
        "value",
        F.inline_outer(_member_entries()),
    )
    with_rules = entries.join(rules, ["structure", "key"], "left").withColumns(
        {
            "path": F.concat_ws(".", "path", "key"),
            "listed": documents.elements("member"),
        }
    )
    checked_members = with_rules.withColumn(
        "rule", F.coalesce("rule", "broken", _member_violation())
    )
    list_values = F.when(F.col("rule").isNull() & F.col("is_list"), F.col("listed"))
    items = checked_members.select(
        "*",
        F.posexplode(list_values.otherwise(F.array("member"))).alias("place", "item"),
    ).withColumns(
        {"members": documents.members("item"), "kind": documents.kind("item")}
    )

    has_text = ~F.col("kind").isin("object", "array") | (
        F.col("type") == structures.ANY_RESOURCE
    )
    index_suffix = F.when(
        list_values.isNotNull(), F.concat(F.lit("["), "place", F.lit("]"))
    )
    checked_items = items.withColumn(
        "text", F.when(has_text, F.col("item").try_cast("string"))
    ).select(
        *_ORIGIN_COLUMNS,
        F.concat_ws("", "path", index_suffix).alias("path"),
        F.col("type").alias("structure"),
        F.col("member_presence").alias("presence"),
        F.col("member_targets").alias("targets"),
        "members",
        F.coalesce("rule", _value_violation()).alias("rule"),
        F.coalesce("value", "text").alias("value"),
    )
    return with_pushdown_barrier(checked_items, "rule").filter(
        "rule IS NOT NULL OR presence IS NOT NULL"
    )


def _member_entries() -> Column:
    """Return an object's members, plus a ``broken`` entry for each cardinality violation."""

    def make_entry(key: Column, member: Column, violated_rule: Column) -> Column:
        return F.struct(
            key.alias("key"), member.alias("member"), violated_rule.alias("broken")
        )

    def is_violated(rule: Column) -> Column:
        present_count = F.size(F.array_intersect(rule["names"], "member_names"))
        applies = F.coalesce(
            F.array_contains("member_names", rule["only_with"]), F.lit(True)
        )
        return applies & ~present_count.between(rule["least"], rule["most"])

    null_member = F.lit(None).cast("variant")
    null_rule = F.lit(None).cast("string")
    member_entries = F.transform(
        F.map_entries("members"), lambda m: make_entry(m["key"], m["value"], null_rule)
    )
    violation_entries = F.transform(
        F.filter("presence", is_violated),
        lambda r: make_entry(r["element"], null_member, r["rule"]),
    )
    return F.when(F.col("rule").isNull(), F.concat(member_entries, violation_entries))


def _member_violation() -> Column:
    return (
        F.when(F.col("type").isNull(), "unknown_element")
        .when(F.is_variant_null("member"), "null_value")
        .when(F.col("is_list") & F.col("listed").isNull(), "expected_list")
        .when(~F.col("is_list") & F.col("listed").isNotNull(), "unexpected_list")
        .when(F.array_size("listed") == 0, "empty_value")
    )


def _value_violation() -> Column:
    text, type_name = F.col("text"), F.col("type")
    is_well_formed = F.coalesce(
        *[
            F.when(type_name.isin(*names), text.rlike(rf"^(?:{pattern})\z"))
            for names, pattern in structures.FORMAT_PATTERNS.items()
        ]
    )
    is_invalid_date = (
        type_name.isin(*structures.CALENDAR_TYPES) & text.try_cast("date").isNull()
    )
    is_invalid_reference = (
        (F.col("key") == "reference")
        & ~F.array_contains("targets", F.regexp_extract(text, _LITERAL_REF_PATTERN, 1))
        & ~text.rlike(_LOCAL_OR_SEARCH_REF_PATTERN)
    )
    # In the extension array of a repeating primitive, null marks an item with no extension.
    null_violation = F.when(type_name != "Element", "null_value")
    return (
        F.when(F.col("kind") == "null", null_violation)
        .when(F.col("kind") != F.col("json_kind"), "wrong_kind")
        .when((text == "") | (F.size("members") == 0), "empty_value")
        .when(~is_well_formed | is_invalid_date, "bad_format")
        .when(
            ~F.array_contains("codes", text) | _lacks_allowed_coding(),
            "code_not_allowed",
        )
        .when(is_invalid_reference, "bad_reference")
        .when(_ends_before_start(), "ends_before_start")
        .when(type_name == structures.ANY_RESOURCE, _CONTAINED)
    )


def _lacks_allowed_coding() -> Column:
    codings = documents.elements(F.col("members")["coding"])
    has_allowed_code = F.exists(
        codings, lambda c: F.array_contains("codes", documents.variant_text(c, "code"))
    )
    has_binding = (F.col("type") == "CodeableConcept") & F.col("codes").isNotNull()
    return has_binding & ~F.coalesce(has_allowed_code, F.lit(False))


def _ends_before_start() -> Column:
    """Check for reversed bounds in a Period (at their common precision) or a same-unit Range."""

    def get_field(path: str) -> Column:
        return documents.variant_text("item", path)

    start, end = get_field("start"), get_field("end")
    precision = F.least(F.length(start), F.length(end))
    times_reversed = start.try_cast("timestamp") > end.try_cast("timestamp")
    dates_reversed = F.left(start, precision) > F.left(end, precision)
    period_reversed = F.when(
        start.contains("T") & end.contains("T"), times_reversed
    ).otherwise(dates_reversed)
    range_reversed = get_field("low.value").try_cast("double") > get_field(
        "high.value"
    ).try_cast("double")
    return F.when(
        F.col("type") == "Period", times_reversed.isNotNull() & period_reversed
    ).when(
        F.col("type") == "Range",
        get_field("low.unit").eqNullSafe(get_field("high.unit")) & range_reversed,
    )
