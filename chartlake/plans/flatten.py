"""Flatten each resource type in an export into a typed table with an inferred schema.

Nested objects are flattened into one field per leaf (``meta.versionId`` becomes
``meta_version_id``). Arrays remain typed arrays, and objects inside them are flattened the same
way. Outside arrays, strings that FHIR declares as dates or times are parsed to that type, or null
if parsing fails.

Schema evolution is additive. At every depth, a field maps to one path and one value kind, and its
name and type never change. A new attribute, or an existing one with a new kind, adds a field that
is null in earlier rows. Integers too large for a double are a separate kind. The number of typed
attributes per table is capped; the rest overflow into the ``other_values`` map, as JSON text keyed
by path. Every table also keeps the raw ``resource``.
"""

import itertools
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions import documents
from chartlake.functions.times import to_instant, to_written_date
from chartlake.operators.frames import (
    empty_frame,
    literal_frame,
    repartition_small_scan,
    union_all,
)
from chartlake.operators.ranking import first_per_key, top_per_key
from chartlake.quality.structures import get_declared_type
from chartlake.sources.buckets import sql_text
from chartlake.sources.export import file_type
from chartlake.sources.scratch import Scratch
from chartlake.sources.warehouse import Warehouse

_OTHER_VALUES = "other_values"
_FIXED_COLUMNS = ("resource_id", "resource", _OTHER_VALUES)

# Anything nested deeper than this is kept as a single value of kind ``json``.
_MAX_TYPED_DEPTH = 8

_SQL_TYPES = {
    "string": "string",
    "boolean": "boolean",
    "number": "double",
    "integer": "decimal(38,0)",
    "json": "string",
}
_KIND_SQL_TEMPLATE = """CASE
    WHEN {shape} = 'STRING' THEN 'string'
    WHEN {shape} = 'BOOLEAN' THEN 'boolean'
    WHEN {shape} RLIKE '^(OBJECT|ARRAY)' THEN 'json'
    WHEN {shape} RLIKE '^BIGINT|,0' AND abs(try_cast({value} AS double)) >= pow(2, 53)
        THEN 'integer'
    WHEN {shape} != 'VOID' THEN 'number' END"""
_TIME_PARSERS = {"date": to_written_date, "dateTime": to_instant, "instant": to_instant}
_ATTRIBUTE_SCHEMA = "table string, path array<string>, kind string"


class Attribute(NamedTuple):
    """A JSON path and value kind. Path segments are object keys, or None for array elements."""

    path: tuple[str | None, ...]
    kind: str


class _FieldSpec(NamedTuple):
    """A field's path (``steps``), array nesting depth (``lists``) and value ``kind``."""

    steps: tuple[str, ...]
    lists: int
    kind: str


def flatten_export(
    lines: DataFrame, warehouse: Warehouse, max_typed: int = 500
) -> list[str]:
    """Upsert an export's resources by id into ``flat_<type>`` tables and return the table names.

    Lines that aren't JSON objects with an id are skipped. For duplicate ids, the first line is
    kept. The most frequent new attributes get typed fields, up to ``max_typed`` per table.
    """
    with_type = lines.withColumn("resource_type", file_type()).filter(
        "resource_type != ''"
    )
    parsed = documents.extract(with_type, "line", resource_id=documents.non_empty("id"))
    table_suffix = F.regexp_replace("resource_type", r"(?<=[a-z])(?=[A-Z])", "_")
    with_ids = parsed.filter("resource_id IS NOT NULL").select(
        F.concat(F.lit("flat_"), F.lower(table_suffix)).alias("table"),
        *("resource_type", "resource_id", "line_id"),
        F.col("line").alias("resource"),
    )
    with Scratch(warehouse.spark) as scratch:
        resources = scratch.keep(
            first_per_key(with_ids, ["table", "resource_id"], ["line_id"])
        )
        type_by_table = dict(
            sorted(resources.groupBy("table").agg(F.min("resource_type")).collect())
        )
        attributes = {name: _read_attributes(warehouse, name) for name in type_by_table}
        for row in _find_top_new_attributes(resources, attributes, max_typed + 1):
            attributes[row.table].append(Attribute(tuple(row.path), row.kind))

        writes, markers = [], {}
        for name, candidates in attributes.items():
            limit = max(max_typed, len(_read_attributes(warehouse, name)))
            selected = markers[_attributes_marker_key(name)] = candidates[:limit]
            table_rows = resources.filter(F.col("table") == name)
            df = _project_attributes(table_rows, type_by_table[name], selected)
            had_overflow = (
                warehouse.exists(name) and _OTHER_VALUES in warehouse.read(name).columns
            )
            if had_overflow or len(candidates) > len(selected):
                df = df.join(
                    _aggregate_other_values(table_rows, {name: selected}),
                    "resource_id",
                    "left",
                )
            writes.append((name, df, ["resource_id"]))
        warehouse.commit(
            *warehouse.stage_all(*writes), operation="flatten", marks=markers
        )
    return list(type_by_table)


def describe_tables(warehouse: Warehouse, table_names: Sequence[str]) -> DataFrame:
    """Return each inferred column with its JSON path, data type and non-null row count."""
    column_rows = []
    count_dfs = [
        empty_frame(warehouse.spark, "table_name string, counts map<string,bigint>")
    ]
    for name in table_names:
        table = warehouse.read(name).drop("resource")
        fields = _build_field_specs(_read_attributes(warehouse, name))
        paths = {column: ".".join(spec.steps) for column, (spec, _) in fields.items()}
        column_rows += [
            (name, column, paths.get(column, "*"), dtype)
            for column, dtype in table.dtypes[1:]
        ]
        counts_sql = ", ".join(
            f"'{column}', count(`{column}`)" for column in table.columns
        )
        count_dfs.append(
            table.agg(
                F.lit(name).alias("table_name"),
                F.expr(f"map({counts_sql})").alias("counts"),
            )
        )
    schema = "table_name string, column_name string, json_path string, data_type string"
    columns_df = literal_frame(warehouse.spark, column_rows, schema)
    return columns_df.join(union_all(count_dfs), "table_name").select(
        *columns_df.columns,
        F.col("counts")[F.col("column_name")].alias("filled_rows"),
        F.col("counts")["resource_id"].alias("table_rows"),
    )


def _attributes_marker_key(table: str) -> str:
    return f"attributes/{table}"


def _read_attributes(warehouse: Warehouse, table: str) -> list[Attribute]:
    """Read a table's typed attributes in discovery order, which determines the field names."""
    return [
        Attribute(tuple(path), kind)
        for path, kind in warehouse.marks.get(_attributes_marker_key(table), [])
    ]


def _extract_untyped_leaves(
    resources: DataFrame, typed_attrs: dict[str, list[Attribute]]
) -> DataFrame:
    """Return each non-null, untyped leaf ``value`` with its ``path``, ``kind`` and ``place``."""

    def build_child(step: Column, subscript: Column, value: Column) -> Column:
        return F.struct(
            F.concat("path", F.array(step.cast("string"))).alias("path"),
            F.concat("place", F.lit("["), subscript, F.lit("]")).alias("place"),
            value.alias("value"),
            F.lit(False).alias("is_leaf"),
        )

    def entry_to_child(entry: Column) -> Column:
        return build_child(
            entry["key"], F.to_json(entry["key"].cast("variant")), entry["value"]
        )

    members = F.transform(F.map_entries(documents.members("value")), entry_to_child)
    elements = F.transform(
        documents.elements("value"), lambda x, i: build_child(F.lit(None), i, x)
    )
    as_leaf = F.array(F.struct("path", "place", "value", F.lit(True).alias("is_leaf")))
    children = F.coalesce(
        F.when(~F.col("is_leaf"), F.coalesce(members, elements)), as_leaf
    )
    nodes = repartition_small_scan(resources).withColumns(
        {
            "path": F.array().cast("array<string>"),
            "place": F.lit("$"),
            "value": documents.parse_json_value("resource"),
            "is_leaf": F.lit(False),
        }
    )
    for _ in range(_MAX_TYPED_DEPTH):
        nodes = nodes.select("table", "resource_id", F.inline(children))
    rows = [
        (table, *attribute)
        for table, attributes in typed_attrs.items()
        for attribute in attributes
    ]
    known_attrs = F.broadcast(
        literal_frame(resources.sparkSession, rows, _ATTRIBUTE_SCHEMA)
    )
    leaves = nodes.withColumn("kind", F.expr(_kind_sql("value")))
    values = leaves.filter("kind IS NOT NULL AND path != array('id')")
    return values.join(known_attrs, known_attrs.columns, "left_anti")


def _find_top_new_attributes(
    resources: DataFrame, typed_attrs: dict[str, list[Attribute]], k: int
) -> list:
    counts = (
        _extract_untyped_leaves(resources, typed_attrs)
        .groupBy("table", "path", "kind")
        .count()
    )
    ranked = top_per_key(
        counts, ["table"], [F.desc("count"), "path", "kind"], k, "rank"
    )
    return sorted(ranked.collect(), key=lambda row: row.rank)


def _aggregate_other_values(
    resources: DataFrame, typed_attrs: dict[str, list[Attribute]]
) -> DataFrame:
    entries = F.sort_array(F.collect_list(F.struct("place", F.to_json("value"))))
    by_resource = _extract_untyped_leaves(resources, typed_attrs).groupBy("resource_id")
    return by_resource.agg(F.map_from_entries(entries).alias(_OTHER_VALUES))


def _build_field_specs(
    attributes: Iterable[Attribute],
) -> dict[str, tuple[_FieldSpec, list[Attribute]]]:
    """Map each field name to its spec and, for arrays of objects, their nested attributes."""
    attrs_by_spec = defaultdict(list)
    for path, kind in attributes:
        steps = tuple(itertools.takewhile(lambda step: step is not None, path))
        subpath = tuple(
            itertools.dropwhile(lambda step: step is None, path[len(steps) :])
        )
        spec = _FieldSpec(
            steps, len(path) - len(steps) - len(subpath), "object" if subpath else kind
        )
        attrs_by_spec[spec].append(Attribute(subpath, kind))
    fields = {}
    for spec, nested_attrs in attrs_by_spec.items():
        fields[_unique_field_name(spec, {*fields, *_FIXED_COLUMNS})] = (
            spec,
            nested_attrs,
        )
    return fields


def _unique_field_name(spec: _FieldSpec, used_names: set[str]) -> str:
    underscored = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", "_".join(spec.steps))
    base_name = re.sub(r"[^a-z0-9]+", "_", underscored.lower()).strip("_") or "unnamed"
    with_kind = f"{base_name}_{spec.kind}{'_list' * spec.lists}"
    numbered = (f"{with_kind}_{suffix}" for suffix in itertools.count(2))
    return next(
        name
        for name in itertools.chain([base_name, with_kind], numbered)
        if name not in used_names
    )


def _kind_sql(value: str) -> str:
    return _KIND_SQL_TEMPLATE.format(value=value, shape=f"schema_of_variant({value})")


def _field_sql(value: str, spec: _FieldSpec, nested_attrs: list[Attribute]) -> str:
    """Build the SQL expression that extracts a field from the variant ``value``."""
    for step in spec.steps:
        if re.fullmatch(r"\w+", step, re.ASCII):
            value = f"try_variant_get({value}, '$.{step}')"
        else:
            value = f"try_variant_get({value}, '$', 'map<string,variant>')[{sql_text(step)}]"
    if spec.lists:
        element_sql = _field_sql(
            "item", _FieldSpec((), spec.lists - 1, spec.kind), nested_attrs
        )
        return f"transform(try_variant_get({value}, '$', 'array<variant>'), item -> {element_sql})"
    if spec.kind == "object":
        fields = (
            f"'{name}', {_field_sql(value, *field)}"
            for name, field in _build_field_specs(nested_attrs).items()
        )
        return f"named_struct({', '.join(fields)})"
    cast_sql = f"try_cast(leaf AS {_SQL_TYPES[spec.kind]})"
    guarded_cast_sql = f"if({_kind_sql('leaf')} = '{spec.kind}', {cast_sql}, NULL)"
    return f"transform(array({value}), leaf -> {guarded_cast_sql})[0]"


def _project_attributes(
    resources: DataFrame, resource_type: str, attributes: list[Attribute]
) -> DataFrame:
    fields = _build_field_specs(attributes)

    def parse_if_temporal(name: str, spec: _FieldSpec) -> Column:
        is_scalar_string = spec.kind == "string" and not spec.lists
        declared_type = (
            get_declared_type(resource_type, spec.steps) if is_scalar_string else None
        )
        return _TIME_PARSERS.get(declared_type, F.col)(name).alias(name)

    field_exprs = [
        f"{_field_sql('_root', *field)} AS `{name}`" for name, field in fields.items()
    ]
    return (
        resources.withColumn("_root", documents.parse_json_value("resource"))
        .selectExpr("resource_id", *field_exprs, "resource")
        .select(
            "resource_id",
            *(parse_if_temporal(name, fields[name][0]) for name in fields),
            "resource",
        )
    )
