"""Skew-tolerant row numbering within groups.

A window sends each group to one task, which stalls the job when one patient holds a third of the
rows. Hot groups are therefore range-partitioned by their sort order. Each partition is numbered
independently and then offset by the row counts of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.numbers import coalesce_zero
from chartlake.operators.hot_keys import HotKeys, find_hot_keys
from chartlake.sources.scratch import materialize


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    lagged: Sequence[str] = (),
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    ``order_by`` must not produce ties. If ``lagged`` is given, the ``previous`` struct holds those
    columns from the preceding row, or null for the first row.
    """
    lag_col = F.struct(*lagged) if lagged else F.lit(0)
    materialized = materialize(df).withColumn("_group", F.struct(*group_by))
    if hot_keys := find_hot_keys(materialized, ["_group"]):
        numbered = _number_hot_groups(materialized, hot_keys, order_by, lag_col)
    else:
        numbered = _number_with_window(materialized, ["_group"], order_by, lag_col)
    added_cols = (
        ["position", "group_size", "previous"] if lagged else ["position", "group_size"]
    )
    return numbered.select(*df.columns, *added_cols)


def number_all(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add each row's 1-based global ``position``, and the total row count as ``group_size``."""
    partitioned = _write_slices(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    )
    partition_stats = (
        partitioned.groupBy("_slice").agg(F.min("_row"), F.count("*")).collect()
    )
    offsets, total = {}, 0
    for partition_id, first_row_id, size in sorted(partition_stats):
        offsets[partition_id] = total + 1 - first_row_id
        total += size
    partition_offsets = [offsets.get(i, 0) for i in range(max(offsets, default=0) + 1)]
    position = F.col("_row") + F.lit(partition_offsets)[F.col("_slice")]
    size = F.lit(total).cast("bigint")
    return partitioned.select(
        *df.columns, position.alias("position"), size.alias("group_size")
    )


def _write_slices(df: DataFrame) -> DataFrame:
    """Materialize sorted range partitions with a ``_slice`` id and consecutive ``_row`` ids.

    Range boundaries are sampled, so the partitions must be materialized before they are reused.
    """
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return materialize(df.withColumns(id_cols))


def _number_with_window(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    lag_col: Column,
) -> DataFrame:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "position": F.row_number().over(window).cast("bigint"),
            "group_size": F.count("*").over(unbounded_window),
            "previous": F.lag(lag_col).over(window),
        }
    )


def _number_hot_groups(
    df: DataFrame, hot_keys: HotKeys, order_by: Sequence[Column | str], lag_col: Column
) -> DataFrame:
    regular_rows = df.filter(~hot_keys.matches).withColumn("_slice", F.lit(0))
    hot_rows = _write_slices(
        df.filter(hot_keys.matches)
        .repartitionByRange(hot_keys.pieces_of_all, "_group", *order_by)
        .sortWithinPartitions("_group", *order_by)
    )

    # One row per (group, partition) pair: at most the number of hot groups plus partitions.
    running_window = Window.partitionBy("_group").orderBy("_slice")
    partition_stats = (
        hot_rows.groupBy("_group", "_slice")
        .agg(F.count("*").alias("_size"), F.max_by(lag_col, "_row").alias("_last"))
        .select(
            "_group",
            "_slice",
            (F.sum("_size").over(running_window) - F.col("_size")).alias(
                "_rows_before"
            ),
            F.sum("_size").over(Window.partitionBy("_group")).alias("_group_size"),
            F.lag("_last").over(running_window).alias("_last_before"),
        )
    )

    combined = regular_rows.unionByName(hot_rows.drop("_row"))
    return (
        _number_with_window(combined, ["_group", "_slice"], order_by, lag_col)
        .join(F.broadcast(partition_stats), ["_group", "_slice"], "left")
        .withColumns(
            {
                "position": F.col("position") + coalesce_zero("_rows_before"),
                "group_size": F.coalesce("_group_size", "group_size"),
                "previous": F.coalesce("previous", "_last_before"),
            }
        )
    )
