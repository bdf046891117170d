"""Add group-level aggregates to each row, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.operators.hot_keys import find_hot_keys


def with_group_aggregates(
    df: DataFrame, key: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add the named aggregates to each row, equivalent to a window partitioned by ``key``.

    Only non-skewed groups use the window. Hot keys are few, so their groups are aggregated in
    parallel and the results are broadcast-joined back, without shuffling their rows. This reads
    ``df`` several times, so it should be materialized.
    """
    window = Window.partitionBy(*key)
    windowed = {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return df.withColumns(windowed)

    hot_df = df.filter(hot_keys.matches).withColumn("_group", F.struct(*key))
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    joined = hot_df.join(
        F.broadcast(hot_df.groupBy("_group").agg(*agg_exprs)), "_group"
    )
    return (
        df.filter(~hot_keys.matches)
        .withColumns(windowed)
        .unionByName(joined.drop("_group"))
    )
