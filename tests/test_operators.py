"""Test that the generic operators match their naive equivalents and handle data skew."""

import random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.operators import graphs
from chartlake.operators.frames import literal_frame
from chartlake.operators.groups import with_group_aggregates
from chartlake.operators.hot_keys import find_hot_keys
from chartlake.operators.joins import KeySet, broadcast_if_small, join_lookup
from chartlake.operators.numbering import number_all, number_rows
from chartlake.operators.ranking import first_per_key, top
from chartlake.session import HOT_KEY_ROWS, MAX_BROADCAST_BYTES
from tests.support.results import get_physical_plan, collect_sorted_rows

ROW_COUNT = 30_000


@pytest.fixture
def skewed(spark, set_conf) -> DataFrame:
    """Return a DataFrame where a third of the rows share one key and a sixth have a null key.

    AQE and automatic broadcast joins are disabled so Spark cannot mitigate the skew itself.
    """
    set_conf("spark.sql.adaptive.enabled", False)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.shuffle.partitions", 32)
    set_conf(HOT_KEY_ROWS, 600)
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN cast(id % 997 AS string) END"
    return spark.range(ROW_COUNT).selectExpr(
        "id", f"{key_expr} AS key", "nullif(id % 7, 0) AS time"
    )


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = (
        df.withColumn("task", F.spark_partition_id()).toPandas()["task"].value_counts()
    )
    return partition_sizes.max() / ROW_COUNT


def test_only_keys_above_threshold_are_hot(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert collect_sorted_rows(
        skewed.where(hot_keys.matches).select("key").distinct()
    ) == [(None,), ("hot",)]
    assert find_hot_keys(skewed, ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_standard_join_and_mitigates_skew(skewed, how):
    lookup_df = skewed.where("key NOT LIKE '1%'").groupBy("key").count()
    joined_df = join_lookup(skewed, lookup_df, ["key"], how, spread_by="id")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )
    assert largest_task_share(joined_df) < 0.12


def test_group_aggregates_match_window_functions_and_mitigate_skew(skewed):
    df = skewed.repartition(32, "id")
    actual_df = with_group_aggregates(df, ["key"], first=F.min("id"), size=F.count("*"))
    window = Window.partitionBy("key")
    expected_df = df.select("*", F.min("id").over(window), F.count("*").over(window))
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    assert largest_task_share(actual_df) < 0.12


def test_global_row_numbers_match_sort_order(skewed):
    numbered_df = number_all(skewed, ["time", "id"])
    enumerated_rows = enumerate(collect_sorted_rows(skewed, "time", "id"), 1)
    expected = [(position, ROW_COUNT, *row) for position, row in enumerated_rows]
    assert (
        collect_sorted_rows(numbered_df, "position", "group_size", "time", "id")
        == expected
    )
    assert "Exchange" not in get_physical_plan(numbered_df)


def test_row_numbering_matches_window_functions_and_mitigates_skew(skewed):
    partition_by = ["key"]
    order_by = [F.asc_nulls_last("time"), F.desc("id")]
    numbered_df = number_rows(skewed, partition_by, order_by, lagged=["time", "id"])
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    expected_df = skewed.select(
        "*",
        F.row_number().over(window),
        F.count("*").over(Window.partitionBy(*partition_by)),
        F.lag(F.struct("time", "id")).over(window),
    )
    assert sorted(numbered_df.collect()) == sorted(expected_df.collect())
    assert largest_task_share(numbered_df) < 0.17


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, skewed):
    numbered_df = number_rows(skewed, ["key"], ["id"], lagged=["id"])
    rows_before = sorted(numbered_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnHost(
        spark_env.blockManager().blockManagerId().host()
    )
    assert sorted(numbered_df.collect()) == rows_before


def test_key_set_is_broadcast_only_within_size_limit(spark, set_conf):
    set_conf(MAX_BROADCAST_BYTES, 80)
    df = spark.range(100)
    assert KeySet(spark.range(10), ["id"]).prefilter(df).count() == 10
    unfiltered_df = KeySet(spark.range(11), ["id"]).prefilter(df)
    assert "Broadcast" not in get_physical_plan(unfiltered_df)
    assert unfiltered_df.count() == 100


def test_table_is_broadcast_only_within_size_limit(spark, skewed, set_conf):
    set_conf(MAX_BROADCAST_BYTES, 1_000)
    for width, is_broadcast in [(10, True), (1_000, False)]:
        lookup_df = spark.range(3).withColumn("text", F.repeat(F.lit("x"), width))
        joined_df = skewed.join(broadcast_if_small(lookup_df), "id")
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


def test_top_n_limit_is_applied_before_shuffle(skewed):
    assert "Partial" in get_physical_plan(first_per_key(skewed, ["key"], ["id"]))
    top_df = top(skewed, [F.desc("id")], 2, "rank")
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)
    assert collect_sorted_rows(top_df, "rank", "id") == [
        (1, ROW_COUNT - 1),
        (2, ROW_COUNT - 2),
    ]


def make_edge_case_hierarchy() -> dict[int, int | None]:
    """Build a parent map with a long chain, a self-loop, a cycle with a tail, and random links."""
    rng = random.Random(1)
    chain = {0: None} | {node: node - 1 for node in range(1, 20)}
    cycles = {20: 20, 21: 22, 22: 23, 23: 21, 24: 21}
    return (
        chain
        | cycles
        | {node: rng.choice([None, *range(20, 80)]) for node in range(25, 80)}
    )


def get_ancestor_path(parents: dict, node: int) -> list[int]:
    path = []
    while node is not None and node not in path:
        path.append(node)
        node = parents[node]
    return path


def test_roots_and_ancestors_match_naive_traversal(spark):
    parents = make_edge_case_hierarchy()
    edges_df = literal_frame(spark, list(parents.items()), "node bigint, parent bigint")
    paths = [get_ancestor_path(parents, node) for node in parents]
    expected_roots = [
        (
            (path[0], path[-1], len(path) - 1)
            if parents[path[-1]] is None
            else (path[0], None, None)
        )
        for path in paths
    ]
    assert collect_sorted_rows(graphs.find_roots(edges_df)) == expected_roots
    expected_ancestors = [
        (path[0], node, hops) for path in paths for hops, node in enumerate(path)
    ]
    assert collect_sorted_rows(graphs.find_ancestors(edges_df)) == sorted(
        expected_ancestors
    )


def test_connected_components_match_naive_set_merging(spark):
    rng = random.Random(2)
    chain = rng.sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(99, leaf) for leaf in range(50, 90)],
        (7, 7),
        (45, 45),
    ]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    actual_df = graphs.connected_components(
        literal_frame(spark, edges, "a bigint, b bigint")
    )
    assert collect_sorted_rows(actual_df) == expected
