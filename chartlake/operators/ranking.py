"""Top-k row selection, globally and per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per key, with their 1-based rank in ``rank_col``.

    Spark also applies the limit before the shuffle (``WindowGroupLimit``), so each task shuffles
    at most ``k`` rows per key, even for hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row in sort order."""
    return top_per_key(df, key, order_by, 1, "_rank").drop("_rank")


def top(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows, with their 1-based rank in ``rank_col``.

    The limit is applied first, so the unpartitioned window only processes those rows.
    """
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
