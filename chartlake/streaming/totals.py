"""Tables of running totals, updated incrementally with each micro-batch's deltas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.joins import KeySet
from chartlake.sources.tables import DELETED_COLUMN
from chartlake.sources.warehouse import Warehouse


class TotalsTable:
    """A warehouse table in which every column outside ``key`` is a running count."""

    def __init__(self, warehouse: Warehouse, name: str, key: Sequence[str]):
        self._warehouse = warehouse
        self._name = name
        self._key = list(key)
        self._counts = [c for c in warehouse.state(name).columns.names if c not in key]

    def plus(self, deltas_df: DataFrame) -> DataFrame:
        """Return updated totals for the keys in ``deltas_df``, which must be materialized.

        The previous totals are included as ``<count>_before`` columns.
        """
        summed_df = deltas_df.groupBy(*self._key).agg(
            *[F.sum(c).alias(c) for c in self._counts]
        )
        existing_df = self._warehouse.read(
            self._name, KeySet(deltas_df, self._key).prefilter
        )
        before_df = existing_df.withColumnsRenamed(
            {c: f"{c}_before" for c in self._counts}
        )
        joined_df = summed_df.join(before_df, self._key, "left").fillna(0)
        return joined_df.withColumns(
            {c: F.col(c) + F.col(f"{c}_before") for c in self._counts}
        )

    def as_write(self, totals_df: DataFrame) -> tuple[str, DataFrame, list[str]]:
        """Build a merge for ``stage_all`` that upserts the totals and deletes all-zero rows."""
        is_empty = sum(map(F.col, self._counts)) == 0
        changes_df = totals_df.select(
            *self._key, *self._counts, is_empty.alias(DELETED_COLUMN)
        )
        return self._name, changes_df, self._key
