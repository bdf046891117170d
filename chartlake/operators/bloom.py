"""Bloom filters for key sets that are too large to broadcast directly.

A filter is a table of 64-bit words, in which each key sets a few bits of one word. A broadcast join
against it matches every row whose key is in the set, plus a few false positives. Its expressions
are SQL strings, so catalog views can use them too.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.session import MAX_BROADCAST_BYTES, get_setting

# A 64-bit word plus its index.
_WORD_BYTES = 16

# The false positive rate is about 1 in 200 at 4 keys per word, and 1 in 6 at 16.
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 16


def bloom_words(spark: SparkSession, num_keys: int) -> int:
    """Return the filter size in words, or 0 if no selective filter fits the broadcast limit."""
    num_words = min(
        num_keys // _KEYS_PER_WORD + 1,
        get_setting(spark, MAX_BROADCAST_BYTES) // _WORD_BYTES,
    )
    return num_words if num_keys <= num_words * _MAX_KEYS_PER_WORD else 0


@dataclass(frozen=True)
class BloomFilter:
    """Builds Bloom filters of ``words`` 64-bit words over the ``key`` columns."""

    key: Sequence[str]
    words: int

    def of(self, keys_df: DataFrame) -> DataFrame:
        """Build the filter from a DataFrame's keys, with a broadcast hint."""
        per_word = keys_df.groupBy(F.expr(f"{self._word} AS _word"))
        return F.broadcast(per_word.agg(F.expr(f"bit_or({self._bits}) AS _bits")))

    def select_sql(self, relation: str) -> str:
        """Return a SQL query that builds the filter from a relation's keys, as ``of`` does."""
        columns = f"{self._word} AS _word, bit_or({self._bits}) AS _bits"
        return f"SELECT {columns} FROM {relation} GROUP BY ALL"

    @property
    def passes_sql(self) -> str:
        """The join condition that is true when the filter might contain a row's key."""
        return f"{self._word} = _word AND ({self._bits} & ~_bits) = 0"

    @property
    def _hash(self) -> str:
        return f"xxhash64({', '.join(self.key)})"

    @property
    def _word(self) -> str:
        return f"pmod({self._hash}, {self.words})"

    @property
    def _bits(self) -> str:
        positions = (
            f"int(shiftright({self._hash}, {shift}) & 63)" for shift in (40, 46, 52, 58)
        )
        return f"({' | '.join(f'shiftleft(1L, {position})' for position in positions)})"
