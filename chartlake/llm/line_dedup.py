"""Incremental line-level deduplication across documents.

The hashes of all lines seen so far are stored in levelled sorted runs. Each new batch is
deduplicated by hash, filtered by a sort-merge anti join against each existing run, and written as
a level 0 run. Every ``fanout`` runs at one level are compacted into one run at the next, so the
number of joins per batch grows logarithmically with the history. Runs are bucketed Parquet tables,
so only the new batch's hashes are shuffled.

A line's key is the line with ASCII whitespace trimmed and ASCII letters lowercased. Keys are
compared by a 128-bit hash. Only built-in DataFrame functions are used.
"""

import uuid
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.errors import MissingInputError
from chartlake.functions.arrays import bind_once
from chartlake.llm.expressions import lower_ascii
from chartlake.llm.rows import pack_with_row_key, row_key
from chartlake.operators.frames import union_all
from chartlake.operators.joins import broadcast_if_small
from chartlake.session import configure, get_shuffle_partitions
from chartlake.sources.buckets import read_buckets, write_buckets
from chartlake.sources.files import Folder
from chartlake.sources.scratch import Scratch, materialize

_WHITE_SPACE = " \t\n\v\f\r"
_HASH_COLUMNS = ["hash_high", "hash_low"]
_RUN_SCHEMA = "hash_high bigint, hash_low bigint, owner bigint"


class SortedRunStore:
    """A directory of sorted runs of line hashes, for batches numbered from 0.

    A run is committed once its marker file is written, and a batch reads only the runs of earlier
    batches, so rerunning an interrupted or completed batch is idempotent. Runs are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str, fanout: int = 2):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = configure(spark)
        self._folder = Folder(spark, path)
        self._fanout = fanout

    def add(self, batch_id: int, lines: DataFrame) -> DataFrame:
        """Write and return the batch's new hashes, each with its lowest ``doc_id`` as ``owner``."""
        if not self._folder.exists(_marker_name(batch_id, 1)):
            new_hashes = lines.groupBy(*_HASH_COLUMNS).agg(
                F.min("doc_id").alias("owner")
            )
            for run in self.runs_before(batch_id):
                new_hashes = new_hashes.join(
                    run.hint("merge"), _HASH_COLUMNS, "left_anti"
                )
            self._write(batch_id, 1, new_hashes)
        return self._run(batch_id, 1)

    def runs_before(self, batch_id: int) -> Iterator[DataFrame]:
        """Yield the fewest runs that cover all earlier batches, highest level first."""
        first_batch = 0
        while first_batch < batch_id:
            num_batches = 1
            while first_batch + num_batches * self._fanout <= batch_id:
                num_batches *= self._fanout
            yield self._run(first_batch, num_batches)
            first_batch += num_batches

    def _run(self, first_batch: int, num_batches: int) -> DataFrame:
        """Read the run for a range of batches, building it by compaction if it does not exist."""
        if not self._folder.exists(_marker_name(first_batch, num_batches)):
            if num_batches == 1:
                raise MissingInputError(
                    f"batch {first_batch} has not been added to {self._folder.path}"
                )
            child_size = num_batches // self._fanout
            child_runs = (
                self._run(start, child_size)
                for start in range(first_batch, first_batch + num_batches, child_size)
            )
            self._write(first_batch, num_batches, union_all(child_runs))
        name, num_buckets = self._folder.read_text(
            _marker_name(first_batch, num_batches)
        ).split()
        path = f"{self._folder.path}/{name}"
        return read_buckets(
            self._spark, path, _RUN_SCHEMA, _HASH_COLUMNS, int(num_buckets)
        )

    def _write(self, first_batch: int, num_batches: int, hashes: DataFrame) -> None:
        name = f"run-{uuid.uuid4().hex}"
        num_buckets = get_shuffle_partitions(self._spark)
        write_buckets(hashes, f"{self._folder.path}/{name}", _HASH_COLUMNS, num_buckets)
        self._folder.write_text(f"{name}.pending", f"{name} {num_buckets}")
        self._folder.rename(f"{name}.pending", _marker_name(first_batch, num_batches))


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = 10,
    batches: int = 4,
    fanout: int = 2,
    counts: bool = False,
) -> DataFrame:
    """Deduplicate lines across documents (``doc_id, text``), keeping each under its lowest id.

    Text is split on line feeds. Lines whose key has fewer than ``min_length`` code points are
    always kept, as are duplicates within the owning document. The corpus is passed through
    ``SortedRunStore`` in ``batches`` ascending id ranges; their number does not affect the result.

    Each input row produces one row with the same columns, even if all its lines are dropped. Null
    or empty text counts as one empty line and is unchanged. Rows with the same id are one document,
    and rows with a null id are one document ordered last. If ``counts`` is set, the columns
    ``n_lines`` (before deduplication) and ``n_dropped`` are added or replaced.
    """
    with Scratch(docs.sparkSession) as scratch:
        lines = scratch.keep(_hash_lines(docs, min_length))
        store = SortedRunStore(docs.sparkSession, f"{scratch.path}/runs", fanout)
        id_ranges = enumerate(_split_id_ranges(lines, batches))
        owners = union_all(
            [
                store.add(batch_id, lines.filter(in_range))
                for batch_id, in_range in id_ranges
            ]
        )
        return _keep_owned_lines(docs, lines, owners, counts)


def drop_seen_lines(
    docs: DataFrame,
    store: SortedRunStore,
    batch_id: int,
    min_length: int = 10,
    counts: bool = False,
) -> DataFrame:
    """Deduplicate one incremental batch like ``drop_repeated_lines`` and add it to ``store``.

    Lines seen in earlier batches are dropped regardless of document id.
    """
    with Scratch(docs.sparkSession) as scratch:
        lines = scratch.keep(_hash_lines(docs, min_length))
        return _keep_owned_lines(docs, lines, store.add(batch_id, lines), counts)


def _marker_name(first_batch: int, num_batches: int) -> str:
    return f"batches-{first_batch}-to-{first_batch + num_batches - 1}"


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the hash and position of each line that is long enough to be deduplicated."""
    texts = docs.select(row_key(), "text")
    lines = texts.select(
        "row_key", F.posexplode(F.split("text", "\n")).alias("line_number", "key")
    )
    return (
        lines.withColumn("key", F.btrim("key", F.lit(_WHITE_SPACE)))
        .filter(F.length("key") >= min_length)
        .withColumn("key", lower_ascii(F.col("key")))
        .select(
            F.col("row_key.doc_id").cast("bigint").alias("doc_id"),
            "row_key",
            "line_number",
            *(F.xxhash64(F.lit(name), "key").alias(name) for name in _HASH_COLUMNS),
        )
    )


def _split_id_ranges(lines: DataFrame, max_ranges: int) -> list[Column]:
    """Return predicates for at most ``max_ranges`` ascending id ranges with similar line counts."""
    doc_id, bounds = F.col("doc_id"), []
    if max_ranges > 1:
        quantiles = [step / max_ranges for step in range(1, max_ranges)]
        bounds = sorted(
            set(lines.agg(F.percentile_approx(doc_id, quantiles, 100)).first()[0] or ())
        )
    if not bounds:
        return [F.lit(True)]
    inner_ranges = [(doc_id > low) & (doc_id <= high) for low, high in pairwise(bounds)]
    return [doc_id <= bounds[0], *inner_ranges, (doc_id > bounds[-1]) | doc_id.isNull()]


def _keep_owned_lines(
    docs: DataFrame, lines: DataFrame, owners: DataFrame, counts: bool
) -> DataFrame:
    # Include the document id in the join key so that very common lines do not cause skew.
    keyed_lines = lines.withColumn(
        "claim", F.struct(*_HASH_COLUMNS, F.col("doc_id").alias("owner"))
    )
    owner_keys = owners.select(F.struct(*_HASH_COLUMNS, "owner").alias("claim"))
    dropped_lines = materialize(
        keyed_lines.join(owner_keys, "claim", "left_anti")
        .groupBy("row_key")
        .agg(F.collect_set("line_number").alias("dropped"))
    )

    def rebuild_text(line_array: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(line_array) - 1), "dropped"
        )
        return F.array_join(
            F.transform(kept_indices, lambda index: line_array[index]), "\n"
        )

    text = F.col("row.text")
    doc_lines = F.split(F.coalesce(text, F.lit("")), "\n")
    deduped_text = F.when(F.isnull("dropped"), text).otherwise(
        bind_once(doc_lines, rebuild_text)
    )
    row = F.col("row").withField("text", deduped_text)
    if counts:
        row = row.withField("n_lines", F.size(doc_lines).cast("bigint"))
        row = row.withField(
            "n_dropped", F.size(F.coalesce("dropped", F.array())).cast("bigint")
        )
    joined = pack_with_row_key(docs).join(
        broadcast_if_small(dropped_lines), "row_key", "left"
    )
    return joined.select(row.alias("row")).select("row.*")
