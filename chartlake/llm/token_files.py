"""Read and write a tokenized corpus as ORC files sorted by document id.

``<path>/tokens`` has one file per shard (a range of document ids) and one row per document. ORC
stores token ids as run-length encoded integers in stripes that separate tasks can read. Its row
index and a Bloom filter on ``doc_id`` let document lookups skip files, stripes and row groups.
``<path>/shards`` stores each shard's starting token offset. It is written last, so the partial
output of an interrupted job cannot be read.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.llm.tokens import encoder_for, read_tokenizer
from chartlake.llm.workers import prepare_workers, text_bytes
from chartlake.operators.joins import broadcast_if_small

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, start_in_shard bigint, n_tokens bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start bigint"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int = 0,
    stripe_bytes: int = 32 * 1024**2,
    row_index_stride: int = 1_000,
) -> None:
    """Tokenize each document (``doc_id, text``), append ``eos_id``, and write a new corpus.

    The number of shards follows the session's shuffle partition settings. ``row_index_stride`` is
    the size of the row groups that a lookup can skip; ORC requires at least 1,000.

    Every row is written, including duplicates, and other columns are ignored. A null or empty text
    yields only the EOS token. Rows with the same id are ordered by a hash of their text, and null
    ids sort last. Empty input produces an empty corpus. Fails if ``path`` already contains a corpus.
    """
    spark = docs.sparkSession
    tokenizer_definition = read_tokenizer(tokenizer_file)
    prepare_workers(spark)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            ids, offsets = encoder_for(tokenizer_definition).encode(
                batch["text"], eos_id
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "start_in_shard": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(offsets, ids.astype(np.int32)),
                }
            )
            tokens_written += len(ids)

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    shards = (
        docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("shard", F.spark_partition_id())
    )
    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 100,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    shards.mapInArrow(encode_shard, _TOKENS_SCHEMA).write.options(**options).orc(
        f"{path}/tokens"
    )

    sizes = (
        _read_stored_tokens(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    sizes.select("shard", shard_start.alias("shard_start")).write.orc(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes and Bloom filters.
    """
    shards = spark.read.schema(_SHARDS_SCHEMA).orc(f"{path}/shards")
    with_offsets = _read_stored_tokens(spark, path).join(
        broadcast_if_small(shards), "shard"
    )
    start = F.col("shard_start") + F.col("start_in_shard")
    return with_offsets.select("doc_id", start.alias("start"), "n_tokens", "ids")


def _read_stored_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")
