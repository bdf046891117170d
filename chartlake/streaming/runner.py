"""Stream into a warehouse with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chartlake.plans.models import models_following
from chartlake.sources.scratch import Scratch
from chartlake.sources.warehouse import StagedWrite, Warehouse

_CHECKPOINT_DIR = "_streams"


def has_checkpoint(warehouse: Warehouse, name: str) -> bool:
    """Return whether the named stream has a checkpoint to resume from."""
    return warehouse.folder.exists(f"{_CHECKPOINT_DIR}/{name}")


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    stage_batch: Callable[[DataFrame, Scratch], Sequence[StagedWrite]],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that commits the writes staged by ``stage_batch`` for each micro-batch.

    A batch's writes are committed atomically, together with its batch id. Spark replays the last
    batch if it stopped before checkpointing it; the stored id is used to skip that replay.
    The checkpoint lives in the warehouse, so a stream restarted with the same ``name`` resumes.

    With a ``trigger_interval`` such as ``"1 minute"``, the stream runs until it is stopped. Without
    one, it processes all available data and terminates, like a scheduled job.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # If the checkpoint is lost, batch ids restart from 0 under a new query id.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        progress_key = f"stream/{name}/{query_id}"
        warehouse.refresh()
        if batch_id <= warehouse.marks.get(progress_key, -1):
            # Stateful operators save their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with models_following(warehouse), Scratch(warehouse.spark) as scratch:
            warehouse.commit(
                *stage_batch(batch_df, scratch),
                operation=name,
                marks={progress_key: batch_id},
            )

    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/{_CHECKPOINT_DIR}/{name}")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(commit_batch)
        .start()
    )
