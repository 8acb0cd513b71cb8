"""Streaming sinks that write micro-batches to a warehouse exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardlake.operators.staging import staging_scope
from wardlake.sources.warehouse import Transaction, Warehouse


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[DataFrame, int], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its ID. An incomplete batch is replayed after a crash.

    The checkpoint is stored in the warehouse under `stream_name`, so it always stays with the data.
    """

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with staging_scope(warehouse.spark):
            process_batch(batch, batch_id)

    writer = stream.writeStream.foreachBatch(process_with_cleanup)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/_streams/{stream_name}"
    ).start()


def publish_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch to the warehouse in its own transaction.

    The batch ID is committed with the changes, making the write idempotent. If the job fails after the commit
    but before Spark checkpoints the batch, the replayed batch is detected and skipped.
    """
    last_batch_key = f"{stream_name}.last_batch"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as tx:
            if tx.notes.get(last_batch_key) != batch_id:
                apply_batch(tx, batch)
                tx.notes[last_batch_key] = batch_id

    return for_each_batch(
        stream, warehouse, stream_name, commit_batch, trigger_interval
    )
