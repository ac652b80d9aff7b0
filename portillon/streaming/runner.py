"""Helpers for running checkpointed, restartable streaming queries."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from portillon.settings import Settings
from portillon.sources.atomic import IncrementalTable

Progress = Mapping[str, int]


def run_stream(writer: DataStreamWriter, output_dir: str, settings: Settings) -> None:
    """Run a streaming query, resuming from its checkpoint.

    The checkpoint is stored next to the output so that both are retained or deleted together.
    """
    trigger = (
        {"processingTime": settings.stream_interval}
        if settings.stream_interval
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", f"{output_dir}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def is_batch_applied(table: IncrementalTable, progress: Progress) -> bool:
    """Return whether the batch identified by ``progress`` has already been committed to the table."""
    return table.progress.get("batch", -1) >= progress["batch"]


def run_idempotent_stream(
    table: IncrementalTable,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, Progress], None],
    output_dir: str,
    settings: Settings,
) -> None:
    """Call ``process_batch(batch_df, progress)`` for each micro-batch not yet committed to ``table``.

    The callback must commit ``progress`` together with its write to ``table``. Spark replays the last batch after
    a restart; skipping it if already committed ensures it is applied exactly once.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        progress = {"batch": batch_id}
        if not is_batch_applied(table, progress):
            process_batch(batch_df, progress)

    run_stream(
        stream_df.writeStream.foreachBatch(process_batch_once), output_dir, settings
    )
