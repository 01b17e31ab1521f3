"""Exactly-once delivery of micro-batches to stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rentatlas.storage.table import StoredTable

# Versions of a streaming aggregate to retain. Readers must finish within this many micro-batches.
VERSIONS_KEPT = 5


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location (on shared storage) and trigger interval for a streaming query.

    Without an ``interval`` such as ``"5 minutes"``, the query processes all available data and then stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream: DataFrame,
        output_mode: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger).foreachBatch(process_batch).start()


def for_each_labelled_batch(
    stream: DataFrame,
    append_batch: Callable[[DataFrame, str], None],
    run: StreamConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``append_batch(batch_df, batch_label)`` for each micro-batch, with a label that is stable across replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        append_batch(batch_df, f"{query_id}-{batch_id}")

    return run.start(stream, output_mode, process_batch)


def write_streaming_aggregate(
    agg_df: DataFrame,
    table: StoredTable,
    run: StreamConfig,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Apply ``transform`` to a streaming aggregate and overwrite the table after each micro-batch.

    There is no watermark, because any month can still be revised. This suits aggregates by location and
    period, whose state and output grow with the number of periods rather than with input volume.
    Only the latest ``VERSIONS_KEPT`` table versions written by this stream are retained.
    """

    def overwrite_table(batch_df: DataFrame, _: int) -> None:
        table.write(transform(batch_df).hint("rebalance"), overwrite=True)
        table.remove_superseded(keep=VERSIONS_KEPT)

    return run.start(agg_df, "complete", overwrite_table)
