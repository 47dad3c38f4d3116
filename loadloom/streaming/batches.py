"""Write a stream to versioned tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loadloom.session import default_settings
from loadloom.sources.versioned import AppendTable

# State has an entry per series, so use RocksDB to keep it on disk and off the heap, unless the session overrides this.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming query.

    By default the query stops after processing all available input. With an ``interval`` such as "5 minutes",
    it instead polls for new files at that interval until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def run_stream(
    stream_df: DataFrame,
    table: AppendTable,
    write_batch: Callable[[DataFrame, int], None],
    trigger: TriggerConfig,
) -> DataFrame:
    """Call ``write_batch`` on each micro-batch, then read ``table``, which ``write_batch`` must write to last.

    After a failure Spark replays the last batch with the same batch ID, and versioned tables skip IDs
    they have already committed. Together these give exactly-once semantics.
    """

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            # Stateful operators commit their state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_if_uncommitted)
        .option(
            "checkpointLocation",
            f"{table.workspace.folder.path}/checkpoints/{table.name}",
        )
        .trigger(
            **(
                {"processingTime": trigger.interval}
                if trigger.interval
                else {"availableNow": True}
            )
        )
    )
    with default_settings(stream_df.sparkSession, STATE_STORE_DEFAULTS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()
