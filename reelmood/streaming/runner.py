"""Run streaming queries against idempotent `foreachBatch` sinks."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelmood.scratch import scratch_scope
from reelmood.sources.batch_tables import UpsertTable


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch handler and a reader for the current result.

    On restart, Spark replays the last batch with the same batch ID. Every sink keys its writes by
    that ID, which gives exactly-once semantics.
    """

    stream: DataFrame
    checkpoint_folder: str
    apply_batch: Callable[[DataFrame, int], object]
    result: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as `1 minute`, or process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint_folder)
            .foreachBatch(scratch_scope()(self.apply_batch))
            .trigger(**trigger)
            .start()
        )

    def run(self, interval: str | None = None) -> DataFrame:
        """Run the query until it terminates and return the result from the output table."""
        self.start(interval).awaitTermination()
        return self.result()


def build_aggregate_upsert_job(
    aggregate_df: DataFrame, table: UpsertTable, read_result: Callable[[], DataFrame]
) -> StreamJob:
    """Build a job that upserts the updated groups of a streaming aggregation."""

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # The batch is already written, but it must still be consumed to update the state store.
            updates_df.write.format("noop").mode("overwrite").save()
        else:
            table.upsert(updates_df, batch_id)

    return StreamJob(
        aggregate_df,
        checkpoint_folder(table.path),
        process_batch,
        read_result,
        "update",
    )


def checkpoint_folder(table_path: str) -> str:
    """Return the checkpoint location, nested under the table so both are moved or dropped together."""
    return f"{table_path}/_checkpoint"
