"""An exactly-once streaming sink for `TableStore`."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardstar.sources.store import TableStore

Progress = Mapping[str, int]


def commit_batches(
    stream_df: DataFrame,
    store: TableStore,
    job_name: str,
    process_batch: Callable[[DataFrame, Progress], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that passes each micro-batch and its progress marker to `process_batch`.

    The stream processes available data and stops, unless `every` sets an interval, e.g. "1 minute".

    `process_batch` must commit the progress marker as `notes`. Spark replays a batch if it stopped
    between the store commit and its own checkpoint commit. The batch ID is committed atomically
    with the tables, so such a replay is detected and skipped.
    """
    last_batch_key = f"{job_name}.last_batch"

    def process_if_new(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.notes.get(last_batch_key, -1)
        if batch_id > last_batch_id:
            process_batch(batch_df, {last_batch_key: batch_id})
        elif batch_id < last_batch_id:
            raise RuntimeError(
                f"The checkpoint of {job_name} is behind its tables in {store.root}."
            )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.option(
            "checkpointLocation", f"{store.root}/_streams/{job_name}"
        )
        .trigger(**trigger)
        .foreachBatch(process_if_new)
        .start()
    )
