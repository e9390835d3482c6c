"""Write a stream to a versioned table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import step_scratch
from tillhouse.sources.tables import Table


class Source(Protocol):
    """A streaming source backed by input files or a stored table."""

    def stream(self, batch_bytes: int | None = None) -> DataFrame: ...


@dataclass(frozen=True)
class Flow:
    """Passes each micro-batch of `stream` to `commit`, with the version of `table` it must write.

    After a failure, Spark replays the unfinished batch with the same rows and batch ID. Each commit
    records its query and batch IDs, so an already committed batch is skipped even if other jobs
    have written to the table since. Scratch storage is cleaned up after each batch.
    """

    stream: DataFrame
    table: Table
    commit: Callable[[DataFrame, int], None]

    def run(self) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start().awaitTermination()

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start an available-now query, or run indefinitely at an `interval` such as '1 minute'."""
        # Update mode emits changed groups for aggregations and new rows for other queries.
        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            self._commit_once
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return writer.trigger(**trigger).start(
            checkpointLocation=self.table.progress_path
        )

    def _commit_once(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.table
        query_id = Folder(table.spark, table.progress_path).read_json("metadata")["id"]
        with table.writing(stream=query_id, batch=batch_id), step_scratch(table.spark):
            last_metadata = table.latest_note_with("stream")
            if last_metadata.get("stream", query_id) != query_id:
                raise RuntimeError(
                    f"{table.path} was fed by a stream whose progress is gone"
                )
            if last_metadata.get("batch", -1) >= batch_id:
                # A stateful query only commits its state if the batch is consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                self.commit(batch_df, table.last_version() + 1)
