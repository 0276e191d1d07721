"""Base class for streaming jobs: resuming from a checkpoint and replaying tables as streams."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import deque
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from statmirror.sources.tables import read_table
from statmirror.sources.task_sizes import bounded_tasks
from statmirror.sources.workspace import scratch_scope
from statmirror.streaming.landing import Landing


class StreamJob(ABC):
    """A streaming job whose micro-batches update tables under `root`, next to its checkpoint.

    Spark replays a micro-batch if the query stopped before committing it, so `apply_batch`
    must be idempotent, even after a partial run.
    """

    # The input tables to read as streams, and the unused columns to drop from them.
    inputs: ClassVar[tuple[str, ...]]
    unread: ClassVar[tuple[str, ...]] = ()

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations. `streams` are given in the order of `inputs`."""
        (stream,) = streams
        return stream.drop(*self.unread)

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_name: str) -> None:
        """Write one micro-batch of the prepared stream. `batch_name` is stable across retries."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last micro-batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, with trigger interval `every` or, if unset, `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
            .start()
        )

    def backfill(self, data_dir: str, deliveries: int) -> DataFrame:
        """Replay the tables in `data_dir` through the job in arrival order and return the result.

        After each delivery, the query resumes from its checkpoint, processes the new data and stops.
        Only rows already delivered by an earlier backfill are skipped.
        """
        landings = [
            Landing(self.spark, f"{self.root}/landing", table) for table in self.inputs
        ]
        tables = (
            read_table(self.spark, data_dir, name).drop(*self.unread)
            for name in self.inputs
        )
        with scratch_scope(self.spark):
            pending = [
                deque(dest.waiting(df, deliveries))
                for dest, df in zip(landings, tables)
            ]
            # Run at least once: the last delivery of a crashed run may still be unprocessed.
            for _ in range(max(1, *map(len, pending))):
                for landing, loads in zip(landings, pending, strict=True):
                    if loads:
                        landing.deliver(*loads.popleft())
                streams = [landing.stream() for landing in landings]
                with bounded_tasks(streams[0]):
                    self.start(*streams).awaitTermination()
        return self.result()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply_batch(batch, f"batch{batch_id}")
