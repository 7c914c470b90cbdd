"""Checkpointed sinks for the streaming jobs: append to a table, or append update-mode rows for latest-version reads."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass
class Kept:
    """Tables that a stream keeps from one micro-batch to the next, in a folder per micro-batch."""

    root: str
    batch_id: int = 0
    made: list[int] = field(default_factory=list)

    def last(self, name: str, like: DataFrame) -> DataFrame:
        """The table as the last micro-batch left it; before the first one an empty table like ``like``."""
        if self.batch_id == 0:
            return like.where("false")
        return like.sparkSession.read.parquet(f"{self.root}/{self.batch_id - 1}/{name}")

    def keep(self, name: str, table: DataFrame) -> DataFrame:
        """Write the table for the next micro-batch and return it read back."""
        path = f"{self.root}/{self.batch_id}/{name}"
        table.write.mode("overwrite").parquet(path)
        return table.sparkSession.read.parquet(path)

    def tidy(self, df: DataFrame) -> None:
        """Remove what this run kept for micro-batches that are complete and can't be repeated."""
        sc = df.sparkSession.sparkContext
        self.made.append(self.batch_id)
        while self.made[0] < self.batch_id - 1:
            old = sc._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{self.made.pop(0)}")
            old.getFileSystem(sc._jsc.hadoopConfiguration()).delete(old, True)


@dataclass
class StatefulStream:
    """A stream whose output depends on earlier micro-batches: ``step`` makes it from the new rows and the kept tables.

    Each step is an ordinary Spark job over all keys at once, so its cost
    grows with the rows and not with a call per key.
    """

    rows: DataFrame
    step: Callable[[DataFrame, Kept], DataFrame]


def append_to_table(stream: DataFrame | StatefulStream, path: str, checkpoint: str, available_now: bool = True,
                    processing_time: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once file commits tracked in ``checkpoint``.

    A restart with the same checkpoint resumes after the last committed
    batch, so rows are neither lost nor written twice. The table of a
    :class:`StatefulStream` is partitioned by ``batch``.
    """
    if isinstance(stream, StatefulStream):
        return append_updates(stream, path, checkpoint, available_now, processing_time)
    w = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    w = w.outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()


def append_updates(stream: DataFrame | StatefulStream, path: str, checkpoint: str, available_now: bool = True,
                   processing_time: str | None = None) -> StreamingQuery:
    """Append update-mode output (rows carry a per-key version) to a Parquet table, once per batch.

    ``foreachBatch`` writes each batch id to its own folder and replaces what
    an interrupted run left there, so a batch replayed after a failure is not
    stored twice.
    """
    kept = Kept(f"{checkpoint}/kept")

    def write(batch: DataFrame, batch_id: int) -> None:
        if isinstance(stream, StatefulStream):
            kept.batch_id = batch_id
            batch = stream.step(batch, kept)
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        if isinstance(stream, StatefulStream):
            kept.tidy(batch)

    rows = stream.rows if isinstance(stream, StatefulStream) else stream
    w = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("update")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()
