"""What each micro-batch of a stream writes, kept as one folder per batch.

A batch writes the rows it changed and no others.  A batch that is repeated
after a failure overwrites its own folder, so no effect is lost or doubled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from fieldbill.sources.tables import read_if_written


#: A batch costs seconds whatever its size, so small files are taken by the thousands; their total size bounds memory.
BATCH_BYTES = 256 * 1024 * 1024


def limited(reader: DataStreamReader, max_files_per_trigger: int | None) -> DataStreamReader:
    """``reader`` taking at most that many files in a batch or, by default, ``BATCH_BYTES`` of files."""
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.option("maxBytesPerTrigger", str(BATCH_BYTES))


class BatchRows:
    """A table stored as one ``batch=<id>`` folder per micro-batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read(self, before: int | None = None) -> DataFrame | None:
        """All rows with their ``batch``, or None if no batch has written any yet."""
        if before == 0:
            return None
        rows = read_if_written(self.spark, self.path)
        if rows is None:
            return None
        return rows if before is None else rows.where(F.col("batch") < before)

    def latest(self, key: Sequence[str], before: int | None = None) -> DataFrame | None:
        """The last written row of each key."""
        rows = self.read(before)
        if rows is None:
            return None
        last = F.max_by(F.struct(*[c for c in rows.columns if c != "batch"]), "batch")
        return rows.groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(last.alias("_row")).select("_row.*")


def finish(queries: list[StreamingQuery]) -> None:
    """Wait until all queries have ended; if one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
