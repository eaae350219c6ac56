"""Streaming invoice ingest from uploaded workbook files.

Uploaded ``.xlsx`` reports are read with the ``binaryFile`` stream source and
decoded on the executors.  Each micro-batch normalises its rows, resolves
party ids, validates them, and writes the invoices that they change, merged with
what they were before.  Files apply by upload time, then file name, then
sheet row; the state keeps each key's first and best rows, so the result does
not depend on batch boundaries, restarts or replays, and late files are
accepted with no lateness limit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbill.operators import constraints, merge, normalize, quarantine
from fieldbill.operators.parties import resolve_party_ids
from fieldbill.schemas import INVOICE_DATA, INVOICE_KEY, INVOICE_TABLE
from fieldbill.session import prepare, written
from fieldbill.sources.workbooks import decode_uploads, read_workbook_rows, upload_tables
from fieldbill.streaming.updates import BatchRows, finish, limited

STATE_EXTRA = ["created_at", "last_updated"]
NO_LATENESS_LIMIT = "36500d"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def upload_stream(spark: SparkSession, source_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", "*.xlsx").option("maxFileAge", NO_LATENESS_LIMIT))
    return limited(reader, max_files_per_trigger).load(source_dir)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def upload_rows(files: DataFrame, parties: DataFrame, as_of: dt.datetime
                ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typed invoice rows of the uploads, rejected files and violations; each file is decoded once."""
    decoded = written(decode_uploads(files), "decoded")
    tables, lines = upload_tables(decoded)
    rows, file_rejects = read_workbook_rows(tables, lines)
    typed = normalize.enforce_invoice_schema(normalize.normalize_invoices(rows))
    ids = resolve_party_ids(typed, parties)
    arrival = F.struct(F.col("uploaded_at").alias("u"), F.col("file_name").alias("f"),
                       F.col("row_no").alias("r"))
    out = ids.withColumn("ingested_at", F.lit(as_of).cast("timestamp")).withColumn(
        "_arrival", arrival)
    return out, file_rejects, constraints.invoice_violations(out, ["file_name", "row_no"])


def _initial_state(stored: DataFrame, arrival_type) -> DataFrame:
    arrival = F.struct(F.lit(0).alias("_b"), *[
        F.lit(None).cast(f.dataType).alias(f.name) for f in arrival_type.fields[1:]])
    return merge.invoice_state(stored.select(*INVOICE_TABLE), arrival, STATE_EXTRA)


def merge_batch(prev: DataFrame, new: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The invoices that a batch touches: their state before (``prev``) merged with the batch's."""
    ts = F.lit(as_of).cast("timestamp")
    merged = merge.merge_invoice_state(prev.unionByName(new), extra=["created_at"])
    data = [c for c in INVOICE_DATA if c not in INVOICE_KEY]
    old = prev.select(*INVOICE_KEY, *[F.col(c).alias(f"_old_{c}") for c in data],
                      F.col("last_updated").alias("_old_updated"),
                      F.lit(True).alias("_was_stored"))
    joined = merged.join(old, INVOICE_KEY, "left")
    changed = F.lit(False)
    for c in data:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    keep = F.col("_was_stored").isNotNull() & ~changed
    return joined.withColumn("last_updated", F.when(keep, F.col("_old_updated")).otherwise(ts)).select(*new.columns)


class InvoiceUploadStream:
    """Keeps the invoice table current from uploaded workbook files.

    ``out_dir`` holds ``invoices`` (the rows that each batch changed) and ``rejects``.
    """

    def __init__(self, spark: SparkSession, out_dir: str, stored: DataFrame,
                 parties: DataFrame, as_of: dt.datetime | None = None):
        self.spark = prepare(spark)
        self.out = out_dir.rstrip("/")
        self.stored, self.parties, self.as_of = stored, parties, as_of
        self.changed = BatchRows(spark, f"{self.out}/invoices")
        self.rejects = BatchRows(spark, f"{self.out}/rejects")

    def process(self, files: DataFrame, batch_id: int) -> None:
        as_of = self.as_of or _now()
        rows, file_rejects, found = upload_rows(files, self.parties, as_of)
        null_numbers = rows.where(F.col("invoice_number").isNull()).select(
            F.lit("workbook_lines").alias("source"),
            F.concat_ws(":", "file_name", F.col("row_no").cast("string")).alias("unit"),
            F.lit("null:invoice_number").alias("error"),
            F.lit(None).cast("string").alias("payload"))
        changes = rows.where(F.col("invoice_number").isNotNull())
        ts = F.lit(as_of).cast("timestamp")
        new = merge.invoice_state(changes.withColumns({c: ts for c in STATE_EXTRA}),
                                  merge.change_arrival(["_arrival"]), STATE_EXTRA)
        new = written(merge.merge_invoice_state(new, extra=STATE_EXTRA), "changes")
        self.changed.write(merge_batch(self._before(new, batch_id), new, as_of), batch_id)
        self.rejects.write(quarantine.rejects(
            file_rejects, null_numbers,
            quarantine.violation_rejects(found, "workbook_lines", ["file_name", "row_no"])),
            batch_id)

    def _before(self, new: DataFrame, batch_id: int) -> DataFrame:
        """The state of the invoices in ``new`` before the batch."""
        keys = new.select(*INVOICE_KEY)
        prev = _initial_state(self.stored.join(keys, INVOICE_KEY, "left_semi"),
                              new.schema["_first_arrival"].dataType)
        earlier = self.changed.latest(INVOICE_KEY, batch_id)
        if earlier is None:
            return prev
        earlier = earlier.join(keys, INVOICE_KEY, "left_semi")
        return prev.join(earlier.select(*INVOICE_KEY), INVOICE_KEY, "left_anti").unionByName(earlier)

    def run(self, source_dir: str, checkpoint_dir: str,
            max_files_per_trigger: int | None = None) -> None:
        query = (upload_stream(self.spark, source_dir, max_files_per_trigger)
                 .writeStream.foreachBatch(self.process)
                 .option("checkpointLocation", checkpoint_dir)
                 .trigger(availableNow=True).start())
        finish([query])

    def invoices(self) -> DataFrame:
        """The current invoice table."""
        stored, changed = self.stored.select(*INVOICE_TABLE), self.changed.latest(INVOICE_KEY)
        if changed is None:
            return stored
        return (stored.join(changed.select(*INVOICE_KEY), INVOICE_KEY, "left_anti")
                .unionByName(changed.select(*INVOICE_TABLE)))


def stream_invoice_workbooks(spark: SparkSession, source_dir: str, out_dir: str,
                             checkpoint_dir: str, stored: DataFrame, parties: DataFrame,
                             max_files_per_trigger: int | None = None,
                             as_of: dt.datetime | None = None) -> DataFrame:
    """Run the streaming invoice ingest over the files present; return the invoice table."""
    stream = InvoiceUploadStream(spark, out_dir, stored, parties, as_of)
    stream.run(source_dir, checkpoint_dir, max_files_per_trigger)
    return stream.invoices()
