"""Streaming ticket ingest from arriving archive files.

Files landing in a folder are read with the file stream source, one whole
file per row.  Two streaming aggregations keep what the files have said so far
in Spark's state store: per receipt its first and winning version and every
invoice number named for it, per party its best candidate.  Each micro-batch
writes the tickets, bridge pairs and parties that its files changed.  The
number of a receipt that is still unknown waits in the receipt's state, and is
written once any file makes the receipt known.

No watermark is used: corrections may arrive arbitrarily late, and the merge
rules decide whether they change anything.  File time, file name and position
order the versions, never the arrival, so the result does not depend on how
files are grouped into batches, on restarts, or on a batch being repeated.  On
a cluster, keep large states on disk with Spark's RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbill.functions import split_list
from fieldbill.operators import merge, normalize, quarantine
from fieldbill.plans import ingest
from fieldbill.schemas import TICKET_TABLE
from fieldbill.session import prepare, written
from fieldbill.sources.archive import documents_and_failures
from fieldbill.streaming.updates import BatchRows, finish, limited

ARCHIVE_UNIT = ["file_name", "position"]
ARCHIVE_ORDER = ["file_time", "file_name", "position"]
NO_LATENESS_LIMIT = "36500d"


def archive_file_stream(spark: SparkSession, source_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving archive files as ``(file_name, payload)`` rows, one per file."""
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("maxFileAge", NO_LATENESS_LIMIT))
    raw = limited(reader, max_files_per_trigger).load(source_dir)
    return raw.select(F.col("_metadata.file_name").alias("file_name"),
                      F.col("value").alias("payload"))


class TicketArchiveStream:
    """Keeps the ticket table, bridge and parties current from arriving archive files.

    ``out_dir`` holds ``tickets`` (changed rows), ``bridge_added``,
    ``parties_added`` and ``rejects``; ``stored``, ``links`` and ``parties``
    are the tables before the stream started.  New and changed tickets are
    stamped with ``as_of``, or else with the time of their batch.
    """

    def __init__(self, spark: SparkSession, out_dir: str, stored: DataFrame, links: DataFrame,
                 parties: DataFrame, as_of: dt.datetime | None = None):
        self.spark = prepare(spark)
        self.out = out_dir.rstrip("/")
        self.stored, self.links, self.parties = stored, links, parties
        self.as_of = F.lit(as_of).cast("timestamp") if as_of else F.current_timestamp()
        self.changed = BatchRows(spark, f"{self.out}/tickets")
        self.bridge = BatchRows(spark, f"{self.out}/bridge_added")
        self.new_parties = BatchRows(spark, f"{self.out}/parties_added")

    def receipts(self, docs: DataFrame) -> DataFrame:
        """Per receipt, its merge state over all files so far and the numbers they name for it."""
        rows = ingest.conformed_tickets(docs, ARCHIVE_UNIT, self.as_of).where("receipt_id is not null")
        arrival = F.when(F.col("last_action_timestamp").isNotNull(),
                         merge.change_arrival(ingest.TICKET_CHANGE_ORDER))
        rows = rows.withColumns({**{c: F.col("ingested_at") for c in merge.STAMPS},
                                 "numbers": split_list("invoice_number")})
        numbers = F.array_distinct(F.flatten(F.collect_set("numbers")))
        return merge.merge_ticket_state(merge.ticket_state(rows, arrival, [*merge.STAMPS, "numbers"]),
                                        stamped=True, also={"numbers": numbers})

    def write_tickets(self, receipts: DataFrame, batch_id: int) -> None:
        """Write the tickets and bridge pairs of the receipts that a batch's files name.

        The receipts are stored first: every other use of them would update and save the stream's state again.
        """
        receipts = written(receipts, "batch-receipts")
        arrival = receipts.schema["_first_arrival"].dataType
        before = F.struct(F.lit(0).alias("_b"), *[F.lit(None).cast(f.dataType).alias(f.name)
                                                  for f in arrival.fields[1:]])
        stored = self.stored.join(receipts.select("receipt_id"), "receipt_id", "left_semi")
        merged = receipts.where(F.col("_winner_arrival").isNotNull()).drop("numbers")
        rows = merge.ticket_state(stored, before, merge.STAMPS).unionByName(merged)
        self.changed.write(merge.merge_ticket_state(rows, stamped=True).select(*TICKET_TABLE), batch_id)

        known = stored.select("receipt_id").unionByName(merged.select("receipt_id")).distinct()
        pairs = receipts.select("receipt_id", F.explode("numbers").alias("invoice_number"))
        present, earlier = self.links.select("receipt_id", "invoice_number"), self.bridge.read(batch_id)
        if earlier is not None:
            present = present.unionByName(earlier.drop("batch"))
        self.bridge.write(merge.add_absent_pairs(present, pairs.join(known, "receipt_id", "left_semi")),
                          batch_id)

    def write_parties(self, parties: DataFrame, batch_id: int) -> None:
        """Write the unregistered parties that a batch's files name, each as all files so far have it."""
        self.new_parties.write(merge.add_unseen_parties(self.parties, parties), batch_id)

    def run(self, source_dir: str, checkpoint_dir: str,
            max_files_per_trigger: int | None = None) -> None:
        """Process every file present now, in batches, then stop (``availableNow``)."""
        files = archive_file_stream(self.spark, source_dir, max_files_per_trigger)
        docs, _ = ingest.archived_documents(files)
        rows = documents_and_failures(files)
        rejects = quarantine.archive_rejects(rows, normalize.document_rejections(rows))
        writers = {
            "tickets": self.receipts(docs).writeStream.outputMode("update")
            .foreachBatch(self.write_tickets),
            "parties": normalize.extract_parties(docs, ARCHIVE_ORDER).writeStream
            .outputMode("update").foreachBatch(self.write_parties),
            "rejects": rejects.writeStream.format("parquet").option("path", f"{self.out}/rejects"),
        }
        running = [writer.option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{name}")
                   .trigger(availableNow=True).start() for name, writer in writers.items()]
        finish(running)

    def tickets(self) -> DataFrame:
        """The current ticket table (34 columns)."""
        stored, changed = self.stored.select(*TICKET_TABLE), self.changed.latest(["receipt_id"])
        if changed is None:
            return stored
        return stored.join(changed.select("receipt_id"), "receipt_id", "left_anti").unionByName(changed)

    def bridge_added(self) -> DataFrame:
        """The (receipt_id, invoice_number) pairs added to the bridge so far."""
        rows = self.bridge.read()
        return self.links.select("receipt_id", "invoice_number").limit(0) if rows is None else rows.drop("batch")

    def parties_added(self) -> DataFrame:
        """The (duns, name, party_type) rows added to the party table so far."""
        rows = self.new_parties.latest(["duns"])
        return self.parties.select("duns", "name", "party_type").limit(0) if rows is None else rows

    def rejects(self) -> DataFrame:
        """The files and documents that could not be read or merged."""
        return self.spark.read.parquet(f"{self.out}/rejects")


def stream_ticket_archive(spark: SparkSession, source_dir: str, out_dir: str,
                          checkpoint_dir: str, stored: DataFrame, links: DataFrame,
                          parties: DataFrame, max_files_per_trigger: int | None = None,
                          as_of: dt.datetime | None = None) -> DataFrame:
    """Run the streaming ticket ingest over the files present and return the ticket table."""
    stream = TicketArchiveStream(spark, out_dir, stored, links, parties, as_of)
    stream.run(source_dir, checkpoint_dir, max_files_per_trigger)
    return stream.tickets()


def stream_archive_to_log(spark: SparkSession, source_dir: str, log_dir: str,
                          checkpoint_dir: str, max_files_per_trigger: int | None = None,
                          as_of: dt.datetime | None = None) -> DataFrame:
    """Append arriving archive files' conformed rows to the ticket log.

    Each batch's rows go to its own ``batch=<id>`` folder, overwritten if the
    batch is replayed, so every file is appended exactly once; unparsable
    files are set aside under ``rejects``.  Returns the whole log.
    """
    prepare(spark)
    log = BatchRows(spark, f"{log_dir.rstrip('/')}/rows")
    rejects = BatchRows(spark, f"{log_dir.rstrip('/')}/rejects")

    def process(files: DataFrame, batch_id: int) -> None:
        docs, file_rejects = ingest.archived_documents(files)
        rows = ingest.ticket_log_rows(docs, ARCHIVE_UNIT, as_of or F.current_timestamp())
        log.write(rows.drop("_arrival", "fetched_at"), batch_id)
        rejects.write(file_rejects, batch_id)

    query = (archive_file_stream(spark, source_dir, max_files_per_trigger)
             .writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    finish([query])
    return log.read().drop("batch")
