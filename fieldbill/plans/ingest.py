"""Ingest flows: fetched documents and workbooks into the current-state tables.

Each flow builds its results as DataFrames first and then writes them as new
snapshots (or appends) under an output folder, so a failed run leaves the
previous state untouched and a repeated run is harmless.  The merge steps are
aggregations keyed by the table keys; everything else is narrow.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbill.functions import channel, parse_ticket_time
from fieldbill.operators import constraints, merge, normalize, quarantine
from fieldbill.operators.parties import resolve_party_ids
from fieldbill.schemas import INVOICE_DATA, TICKET_DATA
from fieldbill.sources import archive as archive_source
from fieldbill.sources.receipts import DOCUMENT_IDENTITY, with_fetch_arrival
from fieldbill.sources.workbooks import FILE_ORDER, read_workbook_rows, with_file_arrival

TICKET_CHANGE_ORDER = ["_arrival", "link_index"]
INVOICE_CHANGE_ORDER = ["_arrival"]


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


# Tickets ---------------------------------------------------------------------

def conformed_tickets(docs: DataFrame, unit: list[str], as_of: dt.datetime,
                      channel_rule: str | None = "current_ticket") -> DataFrame:
    """Ticket rows per document and link; ``docs`` must carry ``_arrival``."""
    return normalize.conform_tickets(docs, unit, _ts(as_of), channel_rule)


def mergeable(conformed: DataFrame) -> DataFrame:
    """Conformed rows that can be merged: a receipt id and a last-action time."""
    return conformed.where(F.col("receipt_id").isNotNull()
                           & F.col("last_action_timestamp").isNotNull())


def bridge_candidates(docs: DataFrame, stored: DataFrame) -> DataFrame:
    """(receipt_id, invoice_number) pairs named by documents of known receipts.

    A receipt is known when it is stored or when one of its documents has a
    parsable last-action time (so it is merged in this run).  Stale versions'
    pairs count too.
    """
    pairs = normalize.split_invoice_numbers(docs, "itemID", "invoiceNumber")
    merged = (docs.where(F.col("itemID").isNotNull()
                         & parse_ticket_time("lastActionDatetime").isNotNull())
              .select(F.col("itemID").alias("receipt_id")))
    known = stored.select("receipt_id").unionByName(merged).distinct()
    return pairs.join(known, "receipt_id", "left_semi")


@dataclass
class TicketIngest:
    tickets: DataFrame
    bridge_added: DataFrame
    parties_added: DataFrame
    rejects: DataFrame
    violations: DataFrame


def ingest_tickets(stored: DataFrame, links: DataFrame, parties: DataFrame, docs: DataFrame,
                   unit: list[str], as_of: dt.datetime, guarded=None,
                   deduplicated: bool = False) -> TicketIngest:
    """Conform, validate and merge fetched documents.

    ``docs`` are documents with ``requested_duns``, ``fetched_at`` and an
    ``_arrival`` order, identified by ``unit``; repeated deliveries count once
    (pass ``deduplicated`` when they are already distinct).  Returns the new
    ticket table (34 columns), the bridge pairs and parties to add, the
    rejected documents and all constraint violations.
    """
    if not deduplicated:
        docs = normalize.distinct_documents(docs)
    conformed = conformed_tickets(docs, unit, as_of)
    changes = mergeable(conformed)
    kwargs = {"guarded": guarded} if guarded else {}
    tickets = merge.upsert_tickets_stamped(stored, changes, TICKET_CHANGE_ORDER, _ts(as_of),
                                           **kwargs)

    bridge_added = merge.add_absent_pairs(links, bridge_candidates(docs, stored))
    arrival = [c for c in ("fetched_at", *unit) if c in docs.columns]
    extracted = normalize.extract_parties(docs, arrival)
    parties_added = merge.add_unseen_parties(parties, extracted)

    rejected = docs.select(*unit, normalize.document_rejections(docs).alias("_why"))
    if unit == DOCUMENT_IDENTITY:
        doc_rejects = quarantine.document_rejects(rejected, F.col("_why"))
    else:
        doc_rejects = quarantine.archived_document_rejects(rejected, F.col("_why"))
    found = constraints.ticket_violations(conformed, unit + ["link_index"])
    return TicketIngest(tickets, bridge_added, parties_added, doc_rejects, found)


def fetched_documents(receipt_docs: DataFrame) -> DataFrame:
    """The receipt document table with the fetch arrival order."""
    return with_fetch_arrival(receipt_docs)


def archived_documents(archive_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents parsed from archive files, in fetch shape, plus file rejects."""
    docs, rejects = archive_source.parse_payloads(archive_rows)
    return archive_source.as_fetched_documents(docs), rejects


def ticket_log_rows(docs: DataFrame, unit: list[str], as_of: dt.datetime) -> DataFrame:
    """Rows to append to the ticket log: conformed, raw channel, repeats kept."""
    return conformed_tickets(docs, unit, as_of, channel_rule=None)


def rebuild_tickets(ticket_log: DataFrame) -> DataFrame:
    """The current ticket table rebuilt from the log of every ingested version.

    Versions apply in ingest order: the greatest last-action time wins its
    guarded columns (earliest ingest on ties), the earliest ingest supplies
    the rest.  The channel follows the current ticket rule.  Rows tied on
    ingest time are ordered by their values, column by column (NULL first),
    so the pick is stable and only exact repeats tie.
    """
    rows = (ticket_log.where(F.col("receipt_id").isNotNull()
                             & F.col("last_action_timestamp").isNotNull())
            .withColumn("submission_source", channel("submission_source", "current_ticket")))
    arrival = F.struct(F.col("ingested_at").alias("_i"),
                       *[F.col(c) for c in TICKET_DATA if c != "ingested_at"])
    return merge.merge_ticket_state(merge.ticket_state(rows, arrival)).select(*TICKET_DATA)


def rebuild_invoices(invoice_log: DataFrame) -> DataFrame:
    """The current invoice table rebuilt from the log of every ingested status row.

    Rows apply by ingest time, then status date with NULL last; rows tied on both
    are ordered by their values.  They merge as uploaded rows do, and the channel
    follows the current invoice rule.
    """
    rows = (invoice_log.select(*INVOICE_DATA).where(F.col("invoice_number").isNotNull())
            .withColumn("submission_type", channel("submission_type", "current_invoice")))
    arrival = F.struct(F.col("ingested_at").alias("_i"), F.col("status_date").isNull().alias("_n"),
                       F.col("status_date").alias("_s"),
                       *[F.col(c) for c in INVOICE_DATA if c not in ("ingested_at", "status_date")])
    return merge.merge_invoice_state(merge.invoice_state(rows, arrival)).select(*INVOICE_DATA)


def replay_archive(stored: DataFrame, archive_docs: DataFrame) -> DataFrame:
    """Latest archived invoice number per receipt (file time, position, file name)."""
    docs = archive_docs.select(F.col("itemID").alias("receipt_id"),
                               F.col("invoiceNumber").alias("invoice_number"),
                               "file_time", "file_name", "position")
    return merge.latest_invoice_numbers(docs, ["file_time", "position", "file_name"]).join(
        stored.select("receipt_id"), "receipt_id", "left_semi")


def replay_bridge_additions(links: DataFrame, stored: DataFrame, archive_docs: DataFrame
                            ) -> DataFrame:
    """Absent stripped pairs of replayed documents, for stored receipts only."""
    pairs = normalize.split_invoice_numbers(archive_docs, "itemID", "invoiceNumber")
    pairs = pairs.join(stored.select("receipt_id"), "receipt_id", "left_semi")
    return merge.add_absent_pairs(links, pairs)


# Invoices --------------------------------------------------------------------

def invoice_rows(files: DataFrame, lines: DataFrame, parties: DataFrame, as_of: dt.datetime,
                 raw_channel: bool = False, order: Sequence[str] = FILE_ORDER
                 ) -> tuple[DataFrame, DataFrame]:
    """Normalised, typed invoice rows with party ids, and the rejected files.

    Rows keep ``file_id``, ``row_no`` and an ``_arrival`` (by default upload
    time, file id, row).  ``raw_channel`` keeps the submission type as written.
    """
    rows, file_rejects = read_workbook_rows(files, lines)
    normal = normalize.normalize_invoices(rows, None if raw_channel else "current_invoice")
    typed = normalize.enforce_invoice_schema(normal)
    ids = resolve_party_ids(typed, parties)
    out = with_file_arrival(ids, order).withColumn("ingested_at", _ts(as_of))
    return out, file_rejects


@dataclass
class InvoiceIngest:
    invoices: DataFrame
    rejects: DataFrame
    violations: DataFrame


def ingest_invoices(stored: DataFrame, files: DataFrame, lines: DataFrame, parties: DataFrame,
                    as_of: dt.datetime, prepared=None) -> InvoiceIngest:
    """Read, normalise, validate and merge workbook rows into the invoice table.

    ``prepared`` may pass the ``(rows, file_rejects)`` of :func:`invoice_rows`
    when the caller has already built (and materialised) them.
    """
    rows, file_rejects = prepared or invoice_rows(files, lines, parties, as_of)
    found = constraints.invoice_violations(rows)
    null_numbers = rows.where(F.col("invoice_number").isNull()).select(
        F.lit("workbook_lines").alias("source"),
        F.concat_ws(":", F.col("file_id").cast("string"), F.col("row_no").cast("string"))
        .alias("unit"),
        F.lit("null:invoice_number").alias("error"), F.lit(None).cast("string").alias("payload"))
    changes = rows.where(F.col("invoice_number").isNotNull())
    invoices = merge.upsert_invoices_stamped(stored, changes, INVOICE_CHANGE_ORDER, _ts(as_of))
    return InvoiceIngest(invoices, quarantine.rejects(file_rejects, null_numbers), found)

