"""Runnable jobs: each takes a SparkSession and the folder of stored tables.

A job reads the tables it needs from ``tables_dir`` (one ``<name>.parquet``
per table), builds one lazy plan from the operators and returns the result
DataFrame without collecting it.  Jobs that also persist results write below
the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbill.functions import CHANNEL_RULES, channel, parse_ticket_time
from fieldbill.operators import constraints, merge, normalize, parties, quarantine
from fieldbill.plans import audit, ingest, position, refresh, reports, turnaround, views
from fieldbill.schemas import INVOICE_DATA, INVOICE_KEY, TICKET_GUARDED, TICKET_GUARDED_STORED
from fieldbill.session import cut_lineage, prepare, run_dir, written
from fieldbill.sources import archive as archive_source
from fieldbill.sources import api, export, logs, receipts, workbooks
from fieldbill.sources.receipts import DOCUMENT_IDENTITY, FETCH_ORDER
from fieldbill.sources.lasting import TicketTables
from fieldbill.sources.tables import read_if_written, read_table


def _tables(spark: SparkSession, tables_dir: str):
    prepare(spark)
    return lambda name: read_table(spark, tables_dir, name)


# Current-state reports -------------------------------------------------------

def ticket_monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly ticket KPIs per supplier, month of creation and channel."""
    t = _tables(spark, tables_dir)
    return reports.ticket_monthly_kpis(t("ticket_store"))


def ticket_quarterly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly roll-up of the monthly ticket KPIs."""
    t = _tables(spark, tables_dir)
    return reports.ticket_quarterly_kpis(reports.ticket_monthly_kpis(t("ticket_store")))


def manual_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets entered through the manual channel."""
    t = _tables(spark, tables_dir)
    return reports.manual_tickets(t("ticket_store")).select(
        "receipt_id", "supplier", "buyer", "submission_source", "ticket_created_timestamp",
        "total_amount")


def manual_entry_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manual tickets per supplier, quarter and creator."""
    t = _tables(spark, tables_dir)
    return reports.manual_entry_by_user(t("ticket_store"))


def manual_entry_semiannual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manual tickets per supplier, half-year and buyer."""
    t = _tables(spark, tables_dir)
    return reports.manual_entry_semiannual(t("ticket_store"))


def invoice_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices per supplier, month and channel."""
    t = _tables(spark, tables_dir)
    return reports.invoice_monthly(t("invoice_store"))


def combined_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct union of the monthly invoice and ticket report keys."""
    t = _tables(spark, tables_dir)
    return reports.combined_keys(reports.invoice_monthly(t("invoice_store")),
                                 reports.ticket_monthly_kpis(t("ticket_store")))


def combined_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly invoice and ticket volumes aligned per supplier, month and channel."""
    t = _tables(spark, tables_dir)
    return reports.combined_monthly(reports.invoice_monthly(t("invoice_store")),
                                    reports.ticket_monthly_kpis(t("ticket_store")))


def combined_monthly_by_buyer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly invoice and ticket volumes aligned per supplier, month, channel and buyer."""
    t = _tables(spark, tables_dir)
    return reports.combined_monthly_by_buyer(t("invoice_store"), t("ticket_store"))


def combined_monthly_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The combined monthly report pivoted to automated and manual columns."""
    return reports.combined_monthly_wide(combined_monthly(spark, tables_dir))


def combined_monthly_by_buyer_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The combined monthly-by-buyer report pivoted to automated and manual columns."""
    return reports.combined_monthly_by_buyer_wide(combined_monthly_by_buyer(spark, tables_dir))


def invoice_status_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each supplier's invoices of a month and channel spread over payment statuses."""
    t = _tables(spark, tables_dir)
    return reports.invoice_status_turnaround(t("invoice_store"))


def month_end_ticket_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets and money that awaited approval or an invoice at each month's end."""
    t = _tables(spark, tables_dir)
    return position.month_end_position(t("ticket_store"), t("ticket_invoice_links"))


def order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly ticket report in its published order, with positions."""
    return reports.order_report(ticket_monthly_kpis(spark, tables_dir))


def refresh_monthly_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily refresh: new tickets and invoices merged, and the monthly reports brought up to date.

    Writes both tables and both reports.  Returns the report rows that differ
    from those before.
    """
    t = _tables(spark, tables_dir)
    out, found = run_dir(spark, "refresh_monthly_reports"), []
    fetched, uploaded = _fetch_time(t), _upload_time(t)
    changes = ingest.mergeable(ingest.conformed_tickets(_docs(t), DOCUMENT_IDENTITY, fetched))
    rows, _ = ingest.invoice_rows(t("workbooks"), t("workbook_lines"), t("party_registry"), uploaded)
    merged = {
        "tickets": (refresh.TICKETS, t("ticket_store"), fetched, merge.upsert_tickets_stamped(
            t("ticket_store"), changes, ingest.TICKET_CHANGE_ORDER, F.lit(fetched))),
        "invoices": (refresh.INVOICES, t("invoice_store"), uploaded, merge.upsert_invoices_stamped(
            t("invoice_store"), rows.where(F.col("invoice_number").isNotNull()), ingest.INVOICE_CHANGE_ORDER, F.lit(uploaded))),
    }
    for name, (report, before, as_of, table) in merged.items():
        table.write.parquet(f"{out}/{name}")
        after = spark.read.parquet(f"{out}/{name}")
        changed = after.where(F.col("last_updated") == F.lit(as_of).cast("timestamp"))
        stored = written(report.build(before), f"{name}-report")
        keys = written(refresh.changed_keys(report, before, changed), f"{name}-keys")
        refresh.refreshed(report, stored, keys, after).write.parquet(f"{out}/{name}_report")
        found.append(refresh.differences(report, name, stored, spark.read.parquet(f"{out}/{name}_report")))
    return found[0].unionByName(found[1])


# Legacy turnaround reports ---------------------------------------------------

def latest_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently ingested logged version per ticket number."""
    t = _tables(spark, tables_dir)
    return turnaround.latest_tickets(t("ticket_log"))


def latest_invoice_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently ingested logged row per invoice number and status."""
    t = _tables(spark, tables_dir)
    return turnaround.latest_invoice_statuses(t("invoice_log"))


def active_invoice_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged invoice rows that are neither cancelled nor disputed."""
    t = _tables(spark, tables_dir)
    return turnaround.active_invoice_events(t("invoice_log"))


def _ticket_turnaround(spark, tables_dir, dims, monthly=False):
    t = _tables(spark, tables_dir)
    latest = turnaround.latest_tickets(t("ticket_log"), dims + turnaround.TICKET_MEASURED)
    return turnaround.ticket_turnaround(latest, dims, monthly)


def ticket_turnaround_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy ticket turnaround per supplier id and channel."""
    return _ticket_turnaround(spark, tables_dir, ["supplier_duns"])


def ticket_turnaround_by_buyer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy ticket turnaround per buyer id and channel."""
    return _ticket_turnaround(spark, tables_dir, ["buyer_duns"])


def ticket_turnaround_by_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy ticket turnaround per supplier id, buyer id and channel."""
    return _ticket_turnaround(spark, tables_dir, ["supplier_duns", "buyer_duns"])


def ticket_turnaround_supplier_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy ticket turnaround per supplier id, channel and month of submission."""
    return _ticket_turnaround(spark, tables_dir, ["supplier_duns"], monthly=True)


def ticket_turnaround_buyer_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy ticket turnaround per buyer id, channel and month of submission."""
    return _ticket_turnaround(spark, tables_dir, ["buyer_duns"], monthly=True)


def supplier_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical supplier name per supplier id over the latest logged tickets."""
    t = _tables(spark, tables_dir)
    return turnaround.supplier_names(turnaround.latest_tickets(
        t("ticket_log"), ["supplier_duns", "supplier"]))


def buyer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical buyer name per buyer id over the latest logged tickets."""
    t = _tables(spark, tables_dir)
    return turnaround.buyer_names(turnaround.latest_tickets(
        t("ticket_log"), ["buyer_duns", "buyer"]))


def _named(spark, tables_dir, dims, monthly=False):
    t = _tables(spark, tables_dir)
    names = [turnaround.NAME_OF[d] for d in dims]
    latest = turnaround.latest_tickets(t("ticket_log"), dims + names + turnaround.TICKET_MEASURED)
    return turnaround.ticket_turnaround_named(latest, dims, monthly)


def ticket_turnaround_by_supplier_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy ticket turnaround per supplier id and channel, with the supplier's name."""
    return _named(spark, tables_dir, ["supplier_duns"])


def ticket_turnaround_by_buyer_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy ticket turnaround per buyer id and channel, with the buyer's name."""
    return _named(spark, tables_dir, ["buyer_duns"])


def ticket_turnaround_by_pair_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy ticket turnaround per supplier and buyer id, with both names."""
    return _named(spark, tables_dir, ["supplier_duns", "buyer_duns"])


def ticket_turnaround_supplier_monthly_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy monthly ticket turnaround per supplier id, with the supplier's name."""
    return _named(spark, tables_dir, ["supplier_duns"], monthly=True)


def ticket_turnaround_buyer_monthly_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy monthly ticket turnaround per buyer id, with the buyer's name."""
    return _named(spark, tables_dir, ["buyer_duns"], monthly=True)


def invoice_turnaround_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy invoice turnaround per supplier name, channel and month of status date."""
    t = _tables(spark, tables_dir)
    return turnaround.invoice_turnaround(turnaround.latest_invoice_statuses(
        t("invoice_log"), ["supplier", *turnaround.INVOICE_MEASURED]))


def invoice_supplier_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical supplier name per supplier id over the latest logged invoice statuses."""
    t = _tables(spark, tables_dir)
    return turnaround.invoice_supplier_names(turnaround.latest_invoice_statuses(
        t("invoice_log"), ["supplier_duns", "supplier"]))


def invoice_turnaround_monthly_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy invoice turnaround per supplier id, with the supplier's canonical name."""
    t = _tables(spark, tables_dir)
    return turnaround.invoice_turnaround_named(turnaround.latest_invoice_statuses(
        t("invoice_log"), ["supplier_duns", "supplier", *turnaround.INVOICE_MEASURED]))


# Audits ----------------------------------------------------------------------

def resubmitted_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets whose number occurs more than once, with group size and creation order."""
    t = _tables(spark, tables_dir)
    return audit.resubmitted_tickets(t("ticket_store"))


def resubmitted_tickets_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resubmission audit by join; NULL ticket numbers drop out."""
    t = _tables(spark, tables_dir)
    return audit.resubmitted_tickets_joined(t("ticket_store"))


def duplicate_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets sharing number and creation time, joined back to every row of the number."""
    t = _tables(spark, tables_dir)
    return audit.duplicate_tickets(t("ticket_store"))


def resubmission_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus repeats of ticket numbers."""
    t = _tables(spark, tables_dir)
    return audit.resubmission_count(t("ticket_store"))


def surplus_bridge_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bridge rows repeating a pair already present."""
    t = _tables(spark, tables_dir)
    return audit.surplus_bridge_rows(t("ticket_invoice_links"))


def singleton_bridge_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bridge pairs seen exactly once."""
    t = _tables(spark, tables_dir)
    return audit.singleton_bridge_rows(t("ticket_invoice_links"))


def dedupe_ticket_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bridge with repeated pairs removed, lowest id kept."""
    t = _tables(spark, tables_dir)
    return audit.dedupe_ticket_invoices(t("ticket_invoice_links"))


def flipped_ticket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket matches against the external invoice ledger per supplier and buyer."""
    t = _tables(spark, tables_dir)
    return audit.flipped_ticket_counts(t("ticket_store"), t("ledger_invoices"))


def reconcile_ledgers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven distinct reconciliation counts per supplier and buyer."""
    t = _tables(spark, tables_dir)
    return audit.reconcile_ledgers(t("ticket_store"), t("ticket_invoice_links"),
                                   t("ledger_tickets"), t("ledger_invoices"))


def verify_log_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets and invoices whose newest logged state the current tables lack."""
    t = _tables(spark, tables_dir)
    lacking = {"tickets": audit.lacking_versions(ingest.rebuild_tickets(t("ticket_log")), t("ticket_store"), ["receipt_id"], "last_action_timestamp"),
               "invoices": audit.lacking_versions(ingest.rebuild_invoices(t("invoice_log")), t("invoice_store"), INVOICE_KEY, "status_date")}
    rows = lacking["tickets"].withColumn("source", F.lit("tickets")).unionByName(
        lacking["invoices"].withColumn("source", F.lit("invoices")), allowMissingColumns=True)
    return rows.select("source", "receipt_id", *INVOICE_KEY, "problem", "logged_version", "stored_version")


# Receipt documents -----------------------------------------------------------

def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _run_time(frame: DataFrame, column: str) -> dt.datetime:
    """The run time of a job over stored inputs: the latest time in ``column``.

    Stamping merged rows with the latest input time instead of the wall clock
    makes a rerun over the same inputs produce the same table.
    """
    micros = frame.agg(F.max(F.unix_micros(column))).first()[0]
    if micros is None:
        return _now()
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def _fetch_time(t) -> dt.datetime:
    return _run_time(t("receipt_docs"), "fetched_at")


def _upload_time(t) -> dt.datetime:
    return _run_time(t("workbooks"), "uploaded_at")


def _docs(t) -> DataFrame:
    return normalize.distinct_documents(ingest.fetched_documents(t("receipt_docs")))


def flatten_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt documents flattened to ticket text columns, one row per link."""
    t = _tables(spark, tables_dir)
    return normalize.flatten_receipts(t("receipt_docs"), DOCUMENT_IDENTITY).distinct()


def extract_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation, cancellation and last-dispute details per document."""
    t = _tables(spark, tables_dir)
    acts = normalize.extract_actions(F.col("actions"))
    return t("receipt_docs").select(*DOCUMENT_IDENTITY,
                                    *[v.alias(k) for k, v in acts.items()]).distinct()


def enforce_ticket_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed times and amount per document."""
    t = _tables(spark, tables_dir)
    docs = t("receipt_docs")
    typed = normalize.enforce_ticket_schema(docs)
    return docs.select(*DOCUMENT_IDENTITY, *[v.alias(k) for k, v in typed.items()]).distinct()


def normalize_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw channel value seen, mapped under each of the four channel rules."""
    t = _tables(spark, tables_dir)
    raw = (t("receipt_docs").select(F.col("submissionSource").alias("raw_value"))
           .unionByName(t("ticket_log").select(F.col("submission_source").alias("raw_value")))
           .unionByName(t("workbook_lines").select(F.col("submission_type").alias("raw_value")))
           .unionByName(t("invoice_log").select(F.col("submission_type").alias("raw_value")))
           .distinct())
    return raw.select("raw_value", *[channel("raw_value", rule).alias(rule)
                                     for rule in CHANNEL_RULES])


def split_invoice_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (receipt, invoice number) pairs from the stored tickets' lists."""
    t = _tables(spark, tables_dir)
    return normalize.split_invoice_numbers(t("ticket_store"))


def extract_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier and buyer ids with names from the documents, suppliers first."""
    t = _tables(spark, tables_dir)
    return normalize.extract_parties(t("receipt_docs"), FETCH_ORDER)


def merge_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parties to add: extracted ids not yet registered."""
    t = _tables(spark, tables_dir)
    return merge.add_unseen_parties(t("party_registry"),
                                    normalize.extract_parties(t("receipt_docs"), FETCH_ORDER))


def merge_ticket_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bridge pairs to add from the documents' invoice lists."""
    t = _tables(spark, tables_dir)
    candidates = ingest.bridge_candidates(t("receipt_docs"), t("ticket_store"))
    return merge.add_absent_pairs(t("ticket_invoice_links"), candidates)


def _upsert(spark, tables_dir, guarded):
    t = _tables(spark, tables_dir)
    changes = ingest.mergeable(ingest.conformed_tickets(_docs(t), DOCUMENT_IDENTITY,
                                                        _fetch_time(t)))
    return merge.upsert_tickets(t("ticket_store"), changes, ingest.TICKET_CHANGE_ORDER, guarded)


def upsert_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched versions merged into the ticket table, all 19 guarded columns."""
    return _upsert(spark, tables_dir, TICKET_GUARDED)


def upsert_tickets_three_guards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ticket merge as the stored upsert behaves: three guarded columns."""
    return _upsert(spark, tables_dir, TICKET_GUARDED_STORED)


def stamp_audit_columns(spark: SparkSession, tables_dir: str,
                        as_of: dt.datetime | None = None) -> DataFrame:
    """Creation and last-change times of the merged tickets."""
    t = _tables(spark, tables_dir)
    as_of = as_of or _fetch_time(t)
    changes = ingest.mergeable(ingest.conformed_tickets(_docs(t), DOCUMENT_IDENTITY, as_of))
    stamped = merge.upsert_tickets_stamped(t("ticket_store"), changes,
                                           ingest.TICKET_CHANGE_ORDER, F.lit(as_of))
    return stamped.select("receipt_id", "created_at", "last_updated")


def incremental_ticket_window(spark: SparkSession, tables_dir: str,
                              as_of: dt.date | None = None,
                              lookback_days: int = receipts.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Documents last acted on in the lookback window before the run date.

    Without ``as_of``, the run date is the UTC date of the latest parsable
    last-action time, so the window covers the most recent week of activity.
    """
    t = _tables(spark, tables_dir)
    docs = t("receipt_docs")
    if as_of is None:
        latest = F.max(F.to_date(parse_ticket_time("lastActionDatetime")))
        as_of = docs.agg(latest).first()[0] or dt.date.today()
    return receipts.incremental_window(docs, as_of, lookback_days)


def backfill_fetch_requests(spark: SparkSession, tables_dir: str,
                            start_date: dt.date = dt.date(2024, 1, 15),
                            end_date: dt.date = dt.date(2025, 6, 10)) -> DataFrame:
    """Historical fetch plan: one window per supplier and calendar month."""
    t = _tables(spark, tables_dir)
    return receipts.backfill_requests(t("party_registry"), start_date, end_date)


def missed_fetch_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of dates that no weekly fetch covered, per supplier, to plan a catch-up fetch."""
    t = _tables(spark, tables_dir)
    return receipts.missed_windows(archive_source.fetches(t("receipt_archive")),
                                   t("party_registry"))


def check_ticket_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constraint violations of the conformed document rows; violators are quarantined."""
    t = _tables(spark, tables_dir)
    conformed = ingest.conformed_tickets(_docs(t), DOCUMENT_IDENTITY, _now())
    unit = DOCUMENT_IDENTITY + ["link_index"]
    found = constraints.ticket_violations(conformed, unit)
    quarantine.append_rejects(quarantine.violation_rejects(found, "receipt_docs", unit),
                              f"{run_dir(spark, 'check_ticket_constraints')}/rejects")
    return found


def unreconciled_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice numbers that only the tickets or only the external ledger know."""
    t = _tables(spark, tables_dir)
    return audit.unreconciled_invoices(t("ticket_store"), t("ticket_invoice_links"),
                                       t("ledger_invoices"))


def check_party_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constraint violations of the party table."""
    t = _tables(spark, tables_dir)
    return constraints.party_violations(t("party_registry"))


def check_bridge_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constraint violations of the bridge table."""
    t = _tables(spark, tables_dir)
    return constraints.bridge_violations(t("ticket_invoice_links"), t("ticket_store"))


# Archive, replay and logs ----------------------------------------------------

def _archive(t):
    return ingest.archived_documents(t("receipt_archive").select("file_name", "payload"))


def parse_receipt_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved responses parsed into documents; unparsable files are quarantined."""
    t = _tables(spark, tables_dir)
    docs, rejects = _archive(t)
    quarantine.append_rejects(rejects, f"{run_dir(spark, 'parse_receipt_archive')}/rejects")
    return docs.select("file_name", "position", "supplier_duns", "file_time",
                       F.col("itemID").alias("receipt_id"),
                       F.col("invoiceNumber").alias("invoice_number"),
                       F.col("lastActionDatetime").alias("last_action_text"))


def backfill_invoice_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tickets whose invoice number the latest archived document overwrites.

    Writes the ticket table with the numbers replaced.
    """
    t = _tables(spark, tables_dir)
    docs, _ = _archive(t)
    stored = t("ticket_store")
    latest = ingest.replay_archive(stored, docs)
    out = run_dir(spark, "backfill_invoice_numbers")
    merge.apply_invoice_numbers(stored, latest).drop("changed").write.parquet(f"{out}/tickets")
    return merge.backfill_invoice_numbers(stored, latest)


def replay_receipt_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive replay: invoice numbers backfilled and absent bridge pairs added.

    Writes the updated ticket table, the bridge additions and the rejects.
    """
    t = _tables(spark, tables_dir)
    docs, rejects = _archive(t)
    stored, links = t("ticket_store"), t("ticket_invoice_links")
    out = run_dir(spark, "replay_receipt_archive")
    quarantine.append_rejects(rejects, f"{out}/rejects")
    updated = merge.apply_invoice_numbers(stored, ingest.replay_archive(stored, docs))
    updated.drop("changed").write.parquet(f"{out}/tickets")
    ingest.replay_bridge_additions(links, stored, docs).write.parquet(f"{out}/bridge_added")
    after = spark.read.parquet(f"{out}/tickets")
    changed = updated.select("receipt_id", "changed")
    return after.select("receipt_id", "invoice_number").join(changed, "receipt_id")


def retry_rejected_files(spark: SparkSession, tables_dir: str, repaired: DataFrame, attempts: int = 3) -> DataFrame:
    """Archive files that could not be read, tried again with the ``repaired`` ones (``file_name, payload``).

    A file that can be read is replayed once, together with all other files, so
    its file time decides what it changes.  After ``attempts`` readings a file
    stays rejected.  Writes the updated tickets, the bridge additions and the
    remaining rejects; returns what became of each rejected file.
    """
    t = _tables(spark, tables_dir)
    stored, out = t("ticket_store"), run_dir(spark, "retry_rejected_files")
    archive = t("receipt_archive").select("file_name", "payload").where(F.col("payload").isNotNull())
    docs, failed = archive_source.retry_files(archive, repaired.limit(0), 1)
    left = rejected = written(failed, "rejected")
    read, settled = [], []
    for attempt in range(2, attempts + 1):
        found, failed = archive_source.retry_files(left, repaired, attempt)
        read.append(written(found, "repaired"))
        failed = written(failed, "rejected")
        settled.append(left.join(failed, "file_name", "left_anti").select("file_name", F.lit(attempt).alias("_attempts")))
        left = failed
    left.write.parquet(f"{out}/rejects")
    repaired_docs = reduce(DataFrame.unionByName, read)
    docs = docs.unionByName(repaired_docs)
    latest = written(ingest.replay_archive(stored, docs), "latest")
    merge.apply_invoice_numbers(stored, latest).drop("changed").write.parquet(f"{out}/tickets")
    ingest.replay_bridge_additions(t("ticket_invoice_links"), stored, docs).write.parquet(f"{out}/bridge_added")
    merged = reduce(DataFrame.unionByName, settled)
    documents = repaired_docs.groupBy("file_name").agg(F.count(F.lit(1)).alias("documents"))
    supplied = latest.groupBy("file_name").agg(F.count(F.lit(1)).alias("tickets_supplied"))
    outcome = rejected.select("file_name")
    for found in (merged, documents, supplied):
        outcome = outcome.join(found, "file_name", "left")
    return outcome.select(
        "file_name", F.col("_attempts").isNotNull().alias("merged"), F.coalesce("_attempts", F.lit(attempts)).alias("attempts"),
        F.coalesce("documents", F.lit(0)).alias("documents"), F.coalesce("tickets_supplied", F.lit(0)).alias("tickets_supplied"))


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected input: broken archive files, incomplete workbooks, bad documents."""
    t = _tables(spark, tables_dir)
    _, archive_rejects = _archive(t)
    _, workbook_rejects = workbooks.read_workbook_rows(t("workbooks"), t("workbook_lines"))
    docs = _docs(t)
    doc_rejects = quarantine.document_rejects(docs, normalize.document_rejections(docs))
    found = quarantine.rejects(archive_rejects, workbook_rejects, doc_rejects)
    path = f"{run_dir(spark, 'quarantine_rejects')}/rejects"
    quarantine.append_rejects(found, path)
    return spark.read.parquet(path)


def archive_raw_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw response per fetch written to the archive before any cleaning."""
    t = _tables(spark, tables_dir)
    responses = archive_source.documents_for_archive(_docs(t))
    archive_source.write_archive(responses, f"{run_dir(spark, 'archive')}/receipts")
    return responses.select("fetch_id", "file_name", "supplier_duns", "fetched_at",
                            "document_count")


def append_ticket_log(spark: SparkSession, tables_dir: str, log: str | None = None) -> DataFrame:
    """Append this ingest's conformed rows, raw channel kept, to the ticket log at ``log``.

    Without ``log`` a new one is begun.  Returns the appended rows.
    """
    t = _tables(spark, tables_dir)
    docs = ingest.fetched_documents(t("receipt_docs"))
    as_of = _now()
    rows = ingest.ticket_log_rows(docs, DOCUMENT_IDENTITY, as_of)
    return logs.append_log(rows, log or f"{run_dir(spark, 'logs')}/ticket_log", as_of).select(
        "fetch_id", "position", "receipt_id", "href", "submission_source",
        "last_action_timestamp")


# Workbooks -------------------------------------------------------------------

def read_workbook_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result rows of the uploaded workbooks, stamped with the report's supplier."""
    t = _tables(spark, tables_dir)
    rows, rejects = workbooks.read_workbook_rows(t("workbooks"), t("workbook_lines"))
    quarantine.append_rejects(rejects, f"{run_dir(spark, 'read_workbook_rows')}/rejects")
    return rows.drop("uploaded_at", "file_name")


def normalize_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook rows renamed to invoice columns with blank buyers replaced."""
    t = _tables(spark, tables_dir)
    rows, _ = workbooks.read_workbook_rows(t("workbooks"), t("workbook_lines"))
    return normalize.normalize_invoices(rows.drop("uploaded_at", "file_name"))


def enforce_invoice_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed dates and amount of every workbook line."""
    t = _tables(spark, tables_dir)
    lines = t("workbook_lines")
    return normalize.enforce_invoice_schema(lines).select(
        "file_id", "row_no", "invoice_date", "status_date", "amount")


def resolve_party_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier and buyer ids of the workbook rows, by exact registered name."""
    t = _tables(spark, tables_dir)
    rows, _ = workbooks.read_workbook_rows(t("workbooks"), t("workbook_lines"))
    return parties.resolve_party_ids(rows, t("party_registry")).select(
        "file_id", "row_no", "supplier", "supplier_duns", "buyer", "buyer_duns")


def check_invoice_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constraint violations of the normalised invoice rows; violators are quarantined."""
    t = _tables(spark, tables_dir)
    rows, _ = ingest.invoice_rows(t("workbooks"), t("workbook_lines"), t("party_registry"),
                                  _now())
    found = constraints.invoice_violations(rows)
    quarantine.append_rejects(
        quarantine.violation_rejects(found, "workbook_lines", ["file_id", "row_no"]),
        f"{run_dir(spark, 'check_invoice_constraints')}/rejects")
    return found


def upsert_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook rows merged into the invoice table, latest status date winning."""
    t = _tables(spark, tables_dir)
    as_of = _upload_time(t)
    rows, _ = ingest.invoice_rows(t("workbooks"), t("workbook_lines"), t("party_registry"),
                                  as_of)
    return merge.upsert_invoices_stamped(
        t("invoice_store"), rows.where(F.col("invoice_number").isNotNull()),
        ingest.INVOICE_CHANGE_ORDER, F.lit(as_of))


def append_invoice_log(spark: SparkSession, tables_dir: str, log: str | None = None) -> DataFrame:
    """Append the workbooks' normalised rows, raw submission type kept, to the invoice log at ``log``.

    Without ``log`` a new one is begun.  Returns the appended rows.
    """
    t = _tables(spark, tables_dir)
    as_of = _now()
    rows, _ = ingest.invoice_rows(t("workbooks"), t("workbook_lines"), t("party_registry"),
                                  as_of, raw_channel=True)
    return logs.append_log(rows.select("file_id", "row_no", *INVOICE_DATA),
                           log or f"{run_dir(spark, 'logs')}/invoice_log", as_of).select(
        "file_id", "row_no", "invoice_number", "supplier", "buyer", "supplier_duns",
        "status_date", "amount", "submission_type")


# Ingest flows ----------------------------------------------------------------

def _write_ticket_rejects(result: ingest.TicketIngest, out: str) -> None:
    quarantine.append_rejects(
        quarantine.rejects(result.rejects, quarantine.violation_rejects(
            result.violations, "receipt_docs", DOCUMENT_IDENTITY + ["link_index"])),
        f"{out}/rejects")


def _write_ticket_ingest(spark, result: ingest.TicketIngest, out: str) -> DataFrame:
    _write_ticket_rejects(result, out)
    result.tickets.write.parquet(f"{out}/tickets")
    result.bridge_added.write.mode("append").parquet(f"{out}/bridge_added")
    result.parties_added.write.mode("append").parquet(f"{out}/parties_added")
    return spark.read.parquet(f"{out}/tickets")


def weekly_ticket_run(spark: SparkSession, tables_dir: str, as_of: dt.date,
                      transport: str = "https", target: str | None = None, **options: str) -> DataFrame:
    """The regular run: every supplier's last seven days, asked of the API and ingested.

    ``target`` as for :func:`ingest_ticket_fetch`.
    """
    t = _tables(spark, tables_dir)
    requests = receipts.weekly_request(t("party_registry"), as_of).distinct()
    answers = api.read_receipts(spark, requests, transport, **options)
    return _ingest_fetch(spark, t, answers, target)


def catch_up_ticket_run(spark: SparkSession, tables_dir: str, as_of: dt.date, transport: str = "https",
                        positions: str | None = None, target: str | None = None, **options: str) -> DataFrame:
    """A regular run that asks for all that was missed since each supplier's last fetch.

    ``positions`` is the table of how far each supplier was fetched, which the run
    extends; without one, the archived responses
    tell.  ``target`` as for :func:`ingest_ticket_fetch`.  Returns each supplier's
    window and how many documents and tickets it brought.
    """
    t = _tables(spark, tables_dir)
    day = F.to_date("file_time")
    fetched = archive_source.fetches(t("receipt_archive")).where(day < F.lit(as_of)).select(
        F.col("supplier_duns").alias("duns"), day.alias("fetched_to"))
    saved = positions or f"{run_dir(spark, 'catch_up_ticket_run')}/positions"
    if positions and (before := read_if_written(spark, positions)) is not None:
        fetched = before
    last = fetched.groupBy("duns").agg(F.max("fetched_to").alias("fetched_to"))
    requests = written(receipts.catch_up_requests(t("party_registry"), last, as_of), "requests")
    docs, failed = api.fetch_receipts(spark, requests, transport, **options)
    before = t("ticket_store").select(F.col("receipt_id").alias("itemID"), F.col("last_action_timestamp").alias("_before"),
                                      F.lit(True).alias("_stored"))
    per_ticket = docs.groupBy(F.col("requested_duns").alias("duns"), "itemID").agg(
        F.count(F.lit(1)).alias("_documents"), F.max(parse_ticket_time("lastActionDatetime")).alias("_latest"))
    counts = written(per_ticket.join(before, "itemID", "left").groupBy("duns").agg(
        F.sum("_documents").alias("documents"),
        F.count_if(F.col("_stored").isNull() & F.col("itemID").isNotNull()).alias("tickets_new"),
        F.count_if(F.col("_before") < F.col("_latest")).alias("tickets_advanced")), "counts")
    _ingest_fetch(spark, t, docs, target)
    # Positions are saved once the answers are merged; who did not answer is asked for the same dates again.
    missed = failed.select("duns", F.lit(True).alias("_failed")).distinct()
    reached = F.when(F.col("_failed"), F.col("start_date")).otherwise(F.col("end_date"))
    requests.join(missed, "duns", "left").select("duns", reached.alias("fetched_to")).write.mode("append").parquet(saved)
    return requests.join(counts, "duns", "left").select("duns", "start_date", "end_date", *[
        F.coalesce(c, F.lit(0)).alias(c) for c in ("documents", "tickets_new", "tickets_advanced")])


def ingest_ticket_fetch(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Weekly ticket ingest of the fetched documents into tickets, bridge and parties.

    Archives each raw response, conforms and validates the documents,
    quarantines rejects, writes the merged ticket table and appends the new
    bridge pairs and parties.  Returns the new ticket table.

    With ``target``, a folder of lasting tables, the run builds on what the runs
    before left there; the first one starts from the stored tables.
    """
    t = _tables(spark, tables_dir)
    return _ingest_fetch(spark, t, t("receipt_docs"), target)


def _ingest_fetch(spark, t, fetched: DataFrame, target: str | None = None) -> DataFrame:
    out = run_dir(spark, "ingest_ticket_fetch")
    # The distinct documents feed five writes; materialising them once in the
    # shared folder saves re-reading and re-deduplicating the input each time.
    docs = cut_lineage(normalize.distinct_documents(ingest.fetched_documents(fetched)))
    as_of = _run_time(docs, "fetched_at")
    archive_source.write_archive(archive_source.documents_for_archive(docs), f"{out}/archive")
    stored = t("ticket_store"), t("ticket_invoice_links"), t("party_registry")
    if target:
        tables = TicketTables(spark, target, *stored)
        _write_ticket_rejects(tables.ingest(docs, as_of)[1], out)
        return tables.tickets()
    result = ingest.ingest_tickets(*stored, docs, DOCUMENT_IDENTITY, as_of,
                                   deduplicated=True)
    return _write_ticket_ingest(spark, result, out)


def successive_ticket_runs(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The fetched history loaded in one run per year of fetching, each on the tables the last one left.

    ``target`` is the folder of the lasting tables, by default a new one.  Returns
    what each run read, rejected and changed.
    """
    t = _tables(spark, tables_dir)
    out = run_dir(spark, "successive_ticket_runs")
    tables = TicketTables(spark, target or f"{out}/tables", t("ticket_store"), t("ticket_invoice_links"), t("party_registry"))
    docs = cut_lineage(_docs(t).withColumn("run_year", F.year("fetched_at")))
    runs = []
    for (year,) in sorted(docs.select("run_year").distinct().collect()):
        fetched = docs.where(F.col("run_year") == year).drop("run_year")
        read = fetched.agg(F.count(F.lit(1)).alias("documents"),
                           F.count(normalize.document_rejections(fetched)).alias("rejected")).first()
        changes, result = tables.ingest(fetched, _run_time(fetched, "fetched_at"))
        _write_ticket_rejects(result, out)
        runs.append({"run_year": year, **read.asDict(), **changes})
    return spark.createDataFrame(runs, "run_year int, documents long, rejected long, tickets_inserted long, tickets_updated long, "
                                       "tickets_total long, pairs_added long, parties_added long")


def ingest_invoice_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice report ingest of the uploaded workbooks into the invoice table.

    Rejects incomplete files, quarantines rows without an invoice number and
    rows breaking constraints, writes the merged invoice table and returns it.
    """
    t = _tables(spark, tables_dir)
    return _ingest_invoices(spark, t, t("workbooks"), t("workbook_lines"), workbooks.FILE_ORDER)


def ingest_invoice_uploads(spark: SparkSession, tables_dir: str, uploads: str) -> DataFrame:
    """:func:`ingest_invoice_workbooks` for the .xlsx files of the folder ``uploads``."""
    t = _tables(spark, tables_dir)
    decoded = cut_lineage(workbooks.read_xlsx_uploads(spark, uploads))
    return _ingest_invoices(spark, t, *workbooks.upload_tables(decoded), workbooks.UPLOAD_ORDER)


def _ingest_invoices(spark, t, files: DataFrame, lines: DataFrame, order: list[str]) -> DataFrame:
    out = run_dir(spark, "ingest_invoice_workbooks")
    as_of = _run_time(files, "uploaded_at")
    rows, file_rejects = ingest.invoice_rows(files, lines, t("party_registry"), as_of, order=order)
    # The typed rows feed the merge, the violations and the rejects; they are
    # materialised once in the shared folder instead of being rebuilt for each.
    result = ingest.ingest_invoices(t("invoice_store"), None, None, None, as_of,
                                    prepared=(cut_lineage(rows), file_rejects))
    quarantine.append_rejects(
        quarantine.rejects(result.rejects, quarantine.violation_rejects(
            result.violations, "workbook_lines", ["file_id", "row_no"])), f"{out}/rejects")
    result.invoices.write.parquet(f"{out}/invoices")
    return spark.read.parquet(f"{out}/invoices")


def rebuild_invoices_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current invoice table rebuilt from the legacy log, written as a new snapshot."""
    t = _tables(spark, tables_dir)
    out = run_dir(spark, "rebuild_invoices_from_log")
    ingest.rebuild_invoices(t("invoice_log")).write.parquet(f"{out}/invoices")
    return spark.read.parquet(f"{out}/invoices")


def rebuild_tickets_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current ticket table rebuilt from the legacy log, written as a new snapshot."""
    t = _tables(spark, tables_dir)
    out = run_dir(spark, "rebuild_tickets_from_log")
    ingest.rebuild_tickets(t("ticket_log")).write.parquet(f"{out}/tickets")
    return spark.read.parquet(f"{out}/tickets")


def evolve_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy ticket log read under the current ticket table's wider schema.

    Log files stay as written; the audit columns they lack read as NULL.  The
    log is appended to a dataset alongside current rows, and reading it with
    ``mergeSchema`` shows the old rows with NULL in the new columns.
    """
    t = _tables(spark, tables_dir)
    path = f"{run_dir(spark, 'evolve_table')}/tickets"
    for rows in (t("ticket_log"), t("ticket_store")):
        rows.write.mode("append").parquet(path)
    return merge.evolve_table(logs.read_log(spark, path), t("ticket_store"))


def export_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly ticket report written as CSV with a header, read back typed."""
    report = ticket_monthly_kpis(spark, tables_dir)
    path = f"{run_dir(spark, 'export_report_csv')}/ticket_monthly_kpis"
    export.write_csv(report, path)
    return export.read_csv(spark, path, report.schema)


def export_ordered_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report that has a published order, written as CSV in that order.

    One folder per report; its files, read by name, give the rows in order.
    Returns the order: each exported row's position and what it is sorted by.
    """
    built = {name: job(spark, tables_dir) for name, job in {
        "ticket_monthly_kpis": ticket_monthly_kpis, "invoice_monthly": invoice_monthly,
        "combined_monthly": combined_monthly, "manual_entry_by_user": manual_entry_by_user,
        "manual_entry_semiannual": manual_entry_semiannual, "combined_monthly_wide": combined_monthly_wide,
        "combined_monthly_by_buyer_wide": combined_monthly_by_buyer_wide}.items()}
    out, exported = run_dir(spark, "export_ordered_reports"), []
    for name, report in built.items():
        ordered = reports.in_published_order(report, reports.PUBLISHED_ORDER[name])
        export.write_csv(ordered.drop("position"), f"{out}/{name}")
        exported.append(reports.order_keys(ordered, name, reports.PUBLISHED_ORDER[name]))
    return reduce(DataFrame.unionByName, exported)


def publish_report_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the nine current and seventeen legacy reports as SQL views.

    Returns each view's name and row count, computed by SQL over the views.
    """
    prepare(spark)
    names = views.publish_views(spark, tables_dir)
    return views.view_row_counts(spark, names)
