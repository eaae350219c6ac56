"""Legacy turnaround reports over the append-only ticket and invoice logs.

The legacy store keeps every ingested version, so reports first take the most
recently ingested row per ticket number (or per invoice number and status) and
then aggregate.  The latest-row step is an aggregation (``max`` of a struct
led by the ingest time), not a window, so it combines partially on the map
side and a hot key never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbill.functions import channel, month_start, whole_days
from fieldbill.schemas import INVOICE_DATA, TICKET_DATA

INVOICE_ACTIVE_EXCLUDED = ["Cancelled", "Disputed"]
#: What the turnaround reports read of a log besides their keys.
TICKET_MEASURED = ["submission_source", "submitted_timestamp", "last_submitted_timestamp",
                   "approved_timestamp", "service_date_to", "total_amount"]
INVOICE_MEASURED = ["submission_type", "invoice_date", "status_date", "amount"]


def latest_per_key(log: DataFrame, key: list[str], order_col: str = "ingested_at") -> DataFrame:
    """The row with the greatest ``order_col`` per key; NULL keys group together.

    Ties on ``order_col`` are broken by the remaining columns, so the pick is
    deterministic and identical when a task is retried.
    """
    rest = [c for c in log.columns if c not in key and c != order_col]
    best = F.max(F.struct(F.col(order_col).alias("_o"), *[F.col(c) for c in rest])).alias("_b")
    picked = log.groupBy(*key).agg(best)
    return picked.select(*[F.col(c) if c in key else
                           F.col("_b._o").alias(c) if c == order_col else
                           F.col(f"_b.{c}").alias(c) for c in log.columns])


def latest_tickets(ticket_log: DataFrame, columns: Sequence[str] = TICKET_DATA) -> DataFrame:
    """The most recently ingested logged version per ticket number.

    Only ``columns`` are read; they also break ties.
    """
    wanted = {*columns, "ticket_number", "ingested_at"}
    return latest_per_key(ticket_log.select(*[c for c in TICKET_DATA if c in wanted]), ["ticket_number"])


def latest_invoice_statuses(invoice_log: DataFrame, columns: Sequence[str] = INVOICE_DATA) -> DataFrame:
    """The most recently ingested logged row per invoice number and status.

    Only ``columns`` are read; they also break ties.
    """
    wanted = {*columns, "invoice_number", "status", "ingested_at"}
    return latest_per_key(invoice_log.select(*[c for c in INVOICE_DATA if c in wanted]),
                          ["invoice_number", "status"])


def active_invoice_events(invoices: DataFrame) -> DataFrame:
    """Invoice rows neither cancelled nor disputed; a NULL status stays."""
    status = F.col("status")
    return invoices.where(status.isNull() | ~status.isin(*INVOICE_ACTIVE_EXCLUDED))


def _mean(days: Column) -> Column:
    return F.avg(days).cast("double")


def ticket_turnaround(latest: DataFrame, dims: list[str], monthly: bool = False) -> DataFrame:
    """Volume, value and mean approval and submission days per ``dims`` and channel.

    The channel follows the legacy ticket rule; ``monthly`` adds the month of
    submission.  Means are unrounded and include negative lags.
    """
    keys = dims + ["submission_source_group"] + (["activity_month"] if monthly else [])
    rows = latest.select(
        *dims,
        channel("submission_source", "legacy_ticket").alias("submission_source_group"),
        month_start("submitted_timestamp").alias("activity_month"),
        "total_amount",
        whole_days("last_submitted_timestamp", "approved_timestamp").alias("_approval"),
        whole_days("service_date_to", "submitted_timestamp").alias("_lag"))
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.sum("total_amount").alias("total_amount"),
        _mean(F.col("_approval")).alias("avg_approval_days"),
        _mean(F.col("_lag")).alias("avg_submission_lag_days"))


NAME_OF = {"supplier_duns": "supplier", "buyer_duns": "buyer"}


def ticket_turnaround_named(latest: DataFrame, dims: list[str], monthly: bool = False
                            ) -> DataFrame:
    """:func:`ticket_turnaround` plus each id's canonical name, in one pass.

    The canonical name of an id is the smallest name over all latest rows with
    that id.  Every latest row falls in exactly one report group, so the
    smallest name per group, then per id across the (small) report, is the
    same value; the log is aggregated once instead of once more per lookup.
    A NULL id gets a NULL name.
    """
    keys = dims + ["submission_source_group"] + (["activity_month"] if monthly else [])
    names = [NAME_OF[d] for d in dims]
    rows = latest.select(
        *dims, *names,
        channel("submission_source", "legacy_ticket").alias("submission_source_group"),
        month_start("submitted_timestamp").alias("activity_month"),
        "total_amount",
        whole_days("last_submitted_timestamp", "approved_timestamp").alias("_approval"),
        whole_days("service_date_to", "submitted_timestamp").alias("_lag"))
    report = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.sum("total_amount").alias("total_amount"),
        _mean(F.col("_approval")).alias("avg_approval_days"),
        _mean(F.col("_lag")).alias("avg_submission_lag_days"),
        *[F.min(n).alias(f"_min_{n}") for n in names])
    out = report
    for d, n in zip(dims, names):
        per_id = F.min(f"_min_{n}").over(Window.partitionBy(d))
        out = out.withColumn(n, F.when(F.col(d).isNotNull(), per_id))
    return out.drop(*[f"_min_{n}" for n in names])


def canonical_names(rows: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """One name per id: the smallest non-NULL name in code-point order."""
    return rows.groupBy(id_col).agg(F.min(name_col).alias(name_col))


def supplier_names(latest: DataFrame) -> DataFrame:
    """Canonical supplier name per supplier id over the latest logged tickets."""
    return canonical_names(latest, "supplier_duns", "supplier")


def buyer_names(latest: DataFrame) -> DataFrame:
    """Canonical buyer name per buyer id over the latest logged tickets."""
    return canonical_names(latest, "buyer_duns", "buyer")


def invoice_turnaround(latest_statuses: DataFrame, by: str = "supplier") -> DataFrame:
    """Legacy invoice turnaround per ``by``, channel and month of status date.

    Over active latest statuses.  An invoice counts once per status.  Approval
    days average the ``Approved`` (or NULL-status) rows, submission lag the
    ``Submitted``, ``Saved`` and ``Re-Submitted`` (or NULL-status) rows.
    """
    status = F.col("status")
    days = whole_days("invoice_date", "status_date")
    rows = active_invoice_events(latest_statuses).select(
        by,
        channel("submission_type", "legacy_invoice").alias("submission_source_group"),
        month_start("status_date").alias("invoice_month"),
        "amount",
        F.when(status.isNull() | (status == F.lit("Approved")), days).alias("_approval"),
        F.when(status.isNull() | status.isin("Submitted", "Saved", "Re-Submitted"), days)
        .alias("_lag"))
    return rows.groupBy(by, "submission_source_group", "invoice_month").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("amount").alias("total_amount"),
        _mean(F.col("_approval")).alias("avg_approval_days"),
        _mean(F.col("_lag")).alias("avg_submission_lag_days"))


def invoice_turnaround_named(latest_statuses: DataFrame) -> DataFrame:
    """Invoice turnaround per supplier id, with the id's canonical supplier name.

    The name is the smallest over *all* latest statuses of the id, while the
    measures cover active statuses only; both come from one aggregation over
    all latest statuses (measures restricted to active rows, groups without an
    active row dropped afterwards), so the log is aggregated once.
    """
    status = F.col("status")
    active = status.isNull() | ~status.isin(*INVOICE_ACTIVE_EXCLUDED)
    days = whole_days("invoice_date", "status_date")
    rows = latest_statuses.select(
        "supplier_duns", "supplier",
        channel("submission_type", "legacy_invoice").alias("submission_source_group"),
        month_start("status_date").alias("invoice_month"),
        active.alias("_active"),
        F.when(active, F.col("amount")).alias("_amount"),
        F.when(active & (status.isNull() | (status == F.lit("Approved"))), days)
        .alias("_approval"),
        F.when(active & (status.isNull() | status.isin("Submitted", "Saved", "Re-Submitted")),
               days).alias("_lag"))
    report = rows.groupBy("supplier_duns", "submission_source_group", "invoice_month").agg(
        F.count(F.when(F.col("_active"), F.lit(1))).alias("invoice_count"),
        F.sum("_amount").alias("total_amount"),
        _mean(F.col("_approval")).alias("avg_approval_days"),
        _mean(F.col("_lag")).alias("avg_submission_lag_days"),
        F.min("supplier").alias("_min_supplier"))
    name = F.min("_min_supplier").over(Window.partitionBy("supplier_duns"))
    return (report.withColumn("supplier", F.when(F.col("supplier_duns").isNotNull(), name))
            .where(F.col("invoice_count") > 0).drop("_min_supplier"))


def invoice_supplier_names(latest_statuses: DataFrame) -> DataFrame:
    """Canonical supplier name per supplier id over the latest invoice statuses."""
    return canonical_names(latest_statuses, "supplier_duns", "supplier")
