"""Current-state reports over the ticket and invoice tables.

Monthly, quarterly and half-yearly volume, value and quality per supplier and
channel; the manual-entry reports; and the invoice/ticket comparison, long and
pivoted wide.  Every report is one aggregation with partial (map-side)
aggregation, so a supplier with a large share of the rows never lands whole in
one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbill.functions import (half_year_start, month_start, percent_1dp, quarter_start,
                                 round_1dp_ratio, whole_days)
from fieldbill.functions.channel import AUTOMATED, MANUAL
from fieldbill.operators.ordering import numbered

MONTHLY_KEY = ["supplier", "month", "submission_source"]
KPI_COUNTS = ["canceled", "disputed", "approved_without_dispute"]
KPI_COLUMNS = ["ticket_count", "ticket_amount", "avg_submission_lag_days",
               "avg_approved_days", "canceled", "canceled_pct", "disputed", "disputed_pct",
               "approved_without_dispute", "approved_without_dispute_pct"]


def _flag_sum(cond: Column) -> Column:
    """SQL ``SUM(cond)`` over booleans: NULL conditions add nothing, all-NULL is NULL."""
    return F.sum(cond.cast("int")).cast("long")


def manual_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets entered through the manual channel; a NULL source is dropped."""
    return tickets.where(F.col("submission_source") != F.lit(AUTOMATED))


def ticket_monthly_kpis(tickets: DataFrame) -> DataFrame:
    """Per supplier, month of creation and channel: volume, value, rates and lags.

    Lags are whole days from service end to creation and to approval, counted
    only when strictly positive, averaged exactly and rounded half up to one
    decimal.  Rates are percentages of the month's tickets.
    """
    created, approved, service_end = (F.col("ticket_created_timestamp"),
                                      F.col("approved_timestamp"), F.col("service_date_to"))
    submission_lag = F.when(created > service_end, whole_days(service_end, created))
    approval_lag = F.when(approved > service_end, whole_days(service_end, approved))
    status, disputed_at = F.col("ticket_status"), F.col("last_disputed_timestamp")
    agg = (tickets
           .select("supplier", month_start("ticket_created_timestamp").alias("month"),
                   "submission_source", "total_amount",
                   submission_lag.alias("_sub_lag"), approval_lag.alias("_appr_lag"),
                   (status == F.lit("CANCELLED")).alias("_canceled"),
                   disputed_at.isNotNull().alias("_disputed"),
                   ((status == F.lit("APPROVED")) & disputed_at.isNull()).alias("_clean"))
           .groupBy(*MONTHLY_KEY)
           .agg(F.count(F.lit(1)).alias("ticket_count"),
                F.sum("total_amount").alias("ticket_amount"),
                F.sum("_sub_lag").alias("_sub_sum"), F.count("_sub_lag").alias("_sub_n"),
                F.sum("_appr_lag").alias("_appr_sum"), F.count("_appr_lag").alias("_appr_n"),
                _flag_sum(F.col("_canceled")).alias("canceled"),
                _flag_sum(F.col("_disputed")).alias("disputed"),
                _flag_sum(F.col("_clean")).alias("approved_without_dispute")))
    n = F.col("ticket_count")
    return agg.select(
        *MONTHLY_KEY, "ticket_count", "ticket_amount",
        round_1dp_ratio(F.col("_sub_sum"), F.col("_sub_n")).alias("avg_submission_lag_days"),
        round_1dp_ratio(F.col("_appr_sum"), F.col("_appr_n")).alias("avg_approved_days"),
        "canceled", percent_1dp(F.col("canceled"), n).alias("canceled_pct"),
        "disputed", percent_1dp(F.col("disputed"), n).alias("disputed_pct"),
        "approved_without_dispute",
        percent_1dp(F.col("approved_without_dispute"), n).alias("approved_without_dispute_pct"))


def ticket_quarterly_kpis(monthly: DataFrame) -> DataFrame:
    """Roll the monthly KPIs up to calendar quarters.

    Counts and amounts are summed and percentages recomputed.  Each lag is the
    month's *rounded* mean weighted by the month's ticket count, divided by all
    the quarter's tickets, so a month without a lag adds to the denominator
    only.  This reproduces the published quarterly view, which is built from
    the monthly one rather than from tickets.
    """
    def weighted(col: str) -> Column:
        avg = F.col(col).cast("decimal(20,1)")
        return F.sum(F.when(avg.isNotNull(), avg * F.col("ticket_count")))

    agg = (monthly.withColumn("quarter", quarter_start("month"))
           .groupBy("supplier", "quarter", "submission_source")
           .agg(F.sum("ticket_count").alias("ticket_count"),
                F.sum("ticket_amount").cast("decimal(22,2)").alias("ticket_amount"),
                weighted("avg_submission_lag_days").alias("_sub_w"),
                weighted("avg_approved_days").alias("_appr_w"),
                *[F.sum(c).alias(c) for c in KPI_COUNTS]))
    n = F.col("ticket_count")

    def lag(col: str) -> Column:
        return round_1dp_ratio(F.col(col) * 10, n * 10)

    return agg.select(
        "supplier", "quarter", "submission_source", "ticket_count", "ticket_amount",
        lag("_sub_w").alias("avg_submission_lag_days"),
        lag("_appr_w").alias("avg_approved_days"),
        "canceled", percent_1dp(F.col("canceled"), n).alias("canceled_pct"),
        "disputed", percent_1dp(F.col("disputed"), n).alias("disputed_pct"),
        "approved_without_dispute",
        percent_1dp(F.col("approved_without_dispute"), n).alias("approved_without_dispute_pct"))


def manual_entry_by_user(tickets: DataFrame) -> DataFrame:
    """Manual tickets per supplier, quarter, creator name and creator email."""
    return (manual_tickets(tickets)
            .withColumn("quarter", quarter_start("ticket_created_timestamp"))
            .groupBy("supplier", "quarter", "ticket_created_name", "ticket_created_email")
            .agg(F.count("ticket_created_name").alias("cn"),
                 F.count("ticket_created_email").alias("ce"))
            .select("supplier", "quarter", "ticket_created_name", "cn",
                    "ticket_created_email", "ce"))


def manual_entry_semiannual(tickets: DataFrame) -> DataFrame:
    """Count and value of manual tickets per supplier, half-year and buyer."""
    return (manual_tickets(tickets)
            .withColumn("semiannual", half_year_start("ticket_created_timestamp"))
            .groupBy("supplier", "semiannual", "buyer")
            .agg(F.count(F.lit(1)).alias("ticket_count"),
                 F.sum("total_amount").alias("ticket_amount")))


def invoice_monthly(invoices: DataFrame) -> DataFrame:
    """Invoices per supplier, month of invoice date and channel; every status counts."""
    return (invoices.withColumn("month", month_start("invoice_date"))
            .groupBy("supplier", "month", "submission_type")
            .agg(F.count(F.lit(1)).alias("invoice_count"),
                 F.sum("amount").alias("invoice_amount")))


def invoice_status_turnaround(invoices: DataFrame) -> DataFrame:
    """Invoices per supplier, month, channel and status, with share and turnaround.

    ``status_pct`` is the status's share of the supplier's invoices of that
    month and channel; ``avg_status_days`` the mean of whole days from invoice
    date to status date.  The share's total comes from the aggregated report.
    """
    group = ["supplier", "month", "submission_type"]
    rows = (invoices.withColumn("month", month_start("invoice_date")).groupBy(*group, "status")
            .agg(F.count(F.lit(1)).alias("invoice_count"),
                 F.sum("amount").alias("invoice_amount"),
                 F.avg(whole_days("invoice_date", "status_date")).alias("avg_status_days")))
    total = F.sum("invoice_count").over(Window.partitionBy(*group))
    return rows.select(*group, "status", "invoice_count", "invoice_amount",
                       percent_1dp(F.col("invoice_count"), total).alias("status_pct"),
                       "avg_status_days")


def combined_keys(invoice_months: DataFrame, ticket_months: DataFrame) -> DataFrame:
    """Distinct union of the invoice and ticket report keys."""
    keys = ["supplier", "month", "submission_type"]
    return (invoice_months.select(*keys)
            .unionByName(ticket_months.select("supplier", "month",
                                              F.col("submission_source").alias("submission_type")))
            .distinct())


def _align(left: DataFrame, right: DataFrame, keys: list[str], null_safe: bool = False
           ) -> DataFrame:
    """One row per distinct key of either side, measures from plainly equal keys.

    A full outer join on NULL-safe keys yields each distinct key once; a key
    with any NULL part then loses all its measures, as a plain ``=`` join of
    the two sides would never match it.  ``null_safe`` keeps those measures
    instead.  Each side is already one row per key.
    """
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    joined = left.join(right, cond, "full")
    any_null = F.lit(False)
    if not null_safe:
        for k in keys:
            any_null = any_null | F.coalesce(left[k], right[k]).isNull()
    measures = [c for c in left.columns if c not in keys] + [
        c for c in right.columns if c not in keys]
    sides = {c: (left if c in left.columns else right) for c in measures}
    return joined.select(
        *[F.coalesce(left[k], right[k]).alias(k) for k in keys],
        *[F.when(~any_null, sides[c][c]).alias(c) for c in measures])


def combined_monthly(invoice_months: DataFrame, ticket_months: DataFrame,
                     null_safe: bool = False) -> DataFrame:
    """Monthly invoice and ticket volumes side by side per supplier, month, channel.

    A key with a NULL part has no measures unless ``null_safe``.
    """
    keys = ["supplier", "month", "submission_type"]
    inv = invoice_months.select(*keys, "invoice_count", "invoice_amount")
    tic = ticket_months.select("supplier", "month",
                               F.col("submission_source").alias("submission_type"),
                               "ticket_count", "ticket_amount")
    return _align(inv, tic, keys, null_safe)


def combined_monthly_by_buyer(invoices: DataFrame, tickets: DataFrame,
                              null_safe: bool = False) -> DataFrame:
    """Monthly invoice and ticket volumes per supplier, month, channel and buyer.

    Both sides are aggregated first, so the join sees one row per key.
    """
    keys = ["supplier", "month", "submission_type", "buyer"]
    inv = (invoices.select("supplier", month_start("invoice_date").alias("month"),
                           "submission_type", "buyer", "amount")
           .groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("oi_buyer_count"), F.sum("amount").alias("oi_amount")))
    tic = (tickets.select("supplier", month_start("ticket_created_timestamp").alias("month"),
                          F.col("submission_source").alias("submission_type"), "buyer",
                          "total_amount")
           .groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("ot_buyer_count"),
                F.sum("total_amount").alias("ot_amount")))
    return _align(inv, tic, keys, null_safe)


def _pivot_channels(long: DataFrame, keys: list[str], measures: dict[str, str]) -> DataFrame:
    """Pivot the channel into columns with one aggregation: ``sum(when(...))``.

    ``measures`` maps an output prefix to a long column.  Rows whose channel is
    neither label still make their group appear.
    """
    labels = {AUTOMATED: "EMI", MANUAL: "Direct_Entry"}
    cells = []
    for side in ("ticket", "invoice"):
        for value, suffix in labels.items():
            for measure in ("count", "amount"):
                prefix = f"{side}_{measure}"
                cells.append(F.sum(F.when(F.col("submission_type") == F.lit(value),
                                          F.col(measures[prefix])))
                             .alias(f"{prefix}_{suffix}"))
    return long.groupBy(*keys).agg(*cells)


def combined_monthly_wide(combined: DataFrame) -> DataFrame:
    """The combined monthly report with one row per supplier and month."""
    return _pivot_channels(combined, ["supplier", "month"], {
        "ticket_count": "ticket_count", "ticket_amount": "ticket_amount",
        "invoice_count": "invoice_count", "invoice_amount": "invoice_amount"})


def combined_monthly_by_buyer_wide(combined: DataFrame) -> DataFrame:
    """The combined monthly-by-buyer report with one row per supplier, month and buyer."""
    return _pivot_channels(combined, ["supplier", "month", "buyer"], {
        "ticket_count": "ot_buyer_count", "ticket_amount": "ot_amount",
        "invoice_count": "oi_buyer_count", "invoice_amount": "oi_amount"})


@dataclass(frozen=True)
class Order:
    """What a report is sorted by after its supplier: period, label, then falling volume."""

    period: str = "month"
    label: str | None = None
    volume: str | None = None

    def columns(self) -> list[Column]:
        rising = [F.col(c).asc_nulls_first() for c in ("supplier", self.period, self.label) if c]
        return rising + ([F.col(self.volume).desc()] if self.volume else [])


PUBLISHED_ORDER = {
    "ticket_monthly_kpis": Order(label="submission_source"),
    "invoice_monthly": Order(label="submission_type"),
    "combined_monthly": Order(label="submission_type"),
    "manual_entry_by_user": Order("quarter", volume="cn"),
    "manual_entry_semiannual": Order("semiannual", volume="ticket_count"),
    "combined_monthly_wide": Order(),
    "combined_monthly_by_buyer_wide": Order(label="buyer"),
}


def in_published_order(report: DataFrame, order: Order, name: str = "position") -> DataFrame:
    """The report's rows in published order, with each row's position.

    NULL comes first, text is in code-point order, and the remaining columns
    order equal rows.  The sort is distributed (range partitioning), and
    positions come from per-partition counts rather than a single-task window.
    """
    rest = [F.col(c) for c in report.columns if c not in ("supplier", order.period, order.label, order.volume)]
    return numbered(report, [], order.columns() + rest, name=name)


def order_keys(ordered: DataFrame, report: str, order: Order) -> DataFrame:
    """The position and sort columns of a report in published order."""
    return ordered.select(
        F.lit(report).alias("report"), "position", "supplier", F.col(order.period).alias("period"),
        (F.col(order.label) if order.label else F.lit(None).cast("string")).alias("label"),
        (F.col(order.volume) if order.volume else F.lit(None).cast("long")).alias("volume"))


def order_report(monthly: DataFrame) -> DataFrame:
    """The monthly ticket report in published order, with each row's position."""
    return in_published_order(monthly, PUBLISHED_ORDER["ticket_monthly_kpis"], "row_number")
