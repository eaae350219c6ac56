"""Bringing stored monthly reports up to date after a merge.

A changed ticket or invoice affects the report row it counted in before and the
one it counts in now.  Only those rows are computed again, from the table's rows
that count in them; the rest of the stored report stays as it is.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbill.functions import month_start
from fieldbill.plans import reports
from fieldbill.schemas import INVOICE_KEY


@dataclass(frozen=True)
class MonthlyReport:
    """A report per supplier, month and channel, and what it takes them from."""

    build: Callable[[DataFrame], DataFrame]
    table_key: list[str]
    time: str
    channel: str
    count: str
    amount: str

    @property
    def key(self) -> list[str]:
        return ["supplier", "month", self.channel]

    def keys_of(self, rows: DataFrame) -> DataFrame:
        """The report rows that table rows count in."""
        return rows.select("supplier", month_start(self.time).alias("month"), self.channel)


TICKETS = MonthlyReport(reports.ticket_monthly_kpis, ["receipt_id"], "ticket_created_timestamp",
                        "submission_source", "ticket_count", "ticket_amount")
INVOICES = MonthlyReport(reports.invoice_monthly, INVOICE_KEY, "invoice_date", "submission_type",
                         "invoice_count", "invoice_amount")


def _equal(left: dict[str, Column], right: dict[str, Column]) -> Column:
    return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in left])


def changed_keys(report: MonthlyReport, before: DataFrame, changed: DataFrame) -> DataFrame:
    """The report rows affected by the table rows ``changed``, given the table as it was ``before``."""
    old = before.join(changed.select(*report.table_key), report.table_key, "left_semi")
    return report.keys_of(old).unionByName(report.keys_of(changed)).distinct()


def refreshed(report: MonthlyReport, stored: DataFrame, keys: DataFrame, after: DataFrame) -> DataFrame:
    """The ``stored`` report with the rows of ``keys`` computed again from the table ``after``."""
    wanted = keys.toDF("_supplier", "_month", "_channel")
    names = dict(zip(report.key, wanted.columns, strict=True))
    by = {c: F.col(n) for c, n in names.items()}
    counted = _equal({"supplier": F.col("supplier"), "month": month_start(report.time), report.channel: F.col(report.channel)}, by)
    unchanged = stored.join(wanted, _equal({c: F.col(c) for c in report.key}, by), "left_anti")
    return unchanged.unionByName(report.build(after.join(wanted, counted, "left_semi")))


def differences(report: MonthlyReport, name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per report row that was added, removed or changed: its key, counts and amounts."""
    old, new = (df.select(*[F.col(c).alias(f"{side}_{c}") for c in df.columns], F.lit(True).alias(f"_in_{side}"))
                for df, side in ((before, "before"), (after, "after")))
    sides = [{c: F.col(f"{side}_{c}") for c in report.key} for side in ("before", "after")]
    values = [{c: F.col(f"{side}_{c}") for c in before.columns if c not in report.key} for side in ("before", "after")]
    change = (F.when(F.col("_in_before").isNull(), "added").when(F.col("_in_after").isNull(), "removed")
              .when(~_equal(*values), "changed"))
    return old.join(new, _equal(*sides), "full").select(
        F.lit(name).alias("report"), *[F.coalesce(sides[0][c], sides[1][c]).alias(n) for c, n in zip(report.key, ("supplier", "month", "channel"), strict=True)],
        change.alias("change"),
        *[F.col(f"{side}_{c}").alias(f"{what}_{side}") for what, c in (("count", report.count), ("amount", report.amount)) for side in ("before", "after")],
    ).where(F.col("change").isNotNull())
