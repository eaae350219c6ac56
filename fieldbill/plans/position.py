"""How many tickets, and how much money, awaited approval or an invoice at each month's end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbill.functions import is_blank, month_start

PARTIES = ["supplier_duns", "buyer_duns"]
STEPS = ["approval", "invoice"]


def month_end_position(tickets: DataFrame, links: DataFrame) -> DataFrame:
    """One row per month, supplier and buyer with a waiting ticket at the month's end.

    A ticket waits from the month of its submission until that of its
    cancellation: for approval, then for the first invoice linked to it.  Only
    the months in which its waiting begins and ends are counted, per pair of
    parties; running totals over those give the position, which holds until the
    pair's next change.
    """
    linked = (links.where(~is_blank("invoice_number")).groupBy("receipt_id")
              .agg(F.min("created_at").alias("_linked")))
    end = F.add_months(F.trunc(F.lit(tickets.agg(F.max("last_action_timestamp").cast("date")).first()[0]).cast("date"), "month"), 1)
    submitted, approved, cancelled, invoiced = (
        month_start(c) for c in ("submitted_timestamp", "approved_timestamp", "cancelled_timestamp", "_linked"))
    waits = {"approval": (submitted, F.least(approved, cancelled, end)),
             "invoice": (F.greatest(submitted, approved), F.least(invoiced, cancelled, end))}
    spans = F.array(*[F.struct(F.lit(step).alias("step"), start.alias("start"), stop.alias("stop")) for step, (start, stop) in waits.items()])
    rows = (tickets.where("submitted_timestamp is not null").join(linked, "receipt_id", "left")
            .select(*PARTIES, "total_amount", approved.isNotNull().alias("_approved"), F.explode(spans).alias("s"))
            .where("s.start < s.stop and (s.step = 'approval' or _approved)"))
    changes = rows.select(*PARTIES, "total_amount", "s.step", F.explode(F.array(
        F.struct(F.col("s.start").alias("month"), F.lit(1).alias("sign")), F.struct(F.col("s.stop").alias("month"), F.lit(-1).alias("sign")))).alias("c"))

    def of(step: str, value: Column) -> Column:
        return F.sum(F.when(F.col("step") == step, value * F.col("c.sign")).otherwise(F.lit(0)))

    amount = F.coalesce("total_amount", F.lit(0).cast("decimal(12,2)"))
    monthly = changes.groupBy(*PARTIES, "c.month").agg(*[part for step in STEPS for part in (
        of(step, F.lit(1)).alias(f"{step}_count"), of(step, F.col("total_amount").isNotNull().cast("int")).alias(f"_{step}_known"),
        of(step, amount).alias(f"{step}_amount"))])
    by_month = Window.partitionBy(*PARTIES).orderBy("month")
    totals = monthly.select(*PARTIES, "month", F.coalesce(F.lead("month").over(by_month), end).alias("_next"),
                            *[F.sum(c).over(by_month).alias(c) for c in monthly.columns if c not in (*PARTIES, "month")])
    held = totals.where("approval_count + invoice_count > 0 and month < _next").withColumn(
        "month", F.explode(F.sequence("month", F.add_months("_next", -1), F.expr("interval 1 month"))))
    return held.select("month", *PARTIES, *[column for step in STEPS for column in (
        F.col(f"{step}_count").cast("long").alias(f"{step}_count"),
        F.when(F.col(f"_{step}_known") > 0, F.col(f"{step}_amount")).cast("decimal(22,2)").alias(f"{step}_amount"))])
