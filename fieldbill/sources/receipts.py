"""Fetched receipt documents: the weekly window and the historical request plan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldbill.functions import parse_ticket_time

DOCUMENT_IDENTITY = ["fetch_id", "position"]
FETCH_ORDER = ["fetched_at", "fetch_id", "position"]
DEFAULT_LOOKBACK_DAYS = 7


def with_fetch_arrival(docs: DataFrame) -> DataFrame:
    """Add ``_arrival``: fetched documents apply by fetch time, fetch id, position."""
    return docs.withColumn("_arrival", F.struct(*[F.col(c).alias(c) for c in FETCH_ORDER]))


def incremental_window(docs: DataFrame, as_of: dt.date,
                       lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Documents last acted on from ``as_of - lookback_days`` to ``as_of`` (UTC dates).

    Both bounds are inclusive; an unparsable last-action time is left out.
    The bound is on a derived column, so it is applied as a filter right after
    the scan.
    """
    last = parse_ticket_time("lastActionDatetime")
    day = F.to_date(last)
    start = F.date_sub(F.lit(as_of), lookback_days)
    return (docs.select("fetch_id", "position", "itemID", last.alias("last_action_timestamp"))
            .where(day.between(start, F.lit(as_of))))


def backfill_requests(parties: DataFrame, start_date: dt.date, end_date: dt.date) -> DataFrame:
    """One request window per supplier and calendar month overlapping the range.

    Windows are clipped to ``[start_date, end_date]``, both inclusive.  The
    month grid is a short generated sequence joined to the suppliers.
    """
    if start_date > end_date:
        raise ValueError("start_date must not be after end_date")
    months = F.sequence(F.trunc(F.lit(start_date), "month"), F.trunc(F.lit(end_date), "month"),
                        F.expr("INTERVAL 1 MONTH"))
    suppliers = parties.where(F.col("party_type") == F.lit("supplier")).select("duns")
    grid = suppliers.select("duns", F.explode(months).alias("_month"))
    return grid.select(
        "duns",
        F.greatest(F.col("_month"), F.lit(start_date)).alias("start_date"),
        F.least(F.last_day("_month"), F.lit(end_date)).alias("end_date"))


def weekly_request(parties: DataFrame, as_of: dt.date,
                   lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """The regular run: one window per supplier from ``as_of - lookback_days`` to ``as_of``."""
    start = as_of - dt.timedelta(days=lookback_days)
    return (parties.where(F.col("party_type") == F.lit("supplier"))
            .select("duns", F.lit(start).alias("start_date"), F.lit(as_of).alias("end_date")))


def catch_up_requests(parties: DataFrame, positions: DataFrame, as_of: dt.date,
                      lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """One window per supplier, back to where it was last fetched, but at least ``lookback_days`` long.

    ``positions`` has ``duns, fetched_to``, one row for each supplier fetched before.
    """
    requests = weekly_request(parties, as_of, lookback_days)
    return requests.join(positions, "duns", "left").select(
        "duns", F.least("start_date", "fetched_to").alias("start_date"), "end_date")


def missed_windows(fetches: DataFrame, parties: DataFrame,
                   lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """``duns, start_date, end_date, days``: unbroken runs of dates that no fetch covered.

    ``fetches`` has ``supplier_duns, file_time``.  A fetch on a date covers the
    ``lookback_days`` whole days before it.  The span checked is the same for
    every supplier: from the first fetch of all to the day before the last.
    """
    day = F.to_date("file_time")
    first, last = fetches.agg(F.min(day), F.max(day)).first()
    suppliers = parties.where(F.col("party_type") == F.lit("supplier")).select("duns").distinct()
    fetched = fetches.select(F.col("supplier_duns").alias("duns"), day.alias("day"))
    # A fetch that would cover the days after the span closes each supplier's last gap.
    closing = suppliers.withColumn("day", F.date_add(F.lit(last).cast("date"), lookback_days))
    days = fetched.join(suppliers, "duns", "left_semi").unionByName(closing).distinct()
    before = F.lag("day").over(Window.partitionBy("duns").orderBy("day"))
    start, end = F.coalesce(before, F.lit(first).cast("date")), F.date_sub("day", lookback_days + 1)
    return (days.select("duns", start.alias("start_date"), end.alias("end_date"))
            .where(F.col("start_date") <= F.col("end_date"))
            .withColumn("days", F.date_diff("end_date", "start_date") + 1))
