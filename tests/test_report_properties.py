"""Relations between reports that must hold on any tables."""

import os

from pyspark.sql import functions as F

from fieldbill import jobs


def test_resubmission_audits_agree_on_non_null_numbers(spark, data_root):
    d = os.path.join(data_root, "odd")
    windowed = jobs.resubmitted_tickets(spark, d).where(F.col("ticket_number").isNotNull())
    joined = jobs.resubmitted_tickets_joined(spark, d)
    cols = ["receipt_id", "ticket_number", "cnt"]
    assert sorted(windowed.select(*cols).collect()) == sorted(joined.select(*cols).collect())


def test_wide_totals_equal_long_totals(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    long = jobs.combined_monthly(spark, d)
    wide = jobs.combined_monthly_wide(spark, d)
    for measure in ("ticket_count", "ticket_amount", "invoice_count", "invoice_amount"):
        want = long.where(F.col("submission_type").isin("EMI", "Direct Entry")).agg(
            F.sum(measure)).first()[0]
        got = wide.agg(F.sum(F.coalesce(f"{measure}_EMI", F.lit(0)) + F.coalesce(
            f"{measure}_Direct_Entry", F.lit(0)))).first()[0]
        assert got == want, measure


def test_quarterly_counts_sum_monthly_counts(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    monthly = jobs.ticket_monthly_kpis(spark, d).agg(F.sum("ticket_count")).first()[0]
    quarterly = jobs.ticket_quarterly_kpis(spark, d).agg(F.sum("ticket_count")).first()[0]
    assert monthly == quarterly


def test_published_order_is_the_returned_order(spark, data_root):
    d = os.path.join(data_root, "odd")
    rows = jobs.order_report(spark, d).collect()
    assert [r.row_number for r in rows] == list(range(1, len(rows) + 1))
    keys = [tuple((v is not None, v) for v in (r.supplier, r.month, r.submission_source))
            for r in rows]
    assert keys == sorted(keys)
