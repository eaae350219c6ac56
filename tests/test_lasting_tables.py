"""Runs that build on each other, and exports in published order.  All values are made up for the tests."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fieldbill import jobs
from fieldbill.plans import reports
from fieldbill.schemas import TICKET_DATA
from fieldbill.sources import export
from fieldbill.operators import normalize
from fieldbill.plans import ingest

from builders import docs, tickets

COMPARED = [c for c in TICKET_DATA if c != "ingested_at"]


def _bag(df, columns=None):
    return sorted(repr(tuple(r)) for r in df.select(*(columns or df.columns)).collect())


def _fetched(spark, *rows):
    return normalize.distinct_documents(ingest.fetched_documents(docs(spark, list(rows))))


def test_exported_files_hold_the_published_order(spark):
    rows = [(s, q, n, f"{n}@example.invalid", c, c) for s in (None, "", "Z", "a", "é") for q in (None, "2024-01-01", "2024-04-01")
            for n, c in (("x", 1), ("y", 12), ("z", 3), (None, 0))]
    report = spark.createDataFrame(rows, "supplier string, quarter string, name string, email string, cn long, ce long").withColumn(
        "quarter", F.to_date("quarter")).repartition(5)
    order = reports.PUBLISHED_ORDER["manual_entry_by_user"]
    ordered, path = reports.in_published_order(report, order), tempfile.mkdtemp() + "/csv"
    export.write_csv(ordered.drop("position"), path)
    read = [tuple(r) for name in sorted(f for f in os.listdir(path) if f.endswith(".csv"))
            for r in export.read_csv(spark, f"{path}/{name}", report.schema).select("supplier", "quarter", "cn").collect()]
    expected = sorted(((r.supplier, r.quarter, r.cn) for r in report.collect()),
                      key=lambda r: (r[0] is not None, r[0] or "", r[1] is not None, str(r[1]), -r[2]))
    assert read == expected
    keys = reports.order_keys(ordered, "r", order).orderBy("position").collect()
    assert [(k.supplier, k.period, k.volume) for k in keys] == expected and [k.position for k in keys] == list(range(1, 61))


def test_seven_reports_are_exported_whole(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    counts = {r.report: r["count"] for r in jobs.export_ordered_reports(spark, d).groupBy("report").count().collect()}
    assert counts == {name: getattr(jobs, name)(spark, d).count() for name in reports.PUBLISHED_ORDER}


@pytest.mark.parametrize("job, columns", [
    (jobs.supplier_names, {"ticket_number", "ingested_at", "supplier", "supplier_duns"}),
    (jobs.invoice_supplier_names, {"invoice_number", "status", "ingested_at", "supplier", "supplier_duns"})])
def test_names_read_only_their_columns_of_the_log(spark, data_root, job, columns):
    plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    read = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert {c.split(":")[0] for c in read.split(",")} == columns
