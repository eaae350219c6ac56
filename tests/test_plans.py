"""Physical plans: no Python on the hot path, no nested-loop joins, narrow scans."""

import os
import re

import pytest

from fieldbill import jobs

PYTHON = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|PythonMapInArrow")
NESTED = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin")
JOBS = [
    "ticket_monthly_kpis", "ticket_quarterly_kpis", "combined_monthly_wide",
    "combined_monthly_by_buyer_wide", "ticket_turnaround_by_pair_named",
    "invoice_turnaround_monthly_named", "flipped_ticket_counts", "reconcile_ledgers",
    "upsert_tickets", "upsert_invoices", "extract_parties", "merge_ticket_invoices",
    "check_bridge_constraints", "resolve_party_ids", "backfill_fetch_requests",
    "resubmitted_tickets", "order_report", "parse_receipt_archive",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_nested_loops(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert not PYTHON.search(plan), plan
    assert not NESTED.search(plan), plan


def test_monthly_report_reads_only_its_columns(spark, data_root):
    df = jobs.ticket_monthly_kpis(spark, os.path.join(data_root, "sf0.001"))
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    schema = re.search(r"ReadSchema: struct<([^\n]*)>", text).group(1)
    fields = set(re.findall(r"(?:^|,)([a-z_]+):", schema))
    assert fields == {"ticket_status", "supplier", "approved_timestamp",
                      "last_disputed_timestamp", "ticket_created_timestamp", "service_date_to",
                      "total_amount", "submission_source"}


def test_window_filter_reaches_the_plan_before_any_shuffle(spark, data_root):
    df = jobs.incremental_ticket_window(spark, os.path.join(data_root, "sf0.001"))
    assert "Exchange" not in _plan(df)
