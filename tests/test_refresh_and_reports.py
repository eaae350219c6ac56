"""Hand-worked cases of the combined reports and ledger audits, the report refresh and the retry of rejected files.

All values are made up for the tests.
"""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest

from fieldbill import jobs
from fieldbill.plans import audit, refresh, reports, views

from builders import invoices, tickets, ts

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


@pytest.fixture(scope="module")
def tables(spark):
    t = [("T1", "S", "B", "2024-01-05", "EMI", 10), ("T2", "S", "B", "2024-01-06", "Direct Entry", 5), ("T3", "S", "C", "2024-01-07", "EMI", 1),
         ("T4", "S", None, "2024-02-01", "EMI", None), ("T5", "Only", "B", None, "EMI", 2)]
    i = [("I1", "S", "B", "2024-01-09", "EMI", 100), ("I2", "S", "B", "2024-01-10", "EMI", None), ("I3", "S", "B", "2024-02-03", "Direct Entry", 7)]
    return (invoices(spark, [{"invoice_number": n, "supplier": s, "buyer": b, "invoice_date": ts(d), "submission_type": c, "amount": a and Decimal(a)}
                             for n, s, b, d, c, a in i]),
            tickets(spark, [{"receipt_id": n, "supplier": s, "buyer": b, "ticket_created_timestamp": d and ts(d), "submission_source": c,
                             "total_amount": a and Decimal(a)} for n, s, b, d, c, a in t]))


def _rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_combined_monthly_reports(tables):
    i, t = tables
    long = reports.combined_monthly(reports.invoice_monthly(i), reports.ticket_monthly_kpis(t))
    assert _rows(long, *long.columns) == {
        ("S", JAN, "EMI", 2, 100, 2, 11), ("S", JAN, "Direct Entry", None, None, 1, 5), ("S", FEB, "EMI", None, None, 1, None),
        ("S", FEB, "Direct Entry", 1, 7, None, None), ("Only", None, "EMI", None, None, None, None)}
    wide = reports.combined_monthly_wide(long)
    assert _rows(wide, "supplier", "month", "ticket_count_EMI", "ticket_count_Direct_Entry", "ticket_amount_EMI", "invoice_count_EMI",
                 "invoice_count_Direct_Entry", "invoice_amount_Direct_Entry") == {
        ("S", JAN, 2, 1, 11, 2, None, None), ("S", FEB, 1, None, None, None, 1, 7), ("Only", None, *[None] * 6)}


def test_combined_monthly_reports_by_buyer(tables):
    long = reports.combined_monthly_by_buyer(*tables)
    assert _rows(long, *long.columns) == {
        ("S", JAN, "EMI", "B", 2, 100, 1, 10), ("S", JAN, "Direct Entry", "B", None, None, 1, 5), ("S", JAN, "EMI", "C", None, None, 1, 1),
        ("S", FEB, "EMI", None, None, None, None, None), ("S", FEB, "Direct Entry", "B", 1, 7, None, None),
        ("Only", None, "EMI", "B", None, None, None, None)}
    wide = reports.combined_monthly_by_buyer_wide(long)
    assert _rows(wide, "supplier", "month", "buyer", "ticket_count_EMI", "ticket_amount_Direct_Entry", "invoice_count_EMI") == {
        ("S", JAN, "B", 1, 5, 2), ("S", JAN, "C", 1, None, None), ("S", FEB, None, None, None, None), ("S", FEB, "B", None, None, None),
        ("Only", None, "B", None, None, None)}


def test_ledger_reconciliation(spark):
    party = {"supplier": "S", "buyer": "B", "supplier_duns": "s1", "buyer_duns": "b1"}
    t = tickets(spark, [
        {**party, "receipt_id": "R1", "ticket_number": "T-1", "submission_source": "EMI", "invoice_number": "I-1"},
        {**party, "receipt_id": "R2", "ticket_number": "T-1", "submission_source": "Direct Entry"},
        {**party, "receipt_id": "R3", "ticket_number": "T-é", "submission_source": "Direct Entry"},
        {**party, "receipt_id": "R4", "ticket_number": None, "submission_source": "EMI", "invoice_number": "I-9"},
        {"receipt_id": "R5", "supplier": None, "buyer": "B", "ticket_number": "T-1"}])
    links = spark.createDataFrame([("R1", "i-1"), ("R1", "i-1"), ("R2", "I-1"), ("R3", "I-2 "), ("R9", "I-3")], "receipt_id string, invoice_number string")
    ledger_t = spark.createDataFrame([("t-1", "S1", "B1", None), ("T-1", "s1", "b1", 7), ("t-E", "s1", "b1", None), ("T-1", "s1", "other", 8)],
                                     "number string, vendor_duns string, ship_to_duns string, invoice_operation_id long")
    ledger_i = spark.createDataFrame([("I-1", "s1", "b1"), ("I-1", "s1", "b1"), ("I-2", "s1", "b1")], "number string, remit_to_duns string, bill_to_duns string")
    found = {(r.supplier, r.buyer): r for r in audit.reconcile_ledgers(t, links, ledger_t, ledger_i).collect()}
    assert found["S", "B"].asDict() == {
        "supplier": "S", "buyer": "B", "api_ticket_cnt": 2, "api_ticket_cnt_EMI": 1, "db_ticket_cnt_EMI": 2, "api_flipped_ticket_cnt": 1,
        "db_flipped_ticket_cnt_EMI": 1, "api_flipped_invoice_cnt": 3, "db_flipped_invoice_cnt_EMI": 1}
    assert found[None, "B"].api_ticket_cnt == 1 and found[None, "B"].db_ticket_cnt_EMI == 0


def test_resubmissions_by_join_leave_out_missing_numbers(spark):
    t = tickets(spark, [{"receipt_id": r, "ticket_number": n, "ticket_created_timestamp": c and ts(c)} for r, n, c in
                        [("b", "T-1", "2024-01-02"), ("a", "T-1", "2024-01-02"), ("c", "T-1", None), ("d", "T-2", None), ("e", None, None), ("f", None, None)]])
    assert _rows(audit.resubmitted_tickets_joined(t), "receipt_id", "cnt", "created_order") == {("c", 3, 1), ("a", 3, 2), ("b", 3, 3)}


def test_views_are_published_under_their_names(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    counts = {r.view_name: r.row_count for r in jobs.publish_report_views(spark, d).collect()}
    assert set(counts) == {*views.CURRENT_VIEWS, *views.LEGACY_VIEWS} and len(counts) == 26
    assert counts["invoice_monthly"] == spark.sql("select count(distinct supplier, month, submission_type) from invoice_monthly").first()[0]


def test_refresh_follows_a_ticket_to_another_month(spark):
    def table(month_of_b, status):
        return tickets(spark, [{"receipt_id": r, "supplier": s, "submission_source": "EMI", "ticket_status": c, "ticket_created_timestamp": ts(d), "total_amount": Decimal(3)}
                               for r, s, d, c in [("a", None, "2024-01-03", "SAVED"), ("b", None, month_of_b, "SAVED"), ("c", "S", "2024-01-03", status), ("d", "T", "2024-01-03", "SAVED")]])

    before, after = table("2024-01-09", "SAVED"), table("2024-02-09", "CANCELLED")
    report, changed = refresh.TICKETS, after.where("receipt_id in ('b', 'c')")
    stored = report.build(before)
    new = refresh.refreshed(report, stored, refresh.changed_keys(report, before, changed), after)
    assert sorted(map(str, new.collect())) == sorted(map(str, report.build(after).collect()))
    found = refresh.differences(report, "tickets", stored, new)
    assert _rows(found, *found.columns) == {
        ("tickets", None, JAN, "EMI", "changed", 2, 1, 6, 3), ("tickets", None, FEB, "EMI", "added", None, 1, None, 3),
        ("tickets", "S", JAN, "EMI", "changed", 1, 1, 3, 3)}


def test_rejected_files_are_merged_once_repaired(spark, tmp_path):
    document = [{"itemID": "R1", "invoiceNumber": "I-new"}, {"itemID": "R7", "invoiceNumber": "I-7"}]
    files = [("1-20240105-000000.json", json.dumps(document)[:-3]), ("1-20240101-000000.json", '[{"itemID": "R1", "invoiceNumber": "I-old"}]'),
             ("2-20240105-000000.json", "[{"), ("3-20240105-000000.json", None)]
    spark.createDataFrame(files, "file_name string, payload string").write.parquet(f"{tmp_path}/receipt_archive.parquet")
    tickets(spark, [{"receipt_id": "R1", "invoice_number": "I-0"}]).write.parquet(f"{tmp_path}/ticket_store.parquet")
    spark.createDataFrame([], "receipt_id string, invoice_number string").write.parquet(f"{tmp_path}/ticket_invoice_links.parquet")
    repaired = spark.createDataFrame([(files[0][0], json.dumps(document)), ("other.json", "[]")], "file_name string, payload string")
    found = jobs.retry_rejected_files(spark, str(tmp_path), repaired)
    assert _rows(found, *found.columns) == {(files[0][0], True, 2, 2, 1), (files[2][0], False, 3, 0, 0)}
