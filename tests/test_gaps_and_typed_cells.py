"""Catch-up windows, ledger gaps, log rebuilds and typed workbook cells.  All inputs are made up."""

import datetime as dt
import io
import urllib.parse
import zipfile
from decimal import Decimal

import pytest

from builders import invoices, tickets, ts
from fieldbill.plans import audit, ingest, reports
from fieldbill.sources.receipts import missed_windows, weekly_request

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "id long, receipt_id string, invoice_number string"
LEDGER = "number string, remit_to_duns string, bill_to_duns string"


def day(text):
    return dt.date.fromisoformat(text)


def test_windows_that_no_fetch_covered(spark):
    fetches = spark.createDataFrame(
        [("A", ts("2025-01-10 05:00:00")), ("A", ts("2025-01-17 05:00:00")), ("A", ts("2025-01-27 05:00:00")),
         ("A", ts("2025-01-27 09:00:00")), ("X", ts("2025-02-01 00:00:00"))], "supplier_duns string, file_time timestamp")
    parties = spark.createDataFrame([("A", "supplier"), ("B", "supplier"), ("X", "buyer")], "duns string, party_type string")
    found = sorted(tuple(r) for r in missed_windows(fetches, parties).collect())
    assert found == [("A", day("2025-01-17"), day("2025-01-19"), 3), ("A", day("2025-01-27"), day("2025-01-31"), 5),
                     ("B", day("2025-01-10"), day("2025-01-31"), 22)]
    assert missed_windows(fetches.where("false"), parties).count() == 0


def test_invoices_that_one_side_lacks(spark):
    store = tickets(spark, [{"receipt_id": "R1", "supplier_duns": "s", "buyer_duns": "b"}, {"receipt_id": "R2", "supplier_duns": "s", "buyer_duns": "b"},
                            {"receipt_id": "R3", "supplier_duns": "s"}])
    links = spark.createDataFrame([(1, "R1", "É1"), (2, "R1", "N2"), (3, "R2", "N2"), (4, "R2", "N2"), (5, "R3", "N3"), (6, "R9", "N4"), (7, "R1", ""), (8, "R1", None)], LINKS)
    ledger = spark.createDataFrame([("e1", "S", "b"), ("N2 ", "s", "b"), ("N3", "s", None), ("N3", "s", None), ("", "s", "b")], LEDGER)
    found = {tuple(r) for r in audit.unreconciled_invoices(store, links, ledger).collect()}
    assert found == {("tickets", "N2", "s", "b", 2), ("tickets", "N3", "s", None, 1), ("ledger", "N2 ", "s", "b", None), ("ledger", "N3", "s", None, None)}


def test_ticket_lines_beside_invoices(spark):
    store = tickets(spark, [{"receipt_id": "R1", "supplier_duns": "s", "buyer_duns": "b", "total_amount": Decimal("5.00")}, {"receipt_id": "R2"}])
    links = spark.createDataFrame([(1, "R1", "N1"), (2, "R1", "N1"), (3, "R1", "N2"), (4, "R2", "")], LINKS)
    sent = invoices(spark, [{"invoice_number": "N1", "supplier_duns": "s", "buyer_duns": "b", "status": "Saved", "amount": Decimal("4.00")},
                            {"invoice_number": "N2", "supplier_duns": "s", "status": "Saved"}])
    found = {(r.receipt_id, r.invoice_number, r.ticket_amount, r.invoice_status, r.invoice_amount) for r in audit.ticket_invoice_lines(store, links, sent).collect()}
    assert found == {("R1", "N1", Decimal("5.00"), "Saved", Decimal("4.00")), ("R1", "N2", Decimal("5.00"), None, None),
                     ("R2", None, None, None, None), (None, "N2", None, "Saved", None)}


def test_statuses_of_a_month(spark):
    row = {"supplier": "S", "invoice_date": ts("2025-01-05 12:00:00"), "submission_type": "EMI"}
    rows = invoices(spark, [row | {"status": "Saved", "amount": Decimal("1.50"), "status_date": ts("2025-01-07 11:00:00")}, row | {"status": "Saved"}, row | {"status": None}])
    found = {r.status: (r.month, r.invoice_count, r.invoice_amount, r.status_pct, r.avg_status_days) for r in reports.invoice_status_turnaround(rows).collect()}
    assert found == {"Saved": (day("2025-01-01"), 2, Decimal("1.50"), 66.7, 1.0), None: (day("2025-01-01"), 1, None, 33.3, None)}


def test_invoices_rebuilt_from_the_log(spark):
    row = {"invoice_number": "N", "supplier": "S", "buyer": "B", "submission_type": "B2B"}
    log = invoices(spark, [
        row | {"status": "Saved", "status_date": ts("2025-01-02 00:00:00"), "ingested_at": ts("2025-02-01 00:00:00"), "invoice_type": "first"},
        row | {"status": "Paid", "status_date": ts("2025-01-02 00:00:00"), "ingested_at": ts("2025-02-02 00:00:00"), "submission_type": "API"},
        row | {"status": "Void", "status_date": None, "ingested_at": ts("2025-02-03 00:00:00")},
        row | {"buyer": "C", "status": "Saved", "status_date": None, "ingested_at": ts("2025-02-01 00:00:00")},
        row | {"buyer": "C", "status": "Paid", "status_date": ts("2025-01-02 00:00:00"), "ingested_at": ts("2025-02-02 00:00:00")}])
    found = {r.buyer: (r.status, r.invoice_type, r.submission_type) for r in ingest.rebuild_invoices(log).collect()}
    assert found == {"B": ("Paid", "first", "Direct Entry"), "C": ("Saved", None, "EMI")}
