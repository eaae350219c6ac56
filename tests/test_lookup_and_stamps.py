"""Party lookup, invoice-number backfill and audit stamps.  All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from builders import tickets, ts
from fieldbill.operators import merge, normalize


def test_backfill_overwrites_known_receipts_only(spark):
    stored = tickets(spark, [{"receipt_id": "R1", "invoice_number": "old"},
                             {"receipt_id": "R2", "invoice_number": "keep"}])
    latest = spark.createDataFrame([("R1", "new"), ("R9", "ghost")],
                                   "receipt_id string, invoice_number string")
    changed = {r.receipt_id: (r.invoice_number, r.changed)
               for r in merge.apply_invoice_numbers(stored, latest).collect()}
    assert changed == {"R1": ("new", True), "R2": ("keep", False)}
    rows = merge.backfill_invoice_numbers(stored, latest).collect()
    assert [(r.receipt_id, r.invoice_number, r.old_invoice_number) for r in rows] == [
        ("R1", "new", "old")]


def test_audit_stamps_move_only_on_change(spark):
    old = ts("2024-01-01 00:00:00")
    stored = tickets(spark, [
        {"receipt_id": "same", "ticket_status": "A", "created_at": old, "last_updated": old},
        {"receipt_id": "changed", "ticket_status": "A", "created_at": old, "last_updated": old}])
    after = tickets(spark, [{"receipt_id": "same", "ticket_status": "A"},
                            {"receipt_id": "changed", "ticket_status": "B"},
                            {"receipt_id": "new", "ticket_status": "A"}]).drop(
        "created_at", "last_updated")
    as_of = dt.datetime(2025, 6, 1)
    got = {r.receipt_id: (r.created_at, r.last_updated) for r in
           merge.stamp_audit_columns(stored, after, F.lit(as_of)).collect()}
    assert got == {"same": (old, old), "changed": (old, as_of), "new": (as_of, as_of)}
