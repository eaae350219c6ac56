"""Month-end positions and the log migration audit against plain versions over the stored tables."""

import datetime as dt
import os

import pytest

from fieldbill import jobs
from fieldbill.sources.tables import read_table


def _month_starts(first, last):
    while first <= last:
        after = (first.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        yield first, dt.datetime(after.year, after.month, 1)
        first = after


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_position_equals_looking_at_every_ticket_each_month(spark, data_root, size):
    d = os.path.join(data_root, size)
    tickets = read_table(spark, d, "ticket_store").collect()
    linked = {}
    for link in read_table(spark, d, "ticket_invoice_links").collect():
        if link.created_at and (link.invoice_number or "").strip():
            linked[link.receipt_id] = min(link.created_at, linked.get(link.receipt_id, link.created_at))
    months = [t.submitted_timestamp.date().replace(day=1) for t in tickets if t.submitted_timestamp]
    expected = {}
    for month, end in _month_starts(min(months), max(t.last_action_timestamp for t in tickets).date().replace(day=1)):
        for t in tickets:
            if not (t.submitted_timestamp and t.submitted_timestamp < end) or (t.cancelled_timestamp and t.cancelled_timestamp < end):
                continue
            approved = bool(t.approved_timestamp and t.approved_timestamp < end)
            if approved and linked.get(t.receipt_id, end) < end:
                continue
            row = expected.setdefault((month, t.supplier_duns, t.buyer_duns), [0, None, 0, None])
            row[2 * approved] += 1
            if t.total_amount is not None:
                row[2 * approved + 1] = (row[2 * approved + 1] or 0) + t.total_amount
    found = {tuple(r)[:3]: list(r)[3:] for r in jobs.month_end_ticket_position(spark, d).collect()}
    assert found == expected and expected


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_lacking_versions(spark, data_root, size):
    d = os.path.join(data_root, size)
    stored = {r.receipt_id: r.last_action_timestamp for r in read_table(spark, d, "ticket_store").collect()}
    expected = set()
    for r in jobs.rebuild_tickets_from_log(spark, d).collect():
        if r.receipt_id not in stored:
            expected.add((r.receipt_id, "missing", r.last_action_timestamp, None))
        elif stored[r.receipt_id] < r.last_action_timestamp:
            expected.add((r.receipt_id, "outdated", r.last_action_timestamp, stored[r.receipt_id]))
    found = jobs.verify_log_migration(spark, d)
    assert {(r.receipt_id, r.problem, r.logged_version, r.stored_version) for r in found.where("source = 'tickets'").collect()} == expected
    assert found.where("source = 'invoices' and invoice_number is null").count() == 0
