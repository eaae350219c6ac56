"""The set-based merges equal a row-at-a-time fold on random versions with ties and NULLs.

The inputs are random made-up rows; the fold applies them one by one in
arrival order, as the stored upserts do.
"""

import datetime as dt
import random

from pyspark.sql import functions as F

from builders import invoices, tickets
from fieldbill.operators import merge
from fieldbill.schemas import INVOICE_GUARDED, TICKET_DATA, TICKET_GUARDED

BASE = dt.datetime(2025, 1, 1)


def _ticket_rows(rng, n, with_null_amounts=True):
    rows = []
    for i in range(n):
        rows.append({
            "receipt_id": f"R{rng.randrange(12)}",
            "last_action_timestamp": BASE + dt.timedelta(days=rng.randrange(4)),
            "ticket_status": rng.choice(["SUBMITTED", "APPROVED", None]),
            "buyer": rng.choice(["b1", "b2", None]),
            "href": f"h{i}",
            "invoice_number": rng.choice(["I1", None]) if with_null_amounts else "I1",
            "arrival": i,
        })
    return rows


def _fold(stored, changes, key, guarded, newer):
    current = {}
    for row in stored + changes:
        k = tuple(row.get(c) for c in key)
        if k not in current:
            current[k] = dict(row)
        elif newer(row, current[k]):
            for c in guarded:
                current[k][c] = row.get(c)
    return current


def test_ticket_merge_equals_fold(spark):
    rng = random.Random(7)
    stored_rows = [{"receipt_id": f"R{i}", "last_action_timestamp": BASE + dt.timedelta(days=1),
                    "ticket_status": "STORED", "buyer": "stored", "href": "stored"}
                   for i in range(0, 12, 3)]
    change_rows = _ticket_rows(rng, 400)
    stored = tickets(spark, stored_rows)
    changes = tickets(spark, change_rows)
    arrival = spark.createDataFrame([(r["href"], r["arrival"]) for r in change_rows],
                                    "href string, a long")
    changes = changes.join(arrival, "href").withColumn("link_index", F.lit(0)).withColumnRenamed(
        "a", "_arrival")
    got = {r.receipt_id: r.asDict() for r in merge.upsert_tickets(
        stored, changes.repartition(5), ["_arrival", "link_index"]).collect()}
    want = _fold(stored_rows, change_rows, ["receipt_id"], TICKET_GUARDED,
                 lambda r, cur: r["last_action_timestamp"] > cur["last_action_timestamp"])
    assert set(got) == {k[0] for k in want}
    for (k,), row in want.items():
        for c in TICKET_DATA:
            assert got[k][c] == row.get(c), (k, c)


def test_invoice_merge_equals_fold(spark):
    rng = random.Random(11)
    dates = [None, BASE, BASE + dt.timedelta(days=1), BASE + dt.timedelta(days=2)]
    stored_rows = [{"invoice_number": "N0", "supplier": "S", "buyer": "B", "status": "stored",
                    "status_date": None, "invoice_type": "t-stored"},
                   {"invoice_number": "N1", "supplier": "S", "buyer": "B", "status": "stored",
                    "status_date": BASE + dt.timedelta(days=1), "invoice_type": "t-stored"}]
    change_rows = [{"invoice_number": f"N{rng.randrange(6)}", "supplier": "S", "buyer": "B",
                    "status": f"s{i}", "status_date": rng.choice(dates),
                    "invoice_type": f"t{i}", "arrival": i} for i in range(400)]
    stored = invoices(spark, stored_rows)
    changes = invoices(spark, change_rows).join(
        spark.createDataFrame([(r["status"], r["arrival"]) for r in change_rows],
                              "status string, _arrival long"), "status")
    got = {r.invoice_number: r.asDict() for r in merge.upsert_invoices(
        stored, changes.repartition(5), ["_arrival"]).collect()}

    def newer(r, cur):
        return (r["status_date"] is not None and cur.get("status_date") is not None
                and r["status_date"] >= cur["status_date"])

    want = _fold(stored_rows, change_rows, ["invoice_number", "supplier", "buyer"],
                 INVOICE_GUARDED, newer)
    assert set(got) == {k[0] for k in want}
    for (k, _, _), row in want.items():
        assert (got[k]["status"], got[k]["status_date"], got[k]["invoice_type"]) == (
            row.get("status"), row.get("status_date"), row.get("invoice_type")), k


def test_replaying_a_batch_changes_nothing(spark):
    rng = random.Random(3)
    rows = _ticket_rows(rng, 200)
    changes = tickets(spark, rows).withColumn("_arrival", F.monotonically_increasing_id()) \
        .withColumn("link_index", F.lit(0))
    once = merge.upsert_tickets(tickets(spark, []).limit(0), changes,
                                ["_arrival", "link_index"])
    stored = once.withColumn("created_at", F.lit(None).cast("timestamp")).withColumn(
        "last_updated", F.lit(None).cast("timestamp"))
    twice = merge.upsert_tickets(stored, changes, ["_arrival", "link_index"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_merging_in_two_parts_equals_merging_at_once(spark):
    rng = random.Random(5)
    rows = _ticket_rows(rng, 300)
    changes = tickets(spark, rows).withColumn("_arrival", F.monotonically_increasing_id()) \
        .withColumn("link_index", F.lit(0))
    arrival = merge.change_arrival(["_arrival", "link_index"])
    state = merge.ticket_state(changes, arrival)
    first, second = state.randomSplit([0.5, 0.5], seed=3)
    at_once = merge.merge_ticket_state(state)
    in_parts = merge.merge_ticket_state(merge.merge_ticket_state(second).unionByName(first))
    assert sorted(map(repr, at_once.collect())) == sorted(map(repr, in_parts.collect()))


def test_untouched_keys_pass_through_the_merge(spark):
    rng = random.Random(9)
    stored_rows = [{"receipt_id": f"R{i}", "last_action_timestamp": BASE,
                    "ticket_status": "STORED", "href": "stored"} for i in range(0, 12, 2)]
    stored = tickets(spark, [*stored_rows, {"receipt_id": "untouched", "href": "stored"}])
    changes = tickets(spark, _ticket_rows(rng, 100)).withColumn(
        "_arrival", F.monotonically_increasing_id()).withColumn("link_index", F.lit(0))
    touched, untouched = merge.split_touched(stored, changes, ["receipt_id"])
    assert "untouched" in {r.receipt_id for r in untouched.collect()}
    order = ["_arrival", "link_index"]
    split = merge.upsert_tickets(stored, changes, order)
    state = merge.ticket_state(stored, merge.stored_arrival(changes, order)).unionByName(
        merge.ticket_state(changes, merge.change_arrival(order)))
    whole = merge.merge_ticket_state(state).select(*split.columns)
    assert sorted(map(repr, split.collect())) == sorted(map(repr, whole.collect()))
