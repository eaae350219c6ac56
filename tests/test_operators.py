"""Edge cases of the operators, with answers worked out by hand.  All inputs are made up."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from builders import action, docs, invoices, tickets, ts
from fieldbill.functions import channel, parse_amount, parse_ticket_time, split_list
from fieldbill.operators import merge, normalize
from fieldbill.plans import audit, reports, turnaround
from fieldbill.schemas import TICKET_GUARDED_STORED
from fieldbill.sources import archive
from fieldbill.sources.receipts import backfill_requests, with_fetch_arrival

UNIT = ["fetch_id", "position"]


def _doc(fetch_id, position, item="R1", links=None, actions=None, last="2025-01-01T00:00:00Z",
         **kw):
    base = {"fetch_id": fetch_id, "position": position, "requested_duns": "007",
            "fetched_at": ts("2025-01-02 00:00:00") + dt.timedelta(hours=fetch_id),
            "itemID": item, "lastActionDatetime": last, "links": links, "actions": actions}
    base.update(kw)
    return base


def test_links_explode_and_first_link_wins(spark):
    d = docs(spark, [_doc(1, 0, links=[("a",), ("b",)]), _doc(1, 1, item="R2", links=[])])
    flat = normalize.flatten_receipts(d, UNIT).orderBy("position", "link_index").collect()
    assert [(r.receipt_id, r.link_index, r.href) for r in flat] == [
        ("R1", 0, "a"), ("R1", 1, "b"), ("R2", None, None)]
    conformed = normalize.conform_tickets(with_fetch_arrival(d), UNIT, F.current_timestamp())
    merged = merge.upsert_tickets(tickets(spark, []).limit(0), conformed,
                                  ["_arrival", "link_index"])
    assert {r.receipt_id: r.href for r in merged.collect()} == {"R1": "a", "R2": None}


def test_action_history_rules(spark):
    hist = [action("DISPUTE", 5, "d5"), action("DISPUTE", 2, "d2"), action("CANCEL", 5, "c5"),
            action("CANCEL", 2, "c2"), action("SAVE", 0, "s0", "Ann", "ann@example.com"),
            action("DISPUTE", None, "dnull")]
    approve_first = [action("APPROVE", 0, "a0"), action("DISPUTE", 5, "x"),
                     action("DISPUTE", 5, "y")]
    d = docs(spark, [_doc(1, 0, actions=hist), _doc(1, 1, actions=approve_first),
                     _doc(1, 2, actions=None), _doc(1, 3, actions=[])])
    acts = normalize.extract_actions(F.col("actions"))
    got = {r.position: r for r in d.select(
        "position", *[v.alias(k) for k, v in acts.items()]).collect()}
    assert got[0].last_disputed_time_text == "d5"
    assert got[0].cancelled_time_text == "c2"
    assert (got[0].ticket_created_time_text, got[0].ticket_created_name) == ("s0", "Ann")
    assert got[1].ticket_created_action is None and got[1].last_disputed_time_text == "x"
    for p in (2, 3):
        assert all(getattr(got[p], k) is None for k in acts)


def test_parsing(spark):
    df = spark.createDataFrame([("2025-03-31T20:30:00-06:00", "abc"), ("2025-02-30", "1,200.50"),
                                ("2025-01-01 10:00:00", " 12.345 ")], "t string, a string")
    out = df.select(parse_ticket_time("t").alias("t"), parse_amount("a").alias("a"),
                    reports.month_start(parse_ticket_time("t")).alias("m")).collect()
    assert out[0].t == ts("2025-04-01 02:30:00") and out[0].a is None
    assert out[0].m == dt.date(2025, 4, 1)
    assert out[1].t is None and out[1].a is None
    assert out[2].a == Decimal("12.35")


def test_channel_rules(spark):
    df = spark.createDataFrame([("EMI",), ("API",), ("B2B",), ("emi",), (None,)], "v string")
    rules = ["current_ticket", "current_invoice", "legacy_ticket", "legacy_invoice"]
    rows = df.select(*[channel("v", r).alias(r) for r in rules]).collect()
    automated = {r: [i for i, row in enumerate(rows) if row[r] == "EMI"] for r in rules}
    assert automated == {"current_ticket": [0], "current_invoice": [0, 2],
                         "legacy_ticket": [0, 1], "legacy_invoice": [0, 1, 2]}


def test_split_keeps_empty_pieces(spark):
    df = spark.createDataFrame([("R1", "A, B,A,\t")], "receipt_id string, invoice_number string")
    pairs = normalize.split_invoice_numbers(df).collect()
    assert sorted(r.invoice_number for r in pairs) == ["", "A", "B"]
    assert df.select(split_list("invoice_number")).first()[0] == ["A", "B", "A", ""]


def test_supplier_role_beats_earlier_buyer(spark):
    d = docs(spark, [_doc(1, 0, requested_duns="S1", supplierParty=("Sup",),
                          buyerParty=("Buy", "X9")),
                     _doc(2, 0, requested_duns="X9", supplierParty=("X as supplier",))])
    got = {r.duns: (r.name, r.party_type) for r in
           normalize.extract_parties(d, ["fetched_at", "fetch_id", "position"]).collect()}
    assert got == {"S1": ("Sup", "supplier"), "X9": ("X as supplier", "supplier")}


def _version(fid, last, status, approved=None, buyer="B"):
    return _doc(fid, 0, lastActionDatetime=last, status=status, approvedDatetime=approved,
                buyerParty=(buyer, "BD"))


def test_ticket_merge_tie_keeps_first_and_guards(spark):
    d = with_fetch_arrival(docs(spark, [
        _version(1, "2025-01-02T00:00:00Z", "S2", buyer="first"),
        _version(2, "2025-01-01T00:00:00Z", "S1", buyer="second"),
        _version(3, "2025-01-02T00:00:00Z", "S2b", buyer="third")]))
    conformed = normalize.conform_tickets(d, UNIT, F.current_timestamp())
    empty = tickets(spark, []).limit(0)
    r = merge.upsert_tickets(empty, conformed, ["_arrival", "link_index"]).first()
    assert (r.ticket_status, r.buyer) == ("S2", "first")

    stored = tickets(spark, [{"receipt_id": "R1", "ticket_status": "SUBMITTED", "buyer": "old",
                              "last_action_timestamp": ts("2025-01-01 00:00:00")}])
    newer = with_fetch_arrival(docs(spark, [_version(
        4, "2025-02-01T00:00:00Z", "APPROVED", approved="2025-02-01T00:00:00Z", buyer="new")]))
    changes = normalize.conform_tickets(newer, UNIT, F.current_timestamp())
    full = merge.upsert_tickets(stored, changes, ["_arrival", "link_index"]).first()
    assert (full.ticket_status, full.approved_timestamp, full.buyer) == (
        "APPROVED", ts("2025-02-01 00:00:00"), "old")
    three = merge.upsert_tickets(stored, changes, ["_arrival", "link_index"],
                                 TICKET_GUARDED_STORED).first()
    assert (three.ticket_status, three.approved_timestamp) == ("APPROVED", None)


def test_invoice_merge_ties_and_nulls(spark):
    stored = invoices(spark, [])
    rows = [
        ("N1", "S", "B", ts("2025-01-05 00:00:00"), "Saved", "T-first", 1),
        ("N1", "S", "B", ts("2025-01-05 00:00:00"), "Submitted", "T-second", 2),
        ("N2", "S", "B", None, "Saved", "x", 1),
        ("N2", "S", "B", ts("2025-01-05 00:00:00"), "Approved", "y", 2),
    ]
    changes = spark.createDataFrame(
        rows, "invoice_number string, supplier string, buyer string, status_date timestamp, "
              "status string, invoice_type string, row_no int")
    for c in ["supplier_duns", "buyer_duns", "current_owner", "submission_type"]:
        changes = changes.withColumn(c, F.lit(None).cast("string"))
    changes = (changes.withColumn("invoice_date", F.lit(None).cast("timestamp"))
               .withColumn("amount", F.lit(None).cast("decimal(12,2)"))
               .withColumn("ingested_at", F.current_timestamp())
               .withColumn("_arrival", F.struct("row_no")))
    got = {r.invoice_number: r for r in
           merge.upsert_invoices(stored, changes, ["_arrival"]).collect()}
    assert (got["N1"].status, got["N1"].invoice_type) == ("Submitted", "T-first")
    assert got["N2"].status == "Saved" and got["N2"].status_date is None


def test_bridge_dedupe_keeps_lowest_and_nulls(spark):
    links = spark.createDataFrame(
        [(1, "R", "I"), (2, "R", "I"), (3, "R", None), (4, "R", None)],
        "id long, receipt_id string, invoice_number string").withColumn(
        "created_at", F.current_timestamp())
    assert sorted(r.id for r in audit.dedupe_ticket_invoices(links).collect()) == [1, 3, 4]
    single = spark.createDataFrame([(1, "R", "I")], "id long, receipt_id string, "
                                   "invoice_number string")
    assert audit.surplus_bridge_rows(single).first().surplus is None


def test_monthly_lags_and_rates(spark):
    base = {"supplier": "S", "submission_source": "EMI", "total_amount": Decimal("1.00"),
            "receipt_id": "x"}
    rows = [dict(base, receipt_id="a", service_date_to=ts("2025-01-01 23:00:00"),
                 ticket_created_timestamp=ts("2025-01-02 01:00:00"), ticket_status="CANCELLED"),
            dict(base, receipt_id="b", service_date_to=ts("2025-01-05 00:00:00"),
                 ticket_created_timestamp=ts("2025-01-05 00:00:00"))]
    rows += [dict(base, receipt_id=f"c{i}", ticket_created_timestamp=ts("2025-01-20 00:00:00"),
                  ticket_status="SUBMITTED") for i in range(14)]
    r = reports.ticket_monthly_kpis(tickets(spark, rows)).first()
    assert r.ticket_count == 16 and r.avg_submission_lag_days == 0.0
    assert r.canceled == 1 and r.canceled_pct == 6.3
    none = reports.ticket_monthly_kpis(tickets(spark, [dict(base, ticket_created_timestamp=ts(
        "2025-03-01 00:00:00"))])).first()
    assert none.canceled is None and none.approved_without_dispute is None


def test_quarterly_weights_rounded_monthly_lags(spark):
    monthly = spark.createDataFrame(
        [("S", dt.date(2025, 1, 1), "EMI", 1, Decimal("1.00"), 10.0, None, 0, 0, 0),
         ("S", dt.date(2025, 2, 1), "EMI", 3, Decimal("3.00"), None, None, 0, 0, 0)],
        "supplier string, month date, submission_source string, ticket_count long, "
        "ticket_amount decimal(22,2), avg_submission_lag_days double, avg_approved_days double, "
        "canceled long, disputed long, approved_without_dispute long")
    q = reports.ticket_quarterly_kpis(monthly).first()
    assert q.avg_submission_lag_days == 2.5 and q.avg_approved_days is None


def test_invoice_counts_once_per_status(spark):
    rows = [{"invoice_number": "N", "supplier": "S", "status": s, "amount": Decimal("100.00"),
             "invoice_date": ts("2025-01-01 00:00:00"), "status_date": ts("2025-01-10 00:00:00"),
             "submission_type": "EMI", "ingested_at": ts("2025-01-11 00:00:00")}
            for s in ("Submitted", "Approved")]
    r = turnaround.invoice_turnaround(turnaround.latest_invoice_statuses(
        invoices(spark, rows))).first()
    assert (r.invoice_count, r.total_amount) == (2, Decimal("200.00"))


def test_combined_null_month_keeps_one_row_without_measures(spark):
    inv = spark.createDataFrame([("S", None, "EMI", 1, Decimal("1.00"))],
                                "supplier string, month date, submission_type string, "
                                "invoice_count long, invoice_amount decimal(22,2)")
    tic = spark.createDataFrame([("S", None, "EMI", 2, Decimal("2.00"))],
                                "supplier string, month date, submission_source string, "
                                "ticket_count long, ticket_amount decimal(22,2)")
    rows = reports.combined_monthly(inv, tic).collect()
    assert len(rows) == 1 and rows[0].invoice_count is None and rows[0].ticket_count is None


def test_flipped_counts_membership(spark):
    t = tickets(spark, [{"receipt_id": "R", "supplier": "S", "buyer": "B", "supplier_duns": "1",
                         "buyer_duns": "2", "invoice_number": "A, B, C"}])
    ledger = spark.createDataFrame([("a", "1", "2"), ("a", "1", "2"), ("B", "1", "2")],
                                   "number string, remit_to_duns string, bill_to_duns string")
    r = audit.flipped_ticket_counts(t, ledger).first()
    assert (r.EMI_flipped_count, r.ticket_count) == (3, 3)


def test_duplicate_tickets_join_on_number(spark):
    t = tickets(spark, [{"receipt_id": f"R{i}", "ticket_number": "T", "ticket_created_timestamp": c}
                        for i, c in enumerate([ts("2025-01-01 00:00:00")] * 2
                                              + [ts("2025-01-02 00:00:00")])])
    rows = audit.duplicate_tickets(t).collect()
    assert len(rows) == 3 and {r.cnt for r in rows} == {2}


def test_resubmission_order_spans_partitions(spark):
    many = [{"receipt_id": f"R{i:04d}", "ticket_number": None if i % 2 else "T",
             "ticket_created_timestamp": None if i % 7 == 0 else
             ts("2025-01-01 00:00:00") + dt.timedelta(minutes=i)} for i in range(400)]
    out = audit.resubmitted_tickets(tickets(spark, many).repartition(7)).collect()
    for number in (None, "T"):
        group = sorted((r for r in out if r.ticket_number == number), key=lambda r: r.created_order)
        assert [r.created_order for r in group] == list(range(1, 201))
        assert {r.cnt for r in group} == {200}
        times = [r.ticket_created_timestamp for r in group]
        nulls = [t for t in times if t is None]
        assert times[:len(nulls)] == nulls and times[len(nulls):] == sorted(times[len(nulls):])


def test_archive_payloads_and_names(spark):
    files = spark.createDataFrame(
        [("12-345-6789-20250101-000000.json", '[{"itemID": "R1", "extra": 1}, null]'),
         ("1-20250101-000001.json", "[]"), ("2-20250101-000002.json", "null"),
         ("3-20250101-000003.json", '[{"itemID": "R')],  # made-up truncated payload
        "file_name string, payload string")
    parsed, rejects = archive.parse_payloads(files)
    rows = parsed.orderBy("position").collect()
    assert [(r.supplier_duns, r.position, r.itemID) for r in rows] == [
        ("12-345-6789", 0, "R1"), ("12-345-6789", 1, None)]
    assert rows[0].file_time == ts("2025-01-01 00:00:00")
    assert [r.unit for r in rejects.collect()] == ["3-20250101-000003.json"]


def test_backfill_windows_clip_to_range(spark):
    parties = spark.createDataFrame([("007", "supplier"), ("9", "buyer")],
                                    "duns string, party_type string")
    got = backfill_requests(parties, dt.date(2025, 1, 15), dt.date(2025, 3, 10)).collect()
    assert [(r.duns, r.start_date, r.end_date) for r in got] == [
        ("007", dt.date(2025, 1, 15), dt.date(2025, 1, 31)),
        ("007", dt.date(2025, 2, 1), dt.date(2025, 2, 28)),
        ("007", dt.date(2025, 3, 1), dt.date(2025, 3, 10))]
