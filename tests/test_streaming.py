"""Streams over small hand-made archive files equal the batch ingest.

All documents and file names here are made up for the test.
"""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from fieldbill.plans import ingest
from fieldbill.schemas import TICKET_DATA
from fieldbill.streaming import tickets as streaming_tickets
from fieldbill.streaming import updates
from fieldbill.streaming.tickets import TicketArchiveStream, stream_archive_to_log

from builders import tickets

AS_OF = dt.datetime(2030, 1, 1)
COMPARED = [c for c in TICKET_DATA if c != "ingested_at"]


def _doc(item, last, status, buyer="Buyer", number=None):
    return {"itemID": item, "receiptNumber": f"T-{item}", "status": status,
            "supplierParty": {"name": "Supplier"},
            "buyerParty": {"name": buyer, "partyDUNS": "B-1"},
            "lastActionDatetime": last, "invoiceNumber": number,
            "links": [{"href": f"https://example.invalid/{item}/{status}"}]}


def _write(folder, name, docs):
    with open(os.path.join(folder, name), "w") as f:
        f.write(json.dumps(docs))


def _empty_tables(spark):
    stored = tickets(spark, [])
    links = spark.createDataFrame([], "id long, receipt_id string, invoice_number string, "
                                      "created_at timestamp")
    parties = spark.createDataFrame([], "duns string, name string, party_type string, "
                                        "created_at timestamp, last_updated timestamp")
    return stored, links, parties


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.select(*COMPARED).collect())


def _batch(spark, folder):
    from fieldbill.sources.archive import read_response_files
    docs, _ = ingest.archived_documents(read_response_files(spark, folder))
    stored, links, parties = _empty_tables(spark)
    return ingest.ingest_tickets(stored, links, parties, docs, ["file_name", "position"],
                                 AS_OF).tickets


def test_late_files_and_restart_match_batch(spark):
    first, all_files = tempfile.mkdtemp(), tempfile.mkdtemp()
    wave1 = [("S1-20250105-000000.json", [_doc("R1", "2025-01-04T00:00:00Z", "SUBMITTED"),
                                          _doc("R2", "2025-01-04T00:00:00Z", "SUBMITTED")]),
             ("S1-20250110-000000.json", [_doc("R1", "2025-01-09T00:00:00Z", "APPROVED",
                                               number="I-1, I-2")])]
    # A late file: older fetch times, one older and one newer version.
    wave2 = [("S1-20250101-000000.json", [_doc("R1", "2025-01-01T00:00:00Z", "SAVED",
                                               buyer="Early buyer")]),
             ("S1-20250102-000000.json", [_doc("R2", "2025-01-20T00:00:00Z", "CANCELLED")]),
             ("S1-20250103-000000.json", "[{\"itemID\": \"R9\"")]
    for name, docs in wave1:
        _write(first, name, docs)
        _write(all_files, name, docs)
    stored, links, parties = _empty_tables(spark)
    out = tempfile.mkdtemp()
    stream = TicketArchiveStream(spark, out, stored, links, parties, as_of=AS_OF)
    ckpt = os.path.join(out, "_checkpoint")
    stream.run(first, ckpt, max_files_per_trigger=1)
    for name, docs in wave2:
        if isinstance(docs, str):
            with open(os.path.join(first, name), "w") as f:
                f.write(docs)
            with open(os.path.join(all_files, name), "w") as f:
                f.write(docs)
            continue
        _write(first, name, docs)
        _write(all_files, name, docs)
    stream.run(first, ckpt, max_files_per_trigger=2)

    got = {r.receipt_id: r for r in stream.tickets().collect()}
    assert got["R1"].ticket_status == "APPROVED" and got["R1"].buyer == "Early buyer"
    assert got["R2"].ticket_status == "CANCELLED"
    assert _rows(stream.tickets()) == _rows(_batch(spark, all_files))
    assert stream.rejects().count() == 1
    bridge = {tuple(r) for r in stream.bridge_added().collect()}
    assert bridge == {("R1", "I-1"), ("R1", "I-2")}


#: A receipt named before any file makes it known, a buyer that turns out to be a supplier, and
#: an older file with another name for it.
WAVES = [("S1-20250105-000000.json", [_doc("R1", None, "SUBMITTED", number="I-1,I-2"),
                                      _doc("R8", "junk", "SUBMITTED", number="I-8"),
                                      _doc("K1", None, "SUBMITTED", number="I-3")]),
         ("S1-20250110-000000.json", [_doc("R1", "2025-01-09T00:00:00Z", "APPROVED", number="I-2,I-4")]),
         ("B-1-20250111-000000.json", [_doc("R2", "2025-01-09T00:00:00Z", "APPROVED")]),
         ("B-1-20250101-000000.json", [{**_doc("R2", "2025-01-09T00:00:00Z", "SAVED"),
                                        "supplierParty": {"name": "First name"}}])]


def _tables_after(spark, waves, known, fail=None):
    """Tickets, bridge and parties after the files of each wave have arrived, one wave after another."""
    folder, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    _, links, parties = _empty_tables(spark)
    stream = TicketArchiveStream(spark, out, known, links, parties, as_of=AS_OF)
    for wave in waves:
        for name, docs in wave:
            _write(folder, name, docs)
        if fail:
            write, stream.changed.write = stream.changed.write, fail(stream.changed.write)
            with pytest.raises(StreamingQueryException):
                stream.run(folder, f"{out}/_checkpoint")
            stream.changed.write = write
        stream.run(folder, f"{out}/_checkpoint")
    return [sorted(repr(tuple(r)) for r in df.collect())
            for df in (stream.tickets(), stream.bridge_added(), stream.parties_added())]


def test_batches_order_and_repeats_do_not_change_any_table(spark):
    known = tickets(spark, [{"receipt_id": "K1", "last_action_timestamp": AS_OF, "created_at": AS_OF,
                             "last_updated": AS_OF}])

    def stop_after(write):
        def stopped(rows, batch_id):
            write(rows, batch_id)
            raise OSError("stopped after the batch was written")
        return stopped

    at_once = _tables_after(spark, [WAVES], known)
    assert at_once[1] == sorted(map(repr, [("K1", "I-3"), ("R1", "I-1"), ("R1", "I-2"), ("R1", "I-4")]))
    assert "('B-1', 'First name', 'supplier')" in at_once[2]
    assert _tables_after(spark, [[w] for w in WAVES], known) == at_once
    assert _tables_after(spark, [[w] for w in WAVES[::-1]], known) == at_once
    assert _tables_after(spark, [WAVES[:2], WAVES[2:]], known, fail=stop_after) == at_once


def test_a_batch_writes_only_the_tickets_it_touches(spark):
    known = tickets(spark, [{"receipt_id": f"K{i}", "last_action_timestamp": AS_OF} for i in range(20)])
    folder, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    _, links, parties = _empty_tables(spark)
    stream = TicketArchiveStream(spark, out, known, links, parties, as_of=AS_OF)
    _write(folder, "S1-20250105-000000.json", [_doc("K3", "2031-01-01T00:00:00Z", "APPROVED")])
    stream.run(folder, f"{out}/_checkpoint")
    assert [r.receipt_id for r in stream.changed.read().collect()] == ["K3"]
    assert stream.tickets().count() == 20


def test_a_batch_reads_each_file_once_and_saves_its_state_once(spark, monkeypatch):
    folder, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    for name, docs in WAVES:
        _write(folder, name, docs)
    with open(os.path.join(folder, "S1-20250112-000000.json"), "w") as f:
        f.write("[{")
    queries = []
    monkeypatch.setattr(streaming_tickets, "finish", lambda running: (queries.extend(running), updates.finish(running)))
    stream = TicketArchiveStream(spark, out, *_empty_tables(spark), as_of=AS_OF)
    stream.run(folder, f"{out}/_checkpoint")
    batches = [p for query in queries for p in query.recentProgress if p["numInputRows"]]
    assert [p["numInputRows"] for p in batches] == [5, 5, 5]
    assert sorted(s["numRowsTotal"] for p in batches for s in p["stateOperators"]) == [2, 4]  # parties, receipts
    assert {(r.unit, r.error, r.payload) for r in stream.rejects().collect()} == {
        ("S1-20250112-000000.json", "payload is not a valid JSON array", "[{"),
        *[(f"S1-20250105-000000.json:{i}", "unparsable:last_action_timestamp", None) for i in range(3)]}


@pytest.mark.parametrize("limit, batches", [(1, 3), (updates.BATCH_BYTES, 1)])
def test_the_size_of_the_files_decides_how_many_a_batch_takes(spark, monkeypatch, limit, batches):
    monkeypatch.setattr(updates, "BATCH_BYTES", limit)
    folder, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    for day in (1, 2, 3):
        _write(folder, f"S1-2025010{day}-000000.json", [_doc(f"R{day}", "2025-01-01T00:00:00Z", "APPROVED")])
    log = stream_archive_to_log(spark, folder, out, f"{out}/_checkpoint")
    assert sorted(r.receipt_id for r in log.collect()) == ["R1", "R2", "R3"]
    assert len([name for name in os.listdir(f"{out}/rows") if name.startswith("batch=")]) == batches
