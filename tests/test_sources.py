"""Round trips through the archive, the logs and the CSV export."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from fieldbill import jobs
from fieldbill.operators import normalize
from fieldbill.plans import ingest
from fieldbill.schemas import DOCUMENT_FIELDS
from fieldbill.sources import archive, export, logs
from fieldbill.sources.tables import read_table


def _bag(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_archive_round_trip_keeps_documents(spark, data_root):
    d = os.path.join(data_root, "odd")
    docs = normalize.distinct_documents(read_table(spark, d, "receipt_docs"))
    responses = archive.documents_for_archive(docs)
    path = os.path.join(tempfile.mkdtemp(), "archive")
    assert archive.write_archive(responses, path)
    back, rejects = archive.parse_payloads(archive.read_archive(spark, path))
    assert rejects.count() == 0
    names = responses.select("fetch_id", "file_name")
    original = docs.join(names, "fetch_id").select(
        "file_name", "position", F.col("requested_duns").alias("supplier_duns"),
        *DOCUMENT_FIELDS)
    got = back.select("file_name", "position", "supplier_duns", *DOCUMENT_FIELDS)
    assert _bag(original) == _bag(got)
    assert {r[0] for r in back.select("supplier_duns").distinct().collect()} == {
        r[0] for r in docs.select("requested_duns").distinct().collect()}


def test_saved_response_files_are_read_whole(spark):
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "007-20250102-030405.json"), "w") as f:
        f.write('[{"itemID": "R1"},\n {"itemID": "R2"}]')
    docs, rejects = archive.parse_payloads(archive.read_response_files(spark, folder))
    rows = docs.orderBy("position").collect()
    assert [(r.supplier_duns, r.itemID) for r in rows] == [("007", "R1"), ("007", "R2")]
    assert rejects.count() == 0


def test_log_appends_and_reads_back(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    path = os.path.join(tempfile.mkdtemp(), "log")
    docs = ingest.fetched_documents(read_table(spark, d, "receipt_docs"))
    first, second = dt.datetime(2030, 1, 1), dt.datetime(2030, 1, 8)
    rows = ingest.ticket_log_rows(docs, ["fetch_id", "position"], first)
    assert logs.append_log(rows, path, first).count() == rows.count()
    files = {f: os.stat(os.path.join(path, f)).st_mtime_ns for f in os.listdir(path) if f.startswith("part")}
    later = ingest.ticket_log_rows(docs.limit(7), ["fetch_id", "position"], second)
    assert logs.append_log(later, path, second).count() == later.count()
    assert files.items() <= {f: os.stat(os.path.join(path, f)).st_mtime_ns for f in os.listdir(path)}.items()
    assert logs.read_log(spark, path).count() == rows.count() + later.count()


def test_csv_export_round_trip(spark, data_root):
    d = os.path.join(data_root, "odd")
    report = jobs.ticket_monthly_kpis(spark, d)
    path = os.path.join(tempfile.mkdtemp(), "csv")
    export.write_csv(report, path)
    back = export.read_csv(spark, path, report.schema)
    assert _bag(report) == _bag(back)
    header = next(open(os.path.join(path, f)).readline() for f in sorted(os.listdir(path))
                  if f.endswith(".csv"))
    assert header.strip() == ",".join(report.columns)
