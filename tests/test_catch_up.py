"""The run that asks for what was missed.  All responses are made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fieldbill import jobs
from fieldbill.functions import whole_days
from fieldbill.sources.tables import read_if_written

from builders import tickets, ts

WEEK_1, WEEK_3 = dt.date(2025, 6, 9), dt.date(2025, 6, 23)


def _response(folder, duns, stamp, *documents):
    body = {"receipts": [{"itemID": item, "lastActionDatetime": last, "status": "APPROVED"} for item, last in documents]}
    (folder / f"{duns}-{stamp}.json").write_text(json.dumps(body))


@pytest.fixture
def tables(spark, tmp_path):
    spark.createDataFrame([("S1", "One", "supplier"), ("S2", "Two", "supplier"), ("S3", "Three", "supplier"), ("B1", "Buyer", "buyer")],
                          "duns string, name string, party_type string").write.parquet(f"{tmp_path}/party_registry.parquet")
    tickets(spark, [{"receipt_id": "R1", "last_action_timestamp": ts("2025-06-01")}]).write.parquet(f"{tmp_path}/ticket_store.parquet")
    spark.createDataFrame([], "receipt_id string, invoice_number string").write.parquet(f"{tmp_path}/ticket_invoice_links.parquet")
    spark.createDataFrame([("S1-20250520-000000.json", "[]"), ("S2-20250608-000000.json", "[]"), ("S1-20250610-000000.json", "[]")],
                          "file_name string, payload string").write.parquet(f"{tmp_path}/receipt_archive.parquet")
    (tmp_path / "answers").mkdir()
    return tmp_path


def test_the_next_run_asks_again_where_a_request_failed(spark, tables):
    answers, positions, target = tables / "answers", f"{tables}/positions", f"{tables}/target"

    def run(as_of):
        found = jobs.catch_up_ticket_run(spark, str(tables), as_of, "files", positions, target, folder=str(answers))
        return {r.duns: tuple(r)[1:] for r in found.collect()}

    _response(answers, "S1", "20250609-120000", ("R1", "2025-06-07T00:00:00Z"), ("R2", "2025-05-25T00:00:00Z"), ("R3", "2025-05-01T00:00:00Z"))
    (answers / "S2-20250609-120000.json").write_text("{")
    assert run(WEEK_1) == {"S1": (dt.date(2025, 5, 20), WEEK_1, 2, 1, 1), "S2": (dt.date(2025, 6, 2), WEEK_1, 0, 0, 0),
                           "S3": (dt.date(2025, 6, 2), WEEK_1, 0, 0, 0)}
    assert {tuple(r) for r in read_if_written(spark, positions).collect()} == {("S1", WEEK_1), ("S2", dt.date(2025, 6, 2)), ("S3", WEEK_1)}
    (answers / "S2-20250609-120000.json").unlink()
    _response(answers, "S2", "20250623-120000", ("R4", "2025-06-12T00:00:00Z"))
    later = run(WEEK_3)
    assert later["S1"][:2] == (WEEK_1, WEEK_3) and later["S2"] == (dt.date(2025, 6, 2), WEEK_3, 1, 1, 0)
    assert {r.receipt_id for r in spark.read.parquet(f"{target}/tickets").collect()} == {"R1", "R2", "R4"}


def test_whole_days_are_exact_over_centuries(spark):
    rows = spark.createDataFrame([("0001-01-01 00:00:00", "9999-12-30 23:59:59.999999"), ("2024-01-01 23:00:00", "2024-01-02 01:00:00"),
                                  ("2024-01-03 00:00:00", "2024-01-01 00:00:01")], "a string, b string")
    days = rows.select(whole_days(F.col("a").cast("timestamp"), F.col("b").cast("timestamp"))).collect()
    assert [d[0] for d in days] == [3652057, 0, -1]
