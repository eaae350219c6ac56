"""Hand-worked cases of rounding, time text, archive files and CSV round trips.  All values are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldbill.functions.numbers import percent_1dp
from fieldbill.functions.time import parse_invoice_time, parse_ticket_time
from fieldbill.plans import ingest
from fieldbill.sources.archive import parse_payloads
from fieldbill.sources.export import read_csv, write_csv


@pytest.mark.parametrize("part, total, percent", [
    (100, 200_001, 0.0), (1, 2_000, 0.1), (1, 2_001, 0.0), (1, 3, 33.3), (2, 3, 66.7), (3, 0, None), (0, 7, 0.0)])
def test_percentages_are_rounded_once(spark, part, total, percent):
    row = spark.range(1).select(percent_1dp(F.lit(part), F.lit(total)).alias("p")).first()
    assert row.p == percent


def test_time_text_ends_with_the_time(spark):
    rows = spark.createDataFrame([("2024-01-05",), ("2024-01-05\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_ticket_time("t")).collect()] == [False, True]
    assert [r[0] is None for r in rows.select(parse_invoice_time("t")).collect()] == [False, True]


def test_text_behind_the_array_is_no_valid_payload(spark):
    files = spark.createDataFrame([
        ("1-20240105-000000.json", '[{"itemID":"a"}]'), ("2-20240105-000000.json", '[{"itemID":"b"}] trailing'),
        ("3-20240105-000000.json", "[]"), ("4-20240105-000000.json", "null"), ("5-20240105-000000.json", '[{"itemID":')],
        "file_name string, payload string")
    docs, rejects = parse_payloads(files)
    assert [r.itemID for r in docs.collect()] == ["a"]
    assert sorted(r.unit[0] for r in rejects.collect()) == ["2", "5"]


def test_of_files_of_one_time_the_highest_position_counts(spark):
    time = dt.datetime(2024, 1, 5)
    docs = spark.createDataFrame([("a", "new", time, "x.json", 1), ("a", "old", time, "y.json", 0)],
                                 "itemID string, invoiceNumber string, file_time timestamp, file_name string, position int")
    stored = spark.createDataFrame([("a",)], "receipt_id string")
    assert [r.invoice_number for r in ingest.replay_archive(stored, docs).collect()] == ["new"]


def test_csv_keeps_blanks_and_tells_empty_from_missing(spark, scratch):
    rows = [(" lead", 1), ("trail ", 2), ("", 3), (None, 4), ('a "b", c', 5)]
    report = spark.createDataFrame(rows, "name string, n int")
    write_csv(report, f"{scratch}/exact-cases-csv")
    back = read_csv(spark, f"{scratch}/exact-cases-csv", report.schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == rows
