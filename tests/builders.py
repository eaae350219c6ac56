"""Small hand-built inputs for the operator tests.  All values are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from fieldbill.schemas import (ACTION, AUDIT_COLUMNS, INVOICE_COLUMNS, RECEIPT_DOCUMENT,
                               TICKET_COLUMNS)

TICKET_SCHEMA = T.StructType([T.StructField(n, t) for n, t in TICKET_COLUMNS]
                             + [T.StructField(c, T.TimestampType()) for c in AUDIT_COLUMNS])
INVOICE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in INVOICE_COLUMNS]
                              + [T.StructField(c, T.TimestampType()) for c in AUDIT_COLUMNS])
DOC_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("requested_duns", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("position", T.IntegerType()),
    *RECEIPT_DOCUMENT.fields])


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def tickets(spark, rows: list[dict]):
    names = TICKET_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], TICKET_SCHEMA)


def invoices(spark, rows: list[dict]):
    names = INVOICE_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], INVOICE_SCHEMA)


def action(name, seq, time, user=None, email=None):
    return (name, seq, time, user, email)


def docs(spark, rows: list[dict]):
    """Receipt documents; nested fields are given as tuples or lists of tuples."""
    names = DOC_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], DOC_SCHEMA)


__all__ = ["ACTION", "action", "docs", "invoices", "tickets", "ts"]
