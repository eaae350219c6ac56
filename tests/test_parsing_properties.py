"""Parsing and rounding agree with straightforward Python definitions on random text."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from fieldbill.functions import parse_amount, parse_ticket_time, whole_days

AMOUNT = re.compile(r"[+-]?\d+(\.\d+)?")


def python_amount(text):
    if text is None:
        return None
    t = text.strip()
    if not AMOUNT.fullmatch(t) or not t.isascii():
        return None
    try:
        value = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 10 else None


amount_text = st.one_of(
    st.none(),
    st.from_regex(r"\A[ \t]?[+-]?\d{1,13}(\.\d{1,6})?[ ]?\Z"),
    st.sampled_from(["", "abc", "1,234.50", "$12.00", "1e5", ".5", "5.", "--1", "12.345"]),
)


@settings(max_examples=1, deadline=None)
@given(st.lists(amount_text, min_size=150, max_size=150))
def test_amounts_match_decimal_rounding(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.a for r in df.select("i", parse_amount("t").alias("a")).collect()}
    assert all(got[i] == python_amount(t) for i, t in enumerate(texts))


def python_days(a, b):
    micros = (b - a) // dt.timedelta(microseconds=1)
    days = abs(micros) // 86_400_000_000
    return days if micros >= 0 else -days


stamps = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2040, 1, 1))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(stamps, stamps), min_size=150, max_size=150))
def test_whole_days_truncate_toward_zero(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)],
                               "i int, a timestamp, b timestamp")
    got = {r.i: r.d for r in df.select("i", whole_days("a", "b").alias("d")).collect()}
    assert all(got[i] == python_days(a, b) for i, (a, b) in enumerate(pairs))


def test_time_formats(spark):
    cases = {
        "2025-01-02T03:04:05Z": dt.datetime(2025, 1, 2, 3, 4, 5),
        "2025-01-02T03:04:05.123Z": dt.datetime(2025, 1, 2, 3, 4, 5, 123000),
        "2025-01-02 03:04:05": dt.datetime(2025, 1, 2, 3, 4, 5),
        "2025-01-02T03:04:05+05:30": dt.datetime(2025, 1, 1, 21, 34, 5),
        "2025-01-02": dt.datetime(2025, 1, 2),
        "2025-13-02": None, "2025-01-02T3:04:05Z": None, "02/01/2025": None, "": None,
        " 2025-01-02": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.p for r in df.select("t", parse_ticket_time("t").alias("p")).collect()}
    assert got == cases
