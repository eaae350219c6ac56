"""Money parsing and rounded ratios, kept exact in decimals until the last step."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldbill.functions.text import strip_space

# A plain decimal number: optional sign, digits, optional point and digits.
AMOUNT_PATTERN = r"^[+-]?\d+(\.\d+)?$"
AMOUNT_LIMIT = 10 ** 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(text: Column | str) -> Column:
    """Amount text as decimal(12,2), rounded half up to cents.

    Accepts an optional sign, digits and an optional fraction after trimming
    white space.  Grouping commas, currency signs, other text and magnitudes of
    10^10 or more give NULL.  Half-up rounding to cents depends only on the
    third fraction digit, so the fraction is cut to three digits first and the
    rounding is exact however long the text is.
    """
    t = strip_space(_col(text))
    cut = F.regexp_replace(t, r"^([+-]?\d+)(\.\d{1,3})?\d*$", "$1$2")
    value = F.round(cut.try_cast("decimal(38,3)"), 2)
    return F.when(t.rlike(AMOUNT_PATTERN) & (F.abs(value) < F.lit(AMOUNT_LIMIT)),
                  value.cast("decimal(12,2)"))


def round_1dp_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half up to one decimal, as a double.

    Both are whole numbers, the denominator above zero.  Tenths are counted in
    whole numbers, as a decimal quotient would already be rounded.  A zero or
    NULL denominator gives NULL.
    """
    num = numerator.cast("decimal(38,0)")
    den = F.nullif(denominator.cast("decimal(28,0)"), F.lit(0))
    doubled = F.abs(num).cast("decimal(27,0)") * 20 + den
    tenths = (doubled - doubled % (den * 2)) / (den * 2)
    return (F.signum(num) * tenths.cast("double") / 10).cast("double")


def percent_1dp(part: Column, total: Column) -> Column:
    """``part * 100 / total`` rounded half up to one decimal, as a double."""
    return round_1dp_ratio(part.cast("decimal(38,0)") * F.lit(100), total)
