"""Text helpers: Unicode-aware trimming, blank tests, list splitting, collation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip and str.isspace define it: the Unicode
# White_Space characters plus the four ASCII information separators.
_SPACE = r"[\s\x1c-\x1f]"
_EDGE_SPACE = rf"(?U)^{_SPACE}+|{_SPACE}+$"
_ALL_SPACE = rf"(?U)^{_SPACE}*$"

#: Collation of the external ledgers: Unicode root collation at primary
#: strength, so case and accents are ignored and trailing spaces still count.
LEDGER_COLLATION = "UNICODE_CI_AI"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(text: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces included."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def is_blank(text: Column | str) -> Column:
    """True for NULL, empty or white-space-only text."""
    t = _col(text)
    return t.isNull() | t.rlike(_ALL_SPACE)


def split_list(text: Column | str) -> Column:
    """A comma-separated list as an array of stripped pieces, empty pieces kept."""
    return F.transform(F.split(_col(text), ",", -1), strip_space)


def collated(text: Column | str, collation: str = LEDGER_COLLATION) -> Column:
    """The text under ``collation`` for comparisons, grouping and joins."""
    return F.collate(_col(text), collation)
