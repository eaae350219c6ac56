"""Submission channel: automated ('EMI') or manual ('Direct Entry').

Each table generation labels its raw source values differently.  Matching is
exact (case and white space count), and a NULL source is manual.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AUTOMATED = "EMI"
MANUAL = "Direct Entry"

#: Raw values that count as automated under each rule.
CHANNEL_RULES = {
    "current_ticket": ["EMI"],
    "current_invoice": ["B2B", "EMI"],
    "legacy_ticket": ["EMI", "API"],
    "legacy_invoice": ["B2B", "EMI", "API"],
}


def channel(raw: Column | str, rule: str) -> Column:
    """Map a raw source value to 'EMI' or 'Direct Entry' under ``rule``."""
    c = F.col(raw) if isinstance(raw, str) else raw
    values = CHANNEL_RULES[rule]
    return F.when(c.isin(*values), F.lit(AUTOMATED)).otherwise(F.lit(MANUAL))
