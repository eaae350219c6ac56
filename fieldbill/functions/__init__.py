"""Column expressions shared by the operators: parsing, periods, ratios, text, channels.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from fieldbill.functions.channel import CHANNEL_RULES, channel
from fieldbill.functions.numbers import parse_amount, percent_1dp, round_1dp_ratio
from fieldbill.functions.text import collated, is_blank, split_list, strip_space
from fieldbill.functions.time import (half_year_start, month_start, parse_invoice_time,
                                      parse_ticket_time, quarter_start, whole_days)

__all__ = [
    "CHANNEL_RULES", "channel", "collated", "half_year_start", "is_blank", "month_start",
    "parse_amount", "parse_invoice_time", "parse_ticket_time", "percent_1dp",
    "quarter_start", "round_1dp_ratio", "split_list", "strip_space", "whole_days",
]
