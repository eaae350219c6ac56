"""Licence notices in whole texts: identifier tags and notice phrases.

Texts are reduced to lower-case words, and one Aho-Corasick automaton finds all
phrases in a single pass.  Where it finds an identifier tag, the expression
behind the tag is read from the text and evaluated: a licensee may choose the
mildest side of ``or``, must meet the strictest side of ``and``, and an
exception given by ``with`` eases the licence it follows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fieldbill.llm.documents import documents

#: Phrases whose places are counted, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Further notices, with the label that each adds.
NOTICES = {
    "apache license version 2 0": "apache-2.0",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0 1 0": "cc0",
    "public domain": "public-domain",
    "no part of this publication may be reproduced": "reserved",
}
TAG = "spdx license identifier"
#: How much each label restricts reuse, from 0 (free) to 1 (none allowed).
RESTRICTION = {
    "cc0": 0.0, "public-domain": 0.0, "mit": 0.1, "bsd": 0.1, "apache-2.0": 0.1, "cc-by": 0.2, "mpl": 0.4,
    "lgpl": 0.5, "cc-by-sa": 0.6, "gpl": 0.7, "agpl": 0.8, "cc-by-nd": 0.9, "cc-by-nc": 0.9, "reserved": 1.0,
}
UNKNOWN_LICENCE = 0.5
EXCEPTION_EASES = 0.5

WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_EXPRESSION = re.compile(r"(?i)spdx[^a-z0-9]+license[^a-z0-9]+identifier[^a-z0-9(]*([a-z0-9.+\-() \t]+)")
_SYMBOL = re.compile(r"[()]|[A-Za-z0-9.+\-]+")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
SCANNED = pa.schema({"doc_id": pa.int64(), "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
                     "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()})


def licence_label(identifier: str) -> str:
    """The label of an identifier such as ``GPL-2.0-only``: its longest known beginning, or itself."""
    name = identifier.lower()
    return max((label for label in RESTRICTION if name.startswith(label)), key=len, default=name)


def evaluate(expression: str) -> tuple[set[str], float]:
    """The labels that an expression names and how much it restricts reuse.

    A shunting-yard parser; a part that is not well formed ends the expression
    there, since prose may follow on the line.
    """
    operands: list[tuple[set[str], float]] = []
    operators: list[str] = []

    def apply() -> None:
        operator = operators.pop()
        (right, strict), (left, other) = operands.pop(), operands.pop()
        if operator == "with":
            operands.append((left, other * EXCEPTION_EASES))
        else:
            operands.append((left | right, min(strict, other) if operator == "or" else max(strict, other)))

    wants_licence = True
    for symbol in _SYMBOL.findall(expression):
        word = symbol.lower()
        if wants_licence and word not in _PRECEDENCE and symbol != ")":
            if symbol == "(":
                operators.append(symbol)
                continue
            label = licence_label(symbol)
            operands.append(({label}, RESTRICTION.get(label, UNKNOWN_LICENCE)))
            wants_licence = False
        elif not wants_licence and word in _PRECEDENCE:
            while operators and operators[-1] != "(" and _PRECEDENCE[operators[-1]] >= _PRECEDENCE[word]:
                apply()
            operators.append(word)
            wants_licence = True
        elif not wants_licence and symbol == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        else:
            break
    if wants_licence and operators:  # an operator without its right side
        while operators and operators[-1] in ("(", *_PRECEDENCE) and len(operands) <= sum(o != "(" for o in operators):
            operators.pop()
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            apply()
    return operands[0] if operands else (set(), 0.0)


def phrase_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in {*BASE_PHRASES, *NOTICES, TAG}:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan_text(automaton: ahocorasick.Automaton, text: str) -> tuple:
    """The columns of ``SCANNED`` after the id, for one text."""
    words = text.encode().translate(WORD_BYTES).split()
    line = " " + b" ".join(words).decode("latin-1") + " "  # one character a byte, as the phrases are ASCII
    starts, base, labels, tagged = [], set(), set(), False
    for end, phrase in automaton.iter(line):
        if phrase in BASE_PHRASES:
            starts.append(end - len(phrase) - 1)
            base.add(BASE_PHRASES[phrase])
        elif phrase in NOTICES:
            labels.add(NOTICES[phrase])
        else:
            tagged = True
    labels |= base
    strictness = [RESTRICTION[x] for x in labels]
    for named, strict in map(evaluate, _EXPRESSION.findall(text) if tagged else ()):
        labels |= named
        strictness.append(strict)
    first, last = (line.count(" ", 0, min(starts)), line.count(" ", 0, max(starts))) if starts else (None, None)
    return len(words), len(starts), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), max(strictness, default=0.0)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = phrase_automaton()
    for batch in batches:
        rows = [(i, *scan_text(automaton, t.as_py() or "")) for i, t in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows, strict=True), SCANNED.types, strict=True)] if rows
                                         else [pa.array([], k) for k in SCANNED.types], SCANNED.names)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document with the places of the base phrases and all labels.

    ``first_word`` and ``last_word`` are the smallest and largest word numbers at
    which a base phrase starts.  ``score`` is how much the strictest notice
    restricts reuse, 0 without notices.  A null text is empty.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_scan, from_arrow_schema(SCANNED))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every text of the ``documents`` table."""
    return scan_licenses(documents(spark, tables_dir))
