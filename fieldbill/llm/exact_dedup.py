"""Exact duplicates: texts that agree in every character but white space.

Texts are grouped by a 128-bit digest and then by their bytes, so two different
texts of one digest stay apart.  Of each group the row with the most characters
in its original text stays, then the smallest id; a null id comes last and a
null text counts as empty.  The grouping combines equal texts before the
shuffle, so a text with very many copies travels once per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbill.llm.documents import documents

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _order() -> Column:
    """Greatest for the row that stays; the complement of an id falls as the id rises."""
    return F.struct(F.char_length(_text()).alias("length"), F.bitwise_not("doc_id").alias("order"))


def exact_groups(docs: DataFrame, digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the id that stays of the document's group.  Rows repeated in
    full are members like any other and share their ``kept``.  ``digest`` maps a
    text to the key of its group.
    """
    normal = F.regexp_replace(_text(), WHITE_SPACE, "")
    rows = docs.select("doc_id", _order().alias("rank"), normal.alias("normal"))
    rows = rows.withColumns({"digest": digest(F.col("normal"))})
    groups = (rows.groupBy("digest", "normal")
              .agg(F.count(F.lit(1)).alias("group_size"), F.max("rank").alias("best"))
              .select("digest", F.sha2("normal", 256).alias("text_sha256"), "group_size", "best"))
    members = rows.select("doc_id", "rank", "digest", F.sha2("normal", 256).alias("text_sha256"))
    return members.join(groups, ["digest", "text_sha256"]).select(
        "doc_id", F.bitwise_not("best.order").alias("keep_id"), "group_size",
        F.col("rank").eqNullSafe(F.col("best")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """The rows of ``docs`` that stay, one for each group, with all their columns."""
    normal = F.regexp_replace(_text(), WHITE_SPACE, "")
    rows = docs.select(F.struct("*").alias("row"), _order().alias("rank"), normal.alias("normal"))
    return (rows.groupBy(digest(F.col("normal")).alias("digest"), "normal")
            .agg(F.max_by("row", "rank").alias("row"))
            .select("row.*"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies of which, over the whole ``documents`` table."""
    return exact_groups(documents(spark, tables_dir))
