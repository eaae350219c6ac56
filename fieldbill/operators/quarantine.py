"""Rejected inputs set aside with their reason while valid inputs continue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECT_COLUMNS = ["source", "unit", "error", "payload"]


def rejects(*parts: DataFrame) -> DataFrame:
    """One row per rejected input unit across ``parts``.

    Each part has ``(source, unit, error, payload)``; a unit rejected more
    than once (a repeated delivery) is reported once, with its first reason.
    """
    union = parts[0].select(*REJECT_COLUMNS)
    for p in parts[1:]:
        union = union.unionByName(p.select(*REJECT_COLUMNS))
    best = F.min(F.struct("error", "payload")).alias("_r")
    return union.groupBy("source", "unit").agg(best).select(
        "source", "unit", F.col("_r.error").alias("error"), F.col("_r.payload").alias("payload"))


def document_rejects(docs: DataFrame, reason) -> DataFrame:
    """Fetched documents that cannot be merged, keyed ``fetch_id:position``."""
    unit = F.concat_ws(":", F.col("fetch_id").cast("string"), F.col("position").cast("string"))
    return (docs.select(F.lit("receipt_docs").alias("source"), unit.alias("unit"),
                        reason.alias("error"), F.lit(None).cast("string").alias("payload"))
            .where(F.col("error").isNotNull()))


def archived_document_rejects(docs: DataFrame, reason) -> DataFrame:
    """Archived documents that cannot be merged, keyed ``file_name:position``."""
    unit = F.concat_ws(":", "file_name", F.col("position").cast("string"))
    return (docs.select(F.lit("receipt_archive").alias("source"), unit.alias("unit"),
                        reason.alias("error"), F.lit(None).cast("string").alias("payload"))
            .where(F.col("error").isNotNull()))


def archive_rejects(rows: DataFrame, reason: Column) -> DataFrame:
    """Files that cannot be read and archived documents that cannot be merged, from rows of both."""
    of_file = F.col("position").isNull()
    unit = F.when(of_file, F.col("file_name")).otherwise(F.concat_ws(":", "file_name", F.col("position").cast("string")))
    return (rows.select(F.lit("receipt_archive").alias("source"), unit.alias("unit"),
                        F.when(of_file, F.col("error")).otherwise(reason).alias("error"), "payload")
            .where(F.col("error").isNotNull()))


def violation_rejects(found: DataFrame, source: str, unit_cols: list[str]) -> DataFrame:
    """Constraint violations as rejects: one row per unit, reasons joined."""
    unit = F.concat_ws(":", *[F.col(c).cast("string") for c in unit_cols])
    return (found.groupBy(unit.alias("unit"))
            .agg(F.array_join(F.sort_array(F.collect_set("reason")), ", ").alias("error"))
            .select(F.lit(source).alias("source"), "unit", "error",
                    F.lit(None).cast("string").alias("payload")))


def append_rejects(found: DataFrame, path: str) -> None:
    """Append rejects to the rejects table at ``path``."""
    found.select(*REJECT_COLUMNS).write.mode("append").parquet(path)
