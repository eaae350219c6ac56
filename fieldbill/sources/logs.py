"""The append-only logs of every ingested ticket version and invoice row.

Each ingest appends new files and never rewrites existing ones, so the logs
allow a full rebuild of the current-state tables (see
``fieldbill.plans.ingest.rebuild_tickets``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_log(rows: DataFrame, path: str, as_of: dt.datetime) -> DataFrame:
    """Append ``rows``, ingested at ``as_of``, to the Parquet log at ``path``; existing files stay untouched.

    Returns the appended rows as the log holds them.
    """
    rows.write.mode("append").parquet(path)
    return read_log(rows.sparkSession, path).where(F.col("ingested_at") == F.lit(as_of).cast("timestamp"))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Every row appended so far; columns added later read as NULL in old files."""
    return spark.read.option("mergeSchema", "true").parquet(path)
