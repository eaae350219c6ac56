"""CSV export of reports for audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {"header": "true", "sep": ",", "encoding": "UTF-8", "nullValue": "",
               "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "quoteAll": "false", "escape": "\"",
               "dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

#: Stands for a quoted empty field while reading, which would else become NULL.
EMPTY_TEXT = "\0"


def write_csv(report: DataFrame, path: str) -> None:
    """Write ``report`` to a CSV folder with one header row per file.

    NULL is an empty field; text holding a comma, quote or line break is
    quoted, with quotes doubled.
    """
    report.write.mode("overwrite").options(**CSV_OPTIONS, emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported folder back with the report's types."""
    rows = (spark.read.options(**CSV_OPTIONS, emptyValue=EMPTY_TEXT).option("multiLine", "true")
            .option("mode", "FAILFAST").schema(schema).csv(path))
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c))
                             for c in texts})
