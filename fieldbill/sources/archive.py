"""Raw response archive: writing each fetch's response and reading archives back.

Two layouts are supported.  Saved API responses are one file per fetch, named
``{duns}-{yyyyMMdd}-{HHmmss}.json`` and holding one JSON array; they are read
whole (``wholetext``) and their names carry the supplier and fetch time.  The
archive this package writes is a Parquet dataset with one row per response
(its file name and raw text), partitioned by supplier and fetch year, and is
read with an explicit schema (partition inference would turn the id ``007``
into ``7``).

Parsing is per element: the payload is split into its array elements as JSON
text, and each element is parsed on its own, so one odd element never loses a
whole response.  A payload that is not valid JSON is a reject; ``[]`` and
``null`` are empty responses.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldbill.schemas import DOCUMENT_FIELDS, RECEIPT_DOCUMENT

log = logging.getLogger(__name__)

# {duns}-{yyyyMMdd}-{HHmmss}.json; the duns may itself contain hyphens, so the
# pattern is anchored on the trailing date and time.
ARCHIVE_NAME = r"^(.*)-(\d{8})-(\d{6})\.json\z"
ARCHIVE_TIME_FORMAT = "yyyyMMdd-HHmmss"


def name_parts(file_name: F.Column) -> dict[str, F.Column]:
    """Supplier id and fetch time (UTC) encoded in an archive file name."""
    duns = F.regexp_extract(file_name, ARCHIVE_NAME, 1)
    stamp = F.concat_ws("-", F.regexp_extract(file_name, ARCHIVE_NAME, 2),
                        F.regexp_extract(file_name, ARCHIVE_NAME, 3))
    matches = file_name.rlike(ARCHIVE_NAME)
    return {
        "supplier_duns": F.when(matches, duns),
        "file_time": F.when(matches, F.try_to_timestamp(stamp, F.lit(ARCHIVE_TIME_FORMAT))),
    }


def fetches(files: DataFrame) -> DataFrame:
    """Supplier and time of every archived fetch, by file name; other names are left out."""
    parts = name_parts(F.col("file_name"))
    return files.select(*[c.alias(name) for name, c in parts.items()]).where(
        F.col("file_time").isNotNull())


def _payload_elements(files: DataFrame) -> DataFrame:
    """Files with the JSON texts in their array, or the ``error`` of a payload that is not valid JSON."""
    parts = name_parts(F.col("file_name"))
    # The JSON reader stops at the end of a value; inside an array, text behind it is an error.
    wrapped = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")),
                          T.ArrayType(T.ArrayType(T.StringType())))
    elements = F.when(F.size(wrapped) == 1, wrapped[0])
    empty = F.coalesce(F.trim(F.col("payload")) == F.lit("null"), F.lit(False))
    error = (F.when(F.col("payload").isNull(), F.lit("missing payload"))
             .otherwise(F.lit("payload is not a valid JSON array")))
    return files.select("file_name", "payload", parts["supplier_duns"].alias("supplier_duns"),
                        parts["file_time"].alias("file_time"), elements.alias("_elements")).withColumn(
                            "error", F.when(F.col("_elements").isNull() & ~empty, error))


def parse_payloads(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents and rejects from ``(file_name, payload)`` rows.

    Returns ``(docs, rejects)``.  ``docs`` has ``file_name``, ``position``,
    ``supplier_duns``, ``file_time`` and the document fields, one row per
    array element.  ``rejects`` has ``(source, unit, error, payload)`` for
    payloads that are not valid JSON.
    """
    parsed = _payload_elements(files)
    rejects = parsed.where(F.col("error").isNotNull()).select(
        F.lit("receipt_archive").alias("source"), F.col("file_name").alias("unit"), "error", "payload")
    docs = (parsed.where(F.col("_elements").isNotNull())
            .select("file_name", "supplier_duns", "file_time",
                    F.posexplode("_elements").alias("position", "_doc"))
            .select("file_name", F.col("position").cast("int").alias("position"),
                    "supplier_duns", "file_time",
                    F.from_json(F.col("_doc"), RECEIPT_DOCUMENT).alias("_d"))
            .select("file_name", "position", "supplier_duns", "file_time",
                    *[F.col(f"_d.{f}").alias(f) for f in DOCUMENT_FIELDS]))
    return docs, rejects


def documents_and_failures(files: DataFrame) -> DataFrame:
    """One row per document, and one without a ``position`` per file that is not valid JSON.

    Such a file's row has its ``error`` and ``payload``.  Unlike the two tables
    of :func:`parse_payloads`, this reads each file once for both.
    """
    rows = _payload_elements(files).select(
        "file_name", "error", F.when(F.col("error").isNotNull(), F.col("payload")).alias("payload"),
        F.posexplode_outer("_elements").alias("position", "_doc"))
    return (rows.where(F.col("position").isNotNull() | F.col("error").isNotNull())
            .select("file_name", "position", "error", "payload", F.from_json("_doc", RECEIPT_DOCUMENT).alias("_d"))
            .select("file_name", "position", "error", "payload", *[F.col(f"_d.{f}").alias(f) for f in DOCUMENT_FIELDS]))


def retry_files(rejected: DataFrame, repaired: DataFrame, attempts: int) -> tuple[DataFrame, DataFrame]:
    """Read rejected files again, each in its repaired form if there is one.

    ``rejected`` and ``repaired`` have ``file_name, payload``; ``attempts`` is how
    often the files will then have been read.  Returns the documents of the files
    that can be read now, and the others with their ``error`` and ``attempts``.
    """
    forms = repaired.select("file_name", F.col("payload").alias("_repaired"))
    files = rejected.select("file_name", "payload").join(forms, "file_name", "left").select(
        "file_name", F.coalesce("_repaired", "payload").alias("payload"))
    docs, failed = parse_payloads(files)
    return docs, failed.select(F.col("unit").alias("file_name"), "payload", "error", F.lit(attempts).alias("attempts"))


def as_fetched_documents(docs: DataFrame) -> DataFrame:
    """Archive documents in the shape of fetched documents.

    The supplier of the request and the fetch time come from the file name;
    ``_arrival`` orders documents by file time, file name and position.
    """
    return docs.withColumns({
        "requested_duns": F.col("supplier_duns"),
        "fetched_at": F.col("file_time"),
        "_arrival": F.struct(F.col("file_time").alias("t"), F.col("file_name").alias("f"),
                             F.col("position").alias("p")),
    })


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Saved API responses, one whole file per row: ``(file_name, payload)``."""
    raw = spark.read.text(path, wholetext=True)
    return raw.select(F.col("_metadata.file_name").alias("file_name"),
                      F.col("value").alias("payload"))


def documents_for_archive(docs: DataFrame) -> DataFrame:
    """One raw response per fetch: the fetch's documents as one JSON array.

    Elements are in position order and keep their fields as received (NULL
    fields are omitted, which reads back as NULL).  A response is one API
    payload, so gathering a fetch's documents is bounded by the response size.
    """
    body = F.to_json(F.struct(*[F.col(f) for f in DOCUMENT_FIELDS]))
    per_doc = docs.select("fetch_id", "requested_duns", "fetched_at", "position",
                          body.alias("_json"))
    grouped = per_doc.groupBy("fetch_id", "requested_duns", "fetched_at").agg(
        F.sort_array(F.collect_list(F.struct("position", "_json"))).alias("_docs"),
        F.count(F.lit(1)).alias("document_count"))
    payload = F.concat(F.lit("["), F.array_join(F.transform("_docs", lambda d: d["_json"]), ","),
                       F.lit("]"))
    stamp = F.date_format("fetched_at", ARCHIVE_TIME_FORMAT)
    return grouped.select(
        "fetch_id",
        F.concat_ws("-", F.col("requested_duns"), stamp).alias("_stem"),
        F.col("requested_duns").alias("supplier_duns"), "fetched_at",
        F.col("document_count").cast("long").alias("document_count"),
        payload.alias("value")).withColumn(
            "file_name", F.concat(F.col("_stem"), F.lit(".json"))).drop("_stem")


def write_archive(responses: DataFrame, path: str) -> bool:
    """Append responses to the archive dataset, partitioned by supplier and fetch year.

    Each row is one raw response with the file name it is known by.  Rows,
    not files, keep the archive from turning millions of fetches into
    millions of tiny files.  Rows are range-partitioned on (supplier, fetch
    time) first, so each task writes a contiguous slice into one or two
    folders and a supplier with a large share of the fetches is spread over
    many tasks.  A failed write is logged and reported as False; the ingest
    goes on.
    """
    try:
        (responses
         .select("file_name", "fetched_at", F.col("value").alias("payload"), "supplier_duns",
                 F.year("fetched_at").cast("string").alias("fetch_year"))
         .repartitionByRange("supplier_duns", "fetched_at", "file_name")
         .write.mode("append").partitionBy("supplier_duns", "fetch_year").parquet(path))
        return True
    except Exception:
        log.exception("archiving raw responses to %s failed", path)
        return False


ARCHIVE_SCHEMA = ("file_name string, fetched_at timestamp, payload string, "
                  "supplier_duns string, fetch_year string")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Responses written by :func:`write_archive`: ``(file_name, payload)``.

    The schema is given, so partition values are read as text (the id ``007``
    stays ``007``) and a filter on supplier or year prunes partitions.
    """
    raw = spark.read.schema(ARCHIVE_SCHEMA).option("basePath", path).parquet(path)
    return raw.select("file_name", "payload")
