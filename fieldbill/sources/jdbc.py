"""Relational tables: reading the parties and ledgers, writing the merged tables.

Reads are partitioned: with a numeric or date ``partition_column`` and its
bounds, Spark issues ``num_partitions`` range queries in parallel; without
one, a list of ``predicates`` (one per partition) splits the table.  Writes
go out in ``coalesce``-bounded parallel batches, so the database sees a fixed
number of connections however many tasks produced the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, url: str, table: str,
               properties: Mapping[str, str] | None = None,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None,
               predicates: Sequence[str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """A relational table (or ``(SELECT ...) alias`` query) as a DataFrame.

    Filters and projections applied later are pushed into the queries.
    """
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


#: The column that splits each table for reading.
SPLIT_BY = {"party_registry": "duns", "ledger_invoices": "number", "ledger_tickets": "number"}


def read_ledgers(spark: SparkSession, url: str, tables: Mapping[str, str],
                 properties: Mapping[str, str] | None = None, partitions: int = 8) -> dict[str, DataFrame]:
    """The party table and both external ledgers, each read in ``partitions`` slices.

    ``tables`` maps ``party_registry``, ``ledger_invoices`` and ``ledger_tickets``
    to their names in the database.  Ledgers carry no numeric key, so rows are
    split by a hash of their number in the database; the party table is split
    the same way by id.
    """
    def sliced(column: str) -> list[str]:
        return [f"MOD(ABS(LENGTH({column}) * 31 + ASCII({column})), {partitions}) = {i}"
                for i in range(partitions)] + [f"{column} IS NULL"]

    return {name: read_table(spark, url, tables[name], properties, predicates=sliced(column))
            for name, column in SPLIT_BY.items()}


def without_nan(df: DataFrame) -> DataFrame:
    """NaN in floating columns becomes NULL, as the database expects."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c), F.lit(None).cast(field.dataType)).otherwise(c).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def write_table(df: DataFrame, url: str, table: str,
                properties: Mapping[str, str] | None = None, mode: str = "append",
                connections: int = 4, batch_size: int = 1_000) -> bool:
    """Bulk-write ``df`` to ``table``; empty input writes nothing.

    Returns False when there was nothing to write.
    """
    if df.isEmpty():
        return False
    props = {"batchsize": str(batch_size), **(properties or {})}
    without_nan(df).coalesce(connections).write.jdbc(url, table, mode=mode, properties=props)
    return True
