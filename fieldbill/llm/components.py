"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbill.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for the edges' nodes, save those that are the smallest of their component.

    ``edges`` has two integer columns.  Alternating star contraction: every node
    hands its neighbours the smallest node it knows, so paths shorten quickly
    and no step gathers a node's neighbours in one place.  Loops and repeated
    edges are harmless; edges with a null are left out.
    """
    one, other = edges.columns
    links = cut_lineage(edges.where(F.col(one) != F.col(other))
                        .select(F.greatest(one, other).alias("node"), F.least(one, other).alias("to")).distinct())
    before = None
    while True:
        both = links.union(links.select("to", "node"))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        outer = (both.join(least, "node").where(F.col("to") > F.col("node"))
                 .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        least = outer.groupBy("node").agg(F.min("to").alias("least"))
        inner = outer.join(least, "node")
        links = cut_lineage(inner.select("node", "least")
                            .union(inner.select("to", "least").where(F.col("to") != F.col("least")))
                            .distinct().toDF("node", "to"))
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first()
        if now == before:
            return links.toDF("node", "component")
        before = now
