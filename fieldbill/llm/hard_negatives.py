"""Hard negatives: for each anchor and positive, the differently labelled rows that score just below the positive.

Scores are compared in blocks: the rows are dealt into blocks of limited size,
and all anchors pass by each of them.  First that finds every anchor's best rows
of its own label.  The upper limits that these positives set cut the scores into
slots that do not overlap.  A second pass keeps the best rows of each slot only,
first of a block and then of all.  The best rows up to a limit are those of its
slot, then those of the slots below it, so one list a slot serves every positive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbill.llm.documents import stored
from fieldbill.sources.tables import read_table

POSITIVES = 5
NEGATIVES = 3
#: Lowest and highest share (in percent) of the positive's score that a negative may have.
SHARES = (50, 95)
#: A component x counts as floor(SCALE * x).
SCALE = 256
ANCHORS = 50
#: Components of a block of rows, and scores that a task holds at once.
BLOCK_VALUES, SCORES = 1 << 23, 1 << 22

FOUND = "anchor_id long, upper long, score long, vec_id long"


def whole_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, vector`` of the rows that have a label and a vector of finite numbers, as integers.

    A component beyond 32 bits after scaling is an error.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector")))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` columns; what a shorter one lacks is zero, and what is beyond is cut."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), dtype=np.int64)
    row, column = np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = column < width
    out[row[inside], column[inside]] = vectors.flatten().to_numpy()[inside]
    return out


def products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices, in the fastest numbers that hold them."""
    bound = np.prod([np.sqrt((m.astype(np.float64) ** 2).sum(axis=1).max(initial=0)) for m in (one, other)])
    kind = np.float32 if bound < 1 << 23 else np.float64 if bound < 1 << 52 else np.int64
    return (one.astype(kind) @ other.astype(kind).T).astype(np.int64)


def best(slot: np.ndarray, score: np.ndarray, row: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` best of each slot: higher scores first, then earlier rows."""
    order = np.lexsort((row, -score, slot))
    first = np.searchsorted(slot[order], slot[order])
    return order[np.arange(len(order)) - first < count]


def _pass_by(pick: Callable, count: int):
    """Task over a sorted partition: each block's rows, then the anchors, a few at a time."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in _runs(batch))
        for _, block in groupby(parts, key=lambda part: part.column("block")[0].as_py()):
            rows, ids, labels, vectors = [], None, None, None
            for part in block:
                if not part.column("is_anchor")[0].as_py():
                    rows.append(part)
                    continue
                if ids is None:
                    if not rows:
                        break
                    table = pa.Table.from_batches(rows).combine_chunks()
                    ids, first = np.unique(table["vec_id"].to_numpy(), return_index=True)
                    labels = table["label"].to_numpy()[first]
                    sizes = table["vector"].combine_chunks().value_lengths().to_numpy()
                    vectors = _matrix(table["vector"].combine_chunks(), int(sizes.max(initial=0)))[first]
                    rows = table = None
                for at in range(0, part.num_rows, max(1, SCORES // len(ids))):
                    anchors = part.slice(at, max(1, SCORES // len(ids)))
                    scores = products(_matrix(anchors.column("vector"), vectors.shape[1]), vectors)
                    anchor, row, upper, slot = pick(anchors, scores, ids, labels)
                    keep = best(slot, scores[anchor, row], row, count)
                    anchor, row = anchor[keep], row[keep]
                    yield pa.RecordBatch.from_arrays([anchors.column("vec_id").take(pa.array(anchor)), pa.array(upper[keep]), pa.array(scores[anchor, row]), pa.array(ids[row])],
                                                     ["anchor_id", "upper", "score", "vec_id"])

    return found


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch cut where the block changes or its anchors begin."""
    key = batch.column("block").to_numpy() * 2 + batch.column("is_anchor").to_numpy(zero_copy_only=False)
    cuts = [0, *(np.flatnonzero(np.diff(key)) + 1), batch.num_rows]
    yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False) if b > a)


def same_label(anchors: pa.RecordBatch, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray):
    """Every other row of an anchor's label; all have one slot."""
    same = anchors.column("label").to_numpy()[:, None] == labels
    anchor, row = np.nonzero(same & (anchors.column("vec_id").to_numpy()[:, None] != ids))
    return anchor, row, np.zeros(len(row), dtype=np.int64), anchor


def other_label(anchors: pa.RecordBatch, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray):
    """Rows of other labels between an anchor's lowest and highest limit, each with the limit just above it."""
    limits, lowest = anchors.column("limits").to_pylist(), anchors.column("lowest").to_numpy()
    uppers = np.concatenate(limits)
    begins = np.cumsum([0, *map(len, limits)])
    inside = (scores >= lowest[:, None]) & (scores <= uppers[begins[1:] - 1][:, None])
    anchor, row = np.nonzero(inside & (anchors.column("label").to_numpy()[:, None] != labels))
    slot = begins[anchor]
    for step in range(int(np.diff(begins).max()) - 1):
        slot = slot + ((begins[anchor] + step < begins[anchor + 1] - 1) & (scores[anchor, row] > uppers[np.minimum(begins[anchor] + step, len(uppers) - 1)]))
    return anchor, row, uppers[slot], slot


def _best_of_blocks(rows: DataFrame, anchors: DataFrame, blocks: int, pick: Callable, count: int) -> DataFrame:
    """The ``count`` best rows that ``pick`` finds for each anchor and slot."""
    dealt = rows.withColumns({"is_anchor": F.lit(False), "block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")})
    passing = anchors.withColumns({"is_anchor": F.lit(True), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    together = dealt.unionByName(passing, allowMissingColumns=True)
    found = (together.repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "is_anchor", "vec_id", "label", "vector")
             .mapInArrow(_pass_by(pick, count), FOUND))
    order = Window.partitionBy("anchor_id", "upper").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def _hundredths(number: Column) -> Column:
    """The greatest whole number that is not over a hundredth of ``number``."""
    return F.call_function("div", number - F.pmod(number, F.lit(100)), F.lit(100))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   shares: tuple[int, int] = SHARES, scale: int = SCALE) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``, ranks from 1.

    ``rows`` has ``vec_id, label, embedding``.  Scores are inner products; ties go
    to the smaller id.  Rows without an id, a label or a finite vector take no
    part.  Of rows with one id the one with the smallest label counts, then the
    smallest vector.  Components that one of two vectors lacks count as zero.
    """
    low, high = shares
    vectors = stored(whole_vectors(rows, scale), "vectors")
    values = vectors.agg(F.sum(F.size("vector") + 1)).first()[0] or 0
    blocks = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-values // BLOCK_VALUES))
    anchors = (vectors.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))
    close = stored(_best_of_blocks(vectors, anchors, blocks, same_label, positives)
                   .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
                   .withColumns({"upper": _hundredths(F.col("positive_score") * high), "lower": -_hundredths(-F.col("positive_score") * low)}), "positives")
    limits = (close.where("lower <= upper").groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.array_sort(F.collect_set("upper")).alias("limits"), F.min("lower").alias("lowest")))
    found = (_best_of_blocks(vectors, anchors.join(limits, "vec_id"), blocks, other_label, negatives)
             .groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), F.col("vec_id").alias("negative_id"), "upper", F.col("score").alias("negative_score")))).alias("slots")))
    below = F.slice(F.filter("slots", lambda s: s["upper"] <= F.col("upper")), 1, negatives)
    within = F.filter(below, lambda s: s["negative_score"] >= F.col("lower"))
    return (close.join(found, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(within).alias("place", "negative"))
            .select("anchor_id", "positive_id", (F.col("place") + 1).cast("int").alias("rank"), "negative.negative_id", "positive_score", "negative.negative_score"))


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for a fiftieth of the ``embeddings`` table; a seventh of the labels is moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, tables_dir, "embeddings").withColumn("label", moved), F.col("vec_id") % ANCHORS == 0)
