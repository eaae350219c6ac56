"""Packing documents into training sequences of a fixed number of tokens.

A document is its token ids and one closing id.  It is cut into full sequences
and a rest.  The rests are packed by their length histogram: lengths are placed
longest first, each on the shortest pack so far that has room, for as many
packs of that pattern as there are (shortest-pack-first histogram packing).
The plan depends on at most one count per length, however many documents there
are; the documents then find their places by their rank among equal lengths.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fieldbill.llm.byte_bpe import ByteEncoder
from fieldbill.llm.documents import documents, stored

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
TEXTS_AT_ONCE = 256
PIECES = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int32(), "ids_crc32": pa.int64(),
                    "doc_tokens": pa.int64(), "part": pa.int32(), "part_rank": pa.int64(), "ids": pa.binary()})


@dataclass(frozen=True)
class Slots:
    """Ranks ``first`` to ``last`` (exclusive) of a length lie at ``offset`` in sequences from ``sequence``."""

    length: int
    first: int
    last: int
    sequence: int
    offset: int


def plan_packs(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[Slots]:
    """Where the pieces of each length go; ``histogram`` has the number of pieces by length.

    A pack pattern is a list of lengths and the number of sequences that have
    it.  When fewer pieces are left than a pattern has sequences, it is split.
    """
    open_packs: list[tuple[int, int, int, list[tuple[int, int]]]] = []
    closed: list[tuple[int, list[tuple[int, int]]]] = []
    made = 0

    def keep(used: int, count: int, pattern: list[tuple[int, int]]) -> None:
        nonlocal made
        made += 1
        if used < size:
            heapq.heappush(open_packs, (used, made, count, pattern))
        else:
            closed.append((count, pattern))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if open_packs and open_packs[0][0] + length <= size:
                used, _, count, pattern = heapq.heappop(open_packs)
                if count > left:
                    keep(used, count - left, pattern)
            else:
                used, count, pattern = 0, left, []
            placed = min(count, left)
            keep(used + length, placed, [*pattern, (length, used)])
            left -= placed
    closed += [(count, pattern) for _, _, count, pattern in sorted(open_packs)]

    slots, ranks, sequence = [], dict.fromkeys(histogram, 0), 0
    for count, pattern in closed:
        for length, offset in pattern:
            slots.append(Slots(length, ranks[length], ranks[length] + count, sequence, offset))
            ranks[length] += count
        sequence += count
    return slots


def cut_documents(vocabulary: str, size: int, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function from ``doc_id, text`` to pieces of at most ``size`` tokens.

    ``part_rank`` counts the pieces of equal length within the task's own part.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = ByteEncoder(vocabulary), TaskContext.get().partitionId()
        seen = np.zeros(size + 1, dtype=np.int64)
        closing = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        for whole in batches:
            for first in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch, rows = whole.slice(first, TEXTS_AT_ONCE), []
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                    ids = encoder.encode(text or "") + closing
                    tokens = len(ids) // 4
                    for start in range(0, tokens, size):
                        piece = ids[4 * start : 4 * (start + size)]
                        length = len(piece) // 4
                        rows.append((doc_id, start, length, zlib.crc32(piece), tokens, part,
                                     int(seen[length]), piece if with_ids else None))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), PIECES.types, strict=True)],
                    PIECES.names)

    return cut


def pack_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    ``vocabulary`` is the ``tokenizers`` file of a byte-level BPE model.  With
    ``with_ids`` each piece also has its ``ids`` as little-endian unsigned
    32-bit integers.  A null or empty text is the closing id alone; repeated
    rows and null ids are documents of their own.
    """
    spark = docs.sparkSession
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = stored(pieces.mapInArrow(cut_documents(vocabulary, size, with_ids), from_arrow_schema(PIECES)), "pieces")
    in_parts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("pieces"))
    histogram = {r["length"]: r["n"] for r in in_parts.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = in_parts.select("part", "length", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("before"))
    # At most a few slots per length: a pattern is split at most once for each length placed.
    slots = spark.createDataFrame([(s.length, s.first, s.last, s.sequence, s.offset) for s in plan_packs(histogram, size)],
                                  "length int, first long, last long, sequence long, offset long")
    rank = F.col("before") + F.col("part_rank")
    placed = (pieces.join(offsets, ["part", "length"])
              .join(F.broadcast(slots), (pieces["length"] == slots["length"]) & (rank >= F.col("first")) & (rank < F.col("last"))))
    return placed.select("doc_id", "start", pieces["length"].cast("long").alias("length"), "ids_crc32", "doc_tokens",
                         (F.col("sequence") + rank - F.col("first")).alias("sequence_id"), "offset",
                         *(["ids"] if with_ids else []))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 2048 tokens."""
    return pack_documents(documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
