"""Removing strings that occurred before, anywhere in the corpus.

Every byte covered by a string of a given length that also starts earlier goes.
Equal strings have to meet to be compared.  Each one is filed under its rarest
short piece, which depends on its bytes alone.  Neighbouring strings mostly
share that piece and travel as one stretch.

How common pieces are is estimated from a bounded number of documents, in a
table of fixed size.  The estimate only decides where strings meet.  A line that
very many documents share does not gather them, as strings that reach beyond it
have rarer pieces; those within it are equal in all documents.

Equal stretches are reduced to the earliest, first within a block of documents
and then across the corpus, so a passage with very many copies is compared
once.  The text of the stretches that remain under a shared piece is sorted by
its suffixes, and neighbours with long enough a common prefix are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbill.llm.documents import documents, stored
from fieldbill.llm.suffixes import repeated_strings
from fieldbill.llm.textblocks import BYTE_CODES, POWERS, Block, mix, text_blocks

REPEATED_BYTES = 100
PIECE_BYTES = 32
BLOCK_BYTES = 2 << 20
SORTED_BYTES = 4 << 20
#: Documents that show how common pieces are, and the bits of a piece's hash that number its place in the table.
SAMPLED, TABLE_BITS = 1 << 11, 22
#: Pieces are told apart by how common they are from this number of sampled documents on.
COMMON = 8
_PLACE_BITS = 30
_PLACE = np.uint64((1 << _PLACE_BITS) - 1)


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    step = 1
    while 2 * step <= size:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - size + step], values[size - step :]) if size > step else values


def _piece_hashes(data: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of the ``piece`` bytes from each place on, and the sums and inverse powers it comes from."""
    powers, inverse = POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[piece:] - sums[:-piece]) * inverse[: len(data) - piece + 1]), sums, inverse


def _sampled_pieces(piece: int):
    """How many of the documents have a piece at each place of the table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text"), BLOCK_BYTES):
                if len(block.data) < piece:
                    continue
                at = (_piece_hashes(block.data, piece)[0] >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
                doc = np.searchsorted(block.offsets, np.arange(len(at)), side="right")
                places, counts = np.unique(np.unique(doc << TABLE_BITS | at) & ((1 << TABLE_BITS) - 1), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(counts)], ["place", "n"])

    return count


def piece_levels(docs: DataFrame, piece: int) -> np.ndarray:
    """How common pieces are, by the first bits of their hashes: 0 if rare, then 1 more for each doubling."""
    share = SAMPLED / max(1, docs.count())
    sample = docs.where(F.pmod(F.xxhash64("doc_key"), F.lit(1 << 20)) < share * (1 << 20)).select("text")
    common = (sample.mapInArrow(_sampled_pieces(piece), "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
              .where(F.col("n") >= COMMON).select(F.col("place").cast("int").alias("place"), F.floor(F.log2(F.col("n") / (COMMON / 2))).cast("byte").alias("level")).toArrow())
    levels = np.zeros(1 << TABLE_BITS, dtype=np.uint8)
    levels[common["place"].to_numpy()] = np.minimum(common["level"].to_numpy(), 15)
    return levels


def stretches(block: Block, length: int, piece: int, levels: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings filed under one piece: document, first string, number of strings, piece and content hash."""
    data, n = block.data, len(block.data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(3)) + tuple(np.zeros(0, dtype=np.uint64) for _ in range(2))
    pieces, sums, inverse = _piece_hashes(data, piece)
    level = levels[(pieces >> np.uint64(64 - TABLE_BITS)).astype(np.int64)].astype(np.uint64)
    order = level << np.uint64(60) | (pieces & np.uint64((1 << 60) - 1) & ~_PLACE)
    filed = _sliding_min(order | np.arange(len(pieces), dtype=np.uint64), length - piece + 1)
    within = np.zeros(n + 1, dtype=np.int8)  # strings may not reach into the next document
    sizes = block.sizes
    long = sizes >= length
    np.add.at(within, block.offsets[:-1][long], 1)
    np.add.at(within, block.offsets[1:][long] - length + 1, -1)
    within = np.cumsum(within[:n]).astype(bool)
    new = np.ones(n, dtype=bool)
    new[1:] = (filed[1:] != filed[:-1]) | ~within[:-1]
    new[block.offsets[:-1][long]] = True
    starts = np.flatnonzero(new & within)
    stops = np.flatnonzero(within & np.append(new[1:] | ~within[1:], True)) + 1
    content = mix((sums[stops + length - 1] - sums[starts]) * inverse[starts] + (stops - starts).astype(np.uint64))
    doc = np.searchsorted(block.offsets, starts, side="right") - 1
    return doc, starts - block.offsets[doc], stops - starts, pieces[(filed[starts] & _PLACE).astype(np.int64)], content


STRETCHES = "rank long, doc_key long, start int, strings int, piece long, content long, repeats boolean"


def _file(length: int, piece: int, levels: np.ndarray):
    """Stretches of each document; ``repeats`` marks those that an earlier document of the same block has too."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text"), BLOCK_BYTES):
                rank = batch.column("rank").slice(block.first, len(block)).to_numpy()
                key = batch.column("doc_key").slice(block.first, len(block)).to_numpy()
                doc, start, strings, under, content = stretches(block, length, piece, levels)
                order = np.lexsort((start, key[doc], rank[doc]))
                doc, start, strings, under, content = (x[order] for x in (doc, start, strings, under, content))
                _, first, of = np.unique(mix(under) + content, return_index=True, return_inverse=True)
                lead = first[of]
                repeats = (key[doc] != key[doc[lead]]) | (start != start[lead])
                own = repeats | (lead == np.arange(len(doc)))  # a row repeated in full files its stretches once
                doc, start, strings, under, content, repeats = (x[own] for x in (doc, start, strings, under, content, repeats))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rank[doc]), pa.array(key[doc]), pa.array(start.astype(np.int32)), pa.array(strings.astype(np.int32)),
                     pa.array(under.view(np.int64)), pa.array(content.view(np.int64)), pa.array(repeats)],
                    ["rank", "doc_key", "start", "strings", "piece", "content", "repeats"])

    return file


def _cut(length: int):
    """The text of each wanted stretch of a document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text, wanted = batch.column("text")[i].as_py().encode(), batch.column("wanted")[i].as_py()
                n = len(wanted)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w["piece"] for w in wanted], pa.int64()), pa.array([batch.column("rank")[i].as_py()] * n, pa.int64()),
                     pa.array([batch.column("doc_key")[i].as_py()] * n, pa.int64()), pa.array([w["start"] for w in wanted], pa.int32()),
                     pa.array([text[w["start"] : w["start"] + w["strings"] + length - 1] for w in wanted], pa.binary())],
                    ["piece", "rank", "doc_key", "start", "bytes"])

    return cut


def _whole_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by piece in tables of about ``SORTED_BYTES``, each with all rows of its pieces."""
    held: list[pa.RecordBatch] = []
    size = 0
    for whole in batches:
        for at in range(0, whole.num_rows, 2000):
            batch = whole.slice(at, 2000)
            held.append(batch)
            size += batch.nbytes
            if size >= SORTED_BYTES:
                table = pa.Table.from_batches(held).combine_chunks()
                pieces = table.column("piece").to_numpy()
                last = int(np.searchsorted(pieces, pieces[-1]))
                if last:
                    yield table.slice(0, last)
                    held = table.slice(last).combine_chunks().to_batches()
                    size = sum(b.nbytes for b in held)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _find_repeats(length: int):
    """Spans of documents covered by strings that start earlier in another stretch of the same piece."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_pieces(batches):
            rank, key, start = (table.column(c).to_numpy() for c in ("rank", "doc_key", "start"))
            texts = table.column("bytes").to_pylist()
            order = np.lexsort((start, key, rank))  # an earlier place in the corpus is an earlier place in the text
            once = np.append(True, (key[order][1:] != key[order][:-1]) | (start[order][1:] != start[order][:-1]))
            order = order[once]
            sizes = np.array([len(texts[i]) for i in order])
            ends = np.cumsum(sizes)
            text = np.frombuffer(b"".join([texts[i] for i in order]), dtype=np.uint8)
            inside = np.arange(len(text)) <= np.repeat(ends - length, sizes)
            again = repeated_strings(text, inside, length)
            edge = np.diff(np.concatenate([[0], again.view(np.int8), [0]]))
            first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
            of = np.searchsorted(ends, first, side="right")
            at = start[order][of] + first - (ends - sizes)[of]
            yield pa.RecordBatch.from_arrays([pa.array(key[order][of]), pa.array(at.astype(np.int32)), pa.array((at + last - first + length - 1).astype(np.int32))],
                                             ["doc_key", "start", "stop"])

    return find


def keep_mask(size: int, spans: list[dict]) -> np.ndarray:
    """Which bytes of a text of ``size`` bytes no span covers."""
    depth = np.zeros(size + 1, dtype=np.int64)
    np.add.at(depth, [s["start"] for s in spans], 1)
    np.add.at(depth, [s["stop"] for s in spans], -1)
    return np.cumsum(depth[:size]) == 0


def repeated_spans(docs: DataFrame, length: int, piece: int) -> DataFrame:
    """``doc_key, start, stop`` of bytes to remove, overlapping; ``docs`` has ``doc_id, rank, doc_key, text``."""
    filed = stored(docs.select("rank", "doc_key", "text").mapInArrow(_file(length, piece, piece_levels(docs, piece)), STRETCHES), "stretches")
    place, under = F.struct("rank", "doc_key", "start"), Window.partitionBy("piece")
    shared = (filed.where("not repeats").drop("repeats")
              .withColumn("of_piece", F.count(F.lit(1)).over(under)).where("of_piece > 1")
              .withColumn("first", F.min(place).over(Window.partitionBy("piece", "content")))
              .withColumn("leads", F.col("first") == place))
    shared = stored(shared.withColumn("contents", F.sum(F.col("leads").cast("int")).over(under))
                    .where("not leads or contents > 1").drop("first", "of_piece", "contents", "content"), "shared-stretches")
    stop = F.col("start") + F.col("strings") + (length - 1)
    copies = filed.where("repeats").select("doc_key", "start", stop.alias("stop")).union(
        shared.where("not leads").select("doc_key", "start", stop.alias("stop")))
    wanted = shared.where("leads").groupBy("doc_key").agg(F.collect_list(F.struct("piece", "start", "strings")).alias("wanted"))
    texts = docs.drop("rank").join(wanted, "doc_key").select(_rank().alias("rank"), "doc_key", "text", "wanted")
    sorted_texts = texts.mapInArrow(_cut(length), "piece long, rank long, doc_key long, start int, bytes binary").repartition("piece").sortWithinPartitions("piece")
    return copies.union(sorted_texts.mapInArrow(_find_repeats(length), "doc_key long, start int, stop int"))


def _rank() -> Column:
    """Documents come in the order of their ids, null ids last."""
    return F.coalesce(F.col("doc_id"), F.lit((1 << 63) - 1))


def _identified(docs: DataFrame, *more: Column) -> DataFrame:
    """Documents with a ``doc_key`` that tells rows of one id with different texts apart."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(*more, F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", text).alias("doc_key"), text.alias("text")).withColumn("rank", _rank())


def _removal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("spans"), strict=True):
            data = np.frombuffer(text.as_py().encode(), dtype=np.uint8)
            keep = keep_mask(len(data), spans.as_py() or [])
            kept = data[keep].tobytes()
            runs = np.count_nonzero(np.diff(np.concatenate([[1], keep.view(np.int8)])) == -1)
            rows.append((doc_id, len(data), len(data) - len(kept), int(runs), hashlib.sha256(kept).hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows, strict=True), REMOVED.types, strict=True)] if rows
                                         else [pa.array([], k) for k in REMOVED.types], REMOVED.names)


REMOVED = pa.schema({"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string()})


def removed_repeats(docs: DataFrame, length: int = REPEATED_BYTES, piece: int = PIECE_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256``: what goes of each document and a digest of what stays.

    Documents come in the order of their ids, null ids last.  Rows repeated in
    full count as one document, and a null text is empty.
    """
    rows = _identified(docs)
    spans = repeated_spans(rows, length, piece).groupBy("doc_key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return rows.drop("rank").join(spans, "doc_key", "left").select("doc_id", "text", "spans").mapInArrow(
        _removal, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def drop_repeats(docs: DataFrame, length: int = REPEATED_BYTES, piece: int = PIECE_BYTES) -> DataFrame:
    """``docs`` with every repeated string cut out of ``text``; characters cut in part go whole.

    Documents of which cutting leaves nothing but white space are dropped; those that were blank before stay.
    """
    rows = _identified(docs, F.struct("*").alias("row"))
    spans = repeated_spans(rows.drop("row"), length, piece).groupBy("doc_key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, stays = [], []
            for text, own in zip(batch.column("row").field("text").cast(pa.string()), batch.column("spans").to_pylist(), strict=True):
                data = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
                kept.append(data[keep_mask(len(data), own or [])].tobytes().decode(errors="ignore") if text.is_valid else None)
                stays.append(not own or kept[-1].strip() != "")
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(kept, pa.string())], ["row", "left"]).filter(pa.array(stays, pa.bool_()))

    joined = rows.select("doc_key", "row").join(spans, "doc_key", "left").select("row", "spans")
    left = joined.mapInArrow(cut, joined.select("row").schema.add("left", "string"))
    return left.select(*[F.col("left").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def removed_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strings of 100 bytes that occurred before, removed from the whole ``documents`` table."""
    return removed_repeats(documents(spark, tables_dir))
