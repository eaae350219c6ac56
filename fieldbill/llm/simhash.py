"""Near duplicates by fingerprint: texts whose 64-bit SimHash differs in few bits.

Two fingerprints at most a radius apart have a number between them that lies
within half the radius of each.  So every distinct fingerprint is sent to all
numbers within half the radius, and fingerprints that meet at one are linked.
No pair is missed, and no more fingerprints can meet at a number than there are
numbers within that distance, however many documents are alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbill.llm.components import connected_components
from fieldbill.llm.documents import documents, stored

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
PIECE_BYTES = 1 << 20
#: Fingerprints that hold more than this share of all documents are looked up without a shuffle; there are fewer than its inverse.
FREQUENT_SHARE = 1 / 1000

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def shingle_hashes(text: bytes, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """XXH64 of every run of ``size`` words, repeats included, for a piece of the text at a time."""
    words, whole, at = [], True, 0
    while at < len(text):
        stop = _SPACE.search(text, at + PIECE_BYTES)
        end = stop.end() if stop else len(text)
        words += text[at:end].lower().split()
        at = end
        if len(words) >= size:
            runs = zip(*(words[i:] for i in range(size)), strict=False)
            yield np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), dtype=np.uint64)
            words, whole = words[len(words) - size + 1 :], False
    if whole and words:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], dtype=np.uint64)


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """The bits set in more than half of the text's shingle hashes; zero without words."""
    votes, total = np.zeros(64, dtype=np.int64), 0
    for hashes in shingle_hashes(text, size):
        for part in np.array_split(hashes, len(hashes) // 65536 + 1):
            votes += np.unpackbits(part.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big")


def _fingerprints(size: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py() or b"", size) for text in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "print"])

    return add


def masks(bits: int) -> list[int]:
    """The signed 64-bit numbers with at most ``bits`` bits set, fewest first."""
    found = [sum(1 << place for place in places) for n in range(bits + 1) for places in combinations(range(64), n)]
    return np.array(found, dtype=np.uint64).view(np.int64).tolist()


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``print, other``: links that connect all distinct fingerprints at most ``radius`` bits apart.

    An odd radius has no middle: there the longer half of the way is sent from
    one fingerprint and the shorter half from the other.  A number links all who
    come to it with the smallest of those that came the shorter way.
    """
    near = radius // 2
    sent = prints.select("print", F.explode(F.array(*map(F.lit, masks(radius - near)))).alias("flipped"))
    sent = sent.select("print", F.col("print").bitwiseXOR(F.col("flipped")).alias("meet"),
                       F.when(F.bit_count("flipped") <= near, F.col("print")).alias("closer"))
    first = F.min("closer").over(Window.partitionBy("meet"))
    met = sent.select("print", first.alias("other")).where("print != other").distinct()
    return met.where(F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= radius)


def _with_component(signed: DataFrame, groups: DataFrame, frequent: Column) -> DataFrame:
    """Each document's component by its fingerprint, without gathering the documents of a frequent one."""
    common = F.broadcast(groups.where(frequent).select("print", "component_id"))
    rest = groups.where(~frequent).select("print", "component_id")
    return (signed.join(common, "print")
            .unionByName(signed.join(common, "print", "left_anti").join(rest, "print")))


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id that links lead to.  Texts without words,
    null ones included, have fingerprint zero and are linked like any other.
    Repeated rows are members of one group; a row without an id is linked too
    and has the group's smallest id, or null if no member has an id.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    signed = stored(rows.mapInArrow(_fingerprints(shingle_words), "doc_id long, print long"), "fingerprints")
    classes = stored(signed.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("size")), "fingerprint-classes")
    found = connected_components(links(classes.select("print"), radius))
    placed = classes.join(found, F.col("print") == F.col("node"), "left").withColumn("component", F.coalesce("component", "print"))
    ids = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    total = signed.count()
    groups = stored(placed.join(ids, "component").select("print", "size", "component_id"), "fingerprint-groups")
    return _with_component(signed, groups, F.col("size") > FREQUENT_SHARE * total).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def similar_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with nearly equal fingerprints in the whole ``documents`` table."""
    return simhash_groups(documents(spark, tables_dir))
