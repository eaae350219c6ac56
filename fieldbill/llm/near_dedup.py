"""Near duplicates: documents whose sets of word shingles largely agree.

Signatures are circulant MinHash: one permutation places the shingles of a set
on a circle, a second one gives every place of the circle a value, and shifting
the second by one place at a time yields all coordinates.  Documents that agree
in a band of coordinates are candidates, and the link between two candidates
counts only if their full sets confirm it.

Documents with equal sets are one class from the start, so copies are never
compared.  The classes that bands connect form neighbourhoods.  A neighbourhood
is dealt out in pairs of blocks of limited size; each pair is compared in a task
of its own, which reports only the links that connect something new.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbill.llm.components import connected_components
from fieldbill.llm.documents import documents, stored
from fieldbill.llm.textblocks import chain, find_words, hash_words, mix, text_blocks

SHINGLE_WORDS = 5
#: Two sets are linked if the first number times their common part is at least the second times their union.
SIMILARITY = (100, 80)
#: The closer links of the groups reported for the whole table.
REPORTED_SIMILARITY = (100, 85)
#: Bands miss at most this share of the pairs that are just similar enough, with about so many coordinates.
MISSED, COORDINATES = 1 / 20_000, 126
CIRCLE_BITS = 20
SHINGLES_AT_ONCE = 1 << 14
BLOCK_CLASSES = 500


def band_shape(similarity: tuple[int, int]) -> tuple[int, int]:
    """Number of bands and coordinates in each: the longest bands that find pairs of this similarity.

    Longer bands make fewer candidates of sets that are not similar, but take
    more coordinates.  Bands of one coordinate are as many as it takes.
    """
    weight, least = similarity
    shapes = []
    for rows in range(1, COORDINATES + 1):
        agree = min(least / weight, 0.999) ** rows
        shapes.append((math.ceil(math.log(MISSED) / math.log1p(-agree)), rows))
    return max((s for s in shapes if s[0] * s[1] <= COORDINATES), key=lambda s: s[1], default=shapes[0])


def circle_values(coordinates: int) -> np.ndarray:
    """For each place of the circle, the values at it and at the places after it, one for each coordinate."""
    values = np.random.default_rng(20).permutation(1 << CIRCLE_BITS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.append(values, values[: coordinates - 1]), coordinates)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted 64-bit shingle hashes of each text; with fewer words, the whole sequence is one shingle."""
    for block in text_blocks(texts):
        words = find_words(block)
        hashes = hash_words(block, words)
        for first, last in zip(words.offsets[:-1], words.offsets[1:], strict=True):
            own = hashes[first:last]
            yield np.unique(chain(own, min(size, len(own)))) if len(own) else own


def band_keys(shingles: np.ndarray, values: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """One key for each band of a set's signature; ``shape`` is that of the bands."""
    place = (mix(shingles + np.uint64(1)) >> np.uint64(64 - CIRCLE_BITS)).astype(np.int64)
    signature = np.min([values[place[i : i + SHINGLES_AT_ONCE]].min(axis=0) for i in range(0, len(place), SHINGLES_AT_ONCE)], axis=0)
    bands = signature.astype(np.uint64).reshape(shape)
    keys = np.arange(1, shape[0] + 1, dtype=np.uint64)
    for row in range(shape[1]):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, row])
    return keys.view(np.int64)


def _sign(size: int, shape: tuple[int, int]):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = circle_values(math.prod(shape))
        for batch in batches:
            counts, keys, bands = [], [], []
            for shingles in shingle_sets(batch.column("text"), size):
                counts.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                bands.append(band_keys(shingles, values, shape) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                                             ["doc_id", "n_shingles", "set_key", "bands"])

    return sign


def _with_sets(size: int, shape: tuple[int, int]):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = circle_values(math.prod(shape))
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                sets = list(shingle_sets(part.column("text"), size))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], pa.array([s.tobytes() for s in sets], pa.binary()), pa.array([band_keys(s, values, shape) if len(s) else [] for s in sets], pa.list_(pa.int64()))],
                    [*part.schema.names[1:], "shingles", "bands"])

    return add


def _confirm(similarity: tuple[int, int]):
    def confirm(group: pa.Table) -> pa.Table:
        ids, block = group.column("class_id").to_numpy(), group.column("block").to_numpy()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in group.column("shingles").to_pylist()]
        bands = np.array(group.column("bands").to_pylist(), dtype=np.int64).reshape(len(ids), -1)
        links = link_sets(sets, bands, block, similarity)
        return pa.table({"one": pa.array([ids[i] for i, _ in links], pa.int64()), "other": pa.array([ids[j] for _, j in links], pa.int64())})

    return confirm


def link_sets(sets: list[np.ndarray], bands: np.ndarray, block: np.ndarray, similarity: tuple[int, int] = SIMILARITY) -> list[tuple[int, int]]:
    """Links that connect all sets which are similar and share a band key.

    With two blocks only pairs across them are compared, as each block is also
    compared within itself.  Pairs that earlier links connect already are passed over.
    """
    weight, least = similarity
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    local = np.unique(np.concatenate(sets), return_inverse=True)[1]
    own = [local[b - n : b] for n, b in zip(sizes, ends, strict=True)]
    present = np.zeros(len(local) + 1, dtype=bool)
    group, links, across = np.arange(len(sets)), [], len(np.unique(block)) > 1
    for i in range(len(sets) - 1):
        rest = slice(i + 1, None)
        near = (group[rest] != group[i]) & (weight * np.minimum(sizes[rest], sizes[i]) >= least * np.maximum(sizes[rest], sizes[i]))
        if across:
            near &= block[rest] != block[i]
        near = np.flatnonzero(near) + i + 1
        near = near[(bands[near] == bands[i]).any(axis=1)]
        if not len(near):
            continue
        present[own[i]] = True
        common = np.add.reduceat(present[np.concatenate([own[j] for j in near])], np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
        present[own[i]] = False
        for j in near[weight * common >= least * (sizes[i] + sizes[near] - common)]:
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def near_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: tuple[int, int] = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each document.

    ``component_id`` is the smallest id that links lead to, and the document
    with that id is kept.  Texts without words are linked with nothing.  Rows of
    one id are one document; a row without an id joins only equal sets.
    """
    shape = band_shape(similarity)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(rows.mapInArrow(_sign(shingle_words, shape), "doc_id long, n_shingles long, set_key binary, bands array<long>"), "signatures")
    classes = (signed.where("n_shingles > 0").groupBy("set_key")
               .agg(F.min("doc_id").alias("class_id"), F.any_value("bands").alias("bands")))
    buckets = classes.where(F.col("class_id").isNotNull()).select("class_id", F.explode("bands").alias("bucket"))
    heads = buckets.groupBy("bucket").agg(F.min("class_id").alias("head"), F.max("class_id").alias("last")).where("head < last")
    neighbours = buckets.join(heads.select("bucket", "head"), "bucket").where("class_id > head").select("class_id", "head").distinct()
    places = connected_components(neighbours)
    places = places.union(places.select("component", "component").distinct()).toDF("class_id", "area")
    areas = places.groupBy("area").agg(F.ceil(F.count(F.lit(1)) / BLOCK_CLASSES).cast("int").alias("blocks"))
    places = places.join(areas, "area").withColumn("block", F.pmod(F.hash("class_id"), "blocks"))
    sets = (rows.join(places, F.col("doc_id") == F.col("class_id")).select("text", "class_id", "area", "blocks", "block")
            .mapInArrow(_with_sets(shingle_words, shape), "class_id long, area long, blocks int, block int, shingles binary, bands array<long>"))
    dealt = sets.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    links = (dealt.groupBy("area", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
             .applyInArrow(_confirm(similarity), "one long, other long"))
    found = connected_components(links)
    groups = classes.drop("bands").join(found, F.col("class_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "class_id").alias("group_id"))
    component = F.coalesce("group_id", "doc_id")
    return signed.drop("bands").join(groups, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near duplicates in the whole ``documents`` table."""
    return near_groups(documents(spark, tables_dir), similarity=REPORTED_SIMILARITY)


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: tuple[int, int] = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without near duplicates of a document with a smaller id; rows without an id stay."""
    dropped = near_groups(docs, shingle_words, similarity).where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
