"""Scores of whole texts under a bigram model smoothed by deleted interpolation.

The chance of a word is a mixture of its share among the words that followed
the one before it, its share among all words, and an equal share for every
word.  The weights depend on how often the word before was seen, and come from
expectation-maximisation over the training words, each scored by counts from
which it is itself deleted.

Texts are taken in blocks.  A block sends its distinct words and word pairs,
with their counts, to the partitions that add them up over the corpus, and gets
the totals back in the same order; no table of counts is held in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbill.llm.documents import documents, id_remainder, one_by_one, stored
from fieldbill.llm.textblocks import chain, find_words, hash_words, text_blocks

BLOCK_TOKENS = 1_000_000
END = np.uint64(0x5DEECE66D)
PAIR_BITS = 40
WORDS, PAIRS = 0, 1
BUCKETS = 40
STEPS_PER_OCTAVE = 4
ROUNDS = 40
BLOCKS = "block long, doc_ids array<long>, held_out array<boolean>, sizes array<int>, words binary, tokens binary"


def _planes(values: np.ndarray) -> bytes:
    """The first byte of all values, then the second and so on, which compresses well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, dtype=np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _gaps(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them."""
    return _planes(np.diff(keys, prepend=np.zeros(1, dtype=np.uint64)))


def _from_gaps(data: bytes) -> np.ndarray:
    return np.cumsum(_from_planes(data, np.uint64), dtype=np.uint64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block of documents: their words as numbers into the block's sorted word hashes."""
    held: list[tuple] = []
    part, made = TaskContext.get().partitionId(), 0

    def row() -> pa.RecordBatch:
        words, tokens = np.unique(np.concatenate([h[3] for h in held]), return_inverse=True)
        columns = [(part << 32) + made, *(np.concatenate([h[i] for h in held]) for i in range(3)), _gaps(words), _planes(tokens.astype(np.uint32))]
        kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(columns, kinds, strict=True)], ["block", "doc_ids", "held_out", "sizes", "words", "tokens"])

    for batch in batches:
        ids, out = np.array(batch.column("doc_id").to_pylist(), dtype=object), np.array(batch.column("held_out"), dtype=bool)
        for block in text_blocks(batch.column("text")):
            words = find_words(block)
            rows = slice(block.first, block.first + len(block))
            held.append((ids[rows], out[rows], (words.counts + 1).astype(np.int32), np.insert(hash_words(block, words), words.offsets[1:], END)))
            if sum(len(h[3]) for h in held) >= BLOCK_TOKENS:
                yield row()
                held, made = [], made + 1
    if held:
        yield row()


def _grams(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted words, each token's place among them, sorted pairs, each token's pair, and which tokens train."""
    words, tokens = _from_gaps(row["words"]), _from_planes(row["tokens"], np.uint32)
    pairs = chain(np.concatenate([[END], words[tokens]]), 2) >> np.uint64(64 - PAIR_BITS) << np.uint64(64 - PAIR_BITS)
    pairs, places = np.unique(pairs, return_inverse=True)
    return words, tokens, pairs, places, np.repeat(~np.array(row["held_out"], dtype=bool), row["sizes"])


def _requests(ranges: int):
    """Distinct words and pairs of each block with their training counts, by range of hashes."""
    bounds = np.array([(r << 64) // ranges for r in range(ranges)], dtype=np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in one_by_one(batches):
            words, tokens, pairs, places, trains = _grams(row)
            rows = []
            for kind, keys, of in ((WORDS, words, tokens), (PAIRS, pairs, places)):
                counts = np.bincount(of[trains], minlength=len(keys)).astype(np.uint32)
                cuts = np.append(np.searchsorted(keys, bounds), len(keys))
                rows += [(row["block"], kind, r, _gaps(keys[a:b]), _planes(counts[a:b])) for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()), strict=True)],
                                             ["block", "kind", "range", "keys", "counts"])

    return send


def _totals(group: pa.Table) -> pa.Table:
    """The corpus counts of what each block asked for, and the sum and number of counts once for the range."""
    keys = [_from_gaps(k) for k in group.column("keys").to_pylist()]
    counts = np.concatenate([_from_planes(c, np.uint32) for c in group.column("counts").to_pylist()])
    distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(places, counts, len(distinct)).astype(np.int64)
    answers = np.split(totals[places], np.cumsum([len(k) for k in keys])[:-1])
    once = np.arange(len(keys)) == 0
    return pa.table({"block": group.column("block"), "kind": group.column("kind"), "range": group.column("range"), "totals": pa.array([_planes(a) for a in answers], pa.binary()),
                     "seen": pa.array(once * int(totals.sum())), "distinct": pa.array(once * int((totals > 0).sum()))})


def _counted(row: dict) -> tuple[np.ndarray, ...]:
    """For each token: corpus counts of the word, of the pair and of the word before, and whether it trains."""
    _, tokens, _, places, trains = _grams(row)
    found = {kind: np.concatenate([_from_planes(a["totals"], np.int64) for a in sorted((a for a in row["answers"] if a["kind"] == kind), key=lambda a: a["range"])])
             for kind in (WORDS, PAIRS)}
    ends = np.cumsum(row["sizes"])
    word = found[WORDS][tokens]
    return word, found[PAIRS][places], np.concatenate([[word[ends[0] - 1]], word[:-1]]), trains


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(context, 0) + 1).astype(np.int64), BUCKETS - 1)


def _cells(seen: int):
    """How many training tokens have about the same chances once each is deleted from the counts."""

    def step(chance: np.ndarray) -> np.ndarray:
        return np.where(chance > 0, np.round(-np.log2(np.where(chance > 0, chance, 1)) * STEPS_PER_OCTAVE), -1).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in one_by_one(batches):
            word, pair, context, trains = _counted(row)
            word, pair, context = word[trains] - 1, pair[trains] - 1, context[trains] - 1
            cells = (_bucket(context + 1) << 40) + ((step(pair / np.maximum(context, 1)) + 1) << 20) + step(word / max(seen - 1, 1)) + 1
            kinds, tokens = np.unique(cells, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(tokens)], ["cell", "tokens"])

    return count


def learn_weights(cells: np.ndarray, tokens: np.ndarray, distinct: int, rounds: int = ROUNDS) -> np.ndarray:
    """Mixture weights of equal share, word share and share after the word before, by bucket of the latter's count."""
    chance = lambda step: np.where(step > 0, 2.0 ** (-(step - 1) / STEPS_PER_OCTAVE), 0)
    bucket = cells >> 40
    parts = np.stack([np.full(len(cells), 1 / (distinct + 1)), chance(cells & 0xFFFFF), chance((cells >> 20) & 0xFFFFF)], axis=1)
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(rounds):
        shares = weights[bucket] * parts
        shares *= (tokens / shares.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, shares[:, i], BUCKETS) for i in range(3)], axis=1) + 1e-3
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def _score(seen: int, distinct: int, weights: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in one_by_one(batches):
            word, pair, context, _ = _counted(row)
            w = weights[_bucket(context)]
            mixed = w[:, 0] / (distinct + 1) + w[:, 1] * word / max(seen, 1) + w[:, 2] * pair / np.maximum(context, 1)
            first = np.cumsum(row["sizes"]) - row["sizes"]
            sums = [np.add.reduceat(x, first) for x in ((word > 0).astype(np.int64), np.log10((word + 1) / (seen + distinct + 1)), np.log10(mixed))]
            yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(row["held_out"]), pa.array(row["sizes"], pa.int64()), *map(pa.array, sums)],
                                             ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    return score


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for each document.

    The model learns from the documents that are not ``held_out``.  Tokens are
    words in lower case and an end for each document; a null text is an end
    alone.  Both scores are log10 probabilities of the text, ``base_score`` under
    word counts raised by one.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), held_out.alias("held_out"))
    blocks = stored(rows.mapInArrow(_blocks, BLOCKS), "token-blocks")
    totals = (blocks.mapInArrow(_requests(ranges), "block long, kind int, range int, keys binary, counts binary")
              .groupBy("kind", "range").applyInArrow(_totals, "block long, kind int, range int, totals binary, seen long, distinct long"))
    totals = stored(totals, "token-counts")
    corpus = totals.where(F.col("kind") == WORDS).agg(F.sum("seen").alias("seen"), F.sum("distinct").alias("distinct")).first()
    seen, distinct = corpus["seen"] or 0, corpus["distinct"] or 0
    answers = totals.groupBy("block").agg(F.collect_list(F.struct("kind", "range", "totals")).alias("answers"))
    counted = blocks.join(answers, "block")
    cells = counted.mapInArrow(_cells(seen), "cell long, tokens long").groupBy("cell").agg(F.sum("tokens").alias("tokens"))
    cells = cells.toPandas()  # chances are rounded to quarter octaves, so there is a bounded number of cells
    weights = learn_weights(cells["cell"].to_numpy(np.int64), cells["tokens"].to_numpy(np.int64), distinct)
    scores = counted.mapInArrow(_score(seen, distinct, weights), "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scores.withColumn("train_tokens", F.lit(seen).cast("long"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the whole ``documents`` table by a model of six sevenths of it."""
    return score_texts(documents(spark, tables_dir), id_remainder(7) == 2)
