"""Exact top-k search by BM25 over an inverted index with block maxima.

The corpus is indexed in shards of a few thousand documents, in which documents
that are alike stand together in blocks.  The greatest weights that the terms of
a query reach in a block bound every score there, so a block is scored only if
its bound reaches the k-th best score that the query has found so far.  Many
queries go through a shard together: terms that most documents have are scored
for all of them at once as a product of matrices, the others by their postings.
Documents that come near the k-th best score are then scored exactly.  Term
frequencies and lengths are those of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbill.llm.documents import documents, one_by_one, stored
from fieldbill.llm.textblocks import find_words, hash_words, text_blocks
from fieldbill.llm.toxicity import LETTERS
from fieldbill.sources.tables import read_table

K1, B = 1.2, 0.75
RESULTS = 10
SHARD_DOCUMENTS = 8192
BLOCK_DOCUMENTS = 512
QUERIES_AT_ONCE = 2048
QUERIES_PER_PRODUCT = 256
FREQUENT_TERMS = 512  # of a shard; these are scored by matrices
TELLING_TERMS = 64  # the most frequent ones; which of them a document uses most tells what it is like
SHARD_LINES = 8
ROUNDING = 1e-4  # more than single precision can lose in a score
SHARDS = "doc_ids array<long>, lengths binary, terms binary, starts binary, docs binary, times binary"


def postings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Term, place and number of times, sorted by term and place; the length of the document at each place, and its row.

    Documents with the same favourite among the most frequent terms take places side by side, by length.
    """
    names, term, owners, lengths = [np.zeros(0, dtype=np.uint64)], *([np.zeros(0, dtype=np.int64)] for _ in range(3))
    known = 0
    for block in text_blocks(texts):
        words = find_words(block, LETTERS)
        own, within = np.unique(hash_words(block, words), return_inverse=True)
        names.append(own)
        term.append(within + known)
        known += len(own)
        owners.append(np.repeat(np.arange(len(block)) + block.first, words.counts))
        lengths.append(words.counts)
    owners, lengths = np.concatenate(owners), np.concatenate(lengths)
    names, merged = np.unique(np.concatenate(names), return_inverse=True)
    term = merged[np.concatenate(term)]
    uses = np.bincount(term, minlength=len(names))
    telling = np.full(len(names), -1)
    telling[np.argsort(-uses, kind="stable")[:TELLING_TERMS]] = np.arange(min(TELLING_TERMS, len(names)))
    told = telling[term] >= 0
    favourite = np.bincount(owners[told] * TELLING_TERMS + telling[term[told]], minlength=len(texts) * TELLING_TERMS).reshape(-1, TELLING_TERMS).argmax(axis=1)
    rows = np.lexsort((lengths, favourite))
    place = np.empty(len(rows), dtype=np.int64)
    place[rows] = np.arange(len(rows))
    pairs, times = np.unique(term * len(texts) + place[owners], return_counts=True)
    return names[pairs // max(len(texts), 1)], pairs % max(len(texts), 1), times, lengths[rows], rows


class Shard:
    """Postings of some documents, with the greatest weight of each term in each block of documents."""

    def __init__(self, terms: np.ndarray, starts: np.ndarray, docs: np.ndarray, times: np.ndarray, lengths: np.ndarray, mean_length: float):
        self.terms, self.starts, self.size = terms, starts, len(lengths)
        self.docs = docs.astype(np.int32)
        self.weights = (K1 * (1 - B + B * lengths / mean_length))[docs]
        self.weights += times
        np.divide(times * (K1 + 1), self.weights, out=self.weights)
        block = docs // BLOCK_DOCUMENTS
        opens = np.append(True, block[1:] != block[:-1])
        opens[starts[:-1]] = True
        runs = np.flatnonzero(opens)
        self.best = np.zeros((len(terms), -(-self.size // BLOCK_DOCUMENTS)), dtype=np.float32)
        self.best[np.searchsorted(starts, runs, side="right") - 1, block[runs]] = np.maximum.reduceat(self.weights, runs)
        frequent = np.argsort(-np.diff(starts), kind="stable")[:FREQUENT_TERMS]
        self.column = np.full(len(terms), -1, dtype=np.int32)
        self.column[frequent] = np.arange(len(frequent))
        self.frequent = np.zeros((self.size, len(frequent)))
        for column, term in enumerate(frequent):
            own = slice(starts[term], starts[term + 1])
            self.frequent[docs[own], column] = self.weights[own]

    def search(self, offsets: np.ndarray, terms: np.ndarray, worth: np.ndarray, least: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query with any: the documents that may be among its ``k`` best, and their scores.

        Query ``i`` has the terms from ``offsets[i]`` on; documents that score below ``least[i]`` are of no use to it.
        """
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[place] == terms
        place, worth, offsets = place[known], worth[known], np.append(0, np.cumsum(known))[offsets]
        for first in range(0, len(least), QUERIES_PER_PRODUCT):
            queries = range(first, min(first + QUERIES_PER_PRODUCT, len(least)))
            parts = [slice(offsets[q], offsets[q + 1]) for q in queries]
            bounds = np.array([worth[p].astype(np.float32) @ self.best[place[p]] for p in parts])
            open_blocks = (bounds > 0) & (bounds * (1 + ROUNDING) >= least[first : queries.stop, None])
            scores = self._frequent_scores(place, worth, parts, open_blocks)
            for query, part, near in zip(queries, parts, scores, strict=True):
                if open_blocks[query - first].any():
                    rare = self.column[place[part]] < 0
                    owners, shares = self._rare_shares(place[part][rare], worth[part][rare])
                    near += np.bincount(owners, shares, self.size)
                    docs = np.flatnonzero(near >= least[query] * (1 - ROUNDING) if least[query] else near)
                    if len(docs) > k:
                        docs = docs[near[docs] * (1 + 2 * ROUNDING) >= np.partition(near[docs], -k)[-k]]
                    if len(docs):
                        yield query, docs, self._exact_scores(docs, place[part], worth[part], owners, shares)

    def _frequent_scores(self, place: np.ndarray, worth: np.ndarray, parts: list[slice], open_blocks: np.ndarray) -> np.ndarray:
        asked = np.zeros((len(parts), self.frequent.shape[1]), dtype=np.float32)
        for row, part in zip(asked, parts, strict=True):
            column = self.column[place[part]]
            row[column[column >= 0]] = worth[part][column >= 0]
        scores = np.zeros((len(parts), self.size), dtype=np.float32)
        for block in range(open_blocks.shape[1]):
            docs, queries = slice(block * BLOCK_DOCUMENTS, (block + 1) * BLOCK_DOCUMENTS), np.flatnonzero(open_blocks[:, block])
            scores[queries, docs] = asked[queries] @ self.frequent[docs].astype(np.float32).T
        return scores

    def _rare_shares(self, place: np.ndarray, worth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, last = self.starts[place], self.starts[place + 1]
        at = _ranges(first, last)
        return self.docs.take(at), self.weights.take(at) * np.repeat(worth, last - first)

    def _exact_scores(self, docs: np.ndarray, place: np.ndarray, worth: np.ndarray, owners: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """Shares added in the order of the terms, so that equal documents have equal scores in every shard."""
        row = np.full(self.size, -1)
        row[docs] = np.arange(len(docs))
        rows = row[owners]
        hits = np.flatnonzero(rows >= 0)
        rare, often = np.flatnonzero(self.column[place] < 0), np.flatnonzero(self.column[place] >= 0)
        ends = np.cumsum(self.starts[place[rare] + 1] - self.starts[place[rare]])
        terms = np.append(rare[np.searchsorted(ends, hits, side="right")], np.tile(often, len(docs)))
        rows = np.append(rows[hits], np.repeat(np.arange(len(docs)), len(often)))
        shares = np.append(shares[hits], self.frequent[docs[:, None], self.column[place[often]]] * worth[often])
        order = np.argsort(terms, kind="stable")
        return np.bincount(rows[order], shares[order], len(docs))


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` up to its ``last``, exclusive."""
    sizes = last - first
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for first in range(0, whole.num_rows, SHARD_DOCUMENTS):
            batch = whole.slice(first, SHARD_DOCUMENTS)
            term, docs, times, lengths, rows = postings(batch.column("text"))
            terms, starts = np.unique(term, return_index=True)
            starts = np.append(starts, len(term))
            columns = [x.tobytes() for x in (lengths.astype(np.int32), terms, starts.astype(np.int32), docs.astype(np.uint16), times.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([pa.array([batch.column("doc_id").take(pa.array(rows)).to_pylist()], pa.list_(pa.int64())), *(pa.array([c], pa.binary()) for c in columns)],
                                             ["doc_ids", "lengths", "terms", "starts", "docs", "times"])


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in one_by_one(batches):
        terms, counts = np.frombuffer(row["terms"], dtype=np.int64), np.diff(np.frombuffer(row["starts"], dtype=np.int32)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(counts)], ["term", "df"])


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        term, docs, _, _, rows = postings(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("query_id").take(pa.array(rows[docs])), pa.array(term.view(np.int64))], ["query_id", "term"])


class Best:
    """The ``k`` best documents so far of some queries, ties by id with nulls last."""

    def __init__(self, queries: pa.StructArray, k: int):
        ids, terms, worth = queries.flatten()
        self.ids = ids.to_numpy().copy()
        self.offsets = np.append(0, np.cumsum(terms.value_lengths().to_numpy(zero_copy_only=False)))
        self.terms, self.worth = terms.flatten().to_numpy().view(np.uint64).copy(), worth.flatten().to_numpy().copy()
        self.k, self.least = k, np.zeros(len(self.ids))
        self.found = [(np.zeros(0), np.zeros(0, dtype=bool), np.zeros(0, dtype=np.int64))] * len(self.ids)

    def look(self, shard: Shard, doc_ids: pa.Array) -> None:
        unnamed, ids = doc_ids.is_null().to_numpy(zero_copy_only=False), doc_ids.fill_null(0).to_numpy()
        for query, docs, scores in shard.search(self.offsets, self.terms, self.worth, self.least, self.k):
            found = [np.concatenate(c) for c in zip(self.found[query], (scores, unnamed[docs], ids[docs]), strict=True)]
            best = np.lexsort((found[2], found[1], -found[0]))[: self.k]
            self.found[query] = tuple(c[best] for c in found)
            if len(best) == self.k:
                self.least[query] = self.found[query][0][-1]

    def rows(self) -> pa.RecordBatch:
        scores, unnamed, ids = (np.concatenate(c) for c in zip(*self.found, strict=True))
        queries = np.repeat(self.ids, [len(f[0]) for f in self.found])
        return pa.RecordBatch.from_arrays([pa.array(queries), pa.array(ids, mask=unnamed), pa.array(scores)], ["query_id", "doc_id", "score"])


def _search(k: int, mean_length: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[int, Best] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                get = lambda name, kind: np.frombuffer(row.column(name)[0].as_buffer(), dtype=kind)
                if len(get("terms", np.uint64)):
                    group = row.column("group")[0].as_py()
                    if group not in groups:
                        groups[group] = Best(row.column("queries").flatten(), k)
                    shard = Shard(get("terms", np.uint64), get("starts", np.int32), get("docs", np.uint16), get("times", np.int32), get("lengths", np.int32), mean_length)
                    groups[group].look(shard, row.column("doc_ids").flatten())
        for best in groups.values():
            yield best.rows()

    return search


def search_documents(docs: DataFrame, queries: DataFrame, k: int = RESULTS) -> DataFrame:
    """``query_id, rank, doc_id, score``: the ``k`` best documents of each query, ties by id.

    ``queries`` has ``query_id, text``; each distinct word of a text counts once.
    Queries without a word that occurs find nothing, and those without an id are left out.
    """
    text = F.col("text").cast("string").alias("text")
    index = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(_index, SHARDS), "search-index")
    size = index.agg(F.sum(F.size("doc_ids")).alias("docs")).first()["docs"] or 0
    frequencies = index.select("terms", "starts").mapInArrow(_frequencies, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    words = index.select("times").mapInArrow(_sum_times, "words long").agg(F.sum("words")).first()[0] or 0
    asked = queries.where(F.col("query_id").isNotNull()).select(F.col("query_id").cast("long").alias("query_id"), text).mapInArrow(_query_terms, "query_id long, term long").distinct()
    worth = F.log(1 + (F.lit(size) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weighted = (asked.join(frequencies, "term").groupBy("query_id")
                .agg(F.sort_array(F.collect_list(F.struct("term", worth.alias("worth")))).alias("t"))
                .select("query_id", F.col("t.term").alias("terms"), F.col("t.worth").alias("worth")))
    weighted = stored(weighted, "weighted-queries")
    groups = max(1, -(-weighted.count() // QUERIES_AT_ONCE))
    blocks = weighted.groupBy(F.pmod(F.xxhash64("query_id"), F.lit(groups)).alias("group")).agg(F.collect_list(F.struct("query_id", "terms", "worth")).alias("queries"))
    # A task goes through many shards, so that it knows good scores before it reaches most of them.
    lines = max(SHARD_LINES, 4 * docs.sparkSession.sparkContext.defaultParallelism // groups)
    found = (index.coalesce(lines).crossJoin(stored(blocks, "query-blocks"))
             .mapInArrow(_search(k, max(words / max(size, 1), 1e-9)), "query_id long, doc_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def _sum_times(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in one_by_one(batches):
        yield pa.RecordBatch.from_arrays([pa.array([int(np.frombuffer(row["times"], dtype=np.int32).sum())])], ["words"])


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each one whose id is divisible by 50, out of the whole ``documents`` table."""
    docs = documents(spark, tables_dir)
    return search_documents(docs, docs.where(F.col("doc_id") % 50 == 0).select(F.col("doc_id").alias("query_id"), "text"))


def answered_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each text of the ``search_queries`` table, out of the whole ``documents`` table."""
    return search_documents(documents(spark, tables_dir), read_table(spark, tables_dir, "search_queries"))
