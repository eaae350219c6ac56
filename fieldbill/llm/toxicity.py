"""Toxicity scores of whole texts by a factorization machine over hashed terms.

Terms are the words of a text and their first letters, so inflected and
compound forms of an insult share a term.  The machine adds a weight for each
term and a learnt interaction for each pair of terms, which catches texts in
which no single word decides.  It is fitted on a bounded sample of labelled
documents; every text is then scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbill.llm.documents import documents, id_remainder
from fieldbill.llm.textblocks import BYTE_CODES, LOWER, POWERS, Block, find_words, mix, text_blocks
from fieldbill.sources.tables import read_table

#: At most so many labelled documents are learnt from.
TRAINING_DOCUMENTS = 12_000
TERMS = 4096
FACTORS = 4
PREFIX_BYTES = (4, 5, 7)
LEAST_DOCUMENTS = 3
TOXIC_FROM = 0.3

LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def document_terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms of a block with the document of each; a term can repeat."""
    words = find_words(block, LETTERS)
    powers, inverse = POWERS.upto(len(block.data) + 1)
    sums = np.zeros(len(block.data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[LOWER[block.data]] * powers[: len(block.data)], out=sums[1:])
    owner = np.repeat(np.arange(len(block)), words.counts)
    begin, scale = sums[words.starts], inverse[words.starts]
    terms, owners = [mix((sums[words.ends] - begin) * scale)], [owner]
    for kind, size in enumerate(PREFIX_BYTES, 1):
        long = words.ends - words.starts > size
        starts = words.starts[long]
        terms.append(mix((sums[starts + size] - begin[long]) * scale[long] + np.uint64(kind)))
        owners.append(owner[long])
    return np.concatenate(terms), np.concatenate(owners)


@dataclass
class FactorizationMachine:
    """``bias + sum of weights + sum over pairs of the products of their factors``, through a logistic."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, terms: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
        """Scores of ``n`` documents from their hashed terms."""
        if not len(self.terms):
            return np.full(n, 1 / (1 + np.exp(-self.bias)))
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[place] == terms
        pairs = np.unique(owners[known] * len(self.terms) + place[known])
        return self._logistic(pairs // len(self.terms), pairs % len(self.terms), n)[0]

    def _logistic(self, doc: np.ndarray, term: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        v = self.factors[term]
        sums = np.stack([np.bincount(doc, v[:, f], n) for f in range(v.shape[1])], axis=1)
        squares = np.bincount(doc, (v * v).sum(axis=1), n)
        raw = self.bias + np.bincount(doc, self.weights[term], n) + 0.5 * ((sums * sums).sum(axis=1) - squares)
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30))), sums

    @classmethod
    def fit(cls, terms: list[np.ndarray], labels: np.ndarray, epochs: int = 300, rate: float = 0.1, decay: float = 1e-4) -> FactorizationMachine:
        """Fits to documents given as their distinct hashed terms, by Adagrad on the whole sample.

        The terms kept are those whose share of toxic documents differs most from
        the sample's.  Without both labels the machine is its bias alone.
        """
        n, toxic = len(labels), labels.sum()
        bias = float(np.log((toxic + 0.5) / (n - toxic + 0.5))) if n else -5.0
        doc = np.repeat(np.arange(n), [len(t) for t in terms])
        names, column, seen = np.unique(np.concatenate([*terms, np.zeros(0, dtype=np.uint64)]), return_inverse=True, return_counts=True)
        hits = np.bincount(column, labels[doc], len(names))
        share = toxic / max(n, 1)
        strength = np.where(seen >= LEAST_DOCUMENTS, np.abs(hits - seen * share) / np.sqrt(seen * share * (1 - share) + 1e-9), 0)
        chosen = np.sort(np.argsort(-strength, kind="stable")[:TERMS]) if 0 < toxic < n else np.zeros(0, dtype=np.int64)
        rows = np.isin(column, chosen)
        doc, term = doc[rows], np.searchsorted(chosen, column[rows])
        random = np.random.default_rng(0)
        model = cls(names[chosen], bias, np.zeros(len(chosen)), random.normal(0, 0.01, (len(chosen), FACTORS)))
        if not len(chosen):
            return model
        past = [1e-8, np.full(len(chosen), 1e-8), np.full(model.factors.shape, 1e-8)]
        for _ in range(epochs):
            guess, sums = model._logistic(doc, term, n)
            error = (guess - labels) / n
            of_pairs = error[doc, None] * (sums[doc] - model.factors[term])
            steps = [error.sum(), np.bincount(term, error[doc], len(chosen)) + decay * model.weights / n,
                     np.stack([np.bincount(term, of_pairs[:, f], len(chosen)) for f in range(FACTORS)], axis=1) + decay * model.factors]
            past = [p + s * s for p, s in zip(past, steps, strict=True)]
            change = [rate * s / np.sqrt(p) for p, s in zip(past, steps, strict=True)]
            model.bias -= float(change[0])
            model.weights -= change[1]
            model.factors -= change[2]
        return model


def _distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            terms, owners = document_terms(block)
            found = [np.unique(terms[owners == i]).tobytes() for i in range(len(block))]
            yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(block.first, len(block)), pa.array(found, pa.binary())], ["toxic", "terms"])


def _fit(sample: pa.Table) -> pa.Table:
    terms = [np.frombuffer(t, dtype=np.uint64) for t in sample.column("terms").to_pylist()]
    model = FactorizationMachine.fit(terms, np.array(sample.column("toxic").to_pylist(), dtype=float))
    return pa.table({"terms": [model.terms.tobytes()], "bias": [model.bias], "weights": [model.weights.tobytes()], "factors": [model.factors.tobytes()]})


def learn_toxicity(docs: DataFrame, labels: DataFrame, may_learn: Column, at_most: int = TRAINING_DOCUMENTS) -> FactorizationMachine:
    """A machine fitted to labelled documents for which ``may_learn`` holds.

    ``labels`` has ``doc_id, toxic``; null labels are left out and of several
    labels the highest counts.  Of more than ``at_most`` labelled documents, a
    fixed pseudo-random choice is learnt from, in one task.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & may_learn)
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(at_most))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    sample = texts.join(F.broadcast(chosen), "doc_id").select("toxic", "text")  # no more than at_most rows of two numbers
    fitted = (sample.mapInArrow(_distinct_terms, "toxic int, terms binary").groupBy()
              .applyInArrow(_fit, "terms binary, bias double, weights binary, factors binary").collect())
    if not fitted:
        return FactorizationMachine.fit([], np.zeros(0))
    row = fitted[0]
    return FactorizationMachine(np.frombuffer(row["terms"], dtype=np.uint64), row["bias"], np.frombuffer(row["weights"]),
                                np.frombuffer(row["factors"]).reshape(-1, FACTORS))


def _scores(model: FactorizationMachine, texts: pa.Array) -> np.ndarray:
    return np.concatenate([model.score(*document_terms(b), len(b)) for b in text_blocks(texts)] or [np.zeros(0)])


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id, score`` with a score from 0 to 1; a null or empty text gets the machine's bias."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(model, batch.column(1)))], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(scored, "doc_id long, score double")


def keep_clean(docs: DataFrame, labels: DataFrame, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The rows of ``docs`` that score below ``toxic_from``, after learning from their labels."""
    model, text = learn_toxicity(docs, labels, F.lit(True)), docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(model, batch.column(text)) < toxic_from))

    return docs.mapInArrow(kept, docs.schema)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones."""
    docs, held_out = documents(spark, tables_dir), id_remainder(4) == 2
    model = learn_toxicity(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
