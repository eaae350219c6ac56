"""Language of whole texts by character language models.

Each language has an interpolated Kneser-Ney model over the bytes of its
letters.  The models of all languages share one table per order: sorted hashes
of the strings seen, and a column of log-probabilities for each language.  A
text is given the language whose model needs the fewest nats per byte.  The
models are fitted on a bounded sample of each language.  Part of it is set aside to
calibrate the confidence, and the cross-entropy from which a text counts as
written in none of the known languages.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbill.llm.documents import documents, id_remainder
from fieldbill.llm.textblocks import LOWER, Block, mix, text_blocks
from fieldbill.llm.toxicity import LETTERS

#: About so many documents are learnt from at most: of each language, and of all together.
DOCUMENTS_PER_LANGUAGE = 800
DOCUMENTS = 40_000
ORDER = 4
LEAD = ORDER - 1
DISCOUNT = 0.75
SET_ASIDE = 5  # every fifth document of the sample calibrates
REJECTED_SHARE = 0.005  # of the calibration texts
UNKNOWN = "und"

SYMBOLS = np.where(LETTERS, LOWER, 32).astype(np.uint64)
SYMBOLS[48:58] = 32


def letters_of(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Letters of each document in lower case with one blank between words, and where each document begins.

    A document begins with ``LEAD`` blanks, so the string that ends at any later
    symbol lies within it.
    """
    at = np.insert(SYMBOLS[block.data], np.repeat(block.offsets[:-1], LEAD), 32)
    first = block.offsets[:-1] + LEAD * np.arange(len(block))
    keep = at != 32
    keep[1:] |= at[:-1] != 32
    keep[(first[:, None] + np.arange(LEAD)).ravel()] = True
    return at[keep], np.concatenate([[0], np.cumsum(keep)])[np.append(first, len(at))]


def strings(symbols: np.ndarray, size: int) -> np.ndarray:
    """A code for the ``size`` symbols that end at each place; those before the first count as blanks."""
    padded = np.concatenate([np.full(size - 1, 32, dtype=np.uint64), symbols])
    code = np.zeros(len(symbols), dtype=np.uint64)
    for i in range(size):
        code = (code << np.uint64(8)) | padded[i : i + len(symbols)]
    return code


@dataclass
class LanguageModels:
    """For strings of each length: sorted hashes, log-probabilities of the last byte, and log back-off weights after the string."""

    languages: list[str]
    hashes: list[np.ndarray]
    chances: list[np.ndarray]
    backoffs: list[np.ndarray]
    temperature: float = 0.1
    rejects_from: float = np.inf

    @classmethod
    def fit(cls, texts: dict[str, list[np.ndarray]], order: int = ORDER) -> LanguageModels:
        """``texts`` has the symbols of each language's documents."""
        names = sorted(texts)
        codes = [[np.unique(np.concatenate([strings(t, size) for t in texts[name]]), return_counts=True) for name in names] for size in range(1, order + 1)]
        tables = [np.unique(np.concatenate([c for c, _ in level])) for level in codes]
        chances, backoffs = [], []
        below = np.full((1, len(names)), 1 / 256)
        for size in range(1, order + 1):
            keys = tables[size - 1]
            chance = np.zeros((len(keys), len(names)))
            suffix = np.searchsorted(tables[size - 2], keys & np.uint64((1 << 8 * (size - 1)) - 1)) if size > 1 else np.zeros(len(keys), dtype=np.int64)
            contexts = tables[size - 2] if size > 1 else np.zeros(1, dtype=np.uint64)
            context = np.searchsorted(contexts, keys >> np.uint64(8))
            known = contexts[np.minimum(context, len(contexts) - 1)] == keys >> np.uint64(8)
            weight = np.ones((len(contexts), len(names)))
            for i in range(len(names)):
                seen, counts = codes[size - 1][i]
                if size < order:  # in how many ways a string is continued to the left, not how often it occurs
                    longer = codes[size][i][0] & np.uint64((1 << 8 * size) - 1)
                    seen, counts = np.unique(longer, return_counts=True)
                row = np.searchsorted(keys, seen)
                of = context[row]
                total = np.bincount(of[known[row]], counts[known[row]], len(contexts))
                kinds = np.bincount(of[known[row]], minlength=len(contexts))
                weight[:, i] = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
                chance[row, i] = np.where(known[row], np.maximum(counts - DISCOUNT, 0) / np.maximum(total[np.minimum(of, len(contexts) - 1)], 1), 0)
            chance += np.where(known[:, None], weight[np.minimum(context, len(contexts) - 1)], 1) * below[suffix]
            chances.append(chance)
            backoffs.append(weight)
            below = chance
        sort = [np.argsort(mix(k)) for k in tables]
        after = backoffs[1:] + [np.ones((len(tables[-1]), len(names)))]
        return cls(names, [mix(k)[s] for k, s in zip(tables, sort, strict=True)],
                   [np.log(c[s]).astype(np.float32) for c, s in zip(chances, sort, strict=True)],
                   [np.log(b[s]).astype(np.float32) for b, s in zip(after, sort, strict=True)])

    def _log_chances(self, symbols: np.ndarray, size: int, where: np.ndarray | None = None) -> np.ndarray:
        """Log-probability of each symbol after those before it, by language."""
        if size == 0:
            return np.full((len(symbols) if where is None else len(where), len(self.languages)), -np.log(256), dtype=np.float32)
        hashed = mix(strings(symbols, size))
        hashed = hashed if where is None else hashed[where]
        row, known = self._rows(size, hashed)
        out = self.chances[size - 1][row]
        missed = np.flatnonzero(~known)
        if len(missed):
            at = missed if where is None else where[missed]
            out[missed] = self._log_chances(symbols, size - 1, at)
            if size > 1:
                context = mix(np.concatenate([[np.uint64(0x2020202020 & ((1 << 8 * (size - 1)) - 1))], strings(symbols, size - 1)])[at])
                row, known = self._rows(size - 1, context)
                out[missed] += np.where(known[:, None], self.backoffs[size - 2][row], 0)
        return out

    def _rows(self, size: int, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        table = self.hashes[size - 1]
        row = np.minimum(np.searchsorted(table, hashed), len(table) - 1)
        return row, table[row] == hashed

    def entropies(self, block: Block) -> np.ndarray:
        """Nats per byte of each document under each language's model."""
        symbols, offsets = letters_of(block)
        costs = -self._log_chances(symbols, len(self.hashes))
        costs[(offsets[:-1, None] + np.arange(LEAD)).ravel()] = 0
        return np.add.reduceat(costs, offsets[:-1], axis=0) / np.maximum(np.diff(offsets) - LEAD, 1)[:, None]

    def calibrate(self, entropies: np.ndarray, right: np.ndarray) -> None:
        """Sets the temperature that makes the confidence likeliest, and the bound for rejection."""
        if len(right):
            loss = {t: -np.log(np.maximum(self._confidence(entropies, t)[np.arange(len(right)), right], 1e-9)).mean() for t in 2.0 ** np.arange(-10, 2)}
            self.temperature = min(loss, key=loss.get)
            self.rejects_from = float(np.quantile(entropies.min(axis=1), 1 - REJECTED_SHARE))

    def _confidence(self, entropies: np.ndarray, temperature: float) -> np.ndarray:
        shares = np.exp((entropies.min(axis=1, keepdims=True) - entropies) / temperature)
        return shares / shares.sum(axis=1, keepdims=True)

    def predict(self, block: Block) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, confidence and whether the text looks like none of the languages."""
        entropies = self.entropies(block)
        best = entropies.argmin(axis=1)
        return [self.languages[i] for i in best], self._confidence(entropies, self.temperature).max(axis=1), entropies.min(axis=1) > self.rejects_from


def _fit(sample: pa.Table) -> pa.Table:
    rows = sorted(zip(sample.column("lang").to_pylist(), sample.column("text").to_pylist(), strict=True))
    names = sorted({lang for lang, _ in rows})
    own = {name: [text for lang, text in rows if lang == name] for name in names}
    learnt, aside = {n: [t for i, t in enumerate(own[n]) if i % SET_ASIDE or not i] for n in names}, [(n, t) for n in names for t in own[n][SET_ASIDE::SET_ASIDE]]
    models = LanguageModels.fit({n: [letters_of(b)[0] for b in text_blocks(pa.array(texts))] for n, texts in learnt.items()})
    if aside:
        entropies = np.concatenate([models.entropies(b) for b in text_blocks(pa.array([t for _, t in aside]))])
        models.calibrate(entropies, np.array([names.index(n) for n, _ in aside]))
    return pa.table({"models": [pickle.dumps(models)]})


def learn_languages(docs: DataFrame, may_learn: Column, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModels | None:
    """Models of the languages in ``lang``, fitted on the documents for which ``may_learn`` holds.

    About ``per_language`` documents of each language are used, chosen by a hash
    of their ids; fewer with very many languages, so that the sample stays
    bounded, but every language has a document in it.  Without any labelled text
    there are no models.
    """
    labelled = docs.where(may_learn & F.col("lang").isNotNull() & (F.length("text") > 0))
    drawn = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(0))), F.lit(1 << 20)) / (1 << 20)
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("size"), F.min(drawn).alias("first"))
    each = min(per_language, DOCUMENTS / max(1, sizes.count()))
    bounds = sizes.select("lang", F.greatest(F.lit(each) / F.col("size"), "first").alias("drawn_to"))
    sample = (labelled.withColumn("drawn", drawn).select("lang", "drawn", F.col("text").cast("string").alias("text"))
              .join(F.broadcast(bounds), "lang").where("drawn <= drawn_to").select("lang", "text"))
    fitted = sample.groupBy().applyInArrow(_fit, "models binary").collect()
    return pickle.loads(fitted[0]["models"]) if fitted else None


def identify_languages(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for each document.

    A null text or one without a letter is ``und`` with score 0.  ``rejected``
    marks texts that fit none of the known languages.
    """

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                rows = batch.slice(block.first, len(block))
                written = np.array(rows.column("written"), dtype=bool)
                names, scores, rejected = models.predict(block) if models else ([UNKNOWN] * len(block), np.zeros(len(block)), ~written)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([n if w else UNKNOWN for n, w in zip(names, written, strict=True)], pa.string()),
                     pa.array(np.where(written, scores, 0.0)), pa.array(rejected | ~written)], ["doc_id", "lang_pred", "score", "rejected"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), text.rlike(r"\p{L}").alias("written"))
    return rows.mapInArrow(identified, "doc_id long, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of those that have one."""
    docs, held_out = documents(spark, tables_dir), id_remainder(3) == 1
    found = identify_languages(docs, learn_languages(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
