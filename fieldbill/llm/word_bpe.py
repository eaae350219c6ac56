"""Exact BPE encoding and decoding of whole texts, long unsplit runs included.

White space always parts tokens, so words are encoded once each and remembered.
A run of characters without white space can be as long as the text; BPE takes
such a run as one piece.  Long runs are cut in halves down to leaves that are
encoded in parallel and then joined up the tree: a window around each join is
encoded again and grows until it shares a token with the left side and one with
the right side.  Two neighbouring tokens are right whenever some encoding has
them next to each other, so the spliced tokens are those of the whole run.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from fieldbill.llm.documents import documents

LEAF_CHARACTERS = 2048
WINDOW_CHARACTERS = 32
REMEMBERED_WORDS = 600_000
TEXTS_AT_ONCE = 128
WORDS_AT_ONCE = 512
WORD_END = "</w>"
ENCODED = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary(), "decoded": pa.string()})


@dataclass
class Encoded:
    """Token ids of a stretch of text and the characters that each covers, counted from ``start``."""

    ids: list[int]
    spans: list[tuple[int, int]]

    @classmethod
    def of(cls, encoding, start: int) -> Encoded:
        return cls(encoding.ids, [(a + start, b + start) for a, b in encoding.offsets])

    def tokens(self, first: int, last: int) -> dict[tuple[int, int, int], int]:
        """Positions of the tokens that lie within the given characters."""
        low = next((i for i, (a, _) in enumerate(self.spans) if a >= first), len(self.ids)) if first > self._begin() else 0
        found = {}
        for i in range(low, len(self.ids)):
            a, b = self.spans[i]
            if b > last:
                break
            found[self.ids[i], a, b] = i
        return found

    def _begin(self) -> int:
        return self.spans[0][0] if self.spans else 0


def encode_run(tokenizer: Tokenizer, run: str, leaf: int = LEAF_CHARACTERS) -> list[int]:
    """The ids of a text by tree concatenation."""
    starts = list(range(0, max(1, len(run)), leaf))
    leaves = tokenizer.encode_batch([run[a : a + leaf] for a in starts], add_special_tokens=False)
    level = [(a, min(a + leaf, len(run)), Encoded.of(e, a)) for a, e in zip(starts, leaves, strict=True)]
    while len(level) > 1:
        pairs = zip(level[::2], level[1::2])
        level = [_joined(tokenizer, run, left, right) for left, right in pairs] + level[len(level) & ~1 :]
    return level[0][2].ids


def _joined(tokenizer: Tokenizer, run: str, left: tuple[int, int, Encoded], right: tuple[int, int, Encoded]) -> tuple[int, int, Encoded]:
    (start, cut, a), (_, end, b) = left, right
    reach = WINDOW_CHARACTERS
    while True:
        first, last = max(start, cut - reach), min(end, cut + reach)
        window = Encoded.of(tokenizer.encode(run[first:last], add_special_tokens=False), first)
        before, after = _shared(a, window, first, cut), _shared(b, window, cut, last)
        if first == start:
            before = (0, 0)
        if last == end:
            after = (len(b.ids), len(window.ids))
        if before and after:
            ids = a.ids[: before[0]] + window.ids[before[1] : after[1]] + b.ids[after[0] :]
            spans = a.spans[: before[0]] + window.spans[before[1] : after[1]] + b.spans[after[0] :]
            return start, end, Encoded(ids, spans)
        reach *= 2


def _shared(side: Encoded, window: Encoded, first: int, last: int) -> tuple[int, int] | None:
    """Positions in both of the middle one of the tokens that they share."""
    ours, theirs = side.tokens(first, last), window.tokens(first, last)
    both = [k for k in theirs if k in ours]
    return (ours[both[len(both) // 2]], theirs[both[len(both) // 2]]) if both else None


def _parts(word: str) -> tuple[str, ...]:
    """Pieces of a word that the tokenizer always parts, in the case that it gives them.

    Letters and a closing mark are separate pieces, save for the one letter that
    turns into a letter and a mark in lower case.  Only plain ASCII is
    lower-cased here, and never the name of a special token.
    """
    if word.isascii() and "<|" not in word:
        word = word.lower()
    letters, mark = word[:-1], word[-1:]
    return (letters, mark) if mark in (".", ",") and letters.isalpha() and "\u0130" not in letters else (word,)


class WordEncoder:
    """Encodes and decodes texts as the tokenizer does, from the words it remembers."""

    def __init__(self, path: str, leaf: int = LEAF_CHARACTERS):
        self._tokenizer, self._leaf = Tokenizer.from_file(path), leaf
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ids: dict[str, bytes] = {"": b""}
        self._decoded: dict[str, str] = {"": ""}

    def _learn(self, words: set[str]) -> None:
        split = {w: _parts(w) for w in words}
        new = set().union(*split.values()).difference(self._ids)
        plain = [w for w in new if len(w) <= self._leaf and w.isalpha() and "\u0130" not in w]
        for first in range(0, len(plain), WORDS_AT_ONCE):
            self._learn_letters(plain[first : first + WORDS_AT_ONCE])
        other = list(new.difference(plain))
        encoded = [encode_run(self._tokenizer, w, self._leaf) for w in other]
        self._decoded.update(zip(other, self._tokenizer.decode_batch(encoded, skip_special_tokens=False), strict=True))
        self._ids.update((word, array("I", ids).tobytes()) for word, ids in zip(other, encoded, strict=True))
        for word, parts in split.items():
            if parts != (word,):
                self._ids[word] = b"".join([self._ids[p] for p in parts])
                self._decoded[word] = " ".join([self._decoded[p] for p in parts])

    def _learn_letters(self, words: list[str]) -> None:
        """Words of letters alone, in one call: each ends with the one token that closes a word."""
        ids = self._tokenizer.encode(" ".join(words), add_special_tokens=False).ids
        decoded = self._tokenizer.decode(ids, skip_special_tokens=False).split(f"{WORD_END} ")
        self._decoded.update((word, f"{text}{WORD_END}") for word, text in zip(words, decoded[:-1] + [decoded[-1][: -len(WORD_END)]], strict=True))
        raw, start = array("I", ids).tobytes(), 0
        for word, text in zip(words, decoded, strict=True):
            end = start + 4 * (text.count(" ") + 1)
            self._ids[word] = raw[start:end]
            start = end

    def encode_batch(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """The ids as little-endian unsigned 32-bit integers and the decoded text, for each text."""
        if len(self._ids) > REMEMBERED_WORDS:
            self._ids, self._decoded = {"": b""}, {"": ""}
        split = [t.replace("\n", " ").split(" ") for t in texts]
        self._learn(set().union(*split).difference(self._ids))
        for words in split:
            yield (b"".join(map(self._ids.__getitem__, words)),
                   " ".join(filter(None, map(self._decoded.__getitem__, words))))


def encoder(vocabulary: str, leaf: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordEncoder(vocabulary, leaf)
        for whole in batches:
            for first in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(first, TEXTS_AT_ONCE)
                ids, decoded = zip(*words.encode_batch([t or "" for t in batch.column("text").to_pylist()]), strict=True)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()),
                                                  pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ENCODED.names)

    return encode


def encode_documents(docs: DataFrame, vocabulary: str, leaf: int = LEAF_CHARACTERS) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` for each document; a null text is empty.

    ``vocabulary`` is the ``tokenizers`` file of a model that drops white space.
    Special tokens are not added, but those written in a text are recognised.
    ``leaf`` is the longest run, in characters, that is encoded in one piece.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encoder(vocabulary, leaf), from_arrow_schema(ENCODED))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, over the whole ``documents`` table."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(documents(spark, tables_dir), vocabulary).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
