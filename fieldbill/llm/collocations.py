"""Phrases whose words occur together more often than their parts would suggest.

Counting follows the layout of external language-model estimation.  Every word
is sent once, with the words after it, and the sequences are sorted: all that
share a first word, or first two, then lie side by side, and one pass over the
sorted stream counts the phrases of every length.  The counts of a phrase's
first and remaining words come from merging sorted streams of counts, one in the
order of first parts, one in the order of last parts.

The stream is cut into even ranges, whatever the most common words are.  A phrase
on the edge of a batch is counted in parts, which are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbill.llm.documents import documents, stored
from fieldbill.llm.textblocks import LOWER, Block, find_words, text_blocks

LONGEST = 3
LEAST_COUNT = 10
#: A phrase is part of a longer one if that has at least this share (in percent) of its occurrences.
ABSORBED = 50
REPORTED = 2000
NO_LANGUAGE = "und"
SCALE = 1_000_000

WORD_END = 0x20
IN_WORD, ENDS_PIECE = np.ones(256, dtype=bool), np.zeros(256, dtype=bool)
ENDS_PIECE[list(b".,;:!?\n\v\f\r")] = True
IN_WORD[list(b" \t.,;:!?\n\v\f\r")] = False


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte strings from each start to its end, which may overlap."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[places])])


def sequences(block: Block, langs: np.ndarray, longest: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Each word with up to ``longest - 1`` words after it in its piece, every word followed by a space.

    ``langs`` numbers the languages of the block's documents.  Returns the
    distinct sequences of each language, a document that has them, and how
    often they occur.
    """
    words = find_words(block, IN_WORD)
    if not len(words.starts):
        return pa.array([], pa.large_binary()), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    sizes = words.ends - words.starts + 1
    begins = np.concatenate([[0], np.cumsum(sizes)])
    source = np.arange(begins[-1]) + np.repeat(words.starts - begins[:-1], sizes)
    packed = LOWER[block.data[np.minimum(source, len(block.data) - 1)]]
    packed[begins[1:] - 1] = WORD_END
    document = np.repeat(np.arange(len(block)), words.counts)
    pieces = np.concatenate([[0], np.cumsum(ENDS_PIECE[block.data])])[words.starts] + document
    stop = np.minimum(np.arange(len(sizes)) + longest, np.searchsorted(pieces, pieces, side="right"))

    number = _slices(packed, begins[:-1], begins[1:]).dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    same = langs[document]
    for step in range(longest):
        after = np.arange(len(sizes)) + step
        following = np.where(after < stop, number[np.minimum(after, len(sizes) - 1)], 0)
        _, first, same, counts = np.unique(same * (number.max() + 1) + following, return_index=True, return_inverse=True, return_counts=True)
    return _slices(packed, begins[first], begins[stop[first]]), document[first], counts


def _count_sequences(longest: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("lang").cast(pa.large_binary())
            langs = names.dictionary_encode().indices.to_numpy().astype(np.int64)
            for block in text_blocks(batch.column("text")):
                found, document, counts = sequences(block, langs[block.first : block.first + len(block)], longest)
                words = pc.binary_join_element_wise(names.take(pa.array(document + block.first)), found, pa.scalar(b" ", pa.large_binary()))
                yield from pa.table([words, counts], COUNTED.names).cast(COUNTED).to_batches(max_chunksize=10_000)

    return count


COUNTED = pa.schema({"words": pa.binary(), "n": pa.int64()})


def _count_phrases(longest: int, least: int):
    """Counts of what the sequences of a sorted stream begin with: a language, and up to ``longest`` words.

    Sequences with a common beginning are neighbours, so only the beginnings of
    a batch's first and last sequence can go on in another batch.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            words, n = batch.column("words").cast(pa.large_binary()), batch.column("n").to_numpy()
            offsets = np.frombuffer(words.buffers()[1], dtype=np.int64)[words.offset : words.offset + len(words) + 1]
            data = np.frombuffer(words.buffers()[2], dtype=np.uint8)
            stops = np.flatnonzero(data[offsets[0] : offsets[-1]] == WORD_END) + offsets[0] + 1
            before = np.searchsorted(stops, offsets, side="right")
            for size in range(1, longest + 2):
                rows = np.flatnonzero(np.diff(before) >= size)
                if not len(rows):
                    continue
                found = _slices(data, offsets[rows], stops[before[rows] + size - 1])
                first = np.flatnonzero(np.concatenate([[True], pc.not_equal(found[1:], found[:-1]).to_numpy(zero_copy_only=False)]))
                total = np.add.reduceat(n[rows], first)
                keep = total >= least
                keep[[0, -1]] = True
                yield pa.RecordBatch.from_arrays([found.take(pa.array(first[keep])).cast(pa.binary()), pa.array(total[keep])], schema=COUNTED)

    return count


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """``lang, phrase, n`` for phrases of up to ``longest`` words with at least ``least`` occurrences.

    The empty phrase has the number of all words of its language.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE))
    rows = docs.select(F.col("text").cast("string").alias("text"), F.url_encode(lang).alias("lang"))  # leaves no space in it
    schema = "words binary, n long"
    stream = rows.mapInArrow(_count_sequences(longest), schema).repartitionByRange("words").sortWithinPartitions("words")
    counts = stream.mapInArrow(_count_phrases(longest, least), schema).groupBy(F.col("words").cast("string").alias("words")).agg(F.sum("n").alias("n"))
    after = F.locate(" ", F.col("words")) + 1
    return (counts.select(F.url_decode(F.substring_index("words", " ", 1)).alias("lang"), F.rtrim(F.substring("words", after, F.length("words"))).alias("phrase"), "n")
            .where((F.col("n") >= least) | (F.col("phrase") == "")))


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, absorbed: int = ABSORBED, reported: int = REPORTED) -> DataFrame:
    """The ``reported`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of ``a`` occurrences is cut where that gives the lowest score,
    ``a * a / (l * r)`` in millionths, with ``l`` and ``r`` the occurrences of
    what is before and after the cut.  A phrase that mostly occurs inside one
    longer phrase is left out.  Repeated rows count as often as they occur; null
    texts have no words, and rows without a language are one of their own.
    """
    counts = stored(phrase_counts(docs, longest, least), "phrase-counts")
    parts = F.split("phrase", " ")
    cuts = (counts.where(F.size(parts) > 1)
            .select("lang", "phrase", F.col("n").alias("a"), F.size(parts).alias("size"), F.explode(F.sequence(F.lit(1), F.size(parts) - 1)).alias("cut"))
            .withColumns({"first": F.array_join(F.slice(parts, 1, F.col("cut")), " "), "rest": F.array_join(F.slice(parts, F.col("cut") + 1, F.col("size")), " ")}))
    lefts = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")).hint("merge")
    rights = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")).hint("merge")
    cuts = stored(cuts.join(lefts, ["lang", "first"]).join(rights, ["lang", "rest"]), "phrase-cuts")
    longer = (cuts.where((F.col("cut") == F.col("size") - 1) & (100 * F.col("a") >= absorbed * F.col("l"))).select("lang", F.col("first").alias("phrase"))
              .union(cuts.where((F.col("cut") == 1) & (100 * F.col("a") >= absorbed * F.col("r"))).select("lang", "rest")))
    a, l, r = (F.col(c).cast("decimal(18,0)") for c in "alr")
    score = F.call_function("div", a * a * SCALE, l * r)
    best = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
            .join(longer.hint("merge"), ["lang", "phrase"], "left_anti"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= reported)
    totals = F.broadcast(counts.where("phrase = ''").select("lang", "n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language in the whole ``documents`` table."""
    return collocations(documents(spark, tables_dir))
