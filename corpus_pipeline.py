"""From raw documents to packed training sequences.

The stages, in order: documents that score as toxic go, then exact copies, then
near copies, then passages that occurred before; what is left is packed into
sequences of tokens.  Each stage reads what the one before it has stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fieldbill.llm.documents import documents, stored
from fieldbill.llm.exact_dedup import drop_exact_copies
from fieldbill.llm.near_dedup import drop_near_copies
from fieldbill.llm.packing import pack_documents
from fieldbill.llm.suffix_dedup import drop_repeats
from fieldbill.llm.toxicity import keep_clean
from fieldbill.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_clean(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_exact_copies(docs)


def drop_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_copies(docs)


def drop_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near),
    ("repeated passages", drop_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed ``documents`` table of a folder of tables."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
