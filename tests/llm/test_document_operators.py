"""The document operators against plain versions on small rows.  All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldbill.llm import (exact_dedup, interpolated_lm, language_id, license_scan, near_dedup,
                           packing, search, suffix_dedup, suffixes, toxicity, word_bpe)

VOCABULARIES = os.environ["TOKENIZER_DIR"]
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefgé", k=4)) for _ in range(300)]
PASSAGE = " ".join(RANDOM.choices(WORDS, k=60))


def prose(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


TEXTS = [None, "", "  ", "one", PASSAGE, PASSAGE, PASSAGE.replace(" ", "  "), PASSAGE + " more",
         prose(80) + "\n" + PASSAGE, prose(400), "a" * 700, "All rights reserved. CC BY", *[prose(50) for _ in range(20)]]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with nulls, copies, a row repeated in full, and columns named like those of the operators."""
    rows = [(i, t, "x", 1.0) for i, t in enumerate(TEXTS)] + [(9, TEXTS[9], "x", 1.0), (None, prose(30), None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


@pytest.mark.parametrize("digest", [F.md5, lambda c: F.substring(F.md5(c), 1, 1)])
def test_exact_groups(docs, digest):
    found = {r.doc_id: r for r in exact_dedup.exact_groups(docs, digest).collect()}
    assert {found[i].keep_id for i in (4, 5, 6)} == {6} and found[4].group_size == 3
    assert {found[i].keep_id for i in (0, 1, 2)} == {2}
    assert found[3].text_sha256 == hashlib.sha256(b"one").hexdigest()
    kept = exact_dedup.drop_exact_copies(docs, digest)
    assert kept.columns == docs.columns and kept.count() == len(TEXTS) - 4 + 1


def test_near_groups(docs):
    found = {r.doc_id: r for r in near_dedup.near_groups(docs).collect()}
    assert {found[i].component_id for i in (4, 5, 6, 7)} == {4}
    assert all(found[i].kept for i in (0, 1, 2, 3, 4, 8, 9)) and found[0].n_shingles == 0
    assert near_dedup.drop_near_copies(docs).count() == docs.count() - 3


def test_near_copies_from_four_fifths_on_go(spark):
    rows = [(2 * i + half, " ".join(f"{i}x{w}" for w in range(204 - half * cut)), cut) for i, cut in enumerate([35] * 30 + [50] * 30) for half in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cut int")  # 165 or 150 of 200 shingles in common
    assert {r.cut: r["count"] for r in near_dedup.drop_near_copies(docs).groupBy("cut").count().collect()} == {35: 30, 50: 60}


@pytest.mark.parametrize("similarity", [(100, 85), (100, 80), (2, 1), (100, 3), (1, 1)])
def test_bands_suit_the_similarity(similarity):
    bands, size = near_dedup.band_shape(similarity)
    assert (1 - (similarity[1] / similarity[0]) ** size) ** bands <= 1 / 20_000


def without_repeats(texts):
    """Size, bytes removed and digest of the rest for each text, by looking up every string of 100 bytes."""
    seen, expected = set(), {}
    for i, text in enumerate(t or "" for t in texts):
        data = text.encode()
        gone = np.zeros(len(data), dtype=bool)
        for at in range(len(data) - 99):
            piece = data[at : at + 100]
            gone[at : at + 100] |= piece in seen
            seen.add(piece)
        expected[i] = (len(data), int(gone.sum()), hashlib.sha256(np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()).hexdigest())
    return expected


def test_repeated_strings_go(docs):
    rows = suffix_dedup.removed_repeats(docs).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in rows} == without_repeats(TEXTS)


def test_only_documents_emptied_by_cutting_go(docs):
    left = {r.doc_id: r.text for r in suffix_dedup.drop_repeats(docs).collect()}
    assert (left[0], left[1], left[2]) == (None, "", "  ") and left[4] == PASSAGE
    assert 5 not in left


def test_a_common_line_does_not_gather_its_documents(spark, monkeypatch):
    line, ends = PASSAGE[:90], [prose(8) for _ in range(40)]
    texts = [f"{prose(20)} {RANDOM.choice(ends)}\n{line}\n{RANDOM.choice(ends)} {prose(20)}" for _ in range(2500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    gathered, find = spark.sparkContext.accumulator(0), suffix_dedup._find_repeats

    def counted(length):
        def count(batches):
            under = Counter()
            for batch in batches:
                under.update(batch.column("piece").to_pylist())
                yield batch
            gathered.add(sum(n > len(texts) / 2 for n in under.values()))
        return lambda batches: find(length)(count(batches))

    monkeypatch.setattr(suffix_dedup, "_find_repeats", counted)
    rows = suffix_dedup.removed_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in rows} == without_repeats(texts)
    assert gathered.value == 0


def test_suffix_array_sorts_suffixes():
    for alphabet in ("ab", "a", "abcd"):
        text = "".join(RANDOM.choices(alphabet, k=300))
        order = suffixes.suffix_array(np.frombuffer(text.encode(), dtype=np.uint8), 300)
        assert order.tolist() == sorted(range(300), key=lambda i: text[i:])


def test_word_bpe_equals_the_tokenizer(docs):
    path = f"{VOCABULARIES}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    texts = [*(t or "" for t in TEXTS), "x<|endoftext|> don't 're", "".join(RANDOM.choices("the'sand12., é", k=3000)).replace(" ", "")]
    for text, (ids, decoded) in zip(texts, word_bpe.WordEncoder(path, leaf=37).encode_batch(texts), strict=True):
        whole = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, dtype="<u4").tolist() == whole
        assert decoded == tokenizer.decode(whole, skip_special_tokens=False)


def test_packing_places_every_token_once(docs):
    rows = packing.pack_documents(docs, f"{VOCABULARIES}/byte_bpe_50k.json", size=64, with_ids=True).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length
    for pieces in sequences.values():
        pieces.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:])) and pieces[0][0] == 0 and sum(pieces[-1]) <= 64
    tokenizer = Tokenizer.from_file(f"{VOCABULARIES}/byte_bpe_50k.json")
    ids = b"".join(r.ids for r in sorted((r for r in rows if r.doc_id == 8), key=lambda r: r.start))
    assert np.frombuffer(ids, dtype="<u4").tolist() == [*tokenizer.encode(TEXTS[8]).ids, 1]


def test_license_expressions_and_phrases(docs):
    assert license_scan.evaluate("MIT OR (GPL-2.0 WITH Classpath-exception-2.0)") == ({"mit", "gpl"}, 0.1)
    assert license_scan.evaluate("GPL-3.0 AND MIT the rest") == ({"mit", "gpl"}, 0.7)
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}[11]
    assert (found.n_words, found.n_base, found.first_word, found.last_word, found.base_labels) == (5, 2, 0, 3, "cc-by,reserved")


def test_toxicity_learns_pairs_of_terms(spark):
    rows = [(i, f"{prose(5)} {a} {b}", int(a == "vile" and b == "folk")) for i in range(600) for a, b in [RANDOM.choice([("vile", "folk"), ("vile", "soup"), ("kind", "folk"), ("kind", "soup")])]]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(labelled, labelled, F.col("doc_id") < 450)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(labelled, model).collect()}
    assert np.mean([(scores[i] >= 0.3) == bool(t) for i, _, t in rows if i >= 450]) > 0.9


def test_languages(spark):
    rows = [(i, " ".join(RANDOM.choices(w, k=12)), lang) for i in range(60) for lang, w in [RANDOM.choice([("aa", ["lato", "mira", "sola"]), ("bb", ["krunt", "grosch", "pfund"])])]]
    docs = spark.createDataFrame([*rows, (100, None, "aa"), (101, "12 !", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, language_id.learn_languages(docs, F.col("doc_id") < 40)).collect()}
    assert all(found[i] == lang for i, _, lang in rows) and found[100] == found[101] == "und"


def test_every_language_has_a_model(spark, monkeypatch):
    monkeypatch.setattr(language_id, "DOCUMENTS", 402)
    names = {f"l{i:03}": ["".join(RANDOM.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(3)] for i in range(201)}
    rows = [(1000 * copy + i, " ".join(RANDOM.choices(words, k=9)), lang) for copy in range(3) for i, (lang, words) in enumerate(names.items())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language_id.learn_languages(docs, F.col("doc_id") < 2000)
    assert models.languages == sorted(names)
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, models).where("doc_id >= 2000").collect()}
    assert np.mean([found[i] == lang for i, _, lang in rows if i >= 2000]) > 0.95


def test_text_scores(docs):
    rows = {r.doc_id: r for r in interpolated_lm.score_texts(docs, F.coalesce(F.col("doc_id") == 8, F.lit(False))).collect()}
    assert rows[0].n_tokens == 1 and rows[4].n_tokens == len(PASSAGE.split()) + 1 and rows[8].held_out
    assert rows[4].score > rows[4].base_score


def test_search_equals_scoring_every_document(docs):
    queries = docs.where("doc_id in (4, 9)").select(F.col("doc_id").alias("query_id"), "text").distinct()
    few, all_found = (search.search_documents(docs, queries, k).collect() for k in (3, 1000))
    assert len(few) == 6 and set(few) == {r for r in all_found if r["rank"] <= 3}


def test_a_search_through_many_shards_returns_the_best_only():
    texts = [prose(700) for _ in range(40)]  # the same in each shard, so equal scores meet
    shards = [next(search._index(iter([pa.record_batch({"doc_id": range(40 * i, 40 * i + 40), "text": texts})]))).to_pylist()[0] for i in (2, 0, 1)]
    terms = sorted({int(t) for t in search.postings(pa.array([texts[7]]))[0].view("int64")})
    asked = [{"query_id": q, "terms": terms, "worth": [1 + t % 97 / 9 for t in terms]} for q in (1, 2)]
    kind = pa.list_(pa.struct({"query_id": pa.int64(), "terms": pa.list_(pa.int64()), "worth": pa.list_(pa.float64())}))
    rows = [pa.record_batch({**{k: pa.array([v]) for k, v in s.items()}, "group": pa.array([0]), "queries": pa.array([asked], kind)}) for s in shards]
    found = [r for batch in search._search(2, 700.0)(iter(rows)) for r in batch.to_pylist()]
    assert [r["query_id"] for r in found] == [1, 1, 2, 2]
    assert all(a["score"] == b["score"] and b["doc_id"] == a["doc_id"] + 40 < 80 for a, b in zip(found[::2], found[1::2], strict=True))


@pytest.mark.parametrize("operator", [
    exact_dedup.exact_groups, exact_dedup.drop_exact_copies, near_dedup.near_groups, suffix_dedup.removed_repeats, suffix_dedup.drop_repeats,
    license_scan.scan_licenses, lambda d: word_bpe.encode_documents(d, f"{VOCABULARIES}/word_bpe_49k.json"),
    lambda d: packing.pack_documents(d, f"{VOCABULARIES}/byte_bpe_50k.json"), lambda d: interpolated_lm.score_texts(d, F.lit(False)),
    lambda d: toxicity.keep_clean(d, d.select("doc_id", F.lit(1).alias("toxic"))), lambda d: language_id.identify_languages(d, language_id.learn_languages(d, F.lit(True))),
    lambda d: search.search_documents(d, d.select(F.col("doc_id").alias("query_id"), "text"))])
def test_empty_tables_give_empty_results(nothing, operator):
    assert operator(nothing).count() == 0
