"""Document operators against plain versions that look at everything, and the pipeline from end to end.

All texts are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fieldbill.llm import exact_dedup, interpolated_lm, license_scan, near_dedup, search

RANDOM = random.Random(3)
WORDS = ["".join(RANDOM.choices("abcdefgé", k=4)) for _ in range(120)] + ["CC", "by", "all", "Rights", "reserved", "General", "public", "license"]


def _prose(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


def _edited(text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[RANDOM.randrange(len(words))] = RANDOM.choice(WORDS)
    return " ".join(words)


TEXTS = [None, "", " \n", "One", "all rights reserved", "ALL rights-reserved, cc BY."] + [_prose(n) for n in (2, 4, 5, 60, 90, 120, 300) * 5]
TEXTS += [_edited(t, RANDOM.choice([0, 1, 2, 4, 7])) for t in TEXTS[-21:] * 3] + [t.replace(" ", " \t") for t in TEXTS[9:14]]
TEXTS += ["é CC BY, cc-by. All rights reserved (General Public License) all rights", "cc by " * 3]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(4)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_groups(docs):
    same = {}
    for i, text in enumerate(TEXTS):
        same.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(i)
    expected = set()
    for normal, ids in same.items():
        keep = min(ids, key=lambda i: (-len(TEXTS[i] or ""), i))
        expected |= {(i, keep, len(ids), i == keep, hashlib.sha256(normal.encode()).hexdigest()) for i in ids}
    assert {tuple(r) for r in exact_dedup.exact_groups(docs).collect()} == expected


@pytest.mark.parametrize("similarity", [(100, 85), (100, 80)])
def test_near_groups(docs, similarity):
    sets = []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    head = list(range(len(TEXTS)))
    for i in range(len(TEXTS)):
        for j in range(i):
            if sets[i] and similarity[0] * len(sets[i] & sets[j]) >= similarity[1] * len(sets[i] | sets[j]):
                low, high = sorted((head[i], head[j]))
                head = [low if h == high else h for h in head]
    found = {tuple(r) for r in near_dedup.near_groups(docs, similarity=similarity).collect()}
    assert found == {(i, len(s), head[i], head[i] == i) for i, s in enumerate(sets)}


def test_license_phrases(docs):
    expected = {}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
        places = [(at, label) for phrase, label in license_scan.BASE_PHRASES.items() for at in range(len(words))
                  if words[at : at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        expected[i] = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
    found = license_scan.scan_licenses(docs).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected and sum(e[1] for e in expected.values()) > 5


def test_base_scores(docs):
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", _lower(t)), None] for t in TEXTS]
    counts = Counter(word for i, own in enumerate(tokens) if i % 3 for word in own)
    total, distinct = sum(counts.values()), len(counts)
    for r in interpolated_lm.score_texts(docs, F.col("doc_id") % 3 == 0).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))


def test_search_results(docs, spark):
    words = [re.findall(rb"[0-9a-z\x80-\xff]+", _lower(t).encode()) for t in TEXTS]
    mean, holders = sum(map(len, words)) / len(words), Counter(w for own in words for w in set(own))
    asked = {1: TEXTS[40], 2: f"{WORDS[0]} {WORDS[0].upper()} {WORDS[5]}", 3: "nowhere", 4: None}
    queries = spark.createDataFrame(list(asked.items()), "query_id long, text string")
    expected = []
    for query, text in asked.items():
        terms, scores = set(re.findall(rb"[0-9a-z\x80-\xff]+", _lower(text).encode())), {}
        for i, own in enumerate(words):
            times = Counter(own)
            shares = [math.log(1 + (len(words) - holders[t] + 0.5) / (holders[t] + 0.5)) * times[t] * (search.K1 + 1)
                      / (times[t] + search.K1 * (1 - search.B + search.B * len(own) / mean)) for t in terms if times[t]]
            if shares:
                scores[i] = sum(shares)
        expected += [(query, rank + 1, round(score, 6)) for rank, score in enumerate(sorted(scores.values(), reverse=True)[:7])]
    found = search.search_documents(docs, queries, 7).collect()
    assert sorted((r.query_id, r["rank"], round(r.score, 6)) for r in found) == expected


def test_pipeline_keeps_each_clean_text_once(spark, tmp_path):
    bad = ["vile folk", "rotten folk"]
    texts = [_prose(80) + (f" {RANDOM.choice(bad)} {RANDOM.choice(bad)}" if i % 5 == 0 else "") for i in range(200)]
    extra = [texts[1], texts[1].replace(" ", "  "), _edited(texts[2], 1), None, ""]
    spark.createDataFrame(list(enumerate(texts + extra)), "doc_id long, text string").selectExpr(
        "*", "'en' lang", "'web' source", "length(text) n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    clean = {i for i in range(200) if i % 5}
    assert len(kept & clean) > 0.97 * len(clean) and len(kept - clean - {200, 201, 202, 203, 204}) < 5
    assert len(kept & {1, 200, 201}) == 1 and len(kept & {2, 202}) == 1
    assert os.environ["TOKENIZER_DIR"] and packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 2048
