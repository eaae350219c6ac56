"""Hard negatives, phrases and fingerprints against plain versions on small rows.  All rows are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from fieldbill.llm import collocations, hard_negatives, simhash

RANDOM = random.Random(11)
WORDS = ["".join(RANDOM.choices("abcdeé\x01", k=3)) for _ in range(25)]
PROSE = [" ".join(RANDOM.choices(WORDS, weights=range(1, 26), k=RANDOM.choice([1, 2, 40, 90]))) for _ in range(150)]
TEXTS = [None, "", " \t ", "One", "one", ". , ;", *PROSE, *(t.replace(" ", ", ", 3).upper() for t in PROSE[:40]), PROSE[2] + " more", "a b c " * 4000]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with nulls and copies, a row repeated in full, a row without an id, and columns named like those of the operators."""
    rows = [(i, t, [None, "aa", "bb"][i % 3], i) for i, t in enumerate(TEXTS)] + [(9, TEXTS[9], "aa", 9), (None, TEXTS[10], "bb", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n long").repartition(3)


@pytest.mark.parametrize("longest, least, reported", [(3, 10, 2000), (4, 3, 7), (2, 1, 2000)])
def test_phrases_equal_counting_them_all(docs, longest, least, reported):
    counts, total = defaultdict(Counter), Counter()
    for row in docs.collect():
        lang = row.lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", row.text or ""):
            words = re.findall(r"[^\x20\x09]+", re.sub("[A-Z]", lambda m: m[0].lower(), piece))
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    expected = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and 100 * a >= 50 * f[p[i:j]]}
        best = []
        for p in found.keys() - inside:
            score, cut = min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        expected += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(best)[:reported])]
    assert sorted(map(tuple, collocations.collocations(docs, longest, least, reported=reported).collect())) == sorted(expected)


def test_phrase_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_019, 3_000_000_037, 3_000_000_051
    found = spark.range(1).select(F.expr(f"cast({a} as decimal(18,0)) * {a} * 1000000 div (cast({left} as decimal(18,0)) * {right})")).first()[0]
    assert found == 10**6 * a * a // (left * right)


def bits(text, size=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    runs = [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_of_a_text_read_in_pieces(monkeypatch):
    monkeypatch.setattr(simhash, "PIECE_BYTES", 7)
    assert [simhash.fingerprint((t or "").encode()) for t in TEXTS[:60]] == [bits(t) for t in TEXTS[:60]]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_links_connect_what_comparing_all_fingerprints_does(spark, radius):
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        at = RANDOM.getrandbits(64)
        for _ in range(6):
            prints.add(at)
            for place in RANDOM.sample(range(64), RANDOM.randint(1, 4)):
                at ^= 1 << place
    signed = {p: p - (1 << 64) * (p >> 63) for p in prints}
    rows = spark.createDataFrame([(p,) for p in signed.values()], "print long")
    found = {(r.print, r.other) for r in simhash.links(rows, radius).collect()}
    near = {(signed[p], signed[q]) for p in prints for q in prints if p != q and (p ^ q).bit_count() <= radius}
    assert found <= near and groups(found, signed.values()) == groups(near, signed.values())


def groups(links, nodes):
    head = {n: n for n in nodes}
    for one, other in links:
        low, high = sorted((head[one], head[other]))
        head = {n: low if h == high else h for n, h in head.items()}
    return head


def test_fingerprint_groups(docs):
    rows = docs.select("doc_id", "text").collect()
    found = {r.doc_id: r for r in simhash.simhash_groups(docs).collect()}
    prints = {r.doc_id: bits(r.text) for r in rows}
    assert all(found[i].fingerprint == f"{p:016x}" for i, p in prints.items())
    known = [i for i in prints if i is not None]
    head = groups([(i, j) for i in known for j in known if i < j and (prints[i] ^ prints[j]).bit_count() <= 2], known)
    assert {i: found[i].component_id for i in known} == head and found[None].component_id == head[10]
    assert simhash.simhash_groups(docs).count() == len(rows)


def vectors(spark):
    near = [[RANDOM.choice([0.0, 0.5, 1.0]) + label / 8 for _ in range(4)] for label in range(3) for _ in range(30)]
    odd = [(None, 1, [1.0] * 4), (500, None, [1.0] * 4), (501, 1, None), (502, 1, [1.0, None, 1.0, 1.0]), (503, 1, [1.0, math.nan, 1.0, 1.0]),
           (504, 1, [math.inf] * 4), (505, 1, []), (506, 2, [-1.0] * 4), (507, 2, [0.7]), (508, 0, [0.5] * 6), (3, 0, near[3]), (4, 2, [9.0] * 4)]
    rows = [(i, i % 3, v) for i, v in enumerate(near)] + odd
    return spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("score", F.lit("x")).repartition(3)


@pytest.mark.parametrize("block_values, scores", [(1 << 23, 1 << 22), (64, 50)])
def test_negatives_equal_scoring_all_rows(spark, monkeypatch, block_values, scores):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", block_values)
    monkeypatch.setattr(hard_negatives, "SCORES", scores)
    rows, known = vectors(spark), {}
    for r in rows.collect():
        if r.vec_id is not None and r.label is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
            new = (r.label, [math.floor(256 * x) for x in r.embedding])
            known[r.vec_id] = min(known.get(r.vec_id, new), new)
    expected = []
    for anchor in (i for i in known if i % 5 == 0):
        label, own = known[anchor]
        score = {i: sum(a * b for a, b in zip(own, v, strict=False)) for i, (_, v) in known.items()}
        order = sorted(known, key=lambda i: (-score[i], i))
        for positive in [i for i in order if i != anchor and known[i][0] == label][:5]:
            hard = [i for i in order if known[i][0] != label and 50 * score[positive] <= 100 * score[i] <= 95 * score[positive]][:3]
            expected += [(anchor, positive, n + 1, i, score[positive], score[i]) for n, i in enumerate(hard)]
    found = hard_negatives.hard_negatives(rows, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 100


def test_empty_tables_give_empty_results(spark, docs):
    nothing = docs.where("false")
    assert collocations.collocations(nothing).count() == simhash.simhash_groups(nothing).count() == 0
    assert hard_negatives.hard_negatives(vectors(spark).where("false"), F.lit(True)).count() == 0
