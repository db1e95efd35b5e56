"""Quality rules, classifier, near-duplicates and fingerprints against plain loops."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from turnstile.llm import fingerprints, quality_classifier, quality_rules, simhash
from turnstile.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text: str) -> tuple:
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)
    )


@pytest.fixture(scope="module")
def messy(spark, odd_docs):
    passage = prose(3, 12)
    more = [
        (200, f"{passage} {prose(4, 30)} {passage} {prose(5, 9)}"), (201, "again " * 40), (202, "one two\n one two\none two\n\n\none two"),
        (203, "a### b$$$ c%%% " * 12), (204, "\n".join(f"{prose(i % 3, 9)}" for i in range(30))), (205, "a b c d e f g h a b c d e f g h"),
        (206, "a b c d e f g h a b c d e f g"),
    ]
    return odd_docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))


def test_rules_equal_a_plain_count(messy):
    rows = quality_rules.judge(messy).collect()
    texts = Counter((r["doc_id"], *measured(r["text"] or "")) for r in messy.collect())
    assert Counter(tuple(r)[:6] for r in rows) == texts
    for r in rows:
        failed = r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"]
        assert r["base_failed"] == failed and not (failed and r["kept"])
        assert r["kept"] == (not r["rejected_by"])


def test_keeping_good_documents_keeps_their_columns(odd_docs, no_docs):
    kept = quality_rules.keep_good(odd_docs)
    verdicts = {(r["doc_id"], r["n_words"]) for r in quality_rules.judge(odd_docs).where("kept").collect()}
    assert kept.columns == odd_docs.columns
    assert {(r["doc_id"], len(WORD.findall(r["text"]))) for r in kept.collect()} == verdicts
    assert quality_rules.keep_good(no_docs).count() == 0


def test_costly_rule_that_rejects_little_comes_last(odd_docs):
    slow = F.aggregate(F.sequence(F.lit(1), F.lit(100_000)), F.lit(0), lambda a, x: (a + x % 5 + F.length("text")) % 7) < 0
    rules = [quality_rules.Rule("slow", slow), quality_rules.Rule("short", F.length("text") < 300)]
    assert [r.name for r in quality_rules.order_rules(odd_docs, rules)] == ["short", "slow"]


def test_classifier_finds_held_out_junk(spark):
    def junk(i: int) -> str:
        return " ".join(word + "%%%" for word in prose(i, 40).split()) if i % 4 else f"{prose(i, 1)} " * 50

    rows = [(i, junk(i) if i % 2 else prose(i, 60), i % 2 == 0) for i in range(600)]
    docs = spark.createDataFrame([(i, text) for i, text, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(good)) for i, _, good in rows if i < 400], "doc_id long, quality int")
    model = quality_classifier.train(docs, labels)
    right = [(model.score(text) >= 0.5) == good for i, text, good in rows if i >= 400]
    assert np.mean(right) > 0.95
    assert 0 <= model.score("") <= 1 and model.score("") == model.score(None)


def test_classifier_with_odd_rows(odd_docs, no_docs, spark):
    labels = spark.createDataFrame([(7, 1), (7, 0), (None, 1), (8, None), (9, 1), (999, 0)], "doc_id long, quality int")
    scored = odd_docs.select(quality_classifier.score(quality_classifier.train(odd_docs, labels), F.col("text")).alias("p"))
    assert scored.where("p between 0 and 1").count() == odd_docs.count()
    assert quality_classifier.train(odd_docs, labels.limit(0)).score("any") == 0.5
    assert quality_classifier.keep_good(no_docs, labels).columns == no_docs.columns


@pytest.fixture(scope="module")
def near(spark, odd_docs):
    """Fingerprints in chains of one and two bits around a few centres, beside the odd documents."""
    draw = np.random.default_rng(5)
    found = set()
    for centre in draw.integers(1 << 63, size=12).tolist():
        bits = centre
        for _ in range(30):
            found.add(bits - (1 << 64) if bits >> 63 else bits)
            for bit in draw.integers(64, size=int(draw.integers(1, 4))).tolist():
                bits ^= 1 << bit
    return sorted(found)


def loop_groups(prints: list[int]) -> dict[int, int]:
    group = {x: x for x in prints}

    def find(x: int) -> int:
        while group[x] != x:
            x = group[x]
        return x

    for i, x in enumerate(prints):
        for y in prints[:i]:
            if ((x ^ y) & ((1 << 64) - 1)).bit_count() <= 2:
                a, b = find(x), find(y)
                group[max(a, b)] = min(a, b)
    return {x: find(x) for x in prints}


def test_links_connect_all_close_fingerprints(spark, near):
    links = simhash.links(spark.createDataFrame([(x,) for x in near], "fp long"))
    roots = {r["node"]: r["root"] for r in components(links).collect()}
    assert {x: roots.get(x, x) for x in near} == loop_groups(near)


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).selectExpr("id AS a", "id + 1 AS b").union(spark.sql("SELECT 500L, 500L UNION ALL SELECT 501L, 500L"))
    roots = {r["node"]: r["root"] for r in components(chain).collect()}
    assert roots == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}


def test_near_duplicates_of_odd_documents(odd_docs, texts, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == len(texts)
    prints = sorted({simhash.simhash(text) for _, text in texts})
    groups = loop_groups(prints)
    smallest: dict[int, int] = {}
    for i, text in texts:
        if i is not None:
            g = groups[simhash.simhash(text)]
            smallest[g] = min(i, smallest.get(g, i))
    want = Counter((i, f"{simhash.simhash(t) & (1 << 64) - 1:016x}", smallest.get(groups[simhash.simhash(t)])) for i, t in texts)
    assert Counter(map(tuple, rows)) == want
    kept = simhash.keep_one(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(set(groups.values()))
    assert simhash.keep_one(no_docs).count() == 0


def test_fingerprints_follow_the_edited_text(odd_docs, no_docs, texts):
    rows = fingerprints.compare_edited(odd_docs).collect()
    order = sorted(texts, key=lambda x: (x[0] is None, -(x[0] or 0)))
    assert Counter((r["doc_id"], r["n_chars"]) for r in rows) == Counter((i, len(t)) for i, t in texts)
    import hashlib

    ids = Counter(i for i, _ in texts)
    want = {
        i: hashlib.sha256(fingerprints.with_next_tail(t, order[(k + 1) % len(order)][1]).encode()).hexdigest()
        for k, (i, t) in enumerate(order) if ids[i] == 1 and ids[order[(k + 1) % len(order)][0]] == 1
    }
    assert len(want) > 50 and all(want.get(r["doc_id"], r["edited_sha256"]) == r["edited_sha256"] for r in rows)
    assert fingerprints.compare_edited(no_docs).count() == 0


def test_fingerprints_feel_order_and_edits():
    a, b = prose(1, 300), prose(2, 300)
    mark = fingerprints.fingerprint
    near = fingerprints.likeness(mark(a + b), mark(a + b.replace("moss", "rock", 2)))
    swapped = fingerprints.likeness(mark(a + b), mark(b + a))
    assert fingerprints.likeness(mark(a), mark(a)) == 1 and near > swapped + 0.2


MASK = (1 << 32) - 1
PLAIN_TEXTS = ["", " \t", "a", "One two", "x y z", "ß É é A-Z", "so so so good", "\U0001f600 grin " * 5, "ab" * 3000, prose(7, 900)]


def test_simhash_equals_a_plain_loop():
    for text in PLAIN_TEXTS:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in re.findall(r"[^\x20\x09-\x0D]+", text)]
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text) & (1 << 64) - 1 == want


def plain_mix(x: int) -> int:
    for factor, shift in ((0x85EBCA6B, 16), (0xC2B2AE35, 13)):
        x = (x ^ x >> shift) * factor & MASK
    return x ^ x >> 16


def plain_order_minhash(text: str) -> list[int]:
    """Each part of the fingerprint from its two smallest numbered k-mers, found by sorting them all."""
    size = min(fingerprints.KMER, len(text))
    seen, kmers = Counter(), []
    for i in range(len(text) - size + 1):
        kmer = text[i : i + size]
        hashed = size
        for letter in kmer:
            hashed = (hashed ^ ord(letter)) * 0x01000193 & MASK
        hashed = plain_mix(hashed)
        kmers.append((hashed, plain_mix(hashed + seen[kmer] * 0x9E3779B1 & MASK)))
        seen[kmer] += 1
    parts = []
    for flip, factor in zip(fingerprints.FLIPS[:, 0].tolist(), fingerprints.FACTORS[:, 0].tolist()):
        smallest = sorted(((numbered ^ flip) * factor & MASK, i) for i, (_, numbered) in enumerate(kmers))[:2]
        part = 0
        for i in sorted(i for _, i in smallest):
            part = plain_mix(part * 31 + kmers[i][0] + 1 & MASK)
        parts.append(part >> 16)
    return parts


def test_order_minhash_equals_a_plain_loop():
    assert fingerprints.fingerprint("").tolist() == [0] * fingerprints.PARTS
    for text in filter(None, PLAIN_TEXTS):
        assert fingerprints.fingerprint(text).tolist() == plain_order_minhash(text)


def test_quality_score_equals_a_plain_loop(spark):
    weights = np.random.default_rng(4).normal(size=quality_classifier.BUCKETS).astype(np.float32)
    model = quality_classifier.Model(weights)
    free = quality_classifier.BUCKETS - 2
    want = []
    for text in PLAIN_TEXTS:
        data = text.encode()
        words = data.split()
        buckets = [0] + [1 for a, b in zip(words, words[1:]) if a == b] + [zlib.crc32(word) % free + 2 for word in words]
        for n in (3, 4):
            for i in range(len(data) - n + 1):
                hashed = n
                for byte in data[i : i + n]:
                    hashed = hashed * 0x01000193 & MASK ^ byte
                buckets.append(((hashed * 0x9E3779B1 & MASK) >> 8) % free + 2)
        want.append(1 / (1 + math.exp(-sum(float(weights[b]) for b in buckets) / len(buckets))))
    rows = spark.createDataFrame(list(enumerate(PLAIN_TEXTS)), "i int, text string")
    got = [r["s"] for r in rows.select("i", quality_classifier.score(model, rows["text"]).alias("s")).orderBy("i").collect()]
    assert np.allclose(got, want, atol=1e-9)
