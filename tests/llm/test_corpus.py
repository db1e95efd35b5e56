"""Source mix, language model, fixity audit and the pipeline."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import prose
from turnstile.llm import fixity, language_model, mixing


def test_water_filling_reshares_what_is_over():
    assert mixing.fill([10, 100, 100], [3, 1, 2], 120, 2) == pytest.approx([20, 100 / 3, 200 / 3])
    assert mixing.fill([0, 5], [1, 1], 7.5, 2) == [0, 7.5]
    assert mixing.fill([], [], 0, 2) == []


def test_mix_comes_near_its_targets(spark):
    docs = spark.createDataFrame([(i, prose(i, 20 + i % 50), f"s{i % 7}" if i % 7 else None) for i in range(3000)], "doc_id long, text string, source string")
    rows = mixing.with_copies(docs).select("doc_id", "source", "mix.*").collect()
    taken, target, size = Counter(), {}, Counter()
    for r in rows:
        taken[r["source"]] += r["size"] * r["copies"]
        size[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 2
    order = sorted(size, key=lambda s: (s is None, s))
    want = mixing.fill([size[s] for s in order], [(3, 1, 2)[i % 3] for i in range(len(order))], 1.5 * sum(size.values()), 2)
    assert [target[s] for s in order] == pytest.approx(want)
    assert all(abs(taken[s] - target[s]) <= 70 for s in order)
    again = mixing.with_copies(docs.repartition(9)).select("doc_id", "source", "mix.*").collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, rows))


def test_long_text_at_the_cut_gives_way_to_shorter_ones(spark):
    """Each source has one text with a seventh of its words."""
    rows = [(1000 * s + i, prose(i, 1 + i % 20 if i else 350), f"s{s:02}") for s in range(30) for i in range(201)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.with_copies(docs, share=1.2).groupBy("source").agg(
        F.sum(F.col("mix.size") * F.col("mix.copies")).alias("taken"), F.first("mix.target").alias("target")
    )
    assert max(abs(r["taken"] - r["target"]) for r in mix.collect()) < 20


def test_mix_of_odd_rows(odd_docs, no_docs):
    mixed = mixing.mixed(odd_docs)
    copies = mixing.with_copies(odd_docs).agg(F.sum("mix.copies")).first()[0]
    assert mixed.columns == odd_docs.columns and mixed.count() == copies
    assert mixing.with_copies(odd_docs).count() == odd_docs.count()
    assert mixing.mixed(no_docs).count() == 0


def test_scores_equal_a_plain_walk(odd_docs, texts, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 20_000)
    rows = language_model.score(odd_docs, F.col("doc_id") % 3 != 0).collect()
    tokens = [(i, [w.decode() for w in text.encode().lower().split()] + [""]) for i, text in texts]
    learned = [t for i, t in tokens if i is not None and i % 3]
    single = Counter(w for t in learned for w in t)
    pairs = Counter(p for t in learned for p in zip(["", *t], t))
    triples = Counter(p for t in learned for p in zip([None, "", *t], ["", *t], t))
    total, distinct = sum(single.values()), len(single)

    k_pair, k_triple = language_model.BACKOFF.values()

    def walk(words: list[str]) -> tuple[float, float]:
        base = score = 0.0
        for first, before, word in zip([None, "", *words], ["", *words], words):
            base += math.log10((single[word] + 1) / (total + distinct + 1))
            p = (single[word] - 0.75 if single[word] else 0.75 * distinct) / total
            p = (pairs[before, word] + k_pair * p) / (single[before] + k_pair)
            seen = single[""] if first is None else pairs[first, before]
            p = (triples[first, before, word] + k_triple * p) / (seen + k_triple)
            score += math.log10(p)
        return base, score

    want = Counter((i, len(t), sum(w in single for w in t), *(round(x, 5) for x in walk(t))) for i, t in tokens)
    got = Counter((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 5), round(r["score"], 5)) for r in rows)
    assert got == want and {r["train_tokens"] for r in rows} == {total}


def test_next_word_probabilities_add_up(spark):
    """At the start of a text and after it, the known words, the end mark and the unknown word share a probability of one."""
    words = ["a", "b", "c", "zzz"]
    docs = spark.createDataFrame([(0, "a b a c"), (1, "b a"), (2, "a b c"), (10, ""), *((11 + i, w) for i, w in enumerate(words))], "doc_id long, text string")
    chance = {r["doc_id"]: 10 ** r["score"] for r in language_model.score(docs, F.col("doc_id") < 10).collect()}
    single = Counter({"a": 4, "b": 3, "c": 2, "": 3})
    pairs = Counter({("a", ""): 1, ("c", ""): 2})

    k_pair, k_triple = language_model.BACKOFF.values()

    def end_after(word: str) -> float:
        """After a text's first word; no training text has only one."""
        p = (pairs[word, ""] + k_pair * (single[""] - 0.75) / 12) / (single[word] + k_pair)
        return k_triple * p / ({"a": 2, "b": 1}.get(word, 0) + k_triple)

    assert chance[10] + sum(chance[11 + i] / end_after(w) for i, w in enumerate(words)) == pytest.approx(1)


def test_repeated_phrases_score_higher_with_their_order(spark):
    phrases = ["red fox runs", "old fox sleeps"]
    docs = spark.createDataFrame([(i, phrases[i % 2]) for i in range(100)] + [(200, "red fox runs"), (201, "red fox sleeps")], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in language_model.score(docs, F.col("doc_id") < 100).collect()}
    assert score[200] > score[201] + 1


def test_only_words_count_as_distinct_words(spark, monkeypatch):
    """With more blocks than words, some places where counts are added up see pairs but no word."""
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 10)
    docs = spark.createDataFrame([(i, "a b") for i in range(40)], "doc_id long, text string")
    scores = {round(r["base_score"], 9) for r in language_model.score(docs, F.lit(True)).collect()}
    assert scores == {round(3 * math.log10(41 / (120 + 3 + 1)), 9)}


def test_no_training_texts(odd_docs, no_docs):
    assert {r["score"] for r in language_model.score(odd_docs, F.lit(False)).collect()} == {0.0}
    assert language_model.score(no_docs, F.lit(True)).count() == 0


def test_audit_finds_exactly_the_damage(spark):
    rows = [(f"f{i % 3}", 900 * i, bytes([i % 251]) * 900) for i in range(4000)] + [(None, None, None), ("f0", 0, b"\0" * 900)]
    original = spark.createDataFrame(rows, "file string, offset long, content binary")
    assert fixity.audit(original, original.union(original)).count() == 0
    # Deliberately damaged copy, made up for this test.
    spoiled = [(f, o, b"other" if o in (0, 2700, 900 * 3999) else c) for f, o, c in rows if o != 1800] + [("f9", 5, b"new")]
    replica = spark.createDataFrame(spoiled, original.schema)
    faults = {(r["file"], r["offset"], r["fault"]) for r in fixity.audit(original, replica).collect()}
    assert faults == {
        ("f0", 0, "changed"), ("f0", 2700, "changed"), ("f0", 900 * 3999, "changed"), ("f2", 1800, "missing"), ("f9", 5, "extra"),
    }


def test_audit_of_empty_tables(spark):
    nothing = spark.createDataFrame([], "file string, offset long, content binary")
    one = spark.createDataFrame([("f", 0, b"x")], nothing.schema)
    assert fixity.audit(nothing, nothing).count() == 0
    assert [r["fault"] for r in fixity.audit(nothing, one).collect()] == ["extra"]


def test_pipeline_stages_take_effect(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] >= counts[3] > 0
    assert corpus_pipeline.run(spark, small_dir).count() == counts[-1]


def test_classifier_stage_removes_junk_that_passes_the_rules(spark, scratch):
    """All labelled junk but one text falls to the rules; the classifier must have learned from it all the same."""

    def stutter(i: int, times: int) -> str:
        return "".join(f"{word} " * times for word in sorted(set(prose(i, 40).split())))

    # Junk made up for this test: words said 6 times pass the rules, words said 12 times don't.
    good = [(i, prose(i, 60), 1) for i in range(400)]
    caught = [(1000 + i, stutter(i, 12), 0) for i in range(100)]
    passing = [(2000 + i, stutter(i, 6), 0) for i in range(4)]
    rows = spark.createDataFrame(good + caught + passing, "doc_id long, text string, quality int")
    rows.select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    rows.where("doc_id <= 2000").select("doc_id", "quality").write.parquet(f"{scratch}/labels.parquet")
    docs = corpus_pipeline.drop_by_rules(spark, spark.read.parquet(f"{scratch}/documents.parquet"), scratch).checkpoint()
    assert {r["doc_id"] for r in docs.where("doc_id >= 1000").collect()} == {i for i, _, _ in passing}
    kept = {r["doc_id"] for r in corpus_pipeline.drop_by_classifier(spark, docs, scratch).collect()}
    assert kept == {r["doc_id"] for r in docs.where("doc_id < 1000").collect()}


def test_pipeline_of_an_empty_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("doc_id < 0").checkpoint()
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir).checkpoint()
    assert docs.count() == 0
