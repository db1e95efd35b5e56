"""Quality rules as a short-circuit cascade.

Each rule is a Boolean column that is true for a text to reject. Rules differ
in what they cost and in how much they reject, so both are measured on a small
sample, and the rules run in the order of rejections per second: most bad
texts are gone before an expensive rule looks at them. The order changes the
time taken, never the verdict.

Everything runs inside Spark's own expressions, without Python on the
executors.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.work import saved

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A named condition; ``rejects`` is true for a text that must go."""

    name: str
    rejects: Column


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def words_of(text: Column) -> Column:
    spaced = F.translate(text, BLANKS, " " * len(BLANKS))
    return F.array_remove(F.split(spaced, " "), "")


def _covered(starts: Column) -> Column:
    """Words covered by windows at the sorted positions ``starts``."""
    steps = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def _repeated(windows: Column) -> Column:
    """Positions of windows whose value occurs twice or more, found by sorting them beside their equals."""
    ranked = F.sort_array(F.transform(windows, lambda value, at: F.struct(value.alias("value"), at.alias("at"))))

    def with_equals(s: Column) -> Column:
        twin = F.transform(
            s,
            lambda x, i: F.when(
                (F.get(s, i + 1)["value"] == x["value"]) | ((i > 0) & (F.get(s, F.greatest(i - 1, F.lit(0)))["value"] == x["value"])),
                x["at"],
            ),
        )
        return F.sort_array(F.filter(twin, lambda at: at.isNotNull()))

    return _let(ranked, with_equals)


def repeated_words(text: Column) -> Column:
    """Words lying in an eight-word window that the text holds twice or more, its first occurrence included."""

    def of_hashes(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - WINDOW)
        windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))
        # Most texts repeat nothing; only the others are sorted.
        covered = _let(
            windows,
            lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(_let(_repeated(w), _covered)),
        )
        return F.when(F.size(h) <= WINDOW, F.lit(0)).otherwise(covered)

    return _let(F.transform(words_of(text), lambda word: F.xxhash64(word)), of_hashes).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def measures(text: Column) -> dict[str, Column]:
    """What the rules look at. A NULL text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))
    return {
        "n_words": F.size(words_of(text)).cast("long"),
        "word_chars": F.length(F.translate(text, BLANKS, "")).cast("long"),
        "n_symbols": _count_of(text, SYMBOLS).cast("long"),
        "n_dup_lines": duplicate_lines(text),
        "n_repeat_words": repeated_words(text),
    }


def base_rules(m: Mapping[str, Column]) -> list[Rule]:
    """Too short, or mostly made of passages that it repeats."""
    return [
        Rule("too_short", m["n_words"] < 20),
        Rule("repeats_itself", 100 * m["n_repeat_words"] > 30 * m["n_words"]),
    ]


def shape_rules(m: Mapping[str, Column]) -> list[Rule]:
    """Symbols in place of prose, repeated lines, and words too short or too long to be words."""
    return [
        Rule("symbols", 20 * m["n_symbols"] > m["word_chars"]),
        Rule("repeated_lines", (m["n_dup_lines"] >= 3) & (10 * m["n_dup_lines"] > m["n_words"])),
        Rule("word_length", (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"])),
    ]


def order_rules(docs: DataFrame, rules: list[Rule], sample_rows: int = 2000, seed: int = 7) -> list[Rule]:
    """The rules by rejections per second, both measured on about ``sample_rows`` documents.

    An empty table leaves the order as given.
    """
    total = docs.count()
    if not total:
        return rules
    sample = saved(docs.sample(min(1.0, sample_rows / total), seed))

    def seconds_and_rejected(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - began, rejected

    seconds_and_rejected(F.lit(False))
    idle, _ = seconds_and_rejected(F.lit(False))

    def gain(rule: Rule) -> float:
        took, rejected = seconds_and_rejected(rule.rejects)
        return rejected / max(took - idle, 1e-3)

    return sorted(rules, key=gain, reverse=True)


def cascade(rules: list[Rule]) -> Column:
    """Name of the first rule that rejects, NULL for a text that passes all; later rules are not evaluated."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, F.lit(rule.name)).otherwise(verdict)
    return verdict


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with all their columns.

    NULL and empty texts are too short and go; repeated rows are judged alike;
    an empty table stays empty.
    """
    m = measures(F.col("text"))
    order = [rule.name for rule in order_rules(docs.select("text"), base_rules(m) + shape_rules(m))]

    def verdict(n_words: Column) -> Column:
        # Nearly every rule looks at the number of words, so it is counted once.
        shared = {**m, "n_words": n_words}
        return cascade(sorted(base_rules(shared) + shape_rules(shared), key=lambda rule: order.index(rule.name)))

    return docs.where(_let(m["n_words"], verdict).isNull())


def judge(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measures, ``base_failed``, ``rejected_by`` and ``kept`` of every document.

    ``rejected_by`` lists all rules that reject the text, so it doesn't depend
    on their order. NULL and empty texts are too short; repeated rows are
    judged alike; an empty table gives an empty result. Other columns of
    ``docs`` are left out, so their names can't clash.
    """
    measured = docs.select("doc_id", *[column.alias(name) for name, column in measures(F.col("text")).items()])
    m = {name: F.col(name) for name in measured.columns[1:]}
    by_text = measures(F.col("text"))
    order = [rule.name for rule in order_rules(docs.select("text"), base_rules(by_text) + shape_rules(by_text))]
    rules = base_rules(m) + shape_rules(m)
    kept = cascade(sorted(rules, key=lambda rule: order.index(rule.name))).isNull()
    failed = base_rules(m)[0].rejects | base_rules(m)[1].rejects
    rejected_by = F.array_compact(F.array(*[F.when(rule.rejects, rule.name) for rule in rules]))
    return measured.select("*", failed.alias("base_failed"), kept.alias("kept"), rejected_by.alias("rejected_by"))
