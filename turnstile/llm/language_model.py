"""Scoring texts with a word model: a weighted backoff automaton.

States are the last two words read, arcs the corpus' word triples. A word for
which the state has no arc takes the failure arc to the state of the last word
alone, and from there to the empty history. A state's failure arc weighs the
less, the more often the corpus has seen the state. One pass over a text
carries the state along and adds up log-probabilities.

In full, a history seen n times with a word following c times gives it
``(c + k * shorter) / (n + k)``, where ``shorter`` is the word's probability
after the history without its first word. So ``k / (n + k)`` is the failure
weight, and the probabilities of all words after a history add up to one.

The model grows with the corpus, so no machine holds it. Texts are dealt into
blocks of a few megabytes. Each block sends its distinct words, pairs and
triples, with their counts in training texts, to where the counts of the whole
corpus are added up; the sums come back, and they are the part of the automaton
that the block's texts can reach. All of them travel as sorted hashes; those of
pairs and triples have as many bits as keep mix-ups below one in a thousand.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.messages import pack, pack_sorted, shelf_of, unpack, unpack_sorted

WORDS = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 8_000_000
# Weight of what a shorter history says, as a number of sightings; and the count set aside for unknown words.
BACKOFF = {"pair": 400.0, "triple": 4.0}
DISCOUNT = 0.75
GRAMS = ("word", "pair", "triple")


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of two hashes."""
    mixed = (first * np.uint64(0x9E3779B97F4A7C15) ^ (first >> np.uint64(31))) + second
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(31))


def _cut(name: str, blocks: int) -> np.uint64:
    """Last bits that the hashes of words, pairs or triples do without: the fewer, the more texts there are."""
    return np.uint64(0 if name == "word" else 33 - min(32, blocks.bit_length()))


class Stream:
    """A block's texts as one stream of words in which every text closes with an end mark.

    The end mark before a text's first word is also that word's history, and no
    history reaches further back. ``at[name]`` numbers the word, pair or triple
    that ends at each place of the stream, and ``keys[name]`` has their hashes.
    """

    def __init__(self, texts: list[str | None], blocks: int):
        numbers: dict[bytes, int] = defaultdict(lambda: len(numbers))
        self.end = numbers[b""]
        words: list[bytes] = []
        lengths = []
        for text in texts:
            own = (text or "").encode().lower().split()
            words += own
            words.append(b"")
            lengths.append(len(own) + 1)
        codes = np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), dtype=np.uint64, count=len(numbers))
        self.lengths = np.array(lengths)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.history = np.concatenate([[self.end], codes[:-1]])
        pairs, pair = np.unique(self.history * len(numbers) + codes, return_inverse=True)
        pair_keys = _mixed(hashes[pairs // len(numbers)], hashes[pairs % len(numbers)])
        # The pair before each word; a text's first word has none, which counts as one pair more.
        self.pair_before = np.concatenate([[len(pairs)], pair[:-1]])
        self.pair_before[self.starts] = len(pairs)
        triples, triple = np.unique(self.pair_before * len(numbers) + codes, return_inverse=True)
        triple_keys = _mixed(np.append(pair_keys, np.uint64(1))[triples // len(numbers)], hashes[triples % len(numbers)])
        self.at = {"word": codes, "pair": pair, "triple": triple}
        cut = _cut("pair", blocks)
        self.keys = {"word": hashes, "pair": pair_keys >> cut << cut, "triple": triple_keys >> cut << cut}

    def counts(self, name: str, training: np.ndarray) -> np.ndarray:
        """How often each distinct word, pair or triple occurs in the texts marked as training."""
        used = np.repeat(training, self.lengths).astype(np.float64)
        return np.bincount(self.at[name], used, len(self.keys[name])).astype(np.uint32)


def score(docs: DataFrame, training: Column) -> DataFrame:
    """Log-probability of every text under a model of the texts for which ``training`` is true.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` and ``score`` (base 10). Words are
    lower-cased in A-Z, an end mark after each text counts as a token, and all
    unknown words are one. ``base_score`` is that of single words with one
    added to every count. NULL texts are empty, repeated rows are scored and
    learned from as often as they occur, without training texts ``score`` is 0,
    and an empty table gives an empty result.
    """
    rows = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORDS))
    sizes = rows.agg(F.sum(F.octet_length("text")), F.sum(F.when(F.col("training"), n_words + 1))).first()
    blocks = 1 + (sizes[0] or 0) // BLOCK_BYTES
    total = sizes[1] or 0
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    def ask(texts: pd.DataFrame) -> pd.DataFrame:
        stream = Stream(texts["text"].tolist(), blocks)
        # Only shelves that keep something of the block hear from it, so messages grow with the text, not with blocks squared.
        shelves = np.unique(np.concatenate([np.unique(shelf_of(keys, blocks)) for keys in stream.keys.values()]))
        sent = {"shelf": shelves.astype(np.int64), "block": np.full(len(shelves), texts["block"].iloc[0])}
        for name, keys in stream.keys.items():
            order = np.argsort(keys)
            keys, counts = keys[order], stream.counts(name, texts["training"].to_numpy(bool))[order]
            at = shelf_of(keys, blocks)
            spans = list(zip(np.searchsorted(at, shelves), np.searchsorted(at, shelves, "right")))
            sent[f"{name}_keys"] = [pack_sorted(keys[i:j] >> _cut(name, blocks)) for i, j in spans]
            sent[f"{name}_counts"] = [pack(counts[i:j]) for i, j in spans]
        return pd.DataFrame(sent)

    def add_up(asked: pd.DataFrame) -> pd.DataFrame:
        answers: dict[str, list] = {"block": asked["block"].tolist(), "shelf": asked["shelf"].tolist()}
        for name in GRAMS:
            keys = [unpack_sorted(x) for x in asked[f"{name}_keys"]]
            counts = np.concatenate([unpack(x, "<u4") for x in asked[f"{name}_counts"]])
            found, place = np.unique(np.concatenate(keys), return_inverse=True)
            sums = np.bincount(place, counts, len(found)).astype(np.uint64)
            ends = np.cumsum([len(x) for x in keys])
            answers[name] = [pack(x) for x in np.split(sums[place], ends[:-1])]
        return pd.DataFrame(answers)

    def count_words(asked: pd.DataFrame) -> pd.DataFrame:
        """How many distinct words of the training texts are added up here."""
        keys = np.concatenate([unpack_sorted(x) for x in asked["word_keys"]])
        counts = np.concatenate([unpack(x, "<u4") for x in asked["word_counts"]])
        return pd.DataFrame({"distinct": [len(np.unique(keys[counts > 0]))]})

    def walk(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if texts.empty:
            return pd.DataFrame({name: [] for name in names})
        stream = Stream(texts["text"].tolist(), blocks)
        answers = answers.sort_values("shelf")
        sums = {}
        for name, keys in stream.keys.items():
            sums[name] = np.empty(len(keys))
            sums[name][np.argsort(keys)] = np.concatenate([unpack(x, "<u8") for x in answers[name]])
        word = sums["word"][stream.at["word"]]
        known = word > 0
        # Unknown words share DISCOUNT * (distinct words) / total; the distinct words are only known at the end.
        arc = np.where(known, word - DISCOUNT, DISCOUNT) / max(total, 1)
        seen = {
            "pair": sums["word"][stream.history],
            "triple": np.append(sums["pair"], sums["word"][stream.end])[stream.pair_before],
        }
        for name, history in seen.items():
            arc = (sums[name][stream.at[name]] + BACKOFF[name] * arc) / (history + BACKOFF[name])
        add = lambda x: np.add.reduceat(x, stream.starts)
        return pd.DataFrame(
            {
                "doc_id": texts["doc_id"], "training": texts["training"], "n_tokens": stream.lengths,
                "n_known": add(known.astype(np.int64)), "ones": add(np.log10(word + 1)), "arcs": add(np.log10(arc)),
            }
        )

    asked = dealt.groupBy("block").applyInPandas(
        ask, "shelf long, block long, " + ", ".join(f"{name}_keys binary, {name}_counts binary" for name in GRAMS)
    )
    answers = asked.groupBy("shelf").applyInPandas(add_up, "block long, shelf long, word binary, pair binary, triple binary")
    schema = "doc_id long, training boolean, n_tokens long, n_known long, ones double, arcs double"
    names = [field.split(" ")[0] for field in schema.split(", ")]
    walked = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(walk, schema)
    words = asked.groupBy("shelf").applyInPandas(count_words, "distinct long")
    distinct = words.agg(F.coalesce(F.sum("distinct"), F.lit(0)).alias("distinct"))
    unknown = F.col("n_tokens") - F.col("n_known")
    return walked.crossJoin(distinct).select(
        "doc_id", "training", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("ones") - F.col("n_tokens") * F.log10(F.lit(total) + F.col("distinct") + 1)).alias("base_score"),
        F.when(F.lit(total == 0), 0.0).otherwise(F.col("arcs") + unknown * F.log10(F.greatest("distinct", F.lit(1)))).alias("score"),
    )
