"""Supervised subword embeddings: a text classifier for document quality.

Words and character n-grams are hashed into a fixed number of buckets, each
with a learned vector. A document is the mean of its features' vectors, and a
softmax over two classes gives the score. Stochastic gradient descent in numpy
learns both layers from a bounded sample of labelled documents; scoring runs
over whole texts on the executors.

Since both layers are linear, the trained model folds into one number for each
bucket: half a megabyte, whatever the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 17
NGRAMS = (3, 4)
# Buckets with a meaning of their own: every text has the first, a word equal to the one before it adds the second.
ALWAYS, AGAIN, FREE = 0, 1, 2
SAMPLE_ROWS = 3000


def features(text: str | None) -> np.ndarray:
    """Bucket numbers of a text's words, repeated words and character n-grams, repeats included."""
    data = (text or "").encode()
    words = np.fromiter(map(zlib.crc32, data.split()), dtype=np.uint32)
    again = np.count_nonzero(words[1:] == words[:-1])
    parts = [np.full(1, ALWAYS), np.full(again, AGAIN), words % (BUCKETS - FREE) + FREE]
    letters = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
    for n in NGRAMS:
        if len(letters) >= n:
            mixed = np.full(len(letters) - n + 1, n, dtype=np.uint32)
            for k in range(n):
                mixed *= np.uint32(0x01000193)
                mixed ^= letters[k : len(letters) - n + 1 + k]
            mixed *= np.uint32(0x9E3779B1)
            parts.append((mixed >> np.uint32(8)) % (BUCKETS - FREE) + FREE)
    return np.concatenate([part.astype(np.int32) for part in parts])


@dataclass(frozen=True)
class Model:
    """``weights[bucket]`` is the bucket's pull towards class 1; a document's is their mean."""

    weights: np.ndarray

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[features(text)].mean(dtype=np.float64), -30, 30))))


def fit(
    examples: list[tuple[np.ndarray, np.ndarray]], classes: list[int], size: int = 8, epochs: int = 6, rate: float = 0.5, seed: int = 3
) -> Model:
    """Learn vectors and softmax from ``(buckets, shares)`` of each document and its class, 0 or 1.

    Without examples every score is 0.5.
    """
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    output = np.zeros((size, 2), dtype=np.float32)
    steps = max(1, epochs * len(examples))
    for step in range(epochs * len(examples)):
        if step % len(examples) == 0:
            order = draw.permutation(len(examples))
        i = order[step % len(examples)]
        buckets, shares = examples[i]
        hidden = shares @ vectors[buckets]
        logits = hidden @ output
        wrong = np.exp(logits - logits.max())
        wrong /= wrong.sum()
        wrong[classes[i]] -= 1
        wrong *= rate * (1 - step / steps)
        back = output @ wrong
        output -= np.outer(hidden, wrong)
        # A bucket's share of one document is tiny; scaling by their number keeps the first layer learning.
        vectors[buckets] -= np.outer(shares * min(len(buckets), 50), back)
    return Model((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality``; rows with a NULL in either are
    left out, and of repeated ones the lowest label counts.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("class"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )

    @F.pandas_udf("buckets binary, shares binary")
    def counted(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                found, times = np.unique(features(text), return_counts=True)
                rows.append((found.tobytes(), (times / times.sum()).astype(np.float32).tobytes()))
            yield pd.DataFrame(rows, columns=["buckets", "shares"])

    # The sample's size is bounded by sample_rows, so it may be broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    rows = sorted(texts.select("doc_id", "class", counted("text").alias("f")).select("doc_id", "class", "f.*").collect())
    examples = [(np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["shares"], np.float32)) for r in rows]
    return fit(examples, [int(r["class"]) for r in rows])


def score(model: Model, text: Column) -> Column:
    """Probability of class 1, from 0 to 1; NULL counts as an empty text, which has a score like any other."""

    @F.pandas_udf("double")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([model.score(text) for text in batch], dtype="float64")

    return scores(text)


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5, learn_from: DataFrame | None = None) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns.

    The model learns from the labelled documents of ``learn_from``, by default
    ``docs``. Where bad documents were already removed from ``docs``, pass the
    table that still has them: without bad examples there is nothing to learn.
    """
    model = train(docs if learn_from is None else learn_from, labels)
    return docs.where(score(model, F.col("text")) >= least)
