"""Mixing sources to target weights by capped water-filling.

A mix of a given size is shared among the sources by weight. No source may be
read more than ``max_epochs`` times: one that would be is held there, and what
it can't take goes to the others by their weights, until nobody is above. A
source whose target is 1.4 times its size is then taken once whole, and a
seeded choice of its documents, worth 0.4 times its size, once more.

The choice goes through the documents in the order of a seeded hash until one
would exceed the target. That one is passed over, and the gap is filled with
shorter documents that follow. So reruns agree whatever the partitioning.
Documents with equal ``doc_id`` and text are chosen together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.work import saved

WORDS = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SLICE_BITS = 12
# Documents behind the first one too large that may fill its place. After so many, hardly a word is missing.
FOLLOWING = 1000


def fill(sizes: Sequence[float], weights: Sequence[float], total: float, max_epochs: float) -> list[float]:
    """Targets that share ``total`` by weight, none above ``max_epochs`` times its size."""
    targets = [0.0] * len(sizes)
    open_ = set(range(len(sizes)))
    left = min(total, max_epochs * sum(sizes))
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if share * weights[i] >= max_epochs * sizes[i]}
        for i in full or open_:
            targets[i] = max_epochs * sizes[i] if full else share * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORDS)).cast("long")


def fit_in(sizes: np.ndarray, room: float) -> tuple[int, list[int]]:
    """Choose from ``sizes``, in order, what fits into ``room``: all before the first number, and those listed.

    What is too large is passed over for smaller ones behind it, unless taking
    the first such one comes nearer to ``room`` than they do.
    """
    upto = np.cumsum(sizes)
    cut = min(int(np.searchsorted(upto, room, "right")), len(sizes) - 1)
    over = upto[cut] - room
    left, more = room - upto[cut] + sizes[cut], []
    for i in range(cut, len(sizes)):
        if sizes[i] <= left:
            left -= sizes[i]
            more.append(i)
    return (cut, [cut]) if 0 < over < left else (cut, more)


def _choices(sized: DataFrame, wanted: DataFrame) -> dict[str | None, tuple[int, list[int]]]:
    """For each source the hash below which all its documents are chosen, and the hashes of those chosen above it.

    The sizes of hash slices find the slice in which the target lies; only its
    documents and about ``FOLLOWING`` after them are then put in order.
    """
    slice_ = F.shiftright("draw", 64 - SLICE_BITS)
    slices = sized.groupBy("source", slice_.alias("slice")).agg(F.sum("size").alias("held"), F.count("*").alias("n"))
    of_source = Window.partitionBy("source")
    edge = (
        slices.withColumn("upto", F.sum("held").over(of_source.orderBy("slice"))).withColumn("n", F.sum("n").over(of_source))
        .join(F.broadcast(wanted.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of"))).drop("of")
        .where((F.col("upto") >= F.col("wanted")) & (F.col("upto") - F.col("held") < F.col("wanted")))
        .select(
            "source", "slice", (F.col("slice") + F.ceil(F.lit(FOLLOWING << SLICE_BITS) / F.col("n"))).alias("last"),
            (F.col("wanted") - F.col("upto") + F.col("held")).alias("missing"),
        )
    )
    edges = [tuple(row) for row in edge.collect()]
    if not edges:
        return {}
    lookup = sized.sparkSession.createDataFrame(edges, "of string, slice long, last long, missing double")
    inside = (
        sized.where("size > 0")
        .join(F.broadcast(lookup), F.col("source").eqNullSafe(F.col("of")) & slice_.between(F.col("slice"), F.col("last")))
        .groupBy("source", "draw", "missing").agg(F.sum("size").alias("size"))
    )

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("draw")
        draws = rows["draw"].to_numpy()
        cut, more = fit_in(rows["size"].to_numpy(), rows["missing"].iloc[0])
        return pd.DataFrame({"source": rows["source"].iloc[:1], "below": draws[cut], "more": [draws[more].tolist()]})

    chosen = inside.groupBy("source").applyInPandas(choose, "source string, below long, more array<long>")
    return {row["source"]: (row["below"], row["more"]) for row in chosen.collect()}


def with_copies(
    docs: DataFrame, share: float = 1.5, max_epochs: float = 2.0, weights: Sequence[float] = WEIGHTS, seed: int = 11
) -> DataFrame:
    """``docs`` with a struct column ``mix``: ``size``, ``source_size``, ``target``, ``copies``.

    Size is counted in words, the mix is worth ``share`` times all words, and
    sources in code-point order, NULL last, take ``weights`` in turn. One row
    for each source passes through the driver. A source or a document without
    words has target and size 0. A column of ``docs`` named ``mix`` is replaced.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = docs.select("source", draw.alias("draw"), word_count(F.col("text")).alias("size"))
    totals = {row["source"]: row["size"] for row in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    sources = sorted(totals, key=lambda name: (name is None, name or ""))
    sizes = [totals[name] for name in sources]
    targets = fill(sizes, [weights[i % len(weights)] for i in range(len(sources))], share * sum(sizes), max_epochs)

    spark = docs.sparkSession
    whole = [math.floor(t / s) if s else 0 for t, s in zip(targets, sizes)]
    parts = [(n, t - w * s) for n, t, s, w in zip(sources, targets, sizes, whole) if t - w * s > 0]
    wanted = spark.createDataFrame(parts, "source string, wanted double")
    chosen = _choices(saved(sized), wanted) if parts else {}
    plan = spark.createDataFrame(
        [(n, s, float(t), w, *chosen.get(n, (None, None))) for n, t, s, w in zip(sources, targets, sizes, whole)],
        "_mix_of string, _mix_source_size long, _mix_target double, _mix_whole long, _mix_below long, _mix_more array<long>",
    )
    again = F.when((draw < F.col("_mix_below")) | F.array_contains("_mix_more", draw), 1).otherwise(0)
    mix = F.struct(
        word_count(F.col("text")).alias("size"),
        F.col("_mix_source_size").alias("source_size"),
        F.col("_mix_target").alias("target"),
        (F.col("_mix_whole") + again).alias("copies"),
    )
    kept = [name for name in docs.columns if name != "mix"]
    # The plan has one row for each source and was made on the driver, so every task can hold it.
    return docs.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_mix_of"))).select(*kept, mix.alias("mix"))


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it is taken, with the columns of ``docs``."""
    columns = [name for name in docs.columns if name != "mix"]
    return with_copies(docs, **settings).withColumn(
        "mix", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies").cast("int")))
    ).select(*columns)
