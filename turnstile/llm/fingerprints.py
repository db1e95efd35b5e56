"""Document fingerprints by Order MinHash.

A text's k-mers are numbered by occurrence, so the second "the cat " differs
from the first. Each of many hash functions picks the smallest few of them;
put back in text order and hashed together they make one part of the
fingerprint. Two texts agree in a part only if they share those k-mers in that
order, so the share of equal parts falls with their edit distance, and moved
passages count as edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KMER = 8
PARTS = 64
PICKED = 2
BLOCK = 1 << 12
_draw = np.random.default_rng(20)
FLIPS = _draw.integers(1 << 32, size=(PARTS, 1), dtype=np.uint32)
FACTORS = _draw.integers(1 << 32, size=(PARTS, 1), dtype=np.uint32) | np.uint32(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    x = (x ^ (x >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return x ^ (x >> np.uint32(16))


def _kmers(text: str) -> np.ndarray:
    """Hashes of the text's k-mers; a shorter text is one k-mer."""
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    size = min(KMER, len(letters))
    count = len(letters) - size + 1
    hashes = np.full(count, size, dtype=np.uint32)
    for k in range(size):
        hashes = (hashes ^ letters[k : k + count]) * np.uint32(0x01000193)
    return _mix(hashes)


def _occurrences(kmers: np.ndarray) -> np.ndarray:
    """How often each k-mer has occurred before."""
    order = np.argsort(kmers, kind="stable")
    ranked = kmers[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    places = np.arange(len(kmers))
    before = np.empty(len(kmers), dtype=np.uint32)
    before[order] = places - np.maximum.accumulate(np.where(new, places, 0))
    return before


def fingerprint(text: str) -> np.ndarray:
    """``PARTS`` numbers of 16 bits. An empty text has all zeros."""
    if not text:
        return np.zeros(PARTS, dtype=np.uint16)
    kmers = _kmers(text)
    numbered = _mix(kmers + _occurrences(kmers) * np.uint32(0x9E3779B1))
    rows = np.arange(PARTS)
    values, places = [], []
    for i in range(0, len(numbered), BLOCK):
        hashed = (numbered[i : i + BLOCK] ^ FLIPS) * FACTORS
        for _ in range(min(PICKED, hashed.shape[1])):
            at = hashed.argmin(axis=1)
            values.append(hashed[rows, at])
            places.append(at + i)
            hashed[rows, at] = np.uint32(0xFFFFFFFF)
    smallest = np.argsort(np.array(values), axis=0, kind="stable")[:PICKED]
    picked = np.sort(np.array(places)[smallest, rows], axis=0)
    part = np.zeros(PARTS, dtype=np.uint32)
    for place in picked:
        part = _mix(part * np.uint32(31) + kmers[place] + np.uint32(1))
    return (part >> np.uint32(16)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float(np.mean(a == b))


def with_next_tail(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many characters from the start of ``following``."""
    n = len(text) // 3
    return text[: len(text) - n] + following[:n]


def _runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` dealt into runs of neighbouring ids, highest first, each with a guest: the next run's first row.

    Spark's range partitioning of the ids alone finds runs of like length.
    Only the highest id of each passes through the driver.
    """
    spark = docs.sparkSession
    number = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = docs.select("doc_id").repartitionByRange(number, "doc_id").groupBy(F.spark_partition_id()).agg(F.max("doc_id").alias("top"))
    tops = np.array(sorted(row["top"] for row in ranges.collect() if row["top"] is not None), dtype=np.int64)
    last = max(len(tops) - 1, 0)

    @F.pandas_udf("int")
    def run_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.clip(last - np.searchsorted(tops, ids), 0, last))

    # Rows without an id follow the lowest one.
    run = run_of(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))))
    highest = tops[::-1].tolist() or [None]
    first = spark.createDataFrame([(top, (i - 1) % len(highest)) for i, top in enumerate(highest)], "top long, before int")
    rows = docs.select("doc_id", "text", run.alias("run"), F.lit(False).alias("guest"))
    # One row for each run.
    guests = docs.join(F.broadcast(first), F.col("doc_id").eqNullSafe(F.col("top"))).select(
        "doc_id", "text", F.col("before").alias("run"), F.lit(True).alias("guest")
    )
    return rows.union(guests).repartition("run").sortWithinPartitions(
        "run", "guest", F.desc_nulls_last("doc_id"), "text"
    )


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited form, and how alike they are.

    The edited text ends in the start of the next document's text, going down
    by ``doc_id`` and from the last to the first; rows with equal ids follow
    each other by text, and NULL ids come last. NULL texts count as empty.
    """

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            found = []
            for doc_id, text, run, guest in zip(batch["doc_id"], batch["text"], batch["run"], batch["guest"]):
                if held is None and guest:
                    continue
                text = text or ""
                mark = fingerprint(text)
                if held is not None:
                    found.append(row(*held, text, mark))
                held = None if guest else (doc_id, text, mark)
            yield pd.DataFrame(found, columns=names)

    def row(doc_id, text: str, mark: np.ndarray, following: str, following_mark: np.ndarray) -> tuple:
        edited = with_next_tail(text, following)
        edited_mark = fingerprint(edited)
        return (
            None if pd.isna(doc_id) else int(doc_id), len(text), hashlib.sha256(edited.encode()).hexdigest(),
            mark.astype(">u2").tobytes().hex(), edited_mark.astype(">u2").tobytes().hex(),
            likeness(mark, edited_mark), likeness(mark, following_mark),
        )

    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    names = [field.split(" ")[0] for field in schema.split(", ")]
    return _runs(docs).mapInPandas(pairs, schema)
