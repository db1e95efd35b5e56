"""Near-duplicate documents by SimHash and pigeonring filtering.

A text's 64-bit fingerprint has a bit set where more than half of its shingles'
hashes do, so texts that share most shingles differ in few bits. Texts whose
fingerprints differ in at most two bits are linked, and links chain into
groups.

To find the links, the 64 bits form a ring of three segments. If two
fingerprints differ in at most two bits, then from some segment on the
differences add up within a proportional budget: none in that segment, one at
most in it and the next, two in all three. So every fingerprint is filed under
the 64 keys that leave out the third segment and one bit of the second, and
only fingerprints that meet under a key, on a chain within its budget, are
compared in full. Keys hold few fingerprints however many copies a text has,
since equal fingerprints are filed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.components import components
from turnstile.llm.work import saved

SEED = 42
SHINGLE = 3
MAX_BITS = 2
# First bit and width of the ring's segments.
RING = ((0, 22), (22, 21), (43, 21))


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """Fingerprint of a text as a signed 64-bit integer; 0 if it has no words.

    Only A-Z are lower-cased, and a text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[:-1].tolist()][: max(1, len(words) - shingle + 1)]
    stops = (ends - 1).tolist()[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(starts, stops)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 14):
        block = hashes[i : i + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(text, shingle) for text in batch], dtype="int64")

    return fingerprints(text)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _segment(i: int) -> int:
    first, width = RING[i % 3]
    return ((1 << width) - 1) << first


def ring_keys(bits: Column) -> Column:
    """The 64 keys of a fingerprint. The free bits of the third segment number the key's start and left-out bit."""
    keys = []
    for i in range(3):
        first, width = RING[(i + 1) % 3]
        for j in range(width):
            kept = (_segment(i) | _segment(i + 1)) & ~(1 << (first + j))
            number = (i << 5 | j) << RING[(i + 2) % 3][0]
            keys.append(bits.bitwiseAND(F.lit(_signed(kept))).bitwiseOR(F.lit(_signed(number))))
    return F.array(*keys)


def _chain_start(differing: np.ndarray) -> np.ndarray:
    """First segment from which the differences stay within the budgets 0, 1 and 2; 3 if there is none."""
    counts = [np.bitwise_count(differing & np.uint64(_segment(i))) for i in range(3)]
    start = np.full(len(differing), 3)
    for i in (2, 1, 0):
        first, second, third = counts[i], counts[(i + 1) % 3], counts[(i + 2) % 3]
        start[(first == 0) & (first + second <= 1) & (first + second + third <= 2)] = i
    return start


def _close_pairs(keys: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of fingerprints under one key that differ in at most two bits, each pair under its first key only."""
    left, right = [], []
    at = np.arange(len(keys))
    for step in range(1, len(keys)):
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        if not len(at):
            break
        differing = bits[at] ^ bits[at + step]
        start = _chain_start(differing)
        here = np.zeros(len(at), dtype=bool)
        for i in range(3):
            number = (keys[at] >> np.uint64(RING[(i + 2) % 3][0])) & np.uint64(127)
            second = differing & np.uint64(_segment(i + 1))
            left_out = np.uint64(1) << (np.uint64(RING[(i + 1) % 3][0]) + (number & np.uint64(31)))
            mine = (number >> np.uint64(5) == i) & np.where(second == 0, number & np.uint64(31) == 0, second == left_out)
            here |= (start == i) & mine
        close = here & (np.bitwise_count(differing) <= MAX_BITS)
        left.append(at[close])
        right.append(at[close] + step)
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect the same fingerprints."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        x, y = find(x), find(y)
        root[max(x, y)] = min(x, y)
    pairs = np.array([(x, find(x)) for x in list(root) if root[x] != x], dtype=np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def links(distinct: DataFrame) -> DataFrame:
    """``a`` and ``b``: links that connect all fingerprints (column ``fp``, distinct) within two bits of each other."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None  # the last key's rows, since more may follow
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch])
            keys, bits = rows["key"].to_numpy(), rows["fp"].to_numpy()
            end = int(np.argmax(keys == keys[-1]))
            rest = rows.iloc[end:]
            yield found(keys[:end], bits[:end])
        if rest is not None:
            yield found(rest["key"].to_numpy(), rest["fp"].to_numpy())

    def found(keys: np.ndarray, bits: np.ndarray) -> pd.DataFrame:
        left, right = _close_pairs(keys.view(np.uint64), bits.view(np.uint64))
        a, b = _forest(bits[left], bits[right])
        return pd.DataFrame({"a": a, "b": b})

    filed = distinct.select("fp", F.explode(ring_keys(F.col("fp"))).alias("key"))
    return filed.repartition("key").sortWithinPartitions("key").mapInPandas(compare, "a long, b long")


def groups(fingerprints: DataFrame) -> DataFrame:
    """``fp``, ``root`` and ``component_id`` of every fingerprint, from rows of ``doc_id`` and ``fp``.

    ``root``, the smallest fingerprint in reach, names the group;
    ``component_id`` is the smallest ``doc_id`` that links reach; it is NULL
    only for a group in which every id is NULL.
    """
    distinct = saved(fingerprints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = components(links(distinct.select("fp"))).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(smallest, "root").select("fp", "root", "component_id")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row of ``docs``.

    Texts without words have fingerprint zero and are linked like others;
    repeated rows share a group; other columns are left out.
    """
    fingerprints = saved(docs.select("doc_id", fingerprint(F.col("text")).alias("fp")))
    return fingerprints.join(groups(fingerprints), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one(docs: DataFrame) -> DataFrame:
    """One document of each group, with all its columns: the one with the smallest id, NULL last."""
    # Id and text together name a row, so copies of one text don't meet in one task.
    row = F.xxhash64("doc_id", "text").alias("_row")
    fingerprints = saved(docs.select("doc_id", fingerprint(F.col("text")).alias("fp"), row))
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "fp", "_row")).alias("kept")
    kept = fingerprints.join(groups(fingerprints), "fp").groupBy("root").agg(smallest).select("kept._row")
    return docs.withColumn("_row", row).join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
