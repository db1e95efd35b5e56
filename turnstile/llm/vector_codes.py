"""Compressing vectors to short codes (product quantization) with exact integer arithmetic.

Every vector is cut into equal parts, and each part is replaced by the number
of the nearest entry in that position's codebook. Entries start as the parts of
the first vectors and move to the mean of their parts in a few rounds.

Components are scaled to integers, so results are the same on every machine
and in every order. Distances need dot products, and fast matrix products work
in floating point, which is exact only below 2^53. The integers are therefore
split into limbs that are small enough, limb products are computed in floating
point, and their sum is put together in 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.llm.work import saved

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
LIMB_BITS = 16
# Components beyond this many bits could overflow a squared distance in 64-bit integers.
LARGEST_BITS = 28


def limbs(numbers: np.ndarray) -> list[np.ndarray]:
    """Limbs of signed integers, lowest first; only the last one carries the sign."""
    found = []
    while numbers.min(initial=0) < -(1 << LIMB_BITS - 1) or numbers.max(initial=0) >= 1 << LIMB_BITS - 1:
        found.append((numbers & ((1 << LIMB_BITS) - 1)).astype(np.float64))
        numbers = numbers >> LIMB_BITS
    return [*found, numbers.astype(np.float64)]


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` of integer matrices, exactly: limb products stay below 2^53 for up to 2^21 columns."""
    total = np.zeros((len(left), len(right)), dtype=np.int64)
    for i, a in enumerate(limbs(left)):
        for j, b in enumerate(limbs(right)):
            total += (a @ b.T).astype(np.int64) << LIMB_BITS * (i + j)
    return total


def nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the first nearest entry and its squared distance."""
    distances = (codebook**2).sum(axis=1) - 2 * exact_products(parts, codebook)
    chosen = distances.argmin(axis=1)
    return chosen, distances[np.arange(len(parts)), chosen] + (parts**2).sum(axis=1)


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows whose ``vector`` has no NULL, infinite or not-a-number component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(vector).isNotNull() & ~bad)


def scaled(column: pa.Array, width: int) -> np.ndarray:
    """A column of vectors as a matrix of integers."""
    numbers = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if numbers.size and np.abs(numbers).max() >= 1 << LARGEST_BITS:
        raise ValueError(f"vector components must stay below {(1 << LARGEST_BITS) // SCALE}")
    return numbers.astype(np.int64).reshape(-1, width)


def _assign(batch: pa.RecordBatch, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The batch's parts (row, position, component), their entries and their squared distances."""
    positions, _, width = codebooks.shape
    parts = scaled(batch.column("vector"), positions * width).reshape(-1, positions, width)
    found = [nearest(parts[:, p], codebooks[p]) for p in range(positions)]
    return parts, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _moved(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry at the mean of its parts, rounded down."""
    positions, entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, chosen, _ = _assign(batch, codebooks)
            cells = np.zeros((positions * entries, width + 1), dtype=np.int64)
            which = (chosen + np.arange(positions) * entries).ravel()
            np.add.at(cells, which, np.concatenate([parts.reshape(-1, width), np.ones((which.size, 1), np.int64)], axis=1))
            used = np.flatnonzero(cells[:, -1])
            total = pa.array(list(cells[used]), pa.list_(pa.int64()))
            yield pa.record_batch([pa.array(used), total], names=["cell", "total"])

    # One row for each entry reaches the driver, however many vectors there are.
    added = [F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(width + 1)]
    moved = codebooks.copy().reshape(-1, width)
    for row in rows.select("vector").mapInArrow(sums, "cell long, total array<long>").groupBy("cell").agg(*added).collect():
        *total, count = (int(x) for x in row[1:])
        moved[row["cell"]] = [x // count for x in total]
    return moved.reshape(codebooks.shape)


def train(vectors: DataFrame, key: str, vector: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as integers (position, entry, component), learned from all rows of ``vectors``.

    They start from the rows with the smallest ``key``, equal keys in the order
    of their vectors; with fewer rows than ``entries`` each row is an entry.
    The result is empty for an empty table.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    first = [row["vector"] for row in rows.orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).collect()]
    if not first:
        return np.zeros((parts, 0, 0), dtype=np.int64)
    if len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} components can't be cut into {parts} equal parts")
    start = scaled(pa.array(first, pa.list_(pa.float64())), len(first[0]))
    codebooks = np.ascontiguousarray(start.reshape(len(first), parts, -1).transpose(1, 0, 2))
    for _ in range(rounds):
        codebooks = _moved(rows, codebooks)
    return codebooks


def encode(vectors: DataFrame, vector: str, codebooks: np.ndarray) -> DataFrame:
    """``vectors`` without the column ``vector``, but with ``code`` (one byte for each part) and ``error``.

    ``error`` is the squared distance between the scaled vector and what its
    code stands for. Columns of ``vectors`` with these two names are replaced.
    """
    kept = [name for name in vectors.columns if name not in (vector, "code", "error")]
    rows = vectors.select(F.struct(*kept).alias("row"), F.col(vector).alias("vector"))

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, chosen, distances = _assign(batch, codebooks)
            code = pa.array([x.tobytes() for x in chosen.astype(np.uint8)], pa.binary())
            yield pa.record_batch([batch.column("row"), code, pa.array(distances.sum(axis=1))], names=["row", "code", "error"])

    schema = T.StructType([rows.schema["row"]]).add("code", "binary").add("error", "long")
    return (rows if codebooks.size else rows.limit(0)).mapInArrow(codes, schema).select("row.*", "code", "error")


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' components as decimal numbers, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, key: str, vector: str, label: str) -> tuple[DataFrame, np.ndarray]:
    """``key``, ``code``, ``error`` and ``label_error`` of every usable row, and the codebooks.

    ``label_error`` adds up ``error`` over all rows with an equal label, NULL
    labels together. Components must stay below a million in size. Rows whose vector is NULL or has a NULL, infinite or
    not-a-number component are left out; repeated rows are coded alike; an
    empty table gives an empty result. Vectors must have equal lengths.
    """
    good = usable(vectors, vector)
    codebooks = train(good, key, vector)
    rows = good.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    coded = saved(encode(rows, "vector", codebooks))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("key").alias(key), "code", "error", "label_error"
    ), codebooks
