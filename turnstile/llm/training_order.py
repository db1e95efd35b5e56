"""Token ids on disk in training order.

Texts become one long stream of token ids, cut into sequences of equal length.
A keyed Feistel permutation gives every sequence its slot in the training
order: it maps the numbers below a power of four to themselves, and a number
that lands beyond the last slot walks on until it is inside. No shuffle list is
stored, and the slot of any sequence can be computed anywhere.

Slots are then dealt by range: each shard file holds a run of slots in order,
as records of one length. A reader seeks to ``slot % per_shard * stride``, so
training reads sequentially and resumes at any step.
"""

from __future__ import annotations

import functools
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.byte_bpe import SPLIT, Codec
from turnstile.session import new_output_path

LENGTH = 2048
PER_SHARD = 4096
END_OF_TEXT = 50256
ROUNDS = 4
# A record: the id of the document that its first token comes from (all bits set if NULL), the tokens, a line feed.
RECORD = np.dtype([("first_doc", ">i8"), ("ids", "<u2", LENGTH), ("end", "u1")])


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Slots of ``numbers``: a permutation of ``range(size)`` that ``key`` selects."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    slots = np.array(numbers, dtype=np.uint64)
    walking = np.ones(len(slots), dtype=bool)
    while walking.any():
        left, right = slots[walking] >> np.uint64(half), slots[walking] & low
        for turn in range(ROUNDS):
            mixed = (right + np.uint64((key * ROUNDS + turn + 1) & 0xFFFFFFFF)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & low)
        slots[walking] = left << np.uint64(half) | right
        walking = slots >= size
    return slots.astype(np.int64)


class Tokens:
    """Token ids of texts as 16-bit integers, an end-of-text token included."""

    def __init__(self, rank_file: bytes):
        ranks = Codec(rank_file).ranks
        self.encode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def of(self, text: str | None) -> bytes:
        return array("H", [*self.encode(text or ""), END_OF_TEXT]).tobytes()

    def length(self, text: str | None) -> int:
        return len(self.encode(text or "")) + 1


@functools.lru_cache(maxsize=1)
def tokens(rank_file: bytes) -> Tokens:
    return Tokens(rank_file)


def write_shards(docs: DataFrame, rank_file: bytes, key: int = 1) -> tuple[str, int]:
    """Write all texts of ``docs`` as shards in a new folder; returns the folder and the number of sequences.

    Each partition of ``docs`` fills whole sequences and pads its last one with
    end-of-text tokens. A first pass counts the sequences of each partition, a
    second writes them, so ``docs`` must be a stored table: if its partitions
    change in between, the job stops with an error. NULL and empty texts are a
    single end-of-text token, repeated rows are written as often as they occur,
    and an empty table has no sequences.
    """
    spark = docs.sparkSession

    @F.pandas_udf("long")
    def length(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        length_of = tokens(rank_file).length
        for batch in texts:
            yield pd.Series([length_of(text) for text in batch], dtype="int64")

    counted = docs.select(F.spark_partition_id().alias("part"), length("text").alias("n"))
    held = {r["part"]: -(-r["n"] // LENGTH) for r in counted.groupBy("part").agg(F.sum("n").alias("n")).collect()}
    first, total = {}, 0
    for part in sorted(held):
        first[part], total = total, total + held[part]
    folder = new_output_path(spark, "token_shards")
    if not total:
        return folder, 0

    def sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of, part, done = tokens(rank_file).of, TaskContext.get().partitionId(), 0
        rest, rest_doc = b"", -1
        for batch in batches:
            # Document starts within the stream tell which document each sequence begins in.
            ids = [-1 if pd.isna(x) else int(x) for x in batch["doc_id"]]
            coded = [rest, *map(of, batch["text"])]
            starts = np.cumsum([0, *map(len, coded)])[:-1]
            stream = b"".join(coded)
            count = len(stream) // (2 * LENGTH)
            yield rows(stream, count, np.array([rest_doc, *ids])[np.searchsorted(starts, np.arange(count + 1) * 2 * LENGTH, "right") - 1], first[part] + done)
            done += count
            rest = stream[count * 2 * LENGTH :]
            rest_doc = ([rest_doc, *ids])[int(np.searchsorted(starts, count * 2 * LENGTH, "right")) - 1]
        if rest:
            yield rows(rest.ljust(2 * LENGTH, b"\0"), 1, np.array([rest_doc]), first[part] + done, len(rest) // 2)
            done += 1
        if done != held.get(part, 0):
            raise RuntimeError("the partitions of docs changed between two passes; store docs as a table first")

    def rows(stream: bytes, count: int, docs_at: np.ndarray, number: int, filled: int = LENGTH) -> pd.DataFrame:
        records = np.zeros(count, dtype=RECORD)
        records["first_doc"] = docs_at[:count]
        records["ids"] = np.frombuffer(stream, "<u2", count * LENGTH).reshape(count, LENGTH)
        if count:
            records["ids"][-1, filled:] = END_OF_TEXT
        slots = permute(np.arange(number, number + count), total, key)
        return pd.DataFrame({"slot": slots, "record": [record.tobytes()[:-1] for record in records]})

    shards = -(-total // PER_SHARD)
    placed = docs.select("doc_id", "text").mapInPandas(sequences, "slot long, record binary")
    ordered = placed.repartitionById(shards, (F.col("slot") / PER_SHARD).cast("int")).sortWithinPartitions("slot")
    # The text writer puts the bytes down as they are and ends each record with a line feed.
    ordered.select(F.col("record").cast("string")).write.text(folder)
    return folder, total


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """``slot``, ``shard``, ``position`` (byte offset in the shard), ``first_doc_id`` and ``ids`` of all sequences in a folder."""
    stride = RECORD.itemsize
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    shard = F.regexp_extract("path", r"part-(\d+)", 1).cast("long")
    at = F.explode(F.sequence(F.lit(0), (F.col("length") / stride).cast("int") - 1))
    record = F.substring(F.col("content"), F.col("at") * stride + 1, F.lit(stride))
    return (
        files.where("length > 0").select(shard.alias("shard"), "content", at.alias("at"))
        .select("shard", "at", record.alias("record"))
        .select(
            (F.col("shard") * PER_SHARD + F.col("at")).alias("slot"), "shard",
            (F.col("at").cast("long") * stride).alias("position"),
            F.expr("try_cast(conv(hex(substring(record, 1, 8)), 16, 10) AS long)").alias("first_doc_id"),
            F.expr(f"substring(record, 9, {2 * LENGTH})").alias("ids"),
        )
    )
