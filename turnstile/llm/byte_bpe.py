"""Byte-level BPE: texts to token ids and back.

A text is cut by the split pattern, and the ranked merges are folded over the
bytes of each distinct piece once; the rows of a batch then look their pieces
up. The rank map has a fixed size and travels with the task. Decoding
concatenates the bytes that the ids stand for.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from array import array
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.merges import NEVER, merge

# The split pattern that the rank files were made for.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
# Distinct pieces that a worker remembers; beyond it starts afresh, which costs time but changes nothing.
REMEMBERED = 600_000


class Codec:
    """Encoder and decoder for one rank file, given as its bytes."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(SPLIT).findall
        self.known: dict[str, bytes] = {}

    def _fold(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.ranks.get(data)
        if whole is not None:
            parts = [data]
        else:
            rank_of = self.ranks.get
            parts = merge([data[i : i + 1] for i in range(len(data))], lambda a, b: rank_of(a + b, NEVER))
        return array("I", [self.ranks[part] for part in parts]).tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        pieces = self.split(text)
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        for piece in set(pieces).difference(known):
            known[piece] = self._fold(piece)
        return b"".join(map(known.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@functools.lru_cache(maxsize=2)
def codec(rank_file: bytes) -> Codec:
    return Codec(rank_file)


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encoded(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``doc_id`` and the ``ids`` (little-endian unsigned 32-bit) of every text, one row for each row of ``docs``.

    A NULL or empty text has no ids. Other columns are left out.
    """

    @F.pandas_udf("binary")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = codec(rank_file).encode
        for batch in texts:
            yield pd.Series([encode(text) if text else b"" for text in batch], dtype=object)

    return docs.select("doc_id", ids("text").alias("ids"))


def decoded(tokens: DataFrame, rank_file: bytes) -> DataFrame:
    """``doc_id`` and the UTF-8 ``text`` that the ``ids`` of each row stand for."""

    @F.pandas_udf("binary")
    def text(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decode = codec(rank_file).decode
        for batch in ids:
            yield pd.Series([decode(x or b"") for x in batch], dtype=object)

    return tokens.select("doc_id", text("ids").alias("text"))


def round_trip(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Encode every text and decode the ids: ``doc_id``, ``n_tokens`` and the SHA-256 of the ids and of the decoded bytes.

    Both directions run in one pass, so the ids themselves never leave the
    task. NULL and empty texts have no tokens.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        both = codec(rank_file)
        for batch in texts:
            rows = []
            for text in batch:
                ids = both.encode(text or "")
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(both.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("r")).select("doc_id", "r.*")
