"""Token counts from a tokenizer compiled to a finite-state transducer.

The merges of a BPE tokenizer with word ends become a deterministic transducer
that reads a word's bytes from left to right. Each arc carries the change in
the number of tokens emitted so far, so a word's count is the sum over its
path, and no token is ever built. Arcs are made when they are first needed.

What a state must know follows from a property of byte-pair encoding: of all
ways to end a prefix with a token, exactly one pairs validly with the last
token before it. So a state holds, for every place where a future token may
still begin, the last token before that place and the tokens emitted up to it.

Blanks bring the transducer back to its start state. A long text is therefore
cut into chunks whose state maps (what lies before the first blank, the count
between, what lies after the last blank) are made separately and composed by a
prefix scan.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.merges import NEVER, merge

END = "</w>"
TOKENIZER_FILE = "word_bpe_49k.json"
CHUNK = 1 << 20
# Arcs and words that a worker remembers; beyond them it starts afresh, which costs time but changes nothing.
REMEMBERED = 500_000


def _byte_letters() -> dict[int, str]:
    """The letter by which a byte-level vocabulary writes each byte: printable ones as they are, others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


def _symbols(token: str) -> list[str]:
    """A token's letters; the word end belongs to the last one."""
    if token.endswith(END) and len(token) > len(END):
        body = token[: -len(END)]
        return [*body[:-1], body[-1] + END]
    return list(token)


class Transducer:
    """Reads the letters of one word and emits how many tokens it has."""

    def __init__(self, merges: list[tuple[str, str]]):
        self.ranks = {tuple(pair): i for i, pair in enumerate(merges)}
        self.tokens = {a + b for a, b in self.ranks}
        self.beginnings = {""}
        for token in self.tokens:
            letters = _symbols(token)
            self.beginnings.update("".join(letters[:k]) for k in range(1, len(letters)))
        self.valid: dict[tuple[str | None, str], bool] = {}
        self._restart()

    def _restart(self) -> None:
        # A state lists (letters since a place, last token before it, tokens up to it less tokens so far).
        self.states: list[tuple[tuple[str, str | None, int], ...]] = [(("", None, 0),)]
        self.numbers = {self.states[0]: 0}
        self.arcs: dict[tuple[int, str], tuple[int, int]] = {}

    def _pairs(self, last: str | None, token: str) -> bool:
        """Whether the merges leave ``last`` and ``token`` side by side."""
        key = (last, token)
        if key not in self.valid:
            parts = merge(_symbols(last or "") + _symbols(token), lambda a, b: self.ranks.get((a, b), NEVER))
            self.valid[key] = parts == ([token] if last is None else [last, token])
        return self.valid[key]

    def _arc(self, state: int, letter: str) -> tuple[int, int]:
        places = [(since + letter, last, count) for since, last, count in self.states[state]]
        token, emitted = next(
            (since, count + 1)
            for since, last, count in places
            if (since == letter or since in self.tokens) and self._pairs(last, since)
        )
        rest = [(since, last, count - emitted) for since, last, count in places if since in self.beginnings]
        target = (*rest, ("", token, 0))
        if target not in self.numbers:
            self.numbers[target] = len(self.states)
            self.states.append(target)
        self.arcs[state, letter] = arc = (self.numbers[target], emitted)
        return arc

    def count(self, letters: list[str]) -> int:
        if len(self.arcs) > REMEMBERED:
            self._restart()
            self.valid.clear()
        arcs, state, total = self.arcs, 0, 0
        for letter in letters:
            state, emitted = arcs.get((state, letter)) or self._arc(state, letter)
            total += emitted
        return total


@dataclass(frozen=True)
class ChunkMap:
    """What a chunk does to the count, whatever state it is entered in.

    ``head`` still depends on that state; ``tail`` is the state it leaves. A
    chunk without a blank is all head, and its ``inner`` is None.
    """

    head: str
    inner: int | None = None
    tail: str = ""


class TokenCounter:
    """Counts as the tokenizer file's own library does, without special tokens added."""

    def __init__(self, tokenizer_file: bytes):
        spec = json.loads(tokenizer_file)
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.special = [token["content"] for token in spec["added_tokens"]]
        merges = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in spec["model"]["merges"]]
        self.transducer = Transducer(merges)
        self.letters = _byte_letters()
        self.known: dict[str, int] = {"": 0}

    def _word(self, word: str) -> int:
        total = 0
        for piece in self.split(word):
            letters = [self.letters[b] for b in piece.encode()]
            letters[-1] += END
            total += self.transducer.count(letters)
        return total

    def _words(self, words: list[str]) -> int:
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._word(word)
        return sum(map(known.__getitem__, words))

    def chunk_map(self, chunk: str) -> ChunkMap:
        words = chunk.split(" ")
        return ChunkMap(chunk) if len(words) == 1 else ChunkMap(words[0], self._words(words[1:-1]), words[-1])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks; associative, so any bracketing gives the same."""
        if a.inner is None:
            return ChunkMap(a.head + b.head, b.inner, b.tail)
        if b.inner is None:
            return ChunkMap(a.head, a.inner, a.tail + b.head)
        return ChunkMap(a.head, a.inner + self._words([a.tail + b.head]) + b.inner, b.tail)

    def _plain(self, text: str) -> int:
        # The normaliser lower-cases each letter by itself, so sigma never takes its word-end form.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().replace("\n", " ")
        maps = [self.chunk_map(text[i : i + CHUNK]) for i in range(0, len(text), CHUNK)] or [ChunkMap("")]
        while len(maps) > 1:
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        whole = maps[0]
        return self._words([whole.head, whole.tail]) + (whole.inner or 0)

    def count(self, text: str) -> int:
        """Tokens of ``text``; a special token's string in it is one token."""
        if not any(token in text for token in self.special):
            return self._plain(text)
        parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
        return sum(1 if part in self.special else self._plain(part) for part in parts)


@functools.lru_cache(maxsize=2)
def counter(tokenizer_file: bytes) -> TokenCounter:
    return TokenCounter(tokenizer_file)


def read_tokenizer(folder: str | None = None) -> bytes:
    """The tokenizer file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        return file.read()


def count_tokens(docs: DataFrame, tokenizer_file: bytes) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text, one row for each row of ``docs``.

    A NULL text counts as an empty one, which has no tokens. Other columns are left out.
    """

    @F.pandas_udf("long")
    def n_tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = counter(tokenizer_file).count
        for batch in texts:
            yield pd.Series([count(text) if text else 0 for text in batch], dtype="int64")

    return docs.select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), n_tokens("text").alias("n_tokens")
    )
