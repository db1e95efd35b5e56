"""Which tokens of two tokenizers stand for the same text.

A text is encoded twice: by a byte-level vocabulary (A) and by a vocabulary of
word pieces (B). Wherever tokens of both end at the same byte, the text is cut,
and the tokens between two cuts form a group. Tokens of a group are linked, and
a link is the more trustworthy the more documents hold its pair of ids.

Most groups are one A token and one B token with the same bytes. For these the
B id follows from the A id by an identity map made once from the vocabularies,
so their documents are counted in vectors as long as the vocabulary. Only the
pairs of other groups are sent around to be counted.

No token of either vocabulary goes on from a character that isn't blank into a
space. Texts are therefore cut there first, and each distinct segment of a
block of texts is encoded and aligned once.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.byte_bpe import RANK_FILE, SPLIT
from turnstile.llm.messages import pack, pack_sorted, spans, unpack, unpack_sorted
from turnstile.llm.work import saved

PIECE_FILE = "piece_bpe_32k.model"
BLOCK_BYTES = 6_000_000
CUTS = re.compile(r"(?<=\S) ")
BLANK_AND_SPACE = [chr(i) + " " for i in range(0x3001) if chr(i).isspace()]
# Segments encoded in one go.
RUN = 200
# Spreads pair codes over all 64 bits; the inverse gets them back.
SPREAD = 0x9E3779B97F4A7C15
GATHER = pow(SPREAD, -1, 1 << 64)


class Vocabularies:
    """Both vocabularies, given as the bytes of their files."""

    def __init__(self, rank_file: bytes, piece_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.encode_a = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_file)
        self.size_a, self.size_b = max(ranks.values()) + 1, self.pieces.get_piece_size()
        self.bytes_b = [self._piece_bytes(i) for i in range(self.size_b)]
        self.length_b = np.array([len(x) for x in self.bytes_b])
        self.length_a = np.zeros(self.size_a, dtype=np.int64)
        self.same = np.full(self.size_a, -1, dtype=np.int64)
        # Whole pieces go before bytes that stand for themselves.
        by_bytes = {self.bytes_b[i]: i for i in sorted(range(self.size_b), key=lambda i: (not self.pieces.is_byte(i), -i))}
        for token, rank in ranks.items():
            self.length_a[rank] = len(token)
            self.same[rank] = by_bytes.get(token, -1)
        # Every id as text with what follows it: inside a group, and at the end of the group's A or B tokens.
        marks = [(self.size_a, ","), (self.size_a, "|"), (self.size_b, ","), (self.size_b, ";")]
        self.written = np.array([f"{i}{mark}" for size, mark in marks for i in range(size)], dtype=object)
        self.widths = np.array([len(x) for x in self.written])

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, segments: list[str]) -> tuple[list[int], list[int], list[bool]]:
        """A and B ids of all segments, and for each whether B gives back its bytes; without ids where it doesn't.

        The segments are encoded as one text, and only if that fails in halves.
        """
        text = " ".join(segments)
        # The library puts a space before a text, but not before an empty one.
        b = self.pieces.encode(text) or [self.pieces.piece_to_id("▁")]
        if b"".join([self.bytes_b[i] for i in b]) == f" {text}".encode():
            return self.encode_a(f" {text}"), b, [True] * len(segments)
        if len(segments) == 1:
            return [], [], [False]
        half = len(segments) // 2
        return tuple(x + y for x, y in zip(self.encode(segments[:half]), self.encode(segments[half:])))


@functools.lru_cache(maxsize=1)
def vocabularies(rank_file: bytes, piece_file: bytes) -> Vocabularies:
    return Vocabularies(rank_file, piece_file)


def _distinct(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of each group with how often they occur: ids, numbers, and each group's first place and size."""
    keys, times = np.unique(groups << 32 | ids, return_counts=True)
    _, first, size = np.unique(keys >> 32, return_index=True, return_counts=True)
    return keys & 0xFFFFFFFF, times, first, size


def segments_of(text: str) -> list[str]:
    """A text, with a space put before it, cut before each space that follows no blank; without these spaces."""
    runs = text.startswith(" ") or any(pair in text for pair in BLANK_AND_SPACE)
    return CUTS.split(text) if runs else text.split(" ")


class Segments:
    """Distinct segments, aligned: counts, groups as text, and the linked pairs of ids with how often each is linked."""

    def __init__(self, both: Vocabularies, segments: list[str]):
        # What ends in a blank would run into the next segment.
        blank_end = [not x or x[-1].isspace() for x in segments]
        closed = [i for i, blank in enumerate(blank_end) if not blank]
        runs = [closed[i : i + RUN] for i in range(0, len(closed), RUN)] + [[i] for i, blank in enumerate(blank_end) if blank]
        encoded = [both.encode([segments[i] for i in run]) for run in runs]
        a, b = (np.array([i for x in encoded for i in x[k]], dtype=np.int64) for k in (0, 1))
        good = [ok for x in encoded for ok in x[2]]
        self.bad = {i for i, ok in zip((i for run in runs for i in run), good) if not ok}
        used = np.array([i for run in runs for i in run if i not in self.bad], dtype=np.int64)
        self.used, self.both = used, both
        self.counts = np.zeros((len(segments), 3), dtype=np.int64)
        ends = np.cumsum([1 + len(segments[i].encode()) for i in used])
        ends_a, ends_b = np.cumsum(both.length_a[a]), np.cumsum(both.length_b[b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        # The group of each token and the segment of each group.
        self.a, self.of_a, self.b, self.of_b = a, np.searchsorted(cuts, ends_a), b, np.searchsorted(cuts, ends_b)
        self.of_cut = np.searchsorted(ends, cuts)
        each = [np.bincount(x, minlength=len(used)) for x in (self.of_cut[self.of_a], self.of_cut[self.of_b], self.of_cut)]
        self.counts[used] = np.stack(each, axis=1)

    def groups(self) -> list[str]:
        """The groups of each segment as text."""
        both, found = self.both, [""] * len(self.counts)
        last_a, last_b = (np.diff(x, append=-1) != 0 for x in (self.of_a, self.of_b))
        marked = np.concatenate([self.a + last_a * both.size_a, self.b + 2 * both.size_a + last_b * both.size_b])
        marked = marked[np.argsort(np.concatenate([2 * self.of_a, 2 * self.of_b + 1]), kind="stable")]
        text = "".join(both.written[marked].tolist())
        tokens = self.counts[self.used, :2].sum(axis=1)
        stops = np.append(0, np.cumsum(both.widths[marked]))[np.cumsum(tokens)].tolist()
        for i, start, stop in zip(self.used.tolist(), [0, *stops], stops):
            found[i] = text[start : stop - 1]
        return found

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Segment, pair of ids and number of links, in the order in which the segments were encoded."""
        # Ids that recur in a long group are linked once, with their number.
        ids_a, times_a, first_a, size_a = _distinct(self.of_a, self.a)
        ids_b, times_b, first_b, size_b = _distinct(self.of_b, self.b)
        links = size_a * size_b
        group = np.repeat(np.arange(len(links)), links)
        place = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
        x, y = first_a[group] + place // size_b[group], first_b[group] + place % size_b[group]
        pairs = (ids_a[x] * self.both.size_b + ids_b[y]).astype("<u4")
        return self.used[self.of_cut[group]], pairs, times_a[x] * times_b[y]

    def pairs(self) -> list[bytes]:
        """The linked pairs of ids of each segment."""
        found = [b""] * len(self.counts)
        of, pairs, _ = self.links()
        stops = 4 * np.append(np.flatnonzero(np.diff(of)) + 1, len(of))
        data = pairs.tobytes()
        for start, stop in zip([0, *stops.tolist()], stops.tolist()):
            if stop:
                found[of[start // 4]] = data[start:stop]
        return found


class Block:
    """The texts of a block as numbers of distinct segments. A text that B can't give back has none."""

    def __init__(self, both: Vocabularies, texts: pd.Series):
        number: dict[str, int] = defaultdict(lambda: len(number))
        self.texts = [list(map(number.__getitem__, segments_of(text))) if text else [] for text in texts]
        self.segments = Segments(both, list(number))
        if self.segments.bad:
            self.texts = [[] if self.segments.bad.intersection(text) else text for text in self.texts]


def _irregular(both: Vocabularies, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs the identity map doesn't give, in the order of their keys, and these keys."""
    places = np.flatnonzero(both.same[pairs // both.size_b] != pairs % both.size_b)
    keys = pairs[places].astype(np.uint64) * np.uint64(SPREAD)
    order = np.argsort(keys)
    return places[order], keys[order]


def read_vocabularies(folder: str | None = None) -> tuple[bytes, bytes]:
    """Both vocabulary files of ``folder``, by default the one that TOKENIZER_DIR names."""
    files = []
    for name in (RANK_FILE, PIECE_FILE):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())
    return files[0], files[1]


def align(docs: DataFrame, rank_file: bytes, piece_file: bytes) -> DataFrame:
    """``doc_id``, ``groups`` and counts for every row of ``docs``.

    ``groups`` lists the ids of each group as ``a1,a2|b1;a3|b2,b3``. ``n_a``,
    ``n_b`` and ``n_groups`` count tokens and groups; ``n_links`` counts the
    pairs of an A and a B token in one group. ``count_sum`` adds up, over these
    links, how many documents hold the link's pair of ids, and ``n_best``
    counts the links whose pair no other pair of the same A id exceeds.

    NULL and empty texts have no tokens, and neither have texts that B can't
    give back byte by byte: ``groups`` is then empty and all counts are 0.
    Repeated rows count as documents of their own, an empty table gives an
    empty result, and other columns of ``docs`` are left out.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))
    size_a = vocabularies(rank_file, piece_file).size_a

    def ask(texts: pd.DataFrame) -> pd.DataFrame:
        both = vocabularies(rank_file, piece_file)
        block = Block(both, texts["text"])
        of = block.segments.pairs()
        held = [np.unique(np.frombuffer(b"".join([of[i] for i in set(text)]), "<u4")) for text in block.texts]
        pairs, documents = np.unique(np.concatenate(held), return_counts=True)
        irregular, keys = _irregular(both, pairs)
        regular = np.delete(np.arange(len(pairs)), irregular)
        vector = np.bincount(pairs[regular] // both.size_b, documents[regular], size_a).astype(np.int64)
        counts = documents[irregular].astype("<u4")
        rows = [(shelf, pack_sorted(keys[i:j]), pack(counts[i:j]), None) for shelf, i, j in spans(keys, blocks)]
        sent = pd.DataFrame([*rows, (-1, None, None, vector)], columns=["shelf", "keys", "counts", "by_id"])
        return sent.assign(block=texts["block"].iloc[0])

    def add_up(asked: pd.DataFrame) -> pd.DataFrame:
        keys = [unpack_sorted(x) for x in asked["keys"]]
        found, place = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(place, np.concatenate([unpack(x, "<u4") for x in asked["counts"]])).astype(np.int64)
        most = np.zeros(size_a, dtype=np.int64)
        np.maximum.at(most, (found * np.uint64(GATHER)).astype(np.int64) // vocabularies(rank_file, piece_file).size_b, sums)
        sent = [pack(x) for x in np.split(sums[place], np.cumsum([len(x) for x in keys])[:-1])]
        answers = [*zip(asked["block"], asked["shelf"], sent, [None] * len(sent)), (-1, -1, None, most)]
        return pd.DataFrame(answers, columns=["block", "shelf", "sums", "by_id"])

    # Repeated asking would encode all texts again; the messages are much smaller.
    asked = saved(dealt.groupBy("block").applyInPandas(ask, "block long, shelf long, keys binary, counts binary, by_id array<long>"))
    answers = saved(
        asked.where("shelf >= 0").groupBy("shelf").applyInPandas(add_up, "block long, shelf long, sums binary, by_id array<long>")
    )

    def vector(rows: DataFrame, total) -> np.ndarray:
        """Totals for each A id: as many numbers as the vocabulary has, whatever the corpus."""
        found = np.zeros(size_a, dtype=np.int64)
        for i, n in rows.select(F.posexplode("by_id").alias("id", "n")).groupBy("id").agg(total("n")).collect():
            found[i] = n
        return found

    regular = vector(asked.where("shelf < 0"), F.sum)
    most = np.maximum(regular, vector(answers.where("shelf < 0"), F.max))
    counted = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def weigh(texts: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        both = vocabularies(rank_file, piece_file)
        block = Block(both, texts["text"])
        found = block.segments
        # Segments of texts that count for nothing were not asked for.
        asked_for = np.zeros(len(found.counts), dtype=bool)
        for text in block.texts:
            asked_for[text] = True
        of, pairs, times = found.links()
        of, pairs, times = (x[asked_for[of]] for x in (of, pairs, times))
        pairs, place = np.unique(pairs, return_inverse=True)
        counts = regular[pairs // both.size_b]
        irregular, _ = _irregular(both, pairs)
        counts[irregular] = np.concatenate([np.zeros(0, "<i8"), *[unpack(x, "<i8") for x in told.sort_values("shelf")["sums"]]])
        best = counts == most[pairs // both.size_b]
        sums = [np.bincount(of, x, len(asked_for)) for x in (times, times * best[place], times * counts[place])]
        totals = np.concatenate([found.counts, np.stack(sums, axis=1).astype(np.int64)], axis=1)
        groups = found.groups()
        result = pd.DataFrame([totals[np.array(text, dtype=np.int64)].sum(axis=0) for text in block.texts], columns=counted)
        result["groups"] = [";".join([groups[i] for i in text]) for text in block.texts]
        return result.assign(doc_id=texts["doc_id"].to_numpy())

    schema = "doc_id long, groups string, " + ", ".join(f"{name} long" for name in counted)
    return dealt.groupBy("block").cogroup(answers.where("block >= 0").groupBy("block")).applyInPandas(weigh, schema)
