"""Token alignment, the shingle join and vector codes against plain loops."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from turnstile.llm import alignment, shingle_join, vector_codes


@pytest.fixture(scope="module")
def strange_docs(spark, odd_docs):
    """Odd documents beside random strings of letters, blanks and marks that tokenizers treat in special ways."""
    draw = random.Random(8)
    marks = [*" " * 9, *"abst'\n\t\r\x0b\x1c\x85\xa0​　.,-½é漢字🙂▁", "<|endoftext|>", "</s>", "<0x41>", "the ", "xxxxxxxx", "\0"]
    rows = [(1000 + i, "".join(draw.choices(marks, k=draw.randint(1, 30)))) for i in range(400)]
    return odd_docs.select("doc_id", "text").union(spark.createDataFrame([*rows, (2000, "z" * 20_000)], "doc_id long, text string"))


def linked_tokens(text: str, a_tokens: list[tuple[int, int]], b_tokens: list[tuple[int, int]]) -> list[tuple[list[int], list[int]]]:
    """Groups of ids from (id, length in bytes) of both tokenizations, cut where sums of lengths agree."""
    ends_a = np.cumsum([n for _, n in a_tokens]).tolist()
    ends_b = np.cumsum([n for _, n in b_tokens]).tolist()
    cuts = sorted(set(ends_a) & set(ends_b))
    groups = []
    for start, end in zip([0, *cuts], cuts):
        groups.append((
            [i for (i, _), e in zip(a_tokens, ends_a) if start < e <= end], [i for (i, _), e in zip(b_tokens, ends_b) if start < e <= end]
        ))
    return groups


def test_alignment_equals_a_plain_count(strange_docs, no_docs, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 30_000)
    folder = os.environ["TOKENIZER_DIR"]
    a_words = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_words.encode_special_tokens = True
    b_words = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letter_of = {b: chr(b) for b in letters} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in letters)}
    byte_of = {letter: b for b, letter in letter_of.items()}

    def tokens(text: str) -> list[tuple[list[int], list[int]]]:
        a = [(i, bytes(byte_of[c] for c in a_words.id_to_token(i))) for i in a_words.encode(" " + text, add_special_tokens=False).ids]
        b = []
        for i in b_words.encode(text):
            piece = b_words.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if b_words.is_byte(i) else piece.replace("▁", " ").encode()))
        whole = (" " + text).encode()
        if not text or whole != b"".join(x for _, x in a) or whole != b"".join(x for _, x in b):
            return []
        return linked_tokens(text, [(i, len(x)) for i, x in a], [(i, len(x)) for i, x in b])

    aligned = [(row["doc_id"], tokens(row["text"] or "")) for row in strange_docs.collect()]
    held = Counter(pair for _, groups in aligned for pair in {(x, y) for a, b in groups for x in a for y in b})
    most: dict[int, int] = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    want = Counter()
    for i, groups in aligned:
        links = Counter((x, y) for a, b in groups for x in a for y in b)
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        best = sum(n for pair, n in links.items() if held[pair] == most[pair[0]])
        want[(
            i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), links.total(), best,
            sum(n * held[pair] for pair, n in links.items()), hashlib.sha256(text.encode()).hexdigest(),
        )] += 1
    rows = alignment.align(strange_docs, *alignment.read_vocabularies()).collect()
    counts = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    assert Counter((*(r[c] for c in counts), hashlib.sha256(r["groups"].encode()).hexdigest()) for r in rows) == want
    assert alignment.align(no_docs, *alignment.read_vocabularies()).count() == 0


def edited(text: str, draw: random.Random, changes: int) -> str:
    words = text.split()
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"w{draw.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def copies(spark, odd_docs):
    """Chains and stars of edited copies, documents around one shared passage, and texts of few words."""
    draw = random.Random(4)
    vocabulary = [f"v{i}" for i in range(3000)]
    texts = []
    for length in (8, 30, 90, 300):
        for changes in (1, 2, 5):
            text = " ".join(draw.choices(vocabulary, k=length))
            texts += [edited(text, draw, changes) for _ in range(12)]
            for _ in range(8):
                texts.append(text := edited(text, draw, changes))
    passage = " ".join(draw.choices(vocabulary, k=60))
    texts += [f"{passage} {' '.join(draw.choices(vocabulary, k=draw.randint(0, 60)))}" for _ in range(80)]
    texts += ["one two", "One  TWO", "one two three four", "one two three", " "]
    rows = [(3000 + i, text) for i, text in enumerate(texts)]
    return odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string")).repartition(7)


def test_similar_documents_equal_all_pairs(copies, no_docs, monkeypatch):
    monkeypatch.setattr(shingle_join, "SHELF_SHINGLES", 5000)

    def shingle_set(text: str) -> frozenset:
        words = text.encode().lower().split()
        return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()

    docs = [(row["doc_id"], shingle_set(row["text"] or "")) for row in copies.collect()]
    sets = list({s for _, s in docs if s})
    group = {s: s for s in sets}

    def find(s: frozenset) -> frozenset:
        while group[s] is not s:
            s = group[s]
        return s

    for i, x in enumerate(sets):
        for y in sets[:i]:
            common = len(x & y)
            if 100 * common >= 80 * (len(x) + len(y) - common) and find(x) is not find(y):
                group[find(x)] = find(y)
    smallest: dict = {}
    for i, s in docs:
        if s and i is not None:
            smallest[find(s)] = min(i, smallest.get(find(s), i))
    want = Counter((i, len(s), smallest.get(find(s)) if s else i) for i, s in docs)
    rows = shingle_join.similar_documents(copies).collect()
    assert Counter(map(tuple, rows)) == want
    assert len({r["component_id"] for r in rows}) < len(sets) - 50
    assert shingle_join.similar_documents(no_docs).count() == 0


def plain_codes(rows: list[tuple], parts: int = 16) -> tuple[dict, list]:
    """Codes and errors by key and the codebooks, with Python's own integers."""
    good = sorted((key, [int(np.floor(256 * float(x))) for x in vector]) for key, vector in rows)
    width = len(good[0][1]) // parts
    cut = {key: [v[p * width : (p + 1) * width] for p in range(parts)] for key, v in good}
    books = [[cut[key][p] for key, _ in good[:64]] for p in range(parts)]

    def closest(part: list[int], book: list[list[int]]) -> tuple[int, int]:
        distance, entry = min((sum((x - y) ** 2 for x, y in zip(part, entry)), i) for i, entry in enumerate(book))
        return entry, distance

    for _ in range(2):
        for p in range(parts):
            members = defaultdict(list)
            for key in cut:
                members[closest(cut[key][p], books[p])[0]].append(cut[key][p])
            for entry, held in members.items():
                books[p][entry] = [sum(column) // len(held) for column in zip(*held)]
    found = {key: [closest(part, book) for part, book in zip(cut[key], books)] for key in cut}
    return {key: (bytes(e for e, _ in x), sum(d for _, d in x)) for key, x in found.items()}, books


@pytest.mark.parametrize("size", [0.5, 900_000.0])
def test_vector_codes_equal_a_plain_loop(spark, size):
    draw = np.random.default_rng(3)
    vectors = [(i, (draw.normal(size=32).clip(-4, 4) * size / 4).tolist(), i % 5 or None) for i in range(300)]
    vectors += [(300 + i, vectors[i][1], 9) for i in range(20)]
    odd = [(900, None, 1), (901, [None] * 32, 1), (902, [float("nan")] * 32, 1), (903, [float("-inf")] + [0.0] * 31, None)]
    # The column "error" is also a name that the operator uses.
    frame = spark.createDataFrame([(*row, "x") for row in vectors + odd], "id long, v array<double>, kind long, error string")
    coded, books = vector_codes.compress(frame.repartition(5), "id", "v", "kind")
    want, plain_books = plain_codes([row[:2] for row in vectors])
    by_kind = Counter()
    for i, _, kind in vectors:
        by_kind[kind] += want[i][1]
    assert {tuple(r) for r in coded.collect()} == {(i, *want[i], by_kind[kind]) for i, _, kind in vectors}
    assert books.tolist() == plain_books


def test_vector_codes_of_few_and_no_rows(spark):
    none = spark.createDataFrame([], "id long, v array<float>, kind int")
    assert vector_codes.compress(none, "id", "v", "kind")[0].count() == 0
    few = spark.createDataFrame([(1, [0.5] * 16, 1), (1, [0.5] * 16, 1), (2, [0.25] * 16, None)], none.schema)
    rows = vector_codes.compress(few, "id", "v", "kind")[0].collect()
    assert sorted((r["id"], r["code"], r["error"]) for r in rows) == [(1, b"\0" * 16, 0)] * 2 + [(2, b"\2" * 16, 0)]


def test_limb_products_are_exact():
    draw = np.random.default_rng(1)
    a, b = draw.integers(-(1 << 28), 1 << 28, (50, 24)), draw.integers(-(1 << 28), 1 << 28, (40, 24))
    assert (vector_codes.exact_products(a, b) == a @ b.T).all()
