"""Small made-up documents with odd rows."""

from __future__ import annotations

import random

import pytest

WORDS = "the a river stone runs over cold moss And light falls on OLD glass, every morning; nobody counts çà été".split(" ")


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """NULLs in every column, empty and long texts, repeated rows, ids and texts, odd blanks, and clashing extra columns."""
    rows = [(i, prose(i % 30, 5 + 7 * i), f"s{i % 4}", i, "x") for i in range(60)]
    rows += [
        (100, None, "s1", None, None), (101, "", "s1", 0, None), (None, prose(1, 40), "s2", 1, "y"), (None, None, None, None, None),
        (7, prose(7, 54), "s3", 7, "x"), (7, prose(7, 54), "s3", 7, "x"), (8, "another text under an old id", None, 1, "x"),
        (102, " \t\n\x0b\f\r ", "s0", 1, "x"), (103, "x" * 5000, "s0", 1, "x"), (104, prose(5, 6000), "s0", 1, "x"),
        (105, "it's 12½ °C  🙂\n\n\u0085 é ΣΑΣ <|endoftext|> end", "s0", 1, "x"), (106, "word", "", 1, "x"),
    ]
    # score, size and fp are also names that the operators use.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score long, fp string").repartition(5)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")


@pytest.fixture(scope="session")
def texts(odd_docs):
    """(doc_id, text) of every row, NULL texts as empty ones."""
    return [(row["doc_id"], row["text"] or "") for row in odd_docs.collect()]
