"""Token counts, byte-level BPE and training shards against the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from turnstile.llm import byte_bpe, token_counts, training_order


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding(
        "ranks", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.Codec(ranks).ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def word_tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE))


def test_counts_equal_the_library(odd_docs, texts, word_tokenizer):
    rows = token_counts.count_tokens(odd_docs, token_counts.read_tokenizer()).collect()
    want = Counter(
        (i, len(text.encode()), len(word_tokenizer.encode(text, add_special_tokens=False).ids)) for i, text in texts
    )
    assert Counter(map(tuple, rows)) == want


COUNTER = token_counts.TokenCounter(token_counts.read_tokenizer())


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet="abehilnorstuv '.,!1É\n\x1dß中🙂", max_size=60), chunk=st.integers(1, 9))
def test_chunks_compose_to_the_whole(text, chunk):
    whole = COUNTER.count(text)
    plain = text.replace("\n", " ").lower()
    maps = [COUNTER.chunk_map(plain[i : i + chunk]) for i in range(0, len(plain), chunk)] or [token_counts.ChunkMap("")]
    left = maps[0]
    for part in maps[1:]:
        left = COUNTER.compose(left, part)
    assert whole == COUNTER._words([left.head, left.tail]) + (left.inner or 0)


def test_ids_and_round_trip_equal_the_library(odd_docs, texts, ranks, reference):
    rows = byte_bpe.round_trip(odd_docs, ranks).collect()
    want = Counter()
    for i, text in texts:
        ids = np.array(reference(text), dtype="<u4")
        want[i, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, rows)) == want


def test_decoding_gives_the_texts_back(odd_docs, texts, ranks):
    back = byte_bpe.decoded(byte_bpe.encoded(odd_docs, ranks), ranks).collect()
    assert Counter((r["doc_id"], bytes(r["text"]).decode()) for r in back) == Counter(texts)


@settings(max_examples=200, deadline=None)
@given(text=st.text(alphabet="abc th\n\t'sé🙂", max_size=200))
def test_long_and_short_merges_agree(text):
    from turnstile.llm import merges

    codec = byte_bpe.codec(byte_bpe.read_ranks())
    data = text.encode()
    rank = lambda a, b: codec.ranks.get(a + b, merges.NEVER)
    symbols = [data[i : i + 1] for i in range(len(data))]
    assert merges._merge_short(list(symbols), rank) == merges._merge_long(list(symbols), rank)


@pytest.mark.parametrize("size", [1, 2, 3, 5, 64, 1000, 4097])
def test_slots_are_a_permutation(size):
    slots = training_order.permute(np.arange(size), size, key=9)
    assert sorted(slots) == list(range(size))
    if size > 100:
        assert list(slots) != list(training_order.permute(np.arange(size), size, key=10))


def test_shards_hold_every_token_once(spark, odd_docs, texts, ranks, reference, scratch, monkeypatch):
    monkeypatch.setattr(training_order, "PER_SHARD", 4)
    odd_docs.write.parquet(scratch + "/docs")
    folder, total = training_order.write_shards(spark.read.parquet(scratch + "/docs"), ranks, key=5)
    rows = {r["slot"]: r for r in training_order.read_shards(spark, folder).collect()}
    assert sorted(rows) == list(range(total)) and total > 8
    stored = Counter()
    for r in rows.values():
        assert (r["shard"], r["position"]) == (r["slot"] // 4, r["slot"] % 4 * training_order.RECORD.itemsize)
        stored.update(np.frombuffer(r["ids"], "<u2").tolist())
    want = Counter(x for _, text in texts for x in reference(text))
    end = training_order.END_OF_TEXT
    assert stored.pop(end) >= len(texts)
    assert stored == want


def test_empty_tables(no_docs, ranks):
    assert token_counts.count_tokens(no_docs, token_counts.read_tokenizer()).count() == 0
    assert byte_bpe.round_trip(no_docs, ranks).count() == 0
    assert training_order.write_shards(no_docs, ranks)[1] == 0
    assert token_counts.count_tokens(no_docs, token_counts.read_tokenizer()).agg(F.sum("n_tokens")).first()[0] is None
