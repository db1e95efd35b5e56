"""Documents that share most of their word shingles: an exact Jaccard join.

A document is the set of its five-word shingles. Two documents are linked when
their sets' intersection is at least 80 % of their union, and links chain into
groups.

Under any one order of all shingles, two such sets share a shingle among the
first fifth of both. A pair becomes a candidate only if it does so under
several different orders. Each order starts with the shingles that the fewest
documents hold, so a passage found everywhere comes last and brings nobody
together, and a shingle held by one document alone never leaves the counting.
The orders differ in how they arrange shingles held about equally often.

Copies are one set. A large group of near copies isn't compared pair by pair
either: each list of documents that share a shingle is first compared with one
of its members, and afterwards only documents that are still in different
groups are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.components import components
from turnstile.llm.messages import pack, pack_sorted, spans, unpack, unpack_sorted
from turnstile.llm.work import saved

SHINGLE = 5
PERCENT = 80
# Shingles whose documents are counted in one place, on average.
SHELF_SHINGLES = 1_000_000
# One odd factor for each order of the shingles.
ORDERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
EMPTY = 0


def shingles(text: str | None) -> np.ndarray:
    """Hashes of a text's distinct shingles, sorted. A text with fewer words than a shingle is one shingle.

    Only A-Z are lower-cased.
    """
    words = (text or "").encode().lower().split()
    if len(words) < SHINGLE:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), len(words))] if words else [], dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    joined = np.zeros(len(words) - SHINGLE + 1, dtype=np.uint64)
    for k in range(SHINGLE):
        joined = (joined ^ (joined >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[k : k + len(joined)]
    return np.unique((joined ^ (joined >> np.uint64(32))) * np.uint64(0x94D049BB133111EB))


def name_of(found: np.ndarray) -> int:
    """A 63-bit hash of a set of shingles; EMPTY for the empty set."""
    return (xxhash.xxh3_64_intdigest(found.tobytes()) >> 1 | 1) if len(found) else EMPTY


def sets_of(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``name`` and ``n`` of every row: equal names mean equal sets, ``n`` is the set's size."""

    @F.pandas_udf("name long, n long")
    def described(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = [shingles(text) for text in batch]
            yield pd.DataFrame({"name": [name_of(x) for x in found], "n": [len(x) for x in found]}, dtype="int64")

    return docs.select("doc_id", described("text").alias("set")).select("doc_id", "set.*")


def shared_shingles(docs: DataFrame, total: int) -> DataFrame:
    """The sets that can have a partner: those of whose shingles at least ``PERCENT`` occur in another set.

    Returns ``name``, ``n``, the ``shared`` shingles, and for each order a
    column of those shared shingles that lie in the set's prefix (``prefix0``,
    ``prefix1``, ...), with ``alone``, the number of shingles that come before
    them because no other set has them. ``total`` is about the number of
    shingles in all documents.
    """
    shelves = 1 + total // SHELF_SHINGLES

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = {name_of(found): found for found in map(shingles, batch["text"].drop_duplicates())}
            sets.pop(EMPTY, None)
            if not sets:
                continue
            names, sizes = np.array(list(sets), dtype=np.uint64), np.array([len(x) for x in sets.values()])
            keys, of = np.concatenate(list(sets.values())), np.repeat(np.arange(len(names)), sizes)
            order = np.argsort(keys)
            keys, of = keys[order], of[order]
            rows = []
            for shelf, i, j in spans(keys, shelves):
                here, place = np.unique(of[i:j], return_inverse=True)
                sent = pack(names[here]), pack(sizes[here].astype("<u4")), pack(place.astype("<u4"))
                rows.append((shelf, pack_sorted(keys[i:j]), *sent))
            yield pd.DataFrame(rows, columns=["shelf", "keys", "names", "sizes", "place"])

    def count(asked: pd.DataFrame) -> pd.DataFrame:
        keys = np.concatenate([unpack_sorted(x) for x in asked["keys"]])
        places = [unpack(x, "<u4") for x in asked["place"]]
        names = np.concatenate([unpack(x, "<u8")[at] for x, at in zip(asked["names"], places)])
        sizes = np.concatenate([unpack(x, "<u4")[at] for x, at in zip(asked["sizes"], places)])
        order = np.lexsort((names, keys))
        keys, names, sizes = keys[order], names[order], sizes[order]
        # Copies in other batches were sent too.
        new = np.append(True, (keys[1:] != keys[:-1]) | (names[1:] != names[:-1]))
        keys, names, sizes = keys[new], names[new], sizes[new]
        _, place, held = np.unique(keys, return_inverse=True, return_counts=True)
        often = np.bitwise_count(_filled(held[place].astype(np.uint64))).astype(np.uint8)
        order = np.flatnonzero(often > 1)
        order = order[np.argsort(names[order])]
        keys, names, sizes, often = keys[order], names[order], sizes[order], often[order]
        # Names have a free first bit.
        rows = [
            (block, pack_sorted(names[i:j]), pack(keys[i:j]), pack(sizes[i:j]), often[i:j].tobytes())
            for block, i, j in spans(names << np.uint64(1), shelves)
        ]
        return pd.DataFrame(rows, columns=["block", "names", "keys", "sizes", "often"])

    def arrange(told: pd.DataFrame) -> pd.DataFrame:
        names = np.concatenate([unpack_sorted(x) for x in told["names"]])
        keys = np.concatenate([unpack(x, "<u8") for x in told["keys"]])
        sizes = np.concatenate([unpack(x, "<u4") for x in told["sizes"]]).astype(np.int64)
        often = np.concatenate([np.frombuffer(x, np.uint8) for x in told["often"]])
        found, first, place, shared = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
        n = sizes[first]
        good = np.flatnonzero(100 * shared >= PERCENT * n)
        alone = n - shared
        length = n - -(-PERCENT * n // 100) + 1 - alone
        columns: dict[str, list] = {"name": found[good].astype(np.int64), "n": n[good], "alone": alone[good]}
        starts = np.cumsum(shared) - shared
        for k, factor in enumerate(ORDERS):
            order = np.lexsort((keys * np.uint64(factor), often, place))
            ordered = keys[order].view(np.int64)
            columns[f"prefix{k}"] = [ordered[starts[i] : starts[i] + length[i]] for i in good]
        columns["shared"] = [ordered[starts[i] : starts[i] + shared[i]] for i in good]
        return pd.DataFrame(columns)

    prefixes = ", ".join(f"prefix{k} array<long>" for k in range(len(ORDERS)))
    asked = docs.select("text").mapInPandas(ask, "shelf long, keys binary, names binary, sizes binary, place binary")
    counted = asked.groupBy("shelf").applyInPandas(count, "block long, names binary, keys binary, sizes binary, often binary")
    return counted.groupBy("block").applyInPandas(arrange, f"name long, n long, alone long, shared array<long>, {prefixes}")


def _filled(numbers: np.ndarray) -> np.ndarray:
    """Each number with all bits below its highest set; their count is the number's length in bits."""
    for step in (1, 2, 4, 8, 16, 32):
        numbers = numbers | (numbers >> np.uint64(step))
    return numbers


def _within_reach(n: Column, at: Column, m: Column, at_other: Column) -> Column:
    """Whether sets of ``n`` and ``m`` shingles can be alike if the first shingle they share is at these places."""
    most = F.least(n - at, m - at_other)
    return 100 * most >= PERCENT * (n + m - most)


def _alike(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The links among candidate ``pairs`` (``a``, ``b``, ``order``) that all orders propose."""
    everywhere = F.bit_or("order") == (1 << len(ORDERS)) - 1
    agreed = pairs.groupBy("a", "b").agg(everywhere.alias("agreed")).where("agreed").select("a", "b")
    one, other = (sets.select(F.col("name").alias(x), F.col("n").alias(f"n_{x}"), F.col("shared").alias(f"of_{x}")) for x in "ab")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return agreed.join(one, "a").join(other, "b").where(100 * common >= PERCENT * (F.col("n_a") + F.col("n_b") - common)).select("a", "b")


def links(sets: DataFrame) -> DataFrame:
    """``a`` and ``b``: links that connect all sets that are alike, directly or through others."""
    lists = None
    for k in range(len(ORDERS)):
        listed = sets.select(F.lit(1 << k).alias("order"), "name", "n", "alone", F.posexplode(f"prefix{k}").alias("at", "shingle"))
        lists = listed if lists is None else lists.union(listed)
    lists = lists.withColumn("at", F.col("alone") + F.col("at"))

    # Sets with little of their own lie in the middle of their near copies, so they are the first to compare with.
    own = F.struct(F.col("alone") / F.col("n"), "name")
    middle = F.min_by(F.struct("name", "n", "at"), own).alias("hub")
    hubs = lists.groupBy("order", "shingle").agg(middle).select(
        "order", "shingle", F.col("hub.name").alias("hub"), F.col("hub.n").alias("hub_n"), F.col("hub.at").alias("hub_at")
    )
    near = lists.join(hubs, ["order", "shingle"]).where(
        (F.col("name") != F.col("hub")) & _within_reach(F.col("n"), F.col("at"), F.col("hub_n"), F.col("hub_at"))
    )
    pair = F.least("name", "hub").alias("a"), F.greatest("name", "hub").alias("b")
    first = saved(_alike(near.select("order", *pair), sets))

    groups = components(first)
    placed = lists.join(groups.select(F.col("node").alias("name"), "root"), "name", "left").withColumn("root", F.coalesce("root", "name"))
    placed = saved(placed)
    main = F.min_by("root", own).alias("main")
    roots = placed.groupBy("order", "shingle").agg(main, F.min("root").alias("least"), F.max("root").alias("most"))
    # A list's documents outside its main group meet all others; those of the main group need not meet each other.
    outside = placed.join(roots.where("least <> most").drop("least", "most"), ["order", "shingle"]).where("root <> main")
    other = placed.select("order", "shingle", *[F.col(c).alias(f"{c}_other") for c in ("name", "n", "at", "root")])
    rest = outside.join(other, ["order", "shingle"]).where(
        (F.col("root") != F.col("root_other")) & _within_reach(F.col("n"), F.col("at"), F.col("n_other"), F.col("at_other"))
    )
    pair = F.least("name", "name_other").alias("a"), F.greatest("name", "name_other").alias("b")
    second = _alike(rest.select("order", *pair), sets)
    return groups.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")).union(second)


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the row's own
    included; it is NULL only if no row in reach has an id. NULL texts and
    texts without words have no shingles and no links. Repeated rows share a
    group, an empty table gives an empty result, and other columns are left
    out. Sets are told apart by 63-bit hashes.
    """
    described = saved(sets_of(docs))
    total = described.agg(F.sum("n")).first()[0] or 0
    sets = saved(shared_shingles(docs, total))
    roots = components(links(sets)).withColumnRenamed("node", "name")
    firsts = described.where(F.col("name") != EMPTY).groupBy("name").agg(F.min("doc_id").alias("first_id"))
    rooted = firsts.join(roots, "name", "left").select("name", "first_id", F.coalesce("root", "name").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("name", "component_id")
    empty = F.col("name") == EMPTY
    full = described.where(~empty).join(named, "name").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return full.union(described.where(empty).select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id")))
