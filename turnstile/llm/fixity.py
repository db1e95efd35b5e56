"""Fixity audit of archive replicas with Merkle trees.

Each record of a WARC file is hashed; the hashes of the records in a range of
offsets, in order, are hashed again, ranges into larger ranges, up to one root
for the file. Two replicas with equal roots hold the same bytes. Where roots
differ, only the differing branches are followed down to the records at fault.

Records are rows of ``file``, ``offset`` and ``content``; repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.work import saved

# Bits of an offset that lie inside a node's range: 64 KiB, 1 MiB, 16 MiB, 256 MiB, and the whole file.
LEVELS = (16, 20, 24, 28, 63)


def _range(offset: str, bits: int) -> Column:
    return F.shiftright(offset, bits)


def tree(records: DataFrame) -> list[DataFrame]:
    """Nodes (``file``, ``start``, ``hash``) of each level, records first and roots last.

    A node gathers at most the records that begin in 64 KiB, or the sixteen
    nodes below it. A NULL content has a hash of its own.
    """
    digest = F.coalesce(F.sha2(F.col("content").cast("binary"), 256), F.lit("no content"))
    levels = [saved(records.select("file", F.col("offset").alias("start"), digest.alias("hash")).distinct())]
    below = None
    for bits in LEVELS:
        start = _range("start", bits if below is None else bits - below)
        ordered = F.array_sort(F.collect_list(F.struct(F.col("start").alias("at"), "hash")))
        joined = F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x["at"].cast("string"), x["hash"])), "\n")
        levels.append(levels[-1].groupBy("file", start.alias("start")).agg(F.sha2(joined, 256).alias("hash")))
        below = bits
    return levels


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ: ``file``, ``offset``, ``original_hash``, ``replica_hash`` and ``fault``.

    ``fault`` is ``changed``, ``missing`` (not in the replica) or ``extra``
    (only there). Equal replicas, also empty ones, give no rows. Files and
    offsets may be NULL; such records are compared with each other.
    """
    trees = [tree(original), tree(replica)]
    suspects = None
    for level in range(len(LEVELS), -1, -1):
        sides = []
        for nodes in (t[level] for t in trees):
            if suspects is not None:
                bits = LEVELS[level] - (LEVELS[level - 1] if level else 0)
                parent = suspects.select(F.col("file").alias("of"), F.col("start").alias("parent"))
                nodes = nodes.join(
                    parent, F.col("file").eqNullSafe(F.col("of")) & _range("start", bits).eqNullSafe(F.col("parent")), "left_semi"
                )
            sides.append(nodes)
        left, right = sides[0].alias("o"), sides[1].alias("r")
        same_place = F.col("o.file").eqNullSafe(F.col("r.file")) & F.col("o.start").eqNullSafe(F.col("r.start"))
        if not level:
            # Two records may claim one offset; each is then looked for by its hash first.
            same = same_place & (F.col("o.hash") == F.col("r.hash"))
            left, right = left.join(right, same, "left_anti").alias("o"), right.join(left, same, "left_anti").alias("r")
        differing = left.join(right, same_place, "full").where(~F.col("o.hash").eqNullSafe(F.col("r.hash")))
        suspects = saved(
            differing.select(
                F.when(F.col("o.hash").isNull(), F.col("r.file")).otherwise(F.col("o.file")).alias("file"),
                F.when(F.col("o.hash").isNull(), F.col("r.start")).otherwise(F.col("o.start")).alias("start"),
                F.col("o.hash").alias("original_hash"), F.col("r.hash").alias("replica_hash"),
            )
        )
    fault = F.when(F.col("replica_hash").isNull(), "missing").when(F.col("original_hash").isNull(), "extra").otherwise("changed")
    return suspects.select("file", F.col("start").alias("offset"), "original_hash", "replica_hash", fault.alias("fault"))
