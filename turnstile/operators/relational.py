"""General relational building blocks used by the reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def filter_selection(df: DataFrame, col: str, values: Iterable | None) -> DataFrame:
    """Multi-select filter; ``None`` (the "all" choice) adds no filter."""
    if values is None:
        return df
    values = list(values)
    return df.where(F.col(col).isin(values))


def filter_like(df: DataFrame, col: str, patterns: Iterable[str] | None, exclude: Iterable[str] | None = None) -> DataFrame:
    """Rows whose ``col`` matches any of ``patterns`` and none of ``exclude``, case-insensitively.

    Patterns use SQL ``LIKE`` wildcards (``%``, ``_``); surrounding blanks in
    the column are ignored. ``None`` adds no condition.
    """
    value = F.trim(F.col(col))
    if patterns is not None:
        patterns = list(patterns)
        cond = F.lit(False)
        for p in patterns:
            cond = cond | value.ilike(p)
        df = df.where(cond)
    for p in list(exclude or []):
        df = df.where(~F.coalesce(value.ilike(p), F.lit(False)))
    return df


def active_at(start: Column, end: Column, at: Column) -> Column:
    """Interval ``[start, end)`` covers ``at``; a NULL end is open."""
    return (start <= at) & (end.isNull() | (end > at))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value_cols: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Written as a ``max`` over a struct, an ordinary aggregate with a map-side
    partial step, so a hot key never gathers its rows into one task.
    """
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in value_cols])
    best = df.groupBy(*keys).agg(F.max(ordered).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in value_cols])


def top_n_per_group(
    df: DataFrame, group: str, order: Sequence[Column], n: int, rank_col: str = "rank", salt_buckets: int = 64
) -> DataFrame:
    """Rows ranked ``<= n`` within each group, ties at the boundary kept.

    Two steps keep a large group out of a single task: each group is split by a
    hash of the row into ``salt_buckets`` pieces and every piece keeps its own
    top ``n`` (with ties); the global top ``n`` of a group is always among those
    survivors, which are then ranked exactly. ``order`` must break no ties that
    should be kept equal.
    """
    salted = df.withColumn("_salt", F.abs(F.xxhash64(*df.columns)) % salt_buckets)
    local = Window.partitionBy(group, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.rank().over(local)).where(F.col("_r") <= n).drop("_r", "_salt")
    final = Window.partitionBy(group).orderBy(*order)
    return survivors.withColumn(rank_col, F.rank().over(final)).where(F.col(rank_col) <= n)


def union_all(*parts: DataFrame) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def empty_placeholder(df: DataFrame, message_col: str, message: str) -> DataFrame:
    """Add one message row when ``df`` is empty, without collecting it."""
    spark = df.sparkSession
    is_empty = df.limit(1).count() == 0
    if not is_empty:
        return df
    row = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields])
    return row.withColumn(message_col, F.lit(message))
