"""Order-dependent operators rewritten as window and array expressions.

Each of these depends on the order of a key's rows. Each is written as a
window over a bounded group (an account's or a member's rows), so the work is
spread over the cluster by key and stays inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.money import zero


def allocate_newest_first(
    balances: DataFrame, charges: DataFrame, keys: Sequence[str], order: Sequence[Column], charge_col: str = "charge",
    ts_col: str = "post_ts",
) -> DataFrame:
    """Allocate each group's balance to its charges in ``order`` (newest first).

    ``balances`` has ``keys`` + ``balance``; ``charges`` has ``keys`` + the
    charge columns, including ``ts_col``, by whose time ``order`` must sort
    first (descending). With ``prev`` the sum of the charges ahead of a row, a
    row is allocated while the running maximum of ``prev`` stays below the
    balance and gets ``least(charge, balance - prev)``. The maximum matters
    because a negative charge can lower ``prev`` again, while the sequential
    allocation never resumes once the balance is used up.

    The running figures are split by day, so no task holds more than one
    group's charges of one day: each day's total and its largest in-day prefix
    are aggregated first, a window over the group's days (one row per day)
    carries the sum and peak of all newer days, and the row-level window runs
    inside each group and day.

    Returns the allocated charge rows with ``allocated`` plus one row per group
    with ``is_remainder`` true holding what no charge explains (the whole
    balance when it is negative). Zero balances give no rows.
    """
    keys = list(keys)
    positive = balances.where(F.col("balance") > 0)
    joined = positive.join(charges, keys, "inner").withColumn("_day", F.to_date(ts_col))
    day_keys = [*keys, "_day"]
    in_day = Window.partitionBy(*day_keys).orderBy(*order)
    before = in_day.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = joined.withColumn("_in", F.coalesce(F.sum(charge_col).over(before), zero()))
    days = rows.groupBy(*day_keys).agg(F.sum(charge_col).alias("_day_sum"), F.max("_in").alias("_day_peak"))
    newer = Window.partitionBy(*keys).orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(
        *day_keys,
        F.coalesce(F.sum("_day_sum").over(newer), zero()).alias("_base"),
        F.max(F.col("_day_peak") + F.coalesce(F.sum("_day_sum").over(newer), zero())).over(newer).alias("_peak_before"),
    )
    ranked = rows.join(carried, day_keys).withColumn("_prev", F.col("_base") + F.col("_in"))
    peak_today = F.max(F.col("_prev")).over(upto)
    ranked = ranked.withColumn(
        "_peak", F.when(F.col("_peak_before").isNull(), peak_today).otherwise(F.greatest(F.col("_peak_before"), peak_today))
    )
    allocated = ranked.where(F.col("_peak") < F.col("balance")).withColumn(
        "allocated", F.least(F.col(charge_col), F.col("balance") - F.col("_prev"))
    )
    taken = allocated.groupBy(*keys).agg(F.sum("allocated").alias("_taken"))
    remainder = (
        balances.where(F.col("balance") != 0)
        .join(taken, keys, "left")
        .select(
            *keys,
            F.when(F.col("balance") < 0, F.col("balance"))
            .otherwise(F.col("balance") - F.coalesce(F.col("_taken"), zero()))
            .alias("allocated"),
        )
        .where(F.col("allocated") != 0)
        .withColumn("is_remainder", F.lit(True))
    )
    items = allocated.drop("_prev", "_peak", "_peak_before", "_base", "_in", "_day", "balance").withColumn(
        "is_remainder", F.lit(False)
    )
    return items.unionByName(remainder, allowMissingColumns=True)


def capped_running_collection(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], amount_col: str, cap_col: str, ts_col: str = "post_ts"
) -> DataFrame:
    """``rows`` with ``collected``: the part of each row's amount collected against a per-group cap, in ``order``.

    Sequentially, a row collects ``max(0, min(amount, cap - collected so far))``.
    By induction the collected total after a row equals
    ``min(cap, running sum of positive amounts)``, so the row's share is the
    difference of two running sums: no cursor. ``order`` must sort by
    ``ts_col`` first. The running sum is split by day, so no task holds more
    than one group's rows of one day: each day's positive total is aggregated,
    a window over the group's days carries the sum of earlier days, and the row
    window runs inside each group and day.
    """
    keys = list(keys)
    dated = rows.withColumn("_day", F.to_date(ts_col)).withColumn("_pos", F.greatest(F.col(amount_col), zero()))
    day_keys = [*keys, "_day"]
    days = dated.groupBy(*day_keys).agg(F.sum("_pos").alias("_day_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*day_keys, F.coalesce(F.sum("_day_sum").over(earlier), zero()).alias("_base"))
    in_day = Window.partitionBy(*day_keys).orderBy(*order)
    upto = F.sum("_pos").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = F.coalesce(F.sum("_pos").over(in_day.rowsBetween(Window.unboundedPreceding, -1)), zero())
    cap = F.greatest(F.col(cap_col), zero())
    out = dated.join(carried, day_keys).withColumn("_upto", F.col("_base") + upto).withColumn("_before", F.col("_base") + before)
    return out.withColumn(
        "collected", F.least(cap, F.col("_upto")) - F.least(cap, F.col("_before"))
    ).drop("_day", "_pos", "_base", "_upto", "_before")


def debounce(rows: DataFrame, key: str, ts_col: str, id_col: str, minutes: int) -> DataFrame:
    """Keep a row only when it is more than ``minutes`` after the last kept row of its key.

    The rule depends on the last *kept* row, and a steady stream of rows never
    pauses long enough to start afresh. Still no task holds more than one key's
    rows of one day. What a day keeps depends on the days before it only through
    the last row kept in their final minutes, and there are few of those. So
    each day first states which row it would keep last for every row that may
    come before it. A pass over the key's days, one short list each, then finds
    which of these hold, and every day is gone through once more from there.
    """
    limit = F.expr(f"INTERVAL {int(minutes)} MINUTES")
    none = F.lit(None).cast("timestamp_ntz")
    values = [c for c in rows.columns if c not in (ts_col, id_col, key)]
    row = F.struct(F.col(ts_col).alias("t"), F.col(id_col).alias("i"), *values)
    days = rows.groupBy(key, F.to_date(ts_col).alias("_day")).agg(F.array_sort(F.collect_list(row)).alias("_rows"))
    # Rows so late in the day that the next day may depend on them.
    late = F.filter(F.transform("_rows", lambda x: x["t"]), lambda ts: ts + limit >= F.date_add("_day", 1).cast("timestamp_ntz"))

    def last_kept(before: Column) -> Column:
        return F.aggregate("_rows", before, lambda last, x: F.when(last.isNull() | (x["t"] > last + limit), x["t"]).otherwise(last))

    by_day = Window.partitionBy(key).orderBy("_day")
    yesterday = F.lag("_day").over(by_day) == F.date_sub("_day", 1)
    days = days.withColumn("_late", late).withColumn(
        "_before", F.when(yesterday, F.lag("_late").over(by_day)).otherwise(F.slice("_late", 1, 0))
    )
    starts = F.concat(F.array(none), F.col("_before"))
    linked = days.where((F.size("_late") > 0) | (F.size("_before") > 0)).select(
        key, F.struct("_day", "_before", F.transform(starts, lambda b: F.struct(b.alias("start"), last_kept(b).alias("end"))).alias("ends")).alias("_d")
    )

    def follow(state: Column, day: Column) -> Column:
        # Only a row among yesterday's late ones can still matter.
        start = F.when(F.array_contains(day["_before"], state["last"]), state["last"])
        end = F.filter(day["ends"], lambda x: x["start"].eqNullSafe(start))[0]["end"]
        return F.struct(end.alias("last"), F.array_append(state["found"], F.struct(day["_day"].alias("_day"), start.alias("_start"))).alias("found"))

    first = F.struct(none.alias("last"), F.expr("CAST(array() AS array<struct<_day: date, _start: timestamp_ntz>>)").alias("found"))
    found = linked.groupBy(key).agg(F.array_sort(F.collect_list("_d")).alias("_days")).select(
        key, F.inline(F.aggregate("_days", first, follow, lambda state: state["found"]))
    ).where(F.col("_start").isNotNull())

    def keep(state: Column, x: Column) -> Column:
        kept = F.struct(x["t"].alias("last"), F.array_append(state["kept"], x).alias("kept"))
        return F.when(state["last"].isNull() | (x["t"] > state["last"] + limit), kept).otherwise(state)

    start = F.struct(F.col("_start").alias("last"), F.slice("_rows", 1, 0).alias("kept"))
    kept = days.join(found, [key, "_day"], "left").select(key, F.inline(F.aggregate("_rows", start, keep, lambda state: state["kept"])))
    return kept.select(key, F.col("t").alias(ts_col), F.col("i").alias(id_col), *values)


def count_open(spans: DataFrame, keys: Sequence[str], first: Column, last: Column, slots: int) -> DataFrame:
    """How many ``spans`` cover each slot from 0 to ``slots - 1``, for every group of ``keys``.

    A span covers the slots from ``first`` to ``last``; one with ``last`` before
    ``first`` covers none, but its group is still listed. Each span adds one at
    its first slot and takes one behind its last, and a running sum over a
    group's slots does the rest. Returns ``keys``, ``slot`` and ``present``.
    """
    keys = list(keys)
    ends = F.when(last >= first, F.array(
        F.struct(F.greatest(first, F.lit(0)).cast("int").alias("slot"), F.lit(1).alias("change")),
        F.struct(F.least(last + 1, F.lit(slots)).cast("int").alias("slot"), F.lit(-1).alias("change")),
    ))
    start = F.array(F.struct(F.lit(0).alias("slot"), F.lit(0).alias("change")))
    changes = spans.select(*keys, F.inline(F.concat(start, F.coalesce(ends, F.slice(start, 1, 0)))))
    by_slot = Window.partitionBy(*keys).orderBy("slot")
    steps = changes.where(F.col("slot") < slots).groupBy(*keys, "slot").agg(F.sum("change").alias("change")).select(
        *keys, "slot", F.sum("change").over(by_slot).alias("present"), F.coalesce(F.lead("slot").over(by_slot), F.lit(slots)).alias("next")
    )
    return steps.select(*keys, F.explode(F.sequence("slot", F.col("next") - 1)).alias("slot"), "present")


def latest_before(events: DataFrame, probes: DataFrame, key: str, ts_col: str, probe_ts: str, out_col: str) -> DataFrame:
    """For each probe row, the latest ``events.ts_col`` of its key strictly before ``probe_ts``.

    An as-of join written as one union and a running ``last(ignorenulls)``
    window per key: rows are ordered by time with probes ahead of events at the
    same instant, so an event never matches a probe at its own time and no
    pairs of rows are formed.
    """
    probe_cols = probes.columns
    ev = events.select(F.col(key), F.col(ts_col).alias("_t"), F.lit(1).alias("_kind"), F.col(ts_col).alias("_ev"))
    pr = probes.select(
        F.col(key), F.col(probe_ts).alias("_t"), F.lit(0).alias("_kind"), F.lit(None).cast(events.schema[ts_col].dataType).alias("_ev"),
        F.struct(*[F.col(c) for c in probe_cols]).alias("_probe"),
    )
    both = pr.unionByName(ev, allowMissingColumns=True)
    w = Window.partitionBy(key).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn(out_col, F.last("_ev", ignorenulls=True).over(w)).where(F.col("_kind") == 0)
    return found.select(*[F.col(f"_probe.{c}").alias(c) for c in probe_cols], F.col(out_col))
