"""Order-dependent operators against plain sequential loops on small rows built here.

The rows are random but seeded; each test also has a few hand-picked edge
rows (ties, negative amounts, zero and credit balances, bursts of swipes).
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.functions.dates import age_years, months_crossed, pay_period, quarter_hour_bin
from turnstile.operators.relational import latest_per_key, top_n_per_group
from turnstile.operators.sequences import allocate_newest_first, capped_running_collection, debounce, latest_before

D = Decimal


def _allocate_loop(balance, charges):
    """Sequential allocation: newest first, stop for good once the balance is used up."""
    if balance == 0:
        return [], None
    if balance < 0:
        return [], balance
    out, left = [], balance
    for item_id, charge in charges:
        if left <= 0:
            break
        take = min(charge, left)
        out.append((item_id, take))
        left -= take
    return out, (left if left != 0 else None)


def test_allocation_matches_sequential_loop(spark):
    rng = random.Random(7)
    balances, charges, expected = [], [], {}
    item = 0
    for acct in range(300):
        balance = D(rng.choice([0, -25, 10, 55, 120, 400, 1000])) + D(rng.randint(0, 99)) / 100
        balances.append((acct, balance))
        rows = []
        base = dt.datetime(2026, 1, 1)
        for _ in range(rng.randint(0, 6)):
            item += 1
            amount = D(rng.choice([-30, 0, 15, 40, 75, 200])) + D(rng.randint(0, 99)) / 100
            when = base + dt.timedelta(days=rng.randint(0, 20))
            rows.append((acct, item, when, amount))
        charges.extend(rows)
        ordered = sorted(rows, key=lambda r: (r[2], r[1]), reverse=True)
        expected[acct] = _allocate_loop(balance, [(r[1], r[3]) for r in ordered])
    money = T.DecimalType(19, 4)
    bdf = spark.createDataFrame(balances, T.StructType([T.StructField("acct", T.LongType()), T.StructField("balance", money)]))
    cdf = spark.createDataFrame(
        charges,
        T.StructType([
            T.StructField("acct", T.LongType()), T.StructField("item_id", T.LongType()),
            T.StructField("post_ts", T.TimestampNTZType()), T.StructField("charge", money),
        ]),
    )
    got = allocate_newest_first(bdf, cdf, ["acct"], [F.col("post_ts").desc(), F.col("item_id").desc()]).collect()
    by_acct = {}
    for r in got:
        items, rest = by_acct.setdefault(r["acct"], ([], []))
        (rest if r["is_remainder"] else items).append((r["item_id"], r["allocated"]))
    for acct, (items, rest) in expected.items():
        got_items, got_rest = by_acct.get(acct, ([], []))
        assert sorted(got_items) == sorted(items), acct
        assert [v for _, v in got_rest] == ([] if rest is None else [rest]), acct


def test_allocations_sum_to_balance(spark):
    balances = spark.createDataFrame([(1, D("100.00")), (2, D("-20.00")), (3, D("0"))], "acct long, balance decimal(19,4)")
    charges = spark.createDataFrame(
        [(1, 10, dt.datetime(2026, 1, 5), D("60")), (1, 11, dt.datetime(2026, 1, 9), D("70")), (2, 12, dt.datetime(2026, 1, 1), D("5"))],
        "acct long, item_id long, post_ts timestamp_ntz, charge decimal(19,4)",
    )
    out = allocate_newest_first(balances, charges, ["acct"], [F.col("post_ts").desc(), F.col("item_id").desc()])
    sums = {r["acct"]: r["s"] for r in out.groupBy("acct").agg(F.sum("allocated").alias("s")).collect()}
    assert sums == {1: D("100"), 2: D("-20")}
    newest_first = {r["item_id"]: r["allocated"] for r in out.where("item_id is not null").collect()}
    assert newest_first == {11: D("70"), 10: D("30")}


def _debounce_loop(times, minutes):
    kept, last = [], None
    for t in times:
        if last is None or t > last + dt.timedelta(minutes=minutes):
            kept.append(t)
            last = t
    return kept


def test_debounce_example_from_the_rule(spark):
    base = dt.datetime(2026, 3, 2, 9, 0)
    rows = [(i, 1, base + dt.timedelta(minutes=m)) for i, m in enumerate([0, 4, 5, 8, 12, 14])]
    df = spark.createDataFrame(rows, "checkin_id long, member_id long, checkin_ts timestamp_ntz")
    kept = sorted(r["checkin_ts"] for r in debounce(df, "member_id", "checkin_ts", "checkin_id", 5).collect())
    assert kept == [base, base + dt.timedelta(minutes=8), base + dt.timedelta(minutes=14)]


def test_debounce_matches_sequential_loop(spark):
    rng = random.Random(11)
    rows, cid = [], 0
    for member in range(60):
        t = dt.datetime(2026, 2, 1, 6, 0)
        for _ in range(rng.randint(1, 40)):
            t = t + dt.timedelta(seconds=rng.choice([30, 90, 200, 299, 300, 301, 420, 3600, 86400]))
            cid += 1
            rows.append((cid, member, t))
    df = spark.createDataFrame(rows, "checkin_id long, member_id long, checkin_ts timestamp_ntz")
    got = {}
    for r in debounce(df, "member_id", "checkin_ts", "checkin_id", 5).collect():
        got.setdefault(r["member_id"], []).append(r["checkin_ts"])
    for member in range(60):
        times = sorted(t for _, m, t in rows if m == member)
        assert sorted(got.get(member, [])) == _debounce_loop(times, 5)


def test_capped_running_collection_matches_loop(spark):
    rng = random.Random(3)
    rows = []
    for acct in range(100):
        cap = D(rng.choice([0, 50, 120, 500]))
        for k in range(rng.randint(1, 6)):
            rows.append((acct, k, D(rng.choice([-10, 0, 20, 45, 80, 300])), cap))
    rows = [(a, k, dt.datetime(2026, 5, 2) + dt.timedelta(hours=7 * k), amount, cap) for a, k, amount, cap in rows]
    df = spark.createDataFrame(rows, "acct long, k long, post_ts timestamp_ntz, amount decimal(19,4), cap decimal(19,4)")
    out = capped_running_collection(df, ["acct"], [F.col("post_ts"), F.col("k")], "amount", "cap")
    got = {(r["acct"], r["k"]): r["collected"] for r in out.collect()}
    for acct in range(100):
        collected = D(0)
        for a, k, _, amount, cap in sorted(r for r in rows if r[0] == acct):
            take = max(D(0), min(amount, cap - collected))
            collected += take
            assert got[(acct, k)] == take


def test_latest_before_matches_brute_force(spark):
    rng = random.Random(5)
    events = [(rng.randint(1, 20), dt.datetime(2026, 1, 1) + dt.timedelta(hours=rng.randint(0, 500))) for _ in range(400)]
    probes = [(i, rng.randint(1, 22), dt.datetime(2026, 1, 1) + dt.timedelta(hours=rng.randint(0, 520))) for i in range(150)]
    ev = spark.createDataFrame(events, "member_id long, checkin_ts timestamp_ntz")
    pr = spark.createDataFrame(probes, "session_id long, member_id long, delivered_ts timestamp_ntz")
    got = {r["session_id"]: r["last_visit"] for r in latest_before(ev, pr, "member_id", "checkin_ts", "delivered_ts", "last_visit").collect()}
    for sid, member, ts in probes:
        earlier = [t for m, t in events if m == member and t < ts]
        assert got[sid] == (max(earlier) if earlier else None)


def test_top_n_per_group_keeps_ties(spark):
    rows = [("a", 1, 10), ("a", 2, 9), ("a", 3, 9), ("a", 4, 8), ("b", 5, 1)]
    df = spark.createDataFrame(rows, "g string, id long, v long")
    got = sorted((r["g"], r["id"], r["rank"]) for r in top_n_per_group(df, "g", [F.col("v").desc()], 2).collect())
    assert got == [("a", 1, 1), ("a", 2, 2), ("a", 3, 2), ("b", 5, 1)]


def test_latest_per_key_breaks_ties_by_later_columns(spark):
    rows = [(1, 5, 1, "x"), (1, 5, 2, "y"), (2, 1, 1, "z")]
    df = spark.createDataFrame(rows, "k long, a long, b long, v string")
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], [F.col("a"), F.col("b")], ["v"]).collect()}
    assert got == {1: "y", 2: "z"}


@pytest.mark.parametrize(
    "minute,second,expected", [(0, 0, 0), (15, 59, 0), (16, 0, 1), (30, 0, 1), (31, 0, 2), (45, 30, 2), (46, 0, 3), (59, 59, 3)]
)
def test_quarter_hour_bins(spark, minute, second, expected):
    ts = dt.datetime(2026, 1, 1, 9, minute, second)
    df = spark.createDataFrame([(ts,)], "t timestamp_ntz")
    assert df.select(quarter_hour_bin(F.col("t"))).first()[0] == expected


def test_date_rules(spark):
    df = spark.createDataFrame(
        [(dt.date(2008, 6, 2), dt.datetime(2026, 6, 1), dt.datetime(2025, 12, 31), dt.datetime(2026, 1, 1))],
        "dob date, at timestamp_ntz, a timestamp_ntz, b timestamp_ntz",
    )
    row = df.select(
        age_years(F.col("dob"), F.col("at")).alias("age"),
        months_crossed(F.col("a"), F.col("b")).alias("months"),
        pay_period(F.to_date(F.col("at"))).alias("p1"),
        pay_period(F.to_date(F.col("a"))).alias("p2"),
    ).first()
    assert (row["age"], row["months"], row["p1"], row["p2"]) == (17, 1, "2026061", "2025122")


def test_debounce_bursts_over_midnight_and_long_days(spark):
    # Made-up swipes: a burst every four minutes from 23:50 across midnight,
    # and a day-long chain, both of which must fold as one burst.
    rows, cid = [], 0
    start = dt.datetime(2026, 3, 1, 23, 50)
    for k in range(10):
        cid += 1
        rows.append((cid, 1, start + dt.timedelta(minutes=4 * k)))
    start = dt.datetime(2026, 3, 5, 0, 1)
    for k in range(500):
        cid += 1
        rows.append((cid, 2, start + dt.timedelta(minutes=3 * k)))
    df = spark.createDataFrame(rows, "checkin_id long, member_id long, checkin_ts timestamp_ntz")
    got = {}
    for r in debounce(df, "member_id", "checkin_ts", "checkin_id", 5).collect():
        got.setdefault(r["member_id"], []).append(r["checkin_ts"])
    for member in (1, 2):
        times = sorted(t for _, m, t in rows if m == member)
        assert sorted(got[member]) == _debounce_loop(times, 5)


def test_filter_like_is_case_insensitive_and_ignores_blanks(spark):
    from turnstile.operators.relational import filter_like

    df = spark.createDataFrame([(1, " Personal Training"), (2, "PILATES "), (3, "Cafe"), (4, None)], "id long, d string")
    assert sorted(r[0] for r in filter_like(df, "d", ["personal%", "pilates"]).collect()) == [1, 2]
    assert sorted(r[0] for r in filter_like(df, "d", None, exclude=["caf_"]).collect()) == [1, 2, 4]


def test_revenue_report_by_department_name(spark, medium_dir):
    from turnstile.plans import revenue

    by_name = revenue.revenue_report(spark, medium_dir, department_names=["personal training"])
    ids = {r[0] for r in by_name.select("department_id").distinct().collect()}
    assert len(ids) == 1
    by_id = revenue.revenue_report(spark, medium_dir, department_ids=sorted(ids))
    assert by_name.count() == by_id.count() > 0


def test_empty_placeholder_and_selection(spark):
    from turnstile.operators.relational import empty_placeholder, filter_selection

    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, note string")
    assert filter_selection(df, "id", None).count() == 2
    assert [r[0] for r in filter_selection(df, "id", [2]).collect()] == [2]
    empty = filter_selection(df, "id", [])
    shown = empty_placeholder(empty, "note", "No rows for the selection").collect()
    assert [(r["id"], r["note"]) for r in shown] == [(None, "No rows for the selection")]
    assert empty_placeholder(df, "note", "unused").count() == 2
