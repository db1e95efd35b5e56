"""Property checks: generated swipes and charges against sequential loops.

Inputs are generated by hypothesis (small, with ties, negative charges and
exact five-minute gaps); each example runs through Spark, so examples are few.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.test_operators import _allocate_loop, _debounce_loop
from turnstile.operators.sequences import allocate_newest_first, debounce

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
BASE = dt.datetime(2026, 3, 1, 23, 30)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 240)), min_size=1, max_size=40))
def test_debounce_property(spark, swipes):
    rows = [(i + 1, member, BASE + dt.timedelta(minutes=m)) for i, (member, m) in enumerate(swipes)]
    df = spark.createDataFrame(rows, "checkin_id long, member_id long, checkin_ts timestamp_ntz")
    got = {}
    for r in debounce(df, "member_id", "checkin_ts", "checkin_id", 5).collect():
        got.setdefault(r["member_id"], []).append((r["checkin_ts"], r["checkin_id"]))
    for member in {m for _, m, _ in rows}:
        ordered = sorted((t, i) for i, m, t in rows if m == member)
        kept, last = [], None
        for t, i in ordered:
            if last is None or t > last + dt.timedelta(minutes=5):
                kept.append((t, i))
                last = t
        assert sorted(got.get(member, [])) == kept
        assert [t for t, _ in kept] == _debounce_loop([t for t, _ in ordered], 5)


@SETTINGS
@given(
    st.integers(-50, 400),
    st.lists(st.tuples(st.integers(0, 10), st.integers(-60, 150)), max_size=12),
)
def test_allocation_property(spark, balance, charges):
    rows = [(1, i + 1, dt.datetime(2026, 5, 20) - dt.timedelta(days=d), Decimal(c)) for i, (d, c) in enumerate(charges)]
    b = spark.createDataFrame([(1, Decimal(balance))], "acct long, balance decimal(19,4)")
    c = spark.createDataFrame(rows, "acct long, item_id long, post_ts timestamp_ntz, charge decimal(19,4)")
    out = allocate_newest_first(b, c, ["acct"], [F.col("post_ts").desc(), F.col("item_id").desc()]).collect()
    items = sorted((r["item_id"], r["allocated"]) for r in out if not r["is_remainder"])
    rest = [r["allocated"] for r in out if r["is_remainder"]]
    ordered = sorted(rows, key=lambda r: (r[2], r[1]), reverse=True)
    want_items, want_rest = _allocate_loop(Decimal(balance), [(r[1], r[3]) for r in ordered])
    assert items == sorted(want_items)
    assert rest == ([] if want_rest is None else [want_rest])
