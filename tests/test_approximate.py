"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

from pyspark.sql import functions as F

from turnstile.plans import usage
from turnstile.sources.tables import Tables


def test_club_reach_within_five_percent(spark, medium_dir):
    est = usage.approx_club_reach(spark, medium_dir)
    ch = Tables(spark, medium_dir).checkin.where("checkin_ts >= '2025-01-01' and checkin_ts < '2026-07-01'")
    exact = ch.groupBy("club_id", F.trunc(F.to_date("checkin_ts"), "month").alias("month")).agg(
        F.countDistinct("member_id").alias("exact")
    )
    rows = est.join(exact, ["club_id", "month"], "full").collect()
    assert rows
    for r in rows:
        assert abs(r["visitors_estimate"] - r["exact"]) <= 0.05 * r["exact"]


def _nearest_rank(values, q):
    values = sorted(values)
    k = max(1, -(-int(q * 100) * len(values) // 100))
    return values[k - 1]


def test_visit_percentiles_within_ten_percent(spark, medium_dir):
    got = {r["club_id"]: r for r in usage.visit_percentiles(spark, medium_dir).collect()}
    ch = Tables(spark, medium_dir).checkin.where("checkin_ts >= '2025-01-01' and checkin_ts < '2026-07-01'")
    per = ch.groupBy("club_id", "member_id").agg(F.countDistinct("checkin_id").alias("n")).collect()
    by_club = {}
    for r in per:
        by_club.setdefault(r["club_id"], []).append(r["n"])
    assert set(got) == set(by_club)
    for club, values in by_club.items():
        assert got[club]["members"] == len(values)
        for col, q in (("p50", 0.5), ("p90", 0.9)):
            exact = _nearest_rank(values, q)
            assert abs(got[club][col] - exact) <= 0.1 * exact
