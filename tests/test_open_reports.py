"""Reports whose result has no fixed statement: held-out accuracy and brute-force checks."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from turnstile.plans import membership, risk
from turnstile.sources.tables import Tables


def test_churn_model_beats_chance_on_held_out_accounts(spark, medium_dir):
    auc = risk.held_out_auc(spark, medium_dir)
    assert auc > 0.65


def test_churn_scores_every_open_account_once(spark, medium_dir):
    scored = risk.churn_risk(spark, medium_dir)
    open_accounts = Tables(spark, medium_dir).membership.where("status_id <> 1").where(
        "activation_ts <= timestamp_ntz'2026-06-01' and (expiration_ts is null or expiration_ts > timestamp_ntz'2026-06-01')"
    )
    assert scored.count() == scored.select("membership_id").distinct().count() == open_accounts.count()
    bounds = scored.agg(F.min("churn_probability"), F.max("churn_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_interest_profile_shares_are_consistent(spark, medium_dir):
    rows = membership.interest_profile(spark, medium_dir).collect()
    clubs = [r for r in rows if r["interest"] is None]
    assert clubs
    for r in clubs:
        assert 0 <= r["members"] <= r["adults"]
        assert r["share"] is None or abs(r["share"] - r["members"] / r["adults"]) < 1e-12
    by_club = defaultdict(int)
    for r in rows:
        if r["interest"] is not None:
            by_club[r["club_id"]] = max(by_club[r["club_id"]], r["members"])
    profiled = {r["club_id"]: r["members"] for r in clubs}
    assert all(by_club[c] <= profiled.get(c, 0) for c in by_club)


def test_clock_check_matches_zone_rules(spark, medium_dir):
    from zoneinfo import ZoneInfo

    from turnstile.plans import quality

    got = {(r["checkin_id"], r["problem"]) for r in quality.checkin_clock_check(spark, medium_dir).collect()}
    t = Tables(spark, medium_dir)
    clubs = {r["club_id"]: r["time_zone"] for r in t.club.collect()}
    expected = set()
    for r in t.checkins.collect():
        region, std, dst = quality.CLUB_TIME_ZONES[clubs[r["club_id"]]]
        local = r["utc_ts"].replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(region))
        label = std if local.utcoffset() == dt.timedelta(minutes=quality.ZONE_LABEL_OFFSETS[std]) else dst
        if r["zone"] is None:
            expected.add((r["checkin_id"], "missing_zone"))
            continue
        if r["zone"] != label:
            expected.add((r["checkin_id"], "wrong_zone_label"))
        if r["checkin_ts"] != r["utc_ts"] + dt.timedelta(minutes=quality.ZONE_LABEL_OFFSETS[r["zone"]]):
            expected.add((r["checkin_id"], "local_time_mismatch"))
    assert got == expected and expected
