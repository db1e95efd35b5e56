"""Data quality: balance reconciliation, copy comparison, integrity and feed checks, staff records, churn scoring."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile import codes
from turnstile.functions.dates import to_datetime, ts_lit
from turnstile.functions.money import money, nz, zero
from turnstile.operators.relational import latest_per_key
from turnstile.sources.tables import Tables

NOW = "2026-07-01T00:00:00"


def reconcile_balances(spark: SparkSession, path: str, now=NOW, *, tables=None) -> DataFrame:
    """Accounts whose stored balance disagrees with their latest balance snapshot plus the ledger since then.

    Accounts with a transaction modified within the hour before ``now`` are
    still being posted to and are skipped, as are those without a snapshot.
    """
    t = Tables.of(spark, path, tables)
    now_ts = to_datetime(now)
    balance = F.col("dues_balance") + F.col("product_balance")
    taken = t.balance_snapshot.where(F.col("as_of_ts") <= ts_lit(now_ts)).withColumn("opening", balance)
    opening = latest_per_key(taken, ["membership_id"], [F.col("as_of_ts"), F.col("snapshot_id")], ["as_of_ts", "opening"])
    # The oldest snapshot in use bounds what is read of the ledger.
    since = opening.agg(F.min("as_of_ts")).scalar()
    moved = (
        t.live_tran.where((F.col("post_ts") < ts_lit(now_ts)) & (F.col("post_ts") >= since))
        .select("membership_id", "post_ts", "amount")
        .join(opening.select("membership_id", "as_of_ts"), "membership_id")
        .where(F.col("post_ts") >= F.col("as_of_ts"))
        .groupBy("membership_id")
        .agg(F.sum("amount").alias("moved"))
    )
    busy = t.tran.where(
        (F.col("modified_utc_ts") >= ts_lit(now_ts - dt.timedelta(hours=1))) & (F.col("modified_utc_ts") <= ts_lit(now_ts))
    ).select("membership_id")
    return (
        t.membership.select("membership_id", money(balance).alias("stored"))
        .join(opening, "membership_id")
        .join(moved, "membership_id", "left")
        .join(busy, "membership_id", "left_anti")
        .select("membership_id", "stored", money(F.col("opening") + nz(F.col("moved"))).alias("computed"))
        .withColumn("difference", money(F.col("stored") - F.col("computed")))
        .where(F.col("difference") != 0)
    )


def diff_tables(source: DataFrame, copy: DataFrame, key: Sequence[str]) -> DataFrame:
    """Source keys missing from the copy or whose row differs, NULLs comparing equal."""
    key = list(key)
    others = [c for c in source.columns if c not in key]
    c = copy.select(*key, *[F.col(x).alias(f"_c_{x}") for x in others], F.lit(True).alias("_present"))
    same = F.lit(True)
    for x in others:
        same = same & F.col(x).eqNullSafe(F.col(f"_c_{x}"))
    joined = source.join(c, key, "left")
    kind = F.when(F.col("_present").isNull(), "missing").when(~same, "different")
    return joined.select(*key, kind.alias("kind")).where(F.col("kind").isNotNull())


def integrity_violations(t: Tables) -> DataFrame:
    """Payment details shared by accounts, accounts without a primary or a known club, items of unknown products."""
    m = t.membership
    tokens = m.where(F.col("eft_token").isNotNull()).select("membership_id", "eft_token")
    shared = tokens.groupBy("eft_token").agg(F.countDistinct("membership_id").alias("_n")).where(F.col("_n") > 1)
    shared_rows = tokens.join(shared, "eft_token", "left_semi").select(
        F.lit("shared_payment_detail").alias("check"), F.col("membership_id").alias("id"), F.col("eft_token").alias("detail")
    )
    primaries = t.member.where(F.col("member_type_id") == codes.PRIMARY).select("membership_id")
    no_primary = m.join(primaries, "membership_id", "left_anti").select(
        F.lit("account_without_primary").alias("check"), F.col("membership_id").alias("id"), F.lit(None).cast("string").alias("detail")
    )
    clubs = t.dim("club").select("club_id")
    unknown_club = m.join(clubs, "club_id", "left_anti").select(
        F.lit("unknown_club").alias("check"), F.col("membership_id").alias("id"), F.col("club_id").cast("string").alias("detail")
    )
    products = t.dim("product").select("product_id")
    unknown_product = t.tran_item.join(products, "product_id", "left_anti").select(
        F.lit("unknown_product").alias("check"), F.col("item_id").alias("id"), F.lit(None).cast("string").alias("detail")
    )
    return shared_rows.unionByName(no_primary).unionByName(unknown_club).unionByName(unknown_product)


def integrity_checks(spark: SparkSession, path: str, *, tables=None) -> DataFrame:
    """One row per integrity violation across accounts, members and items."""
    return integrity_violations(Tables.of(spark, path, tables))


def feed_violations(t: Tables) -> DataFrame:
    """Every transaction breaking a feed rule, with the rule."""
    tran = t.tran
    items = t.tran_item
    item_totals = items.groupBy("tran_id").agg(F.sum(F.col("amount") + F.col("tax")).alias("_items"), F.count("*").alias("_n"))
    with_items = tran.join(item_totals, "tran_id", "left")
    mismatch = with_items.where(
        F.col("tran_voided_id").isNull()
        & (F.col("tran_type_id") == codes.SALE)
        & ~F.col("amount").eqNullSafe(F.coalesce(F.col("_items"), zero()))
    ).select("tran_id", F.lit("amount_mismatch").alias("rule"))
    no_items = with_items.where(F.col("tran_type_id").isin(codes.CHARGE, codes.SALE) & F.col("_n").isNull()).select(
        "tran_id", F.lit("no_items").alias("rule")
    )
    orphan = items.join(tran.select("tran_id"), "tran_id", "left_anti").select("tran_id", F.lit("orphan_item").alias("rule"))
    refunds = tran.where(F.col("tran_type_id") == codes.REFUND).select("tran_id", "refunded_tran_ids")
    empty = refunds.where(F.col("refunded_tran_ids").isNull() | (F.size("refunded_tran_ids") == 0)).select("tran_id")
    listed = refunds.select("tran_id", F.explode("refunded_tran_ids").alias("_orig"))
    absent = listed.join(tran.select(F.col("tran_id").alias("_orig")), "_orig", "left_anti").select("tran_id")
    missing_original = empty.unionByName(absent).distinct().select("tran_id", F.lit("missing_original").alias("rule"))
    no_tender = tran.where(
        F.col("tran_type_id").isin(codes.PAYMENT, codes.SALE, codes.REFUND) & F.col("payment_type_id").isNull()
    ).select("tran_id", F.lit("no_tender").alias("rule"))
    unknown_drawer = tran.join(t.drawer.select("drawer_activity_id"), "drawer_activity_id", "left_anti").select(
        "tran_id", F.lit("unknown_drawer").alias("rule")
    )
    unknown_account = tran.join(t.membership.select("membership_id"), "membership_id", "left_anti").select(
        "tran_id", F.lit("unknown_account").alias("rule")
    )
    parts = [mismatch, no_items, orphan, missing_original, no_tender, unknown_drawer, unknown_account]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def transaction_feed_check(spark: SparkSession, path: str, *, tables=None) -> DataFrame:
    """Every violating transaction with the feed rule it breaks."""
    return feed_violations(Tables.of(spark, path, tables))


def current_employee_record(spark: SparkSession, path: str, *, tables=None) -> DataFrame:
    """Latest job of each employee: an open one before ended ones, then the latest start, correction and record id."""
    t = Tables.of(spark, path, tables)
    open_end = F.coalesce("end_date", F.lit("9999-12-31").cast("date"))
    order = [open_end, F.col("start_date"), F.col("modified_utc_ts"), F.col("job_id")]
    values = ["first_name", "last_name", "job", "department_id", "club_id", "start_date", "end_date"]
    latest = latest_per_key(t.employee_job, ["employee_id"], order, values)
    return latest.withColumns({
        "first_name": F.trim("first_name"), "last_name": F.trim("last_name"), "employed": F.col("end_date").isNull(),
    })


# Club time zones as the check-in feed names them, with the region whose rules
# decide daylight saving, and the UTC offset in minutes of each zone label.
CLUB_TIME_ZONES = {
    "EST": ("America/New_York", "EST", "EDT"),
    "CST": ("America/Chicago", "CST", "CDT"),
    "MST": ("America/Denver", "MST", "MDT"),
    "PST": ("America/Los_Angeles", "PST", "PDT"),
    "AKST": ("America/Anchorage", "AKST", "AKDT"),
}
ZONE_LABEL_OFFSETS = {
    "EST": -300, "EDT": -240, "CST": -360, "CDT": -300, "MST": -420, "MDT": -360,
    "PST": -480, "PDT": -420, "AKST": -540, "AKDT": -480,
}


def checkin_clock_check(spark: SparkSession, path: str, *, tables=None) -> DataFrame:
    """Check-ins whose zone label or local time disagrees with their UTC time and the club's time zone.

    The club's region converts each UTC time to the true local time (daylight
    saving included), which names the label in force. Problems, one row each:
    ``missing_zone`` (no label), ``wrong_zone_label`` (a label other than the
    one in force, e.g. standard time in summer) and ``local_time_mismatch``
    (the recorded local time is not the UTC time shifted by its own label).
    Replayed rows count once. Row-wise work plus a broadcast of the club table.
    """
    t = Tables.of(spark, path, tables)
    zones = spark.createDataFrame(
        [(tz, region, std, dst, ZONE_LABEL_OFFSETS[std]) for tz, (region, std, dst) in CLUB_TIME_ZONES.items()],
        "time_zone string, region string, standard string, daylight string, standard_offset int",
    )
    labels = F.create_map(*[x for k, v in ZONE_LABEL_OFFSETS.items() for x in (F.lit(k), F.lit(v))])
    clubs = (t.dim("club").select("club_id", "time_zone").join((zones), "time_zone", "left"))
    rows = t.checkins.select("checkin_id", "club_id", "checkin_ts", "utc_ts", "zone").join(clubs, "club_id", "left")
    local = F.convert_timezone(F.lit("UTC"), F.col("region"), F.col("utc_ts"))
    in_force = F.when(
        F.timestamp_diff("MINUTE", F.col("utc_ts"), local) == F.col("standard_offset"), F.col("standard")
    ).otherwise(F.col("daylight"))
    label_offset = labels[F.col("zone")]
    shifted = F.timestamp_add("MINUTE", label_offset, F.col("utc_ts"))
    problems = F.array(
        F.when(F.col("zone").isNull(), F.lit("missing_zone")),
        F.when(F.col("zone").isNotNull() & F.col("region").isNotNull() & (F.col("zone") != F.col("expected_zone")), F.lit("wrong_zone_label")),
        F.when(label_offset.isNotNull() & (F.col("checkin_ts") != shifted), F.lit("local_time_mismatch")),
    )
    return (
        rows.withColumn("expected_zone", in_force)
        .select("checkin_id", "club_id", "zone", "expected_zone", "checkin_ts", "utc_ts", F.explode(problems).alias("problem"))
        .where(F.col("problem").isNotNull())
    )
