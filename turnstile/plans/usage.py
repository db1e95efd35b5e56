"""Facility usage: visit counts, time-of-day histograms, demographics, engagement and the child centre.

Check-ins are the largest table and one club holds a large share of them, so
everything here aggregates with map-side partial aggregation first; no window
or collect is keyed by club.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile import codes
from turnstile.functions.dates import age_months, age_years, date_lit, in_period, quarter_hour_bin, to_date, to_datetime, ts_lit
from turnstile.functions.money import money_sum
from turnstile.operators.sequences import count_open
from turnstile.sources.tables import Tables

START = "2025-01-01"
END = "2026-07-01"
AS_OF = "2026-06-01"
DAY = "2026-06-15"
NOW = "2026-06-15T18:00:00"
WEEK = "2026-06-08"
FEED_NOW = "2026-06-30T12:00:00"


def visits(t: Tables, start, end) -> DataFrame:
    """Check-ins in ``[start, end)`` with feed replays kept once."""
    return in_period(t.checkin, "checkin_ts", start, end).dropDuplicates(["checkin_id"])


def usage_summary(spark: SparkSession, path: str, start=START, end=END, *, tables=None) -> DataFrame:
    """Visits and distinct visitors at club, region and company level in one result.

    Check-ins are reduced once to one row per club and member with the
    member's distinct visits there (the only shuffle of the check-in table; a
    check-in and its replays belong to one club). Every level is then an
    aggregate of that much smaller table: visits add up, visitors are distinct
    members of the level, so a member seen at two clubs of a region counts once
    for the region.
    """
    t = Tables.of(spark, path, tables)
    region = t.dim("club").select("club_id", "region_id")
    per_member = (
        in_period(t.checkin, "checkin_ts", start, end)
        .groupBy("club_id", "member_id")
        .agg(F.countDistinct("checkin_id").alias("visits"))
        .join(region, "club_id", "left")
    )
    clubs = per_member.groupBy("region_id", "club_id").agg(
        F.sum("visits").alias("visits"), F.count("*").alias("visitors")
    ).select(F.lit("club").alias("level"), "region_id", "club_id", "visits", "visitors")
    regions = (
        per_member.groupBy("region_id", "member_id").agg(F.sum("visits").alias("visits"))
        .groupBy("region_id").agg(F.sum("visits").alias("visits"), F.count("*").alias("visitors"))
        .select(F.lit("region").alias("level"), "region_id", F.lit(None).cast("bigint").alias("club_id"), "visits", "visitors")
    )
    company = (
        per_member.groupBy("member_id").agg(F.sum("visits").alias("visits"))
        .agg(F.coalesce(F.sum("visits"), F.lit(0)).alias("visits"), F.count("*").alias("visitors"))
        .select(
            F.lit("company").alias("level"), F.lit(None).cast("bigint").alias("region_id"),
            F.lit(None).cast("bigint").alias("club_id"), "visits", "visitors",
        )
    )
    return clubs.unionByName(regions).unionByName(company).select(
        "level", "region_id", "club_id", F.col("visits").cast("bigint").alias("visits"), "visitors"
    )


def usage_quarter_hours(spark: SparkSession, path: str, start=START, end=END, *, tables=None) -> DataFrame:
    """Visits per club, hour and quarter-hour bin (minutes 0-15, 16-30, 31-45, 46-59)."""
    t = Tables.of(spark, path, tables)
    rows = in_period(t.checkin, "checkin_ts", start, end)
    return rows.groupBy(
        "club_id", F.hour("checkin_ts").alias("hour"), quarter_hour_bin(F.col("checkin_ts")).alias("bin")
    ).agg(F.countDistinct("checkin_id").alias("visits"))


def age_band(age: F.Column) -> F.Column:
    return (
        F.when(age.isNull(), "unknown")
        .when(age < 19, "under_19")
        .when(age <= 25, "19_25")
        .when(age <= 40, "26_40")
        .when(age <= 55, "41_55")
        .otherwise("over_55")
    )


def clean_gender() -> F.Column:
    g = F.upper(F.trim(F.col("gender")))
    return F.when(g.isin("M", "F"), g).otherwise(F.lit("U"))


def usage_demographics(spark: SparkSession, path: str, start=START, end=END, *, tables=None) -> DataFrame:
    """Visits per club, hour, gender and age band."""
    t = Tables.of(spark, path, tables)
    people = t.member.select("member_id", "dob", "gender")
    rows = visits(t, start, end).select("checkin_id", "club_id", "member_id", "checkin_ts").join(people, "member_id", "left")
    return rows.groupBy(
        "club_id",
        F.hour("checkin_ts").alias("hour"),
        clean_gender().alias("gender"),
        age_band(age_years(F.col("dob"), F.col("checkin_ts"))).alias("band"),
    ).agg(F.count("*").alias("visits"))


def _account_visits(t: Tables, accounts: DataFrame) -> DataFrame:
    """Check-ins of the given accounts' members."""
    members = t.member.select("member_id", "membership_id").join(accounts.select("membership_id"), "membership_id", "left_semi")
    return t.checkin.select("checkin_id", "member_id", "checkin_ts").join(members, "member_id")


def low_usage_new_members(spark: SparkSession, path: str, as_of=AS_OF, *, tables=None) -> DataFrame:
    """Accounts activated 31 days ago with fewer than five visits by their members."""
    t = Tables.of(spark, path, tables)
    at = to_datetime(as_of).date()
    day = at - dt.timedelta(days=31)
    accounts = t.membership.where(
        (F.to_date("activation_ts") == F.lit(day)) & (F.col("status_id") != codes.STATUS_TERMINATED)
    ).select("membership_id", "club_id")
    rows = (
        _account_visits(t, accounts)
        .where((F.col("checkin_ts") >= ts_lit(day)) & (F.col("checkin_ts") < ts_lit(at)))
        .groupBy("membership_id")
        .agg(F.countDistinct("checkin_id").alias("visits"))
    )
    return (
        accounts.join(rows, "membership_id", "left")
        .select("membership_id", "club_id", F.coalesce(F.col("visits"), F.lit(0)).cast("bigint").alias("visits"))
        .where(F.col("visits") < 5)
    )


def dormant_members(spark: SparkSession, path: str, as_of=AS_OF, days: int = 57, *, tables=None) -> DataFrame:
    """Primary members of open accounts with no visit for ``days`` days (activation date when never seen)."""
    t = Tables.of(spark, path, tables)
    at = date_lit(as_of)
    accounts = t.membership.where(F.col("status_id") == codes.STATUS_ACTIVE).select("membership_id", "activation_ts")
    primaries = t.member.where(F.col("member_type_id") == codes.PRIMARY).select("member_id", "membership_id").join(accounts, "membership_id")
    last = (
        t.checkin.where(F.col("checkin_ts") < ts_lit(as_of))
        .join(primaries.select("member_id"), "member_id", "left_semi")
        .groupBy("member_id")
        .agg(F.max("checkin_ts").alias("_last"))
    )
    last_visit = F.coalesce(F.to_date("_last"), F.to_date("activation_ts"))
    return (
        primaries.join(last, "member_id", "left")
        .select("member_id", "membership_id", last_visit.alias("last_visit"))
        .withColumn("idle_days", F.datediff(at, F.col("last_visit")).cast("int"))
        .where(F.col("idle_days") >= days)
    )


def latest_visits(checkins: DataFrame) -> DataFrame:
    """``member_id`` and the date of the member's latest visit, ``last_visit``."""
    return checkins.groupBy("member_id").agg(F.to_date(F.max("checkin_ts")).alias("last_visit"))


def newly_dormant(t: Tables, visits: DataFrame, last_run, as_of, days: int = 57) -> DataFrame:
    """Primary members whose last visit became ``days`` days old after ``last_run`` and by ``as_of``.

    ``visits`` has each member's latest visit before ``as_of``; members without
    one are counted from their account's activation.
    """
    accounts = t.membership.where(F.col("status_id") == codes.STATUS_ACTIVE).select("membership_id", "club_id", "activation_ts")
    members = t.member.where(F.col("active") & (F.col("member_type_id") == codes.PRIMARY)).select("member_id", "membership_id")
    seen = members.join(accounts, "membership_id").join(visits, "member_id", "left").select(
        "member_id", "membership_id", "club_id", F.coalesce("last_visit", F.to_date("activation_ts")).alias("last_visit")
    )
    reached = F.date_add("last_visit", days)
    return seen.withColumn("dormant_on", reached).where((F.col("dormant_on") > date_lit(last_run)) & (F.col("dormant_on") <= date_lit(as_of)))


def newly_dormant_members(spark: SparkSession, path: str, last_run="2026-05-25", as_of=AS_OF, days: int = 57, *, tables=None) -> DataFrame:
    """Members who reached ``days`` days without a visit since the last run, for reactivation calls."""
    t = Tables.of(spark, path, tables)
    return newly_dormant(t, latest_visits(t.checkin.where(F.col("checkin_ts") < ts_lit(to_date(as_of)))), last_run, as_of, days)


def trailing_active_visitors(spark: SparkSession, path: str, start="2026-05-01", end="2026-05-31", days: int = 30, *, tables=None) -> DataFrame:
    """Active members per club and day, counted over the trailing ``days`` days, with those gained and lost.

    A visit keeps its member active for ``days`` days. A member is gained on a
    visit with no other in the days before, and lost when the last one runs out.
    So every member and club gives two rows for each unbroken stretch of
    activity, whatever the number of days, and the active are a running sum.
    """
    t = Tables.of(spark, path, tables)
    first, last = to_date(start), to_date(end)
    # A member seen on the earliest day read is still active on the day before start.
    seen = in_period(t.checkin, "checkin_ts", first - dt.timedelta(days=days), last + dt.timedelta(days=1))
    by_day = Window.partitionBy("club_id", "member_id").orderBy("day")
    visits = seen.select("club_id", "member_id", F.to_date("checkin_ts").alias("day")).distinct().select(
        "club_id", "day", F.lag("day").over(by_day).alias("before"), F.lead("day").over(by_day).alias("after")
    )
    gained = F.when(F.col("before").isNull() | (F.datediff("day", "before") > days), F.struct("day", F.lit(1).alias("gained"), F.lit(0).alias("lost")))
    runs_out = F.date_add("day", days)
    lost = F.when(F.col("after").isNull() | (F.datediff("after", "day") > days), F.struct(runs_out.alias("day"), F.lit(0).alias("gained"), F.lit(1).alias("lost")))
    changes = visits.select("club_id", F.inline(F.array_compact(F.array(gained, lost)))).groupBy("club_id", "day").agg(
        F.sum("gained").alias("gained"), F.sum("lost").alias("lost")
    )
    by_club = Window.partitionBy("club_id").orderBy("day")
    steps = changes.where(F.col("day") <= F.lit(last)).select(
        "*", F.sum(F.col("gained") - F.col("lost")).over(by_club).alias("active"),
        F.coalesce(F.lead("day").over(by_club), F.lit(last + dt.timedelta(days=1))).alias("next"),
    )
    # Until the next change the number stays the same.
    on = F.explode(F.sequence("day", F.date_sub("next", 1))).alias("on")
    changed = F.col("on") == F.col("day")
    return steps.select("*", on).where((F.col("on") >= F.lit(first)) & ((F.col("active") > 0) | (changed & (F.col("lost") > 0)))).select(
        "club_id", F.col("on").alias("day"), "active",
        F.when(changed, F.col("gained")).otherwise(0).alias("gained"), F.when(changed, F.col("lost")).otherwise(0).alias("lost"),
    )


def declining_usage(spark: SparkSession, path: str, as_of=AS_OF, *, tables=None) -> DataFrame:
    """Accounts 90 to 180 days old whose visits fall strictly across three 30-day windows."""
    t = Tables.of(spark, path, tables)
    at = to_datetime(as_of).date()
    accounts = t.membership.where(
        (F.col("status_id") != codes.STATUS_TERMINATED)
        & (F.to_date("activation_ts") >= F.lit(at - dt.timedelta(days=180)))
        & (F.to_date("activation_ts") <= F.lit(at - dt.timedelta(days=90)))
    ).select("membership_id", "club_id")
    d = F.to_date("checkin_ts")

    def window(lo, hi):
        return (d >= F.lit(at - dt.timedelta(days=lo))) & (d < F.lit(at - dt.timedelta(days=hi)))

    counts = (
        _account_visits(t, accounts)
        .where(window(90, 0))
        .groupBy("membership_id")
        .agg(
            F.countDistinct(F.when(window(90, 60), F.col("checkin_id"))).alias("v1"),
            F.countDistinct(F.when(window(60, 30), F.col("checkin_id"))).alias("v2"),
            F.countDistinct(F.when(window(30, 0), F.col("checkin_id"))).alias("v3"),
        )
    )
    return (
        accounts.join(counts, "membership_id")
        .where((F.col("v1") > F.col("v2")) & (F.col("v2") > F.col("v3")))
        .select("membership_id", "club_id", "v1", "v2", "v3")
    )


def away_usage(spark: SparkSession, path: str, start=START, end=END, *, tables=None) -> DataFrame:
    """Members who visit other clubs more often than their home club."""
    t = Tables.of(spark, path, tables)
    home = t.member.select("member_id", "membership_id").join(
        t.membership.select("membership_id", F.col("club_id").alias("home_club_id")), "membership_id"
    )
    per_club = (
        in_period(t.checkin, "checkin_ts", start, end)
        .groupBy("member_id", "club_id")
        .agg(F.countDistinct("checkin_id").alias("n"))
        .join(home, "member_id")
    )
    is_home = F.col("club_id") == F.col("home_club_id")
    summary = per_club.groupBy("member_id", "home_club_id").agg(
        F.coalesce(F.sum(F.when(is_home, F.col("n"))), F.lit(0)).cast("bigint").alias("home_visits"),
        F.coalesce(F.sum(F.when(~is_home, F.col("n"))), F.lit(0)).cast("bigint").alias("away_visits"),
        F.max(F.when(~is_home, F.struct(F.col("n"), (-F.col("club_id")).alias("neg_club")))).alias("_top"),
    )
    return summary.where(F.col("away_visits") > F.col("home_visits")).select(
        "member_id", "home_club_id", "home_visits", "away_visits", (-F.col("_top.neg_club")).alias("top_away_club")
    )


def child_stays(t: Tables, condition) -> DataFrame:
    """Child-centre stays that meet ``condition``; replays are exact copies, so they are filtered before they are removed."""
    return t.checkin.where((F.col("area") == "child_center") & condition).dropDuplicates(["checkin_id"])


def stay_end(now) -> Column:
    """When a child-centre stay ends: open ones at ``now`` if they began on its date, else at 23:59 of their day."""
    now_ts = to_datetime(now)
    late = F.to_date("checkin_ts").cast("timestamp_ntz") + F.expr("INTERVAL '23:59' HOUR TO MINUTE")
    return F.coalesce("checkout_ts", F.when(F.to_date("checkin_ts") == F.lit(now_ts.date()), ts_lit(now_ts)).otherwise(late))


def ticks_until(ts: Column, start: dt.datetime, step: int) -> Column:
    """Number of ticks from ``start``, the first one not counted, up to and including ``ts``."""
    return F.floor(F.timestamp_diff("SECOND", ts_lit(start), ts) / (60 * step))


def stays_reaching(t: Tables, start: dt.datetime, end: dt.datetime, now) -> DataFrame:
    """Child-centre stays that lie at least partly in ``[start, end)``, with ``stay_end``."""
    today = dt.datetime.combine(to_datetime(now).date(), dt.time())
    # A stay reaches the period if it ends after its start, or is open and began in it or on now's date.
    reaches = (F.col("checkout_ts") > ts_lit(start)) | (F.col("checkout_ts").isNull() & (F.col("checkin_ts") >= ts_lit(min(start, today))))
    stays = child_stays(t, (F.col("checkin_ts") < ts_lit(end)) & reaches)
    return stays.withColumn("stay_end", stay_end(now)).where(F.col("stay_end") > ts_lit(start))


def occupancy_ticks(t: Tables, day, now, step: int = 15) -> DataFrame:
    """Children present at each club and tick of ``day``; a stay counts at tick t when in < t <= out."""
    start = dt.datetime.combine(to_datetime(day).date(), dt.time())
    stays = stays_reaching(t, start, start + dt.timedelta(days=1), now)
    # Slot 0 is the first tick after midnight.
    first, last = (ticks_until(F.col(c), start, step) for c in ("checkin_ts", "stay_end"))
    counts = count_open(stays, ["club_id"], first, last - 1, 24 * 60 // step)
    tick = ts_lit(start) + F.make_dt_interval(mins=(F.col("slot") + 1) * step)
    return counts.select("club_id", tick.alias("tick"), "present")


def child_center_age_occupancy(
    spark: SparkSession, path: str, start="2026-06-01", end="2026-06-30", now=FEED_NOW, *, tables=None
) -> DataFrame:
    """Average number of children present per club, time of day and age from ``start`` to ``end``, both included.

    A child's age is that on the day of the stay, in full months below one year
    and else in full years; ``all`` also covers children without a birth date.
    A stay over several days counts on each of them.
    """
    t = Tables.of(spark, path, tables)
    first_day = dt.datetime.combine(to_datetime(start).date(), dt.time())
    days = (to_datetime(end).date() - first_day.date()).days + 1
    stays = stays_reaching(t, first_day, first_day + dt.timedelta(days=days), now).join(t.member.select("member_id", "dob"), "member_id")
    months = age_months(F.col("dob"), F.col("checkin_ts"))
    years = F.floor(months / 12)
    group = F.when(months.isNull(), None).when(months.between(3, 11), "infant").when(months < 24, "1").when(years > 10, "11+").otherwise(years.cast("string"))
    grouped = stays.withColumn("age_group", F.explode(F.array_compact(F.array(F.lit("all"), group))))
    # Ticks are numbered through the whole period; midnight of the first day is 0.
    total = 96 * days
    tick_after = F.greatest(ticks_until(F.col("checkin_ts"), first_day, 15) + 1, F.lit(0))
    last_tick = F.least(ticks_until(F.col("stay_end"), first_day, 15), F.lit(total - 1))
    # A stay is cut at midnight, so it covers one run of slots on each of its days.
    day = F.explode(F.sequence(F.floor(tick_after / 96), F.floor(last_tick / 96))).alias("day")
    cut = grouped.where(last_tick >= tick_after).select("club_id", "age_group", tick_after.alias("a"), last_tick.alias("b"), day)
    first, last = F.greatest(F.col("a") - 96 * F.col("day"), F.lit(0)), F.least(F.col("b") - 96 * F.col("day"), F.lit(95))
    time = F.format_string("%02d:%02d", F.floor(F.col("slot") / 4), F.col("slot") % 4 * 15)
    return count_open(cut, ["club_id", "age_group"], first, last, 96).where("present > 0").select(
        "club_id", time.alias("time_of_day"), "age_group", "present", F.floor(F.col("present") / days).alias("average")
    )


def occupancy(spark: SparkSession, path: str, day=DAY, now=NOW, step: int = 15, *, tables=None) -> DataFrame:
    """Children present in each club's child centre at every tick of a day."""
    return occupancy_ticks(Tables.of(spark, path, tables), day, now, step)


def occupancy_daily_average(ticks: DataFrame) -> DataFrame:
    """Integer quotient of the day's headcount by the ticks with anyone present."""
    return ticks.groupBy("club_id").agg(
        F.sum("present").alias("_sum"), F.count(F.when(F.col("present") > 0, 1)).alias("_n")
    ).select("club_id", F.when(F.col("_n") > 0, F.expr("_sum div _n")).otherwise(F.lit(0)).cast("bigint").alias("daily_average"))


def overstays(spark: SparkSession, path: str, now=NOW, minutes: int = 120, *, tables=None) -> DataFrame:
    """Child-centre stays over the limit, missing check-outs, and children present now."""
    t = Tables.of(spark, path, tables)
    now_ts = ts_lit(now)
    stays = child_stays(t, F.col("checkin_ts") <= now_ts)
    end = F.coalesce(F.col("checkout_ts"), now_ts)
    minutes_in = F.timestamp_diff("MINUTE", F.col("checkin_ts"), end).cast("bigint")
    status = (
        F.when(F.col("checkout_ts").isNull() & (F.to_date("checkin_ts") == F.to_date(now_ts)), "present")
        .when(F.col("checkout_ts").isNull(), "missing_checkout")
        .when(F.col("_m") > minutes, "overstay")
    )
    return (
        stays.withColumn("_m", minutes_in)
        .withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select("checkin_id", "club_id", "member_id", "checkin_ts", F.col("_m").alias("minutes_in"), "status")
    )


def feed_freshness(spark: SparkSession, path: str, now=FEED_NOW, *, tables=None) -> DataFrame:
    """Latest check-in received per displayed club within the last 72 hours, flagged when stale."""
    t = Tables.of(spark, path, tables)
    now_dt = to_datetime(now)
    recent = t.checkin.where(
        (F.col("loaded_utc_ts") > ts_lit(now_dt - dt.timedelta(hours=72))) & (F.col("loaded_utc_ts") <= ts_lit(now_dt))
    ).groupBy("club_id").agg(F.max("utc_ts").alias("last_checkin"))
    clubs = t.dim("club").where(F.col("display")).select("club_id")
    stale = F.col("last_checkin").isNull() | (F.col("last_checkin") < ts_lit(now_dt - dt.timedelta(hours=2)))
    return clubs.join(recent, "club_id", "left").select("club_id", "last_checkin", stale.alias("stale"))


def purchases_with_visits(spark: SparkSession, path: str, week=WEEK, *, tables=None) -> DataFrame:
    """Members' card café purchases in a week, paired with their check-ins that week."""
    t = Tables.of(spark, path, tables)
    w0 = dt.datetime.combine(to_datetime(week).date(), dt.time())
    w1 = w0 + dt.timedelta(days=7)
    cafe = t.dim("product").where(F.col("department") == "Cafe").select("product_id")
    buys = (
        in_period(t.live_tran, "post_ts", w0, w1)
        .where(
            (F.col("tran_type_id") == codes.SALE)
            & F.col("payment_type_id").isin(list(codes.CARD_TENDERS))
            & F.col("member_id").isNotNull()
        )
        .join(t.tran_item.select("tran_id", "product_id").join(cafe, "product_id", "left_semi"), "tran_id", "left_semi")
        .groupBy("member_id")
        .agg(F.count("*").alias("purchases"), money_sum(F.col("amount")).alias("spend"))
    )
    seen = (
        in_period(t.checkin, "checkin_ts", w0, w1)
        .join(buys.select("member_id"), "member_id", "left_semi")
        .groupBy("member_id")
        .agg(F.countDistinct("checkin_id").alias("visits"))
    )
    return buys.join(seen, "member_id", "left").select(
        "member_id", "purchases", "spend", F.coalesce(F.col("visits"), F.lit(0)).cast("bigint").alias("visits")
    )


def approx_club_reach(spark: SparkSession, path: str, start=START, end=END, lg_config_k: int = 14, *, tables=None) -> DataFrame:
    """Approximate distinct visitors per club and month with a DataSketches HLL sketch.

    With ``lg_config_k = 14`` (16,384 buckets) the relative standard error is
    about 0.8%, so estimates stay within 5% by a wide margin; small sets are
    kept as lists of 26-bit coupons and are all but exact. Sketches are built
    with a map-side partial step and merge across partitions, so the flagship
    club never needs its members in one place. Replays carry the same member
    and cannot change a distinct count.
    """
    t = Tables.of(spark, path, tables)
    return (
        in_period(t.checkin, "checkin_ts", start, end)
        .groupBy("club_id", F.trunc(F.to_date("checkin_ts"), "month").alias("month"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("member_id", lg_config_k)).cast("double").alias("visitors_estimate"))
    )


def visit_percentiles(spark: SparkSession, path: str, start=START, end=END, accuracy: int = 10_000, *, tables=None) -> DataFrame:
    """Approximate median and 90th percentile of visits per visiting member, per club."""
    t = Tables.of(spark, path, tables)
    per_member = (
        in_period(t.checkin, "checkin_ts", start, end)
        .groupBy("club_id", "member_id")
        .agg(F.countDistinct("checkin_id").alias("n"))
    )
    return per_member.groupBy("club_id").agg(
        F.count("*").alias("members"),
        F.percentile_approx("n", [0.5, 0.9], accuracy).alias("_p"),
    ).select("club_id", "members", F.col("_p")[0].cast("double").alias("p50"), F.col("_p")[1].cast("double").alias("p90"))


def guest_usage(spark: SparkSession, path: str, start=START, end=END, allowance: int = 12, *, tables=None) -> DataFrame:
    """Visits to clubs other than the home club per plan, against a yearly allowance of away visits.

    The check-in feed names no guests, so a visit away from the home club is
    the closest measure of allowance use: each account's away visits are
    counted and placed at 25, 50, 75 or 100 percent of the allowance.
    """
    t = Tables.of(spark, path, tables)
    home = t.member.select("member_id", "membership_id").join(
        t.membership.select("membership_id", "type_id", F.col("club_id").alias("home_club_id")), "membership_id"
    )
    away = (
        visits(t, start, end)
        .select("checkin_id", "member_id", "club_id")
        .join(home, "member_id")
        .where(F.col("club_id") != F.col("home_club_id"))
        .groupBy("type_id", "membership_id")
        .agg(F.count("*").alias("away_visits"))
    )
    used = F.col("away_visits") * 100 / F.lit(allowance)
    level = F.when(used >= 100, 100).when(used >= 75, 75).when(used >= 50, 50).when(used >= 25, 25).otherwise(0)
    return away.groupBy("type_id", level.alias("allowance_pct")).agg(
        F.count("*").alias("accounts"), F.sum("away_visits").cast("bigint").alias("away_visits")
    )


def child_checkins(spark: SparkSession, path: str, start=START, end=END, *, tables=None) -> DataFrame:
    """Child-centre check-ins per club by the child's exact age and gender, with distinct children and accounts.

    Age is whole years at the check-in date (birthday rule), NULL when the
    birth date is unknown; gender is cleaned to M, F or U. Replayed rows count
    once.
    """
    t = Tables.of(spark, path, tables)
    kids = t.member.select("member_id", "membership_id", "dob", "gender")
    stays = in_period(t.checkin.where(F.col("area") == "child_center"), "checkin_ts", start, end).select(
        "checkin_id", "club_id", "member_id", "checkin_ts"
    )
    return (
        stays.join(kids, "member_id", "left")
        .groupBy(
            "club_id", age_years(F.col("dob"), F.col("checkin_ts")).alias("age"), clean_gender().alias("gender")
        )
        .agg(
            F.countDistinct("checkin_id").alias("checkins"),
            F.countDistinct("member_id").alias("children"),
            F.countDistinct("membership_id").alias("accounts"),
        )
    )


def new_member_milestones(spark: SparkSession, path: str, as_of=AS_OF, milestones=(30, 60, 90, 120), *, tables=None) -> DataFrame:
    """Active members who joined exactly 30, 60, 90 or 120 days before ``as_of``, with their visits of the last 30 days.

    For welcome and retention mailings: each member appears on the day of a
    milestone with the number of distinct check-ins in ``[as_of - 30 days,
    as_of)``, zero included.
    """
    t = Tables.of(spark, path, tables)
    at = to_datetime(as_of).date()
    days = F.datediff(F.lit(at), F.col("join_date"))
    live = t.membership.where(F.col("status_id") != codes.STATUS_TERMINATED).select("membership_id", "club_id")
    members = (
        t.member.where(F.col("active") & days.isin(list(milestones)))
        .join(live, "membership_id")
        .select("member_id", "membership_id", "club_id", "join_date", days.cast("int").alias("milestone_days"))
    )
    recent = (
        in_period(t.checkin, "checkin_ts", at - dt.timedelta(days=30), at)
        .join(members.select("member_id"), "member_id", "left_semi")
        .groupBy("member_id")
        .agg(F.countDistinct("checkin_id").alias("visits_30"))
    )
    return members.join(recent, "member_id", "left").select(
        "member_id", "membership_id", "club_id", "join_date", "milestone_days",
        F.coalesce(F.col("visits_30"), F.lit(0)).cast("bigint").alias("visits_30"),
    )
