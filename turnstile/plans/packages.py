"""Prepaid packages and recurring products: sales, deliveries, balances, business splits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile import codes
from turnstile.functions.dates import add_months, date_lit, days_between, in_period, month_bounds, to_datetime, ts_lit
from turnstile.functions.money import zero, money, money_sum, ratio
from turnstile.operators.relational import active_at
from turnstile.operators.sequences import latest_before
from turnstile.sources.tables import Tables

START = "2025-01-01"
END = "2026-07-01"
MONTH = "2026-05-01"
AS_OF = "2026-06-01"


def _package_products(t: Tables) -> DataFrame:
    return t.dim("product").where(F.col("is_package")).select(
        "product_id", "department_id", "sessions_per_unit", "session_minutes"
    )


def package_sales(t: Tables, types=(codes.SALE,), start=None, end=None) -> DataFrame:
    """Non-void items of package products sold (or refunded) with their transaction fields."""
    trans = t.live_tran.where(F.col("tran_type_id").isin(list(types)))
    if start is not None:
        trans = in_period(trans, "post_ts", start, end)
    trans = trans.select("tran_id", "club_id", "membership_id", "member_id", "post_ts", "tran_type_id")
    items = t.tran_item.select(F.col("item_id").alias("package_item_id"), "tran_id", "product_id", "quantity", "amount")
    return trans.join(items, "tran_id").join(_package_products(t), "product_id")


def _session_weight() -> F.Column:
    return F.when(F.col("session_minutes") == 30, F.lit(0.5)).otherwise(F.lit(1.0)).cast("decimal(19,1)")


def sessions_with_products(t: Tables) -> DataFrame:
    """Delivered sessions with the package's product (department and session length)."""
    item_product = t.tran_item.select(F.col("item_id").alias("package_item_id"), "product_id")
    return t.package_session.join(item_product, "package_item_id", "left").join(_package_products(t), "product_id", "left")


def package_activity(spark: SparkSession, path: str, start=START, end=END, *, tables=None) -> DataFrame:
    """Package sales and deliveries per club, department and month; a 30-minute session counts half."""
    t = Tables.of(spark, path, tables)
    sold = package_sales(t, (codes.SALE,), start, end).select(
        "club_id", "department_id", F.trunc(F.to_date("post_ts"), "month").alias("month"),
        (F.col("quantity") * F.col("sessions_per_unit")).cast("bigint").alias("sold_sessions"),
        F.col("amount").alias("sold_amount"), F.lit(0).cast("bigint").alias("delivered"),
        F.lit(0).cast("decimal(19,1)").alias("weighted_delivered"), zero().alias("delivered_value"),
    )
    delivered = in_period(sessions_with_products(t), "delivered_ts", start, end).select(
        "club_id", "department_id", F.trunc(F.to_date("delivered_ts"), "month").alias("month"),
        F.lit(0).cast("bigint").alias("sold_sessions"), zero().alias("sold_amount"), F.lit(1).cast("bigint").alias("delivered"),
        _session_weight().alias("weighted_delivered"), F.col("session_price").alias("delivered_value"),
    )
    return sold.unionByName(delivered).groupBy("club_id", "department_id", "month").agg(
        F.coalesce(F.sum("sold_sessions"), F.lit(0)).cast("bigint").alias("sold_sessions"),
        money_sum(F.col("sold_amount")).alias("sold_amount"),
        F.sum("delivered").cast("bigint").alias("delivered"),
        F.sum("weighted_delivered").cast("decimal(19,1)").alias("weighted_delivered"),
        money_sum(F.col("delivered_value")).alias("delivered_value"),
    )


def package_balances(t: Tables, as_of) -> DataFrame:
    """Sessions sold, used and left on every package bought before ``as_of``."""
    at = ts_lit(as_of)
    sold = package_sales(t, (codes.SALE,)).where(F.col("post_ts") < at).select(
        "package_item_id", "member_id", "membership_id", "product_id", "amount",
        (F.col("quantity") * F.col("sessions_per_unit")).cast("bigint").alias("sold"),
    )
    used = (
        t.package_session.where(F.col("delivered_ts") < at)
        .groupBy("package_item_id")
        .agg(F.count("*").alias("used"))
    )
    return sold.join(used, "package_item_id", "left").withColumn(
        "used", F.coalesce(F.col("used"), F.lit(0)).cast("bigint")
    ).withColumn("left", F.col("sold") - F.col("used"))


def outstanding_sessions(spark: SparkSession, path: str, as_of=AS_OF, *, tables=None) -> DataFrame:
    """Sessions and money left on packages that are neither used up nor voided."""
    t = Tables.of(spark, path, tables)
    b = package_balances(t, as_of).where(F.col("left") > 0)
    return b.select(
        "package_item_id", "member_id", "product_id", "sold", "used", "left",
        money(F.col("amount") * F.col("left") / F.col("sold")).alias("value_left"),
    )


def packages_without_renewal(spark: SparkSession, path: str, as_of=AS_OF, *, tables=None) -> DataFrame:
    """Packages with sessions left whose account has no subscription that will bill again."""
    t = Tables.of(spark, path, tables)
    at = ts_lit(as_of)
    billing = t.subscription.where(F.col("termination_ts").isNull() | (F.col("termination_ts") > at)).select("membership_id")
    return (
        package_balances(t, as_of)
        .where(F.col("left") > 0)
        .join(billing, "membership_id", "left_anti")
        .select("package_item_id", "member_id", "membership_id", "left")
    )


def invalid_sessions(spark: SparkSession, path: str, start=START, end=END, *, tables=None) -> DataFrame:
    """Delivered sessions with no check-in by the member that day, with the latest earlier visit.

    Check-ins of members who had sessions are first reduced to one row per
    member and day holding the day's last check-in (an aggregate with a
    map-side step, so a member with very many swipes is combined before the
    shuffle). A session is invalid when its (member, day) has no such row.
    Because an invalid session's day has no check-in, its latest earlier visit
    is the last check-in of the latest earlier day: an as-of lookup over the
    member's days, whose number is bounded by the calendar, not by the swipes.
    """
    t = Tables.of(spark, path, tables)
    sessions = in_period(t.package_session, "delivered_ts", start, end).select(
        "session_id", "member_id", "club_id", "employee_id", "delivered_ts", F.to_date("delivered_ts").alias("_day")
    )
    members = sessions.select("member_id").distinct()
    days = (
        # All of the last session day counts, even if the period ends at noon.
        t.checkin.where(F.to_date("checkin_ts") <= F.to_date(ts_lit(end)))
        .select("member_id", "checkin_ts")
        .join(members, "member_id", "left_semi")
        .groupBy("member_id", F.to_date("checkin_ts").alias("_day"))
        .agg(F.max("checkin_ts").alias("day_last"))
    )
    invalid = sessions.join(days.select("member_id", "_day"), ["member_id", "_day"], "left_anti")
    probes = invalid.select("session_id", "member_id", "club_id", "employee_id", "delivered_ts")
    return latest_before(days.select("member_id", "day_last"), probes, "member_id", "day_last", "delivered_ts", "last_visit")


def old_new_business(spark: SparkSession, path: str, month=MONTH, lookback: int = 6, *, tables=None) -> DataFrame:
    """A month's package buyers split into old and new business by their purchases in the months before."""
    t = Tables.of(spark, path, tables)
    s, e = month_bounds(month)
    lb = add_months(s, -lookback)
    sales = package_sales(t, (codes.SALE, codes.REFUND), lb, e).where(F.col("member_id").isNotNull())
    in_month = F.col("post_ts") >= ts_lit(s)
    buyers = sales.where(in_month).groupBy("club_id", "member_id").agg(F.sum("amount").alias("amount"))
    history = sales.where(~in_month).groupBy("member_id").agg(F.sum("amount").alias("_before"))
    kind = F.when(F.coalesce(F.col("_before"), zero()) != 0, "old").otherwise("new")
    return (
        buyers.join(history, "member_id", "left")
        .groupBy("club_id", kind.alias("kind"))
        .agg(F.countDistinct("member_id").alias("buyers"), money_sum(F.col("amount")).alias("amount"))
    )


def penetration(spark: SparkSession, path: str, month=MONTH, *, tables=None) -> DataFrame:
    """Share of a club's active adult members who bought a package in the month."""
    t = Tables.of(spark, path, tables)
    s, e = month_bounds(month)
    accounts = t.membership.where(active_at(F.col("activation_ts"), F.col("expiration_ts"), ts_lit(e))).select(
        "membership_id", "club_id"
    )
    adults = (
        t.member.where(F.col("active") & F.col("member_type_id").isin(list(codes.ADULT_TYPES)))
        .select("member_id", "membership_id")
        .join(accounts, "membership_id")
    )
    bought = package_sales(t, (codes.SALE,), s, e).where(F.col("member_id").isNotNull()).select("member_id").distinct()
    return (
        adults.join(bought.withColumn("_b", F.lit(1)), "member_id", "left")
        .groupBy("club_id")
        .agg(F.countDistinct("member_id").alias("adults"), F.countDistinct(F.when(F.col("_b") == 1, F.col("member_id"))).alias("buyers"))
        .select("club_id", "adults", "buyers", ratio(F.col("buyers"), F.col("adults")).alias("rate"))
    )


def new_joiner_purchases(spark: SparkSession, path: str, month=MONTH, *, tables=None) -> DataFrame:
    """Share of a month's new adult members who bought a training package within 30 days of joining, per home club."""
    t = Tables.of(spark, path, tables)
    start, end = month_bounds(month)
    accounts = t.membership.where(
        (F.col("status_id") != codes.STATUS_SUSPENDED) & (F.col("expiration_ts").isNull() | (F.col("expiration_ts") > ts_lit(end)))
    ).select("membership_id", "club_id")
    joined = t.member.where(
        F.col("active") & (F.col("member_type_id") != codes.JUNIOR) & (F.col("join_date") >= date_lit(start)) & (F.col("join_date") < date_lit(end))
    ).select("member_id", "membership_id", "join_date").join(accounts, "membership_id")
    packages = t.dim("product").where("is_package").select("product_id")
    paid = t.tran_item.where(F.col("amount") != 0).select("tran_id", "product_id").join(packages, "product_id", "left_semi")
    sales = in_period(t.live_tran.where(F.col("tran_type_id") == codes.SALE), "post_ts", start, end + dt.timedelta(days=31))
    bought = sales.select("tran_id", "member_id", "post_ts").join(paid, "tran_id", "left_semi").join(joined.select("member_id", "join_date"), "member_id")
    buyers = bought.where(F.datediff(F.to_date("post_ts"), "join_date").between(0, 30)).select("member_id").distinct()
    return joined.join(buyers.withColumn("_bought", F.lit(True)), "member_id", "left").groupBy("club_id").agg(
        F.count("*").alias("joiners"), F.count("_bought").alias("buyers")
    ).withColumn("rate", F.col("buyers") / F.col("joiners"))


def session_statistics(spark: SparkSession, path: str, month=MONTH, *, tables=None) -> DataFrame:
    """Per club: package sales against weighted sessions delivered in a month and their value."""
    t = Tables.of(spark, path, tables)
    s, e = month_bounds(month)
    sales = package_sales(t, (codes.SALE, codes.REFUND), s, e).select(
        "club_id", F.col("amount").alias("sales"), F.lit(0).cast("decimal(19,1)").alias("weighted"), zero().alias("value")
    )
    delivered = in_period(sessions_with_products(t), "delivered_ts", s, e).select(
        "club_id", zero().alias("sales"), _session_weight().alias("weighted"), F.col("session_price").alias("value")
    )
    out = sales.unionByName(delivered).groupBy("club_id").agg(
        money_sum(F.col("sales")).alias("sales"),
        F.sum("weighted").cast("decimal(19,1)").alias("weighted"),
        money_sum(F.col("value")).alias("value"),
    )
    return out.select("club_id", "sales", "weighted", "value", ratio(F.col("value"), F.col("weighted")).alias("avg_price"))


def product_handoffs(spark: SparkSession, path: str, *, tables=None) -> DataFrame:
    """Recurring products that start one or two days after the same member's previous one ended.

    An equi-join on (member, the day the next one may start) replaces the
    inequality self-join: each ended subscription proposes its two possible
    start days, so the join never forms all pairs of a member's subscriptions.
    """
    t = Tables.of(spark, path, tables)
    subs = t.subscription.where(F.col("member_id").isNotNull())
    prev = subs.where(F.col("termination_ts").isNotNull()).select(
        "member_id", F.col("subscription_id").alias("previous_id"), F.col("product_id").alias("previous_product_id"),
        F.to_date("termination_ts").alias("_ended"),
    ).select("*", F.explode(F.array(F.lit(1), F.lit(2))).alias("gap_days")).withColumn(
        "_start", F.date_add(F.col("_ended"), F.col("gap_days"))
    )
    nxt = subs.select(
        "member_id", F.col("subscription_id").alias("next_id"), F.col("product_id").alias("next_product_id"),
        F.to_date("activation_ts").alias("_start"),
    )
    return prev.join(nxt, ["member_id", "_start"]).where(F.col("previous_id") != F.col("next_id")).select(
        "member_id", "previous_id", "next_id", "previous_product_id", "next_product_id", F.col("gap_days").cast("int")
    )


def booking_reports(spark: SparkSession, path: str, as_of=AS_OF, days: int = 30, *, tables=None) -> DataFrame:
    """Upcoming training sessions of members who are leaving, with their trainer and next session.

    The session log records deliveries, so bookings are read as sessions
    delivered in the ``days`` after ``as_of``; a member is leaving when the
    account has a cancellation request or an expiration after ``as_of``.
    """
    t = Tables.of(spark, path, tables)
    at = to_datetime(as_of)
    leaving = t.membership.where(
        (F.col("cancel_requested_ts").isNotNull() & (F.col("cancel_requested_ts") <= ts_lit(at)))
        | (F.col("expiration_ts") > ts_lit(at))
    ).select("membership_id", "expiration_ts")
    members = t.member.select("member_id", "membership_id").join(leaving, "membership_id")
    upcoming = in_period(t.package_session, "delivered_ts", at, at + dt.timedelta(days=days)).join(members, "member_id")
    return upcoming.groupBy("member_id", "membership_id", "expiration_ts").agg(
        F.count("*").alias("sessions"),
        F.min(F.struct("delivered_ts", "employee_id", "club_id")).alias("_next"),
        money_sum(F.col("session_price")).alias("value"),
    ).select(
        "member_id", "membership_id", "expiration_ts", "sessions", F.col("_next.delivered_ts").alias("next_session_ts"),
        F.col("_next.employee_id").alias("next_employee_id"), F.col("_next.club_id").alias("next_club_id"), "value",
        days_between(ts_lit(at), F.col("_next.delivered_ts")).alias("days_to_next"),
    )
