"""Membership lifecycle: roll-forward, daily sales, cancellations, tenure, audits, contact lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile import codes
from turnstile.functions.dates import (
    add_months, age_years, date_lit, in_period, month_bounds, months_crossed, to_datetime, ts_lit,
)
from turnstile.functions.money import zero, money, money_sum
from turnstile.operators.relational import active_at
from turnstile.sources.tables import Tables

START = "2025-01-01"
END = "2026-07-01"
MONTH = "2026-05-01"
AS_OF = "2026-06-01"
BUSINESS_DATE = "2026-05-11"
JUNIOR_AGE_LIMIT = 19


def _is_active(at) -> F.Column:
    return active_at(F.col("activation_ts"), F.col("expiration_ts"), ts_lit(at))


def membership_rollforward(spark: SparkSession, path: str, month=MONTH, *, tables=None) -> DataFrame:
    """Accounts and dues at a month's start, new, terminated, still to terminate and at its end, per club and plan."""
    t = Tables.of(spark, path, tables)
    s, e = month_bounds(month)
    opening, closing = _is_active(s), _is_active(e)
    new = (F.col("activation_ts") >= ts_lit(s)) & (F.col("activation_ts") < ts_lit(e))
    ended = (F.col("expiration_ts") >= ts_lit(s)) & (F.col("expiration_ts") < ts_lit(e))
    pending = (F.col("status_id") == codes.STATUS_PENDING_TERMINATION) & (F.col("expiration_ts") >= ts_lit(e))
    return t.membership.groupBy("club_id", "type_id").agg(
        F.count(F.when(opening, 1)).alias("opening"),
        F.count(F.when(new, 1)).alias("new"),
        F.count(F.when(ended, 1)).alias("terminated"),
        F.count(F.when(closing, 1)).alias("closing"),
        F.count(F.when(pending, 1)).alias("pending"),
        money_sum(F.when(opening, F.col("dues_price"))).alias("opening_dues"),
        money_sum(F.when(closing, F.col("dues_price"))).alias("closing_dues"),
    ).where((F.col("opening") + F.col("new") + F.col("terminated") + F.col("closing") + F.col("pending")) > 0)


def _fee_items(t: Tables, start, end) -> DataFrame:
    fees = t.dim("product").where(F.col("category") == codes.CAT_ENROLLMENT_FEE).select("product_id")
    trans = in_period(t.live_tran.where(F.col("tran_type_id") == codes.SALE), "post_ts", start, end).select(
        "tran_id", "membership_id", "club_id", "post_ts", "employee_id"
    )
    return trans.join(t.tran_item.select("tran_id", "item_id", "product_id", "amount").join(fees, "product_id", "left_semi"), "tran_id")


def daily_sales_summary(spark: SparkSession, path: str, as_of=AS_OF, *, tables=None) -> DataFrame:
    """Month-to-date new accounts, enrolment-fee sales, joins without a fee and expirations per club.

    The period runs from the first day of yesterday's month to ``as_of``, so
    the run on the 1st reports the whole prior month.
    """
    t = Tables.of(spark, path, tables)
    today = to_datetime(as_of).replace(hour=0, minute=0, second=0, microsecond=0)
    yesterday = today - dt.timedelta(days=1)
    start = yesterday.replace(day=1)
    m = t.membership

    def in_period(c):
        return (F.col(c) >= ts_lit(start)) & (F.col(c) < ts_lit(today))

    def on_yesterday(c):
        return (F.col(c) >= ts_lit(yesterday)) & (F.col(c) < ts_lit(today))

    fees = _fee_items(t, start, today)
    paid_fee = fees.select("membership_id").distinct()
    new = m.where(in_period("created_ts")).select("membership_id", "club_id", "created_ts")
    accounts = (
        new.join(paid_fee.withColumn("_fee", F.lit(True)), "membership_id", "left")
        .groupBy("club_id")
        .agg(
            F.count("*").alias("new_accounts"),
            F.count(F.when(on_yesterday("created_ts"), 1)).alias("new_yesterday"),
            F.count(F.when(F.col("_fee").isNull(), 1)).alias("no_fee_joins"),
        )
    )
    expirations = (
        m.where((F.col("status_id") == codes.STATUS_TERMINATED) & in_period("expiration_ts"))
        .groupBy("club_id")
        .agg(
            F.count("*").alias("expirations"),
            F.count(F.when(on_yesterday("expiration_ts"), 1)).alias("expired_yesterday"),
        )
    )
    fee_amount = fees.groupBy("club_id").agg(money_sum(F.col("amount")).alias("fee_amount"))
    none = F.lit(0).cast("bigint")
    return (
        accounts.join(expirations, "club_id", "full")
        .join(fee_amount, "club_id", "full")
        .select(
            "club_id",
            F.coalesce("new_accounts", none).alias("new_accounts"),
            F.coalesce("new_yesterday", none).alias("new_yesterday"),
            F.coalesce("fee_amount", zero()).alias("fee_amount"),
            F.coalesce("no_fee_joins", none).alias("no_fee_joins"),
            F.coalesce("expirations", none).alias("expirations"),
            F.coalesce("expired_yesterday", none).alias("expired_yesterday"),
        )
    )


def cash_reductions(spark: SparkSession, path: str, month="2026-05-01", *, tables=None) -> DataFrame:
    """Enrolment-fee and add-on sales of accounts that cancelled within 30 days of joining."""
    t = Tables.of(spark, path, tables)
    s, e = month_bounds(month)
    cancelled = t.membership.where(
        (F.col("cancel_requested_ts") >= ts_lit(s))
        & (F.col("cancel_requested_ts") < ts_lit(e))
        & (F.col("cancel_requested_ts") <= F.col("created_ts") + F.expr("INTERVAL 30 DAYS"))
        & (F.col("cancel_requested_ts") >= F.col("created_ts"))
    ).select("membership_id", "created_ts", "cancel_requested_ts")
    addons = t.dim("product").where(F.col("category").isin(codes.CAT_ENROLLMENT_FEE, codes.CAT_RECURRING)).select("product_id")
    # Who cancels in the month within 30 days of joining bought at most 30 days before it and after it.
    month_long = dt.timedelta(days=30)
    trans = in_period(t.live_tran.where(F.col("tran_type_id") == codes.SALE), "post_ts", s - month_long, e + month_long).select(
        "tran_id", "membership_id", "club_id", "post_ts"
    )
    return (
        trans.join(cancelled, "membership_id")
        .where((F.col("post_ts") >= F.col("created_ts")) & (F.col("post_ts") <= F.col("created_ts") + F.expr("INTERVAL 30 DAYS")))
        .join(t.tran_item.select("tran_id", "item_id", "product_id", "amount").join(addons, "product_id", "left_semi"), "tran_id")
        .select("item_id", "membership_id", "club_id", "product_id", "amount", "cancel_requested_ts")
    )


def cancellations(spark: SparkSession, path: str, start=START, end=END, *, tables=None) -> DataFrame:
    """Cancellation requests and terminations per club and reason, with monthly dues lost."""
    t = Tables.of(spark, path, tables)
    req = (F.col("cancel_requested_ts") >= ts_lit(start)) & (F.col("cancel_requested_ts") < ts_lit(end))
    term = (
        (F.col("status_id") == codes.STATUS_TERMINATED)
        & (F.col("expiration_ts") >= ts_lit(start))
        & (F.col("expiration_ts") < ts_lit(end))
    )
    return (
        t.membership.where(req | term)
        .groupBy("club_id", "termination_reason_id")
        .agg(
            F.count(F.when(req, 1)).alias("requests"),
            F.count(F.when(term, 1)).alias("terminations"),
            money_sum(F.when(term, F.col("dues_price"))).alias("dues_lost"),
        )
    )


def membership_tenure(spark: SparkSession, path: str, start=START, end=END, *, tables=None) -> DataFrame:
    """Terminated accounts by months from creation to expiration, per club."""
    t = Tables.of(spark, path, tables)
    return (
        in_period(t.membership.where(F.col("status_id") == codes.STATUS_TERMINATED), "expiration_ts", start, end)
        .groupBy("club_id", months_crossed(F.col("created_ts"), F.col("expiration_ts")).cast("int").alias("months"))
        .agg(F.count("*").alias("accounts"))
    )


def eligibility_audit(
    spark: SparkSession, path: str, as_of=AS_OF, junior_limit: int = JUNIOR_AGE_LIMIT, *, tables=None
) -> DataFrame:
    """Family members breaking plan rules: juniors at or near the age limit, extra partners, bad birth dates."""
    t = Tables.of(spark, path, tables)
    at = date_lit(as_of)
    live = t.membership.where(F.col("status_id") != codes.STATUS_TERMINATED).select("membership_id")
    members = t.member.where(F.col("active")).join(live, "membership_id", "left_semi").select(
        "member_id", "membership_id", "member_type_id", "dob"
    )
    partners = (
        members.where(F.col("member_type_id") == codes.PARTNER)
        .groupBy("membership_id")
        .agg(F.count("*").alias("_partners"))
        .where(F.col("_partners") > 1)
        .select("membership_id", F.lit(True).alias("_extra"))
    )
    age = age_years(F.col("dob"), at)
    junior = F.col("member_type_id") == codes.JUNIOR
    issues = F.array(
        F.when(junior & (age >= junior_limit), F.lit("junior_over_age")),
        F.when(junior & (age == junior_limit - 1), F.lit("junior_near_age")),
        F.when((F.col("member_type_id") == codes.PARTNER) & F.coalesce(F.col("_extra"), F.lit(False)), F.lit("extra_partner")),
        F.when(F.col("dob").isNull(), F.lit("no_birth_date")),
        F.when(F.col("dob") > at, F.lit("future_birth_date")),
    )
    return (
        members.join(partners, "membership_id", "left")
        .select("member_id", "membership_id", "member_type_id", age.alias("age"), F.explode(issues).alias("issue"))
        .where(F.col("issue").isNotNull())
        .select("member_id", "membership_id", "member_type_id", "issue", "age")
    )


def enrollment_fees(spark: SparkSession, path: str, start=START, end=END, *, tables=None) -> DataFrame:
    """Enrolment fee charged to each new account, zero fees flagged, with the selling channel."""
    t = Tables.of(spark, path, tables)
    accounts = in_period(t.membership, "created_ts", start, end).select("membership_id", "club_id", "created_ts")
    fees = t.dim("product").where(F.col("category") == codes.CAT_ENROLLMENT_FEE).select("product_id")
    sold = (
        in_period(t.live_tran.where(F.col("tran_type_id") == codes.SALE), "post_ts", start, to_datetime(end) + dt.timedelta(days=7, microseconds=1))
        .select("tran_id", "membership_id", F.col("club_id").alias("tran_club_id"), "employee_id", "post_ts")
        .join(accounts.select("membership_id", "created_ts"), "membership_id")
        .where((F.col("post_ts") >= F.col("created_ts")) & (F.col("post_ts") <= F.col("created_ts") + F.expr("INTERVAL 7 DAYS")))
        .join(t.tran_item.select("tran_id", "product_id", "amount").join(fees, "product_id", "left_semi"), "tran_id")
        .groupBy("membership_id")
        .agg(
            F.sum("amount").alias("fee"),
            F.min(F.struct("post_ts", "tran_id", "tran_club_id", "employee_id")).alias("_first"),
        )
    )
    online = (F.col("_first.tran_club_id") == codes.ONLINE_STORE_CLUB) | (F.col("_first.employee_id") == codes.EMPLOYEE_ONLINE)
    fee = money(F.coalesce(F.col("fee"), zero()))
    return accounts.join(sold, "membership_id", "left").select(
        "membership_id", "club_id", "created_ts", fee.alias("fee"), (fee == 0).alias("zero_fee"),
        F.when(F.col("_first").isNull(), F.lit(None).cast("string")).when(online, "online").otherwise("club").alias("channel"),
    )


def todays_business(spark: SparkSession, path: str, business_date=BUSINESS_DATE, *, tables=None) -> DataFrame:
    """New accounts per region and club for a business day that rolls over at 07:00."""
    t = Tables.of(spark, path, tables)
    start = to_datetime(business_date).replace(hour=7, minute=0, second=0, microsecond=0)
    end = start + dt.timedelta(days=1)
    club = t.dim("club").select("club_id", "region_id")
    return (
        in_period(t.membership, "created_ts", start, end)
        .join(club, "club_id", "left")
        .groupBy("region_id", "club_id")
        .agg(F.countDistinct("membership_id").alias("new_accounts"))
    )


def _email_parts() -> tuple[F.Column, F.Column, F.Column]:
    e = F.lower(F.trim(F.col("email")))
    parts = F.split(e, "@", -1)
    domain = F.try_element_at(parts, F.lit(2))
    local = F.try_element_at(parts, F.lit(1))
    usable = (F.size(parts) == 2) & (F.length(local) > 0) & (F.length(domain) > 0) & domain.contains(".")
    return e, domain, usable


def usable_email_domain() -> F.Column:
    """Domain of a trimmed, lower-cased email with one '@', text on both sides and a '.' after it."""
    _, domain, usable = _email_parts()
    return F.when(usable, domain)


def usable_email() -> F.Column:
    """The trimmed, lower-cased email when it is usable (see ``usable_email_domain``), else NULL."""
    e, _, usable = _email_parts()
    return F.when(usable, e)


def email_domain_coverage(spark: SparkSession, path: str, *, tables=None) -> DataFrame:
    """Active members with a usable email per home club and domain; NULL domain counts the rest."""
    t = Tables.of(spark, path, tables)
    live = t.membership.where(F.col("status_id") != codes.STATUS_TERMINATED).select("membership_id", "club_id")
    return (
        t.member.where(F.col("active"))
        .join(live, "membership_id")
        .groupBy("club_id", usable_email_domain().alias("domain"))
        .agg(F.countDistinct("member_id").alias("members"))
    )


def contact_list(spark: SparkSession, path: str, as_of=AS_OF, *, tables=None) -> DataFrame:
    """Active members with their email, its subscription status, the account's first phone and what they opted out of.

    The phone is the account's filled-in number of the lowest type, then id.
    An email's status is the latest one in force at ``as_of``; without one the
    member counts as subscribed.
    """
    t = Tables.of(spark, path, tables)
    live = t.membership.where(F.col("status_id") != codes.STATUS_TERMINATED).select("membership_id", "club_id")
    phones = t.contact.where(F.col("contact_type_id").between(1, 3) & F.col("membership_id").isNotNull())
    number = F.trim("value")
    first = F.min(F.when(F.length(number) > 0, F.struct("contact_type_id", "contact_id", number.alias("number"))))
    phone = phones.groupBy("membership_id").agg(first.alias("_phone"), F.max(F.coalesce("do_not_call", F.lit(False))).alias("_no_call"))
    in_force = active_at(F.col("from_ts"), F.col("thru_ts"), ts_lit(as_of))
    status = (
        t.contact.where((F.col("contact_type_id") == 4) & F.col("status").isNotNull() & in_force)
        .groupBy(F.lower(F.trim("value")).alias("email"))
        .agg(F.max(F.struct("from_ts", "contact_id", "status")).alias("_status"))
    )
    return (
        t.member.where(F.col("active")).join(live, "membership_id").withColumn("email", usable_email())
        .join(phone, "membership_id", "left").join(status, "email", "left")
        .select(
            "member_id", "membership_id", "club_id", "first_name", "last_name", "email",
            F.coalesce("_status.status", F.lit("Subscribed")).alias("email_status"),
            F.col("_phone.contact_type_id").alias("phone_type_id"), F.col("_phone.number").alias("phone_number"),
            F.coalesce("do_not_mail", F.lit(False)).alias("do_not_mail"), F.coalesce("_no_call", F.lit(False)).alias("do_not_phone"),
        )
    )


def purge_candidates(spark: SparkSession, path: str, as_of=AS_OF, *, tables=None) -> DataFrame:
    """Terminated, idle accounts owing nothing, with no live subscription but stored payment details."""
    t = Tables.of(spark, path, tables)
    cutoff = ts_lit(add_months(as_of, -6))
    at = ts_lit(as_of)
    last = t.live_tran.groupBy("membership_id").agg(
        F.max("post_ts").alias("last_tran"),
        F.max(((F.col("post_ts") >= cutoff) & (F.col("post_ts") < at)).cast("int")).alias("_recent"),
    )
    live_subs = t.subscription.where(F.col("termination_ts").isNull() | (F.col("termination_ts") > at)).select("membership_id")
    return (
        t.membership.where(
            (F.col("status_id") == codes.STATUS_TERMINATED)
            & (F.col("expiration_ts") < cutoff)
            & (F.col("dues_balance") == 0)
            & (F.col("product_balance") == 0)
            & F.col("eft_token").isNotNull()
        )
        .join(live_subs, "membership_id", "left_anti")
        .join(last, "membership_id", "left")
        .where(F.coalesce(F.col("_recent"), F.lit(0)) == 0)
        .select("membership_id", "club_id", "expiration_ts", "last_tran")
    )


def mailing_list(t: Tables, as_of) -> DataFrame:
    at = ts_lit(as_of)
    accounts = t.membership.select("membership_id", "club_id", "status_id")
    members = t.member.select("member_id", "membership_id", "member_type_id", "active", "do_not_mail")
    primary = (
        members.where((F.col("member_type_id") == codes.PRIMARY) & F.col("active") & ~F.coalesce(F.col("do_not_mail"), F.lit(False)))
        .join(accounts.where(F.col("status_id") == codes.STATUS_ACTIVE), "membership_id")
        .select("member_id", F.lit(0).alias("_rank"))
    )
    subscribers = (
        t.subscription.where(F.col("member_id").isNotNull() & active_at(F.col("activation_ts"), F.col("termination_ts"), at))
        .select("member_id", F.lit(1).alias("_rank"))
    )
    chosen = primary.unionByName(subscribers).groupBy("member_id").agg(F.min("_rank").alias("_rank"))
    return (
        chosen.join(members.select("member_id", "membership_id"), "member_id")
        .join(accounts.select("membership_id", "club_id"), "membership_id", "left")
        .select("member_id", "membership_id", "club_id", F.when(F.col("_rank") == 0, "primary").otherwise("subscriber").alias("reason"))
    )


def subscription_mailing_list(spark: SparkSession, path: str, as_of=AS_OF, *, tables=None) -> DataFrame:
    """Primary members who accept mail, plus members with an open subscription, with their home club."""
    return mailing_list(Tables.of(spark, path, tables), as_of)


def mailing_list_club_counts(mailing: DataFrame) -> DataFrame:
    return mailing.groupBy("club_id", "reason").agg(F.count("*").alias("members"))


def sales_channels(t: Tables) -> DataFrame:
    """``membership_id`` and ``sales_channel`` of accounts with an enrolment fee near their creation.

    The fee counts if it was posted, voided or not, from the day before the
    account's creation to the day after it. The earliest decides; of fees posted
    together it is the one with the lowest item id.
    """
    fees = t.dim("product").where(F.col("category") == codes.CAT_ENROLLMENT_FEE).select("product_id")
    items = t.tran_item.select("tran_id", "item_id", "product_id").join(fees, "product_id", "left_semi")
    created = t.membership.select("membership_id", F.to_date("created_ts").alias("_created"))
    near = t.tran.select("tran_id", "membership_id", "post_ts", "employee_id").join(items, "tran_id").join(created, "membership_id").where(
        F.abs(F.datediff(F.to_date("post_ts"), F.col("_created"))) <= 1
    )
    first = near.withColumn("_rank", F.dense_rank().over(Window.partitionBy("membership_id").orderBy("post_ts"))).where(F.col("_rank") == 1)
    staff = F.min_by("employee_id", "item_id")
    channel = (
        F.when(staff == codes.EMPLOYEE_ONLINE, "online").when(staff == codes.EMPLOYEE_AUTOMATED, "automated")
        .when(staff == codes.EMPLOYEE_LOYALTY, "loyalty").otherwise("club")
    )
    return first.groupBy("membership_id").agg(channel.alias("sales_channel"))


def _event_date(event: str) -> Column:
    """Date of an account's ``event``; needs the primary member's ``join_date`` for ``joined``."""
    dates = {
        "created": "created_ts", "activated": "activation_ts", "terminated": "expiration_ts",
        "joined": "join_date", "cancelled": "cancel_requested_ts",
    }
    if event not in dates:
        raise ValueError(f"event must be one of {', '.join(dates)}")
    return F.to_date(dates[event])


def account_event_list(spark: SparkSession, path: str, event="created", start="2026-05-01", end="2026-05-31", *, tables=None) -> DataFrame:
    """Accounts created, activated, terminated, joined or cancelled from ``start`` to ``end``, both included.

    Each comes with its primary member and the sales channel of its first
    enrolment fee. Accounts without a primary member are left out.
    """
    t = Tables.of(spark, path, tables)
    primary = t.member.where(F.col("member_type_id") == codes.PRIMARY).groupBy("membership_id").agg(
        F.min(F.struct("member_id", "join_date")).alias("_p")
    ).select("membership_id", "_p.*")
    dated = t.membership.join(primary, "membership_id").withColumn("event_date", _event_date(event))
    found = dated.where(F.col("event_date").between(date_lit(start), date_lit(end)))
    return found.join(sales_channels(t), "membership_id", "left").select(
        "membership_id", "club_id", "status_id", "member_id", "event_date", "sales_channel"
    )


def membership_profile(
    spark: SparkSession, path: str, as_of=AS_OF, event: str | None = None, start=START, end=END, *, tables=None
) -> DataFrame:
    """One wide row per account: its active members, the latest draft, open subscriptions, partner programmes and sales channel.

    ``family`` lists every active member by type, then id; the primary, the
    partner and the first two others also have columns of their own. With an
    ``event`` only the accounts listed by ``account_event_list`` are returned.
    """
    t = Tables.of(spark, path, tables)
    at = ts_lit(as_of)
    m = t.member.where(F.col("active")).select("membership_id", "member_id", "member_type_id", F.concat_ws(" ", F.trim("first_name"), F.trim("last_name")).alias("name"))
    fam = m.groupBy("membership_id").agg(
        F.min(F.when(F.col("member_type_id") == codes.PRIMARY, F.struct("member_id", "name"))).alias("_p"),
        F.min(F.when(F.col("member_type_id") == codes.PARTNER, F.struct("member_id", "name"))).alias("_q"),
        F.count("*").alias("members"),
        F.array_sort(F.collect_list(F.struct("member_type_id", "member_id", "name"))).alias("family"),
    )
    others = F.filter("family", lambda x: x["member_type_id"] > codes.PARTNER)
    fam = fam.withColumns({"_o1": F.get(others, F.lit(0)), "_o2": F.get(others, F.lit(1))})
    draft = t.draft.groupBy("membership_id").agg(F.max(F.struct("draft_ts", "draft_id", "status_id", "dues_amount")).alias("_d"))
    subs = (
        t.subscription.where(active_at(F.col("activation_ts"), F.col("termination_ts"), at))
        .groupBy("membership_id")
        .agg(F.count("*").alias("open_subscriptions"), money_sum(F.col("price")).alias("subscription_price"))
    )
    programmes = (
        t.enrolment.where(active_at(F.col("enrolled_ts"), F.col("terminated_ts"), at))
        .join(t.member.select("member_id", "membership_id"), "member_id")
        .groupBy("membership_id")
        .agg(F.array_join(F.array_sort(F.collect_set("program_name")), ", ").alias("programmes"))
    )
    acc = t.membership.select("membership_id", "club_id", "type_id", "status_id", "created_ts", "activation_ts", "expiration_ts", "dues_price")
    if event:
        acc = acc.join(account_event_list(spark, path, event, start, end, tables=t), "membership_id", "left_semi")
    return (
        acc.join(fam, "membership_id", "left")
        .join(draft, "membership_id", "left")
        .join(subs, "membership_id", "left")
        .join(programmes, "membership_id", "left")
        .join(sales_channels(t), "membership_id", "left")
        .select(
            "membership_id", "club_id", "type_id", "status_id", "created_ts", "activation_ts", "expiration_ts", "dues_price",
            F.coalesce(F.col("members"), F.lit(0)).alias("members"),
            F.col("_p.member_id").alias("primary_member_id"), F.col("_p.name").alias("primary_name"),
            F.col("_q.member_id").alias("partner_member_id"), F.col("_q.name").alias("partner_name"),
            F.col("_o1.member_id").alias("member_3_id"), F.col("_o1.name").alias("member_3_name"),
            F.col("_o2.member_id").alias("member_4_id"), F.col("_o2.name").alias("member_4_name"),
            F.col("_d.draft_ts").alias("last_draft_ts"), F.col("_d.status_id").alias("last_draft_status"),
            F.col("_d.dues_amount").alias("last_draft_dues"),
            F.coalesce(F.col("open_subscriptions"), F.lit(0)).alias("open_subscriptions"),
            F.coalesce(F.col("subscription_price"), zero()).alias("subscription_price"),
            "programmes", "sales_channel", "family",
        )
    )


def leads_and_joins(spark: SparkSession, path: str, start=START, end=END, *, tables=None) -> DataFrame:
    """Accounts started per home club and day, and how many of them were activated (joined).

    An account created but never activated, or activated only later, is a
    lead on its creation day; it counts as a join on the day it activated.
    """
    t = Tables.of(spark, path, tables)
    m = t.membership
    leads = in_period(m, "created_ts", start, end).select("club_id", F.to_date("created_ts").alias("day"), F.lit(1).alias("leads"), F.lit(0).alias("joins"))
    joins = in_period(m, "activation_ts", start, end).select("club_id", F.to_date("activation_ts").alias("day"), F.lit(0).alias("leads"), F.lit(1).alias("joins"))
    return leads.unionByName(joins).groupBy("club_id", "day").agg(
        F.sum("leads").cast("bigint").alias("leads"), F.sum("joins").cast("bigint").alias("joins")
    )


def fulfilment(spark: SparkSession, path: str, start=START, end=END, *, tables=None) -> DataFrame:
    """Membership cards to print per home club and week: one per member who joined.

    A member joining an account that already had members on its creation day
    gets a new card; a member added later to an existing account is counted as
    an added card.
    """
    t = Tables.of(spark, path, tables)
    acc = t.membership.select("membership_id", "club_id", F.to_date("created_ts").alias("_created"))
    joined = t.member.where((F.col("join_date") >= date_lit(start)) & (F.col("join_date") < date_lit(end))).join(acc, "membership_id")
    added = F.col("join_date") > F.col("_created")
    return joined.groupBy("club_id", F.date_trunc("week", F.col("join_date")).cast("date").alias("week")).agg(
        F.count(F.when(~added, 1)).alias("new_cards"), F.count(F.when(added, 1)).alias("added_cards")
    )


def account_messages(spark: SparkSession, path: str, start=START, end=END, *, tables=None) -> DataFrame:
    """Account notes raised by lifecycle events, counted by type, status and opening date.

    Notes are the events an account desk follows up: a cancellation request
    (open until the account expires), a suspension (open while suspended) and a
    termination (closed). Each is dated by the event.
    """
    t = Tables.of(spark, path, tables)
    m = t.membership
    notes = m.select(
        "membership_id",
        F.explode(
            F.array(
                F.when(F.col("cancel_requested_ts").isNotNull(), F.struct(
                    F.lit("cancellation_request").alias("type"),
                    F.when(F.col("status_id") == codes.STATUS_TERMINATED, "closed").otherwise("open").alias("status"),
                    F.to_date("cancel_requested_ts").alias("opened"))),
                F.when(F.col("status_id") == codes.STATUS_SUSPENDED, F.struct(
                    F.lit("suspension").alias("type"), F.lit("open").alias("status"), F.to_date("modified_utc_ts").alias("opened"))),
                F.when(F.col("status_id") == codes.STATUS_TERMINATED, F.struct(
                    F.lit("termination").alias("type"), F.lit("closed").alias("status"), F.to_date("expiration_ts").alias("opened"))),
            )
        ).alias("n"),
    ).where(F.col("n").isNotNull() & (F.col("n.opened") >= date_lit(start)) & (F.col("n.opened") < date_lit(end)))
    return notes.groupBy(F.col("n.type").alias("type"), F.col("n.status").alias("status"), F.col("n.opened").alias("opened")).agg(
        F.countDistinct("membership_id").alias("accounts")
    )



HISTORY_COLUMNS = ("type_id", "club_id", "status_id", "dues_price")


def account_versions(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Each account's plan, home club, status and dues over time, one row for every stretch in which all stay the same.

    ``changes`` has ``membership_id``, ``column``, ``old``, ``new`` (as text)
    and ``changed_ts``. A column holds the new value from its change on, the old
    value before its first change, and the account's present value if it never
    changed. ``valid_from`` is NULL on an account's first row and ``valid_to``,
    which is excluded, on its last. Changes of other columns don't matter; of
    changes of one column at one moment the last by new value counts.
    """
    types = {name: accounts.schema[name].dataType for name in HISTORY_COLUMNS}
    logged = changes.where(F.col("column").isin(*HISTORY_COLUMNS)).select("membership_id", "changed_ts", "column", "old", "new")
    # A change to NULL is a change too, so values travel in a struct.
    values = [
        F.max(F.when(F.col("column") == name, F.struct(F.col("new").cast(kind).alias("value")))).alias(f"new_{name}") for name, kind in types.items()
    ] + [
        F.min(F.when(F.col("column") == name, F.struct(F.col("old").cast(kind).alias("value")))).alias(f"old_{name}") for name, kind in types.items()
    ]
    moments = logged.groupBy("membership_id", "changed_ts").agg(*values)
    starts = accounts.select("membership_id", F.lit(None).cast("timestamp_ntz").alias("changed_ts"))
    in_time = Window.partitionBy("membership_id").orderBy(F.col("changed_ts").asc_nulls_first())
    upto, after = in_time.rowsBetween(Window.unboundedPreceding, 0), in_time.rowsBetween(0, Window.unboundedFollowing)
    present = accounts.select("membership_id", *[F.struct(F.col(name).alias("value")).alias(f"now_{name}") for name in HISTORY_COLUMNS])
    rows = starts.unionByName(moments, allowMissingColumns=True).join(present, "membership_id")
    held = rows.select("membership_id", "changed_ts", *[
        F.coalesce(
            F.last(f"new_{name}", ignorenulls=True).over(upto), F.first(f"old_{name}", ignorenulls=True).over(after), F.col(f"now_{name}")
        )["value"].alias(name)
        for name in HISTORY_COLUMNS
    ])
    whole = F.struct(*HISTORY_COLUMNS)
    new = F.col("changed_ts").isNull() | ~whole.eqNullSafe(F.lag(whole).over(in_time))
    versions = held.withColumn("_new", new).where("_new")
    return versions.select(
        "membership_id", F.col("changed_ts").alias("valid_from"), F.lead("changed_ts").over(in_time).alias("valid_to"), *HISTORY_COLUMNS
    )


def versions_off_present(versions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts whose last version disagrees with ``accounts``: their log is incomplete."""
    last = versions.where(F.col("valid_to").isNull()).select("membership_id", F.struct(*HISTORY_COLUMNS).alias("_last"))
    return accounts.join(last, "membership_id", "left").where(~F.struct(*HISTORY_COLUMNS).eqNullSafe(F.col("_last"))).select("membership_id")


def plan_transitions(versions: DataFrame, start=START, end=END) -> DataFrame:
    """Plan changes and reactivations in ``[start, end)``, read from the accounts' versions.

    A plan's price is the highest dues among the accounts now on it. A move to a
    dearer plan is an upgrade and one to a cheaper plan a downgrade; new dues on
    the same plan are neither, whoever gets them. An account that leaves the
    status terminated is reactivated.
    """
    in_time = Window.partitionBy("membership_id").orderBy(F.col("valid_from").asc_nulls_first())
    before = versions.withColumn("_b", F.lag(F.struct("type_id", "status_id")).over(in_time))
    prices = versions.where(F.col("valid_to").isNull()).groupBy("type_id").agg(F.max("dues_price").alias("plan_price"))
    old = prices.select(F.col("type_id").alias("previous_type_id"), F.col("plan_price").alias("previous_price"))
    back = (F.col("previous_status_id") == codes.STATUS_TERMINATED) & (F.col("status_id") != codes.STATUS_TERMINATED)
    moved = F.col("type_id") != F.col("previous_type_id")
    kind = (
        F.when(back, "reactivation").when(moved & (F.col("plan_price") > F.col("previous_price")), "upgrade")
        .when(moved & (F.col("plan_price") < F.col("previous_price")), "downgrade").when(moved, "other_plan")
    )
    changed = in_period(before, "valid_from", start, end).select(
        "membership_id", "club_id", F.col("valid_from").alias("changed_ts"), "type_id", "status_id",
        F.col("_b.type_id").alias("previous_type_id"), F.col("_b.status_id").alias("previous_status_id"),
    )
    return changed.join(prices, "type_id", "left").join(old, "previous_type_id", "left").withColumn("transition", kind).where(
        F.col("transition").isNotNull()
    ).select("membership_id", "club_id", "changed_ts", "transition", "previous_type_id", "type_id", "previous_price", "plan_price")


def interest_profile(spark: SparkSession, path: str, start=START, end=END, *, tables=None) -> DataFrame:
    """Members interested in each programme per home club, and the share of active adults with an interest.

    The tables hold no interest survey, so a member's interests are the
    programmes (departments of package products) they bought in the period.
    Per home club and programme: interested members; per club (programme NULL):
    active adults, adults with any interest and their share.
    """
    t = Tables.of(spark, path, tables)
    programmes = t.dim("product").where(F.col("is_package")).select("product_id", "department")
    interests = (
        in_period(t.live_tran.where(F.col("tran_type_id") == codes.SALE), "post_ts", start, end)
        .where(F.col("member_id").isNotNull())
        .select("tran_id", "member_id")
        .join(t.tran_item.select("tran_id", "product_id"), "tran_id")
        .join(programmes, "product_id")
        .select("member_id", F.col("department").alias("interest"))
        .distinct()
    )
    live = t.membership.where(F.col("status_id") != codes.STATUS_TERMINATED).select("membership_id", "club_id")
    adults = (
        t.member.where(F.col("active") & F.col("member_type_id").isin(list(codes.ADULT_TYPES)))
        .select("member_id", "membership_id")
        .join(live, "membership_id")
    )
    per_interest = (
        interests.join(adults, "member_id")
        .groupBy("club_id", "interest")
        .agg(F.countDistinct("member_id").alias("members"))
        .select("club_id", "interest", "members", F.lit(None).cast("bigint").alias("adults"), F.lit(None).cast("double").alias("share"))
    )
    profiled = interests.select("member_id").distinct().withColumn("_has", F.lit(1))
    per_club = (
        adults.join(profiled, "member_id", "left")
        .groupBy("club_id")
        .agg(F.count("*").alias("adults"), F.count("_has").alias("members"))
        .select(
            "club_id", F.lit(None).cast("string").alias("interest"), "members", "adults",
            F.when(F.col("adults") > 0, F.col("members") / F.col("adults")).alias("share"),
        )
    )
    return per_interest.unionByName(per_club)


def new_member_audience(spark: SparkSession, path: str, since="2026-01-01", until=END, *, tables=None) -> DataFrame:
    """Accounts created in ``[since, until)`` whose primary member can be mailed, with the sign-up channel.

    The primary member (lowest member id of type 1) must have a usable email
    and not have opted out of mail. The channel is that of the account's first
    enrolment-fee sale within seven days of creation: online (online store or
    online employee), club, or NULL when there was none. Run it with the
    previous run's ``until`` as ``since`` to mail each new account once.
    """
    t = Tables.of(spark, path, tables)
    accounts = enrollment_fees(spark, path, since, until, tables=t).select("membership_id", "club_id", "created_ts", "channel")
    primary = (
        t.member.where(F.col("member_type_id") == codes.PRIMARY)
        .groupBy("membership_id")
        .agg(F.min(F.struct("member_id", "email", "do_not_mail")).alias("_p"))
        .select("membership_id", "_p.member_id", "_p.email", "_p.do_not_mail")
    )
    return (
        accounts.join(primary, "membership_id")
        .where(~F.coalesce(F.col("do_not_mail"), F.lit(False)))
        .select("membership_id", "club_id", "created_ts", "member_id", usable_email().alias("email"), "channel")
        .where(F.col("email").isNotNull())
    )


def membership_composition(spark: SparkSession, path: str, as_of=AS_OF, *, tables=None) -> DataFrame:
    """Active members of accounts active at ``as_of`` per home club, member type, gender and age band.

    Age is whole years at ``as_of``'s date (birthday rule) in the bands under
    19, 19-25, 26-40, 41-55 and over 55 ('unknown' without a birth date);
    gender is cleaned to M, F or U.
    """
    from turnstile.plans.usage import age_band, clean_gender

    t = Tables.of(spark, path, tables)
    at = ts_lit(as_of)
    accounts = t.membership.where(active_at(F.col("activation_ts"), F.col("expiration_ts"), at)).select("membership_id", "club_id")
    members = t.member.where(F.col("active")).join(accounts, "membership_id")
    return members.groupBy(
        "club_id", "member_type_id", clean_gender().alias("gender"), age_band(age_years(F.col("dob"), at)).alias("band")
    ).agg(F.count("*").alias("members"), F.countDistinct("membership_id").alias("accounts"))


def advisor_sales(spark: SparkSession, path: str, as_of=AS_OF, *, tables=None) -> DataFrame:
    """Month-to-date new accounts and enrolment-fee sales per selling advisor and home club.

    The period is that of the daily sales summary: from the first day of
    yesterday's month up to ``as_of``. Fee sales are non-void enrolment-fee
    items sold in the period on the advisor's new accounts; a new account with
    none is a join without a fee.
    """
    t = Tables.of(spark, path, tables)
    today = to_datetime(as_of).replace(hour=0, minute=0, second=0, microsecond=0)
    start = (today - dt.timedelta(days=1)).replace(day=1)
    new = in_period(t.membership, "created_ts", start, today).select("membership_id", "club_id", "advisor_id")
    fees = (
        _fee_items(t, start, today)
        .join(new.select("membership_id"), "membership_id", "left_semi")
        .groupBy("membership_id")
        .agg(F.sum("amount").alias("_fee"))
    )
    return (
        new.join(fees, "membership_id", "left")
        .groupBy("advisor_id", "club_id")
        .agg(
            F.count("*").alias("new_accounts"),
            money_sum(F.col("_fee")).alias("fee_amount"),
            F.count(F.when(F.col("_fee").isNull(), 1)).alias("no_fee_joins"),
        )
    )
