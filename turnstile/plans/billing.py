"""Recurring billing: dues assessment and projection, drafts, recurring products."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile import codes
from turnstile.functions.dates import add_months, age_years, date_lit, in_period, month_bounds, to_datetime, ts_lit
from turnstile.functions.money import zero, money, money_sum, nz
from turnstile.operators.relational import active_at
from turnstile.sources.tables import Tables

START = "2025-01-01"
END = "2026-07-01"
MONTH = "2026-05-01"
AS_OF = "2026-06-01"
ASSESS_DATE = "2026-07-01"
JUNIOR_AGE_LIMIT = 19


def dues_assessed(spark: SparkSession, path: str, start=START, end=END, *, tables=None) -> DataFrame:
    """Automated dues and tax per club and plan; junior dues add money but no account count."""
    t = Tables.of(spark, path, tables)
    reasons = [codes.REASON_MONTHLY_DUES, codes.REASON_NEXT_MONTH_DUES, codes.REASON_JUNIOR_DUES]
    trans = in_period(t.live_tran, "post_ts", start, end).where(
        (F.col("tran_type_id") == codes.CHARGE)
        & (F.col("employee_id") == codes.EMPLOYEE_AUTOMATED)
        & F.col("reason_id").isin(reasons)
    ).select("tran_id", "club_id", "membership_id", "reason_id")
    plans = t.membership.select("membership_id", "type_id")
    items = t.tran_item.select("tran_id", "amount", "tax")
    is_dues = F.col("reason_id").isin(list(codes.DUES_REASONS))
    return (
        trans.join(items, "tran_id")
        .join(plans, "membership_id", "left")
        .groupBy("club_id", "type_id")
        .agg(
            F.countDistinct(F.when(is_dues, F.col("membership_id"))).alias("accounts"),
            money_sum(F.col("amount")).alias("dues"),
            money_sum(F.col("tax")).alias("tax"),
            money_sum(F.when(F.col("reason_id") == codes.REASON_JUNIOR_DUES, F.col("amount"))).alias("junior_dues"),
        )
    )


def dues_projection(spark: SparkSession, path: str, assess_date=ASSESS_DATE, *, tables=None) -> DataFrame:
    """Dues expected at the next assessment date per club and plan."""
    t = Tables.of(spark, path, tables)
    d = ts_lit(assess_date)
    return (
        t.membership.where(
            (F.col("activation_ts") < d)
            & (F.col("status_id") != codes.STATUS_TERMINATED)
            & (F.col("expiration_ts").isNull() | (F.col("expiration_ts") > d))
            & (F.col("dues_price") > 0)
        )
        .groupBy("club_id", "type_id")
        .agg(F.count("*").alias("accounts"), money_sum(F.col("dues_price")).alias("projected"))
    )


def _junior_tiers(t: Tables) -> DataFrame:
    """Junior-dues products in product order: the first is tier 1, and so on."""
    return t.dim("product").where(F.col("category") == codes.CAT_JUNIOR_DUES).select("product_id", "list_price", "tax_pct")


def junior_dues_charges(spark: SparkSession, path: str, as_of=AS_OF, *, tables=None) -> DataFrame:
    """Junior dues each account is charged, tiered by the junior's place in the family.

    A junior is charged when the member is active and under the age limit (or
    has no birth date), the account is live, and its home club is displayed.
    The n-th charged junior of an account (by member id) pays the n-th
    junior-dues tier, the last tier repeating for further juniors.
    """
    t = Tables.of(spark, path, tables)
    at = date_lit(as_of)
    tiers = [
        (r["product_id"], r["list_price"])
        for r in _junior_tiers(t).orderBy("product_id").collect()
    ]
    if not tiers:
        tiers = [(None, 0)]
    clubs = t.dim("club").where(F.col("display")).select("club_id")
    accounts = t.membership.where(F.col("status_id") != codes.STATUS_TERMINATED).select("membership_id", "club_id")
    juniors = t.member.where(
        (F.col("member_type_id") == codes.JUNIOR)
        & F.col("active")
        & (F.col("dob").isNull() | (age_years(F.col("dob"), at) < JUNIOR_AGE_LIMIT))
    ).select("membership_id", "member_id")
    per_account = (
        juniors.join(accounts, "membership_id")
        .join(clubs, "club_id", "left_semi")
        .groupBy("membership_id", "club_id")
        .agg(F.count("*").alias("juniors"))
    )
    price = F.lit(0).cast("decimal(19,4)")
    for i in range(len(tiers)):
        count_in_tier = (
            F.greatest(F.col("juniors") - i, F.lit(0)) if i == len(tiers) - 1
            else F.when(F.col("juniors") > i, 1).otherwise(0)
        )
        price = price + F.lit(tiers[i][1]).cast("decimal(19,4)") * count_in_tier
    return per_account.select("membership_id", "club_id", F.col("juniors").cast("bigint"), money(price).alias("junior_dues"))


def _assessment_dates(as_of: dt.date) -> Column:
    """The next two dates on or after ``as_of`` that fall on the assessment day; shorter months are passed over."""
    months = F.array(*[F.lit(add_months(dt.date(as_of.year, as_of.month, 1), i).date()) for i in range(4)])
    day = F.col("assessment_day")
    held = F.filter(months, lambda month: (F.dayofmonth(F.last_day(month)) >= day) & (F.date_add(month, day - 1) >= F.lit(as_of)))
    return F.slice(F.transform(held, lambda month: F.date_add(month, day - 1)), 1, 2)


def recurring_forecast(spark: SparkSession, path: str, as_of=AS_OF, *, tables=None) -> DataFrame:
    """Recurring-product prices due on the next two assessment dates."""
    t = Tables.of(spark, path, tables)
    dated = t.subscription.select("*", F.explode(_assessment_dates(to_datetime(as_of).date())).alias("assessment_date"))
    d = F.col("assessment_date").cast("timestamp_ntz")
    on_hold = (F.col("hold_begin_ts") <= d) & (F.col("hold_end_ts").isNull() | (F.col("hold_end_ts") > d))
    live = t.membership.select("membership_id", "expiration_ts")
    return (
        dated.where(active_at(F.col("activation_ts"), F.col("termination_ts"), d) & ~F.coalesce(on_hold, F.lit(False)))
        .join(live, "membership_id", "left")
        .where(F.col("expiration_ts").isNull() | (F.col("expiration_ts") > d))
        .select("subscription_id", "membership_id", "product_id", "assessment_date", "price")
    )


def recurring_status(spark: SparkSession, path: str, as_of=AS_OF, *, tables=None) -> DataFrame:
    """Each subscription's state at a time: not started, ended, on hold, ending this month, ending later or active."""
    t = Tables.of(spark, path, tables)
    at = ts_lit(as_of)
    _, month_end = month_bounds(as_of)
    on_hold = (F.col("hold_begin_ts") <= at) & (F.col("hold_end_ts").isNull() | (F.col("hold_end_ts") > at))
    status = (
        F.when(F.col("activation_ts") > at, "not_started")
        .when(F.col("termination_ts") <= at, "ended")
        .when(F.coalesce(on_hold, F.lit(False)), "on_hold")
        .when(F.col("termination_ts") < ts_lit(month_end), "ending_this_month")
        .when(F.col("termination_ts").isNotNull(), "ending_later")
        .otherwise("active")
    )
    return t.subscription.select("subscription_id", "membership_id", "product_id", status.alias("status"))


def draft_projection(spark: SparkSession, path: str, *, tables=None) -> DataFrame:
    """Next draft run's dues and product amounts per club and tender from positive balances."""
    t = Tables.of(spark, path, tables)
    tender = F.coalesce(F.col("eft_payment_type_id").cast("string"), F.lit("Undefined"))
    defined = F.col("eft_payment_type_id").isNotNull()
    owing = (F.col("dues_balance") > 0) | (F.col("product_balance") > 0)
    return (
        t.membership.where((F.col("status_id") != codes.STATUS_TERMINATED) & owing)
        .groupBy("club_id", tender.alias("tender"))
        .agg(
            F.count("*").alias("accounts"),
            money_sum(F.when(defined & (F.col("dues_balance") > 0), F.col("dues_balance"))).alias("dues"),
            money_sum(F.when(defined & (F.col("product_balance") > 0), F.col("product_balance"))).alias("products"),
        )
    )


def draft_amount():
    return F.col("dues_amount") + nz(F.col("products_amount"))


def draft_summary(spark: SparkSession, path: str, start=START, end=END, *, tables=None) -> DataFrame:
    """Drafts per day, region and tender: all, approved and returned, counted and summed."""
    t = Tables.of(spark, path, tables)
    region = t.membership.select("membership_id", "club_id").join(
        t.dim("club").select("club_id", "region_id"), "club_id", "left"
    )
    approved = F.col("status_id") == codes.DRAFT_APPROVED
    returned = F.col("status_id") == codes.DRAFT_RETURNED
    return (
        in_period(t.draft, "draft_ts", start, end)
        .join(region, "membership_id", "left")
        .withColumn("_amt", draft_amount())
        .groupBy(F.to_date("draft_ts").alias("draft_date"), "region_id", "payment_type_id")
        .agg(
            F.count("*").alias("drafts"),
            money_sum(F.col("_amt")).alias("amount"),
            F.count(F.when(approved, 1)).alias("approved"),
            money_sum(F.when(approved, F.col("_amt"))).alias("approved_amount"),
            F.count(F.when(returned, 1)).alias("returned"),
            money_sum(F.when(returned, F.col("_amt"))).alias("returned_amount"),
        )
    )


def returns_and_chargebacks(spark: SparkSession, path: str, start=START, end=END, *, tables=None) -> DataFrame:
    """Returned drafts and automated adjustments (other than reason 75) in one list."""
    t = Tables.of(spark, path, tables)
    home = t.membership.select("membership_id", "club_id")
    returns = in_period(t.draft, "draft_ts", start, end).where(F.col("status_id") == codes.DRAFT_RETURNED).select(
        F.lit("return").alias("kind"), F.col("draft_id").alias("id"), "membership_id", F.col("draft_ts").alias("ts"),
        money(draft_amount()).alias("amount"), F.col("return_code_id").alias("code"),
    )
    chargebacks = in_period(t.live_tran, "post_ts", start, end).where(
        (F.col("tran_type_id") == codes.ADJUSTMENT)
        & (F.col("employee_id") == codes.EMPLOYEE_AUTOMATED)
        & (F.col("reason_id") != codes.REASON_ADJUSTMENT_EXCLUDED_FROM_CHARGEBACKS)
    ).select(
        F.lit("chargeback").alias("kind"), F.col("tran_id").alias("id"), "membership_id", F.col("post_ts").alias("ts"),
        "amount", F.lit(None).cast("int").alias("code"),
    )
    return returns.unionByName(chargebacks).join(home, "membership_id", "left").select(
        "kind", "id", "membership_id", "club_id", "ts", "amount", "code"
    )


def draft_recovery(spark: SparkSession, path: str, month=MONTH, as_of=AS_OF, *, tables=None) -> DataFrame:
    """For the month's first draft day: drafted, declined, recovered and still-unrecovered per club."""
    t = Tables.of(spark, path, tables)
    start, end = month_bounds(month)
    month_drafts = in_period(t.draft, "draft_ts", start, end)
    first_day = month_drafts.agg(F.min(F.to_date("draft_ts")).alias("_day"))
    day_drafts = month_drafts.join(F.broadcast(first_day), F.to_date("draft_ts") == F.col("_day")).withColumn(
        "_amt", draft_amount()
    )
    home = t.membership.select("membership_id", "club_id")
    declined = (
        day_drafts.where(F.col("status_id") == codes.DRAFT_RETURNED)
        .groupBy("membership_id")
        .agg(F.sum("_amt").alias("declined_amount"), F.min("draft_ts").alias("_drafted_at"))
    )
    paid = (
        in_period(t.live_tran.where(F.col("tran_type_id") == codes.PAYMENT), "post_ts", start, as_of)
        .select("membership_id", "post_ts", "amount")
        .join(declined.select("membership_id", "_drafted_at"), "membership_id")
        .where(F.col("post_ts") > F.col("_drafted_at"))
        .groupBy("membership_id")
        .agg((-F.sum("amount")).alias("paid"))
    )
    accounts = (
        declined.join(paid, "membership_id", "left")
        .withColumn("_recovered", F.coalesce(F.col("paid"), zero()) >= F.col("declined_amount"))
        .join(home, "membership_id", "left")
        .groupBy("club_id")
        .agg(
            F.count(F.when(F.col("_recovered"), 1)).alias("recovered"),
            money_sum(F.when(~F.col("_recovered"), F.col("declined_amount"))).alias("unrecovered_amount"),
        )
    )
    drafted = (
        day_drafts.join(home, "membership_id", "left")
        .groupBy("club_id")
        .agg(
            F.count("*").alias("drafted"),
            money_sum(F.col("_amt")).alias("drafted_amount"),
            F.count(F.when(F.col("status_id") == codes.DRAFT_RETURNED, 1)).alias("declined"),
            money_sum(F.when(F.col("status_id") == codes.DRAFT_RETURNED, F.col("_amt"))).alias("declined_amount"),
        )
    )
    return drafted.join(accounts, "club_id", "left").select(
        "club_id", "drafted", "drafted_amount", "declined", "declined_amount",
        F.coalesce(F.col("recovered"), F.lit(0)).cast("bigint").alias("recovered"),
        F.coalesce(F.col("unrecovered_amount"), zero()).alias("unrecovered_amount"),
    )


def expiring_cards(spark: SparkSession, path: str, month=MONTH, *, tables=None) -> DataFrame:
    """Active drafting accounts whose stored card expires in the month."""
    t = Tables.of(spark, path, tables)
    start, end = month_bounds(month)
    return t.membership.where(
        (F.col("status_id") != codes.STATUS_TERMINATED)
        & F.col("eft_payment_type_id").isin(list(codes.CARD_TENDERS))
        & (F.col("eft_card_expiry") >= F.lit(start.date()))
        & (F.col("eft_card_expiry") < F.lit(end.date()))
    ).select("membership_id", "club_id", "eft_payment_type_id", "eft_card_expiry")


def approved_draft_products(spark: SparkSession, path: str, month=MONTH, *, tables=None) -> DataFrame:
    """Each approved draft's product amount spread equally over the account's product charges of the month."""
    t = Tables.of(spark, path, tables)
    start, end = month_bounds(month)
    drafts = in_period(t.draft, "draft_ts", start, end).where(
        (F.col("status_id") == codes.DRAFT_APPROVED) & (F.col("products_amount") > 0)
    ).select("draft_id", "membership_id", "products_amount")
    not_dues = t.dim("product").where(~F.col("category").isin(codes.CAT_DUES, codes.CAT_JUNIOR_DUES)).select("product_id")
    charges = (
        in_period(t.live_tran, "post_ts", start, end)
        .where(F.col("tran_type_id") == codes.CHARGE)
        .select("tran_id", "membership_id")
        .join(t.tran_item.select("tran_id", "item_id", "product_id"), "tran_id")
        .join(not_dues, "product_id", "left_semi")
        .select("membership_id", "item_id", "product_id")
    )
    counts = charges.groupBy("membership_id").agg(F.count("*").alias("_n"))
    spread = drafts.join(counts, "membership_id", "left").join(charges, "membership_id", "left")
    return spread.select(
        "draft_id", "membership_id", "item_id", "product_id",
        money(F.when(F.col("_n").isNull(), F.col("products_amount")).otherwise(F.col("products_amount") / F.col("_n"))).alias("amount"),
    )


def junior_dues_proration(spark: SparkSession, path: str, month="2025-04-01", *, tables=None) -> DataFrame:
    """Junior dues due in a junior's joining month, prorated by the days left including the join day."""
    t = Tables.of(spark, path, tables)
    start, end = month_bounds(month)
    days_in_month = (end - start).days
    tier = _junior_tiers(t).orderBy("product_id").first()
    price = F.lit(tier["list_price"] if tier else None).cast("decimal(19,4)")
    tax_pct = F.lit(tier["tax_pct"] if tier else None).cast("decimal(7,4)")
    accounts = t.membership.where(F.col("status_id") != codes.STATUS_TERMINATED).select("membership_id")
    juniors = (
        t.member.where(
            (F.col("member_type_id") == codes.JUNIOR)
            & (F.col("join_date") >= F.lit(start.date()))
            & (F.col("join_date") < F.lit(end.date()))
        )
        .join(accounts, "membership_id", "left_semi")
        .select("member_id", "membership_id", "join_date")
    )
    remaining = F.lit(days_in_month) - F.dayofmonth("join_date") + 1
    prorated = money(price * remaining / F.lit(days_in_month))
    return juniors.select(
        "member_id", "membership_id", "join_date", prorated.alias("prorated"), money(prorated * tax_pct).alias("tax")
    )
