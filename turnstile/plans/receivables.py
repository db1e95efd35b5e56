"""Receivables: open items, ageing, collections and non-payment.

Everything starts from ``open_items``: each account's current dues and product
balance allocated to its committed charges of the last 120 days, newest first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile import codes
from turnstile.functions.dates import days_between, month_bounds, to_datetime, ts_lit
from turnstile.functions.money import zero, money, money_sum
from turnstile.operators.sequences import allocate_newest_first, capped_running_collection
from turnstile.sources.tables import Tables

AS_OF = "2026-06-01T00:00:00"
MONTH = "2026-05-01"
LOOKBACK_DAYS = 120


def committed_charges(t: Tables, as_of, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Non-void charge items in closed drawers posted in ``[as_of - days, as_of)``, with their category."""
    hi = to_datetime(as_of)
    lo = hi - dt.timedelta(days=days)
    closed = t.drawer.where(F.col("status_id") == codes.DRAWER_CLOSED).select("drawer_activity_id")
    trans = (
        t.live_tran.where(
            (F.col("tran_type_id") == codes.CHARGE) & (F.col("post_ts") >= ts_lit(lo)) & (F.col("post_ts") < ts_lit(hi))
        )
        .select("tran_id", "membership_id", "post_ts", "reason_id", "drawer_activity_id")
        .join(closed, "drawer_activity_id", "left_semi")
    )
    products = t.dim("product").select("product_id", "assess_as_dues")
    items = t.tran_item.select("item_id", "tran_id", "product_id", "amount", "tax")
    is_products = (F.col("reason_id") == codes.REASON_PRODUCT_ASSESSMENT) & ~F.coalesce(F.col("assess_as_dues"), F.lit(False))
    return (
        trans.join(items, "tran_id")
        .join(products, "product_id", "left")
        .select(
            "membership_id",
            F.when(is_products, F.lit(codes.OPEN_PRODUCTS)).otherwise(F.lit(codes.OPEN_DUES)).alias("category"),
            "item_id",
            "post_ts",
            "product_id",
            (F.col("amount") + F.col("tax")).alias("charge"),
        )
    )


def account_balances(accounts: DataFrame) -> DataFrame:
    """One row per account and category (dues, products) with its balance in ``accounts``."""
    return accounts.select(
        "membership_id",
        F.explode(
            F.array(
                F.struct(F.lit(codes.OPEN_DUES).alias("category"), F.col("dues_balance").alias("balance")),
                F.struct(F.lit(codes.OPEN_PRODUCTS).alias("category"), F.col("product_balance").alias("balance")),
            )
        ).alias("b"),
    ).select("membership_id", "b.category", "b.balance")


def open_items(t: Tables, as_of=AS_OF, days: int = LOOKBACK_DAYS, balances: DataFrame | None = None) -> DataFrame:
    """Open items at ``as_of`` with the charge's ``product_id`` kept for later joins.

    ``balances`` holds the accounts' balances at that time; without it the
    current ones of ``membership`` are used.
    """
    allocated = allocate_newest_first(
        account_balances(t.membership if balances is None else balances),
        committed_charges(t, as_of, days),
        keys=["membership_id", "category"],
        order=[F.col("post_ts").desc(), F.col("item_id").desc()],
    )
    return allocated.select(
        "membership_id",
        "category",
        "item_id",
        "post_ts",
        "product_id",
        money(F.col("allocated")).alias("amount"),
    )


def open_item_allocation(spark: SparkSession, path: str, as_of=AS_OF, *, tables=None) -> DataFrame:
    """Each account's dues and product balance allocated to its recent charges, newest first."""
    t = Tables.of(spark, path, tables)
    return open_items(t, as_of).drop("product_id")


def delinquent_aging(spark: SparkSession, path: str, as_of=AS_OF, *, tables=None) -> DataFrame:
    """Positive open items of drafting accounts aged into 30-day buckets per category."""
    t = Tables.of(spark, path, tables)
    hi = to_datetime(as_of)
    lo = hi - dt.timedelta(days=45)
    items = open_items(t, as_of).where(F.col("amount") > 0)
    accounts = t.membership.select("membership_id", "club_id", "dues_price")
    drafts = (
        t.draft.where((F.col("draft_ts") >= ts_lit(lo)) & (F.col("draft_ts") < ts_lit(hi)))
        .join(accounts, "membership_id")
        .groupBy("membership_id")
        .agg(
            F.max(
                (F.col("dues_amount") >= 15) | ((F.col("dues_price") != 0) & (F.col("dues_amount") >= F.col("dues_price")))
            ).alias("dues_ok"),
            F.max(F.col("products_amount").isNotNull()).alias("products_ok"),
        )
    )
    qualifying = drafts.select(
        "membership_id",
        F.explode(
            F.array(
                F.when(F.col("dues_ok"), F.lit(codes.OPEN_DUES)),
                F.when(F.col("products_ok"), F.lit(codes.OPEN_PRODUCTS)),
            )
        ).alias("category"),
    ).where(F.col("category").isNotNull())
    age = days_between(F.col("post_ts"), ts_lit(hi))
    bucket = (
        F.when(F.col("item_id").isNull() | (age > 120), "b120_plus")
        .when(age <= 30, "b0_30")
        .when(age <= 60, "b31_60")
        .when(age <= 90, "b61_90")
        .otherwise("b91_120")
    )
    names = ["b0_30", "b31_60", "b61_90", "b91_120", "b120_plus"]
    aged = (
        items.join(qualifying, ["membership_id", "category"], "left_semi")
        .withColumn("_bucket", bucket)
        .groupBy("membership_id", "category")
        .agg(*[money_sum(F.when(F.col("_bucket") == n, F.col("amount"))).alias(n) for n in names])
    )
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return aged.join(accounts, "membership_id").select(
        "membership_id", "club_id", "category", *names, money(total).alias("total")
    )


def credit_balance_aging(spark: SparkSession, path: str, as_of=AS_OF, *, tables=None) -> DataFrame:
    """Accounts holding a credit, aged by their last activity."""
    t = Tables.of(spark, path, tables)
    hi = ts_lit(as_of)
    credit = t.membership.select(
        "membership_id", "club_id", (F.col("dues_balance") + F.col("product_balance")).alias("credit")
    ).where(F.col("credit") < 0)
    last = (
        t.live_tran.where(F.col("post_ts") < hi)
        .groupBy("membership_id")
        .agg(F.max("post_ts").alias("last_activity"))
    )
    age = days_between(F.col("last_activity"), hi)
    bucket = (
        F.when(F.col("last_activity").isNull() | (age > 90), "90+")
        .when(age <= 30, "0-30")
        .when(age <= 60, "31-60")
        .otherwise("61-90")
    )
    return credit.join(last, "membership_id", "left").select(
        "membership_id", "club_id", money(F.col("credit")).alias("credit"), "last_activity", bucket.alias("bucket")
    )


def delinquency_cohorts(spark: SparkSession, path: str, as_of=AS_OF, *, tables=None) -> DataFrame:
    """Each owing account in one notice group by the age of its oldest unpaid charge."""
    t = Tables.of(spark, path, tables)
    hi = ts_lit(as_of)
    owed = (
        open_items(t, as_of)
        .where(F.col("amount") > 0)
        .groupBy("membership_id")
        .agg(
            F.min(F.when(F.col("item_id").isNotNull(), F.col("post_ts"))).alias("oldest_charge"),
            money_sum(F.col("amount")).alias("owed"),
        )
    )
    age = days_between(F.col("oldest_charge"), hi)
    cohort = (
        F.when(F.col("oldest_charge").isNull() | (age > 90), "collections")
        .when(age <= 30, "first_notice")
        .when(age <= 60, "second_notice")
        .otherwise("final_notice")
    )
    return owed.select("membership_id", "oldest_charge", "owed", cohort.alias("cohort"))


def delinquency_snapshot(t: Tables, month_end) -> DataFrame:
    accounts = t.membership.select("membership_id", "club_id", "status_id")
    items = open_items(t, month_end).where(F.col("amount") > 0)
    category = F.when(F.col("item_id").isNull(), F.lit("Untracked")).otherwise(F.col("category"))
    return (
        items.join(accounts, "membership_id")
        .groupBy("club_id", "status_id", category.alias("category"))
        .agg(money_sum(F.col("amount")).alias("balance"), F.countDistinct("membership_id").alias("accounts"))
    )


def collections_waterfall(spark: SparkSession, path: str, month=MONTH, *, tables=None) -> DataFrame:
    """A month's payments applied in time order to each account's opening delinquent balance."""
    t = Tables.of(spark, path, tables)
    start, end = month_bounds(month)
    opening = (
        open_items(t, start)
        .where(F.col("amount") > 0)
        .groupBy("membership_id")
        .agg(F.sum("amount").alias("opening"))
    )
    payments = t.live_tran.where(
        (F.col("tran_type_id") == codes.PAYMENT)
        & (F.col("post_ts") >= ts_lit(start + dt.timedelta(days=1)))
        & (F.col("post_ts") < ts_lit(end))
    ).select("membership_id", "tran_id", "post_ts", "employee_id", (-F.col("amount")).alias("paid"))
    channel = (
        F.when(F.col("employee_id") == codes.EMPLOYEE_AUTOMATED, "draft")
        .when(F.col("employee_id") == codes.EMPLOYEE_ONLINE, "online")
        .otherwise("desk")
    )
    collected = capped_running_collection(
        payments.join(opening, "membership_id"), ["membership_id"], [F.col("post_ts"), F.col("tran_id")], "paid", "opening"
    )
    return collected.select(
        "membership_id", "tran_id", channel.alias("channel"), money(F.col("collected")).alias("collected")
    ).where(F.col("collected") > 0)


def collections_by_category(spark: SparkSession, path: str, month=MONTH, as_of=AS_OF, *, tables=None) -> DataFrame:
    """Collected month to date per account and category: the fall from the opening delinquent balance.

    The opening balances are those stored in ``balance_snapshot`` for the
    month; of several for an account the earliest counts.
    """
    t = Tables.of(spark, path, tables)
    start, end = month_bounds(month)
    stored = t.balance_snapshot.where((F.col("as_of_ts") >= ts_lit(start)) & (F.col("as_of_ts") < ts_lit(end)))
    first = stored.groupBy("membership_id").agg(
        F.min(F.struct("as_of_ts", "snapshot_id", "dues_balance", "product_balance")).alias("_s")
    ).select("membership_id", "_s.dues_balance", "_s.product_balance")

    def positive(at, balances=None):
        return (
            open_items(t, at, balances=balances)
            .where(F.col("amount") > 0)
            .groupBy("membership_id", "category")
            .agg(F.sum("amount").alias("amount"))
        )

    opening = positive(start, first).withColumnRenamed("amount", "opening")
    current = positive(as_of).withColumnRenamed("amount", "current")
    return opening.join(current, ["membership_id", "category"], "left").select(
        "membership_id",
        "category",
        money(F.col("opening")).alias("opening"),
        money(F.coalesce(F.col("current"), zero())).alias("current"),
        money(F.greatest(F.col("opening") - F.coalesce(F.col("current"), zero()), zero())).alias("collected"),
    )


def call_list_detail(t: Tables, as_of) -> DataFrame:
    hi = to_datetime(as_of)
    lo = hi - dt.timedelta(days=LOOKBACK_DAYS)
    debtors = t.membership.where(F.col("status_id") != codes.STATUS_TERMINATED).select(
        "membership_id", "club_id", (F.col("dues_balance") + F.col("product_balance")).alias("balance")
    ).where(F.col("balance") > 0)
    recent = (
        t.live_tran.where((F.col("post_ts") >= ts_lit(lo)) & (F.col("post_ts") < ts_lit(hi)))
        .groupBy("membership_id")
        .agg(
            money_sum(F.when(F.col("tran_type_id") == codes.CHARGE, F.col("amount"))).alias("assessed"),
            money(-F.coalesce(F.sum(F.when(F.col("tran_type_id") == codes.PAYMENT, F.col("amount"))), zero())).alias("paid"),
            money_sum(F.when(F.col("tran_type_id") == codes.ADJUSTMENT, F.col("amount"))).alias("adjusted"),
        )
    )
    returns = t.draft.where(F.col("status_id") == codes.DRAFT_RETURNED).groupBy("membership_id").agg(
        F.max(F.struct("draft_ts", "draft_id", "return_code_id")).alias("_last")
    )
    return (
        debtors.join(recent, "membership_id", "left")
        .join(returns, "membership_id", "left")
        .select(
            "membership_id",
            "club_id",
            money(F.col("balance")).alias("balance"),
            F.coalesce(F.col("assessed"), zero()).alias("assessed"),
            F.coalesce(F.col("paid"), zero()).alias("paid"),
            F.coalesce(F.col("adjusted"), zero()).alias("adjusted"),
            F.col("_last.return_code_id").alias("last_return_code"),
        )
    )


def collections_call_list(spark: SparkSession, path: str, as_of=AS_OF, *, tables=None) -> DataFrame:
    """Debtors to call with their 120-day charges, payments, adjustments and latest return code."""
    return call_list_detail(Tables.of(spark, path, tables), as_of)


def call_list_club_totals(detail: DataFrame) -> DataFrame:
    """Per-club totals of the call list: accounts and balance."""
    return detail.groupBy("club_id").agg(F.count("*").alias("accounts"), money_sum(F.col("balance")).alias("balance"))


def unpaid_recurring_products(spark: SparkSession, path: str, as_of=AS_OF, *, tables=None) -> DataFrame:
    """Unpaid recurring-product charges with sessions delivered to the account's members in the last 30 days."""
    t = Tables.of(spark, path, tables)
    hi = to_datetime(as_of)
    recurring = t.dim("product").where(F.col("category") == codes.CAT_RECURRING).select("product_id")
    items = open_items(t, as_of).where(F.col("item_id").isNotNull() & (F.col("amount") > 0)).join(
        recurring, "product_id", "left_semi"
    )
    members = t.member.select("member_id", "membership_id")
    delivered = (
        t.package_session.where(
            (F.col("delivered_ts") >= ts_lit(hi - dt.timedelta(days=30))) & (F.col("delivered_ts") < ts_lit(hi))
        )
        .join(members, "member_id")
        .groupBy("membership_id")
        .agg(F.count("*").alias("delivered"))
    )
    return items.join(delivered, "membership_id", "left").select(
        "membership_id",
        "item_id",
        "product_id",
        F.col("amount").alias("open_amount"),
        F.coalesce(F.col("delivered"), F.lit(0)).cast("bigint").alias("delivered"),
    )


def member_statement(spark: SparkSession, path: str, month=MONTH, *, tables=None) -> DataFrame:
    """Statement lines: the month's transactions with the primary member's name and the balance due."""
    t = Tables.of(spark, path, tables)
    start, end = month_bounds(month)
    open_at_start = t.membership.where(
        F.col("expiration_ts").isNull() | (F.col("expiration_ts") > ts_lit(start))
    ).select("membership_id", (F.col("dues_balance") + F.col("product_balance")).alias("balance_due"))
    primary = latest_primary_names(t)
    return (
        t.live_tran.where((F.col("post_ts") >= ts_lit(start)) & (F.col("post_ts") < ts_lit(end)))
        .select("tran_id", "membership_id", "post_ts", "tran_type_id", "amount")
        .join(open_at_start, "membership_id")
        .join(primary, "membership_id", "left")
        .select("tran_id", "membership_id", "name", "post_ts", "tran_type_id", "amount", money(F.col("balance_due")).alias("balance_due"))
    )


def latest_primary_names(t: Tables) -> DataFrame:
    """Primary member's name per account (lowest member id if several)."""
    named = t.member.where(F.col("member_type_id") == codes.PRIMARY).select(
        "membership_id", "member_id", F.concat_ws(" ", F.trim("first_name"), F.trim("last_name")).alias("name")
    )
    return named.groupBy("membership_id").agg(F.min(F.struct("member_id", "name")).alias("_p")).select(
        "membership_id", F.col("_p.name").alias("name")
    )


def nonpayment_candidates(spark: SparkSession, path: str, as_of=AS_OF, *, tables=None) -> DataFrame:
    """Active accounts owing at least two months of dues less five."""
    t = Tables.of(spark, path, tables)
    m = t.membership
    return m.where(
        F.col("status_id").isin(codes.STATUS_ACTIVE, codes.STATUS_SUSPENDED)
        & (F.col("activation_ts") < ts_lit(as_of))
        & (F.col("dues_price") > 0)
        & (F.col("dues_balance") >= F.col("dues_price") * 2 - 5)
    ).select(
        "membership_id",
        "club_id",
        "dues_price",
        "dues_balance",
        (F.col("dues_balance").cast("double") / F.col("dues_price").cast("double")).alias("months_owed"),
    )


def nonpayment_changes(spark: SparkSession, path: str, *, tables=None) -> DataFrame:
    """Accounts terminated for non-payment, with what happened on them after their expiration.

    Per account: payments, adjustments and their totals after the expiration,
    and whether the account is live again (status not terminated).
    """
    t = Tables.of(spark, path, tables)
    npt = t.membership.where(F.col("termination_reason_id") == codes.TERMINATION_NON_PAYMENT).select(
        "membership_id", "club_id", "status_id", "expiration_ts"
    )
    after = (
        t.live_tran.select("membership_id", "tran_type_id", "post_ts", "amount")
        .join(npt.select("membership_id", "expiration_ts"), "membership_id")
        .where(F.col("expiration_ts").isNotNull() & (F.col("post_ts") > F.col("expiration_ts")))
        .groupBy("membership_id")
        .agg(
            F.count(F.when(F.col("tran_type_id") == codes.PAYMENT, 1)).alias("payments"),
            money(-F.coalesce(F.sum(F.when(F.col("tran_type_id") == codes.PAYMENT, F.col("amount"))), zero())).alias("paid"),
            F.count(F.when(F.col("tran_type_id") == codes.ADJUSTMENT, 1)).alias("adjustments"),
            money_sum(F.when(F.col("tran_type_id") == codes.ADJUSTMENT, F.col("amount"))).alias("adjusted"),
        )
    )
    out = npt.join(after, "membership_id", "left").select(
        "membership_id",
        "club_id",
        "expiration_ts",
        F.coalesce(F.col("payments"), F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce(F.col("paid"), zero()).alias("paid"),
        F.coalesce(F.col("adjustments"), F.lit(0)).cast("bigint").alias("adjustments"),
        F.coalesce(F.col("adjusted"), zero()).alias("adjusted"),
        (F.col("status_id") != codes.STATUS_TERMINATED).alias("reinstated"),
    )
    return out.where((F.col("payments") > 0) | (F.col("adjustments") > 0) | F.col("reinstated"))

