"""Revenue, ledger postings, deferred revenue, commissions and sales reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile import codes
from turnstile.functions.dates import (
    add_months, date_lit, days_between, in_period, month_bounds, month_start, pay_period, to_date, to_datetime, ts_lit,
)
from turnstile.functions.money import zero, money, money_sum, nz
from turnstile.operators.relational import filter_like, filter_selection, latest_per_key, top_n_per_group
from turnstile.sources.tables import Tables

START = "2025-01-01"
END = "2026-07-01"
MONTH = "2026-05-01"
AS_OF = "2026-06-01"
YEAR = 2025
REVENUE_TYPES = (codes.CHARGE, codes.SALE, codes.ADJUSTMENT, codes.REFUND)
SALE_TYPES = (codes.SALE, codes.REFUND)


def refund_originals(t: Tables, refunds: DataFrame) -> DataFrame:
    """For each row of ``refunds``: the lowest listed original sale present in ``tran`` and its club."""
    links = refunds.select("tran_id", F.explode("refunded_tran_ids").alias("original_tran_id"))
    originals = t.tran.select(F.col("tran_id").alias("original_tran_id"), F.col("club_id").alias("original_club_id"))
    return (
        links.join(originals, "original_tran_id")
        .groupBy("tran_id")
        .agg(F.min(F.struct("original_tran_id", "original_club_id")).alias("_o"))
        .select("tran_id", "_o.original_tran_id", "_o.original_club_id")
    )


def refund_charged_club(t: Tables) -> DataFrame:
    """Every non-void refund with the club it is charged to."""
    rows = t.live_tran.where(F.col("tran_type_id") == codes.REFUND)
    refunds = rows.select("tran_id", "membership_id", "reason_id", F.col("club_id").alias("refund_club_id"), "amount")
    home = t.membership.select("membership_id", F.col("club_id").alias("home_club_id"))
    to_home = (
        (F.col("reason_id") == codes.REASON_REFUND_TO_HOME_CLUB)
        | (F.col("original_club_id") == codes.CORPORATE_CLUB)
        | (F.col("refund_club_id") == codes.CORPORATE_CLUB)
    )
    charged = (
        F.when(to_home, F.col("home_club_id"))
        .when(F.col("original_club_id").isNotNull(), F.col("original_club_id"))
        .otherwise(F.col("refund_club_id"))
    )
    return (
        refunds.join(refund_originals(t, rows), "tran_id", "left")
        .join(home, "membership_id", "left")
        .select(
            "tran_id", "original_tran_id", "refund_club_id", "original_club_id", charged.alias("charged_club_id"), "amount"
        )
    )


def refund_attribution(spark: SparkSession, path: str, *, tables=None) -> DataFrame:
    """Each refund charged to its original sale's club, or to the home club."""
    return refund_charged_club(Tables.of(spark, path, tables))


def interclub_refund_owed(spark: SparkSession, path: str, *, tables=None) -> DataFrame:
    """Amounts owed between clubs for refunds paid at a club other than the one charged."""
    r = refund_charged_club(Tables.of(spark, path, tables))
    return (
        r.where(F.col("refund_club_id") != F.col("charged_club_id"))
        .groupBy("refund_club_id", "charged_club_id")
        .agg(F.count("*").alias("refunds"), money(-F.sum("amount")).alias("amount_owed"))
    )


def revenue_items(
    t: Tables, types: Iterable[int] = REVENUE_TYPES, start=None, end=None, only=None, voided: bool = False
) -> DataFrame:
    """Items of the given transaction types with their posting club, non-void ones unless ``voided`` asks for all.

    ``only`` is a further condition on the transactions.

    Club 13 posts to the account's home club, the online store (9999) to the
    item's club (or itself when the item names none). A refund posts to the
    club of its lowest-numbered original sale, or to the home club when its
    reason is a refund to the home club or that sale was made at club 13; any
    other refund whose originals are absent stays at its own club. Anything
    else posts to the transaction's club.
    """
    trans = (t.tran if voided else t.live_tran).where(F.col("tran_type_id").isin(list(types)))
    if start is not None:
        trans = in_period(trans, "post_ts", start, end)
    if only is not None:
        trans = trans.where(only)
    originals = refund_originals(t, trans.where(F.col("tran_type_id") == codes.REFUND))
    trans = trans.select(
        "tran_id", "membership_id", "member_id", "tran_type_id", "reason_id", "post_ts", "employee_id",
        "drawer_activity_id", F.col("club_id").alias("tran_club_id"),
    )
    items = t.tran_item.select(
        "item_id", "tran_id", "product_id", F.col("club_id").alias("item_club_id"), "quantity", "amount", "tax",
        "discount", "commission_employee_ids",
    )
    home = t.membership.select("membership_id", F.col("club_id").alias("home_club_id"))
    refund_club = (
        F.when(
            (F.col("reason_id") == codes.REASON_REFUND_TO_HOME_CLUB) | (F.col("original_club_id") == codes.CORPORATE_CLUB),
            F.col("home_club_id"),
        )
        .when(F.col("original_tran_id").isNull(), F.col("tran_club_id"))
        .otherwise(F.col("original_club_id"))
    )
    posting = (
        F.when(F.col("tran_club_id") == codes.CORPORATE_CLUB, F.col("home_club_id"))
        .when(F.col("tran_club_id") == codes.ONLINE_STORE_CLUB, F.coalesce(F.col("item_club_id"), F.lit(codes.ONLINE_STORE_CLUB)))
        .when(F.col("tran_type_id") == codes.REFUND, refund_club)
        .otherwise(F.col("tran_club_id"))
    )
    # Only corporate-club transactions and refunds need the home club or the
    # original sale; the rest skip both joins and the shuffle on the account.
    needs_lookup = (F.col("tran_club_id") == codes.CORPORATE_CLUB) | (F.col("tran_type_id") == codes.REFUND)
    looked_up = trans.where(needs_lookup).join(home, "membership_id", "left").join(originals, "tran_id", "left")
    plain = trans.where(~needs_lookup).select(
        *trans.columns,
        F.lit(None).cast("bigint").alias("home_club_id"),
        F.lit(None).cast("bigint").alias("original_tran_id"),
        F.lit(None).cast("bigint").alias("original_club_id"),
    )
    return (
        looked_up.unionByName(plain)
        .join(items, "tran_id")
        .withColumn("posting_club_id", posting)
        .drop("original_tran_id", "original_club_id", "home_club_id")
    )


def revenue_fact(t: Tables, start, end, only=None) -> DataFrame:
    """The revenue fact for items posted in ``[start, end)``."""
    club = t.dim("club").select(F.col("club_id").alias("posting_club_id"), "currency")
    return (
        revenue_items(t, REVENUE_TYPES, start, end, only)
        .join(club, "posting_club_id", "left")
        .select(
            "item_id", "tran_id", "posting_club_id", "membership_id", "member_id", "product_id", "tran_type_id",
            "post_ts", F.trunc(F.to_date("post_ts"), "month").alias("post_month"), "quantity", "amount", "tax",
            nz(F.col("discount")).alias("discount"), "currency",
        )
    )


def revenue_summary(spark: SparkSession, path: str, as_of=AS_OF, *, tables=None) -> DataFrame:
    """Revenue fact of the seven months up to ``as_of`` (the open month and six before)."""
    t = Tables.of(spark, path, tables)
    start = month_start(add_months(as_of, -6))
    return revenue_fact(t, start, as_of)


def discount_slots(spark: SparkSession, path: str, start=START, end=END, slots: int = 5, *, tables=None) -> DataFrame:
    """An item's discounts as name and amount columns, first five slots.

    Items carry one recorded discount amount; it fills slot 1, the other slots
    are NULL. The layout is the one the revenue reports print.
    """
    t = Tables.of(spark, path, tables)
    items = revenue_items(t, REVENUE_TYPES, start, end).where(nz(F.col("discount")) != 0)
    product = t.dim("product").select("product_id", "description")
    out = items.join(product, "product_id", "left").select(
        "item_id", "product_id", "amount", nz(F.col("discount")).alias("_d"), F.trim("description").alias("_n")
    )
    cols = [F.col("item_id"), F.col("product_id"), F.col("amount")]
    for i in range(1, slots + 1):
        if i == 1:
            cols += [F.concat(F.lit("Discount on "), F.col("_n")).alias("discount_name_1"), money(F.col("_d")).alias("discount_amount_1")]
        else:
            cols += [F.lit(None).cast("string").alias(f"discount_name_{i}"), F.lit(None).cast("decimal(19,4)").alias(f"discount_amount_{i}")]
    return out.select(*cols)


def gl_posting_lines(t: Tables, month) -> DataFrame:
    """A month's closed-drawer items as gross revenue lines and contra discount lines."""
    start, end = month_bounds(month)
    closed = t.drawer.where(F.col("status_id") == codes.DRAWER_CLOSED).select("drawer_activity_id")
    items = revenue_items(t, REVENUE_TYPES, start, end).join(closed, "drawer_activity_id", "left_semi")
    product = t.dim("product").select("product_id", "gl_account", "gl_group_id")
    club = t.dim("club").select(F.col("club_id").alias("posting_club_id"), "gl_club_id", "currency")
    discount = nz(F.col("discount"))
    lines = F.array(
        F.struct(F.lit("gross").alias("line_type"), (F.col("amount") + discount).alias("amount"), F.col("tax").alias("tax")),
        F.when(
            discount != 0,
            F.struct(F.lit("discount").alias("line_type"), (-discount).alias("amount"), zero().alias("tax")),
        ),
    )
    return (
        items.join(product, "product_id", "left")
        .join(club, "posting_club_id", "left")
        .select("item_id", "posting_club_id", "gl_club_id", "gl_account", "gl_group_id", "product_id", "tran_type_id",
                "currency", F.explode(lines).alias("l"))
        .where(F.col("l").isNotNull())
        .select(
            "item_id", F.col("l.line_type").alias("line_type"), "posting_club_id", "gl_club_id", "gl_account",
            "gl_group_id", "product_id", "tran_type_id", money(F.col("l.amount")).alias("amount"),
            money(F.col("l.tax")).alias("tax"), "currency",
        )
    )


def gl_posting_detail(spark: SparkSession, path: str, month=MONTH, *, tables=None) -> DataFrame:
    """Ledger lines of a month: a gross line per item and a contra line per discount."""
    return gl_posting_lines(Tables.of(spark, path, tables), month)


def _debit_credit(net: Column) -> list[Column]:
    return [
        money(F.when(net < 0, -net).otherwise(zero())).alias("debit"),
        money(F.when(net > 0, net).otherwise(zero())).alias("credit"),
    ]


def journal_from_lines(lines: DataFrame) -> DataFrame:
    """Net ledger lines into debit and credit lines per club and account, plus a sales-tax line."""
    revenue = lines.groupBy("gl_club_id", "gl_account", "currency").agg(F.sum("amount").alias("net"))
    tax = lines.groupBy("gl_club_id", "currency").agg(F.sum("tax").alias("net")).select(
        "gl_club_id", F.lit("SALES_TAX").alias("gl_account"), "currency", "net"
    )
    both = revenue.unionByName(tax).where(F.col("net") != 0)
    return both.select("gl_club_id", "gl_account", "currency", *_debit_credit(F.col("net")))


def gl_journal(spark: SparkSession, path: str, month=MONTH, *, tables=None) -> DataFrame:
    """The month's journal: netted revenue lines and one sales-tax line per club and currency."""
    return journal_from_lines(gl_posting_lines(Tables.of(spark, path, tables), month))


def recognition_schedule(t: Tables, first_month, last_month) -> DataFrame:
    """Revenue recognised in each month of ``[first_month, last_month]`` per posting club and product.

    A month's net sales ``S`` of a product with ``n`` recognition months are
    recognised as ``S / n`` (rounded) in the sale month and the ``n - 1``
    months after it; ``n = 0`` recognises ``S`` at once. Each sale month fans
    out to at most ``n`` rows, so nothing is joined against a calendar.
    """
    first = dt.datetime.combine(to_date(first_month).replace(day=1), dt.time())
    last = dt.datetime.combine(to_date(last_month).replace(day=1), dt.time())
    product = t.dim("product").select("product_id", "recognition_months", "gl_account", "department_id")
    longest = max(1, t.dim("product").agg(F.max("recognition_months")).first()[0] or 1)
    sales_start = add_months(first, -(longest - 1))
    sales = (
        revenue_items(t, SALE_TYPES, sales_start, add_months(last, 1))
        .groupBy("posting_club_id", "product_id", F.trunc(F.to_date("post_ts"), "month").alias("sale_month"))
        .agg(F.sum("amount").alias("sales"))
        .join(product, "product_id", "left")
    )
    n = F.greatest(F.coalesce(F.col("recognition_months"), F.lit(0)), F.lit(1))
    share = money(F.col("sales") / n)
    fanned = sales.select(
        "*", share.alias("share"), F.explode(F.sequence(F.lit(0), n - 1)).alias("k")
    ).withColumn("month", F.add_months(F.col("sale_month"), F.col("k")))
    return fanned.where((F.col("month") >= F.lit(first.date())) & (F.col("month") <= F.lit(last.date())))


def allocation_for_months(t: Tables, first_month, last_month) -> DataFrame:
    sched = recognition_schedule(t, first_month, last_month)
    return sched.groupBy("month", "posting_club_id", "product_id").agg(
        money_sum(F.col("share")).alias("recognised"),
        money_sum(F.when(F.col("k") == 0, F.col("sales"))).alias("current_sales"),
        money_sum(F.when(F.col("k") > 0, F.col("share"))).alias("prior_sales_recognised"),
        money_sum(F.when(F.col("k") == 0, F.col("share"))).alias("current_recognised"),
    )


def deferred_revenue_allocation(spark: SparkSession, path: str, month=MONTH, *, tables=None) -> DataFrame:
    """Revenue recognised in a month per posting club and product, from this and earlier months' sales."""
    t = Tables.of(spark, path, tables)
    return allocation_for_months(t, month, month).select(
        "posting_club_id", "product_id", "recognised", "current_sales", "prior_sales_recognised"
    )


def deferred_revenue_journal(spark: SparkSession, path: str, month=MONTH, *, tables=None) -> DataFrame:
    """Ledger lines moving recognised revenue from deferred accounts to revenue accounts."""
    t = Tables.of(spark, path, tables)
    product = t.dim("product").select("product_id", "gl_account", "recognition_months")
    club = t.dim("club").select(F.col("club_id").alias("posting_club_id"), "gl_club_id")
    net = (
        allocation_for_months(t, month, month)
        .join(product, "product_id")
        .where(F.col("recognition_months") > 0)
        .join(club, "posting_club_id", "left")
        .groupBy("gl_club_id", "gl_account")
        .agg(F.sum("recognised").alias("net"))
        .where(F.col("net") != 0)
    )
    revenue_account = F.concat(F.lit("4"), F.expr("substring(gl_account, 2)"))
    lines = F.array(
        F.struct(F.col("gl_account").alias("account"), (-F.col("net")).alias("signed")),
        F.struct(revenue_account.alias("account"), F.col("net").alias("signed")),
    )
    return net.select("gl_club_id", F.explode(lines).alias("l")).select(
        "gl_club_id", F.col("l.account").alias("gl_account"), *_debit_credit(F.col("l.signed"))
    )


def deferred_revenue_report(spark: SparkSession, path: str, year: int = YEAR, *, tables=None) -> DataFrame:
    """Recognised revenue per month and department in a year: deferred (this month's and earlier sales) and immediate."""
    t = Tables.of(spark, path, tables)
    product = t.dim("product").select("product_id", "gl_account", "department_id")
    alloc = allocation_for_months(t, dt.date(year, 1, 1), dt.date(year, 12, 1)).join(product, "product_id", "left")
    deferred = F.col("gl_account").startswith("2")
    immediate = F.col("gl_account").startswith("4")
    out = alloc.groupBy("month", "department_id").agg(
        money_sum(F.when(deferred, F.col("current_recognised"))).alias("deferred_current"),
        money_sum(F.when(deferred, F.col("prior_sales_recognised"))).alias("deferred_prior"),
        money_sum(F.when(immediate, F.col("recognised"))).alias("immediate"),
        F.max(deferred | immediate).alias("_any"),
    )
    return out.where(F.col("_any")).select(
        "month", F.quarter("month").alias("quarter"), "department_id", "deferred_current", "deferred_prior", "immediate"
    )


def sales_by_department(spark: SparkSession, path: str, start=START, end=END, *, tables=None) -> DataFrame:
    """Net sales per posting club and department, refunds netted, with item counts."""
    t = Tables.of(spark, path, tables)
    product = t.dim("product").select("product_id", "department_id")
    return (
        revenue_items(t, SALE_TYPES, start, end)
        .join(product, "product_id", "left")
        .groupBy("posting_club_id", "department_id")
        .agg(
            money_sum(F.col("amount")).alias("sales"),
            money_sum(F.when(F.col("tran_type_id") == codes.REFUND, F.col("amount"))).alias("refunds"),
            (F.count(F.when(F.col("tran_type_id") == codes.SALE, 1)) - F.count(F.when(F.col("tran_type_id") == codes.REFUND, 1))).alias("items"),
        )
    )


def reporting_hierarchy_sales(
    spark: SparkSession, path: str, first_month=START, last_month="2026-06-01", divisions=None, departments=None, *, tables=None
) -> DataFrame:
    """Sales per club and product group under the reporting hierarchy in force on the last month's last day.

    That one version of the hierarchy covers the whole period, so months before
    a group moved are comparable with those after. Products without a product
    group on that day are left out.
    """
    t = Tables.of(spark, path, tables)
    start, end = month_start(first_month), month_bounds(last_month)[1]
    day = date_lit(end - dt.timedelta(days=1))
    valid = t.dim("reporting_hierarchy").where((F.col("effective_date") <= day) & (F.col("expiration_date") > day))
    names = ["division", "subdivision", "department", "product_group"]
    groups = latest_per_key(valid, ["gl_group_id"], [F.col("hierarchy_id")], names).where(F.trim("product_group") != "")
    groups = filter_selection(filter_selection(groups, "division", divisions), "department", departments)
    selected = filter_selection(filter_selection(valid, "division", divisions), "department", departments)
    region_type = selected.agg(
        F.when(F.min("region_type") == F.max("region_type"), F.min("region_type")).otherwise("Region")
    ).scalar()
    product = t.dim("product").select("product_id", "gl_group_id").join(groups, "gl_group_id")
    return (
        revenue_items(t, SALE_TYPES, start, end)
        .join(product, "product_id")
        .groupBy("posting_club_id", *names)
        .agg(
            money_sum(F.col("amount")).alias("sales"),
            money_sum(F.when(F.col("tran_type_id") == codes.REFUND, F.col("amount"))).alias("refunds"),
        )
        .select("posting_club_id", *names, region_type.alias("report_region_type"), "sales", "refunds")
    )


def hierarchy_selection(
    spark: SparkSession, path: str, month=MONTH, divisions=None, subdivisions=None, departments=None, hierarchy_ids=None, *, tables=None
) -> DataFrame:
    """The reporting-hierarchy rows that a report's choices name, with header texts of what was chosen.

    ``month`` is the report's last month, and the hierarchy of its last day
    applies. None selects everything. ``department_key`` is the lowest id among
    the chosen rows of a department, and each ``_list`` column holds the chosen
    names, sorted and joined with commas.
    """
    t = Tables.of(spark, path, tables)
    last_day = month_bounds(month)[1].date() - dt.timedelta(days=1)
    rows = t.dim("reporting_hierarchy").where(
        (F.col("product_group") != "") & (F.col("effective_date") <= F.lit(last_day)) & (F.col("expiration_date") > F.lit(last_day))
    )
    choices = {"division": divisions, "subdivision": subdivisions, "department": departments, "hierarchy_id": hierarchy_ids}
    for column, chosen in choices.items():
        rows = filter_selection(rows, column, chosen)
    names = ["division", "subdivision", "department", "product_group"]
    # The hierarchy doesn't grow with the business, so one task may hold it all.
    everything = Window.partitionBy(F.lit(0))
    headers = [F.array_join(F.array_sort(F.collect_set(name).over(everything)), ",").alias(f"{name}_list") for name in names]
    key = F.min("hierarchy_id").over(Window.partitionBy(*names[:3])).alias("department_key")
    return rows.select("hierarchy_id", "gl_group_id", *names, key, *headers)



def product_affinity(spark: SparkSession, path: str, start=START, end=END, *, tables=None) -> DataFrame:
    """Pairs of products bought by the same accounts, and how much more often than by chance (``lift``).

    An account's distinct products form its basket, which the catalogue bounds.
    Equal baskets are counted first, so pairs are formed once for each
    different basket and not for each account.
    """
    t = Tables.of(spark, path, tables)
    sales = in_period(t.live_tran.where(F.col("tran_type_id") == codes.SALE), "post_ts", start, end)
    bought = t.tran_item.where(F.col("quantity") > 0).select("tran_id", "product_id")
    baskets = (
        sales.select("tran_id", "membership_id").join(bought, "tran_id")
        .groupBy("membership_id").agg(F.array_sort(F.collect_set("product_id")).alias("basket"))
        .groupBy("basket").agg(F.count("*").alias("accounts"))
    )
    # A product paired with itself counts its buyers.
    from_here_on = F.transform(
        "basket",
        lambda a, i: F.transform(
            F.slice("basket", i + 1, F.size("basket")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))
        ),
    )
    pairs = (
        baskets.select("accounts", F.explode(F.flatten(from_here_on)).alias("pair"))
        .groupBy("pair.product_a", "pair.product_b").agg(F.sum("accounts").alias("buyers_both"))
    )
    buyers = pairs.where(F.col("product_a") == F.col("product_b"))
    accounts = baskets.agg(F.sum("accounts")).scalar()
    return (
        pairs.where(F.col("product_a") != F.col("product_b"))
        .join(buyers.select("product_a", F.col("buyers_both").alias("buyers_a")), "product_a")
        .join(buyers.select("product_b", F.col("buyers_both").alias("buyers_b")), "product_b")
        .select(
            "product_a", "product_b", "buyers_a", "buyers_b", "buyers_both",
            (F.col("buyers_both").cast("double") * accounts / (F.col("buyers_a").cast("double") * F.col("buyers_b"))).alias("lift"),
        )
    )


def month_revenue(t: Tables, month, known_at=None) -> DataFrame:
    """Revenue items posted in a month: as they stand, or as they stood at ``known_at`` (UTC)."""
    start, end = month_bounds(month)
    if known_at is None:
        items = revenue_items(t, REVENUE_TYPES, start, end)
    else:
        at = ts_lit(known_at)
        counted = (F.col("post_utc_ts") < at) & (F.col("tran_voided_id").isNull() | (F.col("modified_utc_ts") >= at))
        items = revenue_items(t, REVENUE_TYPES, start, end, counted, voided=True)
    return items.select("item_id", "posting_club_id", "amount")


def restated_revenue(published: DataFrame, current: DataFrame) -> DataFrame:
    """Per club: revenue of a month as published and as restated, and the items that make the difference."""
    both = published.withColumn("version", F.lit(1)).unionByName(current.withColumn("version", F.lit(2)))
    first, second = F.col("version") == 1, F.col("version") == 2
    items = both.groupBy("item_id", "posting_club_id").agg(
        F.sum(F.when(first, F.col("amount"))).alias("was"), F.sum(F.when(second, F.col("amount"))).alias("now"),
        F.bool_or(first).alias("in_published"), F.bool_or(second).alias("in_current"),
    )
    totals = items.groupBy("posting_club_id").agg(
        money_sum(F.col("was")).alias("published"), money_sum(F.col("now")).alias("restated"),
        F.count_if(~F.col("in_current")).alias("voided_items"), F.count_if(~F.col("in_published")).alias("late_items"),
    )
    return totals.select(
        "posting_club_id", "published", "restated", money(F.col("restated") - F.col("published")).alias("difference"),
        "voided_items", "late_items",
    )


def transaction_detail(
    spark: SparkSession, path: str, membership_ids=None, start=START, end=END, *, tables=None
) -> DataFrame:
    """Item ledger of accounts, voided items included and flagged, with the transaction's tender."""
    t = Tables.of(spark, path, tables)
    trans = filter_selection(in_period(t.tran, "post_ts", start, end), "membership_id", membership_ids).select(
        "tran_id", "membership_id", "post_ts", "tran_type_id", "reason_id", "payment_type_id",
        F.col("tran_voided_id").isNotNull().alias("voided"),
    )
    product = t.dim("product").select("product_id", F.trim("description").alias("description"))
    return (
        trans.join(t.tran_item.select("item_id", "tran_id", "product_id", "quantity", "amount", "tax", "discount"), "tran_id")
        .join(product, "product_id", "left")
        .select(
            "item_id", "tran_id", "membership_id", "post_ts", "tran_type_id", "reason_id", "description", "quantity",
            "amount", "tax", nz(F.col("discount")).alias("discount"), "payment_type_id", "voided",
        )
    )


def commission_shares(t: Tables, start, end) -> DataFrame:
    """Commissioned sale and refund items split equally among their distinct staff.

    An enrolment fee posted zero to three days after the account was created
    goes wholly to the account's advisor.
    """
    items = revenue_items(t, SALE_TYPES, start, end).where(F.size("commission_employee_ids") > 0)
    product = t.dim("product").select("product_id", "category")
    created = t.membership.select("membership_id", "created_ts", "advisor_id")
    fee_days = days_between(F.col("created_ts"), F.col("post_ts"))
    to_advisor = (F.col("category") == codes.CAT_ENROLLMENT_FEE) & fee_days.between(0, 3) & F.col("advisor_id").isNotNull()
    staff = F.when(to_advisor, F.array(F.col("advisor_id"))).otherwise(
        F.array_distinct(F.filter("commission_employee_ids", lambda x: x.isNotNull()))
    )
    # Only enrolment fees need the account's creation time and advisor; the
    # other items skip the join (and its shuffle on the account).
    with_category = items.join(product, "product_id", "left")
    is_fee = F.coalesce(F.col("category") == codes.CAT_ENROLLMENT_FEE, F.lit(False))
    fees = with_category.where(is_fee).join(created, "membership_id", "left")
    others = with_category.where(~is_fee).select(
        *with_category.columns, F.lit(None).cast("timestamp_ntz").alias("created_ts"), F.lit(None).cast("bigint").alias("advisor_id")
    )
    split = (
        fees.unionByName(others)
        .withColumn("_staff", staff)
        .where(F.size("_staff") > 0)
        .withColumn("_k", F.size("_staff"))
    )
    return split.select(
        "item_id", "tran_id", "product_id", "post_ts", "amount", "quantity", "_k",
        F.explode("_staff").alias("employee_id"),
    ).select(
        "item_id", "employee_id", "tran_id", "product_id", "post_ts",
        money(F.col("amount") / F.col("_k")).alias("share"),
        money(F.col("quantity").cast("decimal(19,4)") / F.col("_k")).alias("quantity_share"),
    )


def commission_split(spark: SparkSession, path: str, start=START, end=END, *, tables=None) -> DataFrame:
    """Commissioned items divided equally among distinct staff; early enrolment fees to the advisor."""
    t = Tables.of(spark, path, tables)
    return commission_shares(t, start, end).select("item_id", "employee_id", "product_id", "share", "quantity_share")


def payroll_revenue(spark: SparkSession, path: str, start=START, end=END, *, tables=None) -> DataFrame:
    """Sales and delivered-session revenue per employee, package department and half-month pay period.

    The grid of package departments and pay periods is fixed by the product
    catalogue and the date range, so each employee fans out to that bounded
    grid and missing combinations show as zero.
    """
    t = Tables.of(spark, path, tables)
    product = t.dim("product").select("product_id", "department_id", "is_package")
    sales = (
        revenue_items(t, SALE_TYPES, start, end)
        .where(F.size("commission_employee_ids") > 0)
        .join(product, "product_id", "left")
        .select(
            F.array_min("commission_employee_ids").alias("employee_id"), "department_id",
            pay_period(F.to_date("post_ts")).alias("pay_period"), F.col("amount").alias("sales"),
            zero().alias("service"),
        )
        .where(F.col("employee_id").isNotNull())
    )
    package_dept = t.tran_item.select(F.col("item_id").alias("package_item_id"), "product_id").join(product, "product_id")
    service = (
        in_period(t.package_session, "delivered_ts", start, end)
        .join(package_dept, "package_item_id", "left")
        .select("employee_id", "department_id", pay_period(F.to_date("delivered_ts")).alias("pay_period"),
                zero().alias("sales"), F.col("session_price").alias("service"))
    )
    facts = sales.unionByName(service).groupBy("employee_id", "department_id", "pay_period").agg(
        F.sum("sales").alias("sales"), F.sum("service").alias("service")
    )
    departments = sorted(
        r[0] for r in t.dim("product").where(F.col("is_package")).select("department_id").distinct().collect()
    )
    periods = []
    day = to_date(start)
    last = to_date(end)
    while day < last:
        code = f"{day:%Y%m}{1 if day.day <= 15 else 2}"
        if not periods or periods[-1] != code:
            periods.append(code)
        day += dt.timedelta(days=1)
    grid = F.array(*[F.struct(F.lit(d).alias("department_id"), F.lit(p).alias("pay_period")) for d in departments for p in periods])
    employees = facts.select("employee_id").distinct()
    cells = employees.select("employee_id", F.explode(grid).alias("g")).select("employee_id", "g.department_id", "g.pay_period")
    return cells.join(facts, ["employee_id", "department_id", "pay_period"], "left").select(
        "employee_id", "department_id", "pay_period", money_sum_or_zero("sales"), money_sum_or_zero("service")
    )


def money_sum_or_zero(col: str) -> Column:
    return money(F.coalesce(F.col(col), zero())).alias(col)


def price_list(spark: SparkSession, path: str, *, tables=None) -> DataFrame:
    """Price list per displayed club and product with tax rate and tax-inclusive price.

    Every displayed club carries the whole catalogue. Both are fixed-size
    dimensions: the displayed clubs' ids (checked to fit) are read once and
    each product row fans out to them, so no join of two tables is needed.
    """
    t = Tables.of(spark, path, tables)
    club_ids = [r[0] for r in t.dim("club").where(F.col("display")).select("club_id").orderBy("club_id").collect()]
    products = t.dim("product").select("product_id", F.trim("description").alias("description"), "list_price", "tax_pct")
    clubs = F.array(*[F.lit(c).cast("bigint") for c in club_ids]) if club_ids else F.array().cast("array<bigint>")
    return products.select(F.explode(clubs).alias("club_id"), "*").select(
        "club_id", "product_id", "description", money(F.col("list_price")).alias("price"), "tax_pct",
        money(F.col("list_price") * (F.lit(1) + F.col("tax_pct"))).alias("price_with_tax"),
    )


def price_overrides(spark: SparkSession, path: str, start=START, end=END, *, tables=None) -> DataFrame:
    """Sold items whose unit price differs from the product's list price."""
    t = Tables.of(spark, path, tables)
    product = t.dim("product").select("product_id", "list_price").where(F.col("list_price") != 0)
    trans = in_period(t.live_tran.where(F.col("tran_type_id") == codes.SALE), "post_ts", start, end).select(
        "tran_id", "club_id", "employee_id"
    )
    items = t.tran_item.where(F.col("quantity") != 0).select("item_id", "tran_id", "product_id", "quantity", "amount", "discount")
    unit = money((F.col("amount") + nz(F.col("discount"))) / F.col("quantity"))
    return (
        trans.join(items, "tran_id")
        .join(product, "product_id")
        .withColumn("unit_price", unit)
        .where(F.col("unit_price") != F.col("list_price"))
        .select(
            "item_id", "tran_id", "club_id", "employee_id", "product_id", "unit_price", "list_price",
            money(F.col("unit_price") - F.col("list_price")).alias("variance"),
            ((F.col("unit_price") - F.col("list_price")).cast("double") / F.col("list_price").cast("double")).alias("variance_pct"),
        )
    )


def top_member_spend(spark: SparkSession, path: str, start=START, end=END, n: int = 100, *, tables=None) -> DataFrame:
    """Top spending members per department, ties at the boundary kept."""
    t = Tables.of(spark, path, tables)
    product = t.dim("product").select("product_id", "department_id")
    spend = (
        revenue_items(t, SALE_TYPES, start, end)
        .where(F.col("member_id").isNotNull())
        .join(product, "product_id", "left")
        .groupBy("department_id", "member_id")
        .agg(money_sum(F.col("amount")).alias("spend"), F.sum("quantity").cast("bigint").alias("quantity"))
    )
    ranked = top_n_per_group(spend, "department_id", [F.col("spend").desc()], n)
    return ranked.select("department_id", "member_id", "spend", "quantity", F.col("rank").cast("int").alias("rank"))


def departments_matching(t: Tables, names) -> list[int]:
    """Department ids whose name matches any of ``names`` (case-insensitive ``LIKE`` patterns).

    Read from the fixed-size product catalogue, so the ids can be used as a
    plain selection on the fact.
    """
    rows = filter_like(t.dim("product").select("department_id", "department"), "department", names)
    return sorted({r[0] for r in rows.select("department_id").distinct().collect()})


def stored_revenue_fact(t: Tables, stored: DataFrame, as_of, start, end) -> DataFrame:
    """The revenue fact of ``[start, end)``, read from a snapshot that was loaded at ``as_of`` where that still holds.

    The snapshot covers the seven months up to ``as_of``. Transactions outside
    them, and those added, edited or voided since, are computed from the source.
    So are refunds and corporate-club transactions: they may post to the
    account's home club, which can have changed.
    """
    first = month_start(add_months(as_of, -6))
    # as_of is club time and modifications are in UTC, so a day more is taken as changed.
    changed = F.col("modified_utc_ts") >= ts_lit(to_datetime(as_of) - dt.timedelta(days=1))
    by_account = (F.col("club_id") == codes.CORPORATE_CLUB) | (F.col("tran_type_id") == codes.REFUND)
    stale = changed | by_account
    outside = (F.col("post_ts") < ts_lit(first)) | (F.col("post_ts") >= ts_lit(as_of))
    months = F.col("post_month").between(F.trunc(ts_lit(start).cast("date"), "month"), F.trunc(ts_lit(end).cast("date"), "month"))
    kept = in_period(stored.where(months), "post_ts", start, end).where(~outside).join(
        in_period(t.tran, "post_ts", start, end).where(stale).select("tran_id"), "tran_id", "left_anti"
    )
    return kept.unionByName(revenue_fact(t, start, end, outside | stale))


def revenue_report(
    spark: SparkSession, path: str, club_ids=None, department_ids=None, start=START, end=END, *, fact_path: str | None = None,
    fact_as_of=None, department_names=None, tables=None,
) -> DataFrame:
    """Revenue lines of selected clubs and departments in a period, in local currency and USD.

    Departments are chosen by id, by name (``department_names``: case-insensitive
    ``LIKE`` patterns such as ``"personal%"``) or both; ``None`` means all.
    With ``fact_path`` (a snapshot written by the revenue-summary load) and
    ``fact_as_of`` (the time it was loaded for), lines that have not changed
    since are read from the snapshot, pruned to the period's months, and only
    the others are computed from the transactions. Both ways give the same lines.
    """
    t = Tables.of(spark, path, tables)
    if department_names is not None:
        named = departments_matching(t, department_names)
        department_ids = named if department_ids is None else sorted(set(named) & set(department_ids))
    product = t.dim("product").select("product_id", "department_id")
    club = t.dim("club").select(F.col("club_id").alias("posting_club_id"), "plan_usd_rate")
    if fact_path is None:
        fact = revenue_fact(t, start, end)
    elif fact_as_of is None:
        raise ValueError("fact_path needs fact_as_of, the time that the snapshot was loaded for")
    else:
        fact = stored_revenue_fact(t, spark.read.parquet(fact_path), fact_as_of, start, end)
    fact = filter_selection(fact, "posting_club_id", club_ids)
    lines = filter_selection(fact.join(product, "product_id", "left"), "department_id", department_ids)
    return lines.join(club, "posting_club_id", "left").select(
        "item_id", "posting_club_id", "department_id", "product_id", "post_ts", "amount",
        money(F.col("amount") * F.col("plan_usd_rate")).alias("usd_amount"), "currency",
    )


def reporting_currency(t: Tables, club_ids=None) -> str:
    """The currency that all selected clubs share, or USD when they use several."""
    clubs = filter_selection(t.dim("club"), "club_id", club_ids)
    currencies = [r[0] for r in clubs.select("currency").distinct().collect()]
    return currencies[0] if len(currencies) == 1 else "USD"


def revenue_in_usd(spark: SparkSession, path: str, club_ids=None, start=START, end=END, *, tables=None) -> DataFrame:
    """Monthly revenue per posting club in local currency, reporting currency and USD.

    The reporting currency is the selected clubs' common currency, or USD when
    they use several; it comes from the fixed-size club table.
    """
    t = Tables.of(spark, path, tables)
    reporting = reporting_currency(t, club_ids)
    rate = t.dim("club").select(F.col("club_id").alias("posting_club_id"), "plan_usd_rate")
    lines = filter_selection(revenue_fact(t, start, end), "posting_club_id", club_ids).join(rate, "posting_club_id", "left")
    out = lines.groupBy("posting_club_id", F.col("post_month").alias("month"), "currency").agg(
        money_sum(F.col("amount")).alias("local"),
        money_sum(money(F.col("amount") * F.col("plan_usd_rate"))).alias("usd"),
    )
    return out.select(
        "posting_club_id", "month", "currency", F.lit(reporting).alias("reporting_currency"), "local",
        F.when(F.col("currency") == F.lit(reporting), F.col("local")).otherwise(F.col("usd")).alias("reporting"),
        "usd",
    )


def daily_product_revenue(t: Tables, first_day, as_of) -> DataFrame:
    """Amount and signed quantity per post date, club, product and type from closed drawers."""
    closed = t.drawer.where(F.col("status_id") == codes.DRAWER_CLOSED).select("drawer_activity_id")
    trans = t.live_tran.where(F.col("post_ts") < ts_lit(as_of))
    if first_day is not None:
        trans = trans.where(F.col("post_ts") >= ts_lit(first_day))
    trans = trans.join(closed, "drawer_activity_id", "left_semi").select("tran_id", "club_id", "tran_type_id", "post_ts")
    return (
        trans.join(t.tran_item.select("tran_id", "product_id", "amount", "quantity"), "tran_id")
        .groupBy(F.to_date("post_ts").alias("post_date"), "club_id", "product_id", "tran_type_id")
        .agg(money_sum(F.col("amount")).alias("amount"), F.sum("quantity").cast("bigint").alias("quantity"))
    )
