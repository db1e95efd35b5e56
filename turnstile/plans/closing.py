"""Month-end closing: control totals, the ledger in several currencies, and package sales by recognition schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile import codes
from turnstile.functions.dates import date_lit, in_period, month_bounds, month_start
from turnstile.functions.money import money, money_sum, zero
from turnstile.operators.relational import filter_selection
from turnstile.plans.revenue import MONTH, REVENUE_TYPES, gl_posting_lines, reporting_currency, revenue_items
from turnstile.sources.tables import Tables

USD = "USD"


def unknown_items(t: Tables, fact: DataFrame) -> DataFrame:
    """Revenue items whose product or posting club has no row in its table."""
    product = t.dim("product").select("product_id", F.lit(True).alias("_product"))
    club = t.dim("club").select(F.col("club_id").alias("posting_club_id"), F.lit(True).alias("_club"))
    return (
        fact.join(product, "product_id", "left")
        .join(club, "posting_club_id", "left")
        .where(F.col("_product").isNull() | F.col("_club").isNull())
        .select(
            "item_id", "tran_id", "posting_club_id", "product_id", "amount",
            F.col("_product").isNull().alias("unknown_product"), F.col("_club").isNull().alias("unknown_club"),
        )
    )


def control_totals(t: Tables, fact: DataFrame, lines: DataFrame, month) -> DataFrame:
    """Per posting club: a month's revenue, its ledger lines, and revenue not posted because its drawer isn't closed.

    ``fact`` and ``lines`` are the month's loaded revenue items and ledger
    lines. ``difference`` is what the three leave unexplained; anything but 0
    is an error in one of the loads. A club found in only one of them gets a
    row too. Items of unknown products or clubs are left out.
    """
    product = t.dim("product").select("product_id")
    club = t.dim("club").select(F.col("club_id").alias("posting_club_id"))
    closed = t.drawer.where(F.col("status_id") == codes.DRAWER_CLOSED).select("drawer_activity_id")
    posted = in_period(t.tran, "post_ts", *month_bounds(month)).join(closed, "drawer_activity_id", "left_semi").select("tran_id")

    def part(rows: DataFrame, name: str) -> DataFrame:
        known = rows.join(product, "product_id", "left_semi").join(club, "posting_club_id", "left_semi")
        return known.select("posting_club_id", F.lit(name).alias("part"), "amount")

    parts = part(fact, "fact").unionByName(part(lines, "ledger")).unionByName(
        part(fact.join(posted, "tran_id", "left_anti"), "unposted")
    )
    names = ("fact", "ledger", "unposted")
    totals = parts.groupBy("posting_club_id").agg(
        *[money_sum(F.when(F.col("part") == name, F.col("amount"))).alias(name) for name in names]
    )
    return totals.select("*", money(F.col("fact") - F.col("ledger") - F.col("unposted")).alias("difference"))


def _rated_lines(t: Tables, rates: DataFrame, month, club_ids, reporting: str) -> DataFrame:
    """A month's ledger lines with their rates to the reporting currency and to USD, NULL where there is none."""
    of_month = rates.where(F.col("month") == date_lit(month_start(month)))

    def rate_to(currency: str, name: str) -> DataFrame:
        return of_month.where(F.col("to_currency") == currency).select(
            F.col("from_currency").alias("currency"), F.col("rate").alias(name)
        )

    return (
        filter_selection(gl_posting_lines(t, month), "posting_club_id", club_ids)
        .join(rate_to(reporting, "reporting_rate"), "currency", "left")
        .join(rate_to(USD, "usd_rate"), "currency", "left")
    )


def ledger_in_reporting_currency(
    spark: SparkSession, path: str, rates: DataFrame, month=MONTH, club_ids=None, *, tables=None
) -> DataFrame:
    """A month's ledger per club, account and line type in local currency, the reporting currency and USD.

    ``rates`` holds monthly averages: ``month`` (first day), ``from_currency``,
    ``to_currency`` and ``rate``, equal currencies included. The reporting
    currency is the one that all selected clubs share, or else USD. Each line
    is rounded before adding. Lines that lack a rate are left out here and
    listed by ``ledger_lines_without_rate``.
    """
    t = Tables.of(spark, path, tables)
    reporting = reporting_currency(t, club_ids)
    lines = _rated_lines(t, rates, month, club_ids, reporting).where(
        F.col("reporting_rate").isNotNull() & F.col("usd_rate").isNotNull()
    )
    return (
        lines.groupBy("posting_club_id", "gl_account", "line_type", "currency")
        .agg(
            money_sum(F.col("amount")).alias("local"),
            money_sum(money(F.col("amount") * F.col("reporting_rate"))).alias("reporting"),
            money_sum(money(F.col("amount") * F.col("usd_rate"))).alias("usd"),
        )
        .select(
            "posting_club_id", "gl_account", "line_type", "currency", F.lit(reporting).alias("reporting_currency"),
            "local", "reporting", "usd",
        )
    )


def ledger_lines_without_rate(
    spark: SparkSession, path: str, rates: DataFrame, month=MONTH, club_ids=None, *, tables=None
) -> DataFrame:
    """The ledger lines that ``ledger_in_reporting_currency`` leaves out because a rate is missing."""
    t = Tables.of(spark, path, tables)
    lines = _rated_lines(t, rates, month, club_ids, reporting_currency(t, club_ids))
    return lines.where(F.col("reporting_rate").isNull() | F.col("usd_rate").isNull()).select(
        "item_id", "line_type", "posting_club_id", "gl_account", "currency", "amount"
    )


def scheduled_revenue_recognition(
    spark: SparkSession, path: str, schedules: DataFrame, month=MONTH, *, tables=None
) -> DataFrame:
    """A month's package sales, quantities and discounts spread over the coming months.

    ``schedules`` says which part of a sale is earned how many months later:
    ``product_id``, ``club_id`` (NULL: all clubs), ``month_offset`` and
    ``ratio``, one row per product, club and offset. A club's own schedule
    takes the place of the general one; a product with neither is earned in
    the month of its sale. Returned sessions count as negative quantities.
    """
    t = Tables.of(spark, path, tables)
    packages = t.dim("product").where("is_package").select("product_id")
    quantity = (
        F.when(F.col("amount") < 0, -F.abs("quantity")).when(F.col("amount") > 0, F.abs("quantity")).otherwise(F.col("quantity"))
    )
    sales = (
        revenue_items(t, REVENUE_TYPES, *month_bounds(month))
        .join(packages, "product_id", "left_semi")
        .groupBy("posting_club_id", "product_id", "tran_type_id")
        .agg(
            money_sum(F.col("amount")).alias("amount"), money_sum(quantity).alias("quantity"),
            money_sum(F.coalesce("discount", zero())).alias("discount"),
        )
    )
    step = lambda offset, ratio: F.struct(
        offset.cast("int").alias("month_offset"), ratio.cast("decimal(12,9)").alias("ratio")
    )
    steps = schedules.groupBy("product_id", "club_id").agg(
        F.array_agg(step(F.col("month_offset"), F.col("ratio"))).alias("steps")
    )
    general = steps.where(F.col("club_id").isNull()).select("product_id", F.col("steps").alias("general"))
    own = steps.select("product_id", F.col("club_id").alias("posting_club_id"), F.col("steps").alias("own"))
    at_once = F.array(step(F.lit(0), F.lit(1)))
    return (
        sales.join(own, ["product_id", "posting_club_id"], "left")
        .join(general, "product_id", "left")
        .select(*sales.columns, F.inline(F.coalesce("own", "general", at_once)))
        .select(
            "posting_club_id", "product_id", "tran_type_id",
            F.add_months(date_lit(month_start(month)), F.col("month_offset")).alias("revenue_month"),
            *[money(F.col(c) * F.col("ratio")).alias(c) for c in ("amount", "quantity", "discount")],
        )
    )
