"""Point of sale: drawer detail and over/short, closes, card batches, gift cards, deposits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile import codes
from turnstile.functions.dates import add_months, in_period, ts_lit
from turnstile.functions.money import zero, money, money_sum, nz
from turnstile.operators.relational import filter_selection
from turnstile.sources.tables import Tables

START = "2025-01-01"
END = "2026-07-01"
AS_OF = "2026-06-30"
PERIOD_START = "2026-06-01"


def _closed(t: Tables) -> DataFrame:
    return t.drawer.where(F.col("status_id") == codes.DRAWER_CLOSED)


def drawer_detail(spark: SparkSession, path: str, drawer_activity_ids=None, *, tables=None) -> DataFrame:
    """Item and tender lines of drawer sessions in one layout, voided lines flagged."""
    t = Tables.of(spark, path, tables)
    trans = filter_selection(t.tran, "drawer_activity_id", drawer_activity_ids).select(
        "tran_id", "drawer_activity_id", "tran_type_id", "payment_type_id", "amount",
        F.col("tran_voided_id").isNotNull().alias("voided"),
    )
    items = trans.drop("amount").join(t.tran_item.select("item_id", "tran_id", "amount", "tax"), "tran_id").select(
        "drawer_activity_id", F.lit("item").alias("line_type"), F.col("item_id").alias("line_id"), "tran_id",
        "tran_type_id", "payment_type_id", money(F.col("amount") + F.col("tax")).alias("amount"), "voided",
    )
    tenders = trans.where(F.col("payment_type_id").isNotNull()).select(
        "drawer_activity_id", F.lit("tender").alias("line_type"), F.col("tran_id").alias("line_id"), "tran_id",
        "tran_type_id", "payment_type_id", "amount", "voided",
    )
    return items.unionByName(tenders)


def drawer_over_short(spark: SparkSession, path: str, *, tables=None) -> DataFrame:
    """Expected cash, check and card per closed drawer against what was counted."""
    t = Tables.of(spark, path, tables)
    taken = F.when(F.col("tran_type_id") == codes.SALE, F.col("amount")).when(
        F.col("tran_type_id").isin(codes.PAYMENT, codes.REFUND), -F.col("amount")
    )
    tender = (
        F.when(F.col("payment_type_id") == codes.TENDER_CASH, "cash")
        .when(F.col("payment_type_id") == codes.TENDER_CHECK, "check")
        .when(F.col("payment_type_id").isin(list(codes.CARD_TENDERS)), "card")
    )
    cash_change = F.when(F.col("payment_type_id") == codes.TENDER_CASH, nz(F.col("change_amount"))).otherwise(zero())
    expected = (
        t.live_tran.where(F.col("payment_type_id").isNotNull())
        .select("drawer_activity_id", tender.alias("tender"), (taken - cash_change).alias("_x"))
        .where(F.col("tender").isNotNull() & F.col("_x").isNotNull())
        .groupBy("drawer_activity_id", "tender")
        .agg(F.sum("_x").alias("expected"))
    )
    counted = _closed(t).select(
        "drawer_activity_id", "club_id",
        F.explode(
            F.array(
                F.struct(F.lit("cash").alias("tender"), F.col("counted_cash").alias("counted")),
                F.struct(F.lit("check").alias("tender"), F.col("counted_check").alias("counted")),
                F.struct(F.lit("card").alias("tender"), F.col("counted_card").alias("counted")),
            )
        ).alias("c"),
    ).select("drawer_activity_id", "club_id", "c.tender", "c.counted")
    return counted.join(expected, ["drawer_activity_id", "tender"], "left").select(
        "drawer_activity_id", "club_id", "tender", money(F.coalesce(F.col("expected"), zero())).alias("expected"),
        "counted", money(F.col("counted") - F.coalesce(F.col("expected"), zero())).alias("over_short"),
    )


def missed_closes(spark: SparkSession, path: str, period_start=PERIOD_START, *, tables=None) -> DataFrame:
    """Last close of each club drawer within three months, flagged when before the period."""
    t = Tables.of(spark, path, tables)
    start = ts_lit(period_start)
    recent = t.drawer.where(F.col("open_ts") >= ts_lit(add_months(period_start, -3)))
    closes = recent.groupBy("club_id", "drawer_id").agg(
        F.max(F.when(F.col("status_id") == codes.DRAWER_CLOSED, F.col("close_ts"))).alias("last_close")
    )
    return closes.select(
        "club_id", "drawer_id", "last_close", (F.col("last_close").isNull() | (F.col("last_close") < start)).alias("missed")
    )


def gift_card_activity(spark: SparkSession, path: str, start=START, end=END, *, tables=None) -> DataFrame:
    """Gift-card issues and redemptions in closed drawers per club and day."""
    t = Tables.of(spark, path, tables)
    trans = (
        in_period(t.live_tran, "post_ts", start, end)
        .where(F.col("tran_type_id") == codes.SALE)
        .join(_closed(t).select("drawer_activity_id"), "drawer_activity_id", "left_semi")
        .select("tran_id", "club_id", F.to_date("post_ts").alias("post_date"), "payment_type_id", "amount")
    )
    cards = t.dim("product").where(F.col("category") == codes.CAT_GIFT_CARD).select("product_id")
    issued = (
        trans.select("tran_id", "club_id", "post_date")
        .join(t.tran_item.select("tran_id", "product_id", "amount").join(cards, "product_id", "left_semi"), "tran_id")
        .select("club_id", "post_date", F.col("amount").alias("issued"), zero().alias("redeemed"))
    )
    redeemed = trans.where(F.col("payment_type_id") == codes.TENDER_GIFT_CARD).select(
        "club_id", "post_date", zero().alias("issued"), F.col("amount").alias("redeemed")
    )
    return (
        issued.unionByName(redeemed)
        .groupBy("club_id", "post_date")
        .agg(money_sum(F.col("issued")).alias("issued"), money_sum(F.col("redeemed")).alias("redeemed"))
    )


def daily_deposits(spark: SparkSession, path: str, start=START, end=END, *, tables=None) -> DataFrame:
    """Counted tender totals per club and close date for the deposit listing."""
    t = Tables.of(spark, path, tables)
    return (
        in_period(_closed(t), "close_ts", start, end)
        .groupBy("club_id", F.to_date("close_ts").alias("close_date"))
        .agg(
            F.count("*").alias("drawers"),
            money_sum(F.col("counted_cash")).alias("cash"),
            money_sum(F.col("counted_check")).alias("check"),
            money_sum(F.col("counted_card")).alias("card"),
        )
    )


def _card_batches(t: Tables, start, end) -> DataFrame:
    """Card-tendered transactions grouped into one batch per club, card type and settlement day."""
    return in_period(t.tran, "post_ts", start, end).where(F.col("payment_type_id").isin(list(codes.CARD_TENDERS))).select(
        "tran_id", "club_id", "payment_type_id", F.to_date("post_ts").alias("batch_date"), "post_ts", "tran_type_id",
        "amount", "tran_voided_id",
    )


def card_batch_status(spark: SparkSession, path: str, start=START, end=END, as_of=AS_OF, *, tables=None) -> DataFrame:
    """Each card batch (club, card type, settlement day) with its last transaction and net amounts.

    A batch is submitted once its day is over at ``as_of``; the last batch of
    a club and card type that is still open is reported as not submitted.
    """
    t = Tables.of(spark, path, tables)
    live = F.col("tran_voided_id").isNull()
    sale = live & (F.col("tran_type_id") == codes.SALE)
    back = live & (F.col("tran_type_id") == codes.REFUND)
    paid = live & (F.col("tran_type_id") == codes.PAYMENT)
    batches = _card_batches(t, start, end).groupBy("club_id", "payment_type_id", "batch_date").agg(
        F.max("post_ts").alias("last_tran_ts"),
        F.count(F.when(live, 1)).alias("transactions"),
        money_sum(F.when(sale, F.col("amount"))).alias("sales"),
        money(-F.coalesce(F.sum(F.when(paid, F.col("amount"))), zero())).alias("payments"),
        money_sum(F.when(back, F.col("amount"))).alias("refunds"),
    )
    net = F.col("sales") + F.col("payments") + F.col("refunds")
    return batches.select(
        "club_id", "payment_type_id", "batch_date", "last_tran_ts", "transactions", "sales", "payments", "refunds",
        money(net).alias("net"), (F.col("batch_date") < F.to_date(ts_lit(as_of))).alias("submitted"),
    )


def card_exceptions(spark: SparkSession, path: str, start=START, end=END, *, tables=None) -> DataFrame:
    """Card transactions needing follow-up, per batch: refunds, voided authorisations and zero tickets."""
    t = Tables.of(spark, path, tables)
    kind = (
        F.when(F.col("tran_voided_id").isNotNull(), "voided_authorisation")
        .when(F.col("tran_type_id") == codes.REFUND, "card_refund")
        .when(F.col("amount") == 0, "zero_ticket")
    )
    return (
        _card_batches(t, start, end)
        .withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .select("tran_id", "kind", "club_id", "payment_type_id", "batch_date", "post_ts", "amount")
    )
