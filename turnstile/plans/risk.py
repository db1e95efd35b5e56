"""Churn risk: the chance that an open account terminates within the next 90 days.

Each account is described at a snapshot date by its tenure, dues, family,
recent visits, returned drafts and recent charges and payments. Snapshots a
few months apart in the past, whose next 90 days are already known, form the
training set: the label is whether the account expired within 90 days of the
snapshot. A logistic regression (Spark MLlib, trained on the cluster) then
scores the accounts open at ``as_of``.

All features come from one pass over each source table: daily per-account
figures are computed once and spread over the handful of snapshot dates, so the
fan-out is bounded by the number of snapshots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile import codes
from turnstile.functions.dates import to_datetime, ts_lit
from turnstile.session import work_dir
from turnstile.sources.tables import Tables

AS_OF = "2026-06-01"
HORIZON_DAYS = 90
TRAINING_SNAPSHOTS = 8
SNAPSHOT_SPACING_DAYS = 30

FEATURES = [
    "tenure_days", "dues_price", "members", "juniors", "corporate", "drafting", "visits_30", "visits_90",
    "idle_days", "returned_drafts_90", "charged_90", "paid_90",
]


def snapshot_dates(as_of, count: int, spacing_days: int = SNAPSHOT_SPACING_DAYS) -> list[dt.datetime]:
    """Training snapshot dates: the latest is ``HORIZON_DAYS`` before ``as_of`` so its label is known."""
    last = to_datetime(as_of) - dt.timedelta(days=HORIZON_DAYS)
    return [last - dt.timedelta(days=spacing_days * k) for k in range(count)]


def account_features(t: Tables, dates: list[dt.datetime]) -> DataFrame:
    """One row per account open at each snapshot date, with the features and the 90-day label."""
    snaps = F.array(*[ts_lit(d) for d in dates])
    lo = ts_lit(min(dates) - dt.timedelta(days=90))
    hi = ts_lit(max(dates))
    accounts = t.membership.select(
        "membership_id", "club_id", "activation_ts", "expiration_ts", "status_id", "dues_price", "company_id",
        "eft_payment_type_id", F.explode(snaps).alias("at"),
    ).where((F.col("activation_ts") <= F.col("at")) & (F.col("expiration_ts").isNull() | (F.col("expiration_ts") > F.col("at"))))
    family = t.member.groupBy("membership_id").agg(
        F.count("*").alias("members"), F.count(F.when(F.col("member_type_id") == codes.JUNIOR, 1)).alias("juniors")
    )
    member_account = t.member.select("member_id", "membership_id")
    daily_visits = (
        t.checkin.where((F.col("checkin_ts") >= lo) & (F.col("checkin_ts") < hi)).dropDuplicates(["checkin_id"])
        .join(member_account, "member_id")
        .groupBy("membership_id", F.to_date("checkin_ts").alias("day"))
        .agg(F.count("*").alias("n"))
    )
    # The last visit before each snapshot, however long ago: a maximum needs neither a bound nor distinct rows.
    day = F.to_date("checkin_ts")
    last = (
        t.checkin.where(F.col("checkin_ts") < hi).groupBy("member_id")
        .agg(F.array(*[F.max(F.when(day < F.lit(d.date()), day)) for d in dates]).alias("_last"))
        .join(member_account, "member_id")
        .select("membership_id", F.explode(F.arrays_zip(snaps.alias("at"), F.col("_last").alias("day"))).alias("_v"))
        .groupBy("membership_id", F.col("_v.at").alias("at")).agg(F.max("_v.day").alias("last_visit"))
        .where(F.col("last_visit").isNotNull())
    )
    visits = _windowed(daily_visits, snaps, {"visits_30": 30, "visits_90": 90}, "n").join(last, ["membership_id", "at"], "full")
    daily_returns = (
        t.draft.where((F.col("status_id") == codes.DRAFT_RETURNED) & (F.col("draft_ts") >= lo) & (F.col("draft_ts") < hi))
        .groupBy("membership_id", F.to_date("draft_ts").alias("day"))
        .agg(F.count("*").alias("n"))
    )
    returns = _windowed(daily_returns, snaps, {"returned_drafts_90": 90}, "n")
    daily_money = (
        t.live_tran.where((F.col("post_ts") >= lo) & (F.col("post_ts") < hi))
        .groupBy("membership_id", F.to_date("post_ts").alias("day"))
        .agg(
            F.sum(F.when(F.col("tran_type_id") == codes.CHARGE, F.col("amount"))).cast("double").alias("c"),
            (-F.sum(F.when(F.col("tran_type_id") == codes.PAYMENT, F.col("amount")))).cast("double").alias("p"),
        )
    )
    charged = _windowed(daily_money, snaps, {"charged_90": 90}, "c")
    paid = _windowed(daily_money, snaps, {"paid_90": 90}, "p")
    horizon = F.expr(f"INTERVAL {HORIZON_DAYS} DAYS")
    out = (
        accounts.join(family, "membership_id", "left")
        .join(visits, ["membership_id", "at"], "left")
        .join(returns, ["membership_id", "at"], "left")
        .join(charged, ["membership_id", "at"], "left")
        .join(paid, ["membership_id", "at"], "left")
    )
    return out.select(
        "membership_id", "club_id", "at",
        F.datediff(F.col("at"), F.col("activation_ts")).cast("double").alias("tenure_days"),
        F.col("dues_price").cast("double").alias("dues_price"),
        F.coalesce(F.col("members"), F.lit(0)).cast("double").alias("members"),
        F.coalesce(F.col("juniors"), F.lit(0)).cast("double").alias("juniors"),
        F.col("company_id").isNotNull().cast("double").alias("corporate"),
        F.col("eft_payment_type_id").isNotNull().cast("double").alias("drafting"),
        F.coalesce(F.col("visits_30"), F.lit(0)).cast("double").alias("visits_30"),
        F.coalesce(F.col("visits_90"), F.lit(0)).cast("double").alias("visits_90"),
        F.coalesce(
            F.datediff(F.to_date("at"), F.col("last_visit")), F.datediff(F.col("at"), F.col("activation_ts"))
        ).cast("double").alias("idle_days"),
        F.coalesce(F.col("returned_drafts_90"), F.lit(0)).cast("double").alias("returned_drafts_90"),
        F.coalesce(F.col("charged_90"), F.lit(0.0)).alias("charged_90"),
        F.coalesce(F.col("paid_90"), F.lit(0.0)).alias("paid_90"),
        (F.col("expiration_ts").isNotNull() & (F.col("expiration_ts") <= F.col("at") + horizon)).cast("double").alias("label"),
    )


def _windowed(daily: DataFrame, snaps, windows: dict[str, int], value: str) -> DataFrame:
    """Sums of a daily per-account figure over the ``days`` before each snapshot date."""
    spread = daily.select("membership_id", "day", value, F.explode(snaps).alias("at"))
    spread = spread.withColumn("_age", F.datediff(F.to_date("at"), F.col("day")))
    return (
        spread.where((F.col("_age") >= 1) & (F.col("_age") <= max(windows.values())))
        .groupBy("membership_id", "at")
        .agg(*[F.sum(F.when(F.col("_age") <= days, F.col(value))).alias(name) for name, days in windows.items()])
    )


def churn_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, model])


def training_set(t: Tables, as_of) -> DataFrame:
    return account_features(t, snapshot_dates(as_of, TRAINING_SNAPSHOTS))


def held_out_auc(spark: SparkSession, path: str, as_of=AS_OF, *, tables=None) -> float:
    """Area under the ROC curve on a fifth of the accounts held out of training (split by account)."""
    t = Tables.of(spark, path, tables)
    data = training_set(t, as_of)
    held = (F.abs(F.xxhash64("membership_id")) % 5) == 0
    train = data.where(~held).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = churn_pipeline().fit(train)
    finally:
        train.unpersist()
    scored = model.transform(data.where(held))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)


def churn_risk(spark: SparkSession, path: str, as_of=AS_OF, *, tables=None) -> DataFrame:
    """Open accounts at ``as_of`` with their probability of terminating within 90 days and a risk band.

    Features for the training snapshots and for ``as_of`` come from one pass
    and are persisted once; the model trains on the snapshots and scores the
    accounts open at ``as_of``. The scores are checkpointed to the session's
    checkpoint folder before the features are released.
    """
    t = Tables.of(spark, path, tables)
    at = to_datetime(as_of)
    features = account_features(t, [*snapshot_dates(as_of, TRAINING_SNAPSHOTS), at]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = churn_pipeline().fit(features.where(F.col("at") != ts_lit(at)))
        open_now = t.membership.where(F.col("status_id") != codes.STATUS_TERMINATED).select("membership_id")
        current = features.where(F.col("at") == ts_lit(at)).join(open_now, "membership_id", "left_semi")
        scored = model.transform(current)
        p = vector_to_array(F.col("probability"))[1]
        band = F.when(p >= 0.5, "high").when(p >= 0.2, "medium").otherwise("low")
        result = scored.select("membership_id", "club_id", *FEATURES, p.alias("churn_probability"), band.alias("risk_band"))
        # The scores (one row per open account) are written to the checkpoint
        # folder, so the returned frame does not recompute the features.
        work_dir(spark)
        return result.checkpoint(eager=True)
    finally:
        features.unpersist()
