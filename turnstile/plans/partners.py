"""Partner reimbursement programmes and corporate accounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile import codes
from turnstile.functions.dates import add_months, days_between, in_period, month_bounds, to_datetime, ts_lit
from turnstile.functions.money import zero, money, money_sum
from turnstile.operators.relational import active_at
from turnstile.operators.sequences import debounce
from turnstile.sources.tables import Tables

START = "2025-01-01"
END = "2026-07-01"
MONTH = "2026-05-01"
MONTH_END = "2026-06-30T23:59:59"
YEAR = 2024
QUALIFYING_VISITS = 8
VISITS_COUNTED_PER_DAY = 2


def _overlapping_enrolments(t: Tables, start, end) -> DataFrame:
    return t.enrolment.where(
        (F.col("enrolled_ts") < ts_lit(end)) & (F.col("terminated_ts").isNull() | (F.col("terminated_ts") >= ts_lit(start)))
    )


def reimbursement_qualification(t: Tables, month) -> DataFrame:
    """One qualifying adult per account for a programme month.

    Visits are club-area check-ins, replays once, at most two counted per day;
    eight qualify. The winner per account has most visits, then the lowest
    member type, the earliest birth date and the lowest member id.
    """
    s, e = month_bounds(month)
    enrol = _overlapping_enrolments(t, s, e)
    adults = t.member.where(F.col("member_type_id").isin(list(codes.ADULT_TYPES))).select(
        "member_id", "membership_id", "member_type_id", "dob"
    )
    eligible = adults.join(enrol.select("member_id").distinct(), "member_id", "left_semi")
    per_day = (
        in_period(t.checkin, "checkin_ts", s, e)
        .where(F.col("area") == "club")
        .join(eligible.select("member_id"), "member_id", "left_semi")
        .groupBy("member_id", F.to_date("checkin_ts").alias("_d"))
        .agg(F.countDistinct("checkin_id").alias("_n"))
    )
    counted = per_day.groupBy("member_id").agg(
        F.sum(F.least(F.col("_n"), F.lit(VISITS_COUNTED_PER_DAY))).cast("bigint").alias("visits")
    )
    qualified = eligible.join(counted, "member_id").where(F.col("visits") >= QUALIFYING_VISITS)
    order = F.struct(
        F.col("visits"),
        (-F.col("member_type_id")).alias("_t"),
        F.when(F.col("dob").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("_has_dob"),
        (-F.coalesce(F.datediff(F.col("dob"), F.lit(dt.date(1900, 1, 1))), F.lit(0))).alias("_older"),
        (-F.col("member_id")).alias("_m"),
        F.col("member_id"),
    )
    winners = qualified.groupBy("membership_id").agg(F.max(order).alias("_w")).select(
        "membership_id", F.col("_w.member_id").alias("member_id"), F.col("_w.visits").alias("visits")
    )
    latest = enrol.groupBy("member_id").agg(
        F.max(F.struct(F.col("enrolled_ts"), (-F.col("program_id")).alias("_p"), F.col("program_id"))).alias("_e")
    ).select("member_id", F.col("_e.program_id").alias("program_id"))
    return winners.join(latest, "member_id", "left").select("membership_id", "member_id", "program_id", "visits")


def reimbursement_qualification_report(spark: SparkSession, path: str, month=MONTH, *, tables=None) -> DataFrame:
    """The month's qualifying adult per account, as exported to the partner."""
    return reimbursement_qualification(Tables.of(spark, path, tables), month)


def reimbursement_visit_days(spark: SparkSession, path: str, month=MONTH, *, tables=None) -> DataFrame:
    """Distinct visit days and monthly dues of members on their latest overlapping enrolment."""
    t = Tables.of(spark, path, tables)
    s, e = month_bounds(month)
    latest = _overlapping_enrolments(t, s, e).groupBy("member_id").agg(
        F.max(F.struct("enrolled_ts", "enrolment_id", "program_id")).alias("_e")
    ).select("member_id", F.col("_e.enrolment_id").alias("enrolment_id"), F.col("_e.program_id").alias("program_id"))
    days = (
        in_period(t.checkin, "checkin_ts", s, e)
        .join(latest.select("member_id"), "member_id", "left_semi")
        .groupBy("member_id")
        .agg(F.countDistinct(F.to_date("checkin_ts")).alias("visit_days"))
    )
    dues = t.member.select("member_id", "membership_id").join(t.membership.select("membership_id", "dues_price"), "membership_id")
    return (
        latest.join(days, "member_id", "left")
        .join(dues, "member_id", "left")
        .select(
            "member_id", "enrolment_id", "program_id",
            F.coalesce(F.col("visit_days"), F.lit(0)).cast("bigint").alias("visit_days"),
            F.col("dues_price").alias("dues"),
        )
    )


def debounced_visits(spark: SparkSession, path: str, start=START, end=END, minutes: int = 5, *, tables=None) -> DataFrame:
    """A member's swipes kept only when more than ``minutes`` after the last kept swipe."""
    t = Tables.of(spark, path, tables)
    rows = in_period(t.checkin, "checkin_ts", start, end).select("checkin_id", "member_id", "club_id", "checkin_ts").dropDuplicates(
        ["checkin_id"]
    )
    kept = debounce(rows, "member_id", "checkin_ts", "checkin_id", minutes)
    return kept.select("checkin_id", "member_id", "club_id", "checkin_ts")


def program_participation(t: Tables, month) -> DataFrame:
    """Enrolments active on the month's first day whose account still has club access."""
    d = ts_lit(to_datetime(month).replace(day=1))
    enrol = t.enrolment.where(active_at(F.col("enrolled_ts"), F.col("terminated_ts"), d)).select("member_id", "program_id")
    accounts = t.membership.where((F.col("activation_ts") <= d) & (F.col("expiration_ts").isNull() | (F.col("expiration_ts") > d))).select(
        "membership_id", "club_id"
    )
    members = t.member.select("member_id", "membership_id").join(accounts, "membership_id")
    return (
        enrol.join(members, "member_id")
        .groupBy("program_id", "club_id")
        .agg(F.countDistinct("member_id").alias("members"), F.countDistinct("membership_id").alias("accounts"))
        .select(F.to_date(d).alias("month"), "program_id", "club_id", "members", "accounts")
    )


def program_participation_report(spark: SparkSession, path: str, month=MONTH, *, tables=None) -> DataFrame:
    return program_participation(Tables.of(spark, path, tables), month)


def attrition_rates(spark: SparkSession, path: str, month_end=MONTH_END, *, tables=None) -> DataFrame:
    """Twelve-month attrition per company programme, with a company-wide row.

    The twelve month starts are a fixed fan-out per account, so the average is
    one aggregate over accounts rather than twelve scans.
    """
    t = Tables.of(spark, path, tables)
    end = to_datetime(month_end)
    first = add_months(end.replace(day=1, hour=0, minute=0, second=0, microsecond=0), -11)
    starts = [add_months(first, i) for i in range(12)]
    span_start = first
    acc = t.membership.where(F.col("company_id").isNotNull()).select("company_id", "activation_ts", "expiration_ts")
    active_months = sum(
        (F.when(active_at(F.col("activation_ts"), F.col("expiration_ts"), ts_lit(s)), 1).otherwise(0) for s in starts[1:]),
        F.when(active_at(F.col("activation_ts"), F.col("expiration_ts"), ts_lit(starts[0])), 1).otherwise(0),
    )
    expired = (F.col("expiration_ts") >= ts_lit(span_start)) & (F.col("expiration_ts") <= ts_lit(end))
    per = acc.select("company_id", active_months.alias("_m"), expired.alias("_x"))
    rolled = per.rollup("company_id").agg(
        F.count(F.when(F.col("_x"), 1)).alias("expirations"),
        (F.sum("_m") / F.lit(12.0)).alias("average"),
        F.grouping_id().alias("_g"),
    )
    return rolled.select(
        F.when(F.col("_g") == 0, F.col("company_id")).alias("company_id"),
        "expirations", F.col("average").cast("double").alias("average"),
        F.when(F.col("average") != 0, F.col("expirations") / F.col("average")).cast("double").alias("rate"),
    )


def corporate_usage(spark: SparkSession, path: str, start=START, end=END, *, tables=None) -> DataFrame:
    """Per company programme: active members, visits, dues, junior dues and tax in a period."""
    t = Tables.of(spark, path, tables)
    accounts = t.membership.where(F.col("company_id").isNotNull()).select("membership_id", "company_id")
    members = t.member.select("member_id", "membership_id", "active").join(accounts, "membership_id")
    headcount = members.where(F.col("active")).groupBy("company_id").agg(F.countDistinct("member_id").alias("members"))
    visits = (
        in_period(t.checkin, "checkin_ts", start, end)
        .select("checkin_id", "member_id")
        .join(members.select("member_id", "company_id"), "member_id")
        .groupBy("company_id")
        .agg(F.countDistinct("checkin_id").alias("visits"))
    )
    reasons = [codes.REASON_MONTHLY_DUES, codes.REASON_NEXT_MONTH_DUES, codes.REASON_JUNIOR_DUES]
    billed = (
        in_period(t.live_tran, "post_ts", start, end)
        .where((F.col("tran_type_id") == codes.CHARGE) & F.col("reason_id").isin(reasons))
        .select("tran_id", "membership_id", "reason_id")
        .join(accounts, "membership_id")
        .join(t.tran_item.select("tran_id", "amount", "tax"), "tran_id")
        .groupBy("company_id")
        .agg(
            money_sum(F.when(F.col("reason_id").isin(list(codes.DUES_REASONS)), F.col("amount"))).alias("dues"),
            money_sum(F.when(F.col("reason_id") == codes.REASON_JUNIOR_DUES, F.col("amount"))).alias("junior_dues"),
            money_sum(F.col("tax")).alias("tax"),
        )
    )
    companies = accounts.select("company_id").distinct()
    return (
        companies.join(headcount, "company_id", "left")
        .join(visits, "company_id", "left")
        .join(billed, "company_id", "left")
        .select(
            "company_id",
            F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
            F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
            F.coalesce("dues", zero()).alias("dues"),
            F.coalesce("junior_dues", zero()).alias("junior_dues"),
            F.coalesce("tax", zero()).alias("tax"),
        )
    )


def corporate_engagement(spark: SparkSession, path: str, year: int = YEAR, *, tables=None) -> DataFrame:
    """New accounts per company programme in each month of a year, as twelve columns."""
    t = Tables.of(spark, path, tables)
    rows = in_period(t.membership.where(F.col("company_id").isNotNull()), "created_ts", dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1))
    months = [F.count(F.when(F.month("created_ts") == m, 1)).alias(f"m{m:02d}") for m in range(1, 13)]
    return rows.groupBy("company_id").agg(*months, F.count("*").alias("total"))


def enrolment_classification(spark: SparkSession, path: str, start=START, end=END, *, tables=None) -> DataFrame:
    """Partner enrolments classed as new (within seven days of joining) or transfer."""
    t = Tables.of(spark, path, tables)
    joined = t.member.select("member_id", "join_date")
    days = days_between(F.col("join_date"), F.col("enrolled_ts")).cast("int")
    return (
        in_period(t.enrolment, "enrolled_ts", start, end)
        .join(joined, "member_id", "left")
        .select(
            "enrolment_id", "member_id", "program_id", days.alias("days_after_join"),
            F.when(days.between(0, 7), "new").otherwise("transfer").alias("kind"),
        )
    )


def corporate_compensation(spark: SparkSession, path: str, as_of="2026-06-01", *, tables=None) -> DataFrame:
    """Plan price of company accounts less the company's discount nearest in time, for the top-ranked member.

    A plan's price is the highest dues among its accounts, and an account's own
    dues show the discount its company had that day. The discount applied is
    that of the company's other account created closest to this one (the
    larger of a tie), or none. The top-ranked member is the primary, else the
    lowest member type and id.
    """
    t = Tables.of(spark, path, tables)
    acc = t.membership.where(F.col("company_id").isNotNull() & (F.col("status_id") != codes.STATUS_TERMINATED))
    prices = t.membership.groupBy("type_id").agg(F.max("dues_price").alias("plan_price"))
    base = acc.join(prices, "type_id").select(
        "membership_id", "company_id", "dues_price", "plan_price", F.to_date("created_ts").alias("_c"),
        (F.col("plan_price") - F.col("dues_price")).alias("_own"),
    )
    # A company's offers of a day are those of its best account and, for that account itself, of the second best.
    # Both are aggregates, so a company with very many accounts never meets in one task.
    of_day = ["company_id", "_c"]
    best = base.groupBy(*of_day).agg(F.max(F.struct(F.col("_own").alias("discount"), "membership_id")).alias("_best"))
    own = base.join(best, of_day)
    others = own.where(F.col("membership_id") != F.col("_best.membership_id")).groupBy(*of_day).agg(F.max("_own").alias("_second"))
    # The nearest earlier and later day with an offer: one row for each company and day.
    in_time = Window.partitionBy("company_id").orderBy("_c")
    day = F.struct(F.col("_c").alias("day"), F.col("_best.discount").alias("discount"))
    calendar = best.join(others, of_day, "left").select("*", F.lag(day).over(in_time).alias("_earlier"), F.lead(day).over(in_time).alias("_later"))
    same_day = F.when(F.col("membership_id") == F.col("_best.membership_id"), F.col("_second")).otherwise(F.col("_best.discount"))
    before, after = F.datediff("_c", F.col("_earlier.day")), F.datediff(F.col("_later.day"), "_c")
    nearest = F.coalesce(
        same_day,
        F.when(before == after, F.greatest("_earlier.discount", "_later.discount"))
        .when(after.isNull() | (before < after), F.col("_earlier.discount")).otherwise(F.col("_later.discount")),
        zero(),
    )
    top = t.member.groupBy("membership_id").agg(F.min(F.struct("member_type_id", "member_id")).alias("_t")).select(
        "membership_id", F.col("_t.member_id").alias("member_id")
    )
    return base.join(calendar, of_day).withColumn("discount", money(nearest)).join(top, "membership_id", "left").select(
        "membership_id", "company_id", "member_id", "dues_price", "plan_price", "discount",
        money(F.col("plan_price") - F.col("discount")).alias("compensation"),
    )


def programme_visits(spark: SparkSession, path: str, start=START, end=END, *, tables=None) -> DataFrame:
    """Monthly club visits per partner programme, each counted under the enrolment in force at the visit.

    A visit counts once for every programme in which its member is enrolled at
    that moment, and nowhere if there is none.
    """
    t = Tables.of(spark, path, tables)
    visits = in_period(t.checkin, "checkin_ts", start, end).select("checkin_id", "member_id", "club_id", "checkin_ts").dropDuplicates(["checkin_id"])
    terms = t.enrolment.where(F.col("enrolled_ts") < ts_lit(end)).select("member_id", "program_id", "enrolled_ts", "terminated_ts")
    in_force = active_at(F.col("enrolled_ts"), F.col("terminated_ts"), F.col("checkin_ts"))
    day = F.to_date("checkin_ts")
    # A member may hold two terms of one programme at once, so visits are told apart first.
    counted = visits.join(terms, "member_id").where(in_force).select(
        "program_id", F.trunc(day, "month").alias("month"), "club_id", "checkin_id", "member_id", day.alias("day")
    ).dropDuplicates(["program_id", "checkin_id"])
    per_day = counted.groupBy("program_id", "month", "club_id", "member_id", "day").agg(F.count("*").alias("n"))
    per_member = per_day.groupBy("program_id", "month", "club_id", "member_id").agg(F.sum("n").alias("n"), F.count("*").alias("days"))
    return per_member.groupBy("program_id", "month", "club_id").agg(
        F.sum("n").alias("visits"), F.count("member_id").alias("members"), F.sum("days").alias("visit_days")
    )


def copay_report(spark: SparkSession, path: str, start=START, end=END, *, tables=None) -> DataFrame:
    """Members enrolled in partner programmes with their co-payments in a period.

    Co-payments are the member's own payments (transaction type 2) in the
    period; the programme list is every programme the member was enrolled in
    during the period, in name order.
    """
    t = Tables.of(spark, path, tables)
    enrol = _overlapping_enrolments(t, start, end)
    programmes = enrol.groupBy("member_id").agg(
        F.min("enrolled_ts").alias("enrolled_ts"), F.array_join(F.array_sort(F.collect_set("program_name")), ", ").alias("programmes")
    )
    paid = (
        in_period(t.live_tran, "post_ts", start, end)
        .where((F.col("tran_type_id") == codes.PAYMENT) & F.col("member_id").isNotNull())
        .join(programmes.select("member_id"), "member_id", "left_semi")
        .groupBy("member_id")
        .agg(F.count("*").alias("payments"), money(-F.sum("amount")).alias("copay"))
    )
    return programmes.join(paid, "member_id", "left").select(
        "member_id", "enrolled_ts", "programmes", F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("copay", zero()).alias("copay"),
    )
