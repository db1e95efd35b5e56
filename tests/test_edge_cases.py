"""Small made-up accounts and visits with known answers at the edges of each report's rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from turnstile import codes, loads
from turnstile.functions import dates
from turnstile.operators.sequences import debounce
from turnstile.plans import billing, membership, packages, partners, picklists, pos, quality, receivables, revenue, usage
from turnstile.sources.publish import publish, read_current, write_snapshot
from turnstile.sources.tables import SCHEMAS, Tables
from turnstile.streaming import checkin_stream


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.fixture()
def tables(spark):
    """Tables of the given rows; columns that a row leaves out are NULL, and tables that are left out are empty."""

    def make(**rows: list[dict]) -> Tables:
        frames = {}
        for name, schema in SCHEMAS.items():
            fields = [
                tuple(Decimal(str(v)) if "decimal" in f.dataType.simpleString() and v is not None else v for f in schema for v in [row.get(f.name)])
                for row in rows.get(name, [])
            ]
            frames[name] = spark.createDataFrame(fields, schema)
        return Tables(spark, None, frames)

    return make


def one(frame):
    rows = frame.collect()
    assert len(rows) == 1
    return rows[0]


def test_fact_loaded_in_mid_month_gives_the_whole_period(spark, medium_dir, scratch):
    loaded_at = "2026-05-15"
    fact = loads.revenue_summary_load(spark, medium_dir, scratch, loaded_at)
    source = Tables(spark, medium_dir)
    sales = source.live_tran.where("tran_type_id = 3 AND post_ts >= '2026-04-01' AND post_ts < '2026-05-01'")
    later = sales.agg(F.min("tran_id")).first()[0]
    # One sale of April is voided after the load.
    voided = F.col("tran_id") == later
    tran = source.tran.withColumns({
        "tran_voided_id": F.when(voided, 1).otherwise(F.col("tran_voided_id")),
        "modified_utc_ts": F.when(voided, F.lit("2026-05-20").cast("timestamp_ntz")).otherwise(F.col("modified_utc_ts")),
    })
    now = Tables(spark, medium_dir, {"tran": tran})
    period = dict(start="2026-04-01", end="2026-07-01", tables=now)
    stored = revenue.revenue_report(spark, None, fact_path=fact, fact_as_of=loaded_at, **period).collect()
    live = revenue.revenue_report(spark, None, **period).collect()
    assert sorted(map(tuple, stored)) == sorted(map(tuple, live)) and len(live) > 100
    gone = {r["item_id"] for r in source.tran_item.where(F.col("tran_id") == later).collect()}
    assert gone and not gone & {r["item_id"] for r in stored}


def test_stored_fact_follows_accounts_to_their_new_club(spark, medium_dir, scratch):
    loaded_at = "2026-06-01"
    fact = loads.revenue_summary_load(spark, medium_dir, scratch, loaded_at)
    # Every account moves to club 151 after the load; its transactions stay as they are.
    moved = Tables(spark, medium_dir).membership.withColumn("club_id", F.lit(151).cast("bigint"))
    period = dict(start="2026-01-01", end="2026-06-01", tables=Tables(spark, medium_dir, {"membership": moved}))
    stored = sorted(map(tuple, revenue.revenue_report(spark, None, fact_path=fact, fact_as_of=loaded_at, **period).collect()))
    live = sorted(map(tuple, revenue.revenue_report(spark, None, **period).collect()))
    before = sorted(map(tuple, revenue.revenue_report(spark, medium_dir, start="2026-01-01", end="2026-06-01").collect()))
    assert stored == live != before


def test_only_refunds_of_the_period_are_looked_up(spark, medium_dir):
    plan = revenue.revenue_report(spark, medium_dir, start="2026-05-01", end="2026-06-01")._jdf.queryExecution().optimizedPlan().toString()
    explode = plan[plan.index("Generate explode(refunded_tran_ids"):]
    assert "2026-05-01" in explode.split("Relation")[0]


def test_collected_is_the_fall_since_the_month_began(spark, tables):
    t = tables(
        membership=[{"membership_id": 1, "dues_balance": 40, "product_balance": 0}],
        balance_snapshot=[{"snapshot_id": 1, "membership_id": 1, "as_of_ts": at("2026-05-01"), "dues_balance": 100, "product_balance": 0}],
        drawer=[{"drawer_activity_id": 1, "status_id": codes.DRAWER_CLOSED}],
        tran=[{"tran_id": 1, "membership_id": 1, "tran_type_id": codes.CHARGE, "reason_id": 28, "drawer_activity_id": 1, "post_ts": at("2026-04-01"), "amount": 100}],
        tran_item=[{"item_id": 1, "tran_id": 1, "product_id": 1, "amount": 100, "tax": 0}],
        product=[{"product_id": 1, "assess_as_dues": True}],
    )
    row = one(receivables.collections_by_category(spark, None, tables=t))
    assert (row["opening"], row["current"], row["collected"]) == (100, 40, 60)


def test_stay_that_ends_on_a_tick_counts_there(spark, tables):
    t = tables(checkin=[
        {"checkin_id": 1, "club_id": 5, "area": "child_center", "checkin_ts": at("2026-06-15T00:05"), "checkout_ts": at("2026-06-15T00:15")},
        {"checkin_id": 2, "club_id": 5, "area": "child_center", "checkin_ts": at("2026-06-15T09:00"), "checkout_ts": at("2026-06-15T09:20")},
    ])
    rows = usage.occupancy(spark, None, day="2026-06-15", now="2026-06-15T20:00", tables=t).where("present > 0").collect()
    assert sorted((r["tick"], r["present"]) for r in rows) == [(at("2026-06-15T00:15"), 1), (at("2026-06-15T09:15"), 1)]


def test_checkin_exactly_a_day_ahead_is_bad(spark, tables):
    ahead = [("2026-06-02T07:59:59", 1), ("2026-06-02T08:00:00", 2)]
    t = tables(
        checkin=[{"checkin_id": i, "club_id": 1, "member_id": 1, "checkin_ts": at(ts), "loaded_utc_ts": at("2026-06-01T08:00")} for ts, i in ahead],
        member=[{"member_id": 1}], club=[{"club_id": 1}],
    )
    assert one(loads.checkin_ingest_query(spark, None, tables=t))["checkin_id"] == 1


def test_stream_reads_a_file_and_a_folder_alike(spark, medium_dir, scratch):
    spark.read.parquet(f"{medium_dir}/checkin.parquet").repartition(3).write.parquet(f"{scratch}/clubs/checkin.parquet")
    folder = checkin_stream.checkin_stream_club_day(spark, f"{scratch}/clubs").collect()
    file = checkin_stream.checkin_stream_club_day(spark, medium_dir).collect()
    assert sorted(map(tuple, folder)) == sorted(map(tuple, file)) and file


def test_new_dues_for_everyone_are_no_upgrade(spark, tables):
    accounts = tables(membership=[
        {"membership_id": i, "type_id": plan, "club_id": 1, "status_id": 2, "dues_price": price} for i, plan, price in ((1, 1, 60), (2, 2, 90), (3, 1, 60))
    ]).membership
    log = [
        (1, "dues_price", "50", "60", at("2026-01-01")), (2, "type_id", "1", "2", at("2026-02-01")), (2, "dues_price", "50", "90", at("2026-02-01")),
        (3, "status_id", "2", "1", at("2026-02-01")), (3, "status_id", "1", "2", at("2026-03-01")), (3, "comment", "a", "b", at("2026-04-01")),
        (1, "dues_price", "60", "60", at("2026-05-01")),
    ]
    changes = spark.createDataFrame(log, "membership_id long, column string, old string, new string, changed_ts timestamp_ntz")
    versions = membership.account_versions(accounts, changes)
    held = {(r["membership_id"], r["valid_from"], r["valid_to"], r["type_id"], r["status_id"], int(r["dues_price"])) for r in versions.collect()}
    assert held == {
        (1, None, at("2026-01-01"), 1, 2, 50), (1, at("2026-01-01"), None, 1, 2, 60), (2, None, at("2026-02-01"), 1, 2, 50),
        (2, at("2026-02-01"), None, 2, 2, 90), (3, None, at("2026-02-01"), 1, 2, 60), (3, at("2026-02-01"), at("2026-03-01"), 1, 1, 60),
        (3, at("2026-03-01"), None, 1, 2, 60),
    }
    assert {(r["membership_id"], r["transition"]) for r in membership.plan_transitions(versions).collect()} == {(2, "upgrade"), (3, "reactivation")}
    assert membership.versions_off_present(versions, accounts.withColumn("status_id", F.lit(2))).count() == 0
    assert membership.versions_off_present(versions, accounts.withColumn("club_id", F.lit(7).cast("long"))).count() == 3


def test_edited_account_without_activity_is_no_change(spark, tables):
    gone = {"status_id": 1, "termination_reason_id": 24, "expiration_ts": at("2026-01-01"), "modified_utc_ts": at("2026-03-01"), "eft_payment_type_id": 3}
    t = tables(
        membership=[{"membership_id": 1, **gone}, {"membership_id": 2, **gone}],
        tran=[{"tran_id": 1, "membership_id": 2, "tran_type_id": codes.PAYMENT, "post_ts": at("2026-02-01"), "amount": -30}],
    )
    row = one(receivables.nonpayment_changes(spark, None, tables=t))
    assert (row["membership_id"], row["payments"], row["paid"]) == (2, 1, 30)


def test_profile_lists_every_active_member(spark, tables):
    kinds = [(1, 1, True), (2, 2, False), (3, 2, True), (4, 3, True), (5, 4, True), (6, 4, True), (7, 4, True)]
    t = tables(
        membership=[{"membership_id": 1}],
        member=[{"member_id": i, "membership_id": 1, "member_type_id": k, "first_name": f"N{i}", "last_name": "", "active": a} for i, k, a in kinds],
    )
    row = one(membership.membership_profile(spark, None, tables=t))
    assert [m["member_id"] for m in row["family"]] == [1, 3, 4, 5, 6, 7] and row["members"] == 6
    assert (row["primary_member_id"], row["partner_member_id"], row["member_3_id"], row["member_4_id"]) == (1, 3, 4, 5)


def test_company_discount_comes_from_its_nearest_other_account(spark, tables):
    accounts = [(1, None, "2026-01-01", 100), (2, 9, "2026-01-01", 100), (3, 9, "2026-01-10", 80), (4, 9, "2026-03-01", 70), (5, 8, "2026-01-01", 90)]
    t = tables(membership=[
        {"membership_id": i, "company_id": c, "type_id": 1, "status_id": 2, "created_ts": at(d), "dues_price": p} for i, c, d, p in accounts
    ])
    rows = {r["membership_id"]: (r["discount"], r["compensation"]) for r in partners.corporate_compensation(spark, None, tables=t).collect()}
    assert rows == {2: (20, 80), 3: (0, 100), 4: (20, 80), 5: (0, 100)}


def test_visits_count_under_the_enrolment_in_force(spark, tables):
    t = tables(
        enrolment=[
            {"member_id": 1, "program_id": 7, "enrolled_ts": at("2026-01-01"), "terminated_ts": at("2026-02-01")},
            {"member_id": 1, "program_id": 7, "enrolled_ts": at("2026-01-05"), "terminated_ts": None},
            {"member_id": 2, "program_id": 7, "enrolled_ts": at("2026-03-01"), "terminated_ts": None},
        ],
        checkin=[
            {"checkin_id": i, "member_id": m, "club_id": 3, "checkin_ts": at(ts)}
            for i, m, ts in [(1, 1, "2026-01-10T08:00"), (1, 1, "2026-01-10T08:00"), (2, 1, "2026-01-10T18:00"), (3, 2, "2026-01-11T08:00"), (4, 1, "2025-12-31T08:00")]
        ],
    )
    assert tuple(one(partners.programme_visits(spark, None, tables=t))) == (7, dt.date(2026, 1, 1), 3, 2, 1, 1)


def test_picklists_are_sorted_and_distinct(spark, tables):
    t = tables(
        club=[{"club_id": 2, "club_name": "alpha "}, {"club_id": 1, "club_name": "Beta"}, {"club_id": 1, "club_name": "Beta"}],
        employee_job=[
            {"job_id": 1, "employee_id": 5, "first_name": "Old", "last_name": "Name", "start_date": dt.date(2025, 1, 1), "end_date": dt.date(2025, 2, 1)},
            {"job_id": 2, "employee_id": 5, "first_name": " New ", "last_name": "Name", "start_date": dt.date(2025, 2, 1)},
        ],
    )
    rows = picklists.dimension_lists(spark, None, today="2026-12-15", tables=t).collect()
    lists = {kind: [(r["value"], r["label"]) for r in sorted(rows, key=lambda r: r["position"]) if r["list"] == kind] for kind in ("club", "staff", "period")}
    assert lists["club"] == [("2", "alpha"), ("1", "Beta")] and lists["staff"] == [("5", "New Name")]
    assert lists["period"][:4] == [("2026-12", "Current Month"), ("2027-01", "Next Month"), ("2027-02", "Month after Next Month"), ("2027-12", "2027-12")]
    assert lists["period"][-1] == ("2007-01", "2007-01")


def test_rerun_of_a_month_replaces_it_for_readers(spark, scratch):
    for month, amount in (("202604", 1), ("202605", 10), ("202605", 12)):
        publish(spark.createDataFrame([(amount,)], "amount long"), scratch, "revenue", month)
    publish(spark.createDataFrame([(99,)], "amount long"), scratch, "revenue_other", "202605")
    write_snapshot(spark.createDataFrame([(500,)], "amount long"), scratch, "revenue-202606")  # a run that stopped before publishing
    assert read_current(spark, scratch, "revenue").agg(F.sum("amount")).first()[0] == 13
    with pytest.raises(ValueError, match="by period"):
        publish(spark.createDataFrame([(1,)], "amount long"), scratch, "revenue")


def test_two_daily_loads_read_back_as_one_table(spark, small_dir, scratch):
    loads.revenue_summary_load(spark, small_dir, scratch, "2026-05-30")
    newest = loads.revenue_summary_load(spark, small_dir, scratch, "2026-05-31")
    assert read_current(spark, scratch, "revenue_summary").count() == spark.read.parquet(newest).count() > 0


def test_assessment_day_that_some_months_lack(spark, tables):
    open_since = {"membership_id": 1, "activation_ts": at("2025-01-01"), "price": 5}
    t = tables(subscription=[{**open_since, "subscription_id": d, "assessment_day": d} for d in (15, 29, 31)], membership=[{"membership_id": 1}])
    rows = billing.recurring_forecast(spark, None, "2026-01-31", tables=t).collect()
    dates = {(r["subscription_id"], r["assessment_date"].isoformat()) for r in rows}
    assert dates == {
        (15, "2026-02-15"), (15, "2026-03-15"), (29, "2026-03-29"), (29, "2026-04-29"), (31, "2026-01-31"), (31, "2026-03-31"),
    }


def test_visit_after_the_end_of_the_period_on_a_session_day(spark, tables):
    t = tables(
        package_session=[{"session_id": 1, "member_id": 1, "delivered_ts": at("2026-05-02T09:00")}],
        checkin=[{"checkin_id": 1, "member_id": 1, "checkin_ts": at("2026-05-02T15:00")}],
    )
    assert packages.invalid_sessions(spark, None, "2026-05-01", "2026-05-02T12:00", tables=t).count() == 0


def test_wrong_balance_is_reported(spark, tables):
    t = tables(
        membership=[{"membership_id": i, "dues_balance": b, "product_balance": 0} for i, b in ((1, 70), (2, 75))],
        tran=[
            {"tran_id": 10 * i + k, "membership_id": i, "post_ts": at(day), "amount": -30}
            for i in (1, 2) for k, day in enumerate(("2026-04-30 23:59:59", "2026-05-01"))
        ],
        balance_snapshot=[
            {"snapshot_id": 10 * i + k, "membership_id": i, "as_of_ts": at(day), "dues_balance": b, "product_balance": 0}
            for i in (1, 2) for k, (day, b) in enumerate((("2026-04-01", 130), ("2026-05-01", 100), ("2026-08-01", 5)))
        ],
    )
    row = one(quality.reconcile_balances(spark, None, "2026-07-01", tables=t))
    assert (row["membership_id"], row["computed"], row["difference"]) == (2, 70, 5)


def test_restated_month_counts_late_and_voided_items(spark, tables, scratch):
    def sale(i, posted, changed, void=None):
        return {"tran_id": i, "club_id": 1, "tran_type_id": codes.SALE, "post_ts": at("2026-05-31 20:00"), "post_utc_ts": at(posted),
                "modified_utc_ts": at(changed), "tran_voided_id": void}

    t = tables(
        tran=[
            sale(1, "2026-05-31", "2026-05-31"),
            sale(2, "2026-05-31", "2026-06-01", void=9),  # voided at the close or later
            sale(3, "2026-05-31", "2026-05-31 23:59:59", void=9),  # voided before it
            sale(4, "2026-06-01", "2026-06-01"),  # came in late
        ],
        tran_item=[{"item_id": i, "tran_id": i, "product_id": 7, "amount": 10**i, "quantity": 1} for i in (1, 2, 3, 4)],
    )
    for _ in range(2):
        row = one(loads.revenue_restatement(spark, None, "2026-05-01", "2026-06-01", scratch, tables=t))
        assert tuple(row)[1:] == (110, 10010, 9900, 1, 1)
        assert read_current(spark, scratch, "month_revenue").agg(F.sum("amount")).first()[0] == 10010


def test_home_club_refund_without_its_original_goes_home(spark, tables):
    refund = {"tran_type_id": codes.REFUND, "club_id": 2, "membership_id": 1, "post_ts": at("2026-05-02"), "refunded_tran_ids": [99]}
    t = tables(
        membership=[{"membership_id": 1, "club_id": 5}],
        tran=[{**refund, "tran_id": 1, "reason_id": codes.REASON_REFUND_TO_HOME_CLUB}, {**refund, "tran_id": 2, "reason_id": 1}],
        tran_item=[{"item_id": i, "tran_id": i, "amount": -1} for i in (1, 2)],
    )
    assert {r["item_id"]: r["posting_club_id"] for r in revenue.revenue_items(t).collect()} == {1: 5, 2: 2}


def test_hierarchy_of_the_last_day_covers_the_whole_period(spark, tables):
    row = {"gl_group_id": 1, "division": "Fitness", "subdivision": "s", "product_group": "g", "region_type": "Region"}
    t = tables(
        product=[{"product_id": 7, "gl_group_id": 1}, {"product_id": 8, "gl_group_id": 2}],
        reporting_hierarchy=[
            {**row, "hierarchy_id": 1, "department": "Old", "effective_date": dt.date(2015, 1, 1), "expiration_date": dt.date(2026, 5, 31)},
            {**row, "hierarchy_id": 2, "department": "New", "effective_date": dt.date(2026, 5, 31), "expiration_date": dt.date(2099, 1, 1)},
            {**row, "hierarchy_id": 3, "gl_group_id": 2, "department": "Spa", "division": "Other", "region_type": "Area",
             "effective_date": dt.date(2026, 5, 31), "expiration_date": dt.date(2099, 1, 1)},
        ],
        tran=[{"tran_id": 1, "club_id": 1, "tran_type_id": codes.SALE, "post_ts": at("2026-04-01")}],
        tran_item=[{"item_id": 1, "tran_id": 1, "product_id": 7, "amount": 5}],
    )
    sold = one(revenue.reporting_hierarchy_sales(spark, None, "2026-04-01", "2026-05-01", tables=t))
    assert (sold["department"], sold["report_region_type"], sold["sales"], sold["refunds"]) == ("New", "Region", 5, 0)
    assert revenue.reporting_hierarchy_sales(spark, None, "2026-04-01", "2026-04-01", tables=t).first()["department"] == "Old"
    assert revenue.reporting_hierarchy_sales(spark, None, "2026-04-01", "2026-05-01", divisions=["Other"], tables=t).count() == 0


def test_a_swipe_every_four_minutes_is_debounced_day_by_day(spark):
    """Three months without a pause: every second swipe stays, over all midnights."""
    start = at("2026-01-01")
    swipes = [(i, 1, start + dt.timedelta(minutes=4 * i)) for i in range(90 * 360)] + [(10**6, 2, start)]
    rows = spark.createDataFrame(swipes, "id long, member long, ts timestamp_ntz")
    kept = debounce(rows, "member", "ts", "id", 5)
    assert sorted(r["id"] for r in kept.collect()) == [*range(0, 90 * 360, 2), 10**6]


def test_weekly_runs_list_every_dormant_member_once(spark, medium_dir, scratch):
    one_run = {(r["member_id"], r["last_visit"]) for r in usage.newly_dormant_members(spark, medium_dir, "2026-04-30", "2026-05-28").collect()}
    listed = []
    for i in range(5):
        run = loads.newly_dormant_load(spark, medium_dir, scratch, dt.date(2026, 4, 30) + dt.timedelta(days=7 * i), "2026-04-23")
        listed += [(r["member_id"], r["last_visit"]) for r in run.collect()] if i else []
    assert len(listed) == len(set(listed)) and one_run and one_run <= set(listed)


def test_event_dates_and_sales_channel(spark, tables):
    account = {"membership_id": 1, "created_ts": at("2026-05-01T23:00"), "activation_ts": at("2026-05-02"), "expiration_ts": at("2026-05-03"),
               "cancel_requested_ts": at("2026-05-05"), "club_id": 1, "status_id": 1}
    fee = {"membership_id": 1, "tran_type_id": codes.SALE}
    t = tables(
        membership=[account], member=[{"member_id": 9, "membership_id": 1, "member_type_id": 1, "join_date": dt.date(2026, 5, 4), "active": True}],
        product=[{"product_id": 7, "category": "enrollment_fee"}],
        tran=[
            {**fee, "tran_id": 1, "post_ts": at("2026-04-29"), "employee_id": -2}, {**fee, "tran_id": 2, "post_ts": at("2026-04-30"), "employee_id": 5},
            {**fee, "tran_id": 3, "post_ts": at("2026-04-30"), "employee_id": -6}, {**fee, "tran_id": 4, "post_ts": at("2026-05-01"), "employee_id": -5},
        ],
        tran_item=[{"item_id": 10 - i, "tran_id": i, "product_id": 7, "amount": 0} for i in (1, 2, 3, 4)],
    )
    for day, event in enumerate(("created", "activated", "terminated", "joined", "cancelled"), start=1):
        date = dt.date(2026, 5, day)
        row = one(membership.account_event_list(spark, None, event, date, date, tables=t))
        assert (row["member_id"], row["event_date"], row["sales_channel"]) == (9, date, "online")
        profile = membership.membership_profile(spark, None, event=event, start=date, end=date, tables=t)
        assert one(profile)["sales_channel"] == "online"
    assert membership.account_event_list(spark, None, "created", "2026-05-02", "2026-05-09", tables=t).count() == 0


def test_age_rules_around_a_birthday(spark):
    dob = F.lit(dt.date(2000, 2, 29))
    rules = (dates.age_years, dates.age_by_month, dates.age_by_day_of_year, dates.age_at_year_end)
    ages = {day: tuple(one(spark.range(1).select(*[rule(dob, F.lit(dt.date.fromisoformat(day))).alias(rule.__name__) for rule in rules]))) for day in
            ("2025-01-31", "2025-02-01", "2025-02-28", "2025-03-01", "2025-12-31")}
    assert ages == {
        "2025-01-31": (24, 24, 24, 25), "2025-02-01": (24, 25, 24, 25), "2025-02-28": (24, 25, 24, 25), "2025-03-01": (25, 25, 25, 25),
        "2025-12-31": (25, 25, 25, 25),
    }


def test_discount_of_the_nearest_day(spark, tables):
    accounts = [(1, "2026-01-01", 70), (2, "2026-01-01", 80), (3, "2026-01-05", 95), (4, "2026-01-09", 60), (5, "2026-02-01", 100)]
    t = tables(membership=[
        {"membership_id": i, "company_id": 1, "type_id": 1, "status_id": 2, "created_ts": at(day), "dues_price": price} for i, day, price in accounts
    ] + [{"membership_id": 6, "company_id": 2, "type_id": 1, "status_id": 2, "created_ts": at("2026-01-01"), "dues_price": 50}])
    found = {r["membership_id"]: int(r["discount"]) for r in partners.corporate_compensation(spark, None, tables=t).collect()}
    # 3 lies as near to the first day as to the fourth account and takes the larger discount.
    assert found == {1: 20, 2: 30, 3: 40, 4: 5, 5: 40, 6: 0}


def test_discount_fills_the_first_slot(spark, tables):
    t = tables(
        product=[{"product_id": 7, "description": " Towel "}],
        tran=[{"tran_id": 1, "club_id": 1, "tran_type_id": codes.SALE, "post_ts": at("2026-05-02")}],
        tran_item=[{"item_id": i, "tran_id": 1, "product_id": 7, "amount": 9, "discount": d} for i, d in ((1, 2), (2, 0), (3, None))],
    )
    row = one(revenue.discount_slots(spark, None, tables=t))
    assert (row["item_id"], row["discount_name_1"], row["discount_amount_1"], row["discount_name_2"]) == (1, "Discount on Towel", 2, None)


def test_third_junior_pays_the_last_tier_again(spark, tables):
    junior = {"membership_id": 1, "member_type_id": codes.JUNIOR, "active": True, "dob": dt.date(2015, 1, 1)}
    t = tables(
        product=[{"product_id": i, "category": "junior_dues", "list_price": price} for i, price in ((1, 20), (2, 15))],
        club=[{"club_id": 1, "display": True}], membership=[{"membership_id": 1, "club_id": 1, "status_id": 2}],
        member=[{**junior, "member_id": 1}, {**junior, "member_id": 2, "dob": None}, {**junior, "member_id": 3}, {**junior, "member_id": 4, "active": False},
                {**junior, "member_id": 5, "dob": dt.date(2000, 1, 1)}],
    )
    row = one(billing.junior_dues_charges(spark, None, tables=t))
    assert (row["juniors"], row["junior_dues"]) == (3, 50)


def test_open_card_batch_is_not_submitted(spark, tables):
    def card(i, day, kind, amount, void=None):
        return {"tran_id": i, "club_id": 1, "payment_type_id": 4, "tran_type_id": kind, "post_ts": at(day), "amount": amount, "tran_voided_id": void}

    t = tables(tran=[
        card(1, "2026-05-31T10:00", codes.SALE, 30), card(2, "2026-05-31T11:00", codes.REFUND, -10), card(3, "2026-05-31T12:00", codes.PAYMENT, -5),
        card(4, "2026-05-31T13:00", codes.SALE, 99, void=9), card(5, "2026-06-01T09:00", codes.SALE, 7),
    ])
    rows = {r["batch_date"].day: (r["transactions"], r["net"], r["submitted"]) for r in pos.card_batch_status(spark, None, as_of="2026-06-01", tables=t).collect()}
    assert rows == {31: (3, 25, True), 1: (1, 7, False)}


def test_away_visits_against_the_allowance(spark, tables):
    t = tables(
        membership=[{"membership_id": i, "type_id": 5, "club_id": 1} for i in (1, 2)], member=[{"member_id": i, "membership_id": i} for i in (1, 2)],
        checkin=[{"checkin_id": i, "member_id": 1, "club_id": 2 if i < 6 else 1, "checkin_ts": at("2026-05-01")} for i in range(9)]
        + [{"checkin_id": 20, "member_id": 2, "club_id": 3, "checkin_ts": at("2026-05-01")}] * 2,
    )
    assert {tuple(r) for r in usage.guest_usage(spark, None, tables=t).collect()} == {(5, 50, 1, 6), (5, 0, 1, 1)}


def test_bookings_of_leaving_members_and_copayments(spark, tables):
    t = tables(
        membership=[{"membership_id": 1, "cancel_requested_ts": at("2026-05-20")}, {"membership_id": 2}],
        member=[{"member_id": i, "membership_id": i} for i in (1, 2)],
        package_session=[
            {"session_id": i, "member_id": m, "employee_id": i, "club_id": 1, "delivered_ts": at(day), "session_price": 40}
            for i, m, day in ((1, 1, "2026-06-05"), (2, 1, "2026-06-03"), (3, 2, "2026-06-02"), (4, 1, "2026-07-15"))
        ],
        enrolment=[{"enrolment_id": i, "member_id": 1, "program_name": name, "enrolled_ts": at("2026-01-01")} for i, name in ((1, "Well"), (2, "Fit"))],
        tran=[{"tran_id": i, "member_id": i, "tran_type_id": codes.PAYMENT, "post_ts": at("2026-05-01"), "amount": -12} for i in (1, 2)],
    )
    booked = one(packages.booking_reports(spark, None, "2026-06-01", tables=t))
    assert (booked["member_id"], booked["sessions"], booked["next_employee_id"], booked["value"], booked["days_to_next"]) == (1, 2, 2, 80, 2)
    paid = one(partners.copay_report(spark, None, tables=t))
    assert (paid["member_id"], paid["programmes"], paid["payments"], paid["copay"]) == (1, "Fit, Well", 1, 12)
