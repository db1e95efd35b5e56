"""Small worked examples, run through the report functions on tables built here.

Every row below is made up for the test; fields a report does not read stay NULL.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from turnstile.operators.sequences import allocate_newest_first, capped_running_collection
from turnstile.plans import partners, receivables, revenue, usage
from turnstile.sources.tables import SCHEMAS, Tables

DAY = dt.datetime(2026, 6, 1)


def frame(spark, name, rows):
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])


def tables(spark, **rows):
    return Tables(spark, None, {name: frame(spark, name, r) for name, r in rows.items()})


CLUB = [{"club_id": 1, "region_id": 1, "club_name": "North", "gl_club_id": 101, "currency": "USD",
         "plan_usd_rate": D("1"), "display": True, "time_zone": "CST", "opened": dt.date(2015, 1, 1)}]
PRODUCT = [{"product_id": 7, "department_id": 1, "department": "Dues", "description": "Dues", "category": "dues",
            "gl_account": "4010-1", "gl_group_id": 1, "is_package": False, "recurring": False, "recognition_months": 0,
            "list_price": D("90"), "tax_pct": D("0.07")}]


def _allocate(spark, balance, charges):
    b = spark.createDataFrame([(1, D(balance))], "acct long, balance decimal(19,4)")
    rows = [(1, i + 1, DAY - dt.timedelta(days=i), D(c)) for i, c in enumerate(charges)]
    c = spark.createDataFrame(rows, "acct long, item_id long, post_ts timestamp_ntz, charge decimal(19,4)")
    out = allocate_newest_first(b, c, ["acct"], [F.col("post_ts").desc(), F.col("item_id").desc()])
    return sorted(((r["item_id"] or 99), r["allocated"]) for r in out.collect())


def test_allocation_examples(spark):
    assert _allocate(spark, "130", ["50", "60", "70"]) == [(1, D("50")), (2, D("60")), (3, D("20"))]
    assert _allocate(spark, "200", ["50", "60"]) == [(1, D("50")), (2, D("60")), (99, D("90"))]
    assert _allocate(spark, "-25", ["50"]) == [(99, D("-25"))]
    assert _allocate(spark, "40", ["50", "-30", "20"]) == [(1, D("40"))]


def test_waterfall_example(spark):
    rows = [(1, k, DAY + dt.timedelta(days=k), D(a), D("100")) for k, a in enumerate(["30", "50", "40", "10"])]
    df = spark.createDataFrame(rows, "acct long, k long, post_ts timestamp_ntz, amount decimal(19,4), cap decimal(19,4)")
    got = [r["collected"] for r in capped_running_collection(df, ["acct"], [F.col("post_ts")], "amount", "cap").orderBy("k").collect()]
    assert got == [D("30"), D("50"), D("20"), D("0")]


def test_ageing_buckets_example(spark):
    ages = [30, 31, 120]
    trans = [{"tran_id": 10 + i, "club_id": 1, "membership_id": 1, "drawer_activity_id": 5, "tran_type_id": 1, "reason_id": 28,
              "employee_id": -2, "post_ts": DAY - dt.timedelta(days=a), "post_utc_ts": DAY, "modified_utc_ts": DAY, "amount": D("10")}
             for i, a in enumerate(ages)]
    items = [{"item_id": 100 + i, "tran_id": 10 + i, "product_id": 7, "quantity": 1, "amount": D("10"), "tax": D("0")}
             for i in range(len(ages))]
    t = tables(
        spark, club=CLUB, product=PRODUCT, tran=trans, tran_item=items,
        membership=[{"membership_id": 1, "club_id": 1, "type_id": 1, "status_id": 2, "advisor_id": 9, "created_ts": DAY,
                     "activation_ts": DAY, "dues_price": D("50"), "dues_balance": D("55"), "product_balance": D("0"),
                     "modified_utc_ts": DAY}],
        drawer=[{"drawer_activity_id": 5, "club_id": 1, "drawer_id": 1, "status_id": 3, "open_ts": DAY}],
        draft=[{"draft_id": 1, "membership_id": 1, "draft_ts": DAY - dt.timedelta(days=10), "status_id": 2,
                "payment_type_id": 3, "dues_amount": D("50")}],
    )
    row = receivables.delinquent_aging(spark, None, DAY, tables=t).collect()
    assert len(row) == 1
    r = row[0]
    assert (r["b0_30"], r["b31_60"], r["b61_90"], r["b91_120"], r["b120_plus"], r["total"]) == (
        D("10"), D("10"), D("0"), D("10"), D("25"), D("55")
    )


def test_ledger_example(spark):
    trans = [{"tran_id": 1, "club_id": 1, "membership_id": 1, "drawer_activity_id": 5, "tran_type_id": 3, "reason_id": 1,
              "employee_id": 3, "post_ts": dt.datetime(2026, 5, 10), "post_utc_ts": DAY, "modified_utc_ts": DAY,
              "payment_type_id": 1, "amount": D("96")}]
    items = [{"item_id": 1, "tran_id": 1, "product_id": 7, "quantity": 1, "amount": D("90"), "tax": D("6"), "discount": D("10")}]
    t = tables(
        spark, club=CLUB, product=PRODUCT, tran=trans, tran_item=items,
        membership=[{"membership_id": 1, "club_id": 1, "type_id": 1, "status_id": 2, "advisor_id": 9, "created_ts": DAY,
                     "activation_ts": DAY, "dues_price": D("50"), "dues_balance": D("0"), "product_balance": D("0"),
                     "modified_utc_ts": DAY}],
        drawer=[{"drawer_activity_id": 5, "club_id": 1, "drawer_id": 1, "status_id": 3, "open_ts": DAY}],
    )
    lines = {(r["line_type"], r["amount"], r["tax"]) for r in revenue.gl_posting_detail(spark, None, "2026-05-01", tables=t).collect()}
    assert lines == {("gross", D("100"), D("6")), ("discount", D("-10"), D("0"))}
    journal = {(r["gl_account"], r["debit"], r["credit"]) for r in revenue.gl_journal(spark, None, "2026-05-01", tables=t).collect()}
    assert journal == {("4010-1", D("0"), D("90")), ("SALES_TAX", D("0"), D("6"))}


def _checkins(rows):
    return [{"checkin_id": i + 1, "club_id": 1, "member_id": m, "checkin_ts": ts, "utc_ts": ts, "area": area,
             "checkout_ts": out, "loaded_utc_ts": ts} for i, (m, ts, area, out) in enumerate(rows)]


def test_declining_usage_example(spark):
    as_of = dt.datetime(2026, 6, 1)
    rows = []
    for member, counts in ((1, (5, 3, 0)), (2, (5, 5, 1))):
        for window, n in enumerate(counts):
            first = as_of - dt.timedelta(days=90 - 30 * window)
            rows += [(member, first + dt.timedelta(days=k, hours=8), "club", None) for k in range(n)]
    t = tables(
        spark, checkin=_checkins(rows),
        member=[{"member_id": m, "membership_id": m, "member_type_id": 1, "first_name": "A", "last_name": "B",
                 "join_date": dt.date(2026, 1, 1), "active": True} for m in (1, 2)],
        membership=[{"membership_id": m, "club_id": 1, "type_id": 1, "status_id": 2, "advisor_id": 9,
                     "created_ts": dt.datetime(2026, 1, 1), "activation_ts": dt.datetime(2026, 1, 10),
                     "dues_price": D("50"), "dues_balance": D("0"), "product_balance": D("0"), "modified_utc_ts": DAY}
                    for m in (1, 2)],
    )
    got = [(r["membership_id"], r["v1"], r["v2"], r["v3"]) for r in usage.declining_usage(spark, None, as_of, tables=t).collect()]
    assert got == [(1, 5, 3, 0)]


def test_occupancy_example(spark):
    day = dt.datetime(2026, 6, 15)
    t = tables(spark, checkin=_checkins([(1, day.replace(hour=9), "child_center", day.replace(hour=9, minute=30))]))
    ticks = {r["tick"].strftime("%H:%M"): r["present"] for r in usage.occupancy(spark, None, day, day.replace(hour=18), tables=t).collect()}
    assert (ticks["09:00"], ticks["09:15"], ticks["09:30"], ticks["09:45"]) == (0, 1, 1, 0)
    assert sum(ticks.values()) == 2 and len(ticks) == 96


def test_reimbursement_example(spark):
    rows = [(1, dt.datetime(2026, 5, d, h), "club", None) for d in (4, 5, 6, 7) for h in (7, 12, 18)]
    t = tables(
        spark, checkin=_checkins(rows),
        member=[{"member_id": 1, "membership_id": 1, "member_type_id": 1, "first_name": "A", "last_name": "B",
                 "dob": dt.date(1980, 1, 1), "join_date": dt.date(2020, 1, 1), "active": True}],
        enrolment=[{"enrolment_id": 1, "member_id": 1, "program_id": 4, "program_name": "P", "enrolled_ts": dt.datetime(2026, 1, 1)}],
    )
    got = [(r["member_id"], r["visits"], r["program_id"]) for r in partners.reimbursement_qualification_report(spark, None, "2026-05-01", tables=t).collect()]
    assert got == [(1, 8, 4)]


def test_product_balance_without_charges_gives_one_row(spark):
    # Made-up account: no charges in the window, nothing owed on dues, 35 owed on products.
    t = tables(
        spark, club=CLUB, product=PRODUCT, tran=[], tran_item=[], drawer=[],
        membership=[{"membership_id": 1, "club_id": 1, "type_id": 1, "status_id": 2, "advisor_id": 9, "created_ts": DAY,
                     "activation_ts": DAY, "dues_price": D("50"), "dues_balance": D("0"), "product_balance": D("35"),
                     "modified_utc_ts": DAY}],
    )
    rows = [(r["category"], r["item_id"], r["amount"]) for r in receivables.open_item_allocation(spark, None, DAY, tables=t).collect()]
    assert rows == [("products", None, D("35"))]


MEMBERSHIP = [{"membership_id": 1, "club_id": 1, "type_id": 1, "status_id": 2, "advisor_id": 9,
               "created_ts": dt.datetime(2026, 3, 1), "activation_ts": dt.datetime(2026, 3, 1), "dues_price": D("50"),
               "dues_balance": D("0"), "product_balance": D("0"), "modified_utc_ts": DAY}]


def _sale(tran_id, when, items, tran_type=3):
    tran = {"tran_id": tran_id, "club_id": 1, "membership_id": 1, "member_id": 11, "drawer_activity_id": 5,
            "tran_type_id": tran_type, "reason_id": 1, "employee_id": 3, "post_ts": when, "post_utc_ts": when,
            "modified_utc_ts": when, "payment_type_id": 4, "amount": sum(i["amount"] for i in items)}
    return tran, [{**i, "tran_id": tran_id, "tax": D("0")} for i in items]


def test_commission_shares_and_the_advisor_rule(spark):
    fee = dict(PRODUCT[0], product_id=8, category="enrollment_fee", gl_account="4020-0")
    t1, i1 = _sale(1, dt.datetime(2026, 3, 10), [{"item_id": 1, "product_id": 7, "quantity": 1, "amount": D("100"),
                                                  "commission_employee_ids": [21, 22, 23, 22]}])
    t2, i2 = _sale(2, dt.datetime(2026, 3, 3), [{"item_id": 2, "product_id": 8, "quantity": 1, "amount": D("60"),
                                                 "commission_employee_ids": [21, 22]}])
    t = tables(spark, club=CLUB, product=PRODUCT + [fee], tran=[t1, t2], tran_item=i1 + i2, membership=MEMBERSHIP)
    got = sorted((r["item_id"], r["employee_id"], r["share"], r["quantity_share"])
                 for r in revenue.commission_split(spark, None, "2026-01-01", "2026-07-01", tables=t).collect())
    third = D("33.3333")
    q = D("0.3333")
    assert got == [(1, 21, third, q), (1, 22, third, q), (1, 23, third, q), (2, 9, D("60"), D("1"))]


def test_deferred_recognition_over_four_months(spark):
    deferred = dict(PRODUCT[0], product_id=9, category="package", gl_account="2410-0", is_package=True, recognition_months=4)
    tr, it = _sale(1, dt.datetime(2026, 3, 15), [{"item_id": 1, "product_id": 9, "quantity": 1, "amount": D("1000")}])
    t = tables(spark, club=CLUB, product=PRODUCT + [deferred], tran=[tr], tran_item=it, membership=MEMBERSHIP)
    by_month = {}
    for month in ("2026-02-01", "2026-03-01", "2026-04-01", "2026-06-01", "2026-07-01"):
        rows = revenue.deferred_revenue_allocation(spark, None, month, tables=t).collect()
        by_month[month] = [(r["recognised"], r["current_sales"], r["prior_sales_recognised"]) for r in rows]
    assert by_month["2026-02-01"] == []
    assert by_month["2026-03-01"] == [(D("250"), D("1000"), D("0"))]
    assert by_month["2026-04-01"] == [(D("250"), D("0"), D("250"))]
    assert by_month["2026-06-01"] == [(D("250"), D("0"), D("250"))]
    assert by_month["2026-07-01"] == []
    journal = {(r["gl_account"], r["debit"], r["credit"]) for r in revenue.deferred_revenue_journal(spark, None, "2026-04-01", tables=t).collect()}
    assert journal == {("2410-0", D("250"), D("0")), ("4410-0", D("0"), D("250"))}


def test_junior_proration(spark):
    from turnstile.plans import billing

    junior = dict(PRODUCT[0], product_id=6, category="junior_dues", list_price=D("31.00"), tax_pct=D("0.0700"))
    member = [{"member_id": 11, "membership_id": 1, "member_type_id": 4, "first_name": "A", "last_name": "B",
               "join_date": dt.date(2025, 5, 20), "active": True}]
    t = tables(spark, club=CLUB, product=PRODUCT + [junior], member=member, membership=MEMBERSHIP)
    row = billing.junior_dues_proration(spark, None, "2025-05-01", tables=t).collect()
    # May has 31 days; joining on the 20th leaves 12 days including the join day.
    assert [(r["prorated"], r["tax"]) for r in row] == [(D("12.0000"), D("0.8400"))]
