"""Month-end closing and the watch on ended accounts, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from turnstile import loads
from turnstile.plans import closing
from turnstile.sources.publish import current_snapshots, read_current
from turnstile.sources.tables import Tables
from turnstile.streaming import access_watch
from tests.test_worked_examples import CLUB, MEMBERSHIP, PRODUCT, _sale, frame, tables

MAY = dt.datetime(2026, 5, 10)
NORTH_CAD = dict(CLUB[0], club_id=2, gl_club_id=102, currency="CAD", plan_usd_rate=D("0.73"))
DRAWER = [{"drawer_activity_id": n, "drawer_id": 1, "club_id": 1, "open_ts": MAY, "status_id": status} for n, status in ((5, 3), (6, 1))]
RATES = "month date, from_currency string, to_currency string, rate decimal(14,4)"
SCHEDULES = "product_id long, club_id long, month_offset int, ratio decimal(12,9)"


def _sales(*sales):
    """Transactions and items of ``(club, drawer, product, quantity, amount, discount)``, numbered from 1."""
    trans, items = [], []
    for n, (club, drawer, product, quantity, amount, discount) in enumerate(sales, 1):
        item = {"item_id": n, "product_id": product, "quantity": quantity, "amount": D(amount), "discount": discount and D(discount)}
        tran, rows = _sale(n, MAY, [item])
        trans.append({**tran, "club_id": club, "drawer_activity_id": drawer})
        items += rows
    return {"tran": trans, "tran_item": items}


def _close_tables(spark, *sales):
    return tables(spark, club=CLUB + [NORTH_CAD], product=PRODUCT, drawer=DRAWER, membership=MEMBERSHIP, **_sales(*sales))


def test_close_explains_revenue_by_ledger_and_open_drawers(spark, scratch):
    t = _close_tables(
        spark, (1, 5, 7, 1, "100", "10"), (1, 6, 7, 1, "30", None), (2, 99, 7, 1, "5", None),  # drawer 99 is missing
        (1, 5, 404, 1, "7", None), (77, 5, 7, 1, "8", None),  # an unknown product and an unknown club
    )
    paths = loads.month_end_load(spark, None, scratch, "2026-05-01", tables=t)
    control = {r[0]: tuple(r)[1:] for r in read_current(spark, scratch, "month_end_control").collect()}
    assert control == {1: (D(130), D(100), D(30), D(0)), 2: (D(5), D(0), D(5), D(0))}
    unknown = {(r["item_id"], r["unknown_product"], r["unknown_club"]) for r in read_current(spark, scratch, "month_end_unknown_items").collect()}
    assert unknown == {(4, True, False), (5, False, True)}
    assert read_current(spark, scratch, "month_end_differences").count() == 0
    lines = spark.read.option("header", True).csv(paths["gl_journal_file"]).count()
    assert lines == read_current(spark, scratch, "gl_journal").count() > 0


def test_close_reports_a_ledger_line_that_got_lost(spark):
    t = _close_tables(spark, (1, 5, 7, 1, "100", None), (1, 5, 7, 1, "40", None))
    fact = closing.revenue_items(t).select("item_id", "tran_id", "posting_club_id", "product_id", "amount")
    lines = closing.gl_posting_lines(t, "2026-05-01").where("item_id = 1")
    assert [r["difference"] for r in closing.control_totals(t, fact, lines, "2026-05-01").collect()] == [D(40)]


def test_closing_a_month_again_replaces_that_month_alone(spark, small_dir, scratch):
    loads.month_end_load(spark, small_dir, scratch, "2026-04-01")
    loads.month_end_load(spark, small_dir, scratch, "2026-05-01")
    names = ("closed_revenue", "gl_posting_detail", "gl_journal", "deferred_revenue_allocation", "delinquency_snapshot", "month_end_control")
    before = {name: (current_snapshots(spark, scratch, name), sorted(map(str, read_current(spark, scratch, name).collect()))) for name in names}
    loads.month_end_load(spark, small_dir, scratch, "2026-04-01")
    for name, (folders, rows) in before.items():
        now = current_snapshots(spark, scratch, name)
        assert now["202605"] == folders["202605"] and now["202604"] != folders["202604"]
        assert sorted(map(str, read_current(spark, scratch, name).collect())) == rows


def test_ledger_in_the_common_currency_or_dollars(spark):
    t = _close_tables(spark, (1, 5, 7, 1, "100", None), (2, 5, 7, 1, "10.01", "1"))
    month = dt.date(2026, 5, 1)
    same = [(month, c, c, D(1)) for c in ("USD", "CAD")]
    rates = spark.createDataFrame([*same, (month, "CAD", "USD", D("0.7355")), (dt.date(2026, 4, 1), "CAD", "USD", D("9"))], RATES)

    def ledger(clubs, rates=rates):
        rows = closing.ledger_in_reporting_currency(spark, None, rates, "2026-05-01", clubs, tables=t).collect()
        return {(r["posting_club_id"], r["line_type"]): (r["reporting_currency"], r["local"], r["reporting"], r["usd"]) for r in rows}

    gross, discount = D("8.0979"), D("-0.7355")  # 11.01 * 0.7355 = 8.097855
    assert ledger(None) == {
        (1, "gross"): ("USD", D(100), D(100), D(100)),
        (2, "gross"): ("USD", D("11.01"), gross, gross), (2, "discount"): ("USD", D(-1), discount, discount),
    }
    assert ledger([2]) == {(2, "gross"): ("CAD", D("11.01"), D("11.01"), gross), (2, "discount"): ("CAD", D(-1), D(-1), discount)}
    without = spark.createDataFrame(same, RATES)
    assert set(ledger(None, without)) == {(1, "gross")}
    left_out = closing.ledger_lines_without_rate(spark, None, without, "2026-05-01", tables=t).collect()
    assert sorted((r["item_id"], r["line_type"]) for r in left_out) == [(2, "discount"), (2, "gross")]


def test_a_clubs_own_schedule_replaces_the_general_one(spark, scratch):
    packages = [dict(PRODUCT[0], product_id=n, is_package=True, recognition_months=3) for n in (8, 9)]
    sales = _sales(
        (1, 5, 8, 2, "100", "10"), (1, 5, 8, 3, "-50", None), (2, 5, 8, 1, "10", None), (1, 5, 9, 1, "20", None), (1, 5, 7, 1, "99", None)
    )
    t = tables(spark, club=CLUB + [NORTH_CAD], product=PRODUCT + packages, membership=MEMBERSHIP, **sales)
    schedules = spark.createDataFrame([(8, None, 0, D("0.75")), (8, None, 2, D("0.25")), (8, 2, 1, D(1))], SCHEDULES)
    loads.scheduled_recognition_load(spark, None, schedules, scratch, "2026-05-01", tables=t)
    loads.scheduled_recognition_load(spark, None, schedules, scratch, "2026-05-01", tables=t)
    got = {tuple(r[c] for c in ("posting_club_id", "product_id", "revenue_month", "amount", "quantity", "discount"))
           for r in read_current(spark, scratch, "scheduled_recognition").collect()}
    month = lambda number: dt.date(2026, number, 1)
    assert got == {
        (1, 8, month(5), D("37.5"), D("-0.75"), D("7.5")), (1, 8, month(7), D("12.5"), D("-0.25"), D("2.5")),
        (2, 8, month(6), D(10), D(1), D(0)), (1, 9, month(5), D(20), D(1), D(0)),
    }


def test_access_watch_goes_on_after_a_restart(spark, scratch):
    people = [{"member_id": n, "membership_id": account} for n, account in ((11, 1), (12, 2), (13, 3), (14, 404))]
    accounts = [dict(MEMBERSHIP[0], membership_id=n, expiration_ts=end) for n, end in ((1, MAY), (2, None), (3, None))]
    path, feed, out, checkpoint = (os.path.join(scratch, name) for name in ("tables", "feed", "flagged", "checkpoint"))

    def visits(*rows):
        made = [{"checkin_id": i, "member_id": m, "club_id": 1, "checkin_ts": MAY + dt.timedelta(hours=h)} for i, m, h in rows]
        frame(spark, "checkin", made).coalesce(1).write.mode("append").parquet(feed)

    def watch():
        access_watch.start_access_watch(spark, path, feed, out, checkpoint).awaitTermination()
        rows = access_watch.flagged_checkins(spark, out).collect()
        assert all(r["since"] == MAY and r["membership_id"] in (1, 3) for r in rows)
        return sorted(r["checkin_id"] for r in rows)

    frame(spark, "member", people).write.parquet(f"{path}/member.parquet")
    frame(spark, "membership", accounts).write.parquet(f"{path}/membership.parquet")
    # Before, at and after the end; an open account, one without a row and an unknown member.
    visits((1, 11, -1), (2, 11, 0), (3, 11, 5), (4, 12, 5), (5, 14, 5), (6, 99, 5))
    assert watch() == [2, 3]
    # A replayed check-in, a late one, and one of an account that has only just been recorded.
    frame(spark, "member", [{"member_id": 15, "membership_id": 1}]).write.mode("append").parquet(f"{path}/member.parquet")
    visits((3, 11, 5), (7, 11, 1), (8, 15, 9))
    assert watch() == [2, 3, 7, 8]
    # As if the last batch had stopped before it was recorded as done: it runs again.
    for name in ("1", ".1.crc"):
        os.remove(os.path.join(checkpoint, "commits", name))
    assert watch() == [2, 3, 7, 8]
    assert spark.read.parquet(f"{out}/batch_id=1").count() == 6


def test_access_watch_of_a_table_without_late_visits(spark, small_dir):
    t = Tables(spark, small_dir)
    late = access_watch.after_termination(t.checkins, t).count()
    assert access_watch.checkins_without_access(spark, small_dir).count() == late
