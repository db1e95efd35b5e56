"""Loads: reruns change nothing, incremental runs equal full rebuilds, feeds never write a row twice."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from turnstile import loads
from turnstile.functions.dates import ts_lit
from turnstile.plans import partners, receivables
from turnstile.sources.tables import Tables
from turnstile.streaming import checkin_stream


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_revenue_summary_rerun_is_identical_and_keeps_seven_months(spark, medium_dir, scratch):
    first = loads.revenue_summary_load(spark, medium_dir, scratch, "2026-06-01")
    second = loads.revenue_summary_load(spark, medium_dir, scratch, "2026-06-01")
    a, b = spark.read.parquet(first), spark.read.parquet(second)
    assert first != second
    assert _rows(a.select(*sorted(a.columns))) == _rows(b.select(*sorted(b.columns)))
    months = sorted(r[0] for r in a.select("post_month").distinct().collect())
    assert months[0] >= dt.date(2025, 12, 1) and months[-1] <= dt.date(2026, 5, 1) and len(months) <= 7


def test_daily_product_revenue_upsert_equals_full_rebuild(spark, medium_dir, scratch):
    earlier = loads.daily_product_revenue_load(spark, medium_dir, scratch, "2026-05-28")
    later = loads.daily_product_revenue_load(spark, medium_dir, scratch, "2026-06-01", earlier, "2026-05-28")
    full = loads.daily_product_revenue_load_query(spark, medium_dir, "2026-06-01")
    got = spark.read.parquet(later)
    assert _rows(got.select(*full.columns)) == _rows(full)


def test_commission_incremental_equals_full_rebuild_after_late_voids(spark, medium_dir):
    t = Tables(spark, medium_dir)
    first_as_of, second_as_of = "2026-03-01", "2026-06-01"
    previous, cursor = loads.commission_sales_delta(spark, medium_dir, None, first_as_of)
    previous = spark.createDataFrame(previous.collect(), previous.schema)
    # Void some early sales after the first run, as a late edit in the feed would.
    late = dt.datetime(2026, 5, 20)
    victims = (
        t.tran.where((F.col("tran_type_id") == 3) & (F.col("post_ts") < ts_lit(dt.datetime(2026, 1, 1))))
        .select("tran_id").orderBy("tran_id").limit(25)
    )
    victim_ids = [r[0] for r in victims.collect()]
    edited = t.tran.withColumn(
        "tran_voided_id", F.when(F.col("tran_id").isin(victim_ids), F.col("tran_id")).otherwise(F.col("tran_voided_id"))
    ).withColumn(
        "modified_utc_ts", F.when(F.col("tran_id").isin(victim_ids), ts_lit(late)).otherwise(F.col("modified_utc_ts"))
    )
    frames = {"tran": edited}
    incremental, new_cursor = loads.commission_sales_delta(
        spark, medium_dir, previous, second_as_of, cursor, tables=Tables(spark, medium_dir, frames)
    )
    full, _ = loads.commission_sales_delta(spark, medium_dir, None, second_as_of, tables=Tables(spark, medium_dir, frames))
    assert _rows(incremental) == _rows(full)
    assert new_cursor >= cursor
    assert incremental.where(F.col("tran_id").isin(victim_ids)).count() == 0


def test_membership_sync_follows_the_source(spark, medium_dir):
    t = Tables(spark, medium_dir)
    cursor = dt.datetime(2026, 3, 1)
    snapshot = t.membership.where(F.col("modified_utc_ts") < ts_lit(cursor)).select(
        "membership_id", "club_id", "status_id", "modified_utc_ts", F.lit(False).alias("needs_geocode")
    )
    rows, next_cursor = loads.membership_change_sync(t.membership, snapshot, cursor)
    src = {r["membership_id"]: r for r in t.membership.collect()}
    got = {r["membership_id"]: r for r in rows.collect()}
    assert set(got) == {k for k, r in src.items() if r["status_id"] != 1}
    for k, r in got.items():
        assert r["needs_geocode"] == (src[k]["modified_utc_ts"] >= cursor)
    applied = [src[k]["modified_utc_ts"] for k, r in got.items() if r["needs_geocode"]]
    assert next_cursor == max(applied) - dt.timedelta(days=1)


def test_open_item_load_validates(spark, medium_dir, scratch):
    path, report = loads.open_item_load(spark, medium_dir, scratch, "2026-06-01T00:00:00")
    assert report.count() == 0
    assert spark.read.parquet(path).count() == receivables.open_item_allocation(spark, medium_dir).count()


def _split_feed(src_dir, feed_dir, parts):
    table = pq.read_table(os.path.join(src_dir, "checkin.parquet"))
    os.makedirs(feed_dir, exist_ok=True)
    n = table.num_rows
    step = (n + parts - 1) // parts
    names = []
    for i in range(parts):
        name = os.path.join(feed_dir, f"checkin-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def test_checkin_ingest_quarantines_and_never_writes_twice(spark, odd_dir, scratch):
    feed = os.path.join(scratch, "feed")
    _split_feed(odd_dir, feed, 3)
    clean, quarantine, checkpoint = (os.path.join(scratch, x) for x in ("clean", "quarantine", "checkpoint"))
    # Made-up bad rows for the test: an unknown member, a check-out before the
    # check-in, and a check-in dated after its arrival in the feed.
    sample = pq.read_table(os.path.join(feed, "checkin-000.parquet")).slice(0, 3).to_pylist()
    sample[0].update(checkin_id=-1, member_id=-999)
    sample[1].update(checkin_id=-2, checkout_ts=sample[1]["checkin_ts"] - dt.timedelta(hours=1))
    sample[2].update(checkin_id=-3, checkin_ts=sample[2]["loaded_utc_ts"] + dt.timedelta(days=3))
    schema = pq.read_schema(os.path.join(feed, "checkin-000.parquet"))
    pq.write_table(pa.Table.from_pylist(sample, schema=schema), os.path.join(feed, "checkin-bad.parquet"))
    loads.checkin_ingest(spark, feed, odd_dir, clean, quarantine, checkpoint)
    # A replayed file (same rows under a new name) and a plain rerun add nothing.
    pq.write_table(pq.read_table(os.path.join(feed, "checkin-000.parquet")), os.path.join(feed, "checkin-replay.parquet"))
    loads.checkin_ingest(spark, feed, odd_dir, clean, quarantine, checkpoint)
    loads.checkin_ingest(spark, feed, odd_dir, clean, quarantine, os.path.join(scratch, "checkpoint-new"))
    published = spark.read.parquet(clean)
    assert published.count() == published.select("checkin_id").distinct().count()
    expected = loads.checkin_ingest_query(spark, odd_dir)
    assert published.count() == expected.count()
    bad = sorted((r["checkin_id"], r["reason"]) for r in spark.read.parquet(quarantine).collect())
    assert bad == [(-3, "time_out_of_range"), (-2, "checkout_before_checkin"), (-1, "unknown_member")]


def test_stream_restart_counts_each_visit_once(spark, medium_dir, scratch):
    feed = os.path.join(scratch, "feed")
    names = _split_feed(medium_dir, feed, 4)
    held = names[-1] + ".hold"
    os.rename(names[-1], held)
    out, checkpoint = os.path.join(scratch, "updates"), os.path.join(scratch, "checkpoint")
    checkin_stream.start_club_day_stream(spark, feed, out, checkpoint, max_files_per_trigger=1).awaitTermination()
    os.rename(held, names[-1])
    pq.write_table(pq.read_table(names[0]), os.path.join(feed, "checkin-replayed.parquet"))
    query = checkin_stream.start_club_day_stream(spark, feed, out, checkpoint, max_files_per_trigger=1)
    query.awaitTermination()
    got = checkin_stream.club_day_totals(spark, out)
    ch = Tables(spark, medium_dir).checkin
    expected = ch.groupBy("club_id", F.to_date("checkin_ts").alias("visit_date")).agg(
        F.countDistinct("checkin_id").alias("visits"), F.countDistinct("member_id").alias("visitors")
    )
    assert _rows(got.select(*expected.columns)) == _rows(expected)
    last = checkin_stream.last_batch_id(query)
    assert last >= 3
    state = checkin_stream.compact_club_day_state(spark, out, os.path.join(scratch, "state"), 1)
    assert _rows(checkin_stream.club_day_totals(spark, out, state, last).select(*expected.columns)) == _rows(expected)
    state = checkin_stream.compact_club_day_state(spark, out, os.path.join(scratch, "state"), last, state)
    assert _rows(checkin_stream.club_day_totals(spark, out, state, last).select(*expected.columns)) == _rows(expected)


def test_reimbursement_export_numbers_after_the_maximum(spark, medium_dir, scratch):
    first, _ = loads.reimbursement_qualification_export(spark, medium_dir, scratch, "2026-04-01")
    second, file_path = loads.reimbursement_qualification_export(spark, medium_dir, scratch, "2026-05-01", first)
    table = spark.read.parquet(second)
    ids = sorted(r[0] for r in table.select("export_id").collect())
    assert ids == list(range(1, len(ids) + 1))
    for month in ("2026-04-01", "2026-05-01"):
        rows = sorted((r["export_id"], r["membership_id"]) for r in table.where(F.col("month") == F.lit(dt.date.fromisoformat(month))).collect())
        assert [m for _, m in rows] == sorted(m for _, m in rows)
    may = partners.reimbursement_qualification_report(spark, medium_dir, "2026-05-01").count()
    assert spark.read.option("header", True).option("sep", "|").csv(file_path).count() == may


def test_side_outputs_add_up(spark, medium_dir, scratch):
    detail, totals = loads.collections_call_list_load(spark, medium_dir, scratch)
    d, s = spark.read.parquet(detail), spark.read.parquet(totals)
    assert d.count() == s.agg(F.sum("accounts")).first()[0]
    assert d.agg(F.sum("balance")).first()[0] == s.agg(F.sum("balance")).first()[0]
    mailing, counts = loads.subscription_mailing_list_load(spark, medium_dir, scratch)
    assert spark.read.parquet(mailing).count() == spark.read.parquet(counts).agg(F.sum("members")).first()[0]
    ticks, average = loads.occupancy_load(spark, medium_dir, scratch, "2026-06-15", "2026-06-15T18:00:00")
    assert spark.read.parquet(average).count() == spark.read.parquet(ticks).select("club_id").distinct().count()


def test_feed_check_fails_above_the_threshold(spark, odd_dir, scratch):
    import pytest

    out, share = loads.transaction_feed_check_load(spark, odd_dir, scratch, max_violation_share=1.0)
    assert spark.read.parquet(out).count() >= 0 and 0.0 <= share <= 1.0
    if share > 0:
        with pytest.raises(loads.FeedRejected):
            loads.transaction_feed_check_load(spark, odd_dir, scratch, max_violation_share=share / 2)


def _same(a, b):
    cols = sorted(b.columns)
    return _rows(a.select(*cols)) == _rows(b.select(*cols))


def test_published_snapshots_read_back_equal_to_their_reports(spark, medium_dir, scratch):
    from turnstile.plans import billing, membership, revenue

    path = loads.delinquency_snapshot_load(spark, medium_dir, scratch, "2026-05-31T23:59:59")
    assert _same(spark.read.parquet(path).drop("month_end"), loads.delinquency_snapshot_load_query(spark, medium_dir))
    path = loads.daily_sales_summary_load(spark, medium_dir, scratch)
    assert _same(spark.read.parquet(path), membership.daily_sales_summary(spark, medium_dir))
    path = loads.program_participation_load(spark, medium_dir, scratch)
    assert _same(spark.read.parquet(path), partners.program_participation_report(spark, medium_dir))
    path, count = loads.gl_posting_detail_load(spark, medium_dir, scratch)
    assert count == revenue.gl_posting_detail(spark, medium_dir).count()


def test_delimited_extracts_are_ordered_with_a_header(spark, medium_dir, scratch):
    from turnstile.plans import billing, revenue

    path = loads.gl_journal_export(spark, medium_dir, scratch)
    text = spark.read.option("header", True).option("inferSchema", False).csv(path)
    assert text.columns == ["gl_club_id", "gl_account", "currency", "debit", "credit"]
    assert text.count() == revenue.gl_journal(spark, medium_dir).count()
    path = loads.draft_summary_export(spark, medium_dir, scratch)
    lines = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name)) as fh:
                lines.extend(fh.read().splitlines()[1:])
    keys = [(row.split(",")[0], int(row.split(",")[1]), int(row.split(",")[2])) for row in lines]
    assert keys == sorted(keys) and len(keys) == billing.draft_summary(spark, medium_dir).count()


def test_membership_sync_load_writes_a_new_snapshot(spark, medium_dir, scratch):
    t = Tables(spark, medium_dir)
    cursor = dt.datetime(2026, 3, 1)
    first = os.path.join(scratch, "sync0")
    t.membership.where(F.col("modified_utc_ts") < ts_lit(cursor)).select(
        "membership_id", "club_id", "status_id", "modified_utc_ts", F.lit(False).alias("needs_geocode")
    ).write.parquet(first)
    path, next_cursor = loads.membership_change_sync_load(spark, medium_dir, scratch, first, cursor)
    assert path != first and next_cursor < dt.datetime(2027, 1, 1)
    again, _ = loads.membership_change_sync_load(spark, medium_dir, scratch, path, next_cursor)
    assert spark.read.parquet(again).count() == spark.read.parquet(path).count()


def test_revenue_report_from_the_stored_fact_equals_the_live_one(spark, medium_dir, scratch):
    from turnstile.plans import revenue

    fact = loads.revenue_summary_load(spark, medium_dir, scratch, "2026-06-01")
    kwargs = dict(club_ids=None, department_ids=None, start="2026-02-10", end="2026-05-20")
    stored = revenue.revenue_report(spark, medium_dir, fact_path=fact, fact_as_of="2026-06-01", **kwargs)
    live = revenue.revenue_report(spark, medium_dir, **kwargs)
    assert stored.count() > 0 and _rows(stored) == _rows(live)
    assert "post_month" in stored._jdf.queryExecution().executedPlan().toString()
    outside = revenue.revenue_report(spark, medium_dir, fact_path=fact, fact_as_of="2026-06-01", club_ids=None, department_ids=None, start="2025-01-01", end="2025-03-01")
    assert _rows(outside) == _rows(revenue.revenue_report(spark, medium_dir, start="2025-01-01", end="2025-03-01"))


def test_numbering_is_consecutive_in_key_order_across_partitions(spark):
    import random

    keys = list(range(1000))
    random.Random(2).shuffle(keys)
    df = spark.createDataFrame([(k, f"row {k}") for k in keys], "membership_id long, v string").repartition(7)
    got = sorted((r["export_id"], r["membership_id"]) for r in loads.number_after(df, 41, ["membership_id"]).collect())
    assert got == [(42 + k, k) for k in range(1000)]


def test_daily_product_revenue_rerun_changes_nothing(spark, medium_dir, scratch):
    first = loads.daily_product_revenue_load(spark, medium_dir, scratch, "2026-06-01")
    again = loads.daily_product_revenue_load(spark, medium_dir, scratch, "2026-06-01", first, "2026-06-01")
    a, b = spark.read.parquet(first), spark.read.parquet(again)
    assert _rows(a.select(*sorted(a.columns))) == _rows(b.select(*sorted(b.columns)))


def test_reports_read_the_same_from_catalog_views(spark, small_dir):
    from turnstile.plans import receivables, revenue
    from turnstile.sources.tables import SCHEMAS

    for name in SCHEMAS:
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).createOrReplaceTempView(name)
    catalog = Tables.from_catalog(spark)
    for report in (receivables.delinquent_aging, revenue.gl_journal):
        assert _rows(report(spark, None, tables=catalog)) == _rows(report(spark, small_dir))
