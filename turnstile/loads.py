"""Batch loads that publish summary tables and extracts.

Each load computes its rows with the report code in ``turnstile.plans`` and
publishes them with ``turnstile.sources.publish``: a complete new snapshot per
run, never an in-place rewrite. Incremental loads take the previous snapshot
(or its path) and cursor and return the new ones, so an orchestrator can chain
runs and restart a failed run from the last snapshot that was written.

The ``*_query`` functions return the rows a load would publish, without
writing, for ad-hoc use and checks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile import codes
from turnstile.functions.dates import month_bounds, to_date, to_datetime, ts_lit
from turnstile.functions.money import money
from turnstile.plans import billing, closing, membership, partners, receivables, revenue, usage
from turnstile.session import new_output_path, work_dir
from turnstile.sources.publish import current_snapshots, publish, read_current, write_delimited
from turnstile.sources.tables import SCHEMAS, Tables

COMMISSION_REBUILD_DAYS = 40
PRODUCT_REVENUE_UPSERT_DAYS = 3

# --------------------------------------------------------------------------- revenue fact


def revenue_summary_load_query(spark: SparkSession, path: str, as_of=revenue.AS_OF, *, tables=None) -> DataFrame:
    """The revenue fact of the open month and the six before it."""
    return revenue.revenue_summary(spark, path, as_of, tables=tables)


def revenue_summary_load(spark: SparkSession, path: str, root: str, as_of=revenue.AS_OF, *, tables=None) -> str:
    """Publish the seven-month revenue fact, partitioned by ``post_month``.

    The whole seven-month window is recomputed from the source on every run,
    so the open month is replaced, months older than seven fall out of the
    new snapshot and a rerun with the same ``as_of`` gives the same rows.
    """
    fact = revenue_summary_load_query(spark, path, as_of, tables=tables)
    return publish(fact, root, "revenue_summary", partition_by=["post_month"])


def month_revenue_load(spark: SparkSession, path: str, root: str, month=revenue.MONTH, known_at=None, *, tables=None) -> str:
    """Publish a month's revenue items, as they stand or as they stood at ``known_at``, as the month's newest version.

    Earlier versions stay in their own folders. ``read_current`` gives readers
    only the newest of each month.
    """
    items = revenue.month_revenue(Tables.of(spark, path, tables), month, known_at)
    return publish(items, root, "month_revenue", f"{to_date(month):%Y%m}")


def revenue_restatement(
    spark: SparkSession, path: str, month=revenue.MONTH, closed_at=revenue.AS_OF, root: str | None = None, *, tables=None
) -> DataFrame:
    """Publish a month's revenue at its close, restate it with later voids and entries, and compare both per club.

    Both versions are written under ``root``, by default a new folder in the
    session's working folder; a rerun adds another version with the same totals.
    """
    root = root or new_output_path(spark, "revenue_restatement")
    t = Tables.of(spark, path, tables)
    published = month_revenue_load(spark, path, root, month, closed_at, tables=t)
    restated = month_revenue_load(spark, path, root, month, tables=t)
    return revenue.restated_revenue(spark.read.parquet(published), spark.read.parquet(restated))


# --------------------------------------------------------------------------- ledger


def gl_posting_detail_load_query(spark: SparkSession, path: str, month=revenue.MONTH, *, tables=None) -> DataFrame:
    """A month's ledger lines from closed drawers: a gross line per item and a contra line per discount."""
    return revenue.gl_posting_detail(spark, path, month, tables=tables)


def gl_posting_detail_load(spark: SparkSession, path: str, root: str, month=revenue.MONTH, *, tables=None) -> tuple[str, int]:
    """Publish a month's ledger lines as that month's snapshot; return its path and row count.

    The count is read back from the written files' metadata, so it is the
    number of rows actually published.
    """
    lines = gl_posting_detail_load_query(spark, path, month, tables=tables)
    out = publish(lines, root, "gl_posting_detail", f"{to_date(month):%Y%m}")
    return out, spark.read.parquet(out).count()


def gl_journal_export(spark: SparkSession, path: str, root: str, month=revenue.MONTH, *, tables=None) -> str:
    """Write the month's journal as a delimited file with a header, ordered by club and account."""
    journal = revenue.gl_journal(spark, path, month, tables=tables)
    return write_delimited(journal, root, f"gl_journal-{to_date(month):%Y%m}", ["gl_club_id", "gl_account", "currency"])


# --------------------------------------------------------------------------- month end


def month_end_load(spark: SparkSession, path: str, root: str, month=revenue.MONTH, *, tables=None) -> dict[str, str]:
    """Close a month: publish its five results and the control lists, and return each one's path by table name.

    The results are the month's revenue items, ledger lines, journal, deferred
    revenue and open receivables; the journal is also written as a delimited
    file. ``month_end_control`` has the totals per club,
    ``month_end_differences`` the clubs whose revenue and ledger disagree, and
    ``month_end_unknown_items`` the items left out of the totals. Everything is
    published by month, so a rerun replaces this month alone. The running
    seven-month fact (``revenue_summary_load``) isn't touched: closing an older
    month again must not take it back.
    """
    t = Tables.of(spark, path, tables)
    start, end = month_bounds(month)
    period = f"{start:%Y%m}"
    out = {}

    def write(table: str, rows: DataFrame) -> DataFrame:
        out[table] = publish(rows, root, table, period)
        return spark.read.parquet(out[table])

    fact = write("closed_revenue", revenue.revenue_fact(t, start, end))
    out["gl_posting_detail"], _ = gl_posting_detail_load(spark, path, root, month, tables=t)
    lines = spark.read.parquet(out["gl_posting_detail"])
    journal = write("gl_journal", revenue.journal_from_lines(lines))
    out["gl_journal_file"] = write_delimited(journal, root, f"gl_journal_file-{period}", ["gl_club_id", "gl_account", "currency"])
    deferred = revenue.deferred_revenue_allocation(spark, path, month, tables=t)
    write("deferred_revenue_allocation", deferred.withColumn("month", F.lit(start.date())))
    out["delinquency_snapshot"] = delinquency_snapshot_load(spark, path, root, end - dt.timedelta(seconds=1), tables=t)
    control = write("month_end_control", closing.control_totals(t, fact, lines, month))
    write("month_end_differences", control.where(F.col("difference") != 0))
    write("month_end_unknown_items", closing.unknown_items(t, fact))
    return out


def month_end_close(spark: SparkSession, path: str, month=revenue.MONTH, root: str | None = None, *, tables=None) -> DataFrame:
    """Close a month and return its control totals per club; ``root`` is by default a new folder in the working folder."""
    root = root or new_output_path(spark, "month_end_close")
    return spark.read.parquet(month_end_load(spark, path, root, month, tables=tables)["month_end_control"])


def scheduled_recognition_load(
    spark: SparkSession, path: str, schedules: DataFrame, root: str, month=revenue.MONTH, *, tables=None
) -> str:
    """Publish how a month's package sales are earned over the coming months; a rerun replaces this sale month alone."""
    rows = closing.scheduled_revenue_recognition(spark, path, schedules, month, tables=tables)
    sale_month = month_bounds(month)[0].date()
    return publish(rows.withColumn("sale_month", F.lit(sale_month)), root, "scheduled_recognition", f"{sale_month:%Y%m}")


# --------------------------------------------------------------------------- commissions


def commission_rows(t: Tables, trans: DataFrame) -> DataFrame:
    """Commission rows of the given transactions: one per item and distinct employee."""
    sales = trans.where(F.col("tran_voided_id").isNull() & F.col("tran_type_id").isin(codes.SALE, codes.REFUND))
    items = t.tran_item.select("item_id", "tran_id", "product_id", "quantity", "amount", "commission_employee_ids")
    staff = F.array_distinct(F.filter("commission_employee_ids", lambda x: x.isNotNull()))
    split = (
        sales.select("tran_id", "post_ts")
        .join(items, "tran_id")
        .withColumn("_staff", staff)
        .where(F.size("_staff") > 0)
        .withColumn("_k", F.size("_staff"))
    )
    return split.select(
        "item_id", F.explode("_staff").alias("employee_id"), "tran_id", "product_id", "post_ts",
        money(F.col("amount") / F.col("_k")).alias("share"),
        money(F.col("quantity").cast("decimal(19,4)") / F.col("_k")).alias("quantity_share"),
    )


COMMISSION_COLUMNS = ["item_id", "employee_id", "tran_id", "product_id", "post_ts", "share", "quantity_share"]


def commission_sales_delta(
    spark: SparkSession, path: str, previous: DataFrame | None, as_of, cursor=None, *, tables=None
) -> tuple[DataFrame, dt.datetime | None]:
    """The commission table after one incremental run, and the new cursor.

    Transactions modified after ``cursor`` (new, edited or voided since the
    previous run) and everything posted in the trailing 40 days are rebuilt;
    previous rows of those transactions are replaced, so items voided later
    disappear. Other previous rows are kept as they are. With no previous rows
    this is a full build.

    The new cursor is the newest modification read, but never later than a
    day before ``as_of``: sales posted at or after ``as_of`` are not read in
    this run, and their modification time (UTC, at least their local post
    time less the zone offset) is then still after the cursor next time.
    """
    t = Tables.of(spark, path, tables)
    hi = to_datetime(as_of)
    recent = hi - dt.timedelta(days=COMMISSION_REBUILD_DAYS)
    tran = t.tran.where(F.col("post_ts") < ts_lit(hi))
    if previous is not None and cursor is None:
        raise ValueError("an incremental run needs the cursor returned by the previous run")
    if previous is None:
        previous = spark.createDataFrame([], commission_schema())
        touched = tran
    else:
        touched = tran.where((F.col("modified_utc_ts") > ts_lit(cursor)) | (F.col("post_ts") >= ts_lit(recent)))
    touched = touched.select("tran_id", "tran_type_id", "tran_voided_id", "post_ts", "modified_utc_ts")
    rebuilt = commission_rows(t, touched)
    kept = previous.join(touched.select("tran_id"), "tran_id", "left_anti")
    result = kept.select(*COMMISSION_COLUMNS).unionByName(rebuilt.select(*COMMISSION_COLUMNS))
    newest = touched.agg(F.max("modified_utc_ts")).first()[0]
    seen = max([to_datetime(c) for c in (cursor, newest) if c is not None], default=None)
    new_cursor = None if seen is None else min(seen, hi - dt.timedelta(days=1))
    return result, new_cursor


def commission_schema() -> T.StructType:
    money_t = T.DecimalType(19, 4)
    return T.StructType([
        T.StructField("item_id", T.LongType()), T.StructField("employee_id", T.LongType()),
        T.StructField("tran_id", T.LongType()), T.StructField("product_id", T.LongType()),
        T.StructField("post_ts", T.TimestampNTZType()), T.StructField("share", money_t),
        T.StructField("quantity_share", money_t),
    ])


def commission_sales_load_query(spark: SparkSession, path: str, as_of=revenue.AS_OF, *, tables=None) -> DataFrame:
    """Commissionable sales as a full build: one row per item and distinct commissioned employee."""
    t = Tables.of(spark, path, tables)
    trans = t.tran.where(F.col("post_ts") < ts_lit(as_of)).select("tran_id", "tran_type_id", "tran_voided_id", "post_ts")
    return commission_rows(t, trans).select(*COMMISSION_COLUMNS)


def commission_sales_load(
    spark: SparkSession, path: str, root: str, as_of, previous_path: str | None = None, cursor=None, *, tables=None
) -> tuple[str, dt.datetime | None]:
    """Publish the commission table after an incremental run; return the snapshot path and new cursor.

    A run that stops before its snapshot is complete leaves ``previous_path``
    and ``cursor`` current, so the restart simply repeats the run.
    """
    previous = spark.read.parquet(previous_path) if previous_path else None
    rows, new_cursor = commission_sales_delta(spark, path, previous, as_of, cursor, tables=tables)
    return publish(rows, root, "commission_sales"), new_cursor


# --------------------------------------------------------------------------- daily product revenue


def daily_product_revenue_load_query(spark: SparkSession, path: str, as_of=revenue.AS_OF, *, tables=None) -> DataFrame:
    """Daily amount and signed quantity per club, product and transaction type, rebuilt in full."""
    return revenue.daily_product_revenue(Tables.of(spark, path, tables), None, as_of)


def daily_product_revenue_upsert(
    spark: SparkSession, path: str, previous: DataFrame | None, as_of, previous_as_of=None, *, tables=None
) -> DataFrame:
    """The daily product revenue table after upserting the last three days before ``as_of``.

    Days from three days before the earlier of ``as_of`` and the previous
    run's ``as_of`` are recomputed and replace the previous rows of those
    days; older days are kept. With no previous table it is a full build.
    """
    t = Tables.of(spark, path, tables)
    if previous is None:
        return revenue.daily_product_revenue(t, None, as_of)
    anchor = min(to_date(as_of), to_date(previous_as_of or as_of))
    first = anchor - dt.timedelta(days=PRODUCT_REVENUE_UPSERT_DAYS)
    fresh = revenue.daily_product_revenue(t, first, as_of)
    kept = previous.where(F.col("post_date") < F.lit(first))
    return kept.unionByName(fresh.select(*kept.columns))


def daily_product_revenue_load(
    spark: SparkSession, path: str, root: str, as_of, previous_path: str | None = None, previous_as_of=None, *, tables=None
) -> str:
    previous = spark.read.parquet(previous_path) if previous_path else None
    rows = daily_product_revenue_upsert(spark, path, previous, as_of, previous_as_of, tables=tables)
    return publish(rows, root, "daily_product_revenue")


# --------------------------------------------------------------------------- receivables


def delinquency_snapshot_load_query(
    spark: SparkSession, path: str, month_end="2026-05-31T23:59:59", *, tables=None
) -> DataFrame:
    """Month-end receivable balance by club, account status and category."""
    return receivables.delinquency_snapshot(Tables.of(spark, path, tables), month_end)


def delinquency_snapshot_load(spark: SparkSession, path: str, root: str, month_end, *, tables=None) -> str:
    """Publish a month-end receivables snapshot; one folder per month and run, with the month as a column."""
    rows = delinquency_snapshot_load_query(spark, path, month_end, tables=tables).withColumn(
        "month_end", F.lit(to_date(month_end))
    )
    return publish(rows, root, "delinquency_snapshot", f"{to_date(month_end):%Y%m}", partition_by=["month_end"])


def open_item_load(spark: SparkSession, path: str, root: str, as_of=receivables.AS_OF, *, tables=None) -> tuple[str, DataFrame]:
    """Publish the open items at ``as_of`` and return the path with a validation report.

    The report has one row per account and category whose allocations do not
    sum to its balance (expected empty) and a ``stale`` row when the load
    wrote nothing for ``as_of``'s day.
    """
    t = Tables.of(spark, path, tables)
    items = receivables.open_items(t, as_of).drop("product_id")
    out = publish(items.withColumn("as_of", ts_lit(as_of)), root, "open_items")
    written = spark.read.parquet(out)
    return out, validate_open_items(written, receivables.account_balances(t.membership))


def validate_open_items(written: DataFrame, balances: DataFrame) -> DataFrame:
    """Accounts whose open items do not sum to their balance, plus a ``stale`` row for an empty load."""
    sums = written.groupBy("membership_id", "category").agg(F.sum("amount").alias("allocated"))
    owing = balances.where(F.col("balance") != 0)
    off = (
        owing.join(sums, ["membership_id", "category"], "full")
        .where(~F.coalesce(F.col("balance"), F.lit(0)).eqNullSafe(F.coalesce(F.col("allocated"), F.lit(0))))
        .select(F.lit("unbalanced").alias("problem"), "membership_id", "category")
    )
    empty = written.limit(1).count() == 0
    stale = written.sparkSession.range(1 if empty else 0).select(
        F.lit("stale").alias("problem"), F.lit(None).cast("bigint").alias("membership_id"), F.lit(None).cast("string").alias("category")
    )
    return off.unionByName(stale)


# --------------------------------------------------------------------------- membership


def daily_sales_summary_load_query(spark: SparkSession, path: str, as_of=membership.AS_OF, *, tables=None) -> DataFrame:
    """Month-to-date new accounts, enrolment-fee sales, joins without a fee and expirations per club."""
    return membership.daily_sales_summary(spark, path, as_of, tables=tables)


def daily_sales_summary_load(spark: SparkSession, path: str, root: str, as_of=membership.AS_OF, *, tables=None) -> str:
    """Truncate-and-reload of the daily sales summary: a complete new snapshot each day."""
    rows = daily_sales_summary_load_query(spark, path, as_of, tables=tables)
    return publish(rows, root, "daily_sales_summary")


SYNC_COLUMNS = ["membership_id", "club_id", "status_id", "modified_utc_ts", "needs_geocode"]


def membership_change_sync(source: DataFrame, snapshot: DataFrame, cursor) -> tuple[DataFrame, dt.datetime]:
    """Bring a snapshot of accounts in step with the source; return it and the next cursor.

    Accounts terminated in the source are deleted. New accounts and accounts
    modified at or after ``cursor`` take the source values and are marked for
    geocoding; the rest keep their snapshot row. The next cursor is the newest
    modification applied minus one day, so edits that land late are read again.
    """
    src = source.where(F.col("status_id") != codes.STATUS_TERMINATED).select(
        "membership_id", "club_id", "status_id", "modified_utc_ts"
    )
    old = snapshot.select(
        *[F.col(c).alias(f"_s_{c}") if c != "membership_id" else F.col(c) for c in SYNC_COLUMNS],
        F.lit(True).alias("_in_snapshot"),
    )
    joined = src.join(old, "membership_id", "left")
    changed = F.col("_in_snapshot").isNull() | (F.col("modified_utc_ts") >= ts_lit(cursor))
    out = joined.select(
        "membership_id",
        *[F.when(changed, F.col(c)).otherwise(F.col(f"_s_{c}")).alias(c) for c in ("club_id", "status_id", "modified_utc_ts")],
        F.when(changed, F.lit(True)).otherwise(F.col("_s_needs_geocode")).alias("needs_geocode"),
        changed.alias("_applied"),
    )
    newest = out.where("_applied").agg(F.max("modified_utc_ts")).first()[0]
    next_cursor = (newest - dt.timedelta(days=1)) if newest is not None else to_datetime(cursor)
    return out.drop("_applied"), next_cursor


def membership_change_sync_load(
    spark: SparkSession, path: str, root: str, snapshot_path: str, cursor, *, tables=None
) -> tuple[str, dt.datetime]:
    """Write the synchronised snapshot to a new path; return it with the next cursor."""
    t = Tables.of(spark, path, tables)
    rows, next_cursor = membership_change_sync(t.membership, spark.read.parquet(snapshot_path), cursor)
    return publish(rows, root, "membership_sync"), next_cursor


def newly_dormant_load(spark: SparkSession, path: str, root: str, as_of, first_run=None, days: int = 57, *, tables=None) -> DataFrame:
    """List the members who became dormant since the last run, and store what the next run needs.

    Each member's latest visit is kept in a published table together with the
    ``as_of`` it was taken at. A run reads only check-ins that happened or came
    in since then, so nobody is listed twice for one last visit and the feed's
    history isn't read again. ``first_run`` is the day after which members are
    listed if nothing is stored yet, by default a day before ``as_of``.
    """
    t = Tables.of(spark, path, tables)
    as_of = to_date(as_of)
    feed = t.checkin.where(F.col("checkin_ts") < ts_lit(as_of))
    if current_snapshots(spark, root, "latest_visits"):
        stored = read_current(spark, root, "latest_visits")
        last_run = stored.agg(F.max("as_of")).first()[0]
        # A day of margin covers the clubs' time zones.
        new = feed.where((F.col("checkin_ts") >= ts_lit(last_run)) | (F.col("loaded_utc_ts") >= ts_lit(last_run - dt.timedelta(days=1))))
        visits = usage.latest_visits(new).unionByName(stored.where(F.col("member_id").isNotNull()).select("member_id", "last_visit"))
        visits = visits.groupBy("member_id").agg(F.max("last_visit").alias("last_visit"))
    else:
        last_run = to_date(first_run) if first_run else as_of - dt.timedelta(days=1)
        visits = usage.latest_visits(feed)
    if last_run >= as_of:
        raise ValueError(f"the last run was as of {last_run}")
    # The row without a member keeps the date even if nobody has visited yet.
    run = spark.createDataFrame([(None, None)], "member_id long, last_visit date")
    path = publish(visits.unionByName(run).withColumn("as_of", F.lit(as_of)), root, "latest_visits")
    written = spark.read.parquet(path).where(F.col("member_id").isNotNull()).drop("as_of")
    dormant = usage.newly_dormant(t, written, last_run, as_of, days)
    return spark.read.parquet(publish(dormant, root, "newly_dormant", f"{as_of:%Y%m%d}"))


def account_history_load(accounts: DataFrame, changes: DataFrame, root: str) -> tuple[str, DataFrame]:
    """Publish the accounts' history; return its path and the accounts whose last version disagrees with ``accounts``."""
    path = publish(membership.account_versions(accounts, changes), root, "account_history")
    return path, membership.versions_off_present(accounts.sparkSession.read.parquet(path), accounts)


# --------------------------------------------------------------------------- drafts and partners


def draft_summary_export_query(spark: SparkSession, path: str, start=billing.START, end=billing.END, *, tables=None) -> DataFrame:
    """Electronic drafts counted and summed by day, region and tender: all, approved and returned."""
    return billing.draft_summary(spark, path, start, end, tables=tables)


def draft_summary_export(spark: SparkSession, path: str, root: str, start=billing.START, end=billing.END, *, tables=None) -> str:
    """Delimited draft summary with a header, ordered by date, region and tender."""
    rows = draft_summary_export_query(spark, path, start, end, tables=tables)
    return write_delimited(rows, root, "draft_summary", ["draft_date", "region_id", "payment_type_id"])


def program_participation_load_query(spark: SparkSession, path: str, month=partners.MONTH, *, tables=None) -> DataFrame:
    """Partner-programme enrolments active on the month's first day with club access, per programme and home club."""
    return partners.program_participation_report(spark, path, month, tables=tables)


def program_participation_load(spark: SparkSession, path: str, root: str, month=partners.MONTH, *, tables=None) -> str:
    """The month's participation snapshot, one folder per month and run with ``month`` as its partition."""
    rows = program_participation_load_query(spark, path, month, tables=tables)
    return publish(rows, root, "program_participation", f"{to_date(month):%Y%m}", partition_by=["month"])


def reimbursement_qualification_export_query(spark: SparkSession, path: str, month=partners.MONTH, *, tables=None) -> DataFrame:
    """The month's qualifying adult per account for the partner reimbursement export."""
    return partners.reimbursement_qualification_report(spark, path, month, tables=tables)


def number_after(rows: DataFrame, start_after: int, order: list[str], name: str = "export_id") -> DataFrame:
    """Number rows 1, 2, ... after ``start_after`` in ``order`` without gathering them in one task.

    Rows are range-partitioned by ``order`` and checkpointed to the session's
    checkpoint folder, which fixes the partitioning for what follows. One small
    aggregate counts the rows of each partition (a row per partition reaches
    the driver); a row's number is its partition's offset plus its place within
    the partition. ``order`` must be unique.
    """
    spark = rows.sparkSession
    work_dir(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = rows.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = sorted((r[0], r[1]) for r in ranged.groupBy("_part").agg(F.count("*")).collect())
    offsets, total = [], start_after
    for part, n in counts:
        offsets += [F.lit(part), F.lit(total)]
        total += n
    offset = F.create_map(*offsets) if offsets else F.create_map(F.lit(0), F.lit(start_after))
    within = Window.partitionBy("_part").orderBy(*order)
    return ranged.withColumn(name, (offset[F.col("_part")] + F.row_number().over(within)).cast("long")).drop("_part")


def reimbursement_qualification_export(
    spark: SparkSession, path: str, root: str, month=partners.MONTH, previous_path: str | None = None, *, tables=None
) -> tuple[str, str]:
    """Append the month's winners to the export table and write the partner file.

    New rows are numbered after the current maximum ``export_id``. Returns
    the new export table snapshot and the delimited partner file.
    """
    winners = reimbursement_qualification_export_query(spark, path, month, tables=tables).withColumn(
        "month", F.lit(to_date(month))
    )
    previous = spark.read.parquet(previous_path) if previous_path else None
    top = (previous.agg(F.max("export_id")).first()[0] if previous is not None else None) or 0
    numbered = number_after(winners, top, ["membership_id"])
    table = numbered if previous is None else previous.unionByName(numbered)
    table_path = publish(table, root, "reimbursement_export")
    file_path = write_delimited(
        spark.read.parquet(table_path).where(F.col("month") == F.lit(to_date(month))),
        root, f"reimbursement_file-{to_date(month):%Y%m}", ["export_id"], sep="|",
    )
    return table_path, file_path


# --------------------------------------------------------------------------- check-in feed

FEED_EPOCH = dt.datetime(2015, 1, 1)


def classify_checkins(raw: DataFrame, member: DataFrame, club: DataFrame) -> DataFrame:
    """Check-in rows with ``reason`` set to the first rule they break, NULL when good.

    Rules, in order: unknown member, unknown club, check-out before check-in,
    check-in time outside [2015-01-01, arrival + 1 day).
    """
    members = member.select("member_id").distinct().withColumn("_known_member", F.lit(True))
    clubs = club.select("club_id").distinct().withColumn("_known_club", F.lit(True))
    joined = raw.join(members, "member_id", "left").join(clubs, "club_id", "left")
    reason = (
        F.when(F.col("_known_member").isNull(), "unknown_member")
        .when(F.col("_known_club").isNull(), "unknown_club")
        .when(F.col("checkout_ts") < F.col("checkin_ts"), "checkout_before_checkin")
        .when(
            (F.col("checkin_ts") < ts_lit(FEED_EPOCH))
            | (F.col("checkin_ts") >= F.col("loaded_utc_ts") + F.expr("INTERVAL 1 DAY")),
            "time_out_of_range",
        )
    )
    cols = SCHEMAS["checkin"].fieldNames()
    return joined.select(*cols, reason.alias("reason"))


def checkin_ingest_query(spark: SparkSession, path: str, *, tables=None) -> DataFrame:
    """Clean check-ins: replays kept once, bad rows left out, with ``visit_date``."""
    t = Tables.of(spark, path, tables)
    classified = classify_checkins(t.checkin, t.member, t.club)
    good = classified.where(F.col("reason").isNull()).drop("reason").dropDuplicates(["checkin_id"])
    return good.withColumn("visit_date", F.to_date("checkin_ts"))


def _ingest_batch(spark: SparkSession, batch: DataFrame, member: DataFrame, club: DataFrame, clean_root: str, quarantine_root: str):
    classified = classify_checkins(batch, member, club).dropDuplicates(["checkin_id", "reason"]).persist()
    try:
        bad = classified.where(F.col("reason").isNotNull())
        good = classified.where(F.col("reason").isNull()).drop("reason").dropDuplicates(["checkin_id"])
        good = good.withColumn("visit_date", F.to_date("checkin_ts"))
        # Replays land on their original day, so only the published folders of
        # the batch's days are read: a glob over those days lists just them,
        # however long the table's history is. A batch spans few days.
        days = sorted(r[0].isoformat() for r in good.select("visit_date").distinct().collect())
        published = None
        if days:
            try:
                published = (
                    spark.read.schema(good.schema).option("basePath", clean_root)
                    .parquet(f"{clean_root.rstrip('/')}/visit_date={{{','.join(days)}}}")
                )
            except AnalysisException:
                published = None  # none of the batch's days is published yet
        if published is not None:
            good = good.join(published.select("checkin_id"), "checkin_id", "left_anti")
        good.write.mode("append").partitionBy("visit_date").parquet(clean_root)
        try:
            held = spark.read.schema(bad.schema).parquet(quarantine_root).select("checkin_id", "reason")
        except AnalysisException:
            held = None  # nothing quarantined yet
        if held is not None:
            # Bad rows are few; a rerun must not quarantine the same row twice either.
            bad = bad.join(held, ["checkin_id", "reason"], "left_anti")
        bad.write.mode("append").parquet(quarantine_root)
    finally:
        classified.unpersist()


def checkin_ingest(
    spark: SparkSession, feed_dir: str, path: str, clean_root: str, quarantine_root: str, checkpoint: str,
    file_glob: str = "*.parquet", *, tables=None,
) -> None:
    """Ingest the check-in feed folder: declared schema, replays once, bad rows quarantined.

    The feed is read as a file stream with the declared schema, processing
    every file not yet seen (the checkpoint remembers which) and then
    stopping. Each batch is checked against the published rows of its days,
    so a batch repeated after a failure or a replayed row arriving later adds
    nothing twice. Clean rows are written partitioned by ``visit_date``.
    """
    t = Tables.of(spark, path, tables)
    member, club = t.member, t.club
    stream = (
        spark.readStream.schema(SCHEMAS["checkin"]).option("pathGlobFilter", file_glob).parquet(feed_dir)
    )
    query = (
        stream.writeStream.foreachBatch(
            lambda batch, _id: _ingest_batch(spark, batch, member, club, clean_root, quarantine_root)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --------------------------------------------------------------------------- reports with side outputs


def collections_call_list_load(spark: SparkSession, path: str, root: str, as_of=receivables.AS_OF, *, tables=None) -> tuple[str, str]:
    """Publish the call list and its per-club totals (accounts and balance); return both paths."""
    detail = receivables.collections_call_list(spark, path, as_of, tables=tables)
    detail_path = publish(detail, root, "call_list")
    totals = receivables.call_list_club_totals(spark.read.parquet(detail_path))
    return detail_path, publish(totals, root, "call_list_club_totals")


def subscription_mailing_list_load(spark: SparkSession, path: str, root: str, as_of=membership.AS_OF, *, tables=None) -> tuple[str, str]:
    """Publish the mailing list and its per-club counts; return both paths."""
    mailing = membership.subscription_mailing_list(spark, path, as_of, tables=tables)
    list_path = publish(mailing, root, "mailing_list")
    counts = membership.mailing_list_club_counts(spark.read.parquet(list_path))
    return list_path, publish(counts, root, "mailing_list_club_counts")


def occupancy_load(spark: SparkSession, path: str, root: str, day, now, step: int = 15, *, tables=None) -> tuple[str, str]:
    """Publish a day's occupancy ticks and the daily average per club; return both paths."""
    ticks = usage.occupancy(spark, path, day, now, step, tables=tables)
    ticks_path = publish(ticks, root, "occupancy", f"{to_date(day):%Y%m%d}")
    average = usage.occupancy_daily_average(spark.read.parquet(ticks_path))
    return ticks_path, publish(average, root, "occupancy_average", f"{to_date(day):%Y%m%d}")


class FeedRejected(RuntimeError):
    """The transaction feed breaks its rules more often than allowed."""


def transaction_feed_check_load(
    spark: SparkSession, path: str, root: str, max_violation_share: float = 0.01, *, tables=None
) -> tuple[str, float]:
    """Write every violation to a quarantine snapshot; fail when too many transactions break a rule.

    Returns the quarantine path and the share of transactions with at least
    one violation. Raises ``FeedRejected`` (after writing the quarantine, so
    it can be inspected) when that share exceeds ``max_violation_share``.
    """
    from turnstile.plans import quality

    t = Tables.of(spark, path, tables)
    out = publish(quality.feed_violations(t), root, "transaction_feed_quarantine")
    bad = spark.read.parquet(out).select("tran_id").distinct().count()
    total = t.tran.count()
    share = bad / total if total else 0.0
    if share > max_violation_share:
        raise FeedRejected(f"{bad} of {total} transactions break feed rules ({share:.2%} > {max_violation_share:.2%})")
    return out, share
