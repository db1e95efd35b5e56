"""Picklists for report prompts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions.dates import add_months, month_start, to_date
from turnstile.sources.tables import Tables

TODAY = "2026-06-15"
FIRST_MONTH = dt.datetime(2007, 1, 1)


def report_months(today) -> list[tuple[int, str, str]]:
    """Position, value and label: three months relative to ``today``, then every month, newest first."""
    this = month_start(today)
    relative = [("Current Month", 0), ("Next Month", 1), ("Month after Next Month", 2)]
    entries = [(f"{add_months(this, n):%Y-%m}", label) for label, n in relative]
    month = dt.datetime(to_date(today).year + 1, 12, 1)
    while month >= FIRST_MONTH:
        entries.append((f"{month:%Y-%m}",) * 2)
        month = add_months(month, -1)
    return [(i, value, label) for i, (value, label) in enumerate(entries, 1)]


def dimension_lists(spark: SparkSession, path: str, today=TODAY, *, tables=None) -> DataFrame:
    """Sorted lists of clubs, departments, staff and months, each entry once.

    Staff carry the name of their latest job. The lists come from tables that
    don't grow with the business, so each is numbered in one task.
    """
    t = Tables.of(spark, path, tables)
    name = F.concat_ws(" ", F.trim("first_name"), F.trim("last_name"))
    latest = F.max(F.struct(F.coalesce("end_date", F.lit(dt.date(9999, 12, 31))), "start_date", "modified_utc_ts", "job_id", name.alias("label")))
    lists = {
        "club": t.club.groupBy(F.col("club_id").alias("id")).agg(F.min(F.trim("club_name")).alias("label")),
        "department": t.product.groupBy(F.col("department_id").cast("long").alias("id")).agg(
            F.min(F.struct(F.lower(F.trim("department")), F.trim("department").alias("name"))).getField("name").alias("label")
        ),
        "staff": t.employee_job.groupBy(F.col("employee_id").alias("id")).agg(latest.alias("_l")).select("id", F.trim("_l.label").alias("label")),
    }
    out = spark.createDataFrame(report_months(today), "position int, value string, label string").select(
        F.lit("period").alias("list"), "position", "value", "label"
    )
    for kind, entries in lists.items():
        order = Window.partitionBy("list").orderBy(F.lower("label"), "id")
        out = entries.where("id IS NOT NULL").withColumn("list", F.lit(kind)).select(
            "list", F.row_number().over(order).alias("position"), F.col("id").cast("string").alias("value"), "label"
        ).union(out)
    return out
