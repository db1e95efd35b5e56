"""Check-ins by members whose account had already ended, flagged while the check-in stream runs.

Every micro-batch looks its members up in the account tables as they stand at
that moment, so a stream that runs for months sees new members and new
terminations. It keeps no state: a check-in is judged by its own time, not by
when it arrives. Each batch writes the rows it flagged into its own folder
(``batch_id=N``). The feed may replay a check-in, and a restart may repeat a
batch, so readers get each check-in once through ``flagged_checkins``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.session import new_output_path
from turnstile.sources.tables import Tables
from turnstile.streaming.checkin_stream import feed_of_table, read_feed

FLAGGED = (
    "checkin_id bigint, member_id bigint, membership_id bigint, club_id bigint, checkin_ts timestamp_ntz, since timestamp_ntz"
)


def after_termination(checkins: DataFrame, t: Tables) -> DataFrame:
    """The check-ins made at or after the end of the member's account; those of unknown members are left out."""
    member = t.member.select("member_id", "membership_id")
    ended = t.membership.where(F.col("expiration_ts").isNotNull()).select("membership_id", F.col("expiration_ts").alias("since"))
    return (
        checkins.select("checkin_id", "member_id", "club_id", "checkin_ts")
        .join(member, "member_id")
        .join(ended, "membership_id")
        .where(F.col("since") <= F.col("checkin_ts"))
        .select("checkin_id", "member_id", "membership_id", "club_id", "checkin_ts", "since")
    )


def start_access_watch(
    spark: SparkSession, path: str, feed_dir: str, out_dir: str, checkpoint: str, file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Start watching the check-in files of ``feed_dir``; ``path`` holds the account tables. Returns the ``StreamingQuery``."""
    out_dir = out_dir.rstrip("/")
    # Readers find a table even before the first check-in arrives.
    spark.createDataFrame([], FLAGGED).write.mode("ignore").parquet(f"{out_dir}/batch_id=-1")

    def flag(batch: DataFrame, batch_id: int) -> None:
        after_termination(batch, Tables(batch.sparkSession, path)).write.mode("append").parquet(f"{out_dir}/batch_id={batch_id}")

    feed = read_feed(spark, feed_dir, file_glob, max_files_per_trigger)
    writer = feed.writeStream.foreachBatch(flag).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def flagged_checkins(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every check-in flagged so far, once, as it was first judged."""
    rows = spark.read.schema(f"{FLAGGED}, batch_id int").parquet(out_dir)
    first = F.min(F.struct("batch_id", "since", "member_id", "membership_id", "club_id", "checkin_ts")).alias("_first")
    return rows.groupBy("checkin_id").agg(first).select(
        "checkin_id", *[f"_first.{c}" for c in ("member_id", "membership_id", "club_id", "checkin_ts", "since")]
    )


def checkins_without_access(spark: SparkSession, path: str) -> DataFrame:
    """Watch the whole ``checkin`` table of ``path`` as a stream and return the check-ins it flagged."""
    work = new_output_path(spark, "checkins_without_access")
    feed, glob = feed_of_table(spark, path)
    start_access_watch(spark, path, feed, f"{work}/flagged", f"{work}/checkpoint", file_glob=glob).awaitTermination()
    return flagged_checkins(spark, f"{work}/flagged")
