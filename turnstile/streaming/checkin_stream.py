"""Visits and distinct visitors per club and local day from the check-in stream.

The stream is deduplicated on ``checkin_id`` (feed replays), then kept as a
running count per club, day and member in the state store. Each micro-batch
writes the groups it changed into its own folder (``batch_id=N``); the current
result takes the newest row of every group and sums it up. A periodic
compaction folds old batches into a snapshot, so reading the result touches
the snapshot and the batches since, not the whole history. Late rows count in their own day whenever they arrive, because no
watermark drops them. The checkpoint records both the files already read and
the state, so a restarted query resumes where it stopped without counting a
row twice, and a repeated batch writes rows that the newest-row rule makes
harmless.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.session import new_output_path
from turnstile.sources.publish import write_snapshot
from turnstile.sources.tables import SCHEMAS

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_KEYS = ["club_id", "visit_date", "member_id"]


def read_feed(spark: SparkSession, feed_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """The check-in files of a folder as a stream."""
    reader = spark.readStream.schema(SCHEMAS["checkin"]).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_dir)


def feed_of_table(spark: SparkSession, path: str) -> tuple[str, str]:
    """Folder and file pattern that stream the ``checkin`` table of ``path``, be it a file or a folder of files."""
    table = f"{path.rstrip('/')}/checkin.parquet"
    names = [name.rpartition("/")[2] for name in spark.read.schema(SCHEMAS["checkin"]).parquet(table).inputFiles()]
    return (path, "checkin.parquet") if names == ["checkin.parquet"] else (table, "*.parquet")


def member_day_counts(stream: DataFrame) -> DataFrame:
    """Streaming distinct check-ins per club, local day and member."""
    return (
        stream.select("checkin_id", "club_id", "member_id", F.to_date("checkin_ts").alias("visit_date"))
        .dropDuplicates(["checkin_id"])
        .groupBy(*STATE_KEYS)
        .agg(F.count("*").alias("visits"))
    )


def start_club_day_stream(
    spark: SparkSession, feed_dir: str, out_dir: str, checkpoint: str, file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Start the streaming query; returns the ``StreamingQuery``.

    Its state has a row for every check-in id and grows with the history, so
    it is kept in RocksDB on disk rather than in the executors' memory.
    """
    counts = member_day_counts(read_feed(spark, feed_dir, file_glob, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # One folder per batch: compaction and reads can then name exactly the
        # batches they need instead of listing the whole history.
        batch.write.mode("append").parquet(f"{out_dir.rstrip('/')}/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        return writer.start()
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)


def _batches(spark: SparkSession, out_dir: str, after: int, upto: int) -> DataFrame | None:
    """Updates of batches ``after + 1 .. upto``, read by naming their folders (absent ones are skipped)."""
    if upto <= after:
        return None
    ids = ",".join(str(i) for i in range(after + 1, upto + 1))
    try:
        return spark.read.option("basePath", out_dir).parquet(f"{out_dir.rstrip('/')}/batch_id={{{ids}}}")
    except AnalysisException:
        return None  # no rows changed in those batches


def _newest(updates: DataFrame) -> DataFrame:
    newest = updates.groupBy(*STATE_KEYS).agg(F.max(F.struct("batch_id", "visits")).alias("_n"))
    return newest.select(*STATE_KEYS, F.col("_n.batch_id").alias("batch_id"), F.col("_n.visits").alias("visits"))


def compact_club_day_state(
    spark: SparkSession, out_dir: str, root: str, upto_batch: int, previous: tuple[str, int] | None = None
) -> tuple[str, int]:
    """Fold the updates up to ``upto_batch`` into a snapshot of the newest row per club, day and member.

    ``previous`` is the ``(path, through_batch)`` an earlier compaction
    returned; only the batches after it are read. Returns the new pair.
    """
    parts = []
    through = -1
    if previous is not None:
        parts.append(spark.read.parquet(previous[0]))
        through = previous[1]
    recent = _batches(spark, out_dir, through, upto_batch)
    if recent is not None:
        parts.append(recent.select(*STATE_KEYS, "batch_id", "visits"))
    if not parts:
        raise ValueError("nothing to compact")
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    return write_snapshot(_newest(merged), root, f"club_day_state-{upto_batch}"), upto_batch


def club_day_totals(
    spark: SparkSession, out_dir: str, state: tuple[str, int] | None = None, upto_batch: int | None = None
) -> DataFrame:
    """Current result: visits and visitors per club and day.

    Without ``state`` every published update is read. With a compaction's
    ``(path, through_batch)`` and the stream's latest batch id, only the
    snapshot and the batches after it are read.
    """
    if state is None:
        updates = spark.read.parquet(out_dir)
    else:
        updates = spark.read.parquet(state[0])
        recent = _batches(spark, out_dir, state[1], upto_batch if upto_batch is not None else state[1])
        if recent is not None:
            updates = updates.unionByName(recent.select(*STATE_KEYS, "batch_id", "visits"))
    newest = _newest(updates)
    return newest.groupBy("club_id", "visit_date").agg(
        F.sum("visits").cast("bigint").alias("visits"), F.count("*").alias("visitors")
    )


def last_batch_id(query) -> int:
    """The id of the last batch a finished or running query has processed (-1 before the first)."""
    progress = query.lastProgress
    return int(progress["batchId"]) if progress else -1


def checkin_stream_club_day(spark: SparkSession, path: str) -> DataFrame:
    """Run the stream over the ``checkin`` table of ``path``, a file or a folder of files, to the end and return the totals."""
    work = new_output_path(spark, "checkin_stream")
    feed, glob = feed_of_table(spark, path)
    query = start_club_day_stream(spark, feed, f"{work}/updates", f"{work}/checkpoint", file_glob=glob)
    query.awaitTermination()
    return club_day_totals(spark, f"{work}/updates")

