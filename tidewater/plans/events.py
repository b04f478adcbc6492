"""Batched event feeds (readings and videos): unpacking, hourly files and expiring tables.

The ingest job unpacks message batches, removes duplicate records (across
messages, redeliveries and earlier runs), writes hourly CSV files, appends to
a day-partitioned table, expires day partitions past the retention period as
of an explicit date, and reports how many rows it wrote. Records whose event
time is not a valid ``YYYY-MM-DD HH:MM:SS`` are kept aside as rejects.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.times import time_parts
from tidewater.operators import events as E
from tidewater.operators.tables import conform_schema
from tidewater.session import path_exists, run_database, run_folder
from tidewater.sinks.files import hourly_csv_append_new, read_hourly_csv
from tidewater.sinks.tables import day_partitioned_table, load_report, partition_retention
from tidewater.tables import read_messages, read_table

AS_OF_DEFAULT = _dt.date(2025, 4, 20)
RETENTION_DAYS = 90

READING_SCHEMA = T.StructType(
    [
        T.StructField("gender", T.StringType()),
        T.StructField("data", T.LongType()),
        T.StructField("Check", T.StringType()),
        T.StructField("date", T.TimestampType()),
    ]
)
READING_TARGET = T.StructType(
    [T.StructField("message_id", T.StringType()), T.StructField("position", T.IntegerType()), *READING_SCHEMA.fields]
)
VIDEO_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("videoId", T.StringType()),
        T.StructField("publishedAt", T.TimestampNTZType()),
        T.StructField("channelId", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Feed:
    """What differs between event feeds: the record key, schema and event-time column."""

    table: str
    schema: T.StructType
    ts: str
    wall_clock: bool

    def records(self, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Distinct valid records and the rejected ones (invalid or missing event time)."""
        if self.wall_clock:
            items = E.video_items(messages)
            return E.distinct_video_items(items), items.filter(F.col("publishedAt_ts").isNull())
        recs = E.reading_records(messages)
        return E.distinct_readings(recs), recs.filter(F.col("date").isNull())


READINGS = Feed("reading_messages", READING_SCHEMA, "date", False)
VIDEOS = Feed("video_messages", VIDEO_SCHEMA, "publishedAt", True)


def _null_safe_anti(new: DataFrame, old: DataFrame, cols: list[str]) -> DataFrame:
    cond = reduce(lambda a, b: a & b, [new[c].eqNullSafe(old[c]) for c in cols])
    return new.join(old, cond, "left_anti")


def new_rows_only(spark: SparkSession, rows: DataFrame, target: str, cols: list[str], day_col: str = "day") -> DataFrame:
    """Rows not yet in ``target``; only the day partitions the rows touch are read.

    Equal rows share their event time and so their day, which makes the check
    complete while partition pruning keeps it small; only the list of touched
    days (one value per day) reaches the driver.
    """
    if not spark.catalog.tableExists(target):
        return rows
    days = [r[0] for r in rows.select(day_col).distinct().collect()]
    existing = spark.table(target).filter(F.col(day_col).isin(days))
    return _null_safe_anti(rows, existing.select(*cols), cols)


@dataclass
class IngestResult:
    table: str
    files: str
    rejects: str
    written: int
    expired_days: list


def ingest_events(spark: SparkSession, messages: DataFrame, feed: Feed, out: str, database: str,
                  as_of: _dt.date = AS_OF_DEFAULT, days: int = RETENTION_DAYS) -> IngestResult:
    """Unpack, de-duplicate, write hourly CSV and append to an expiring day-partitioned table.

    The table is managed (stored under its database's location), so dropping
    an expired day partition also removes its files.
    """
    good, rejects = feed.records(messages)
    rejects_path = f"{out}/rejects"
    if path_exists(spark, rejects_path):
        kept_aside = spark.read.schema(rejects.schema).parquet(rejects_path).select("message_id", "position")
        rejects = _null_safe_anti(rejects, kept_aside, ["message_id", "position"])
    rejects.write.mode("append").parquet(rejects_path)
    target = f"`{database}`.events"
    cols = feed.schema.fieldNames()
    rows = good.withColumn("day", E.day_of(F.col(feed.ts), feed.wall_clock)).persist()
    files = f"{out}/hourly"
    hourly_csv_append_new(spark, rows, files, feed.ts, feed.schema, feed.wall_clock)
    kept = rows.filter(~E.expired(F.col("day"), F.lit(as_of), days))
    fresh = new_rows_only(spark, kept, target, cols)

    def append(df: DataFrame) -> None:
        day_partitioned_table(df, target, feed.ts, wall_clock=feed.wall_clock)

    written = load_report(fresh, append, "ingest")
    rows.unpersist()
    expired = partition_retention(spark, target, as_of, days)
    return IngestResult(target, files, rejects_path, written, expired)


def _ingest(spark: SparkSession, root: str, feed: Feed, as_of: _dt.date) -> DataFrame:
    out = run_folder(spark, "events")
    res = ingest_events(spark, read_table(spark, root, feed.table), feed, out, run_database(spark, out, "events"),
                        as_of)
    return spark.table(res.table).select(*feed.schema.fieldNames(), "day")


def reading_event_ingest(spark: SparkSession, root: str, as_of: _dt.date = AS_OF_DEFAULT) -> DataFrame:
    """Ingest reading messages; returns the table after expiry."""
    return _ingest(spark, root, READINGS, as_of)


def video_event_ingest(spark: SparkSession, root: str, as_of: _dt.date = AS_OF_DEFAULT) -> DataFrame:
    """Ingest video messages; returns the table after expiry."""
    return _ingest(spark, root, VIDEOS, as_of)


def reading_conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Unpacked reading records under the target's names and types."""
    recs = E.reading_records(read_table(spark, root, "reading_messages"))
    return conform_schema(recs, READING_TARGET)


def reading_hour_segments(spark: SparkSession, root: str) -> DataFrame:
    """Where each event hour starts and ends among distinct readings, with its row count."""
    good, _ = READINGS.records(read_table(spark, root, "reading_messages"))
    return E.hour_segments(good, "date")


def reading_partition_expiry(spark: SparkSession, root: str, as_of: _dt.date = AS_OF_DEFAULT) -> DataFrame:
    """Write distinct readings by day, expire old days, and report every day with its fate."""
    out = run_folder(spark, "expiry")
    database = run_database(spark, out, "expiry")
    good, _ = READINGS.records(read_table(spark, root, "reading_messages"))
    rows = good.withColumn("day", E.day_of(F.col("date"))).persist()
    target = f"`{database}`.readings"
    rows.hint("rebalance", "day").write.partitionBy("day").mode("append").saveAsTable(target)
    report = rows.groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"))
    report = report.withColumn("expired", E.expired(F.col("day"), F.lit(as_of), RETENTION_DAYS))
    rows.unpersist()
    partition_retention(spark, target, as_of, RETENTION_DAYS)
    return report


def write_hourly_files(spark: SparkSession, messages: DataFrame, feed: Feed, out: str) -> None:
    """Append a feed's distinct records to its hourly CSV tree; a rerun adds no row twice."""
    good, _ = feed.records(messages)
    hourly_csv_append_new(spark, good, out, feed.ts, feed.schema, feed.wall_clock)


def _hourly_files(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    out = run_folder(spark, "hourly")
    messages = read_table(spark, root, feed.table)
    write_hourly_files(spark, messages, feed, out)
    write_hourly_files(spark, messages, feed, out)
    return read_hourly_csv(spark, out, feed.schema)


def reading_hourly_files(spark: SparkSession, root: str) -> DataFrame:
    """Distinct readings written as hourly CSV files and read back with their folders."""
    return _hourly_files(spark, root, READINGS)


def video_hourly_files(spark: SparkSession, root: str) -> DataFrame:
    """Distinct video items written as hourly CSV files and read back with their folders."""
    return _hourly_files(spark, root, VIDEOS)


def reading_time_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct event-time text with its UTC instant (null when not a valid time)."""
    recs = E.reading_records(read_messages(spark, root, "reading_messages"), distinct=False)
    return recs.filter(F.col("date_text").isNotNull()).select("date_text", "date").distinct() \
        .withColumnRenamed("date", "date_ts")


def video_item_explode(spark: SparkSession, root: str) -> DataFrame:
    """One row per item of each distinct video message, fields as JSON text."""
    items = E.video_items(read_table(spark, root, "video_messages"))
    return items.select("message_id", "position", *E.VIDEO_FIELDS)


def video_time_parts(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct valid event-time text with its zero-padded year, month, day and hour."""
    items = E.video_items(read_messages(spark, root, "video_messages"), distinct=False)
    valid = items.filter(F.col("publishedAt_ts").isNotNull()).select("publishedAt", "publishedAt_ts").distinct()
    parts = time_parts(F.col("publishedAt_ts"), wall_clock=True)
    return valid.select("publishedAt", *[parts[k].alias(k) for k in ("year", "month", "day", "hour")])


def latest_videos(items: DataFrame) -> DataFrame:
    """Per videoId the item of the latest message (publish time, then message id, then position)."""
    order = F.struct("publish_time", "message_id", "position")
    fields = ["kind", "publishedAt_ts", "channelId", "title", "description", "publish_time"]
    latest = items.filter(F.col("videoId").isNotNull()).groupBy("videoId").agg(
        F.max_by(F.struct(*fields), order).alias("_w")
    )
    return latest.select(
        "videoId", "_w.kind", F.col("_w.publishedAt_ts").alias("publishedAt"), "_w.channelId", "_w.title",
        "_w.description", F.col("_w.publish_time").alias("last_publish_time"),
    )


VIDEO_STATE_COLUMNS = ["videoId", "kind", "publishedAt", "channelId", "title", "description", "last_publish_time"]


def merge_video_state(spark: SparkSession, items: DataFrame, state_path: str, stage_path: str) -> DataFrame:
    """Merge the latest version of each video in ``items`` into the state at ``state_path``.

    Stored and new versions are compared by (publish time, message id,
    position); the newest stays. The merged state is staged completely, then
    replaces the stored one, so a failed run leaves the old state readable.
    """
    order_cols = ["last_publish_time", "_mid", "_pos"]
    new = items.filter(F.col("videoId").isNotNull()).select(
        "videoId", "kind", F.col("publishedAt_ts").alias("publishedAt"), "channelId", "title", "description",
        F.col("publish_time").alias("last_publish_time"), F.col("message_id").alias("_mid"),
        F.col("position").alias("_pos"),
    )
    merged = new
    if path_exists(spark, state_path):
        merged = spark.read.parquet(state_path).unionByName(new)
    winner = F.max_by(F.struct(*[c for c in merged.columns if c != "videoId"]), F.struct(*order_cols))
    latest = merged.groupBy("videoId").agg(winner.alias("_w")).select("videoId", "_w.*")
    latest.write.mode("overwrite").parquet(stage_path)
    spark.read.parquet(stage_path).write.mode("overwrite").parquet(state_path)
    return spark.read.parquet(state_path).select(*VIDEO_STATE_COLUMNS)


def video_current_titles(spark: SparkSession, root: str) -> DataFrame:
    """The latest known version of each video, merged into a current-state table."""
    out = run_folder(spark, "videos")
    items = E.video_items(read_messages(spark, root, "video_messages"), distinct=False)
    return merge_video_state(spark, items, f"{out}/state", f"{out}/staging/state")
