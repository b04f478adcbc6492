"""File sinks: Parquet snapshots, hourly CSV and Parquet trees, JSON Lines archives.

Partitioned writers place every row by its own values (``partitionBy``), so
first and last hours and midnights are never mis-cut. Before writing, rows are
rebalanced on the partition keys: each folder gets few files, and adaptive
execution splits a hot folder over several tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.times import time_parts
from tidewater.operators.tables import sort_by_time
from tidewater.session import path_exists

HOUR_KEYS = ["year", "month", "day", "hour"]

# CSV settings that make a write/read round trip exact: quotes doubled,
# multi-line values kept, spaces kept, '' distinct from null, full time precision.
CSV_ROUND_TRIP = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}


def touched_folders(spark: SparkSession, root: str, parts: Sequence[dict]) -> list[str]:
    """The folders of the given partitions that exist under ``root``.

    Only these are looked up, so the cost follows the batch and not all that was ever written.
    """
    if not path_exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    # Looked up once: finding a class takes much longer than asking for a folder.
    names, as_path = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils, jvm.org.apache.hadoop.fs.Path
    store = as_path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = ["/".join([root.rstrip("/"), *(names.getPartitionPathString(k, None if v is None else str(v))
                                             for k, v in part.items())]) for part in parts]
    return [folder for folder in folders if store.exists(as_path(folder))]


def read_touched(spark: SparkSession, root: str, parts: Sequence[dict], schema: T.StructType,
                 source: str = "parquet") -> DataFrame | None:
    """What a partitioned dataset holds in the given partitions; None if it has none of them."""
    folders = touched_folders(spark, root, parts)
    return spark.read.schema(schema).format(source).option("basePath", root).load(folders) if folders else None


def rebalanced(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group rows by output folder, letting adaptive execution split hot folders."""
    return df.hint("rebalance", *keys)


def with_hour_keys(df: DataFrame, ts: str, wall_clock: bool = False) -> DataFrame:
    """Add zero-padded ``year, month, day, hour`` text of ``ts`` (UTC for instants)."""
    parts = time_parts(F.col(ts), wall_clock=wall_clock)
    return df.withColumns({k: parts[k] for k in HOUR_KEYS})


def parquet_snapshot(df: DataFrame, root: str, owner: str, table: str) -> str:
    """Write ``<root>/<OWNER>-<TABLE>``; refuses to replace an existing snapshot."""
    path = f"{root.rstrip('/')}/{owner}-{table}"
    df.write.mode("errorifexists").parquet(path)
    return path


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace the Parquet dataset at ``path``."""
    df.write.mode("overwrite").parquet(path)


def hourly_csv_sink(df: DataFrame, root: str, ts: str, wall_clock: bool = False) -> None:
    """Append CSV part files with a header under ``year=/month=/day=/hour=`` of ``ts``.

    Appending adds new part files, so a rerun never replaces earlier files; no
    index column is written. The rows of a file are in the order of ``ts``.
    """
    out = sort_by_time(rebalanced(with_hour_keys(df, ts, wall_clock), HOUR_KEYS), ts, HOUR_KEYS)
    out.write.mode("append").options(**CSV_ROUND_TRIP).partitionBy(*HOUR_KEYS).csv(root)


# Marks a quoted empty field on read, so that '' and null stay apart.
QUOTED_EMPTY = "\u0000"


def read_csv_exact(spark: SparkSession, root: str, schema: T.StructType, folders: Sequence[str] = (),
                   paths: Sequence[str] = ()) -> DataFrame:
    """Read CSV written with :data:`CSV_ROUND_TRIP`: '' comes back as '', an empty field as null.

    ``folders`` are partition columns of the schema; they are taken as they are. With
    ``paths`` only these folders under ``root`` are read.
    """
    reader = spark.read.schema(schema).options(**CSV_ROUND_TRIP).option("emptyValue", QUOTED_EMPTY)
    df = reader.option("basePath", root).csv(list(paths) or root)
    return df.select(*[
        F.when(F.col(f.name) == QUOTED_EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) and f.name not in folders else F.col(f.name)
        for f in schema.fields
    ])


def read_hourly_csv(spark: SparkSession, root: str, schema: T.StructType, paths: Sequence[str] = ()) -> DataFrame:
    """Read an hourly CSV tree back, with partition folders as zero-padded text."""
    full = T.StructType(list(schema.fields) + [T.StructField(k, T.StringType()) for k in HOUR_KEYS])
    return read_csv_exact(spark, root, full, HOUR_KEYS, paths)


def hourly_csv_append_new(spark: SparkSession, df: DataFrame, root: str, ts: str, schema: T.StructType,
                          wall_clock: bool = False) -> None:
    """Append only rows not already in the hourly CSV tree (null-safe, all columns).

    Only the days the new rows fall in are read, so reruns and
    redeliveries add no row twice while the check stays proportional to the
    batch.
    """
    rows = with_hour_keys(df.select(*schema.fieldNames()), ts, wall_clock)
    days = [r.asDict() for r in rows.select("year", "month", "day").distinct().collect()] if path_exists(spark, root) else []
    if folders := touched_folders(spark, root, days):
        old = read_hourly_csv(spark, root, schema, folders)
        cond = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(old[c]) for c in schema.fieldNames()])
        rows = rows.join(old, cond, "left_anti")
    hourly_csv_sink(rows.drop(*HOUR_KEYS), root, ts, wall_clock)


def read_partitioned_parquet(spark: SparkSession, root: str, schema: T.StructType,
                             keys: Sequence[str] = HOUR_KEYS) -> DataFrame:
    """Read a partitioned Parquet tree with its partition columns as text."""
    full = T.StructType(list(schema.fields) + [T.StructField(k, T.StringType()) for k in keys])
    return spark.read.schema(full).parquet(root)


ARCHIVE_KEYS = ["table", "year", "month", "day"]
ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("message", T.StringType()),
        *[T.StructField(k, T.StringType()) for k in ARCHIVE_KEYS],
    ]
)


def archive_rows(changes: DataFrame) -> DataFrame:
    """Archive rows of valid changes: message id, publish time, the untouched text and its folders.

    ``changes`` has ``message_id``, ``publish_time``, ``text`` (the message
    exactly as received), ``table`` and ``ts_ms``; the folders are the UTC date
    of ``ts_ms``.
    """
    parts = time_parts(F.timestamp_millis(F.col("ts_ms")))
    return changes.select("message_id", "publish_time", F.col("text").alias("message"), "table",
                          *[parts[k].alias(k) for k in ("year", "month", "day")])


def json_lines_archive(rows: DataFrame, root: str) -> None:
    """Append archive rows as JSON Lines under ``table=/year=/month=/day=``.

    Every message is a line of its own, so changes of one table in the same
    millisecond never overwrite each other.
    """
    rebalanced(rows, ARCHIVE_KEYS).write.mode("append").partitionBy(*ARCHIVE_KEYS).json(root)


def read_json_lines_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read the archive back: message_id, publish_time, message and its partition folders."""
    return spark.read.schema(ARCHIVE_SCHEMA).json(root)
