"""Batched event messages: unpacking, typing and de-duplication.

A message is UTF-8 JSON holding many records under one key (``records`` for
readings, ``items`` for videos). Unpacking is ``posexplode`` over a declared
schema, so it runs per row inside Spark; de-duplication is one hash
aggregation on the record values, with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.times import parse_utc_text, parse_wall_clock_text, utc_date, utc_hour_start
from tidewater.operators.changes import decode_text, parse_once

# Fields of one reading record, all read as JSON text (numbers keep their digits).
READING_FIELDS = ["gender", "data", "Check", "date"]
# Fields of one video item.
VIDEO_FIELDS = ["kind", "videoId", "publishedAt", "channelId", "title", "description"]

INTEGER_TEXT = r"^-?[0-9]+\z"


def record_array(data: Column, field: str) -> Column:
    """The array under ``field`` of a UTF-8 JSON object; null if there is none."""
    text = decode_text(data)
    # A parser stops after the first value; in an array, text after it makes the whole invalid.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.try_variant_get(F.when(alone, F.try_parse_json(text)), f"$.{field}", "array<variant>")


def array_length(data: Column, field: str) -> Column:
    """How many records a message holds under ``field``; null if it is not a valid message."""
    items = record_array(data, field)
    return F.when(items.isNotNull(), F.size(items))


def explode_records(messages: DataFrame, field: str, fields: list[str], keep: list[str] = (),
                    integers: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of the array under ``field`` in each message's JSON.

    Columns: ``keep`` columns of the message, ``position`` (0-based) and each of
    ``fields``: JSON text, or for ``integers`` also a 64-bit integer, else null. An element
    that is not an object gives a row of nulls. Messages that are not one UTF-8 JSON value,
    lack the key or hold ``[]`` give no rows.
    """
    parsed = parse_once(messages.select(*keep, "data"), "_items", record_array(F.col("data"), field))
    exploded = parsed.select(*keep, F.posexplode("_items").alias("position", "_item"))

    def value(name: str) -> Column:
        found = F.try_variant_get("_item", f"$.{name}", "variant")
        kinds = ("STRING", "BIGINT") if name in integers else ("STRING",)
        return F.when(F.schema_of_variant(found).isin(*kinds), F.try_variant_get("_item", f"$.{name}", "string"))

    return exploded.select(*keep, F.col("position").cast("int").alias("position"),
                           *[value(f).alias(f) for f in fields])


def integer_text(col: Column) -> Column:
    """A JSON integer (or a string of digits with optional minus) as BIGINT, else null."""
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast("bigint"))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Collapse redelivered copies (rows equal in message_id are identical)."""
    return messages.distinct()


def reading_records(messages: DataFrame, distinct: bool = True) -> DataFrame:
    """Reading records typed: gender, data (BIGINT), Check, date_text, date (UTC instant)."""
    src = distinct_messages(messages) if distinct else messages
    recs = explode_records(src, "records", READING_FIELDS, ["message_id", "publish_time"], ("data",))
    return recs.select(
        "message_id", "publish_time", "position", "gender",
        integer_text(F.col("data")).alias("data"), "Check",
        F.col("date").alias("date_text"), parse_utc_text(F.col("date")).alias("date"),
    )


def distinct_readings(records: DataFrame) -> DataFrame:
    """Distinct readings with a valid date: one row per (gender, data, Check, date)."""
    valid = records.filter(F.col("date").isNotNull())
    return valid.select("gender", "data", "Check", "date").distinct()


def video_items(messages: DataFrame, distinct: bool = True) -> DataFrame:
    """Video items with ``publishedAt_ts``, the wall-clock time of an exact ``YYYY-MM-DD HH:MM:SS``."""
    src = distinct_messages(messages) if distinct else messages
    items = explode_records(src, "items", VIDEO_FIELDS, ["message_id", "publish_time"])
    # Callers filter by the time, and a filter would read the item again.
    return parse_once(items, "publishedAt_ts", parse_wall_clock_text(F.col("publishedAt")))


def distinct_video_items(items: DataFrame) -> DataFrame:
    """Distinct items over all six fields, keeping only valid event times (as TIMESTAMP_NTZ)."""
    valid = items.filter(F.col("publishedAt_ts").isNotNull())
    return valid.select("kind", "videoId", F.col("publishedAt_ts").alias("publishedAt"),
                        "channelId", "title", "description").distinct()


def hour_segments(df: DataFrame, ts: str) -> DataFrame:
    """Per UTC hour: its start, the first and last time in it and the row count.

    Each row is placed by its own timestamp, so first and last hours and hours
    after midnight are whole; a grouped aggregate avoids ordering all rows in
    one partition.
    """
    return df.groupBy(utc_hour_start(F.col(ts)).alias("hour_start")).agg(
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"), F.count(F.lit(1)).alias("n_rows")
    )


def day_of(ts: Column, wall_clock: bool = False) -> Column:
    return F.to_date(ts) if wall_clock else utc_date(ts)


def expired(day: Column, as_of: Column, days: int = 90) -> Column:
    """True when a day partition is ``days`` old or older as of ``as_of``."""
    return F.date_add(day, days) <= as_of
