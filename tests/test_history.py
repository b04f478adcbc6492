"""State at another time, audits of changes and feeds: against plain Python over the same tables."""

import datetime as dt
import glob
import json
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F
from tidewater.operators import history

EPOCH = dt.datetime(1970, 1, 1)


@pytest.fixture(params=["sf0.01", "odd"])
def root(data_root, request):
    return os.path.join(data_root, request.param)


def rows_of(root, table, columns):
    return duckdb.sql(f"set timezone = 'UTC'; select {columns} from read_parquet('{root}/{table}.parquet')").fetchall()


def parsed(data):
    """The JSON value of a message, in double or single quotes; None if it has none."""
    try:
        text = bytes(data or b"").decode()
        return json.loads(text.replace("'", '"') if text.startswith("{'") else text, parse_float=Decimal)
    except ValueError:
        return None


def valid(doc):
    payload = doc.get("payload") if isinstance(doc, dict) else None
    source = (payload or {}).get("source") or {}
    return bool(payload) and payload.get("op") in list("cudr") and None not in (source.get("table"), source.get("lsn"))


def py_changes(root):
    """Distinct changes as (table, lsn): (op, ts_ms, before, after, image)."""
    found = {}
    for (data,) in rows_of(root, "change_messages", "data"):
        doc = parsed(data)
        if valid(doc):
            p = doc["payload"]
            found[p["source"]["table"], p["source"]["lsn"]] = (
                p["op"], p["source"].get("ts_ms"), p.get("before"), p.get("after"), p.get("after") or p.get("before") or {})
    return found


def day_of(ts_ms):
    return (EPOCH + dt.timedelta(milliseconds=ts_ms)).date()


def test_join_as_of_spreads_a_hot_key(spark):
    events = spark.range(0, 4000, 4).select(F.lit(1).alias("k"), F.col("id").alias("at"))
    versions = spark.range(0, 4000, 100).select(F.when(F.col("id") > 0, 1).alias("k"), F.col("id").alias("at"))
    got = history.join_as_of(events, versions, "k", "at", bucket_rows=50)
    assert {r.at: r.version and r.version.at for r in got.collect()} == {
        at: (at - 1) // 100 * 100 or None if at else None for at in range(0, 4000, 4)}
    none = events.select(F.lit(None).cast("int").alias("k"), "at")
    assert history.join_as_of(none, versions, "k", "at").filter("version is not null").count() == 0


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    text = format(Decimal(value), "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


def test_values_of_other_types_are_told_apart(spark):
    def message(before, after):
        text = '{"payload": {"op": "u", "source": {"table": "t", "lsn": 1, "ts_ms": 0}, "before": %s, "after": %s}}'
        return spark.createDataFrame([("m", text % (before, after))], "message_id string, data string").withColumn(
            "data", F.col("data").cast("binary"))

    found = history.field_changes(message(
        '{"id": 1, "a": 3, "b": "3", "c": 1e3, "d": 12.50, "e": null, "f": true, "g": "x "}',
        '{"id": 1, "a": 3.0, "b": 3, "c": "1000", "d": 100.00, "f": "true", "g": "x", "h": 0.5}'))
    assert {r.field: (r.old_value, r.new_value) for r in found.collect()} == {
        "b": ("3", "3"), "c": ("1000", "1000"), "d": ("12.5", "100"), "f": ("true", "true"), "g": ("x ", "x"), "h": (None, "0.5")}


def test_gaps_go_on_across_ranges_of_the_log(spark):
    commits = spark.range(1000).selectExpr("'t' as table", "id as lsn", "timestamp_seconds(id) as committed_at")
    got = history.log_gaps(commits, commits.filter("lsn in (0, 500)"), bucket_rows=20).orderBy("first_lsn").collect()
    assert [(r.first_lsn, r.last_lsn, r.n_missing) for r in got] == [(1, 499, 499), (501, 999, 499)]
