import datetime as dt
import json

from pyspark.sql import functions as F

from tidewater.operators import events as E
from tidewater.plans.events import READING_SCHEMA, VIDEO_SCHEMA
from tidewater.sinks.files import hourly_csv_sink, read_hourly_csv

MSG = "message_id string, publish_time timestamp, data binary"

READINGS = [
    {"records": [{"gender": "F", "data": 1, "Check": "Y", "date": "2024-01-01 22:05:00"},
                 {"gender": "M", "data": 2, "Check": None, "date": "2024-01-01 23:10:00"}]},
    {"records": [{"gender": "M", "data": 2, "Check": None, "date": "2024-01-01 23:10:00"},
                 {"gender": "F", "data": 3, "Check": "N", "date": "2024-01-02 00:00:00"}]},
    {"records": [{"data": 4, "date": "2024-01-01 22:30:00"}]},
    {"records": []},
]


def reading_messages(spark, docs, extra=()):
    rows = [(f"r{i}", None, json.dumps(d).encode()) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows + list(extra), MSG)


def test_five_records_become_four_rows_by_hour(spark):
    recs = E.reading_records(reading_messages(spark, READINGS, [("r0", None, json.dumps(READINGS[0]).encode())]))
    good = E.distinct_readings(recs)
    assert good.count() == 4
    hours = E.hour_segments(good, "date").select(
        F.date_format(F.col("hour_start"), "HH").alias("h"), "n_rows", F.unix_micros("hour_start").alias("u")
    ).collect()
    by_start = {r["u"]: r["n_rows"] for r in hours}
    base = int(dt.datetime(2024, 1, 1, 22, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert by_start == {base: 2, base + 3_600_000_000: 1, base + 7_200_000_000: 1}


def test_expiry_boundary(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 20),), (dt.date(2025, 1, 21),)], "day date")
    got = dict(df.select("day", E.expired(F.col("day"), F.lit(dt.date(2025, 4, 20)))).collect())
    assert got == {dt.date(2025, 1, 20): True, dt.date(2025, 1, 21): False}


def test_integer_text_and_strict_times(spark):
    docs = [{"records": [{"data": "-12", "date": "2025-02-30 10:00:00"}, {"data": "1.5", "date": "2025-1-6 1:00:00"},
                         {"data": 2**41, "date": ""}, {"data": " 7", "date": "2025-01-06 01:00:00"}]}]
    rows = E.reading_records(reading_messages(spark, docs)).orderBy("position").collect()
    assert [r["data"] for r in rows] == [-12, None, 2**41, None]
    assert [r["date"] is None for r in rows] == [True, True, True, False]


def test_hourly_csv_round_trip_is_exact(spark, tmp_dir):
    # Made-up items with awkward text.
    items = [("k", "v1", dt.datetime(2025, 1, 6, 0, 19, 38), "c", ' M', 'line1\nline2\t"q",x 😀 한글'),
             ("k", "v2", dt.datetime(2025, 1, 5, 23, 59, 59), "c", "", None)]
    df = spark.createDataFrame(items, VIDEO_SCHEMA)
    hourly_csv_sink(df, tmp_dir, "publishedAt", wall_clock=True)
    back = {r["videoId"]: r for r in read_hourly_csv(spark, tmp_dir, VIDEO_SCHEMA).collect()}
    assert back["v1"]["title"] == " M" and back["v1"]["description"] == items[0][5]
    assert back["v2"]["title"] == "" and back["v2"]["description"] is None
    assert (back["v1"]["day"], back["v1"]["hour"]) == ("06", "00")
    assert (back["v2"]["day"], back["v2"]["hour"]) == ("05", "23")
    assert back["v1"]["publishedAt"] == items[0][2]


def test_reading_csv_keeps_instants(spark, tmp_dir):
    df = spark.createDataFrame([("F", 1, None, dt.datetime(2024, 1, 1, 23, 10, tzinfo=dt.timezone.utc))], READING_SCHEMA)
    hourly_csv_sink(df, tmp_dir, "date")
    back = read_hourly_csv(spark, tmp_dir, READING_SCHEMA)
    r = back.select("Check", "hour", "day", F.unix_micros("date").alias("u")).first()
    assert r["Check"] is None and (r["day"], r["hour"]) == ("01", "23")
    assert r["u"] == int(dt.datetime(2024, 1, 1, 23, 10, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_video_state_merge_keeps_newest(spark, tmp_dir):
    from tidewater.plans.events import merge_video_state

    def msgs(mid, t, title):
        doc = {"items": [{"kind": "k", "videoId": "v1", "publishedAt": "2025-01-06 00:00:00", "title": title}]}
        return spark.createDataFrame([(mid, dt.datetime(2025, 1, 6, t, tzinfo=dt.timezone.utc), json.dumps(doc).encode())], MSG)

    state, stage = f"{tmp_dir}/state", f"{tmp_dir}/stage"
    merge_video_state(spark, E.video_items(msgs("m2", 5, "new")), state, stage)
    out = merge_video_state(spark, E.video_items(msgs("m1", 3, "old")), state, stage + "2").collect()
    assert [(r["videoId"], r["title"]) for r in out] == [("v1", "new")]


def test_odd_elements_do_not_hide_good_records(spark):
    # Made-up messages: mixed elements, single quotes, text after the object, values of other types.
    texts = ['{"records":[{"gender":"F","data":7},"x",null,{"gender":5,"data":"8","Check":true}]}',
             "{'records':[{'gender':'F'}]}", '{"records":[{"gender":"F"}]} tail']
    rows = spark.createDataFrame([(bytearray(t.encode()),) for t in texts], "data binary")
    found = E.explode_records(rows, "records", E.READING_FIELDS, integers=("data",)).orderBy("position").collect()
    assert [(r.position, r.gender, r.data, r.Check) for r in found] == [
        (0, "F", "7", None), (1, None, None, None), (2, None, None, None), (3, None, "8", None)]
