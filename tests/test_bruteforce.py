"""Queries without expected-result SQL, checked against plain-Python computations over the same tables."""

import csv
import datetime as dt
import io
import json
import os
import re
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from tidewater.plans import cdc_reports, events, posts, wal

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def rows_of(root, table, cols="*"):
    con = duckdb.connect()
    return con.execute(f"SELECT {cols} FROM read_parquet('{root}/{table}.parquet')").fetchall()


def py_posts(root):
    good, bad = [], []
    int_cols = (0, 1, 3, 4, 6, 8, 9)
    for path, content in rows_of(root, "post_files", "file_path, content"):
        for rec in list(csv.reader(io.StringIO(content, newline=""), delimiter="\t", quotechar='"'))[1:]:
            ok = len(rec) == 10
            vals = []
            for i, v in enumerate(rec[:10]):
                v = None if v == "" else v
                if ok and i in int_cols and v is not None:
                    if not re.fullmatch(r"-?[0-9]+", v) or not -2**31 <= int(v) < 2**31:
                        ok = False
                    else:
                        v = int(v)
                if ok and i == 5 and v is not None:
                    if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?", v):
                        ok = False
                vals.append(v)
            (good if ok else bad).append(tuple(vals) if ok else path)
    return good, bad


def test_posts_typed_read_rows(spark, root):
    good, bad = py_posts(root)
    got = posts.posts_typed_read(spark, root).select(
        "sid", "sid_profile", "post_id", "profile_id", "location_id",
        F.date_format("cts", "yyyy-MM-dd HH:mm:ss.SSS").alias("cts"), "post_type", "description", "numbr_likes",
        "number_comments").collect()
    want = sorted((r[0], r[2], r[7]) for r in good)
    assert sorted((r[0], r[2], r[7]) for r in got) == want
    assert posts.posts_malformed_quarantine(spark, root).count() == len(bad)


def py_slot_changes(root):
    out = []
    seen = set()
    for lsn, xid, data in rows_of(root, "slot_records", "lsn, xid, data"):
        if lsn in seen:
            continue
        seen.add(lsn)
        doc = json.loads(data, parse_float=str, parse_int=str)
        for pos, c in enumerate(doc["change"]):
            out.append((lsn, pos, c))
    return out


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def test_wal_explode_and_typed(spark, root):
    want = {(lsn, pos): [text(v) for v in c.get("columnvalues")] if "columnvalues" in c else None
            for lsn, pos, c in py_slot_changes(root)}
    got = {(r["lsn"], r["position"]): r["column_values"] for r in wal.wal_change_explode(spark, root).collect()}
    assert got == want
    typed = {(r["lsn"], r["position"]): r for r in wal.wal_ledger_changes_typed(spark, root).collect()}
    for (lsn, pos), values in want.items():
        if values is not None:
            assert typed[(lsn, pos)]["amount"] == Decimal(values[2])


def test_wal_apply_snapshot(spark, root):
    def order(lsn):
        hi, lo = lsn.split("/")
        return int(hi, 16), int(lo, 16)

    state = {}
    for lsn, pos, c in sorted(py_slot_changes(root), key=lambda t: (order(t[0]), t[1])):
        if c["kind"] == "delete":
            state.pop(int(c["oldkeys"]["keyvalues"][0]), None)
        else:
            vals = dict(zip(c["columnnames"], c["columnvalues"]))
            key = int(c["oldkeys"]["keyvalues"][0]) if c["kind"] == "update" else int(vals["id"])
            state[key] = Decimal(vals["amount"])
    got = {r["id"]: r["amount"] for r in wal.wal_apply_snapshot(spark, root).collect()}
    assert got == state


def py_items(root, table, key):
    out = []
    for mid, pt, data in rows_of(root, table, "message_id, publish_time, data"):
        try:
            doc = json.loads(bytes(data).decode("utf-8"))
        except (ValueError, UnicodeDecodeError):
            continue
        arr = doc.get(key) if isinstance(doc, dict) else None
        if isinstance(arr, list):
            for pos, item in enumerate(arr):
                out.append((mid, pt, pos, item if isinstance(item, dict) else {}))
    return out


def test_video_current_titles(spark, root):
    latest = {}
    for mid, pt, pos, item in py_items(root, "video_messages", "items"):
        vid = item.get("videoId")
        if vid is None:
            continue
        k = (pt, mid, pos)
        if vid not in latest or k > latest[vid][0]:
            latest[vid] = (k, item.get("title"))
    got = {r["videoId"]: r["title"] for r in events.video_current_titles(spark, root).collect()}
    assert got == {v: t for v, (_, t) in latest.items()}


TIME = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")


def py_readings(root):
    seen_msgs = set()
    out = set()
    for mid, pt, pos, r in py_items(root, "reading_messages", "records"):
        d = r.get("date")
        if not isinstance(d, str) or not TIME.fullmatch(d):
            continue
        try:
            ts = dt.datetime.strptime(d, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        data = r.get("data")
        data = int(data) if isinstance(data, int) or (isinstance(data, str) and re.fullmatch(r"-?[0-9]+", data)) else None
        out.add((r.get("gender"), data, r.get("Check"), ts))
    return out


def test_reading_event_ingest(spark, root):
    recs = py_readings(root)
    as_of = dt.date(2025, 4, 20)
    want = sorted(((g, d, c, ts.isoformat()) for g, d, c, ts in recs if ts.date() + dt.timedelta(days=90) > as_of),
                  key=repr)
    table = events.reading_event_ingest(spark, root)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        got = table.select("gender", "data", "Check", F.date_format("date", "yyyy-MM-dd'T'HH:mm:ss")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    assert sorted((tuple(r) for r in got), key=repr) == want


def test_reading_hourly_files_round_trip(spark, root):
    got = events.reading_hourly_files(spark, root)
    assert got.count() == len(py_readings(root))
    assert got.filter(F.col("hour").rlike("^[0-9]{2}$") & F.col("year").rlike("^[0-9]{4}$")).count() == got.count()


def test_reject_quarantine_and_topic_decode(spark, root):
    reasons = {}
    for mid, data in rows_of(root, "change_messages", "message_id, data"):
        if data is None:
            reasons[mid] = "null"
            continue
        data = bytes(data)
        if not data:
            reasons[mid] = "empty"
            continue
        try:
            txt = data.decode("utf-8")
        except UnicodeDecodeError:
            reasons[mid] = "utf8"
            continue
        try:
            doc = json.loads(txt.replace("'", '"') if txt.lstrip().startswith("{'") else txt)
            assert isinstance(doc, dict)
        except (ValueError, AssertionError):
            reasons[mid] = "json"
            continue
        p = doc.get("payload") or {}
        src = p.get("source") or {}
        if p.get("op") not in ("c", "u", "d", "r") or src.get("table") is None or src.get("lsn") is None:
            reasons[mid] = "envelope"
    got = {r["message_id"]: r["reason"] for r in cdc_reports.change_reject_quarantine(spark, root).collect()}
    assert got == reasons


def test_daily_keys_estimate_within_five_percent(spark, root):
    from tidewater.operators import changes as ch

    changes = ch.with_change_time(cdc_reports.distinct_valid_changes(spark, root, F.col("image.id").alias("id")))
    exact = {(str(r[0]), r[1]): (r[2], r[3]) for r in changes.groupBy("change_day", "table")
             .agg(F.count_distinct("id"), F.count(F.lit(1))).collect()}
    for r in cdc_reports.cdc_daily_keys_approx(spark, root).collect():
        e, n_changes = exact[(str(r["change_day"]), r["table"])]
        assert r["n_changes"] == n_changes
        assert abs(r["n_keys_estimate"] - e) <= 0.05 * e


def test_records_to_json_law(spark, root):
    recs = cdc_reports.change_records_to_json(spark, root).collect()
    log = {(r["table"], r["lsn"]): r for r in cdc_reports.changelog_rows(spark, root).collect()}
    for r in recs:
        obj = json.loads(r["record"], parse_float=Decimal)
        row = log[(r["table"], r["lsn"])].asDict()
        assert list(obj) == list(row)
        for k, v in row.items():
            assert obj[k] == v, (k, obj[k], v)
