import datetime as dt
import json
import os

from tidewater.plans.events import READING_SCHEMA, READINGS, ingest_events
from tidewater.session import run_database
from tidewater.sinks.files import read_hourly_csv

MSG = "message_id string, publish_time timestamp, data binary"


def test_ingest_expires_and_never_doubles(spark, tmp_dir):
    docs = [{"records": [{"gender": "F", "data": 1, "Check": "Y", "date": "2025-01-20 10:00:00"},
                         {"gender": "F", "data": 2, "Check": "Y", "date": "2025-01-21 00:00:00"},
                         {"gender": "M", "data": 3, "date": "bad"}]},
            {"records": [{"gender": "F", "data": 2, "Check": "Y", "date": "2025-01-21 00:00:00"}]}]
    msgs = spark.createDataFrame([(f"m{i}", None, json.dumps(d).encode()) for i, d in enumerate(docs)], MSG)
    db = run_database(spark, tmp_dir, "t")
    first = ingest_events(spark, msgs, READINGS, tmp_dir, db, dt.date(2025, 4, 19))
    assert first.written == 2 and first.expired_days == []
    again = ingest_events(spark, msgs, READINGS, tmp_dir, db, dt.date(2025, 4, 20))
    assert again.written == 0 and again.expired_days == [dt.date(2025, 1, 20)]
    rows = spark.table(first.table).collect()
    assert [(r["data"], str(r["day"])) for r in rows] == [(2, "2025-01-21")]
    parts = os.listdir(os.path.join(tmp_dir, f"{db}.db", "events"))
    assert "day=2025-01-20" not in parts and "day=2025-01-21" in parts
    assert read_hourly_csv(spark, first.files, READING_SCHEMA).count() == 2
    assert spark.read.parquet(first.rejects).count() == 1
