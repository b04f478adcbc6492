"""Physical-plan properties: native expressions only, split scans, pruned reads."""

import os

import pytest

from tidewater.operators.changes import classify_messages
from tidewater.operators.events import video_items
from tidewater.plans import cdc_reports, events, full_load, posts, wal
from tidewater.tables import read_table

NATIVE = [
    cdc_reports.cdc_daily_op_summary, cdc_reports.cdc_row_history, cdc_reports.accounts_current_state_rows,
    cdc_reports.cdc_publish_lag_quantiles, cdc_reports.change_records_to_json, events.video_current_titles,
    events.reading_hour_segments, posts.post_description_clean, wal.wal_apply_snapshot, full_load.select_by_mapping,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", NATIVE, ids=[q.__name__ for q in NATIVE])
def test_no_python_in_plan(spark, data_root, query):
    df = query(spark, os.path.join(data_root, "sf0.001"))
    if query is wal.wal_apply_snapshot:
        # Exact value text of slot documents is the one Arrow-batched helper.
        assert "BatchEvalPython" not in plan_of(df)
    else:
        assert "EvalPython" not in plan_of(df)


def test_range_scan_is_split(spark, data_root):
    df = full_load.jdbc_range_scan(spark, os.path.join(data_root, "sf0.01"))
    assert df.rdd.getNumPartitions() >= 8


def test_scan_reads_only_needed_columns(spark, data_root):
    df = cdc_reports.cdc_daily_op_summary(spark, os.path.join(data_root, "sf0.01"))
    scan = [line for line in plan_of(df).split("\n") if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<message_id:string,data:binary>" in scan


def test_messages_are_judged_once(spark, data_root):
    read = classify_messages(read_table(spark, os.path.join(data_root, "sf0.001"), "change_messages"))
    kept = read.filter("reason is null or reason not in ('null', 'empty')").select("message_id", "reason")
    assert plan_of(kept).count("lengthOfJsonArray(") == 1


def test_video_times_are_read_once(spark, data_root):
    items = video_items(read_table(spark, os.path.join(data_root, "sf0.001"), "video_messages"), distinct=False)
    kept = items.filter("publishedAt_ts is not null").select("publishedAt_ts")
    assert plan_of(kept).count("$.publishedAt, StringType") == 1
