"""Plain scans and table operators, and partition folders that are read alone."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.operators.tables import project_columns, sort_by_time, temp_view_sql, union_batches
from tidewater.plans import cdc_reports
from tidewater.sinks.files import read_touched, touched_folders
from tidewater.sources.files import csv_infer_scan, text_line_scan


def test_delimited_and_line_scans(spark, tmp_dir):
    path = f"{tmp_dir}/rules.csv"
    with open(path, "w") as f:
        f.write("OWNER,N\nFIN0,1\n,20\n")
    rows = csv_infer_scan(spark, path)
    assert dict(rows.dtypes)["N"] == "int"
    assert {tuple(r) for r in rows.collect()} == {("FIN0", 1), (None, 20)}
    assert [r.value for r in text_line_scan(spark, path).collect()] == ["OWNER,N", "FIN0,1", ",20"]


def test_view_projection_union_and_order(spark):
    first = spark.createDataFrame([(2, "b"), (1, "a")], "id int, name string")
    second = spark.createDataFrame([(1,), (None,)], "id int")
    both = union_batches(first, second)
    assert sorted(both.collect(), key=str) == sorted([(2, "b"), (1, "a"), (1, None), (None, None)], key=str)
    upper = project_columns(first, ["name", "id"], {"name": F.upper("name")})
    assert upper.columns == ["name", "id"]
    assert [tuple(r) for r in sort_by_time(upper, "id").collect()] == [("A", 1), ("B", 2)]
    assert temp_view_sql(spark, first, "some_rows", "select sum(id) from some_rows").first()[0] == 3


def test_only_touched_folders_are_read(spark, tmp_dir):
    day = dt.date(2025, 1, 6)
    rows = spark.createDataFrame([(1, "a b:c", day), (2, "x", day), (3, None, day), (4, "x", dt.date(2025, 1, 7))],
                                 "id long, table string, change_day date")
    assert read_touched(spark, tmp_dir, [{"table": "x", "change_day": day}], rows.schema) is None
    rows.write.mode("append").partitionBy("table", "change_day").parquet(tmp_dir)
    parts = [{"table": t, "change_day": day} for t in ("a b:c", None, "absent")]
    assert len(touched_folders(spark, tmp_dir, parts)) == 2
    found = read_touched(spark, tmp_dir, parts, rows.schema)
    assert {tuple(r) for r in found.collect()} == {(1, "a b:c", day), (3, None, day)}


def test_rejects_keep_their_bytes(spark, data_root, tmp_dir):
    found = cdc_reports.change_reject_quarantine(spark, f"{data_root}/sf0.001", f"{tmp_dir}/rejects")
    kept = spark.read.parquet(f"{tmp_dir}/rejects")
    assert found.count() == kept.count() > 0
    messages = spark.read.parquet(f"{data_root}/sf0.001/change_messages.parquet").select("message_id", "data").distinct()
    assert kept.select("message_id", "data").exceptAll(messages).isEmpty()
