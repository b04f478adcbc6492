import json

import pytest
from tidewater.operators.delimited import split_delimited_records
from tidewater.plans.listings import LISTING_SCHEMA
from tidewater.plans.wal import capture_slot, drain_slot


def test_listing_lines(spark):
    # Listing lines made up for the test, bad prices and short lines included.
    lines = spark.createDataFrame([("a1,9500,acme,good",), ("a2,n/a,acme,fair",), ("a3,100",), ("",),
                                   ("a4,1,200,x,y",), ("a5,-1, Good ,",)], "line string")
    got = [tuple(r) for r in split_delimited_records(lines, LISTING_SCHEMA).collect()]
    assert got == [("a1", 9500, "acme", "good"), ("a2", None, "acme", "fair"), ("a3", 100, None, None),
                   ("", None, None, None), ("a4", 1, "200", "x"), ("a5", -1, " Good ", "")]


SLOT = [
    ("0/16B3748", "1", json.dumps({"timestamp": "2024-01-01 09:00:00.123456+09", "change": [
        {"kind": "insert", "schema": "sales", "table": "accounts", "columnnames": ["id", "balance", "note"],
         "columnvalues": [1, "__BIG__", None]},
        {"kind": "delete", "schema": "sales", "table": "accounts", "oldkeys": {"keynames": ["id"], "keyvalues": [2]}},
    ]}, indent="\t").replace('"__BIG__"', "12345678901234567890.10")),
    ("0/16B3800", "2", '{"timestamp": "2024-01-01 09:00:01+09", "change": []}'),
]


def test_slot_advances_after_a_failed_advance(spark, tmp_dir):
    recs, moved = spark.createDataFrame(SLOT, "lsn string, xid string, data string"), []

    def broken(lsn):
        raise ConnectionError(lsn)

    with pytest.raises(ConnectionError):
        capture_slot(spark, recs, f"{tmp_dir}/landed", broken)
    assert capture_slot(spark, recs, f"{tmp_dir}/landed", moved.append) == 0
    assert moved == ["0/16B3800"] and spark.read.parquet(f"{tmp_dir}/landed").count() == 2
    capture_slot(spark, recs.limit(0), f"{tmp_dir}/landed", moved.append)
    assert len(moved) == 1


def test_slot_is_drained_in_bounded_peeks_that_read_only_their_days(spark, tmp_dir):
    """The records are made up: ten transactions on each of three days."""
    pending = [(f"0/{i + 16:X}", str(i), '{"timestamp": "2025-01-0%d 10:00:00+00", "change": []}' % (1 + i // 10)) for i in range(30)]
    slot, peeks = list(pending), []

    def peek():
        peeks.append(len(slot[:7]))
        return spark.createDataFrame(slot[:7], "lsn string, xid string, data string")

    def advance(lsn):
        while slot and int(slot[0][0][2:], 16) <= int(lsn[2:], 16):
            slot.pop(0)

    path = f"{tmp_dir}/landed"
    assert drain_slot(spark, peek, path, advance) == 30 and peeks == [7, 7, 7, 7, 2, 0]
    # A file that nobody can read shows that other days are left alone.
    with open(f"{path}/commit_day=2025-01-01/broken.parquet", "w") as broken:
        broken.write("not parquet")
    slot.extend(pending[25:])
    assert drain_slot(spark, peek, path, advance) == 0 and not slot
