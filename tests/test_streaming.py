import glob
import json
import os

import pytest

from tidewater.operators import changes as ch

ACCOUNT_FIELDS = ["name", "email", "balance", "status", "branch_id", "updated_at", "tier"]


def change(i, key, lsn, op, ts_ms, balance="1.00"):
    image = {"id": key, "name": f"n{key}", "balance": float(balance)}
    after, before = (None, image) if op == "d" else (image, None)
    return {"payload": {"before": before, "after": after, "op": op,
                        "source": {"table": "accounts", "lsn": lsn, "ts_ms": ts_ms, "name": "src"}}}


def batches_of_changes():
    # Key 7 is hot; lsn 5 arrives late, after lsn 6; message m1 is redelivered.
    b0 = [("m0", change(0, 7, 1, "c", 1000)), ("m1", change(1, 8, 2, "c", 2000)), ("mx", None)]
    b1 = [("m1", change(1, 8, 2, "c", 2000)), ("m2", change(2, 7, 3, "u", 3000)), ("m3", change(3, 8, 6, "d", 86_400_000))]
    b2 = [("m4", change(4, 8, 5, "u", 5000)), ("m5", change(5, 7, 9, "u", 90_000_000, "2.50"))]
    return [b0, b1, b2]


def test_scalar_udf_is_batched(spark):
    from pyspark.sql import types as T

    from tidewater.operators.udf import apply_scalar_udf

    df = spark.createDataFrame([("a",), (None,), ("bc",)], "t string")
    out = apply_scalar_udf(df, "t", lambda s: s.upper() * 2, T.StringType(), "u")
    assert [r["u"] for r in out.collect()] == ["AA", None, "BCBC"]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan


def test_flatten_mixed_from_inferred_envelopes(spark):
    from tidewater.sources.files import json_infer_scan

    # Made-up envelopes of two tables with different row columns.
    texts = [json.dumps(change(0, 1, 1, "c", 1000)),
             json.dumps({"payload": {"before": None, "after": {"id": 5, "code": "B5"}, "op": "r",
                                     "source": {"table": "branches", "lsn": 2, "ts_ms": 1, "name": "src"}}})]
    env = json_infer_scan(spark, spark.createDataFrame([(t,) for t in texts], "text string"))
    flat = ch.cdc_flatten_mixed(env)
    rows = {r["table"]: r for r in flat.collect()}
    assert {"id", "row_name", "balance", "code", "table", "lsn", "op"} <= set(flat.columns)
    assert rows["branches"]["code"] == "B5" and rows["branches"]["row_name"] is None
    assert rows["accounts"]["row_name"] == "n1"
