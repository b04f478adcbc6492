"""Fields sent in another type than declared. All messages are made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import changes as ch
from tidewater.operators.drift import exact_number

SCHEMA = "message_id string, publish_time timestamp, data binary"
NUMBERS = ["42", "3.0", "1.5", "1e2", "15e-1", "1500e-3", "0.000", "-0.0", " 42", "42 ", "42\n", "007", "5.", "1.005", "1.1000",
           "99999999999999999999", "true", "", "1e-400", "1e99999999999", "-12E+1"]


def messages(spark, *images):
    envelope = '{"payload": {"before": null, "after": %s, "source": {"table": "accounts", "lsn": %d}, "op": "c"}}'
    rows = [(str(i), dt.datetime(2025, 1, 1), bytearray((envelope % (image, i)).encode())) for i, image in enumerate(images)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("dtype,scale", [(T.LongType(), 0), (T.DecimalType(38, 2), 2)])
def test_numbers_are_held_exactly_or_not_at_all(spark, dtype, scale):
    def expected(text):
        try:
            written = json.loads(text, parse_int=str, parse_float=str)
            number = Decimal(written) if isinstance(written, str) and text.strip() == text else None
            if number is None or abs(number.adjusted()) > 36 or number != round(number, scale):
                return None
        except (ValueError, ArithmeticError, TypeError):
            return None
        return None if scale == 0 and abs(number) >= 2**63 else number

    found = spark.createDataFrame([(n,) for n in NUMBERS], "t string").select("t", F.expr(exact_number("t", dtype)).alias("n"))
    assert {r.t: r.n for r in found.collect()} == {n: expected(n) for n in NUMBERS}


def test_change_log_takes_numbers_sent_as_text(spark):
    log = ch.changelog(messages(spark, '{"id": "42", "balance": "12345678901234567890.10", "branch_id": 3.0, "updated_at": 1.5}'))
    row = log.first()
    assert (row.id, row.balance, row.branch_id, row.updated_at) == (42, Decimal("12345678901234567890.10"), 3, None)
