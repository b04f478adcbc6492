from pyspark.sql import functions as F

from tidewater.functions import text as tx
from tidewater.plans.posts import clean_text

# Inputs and expected outputs of each cleaning function; spaces matter.
CASES = [
    {"in": "Hi, there!!", "alnum": "Hi there ", "newlines": "Hi, there!!", "non_word": "Hi  there  ",
     "ascii": "Hi, there!!", "clean": "Hi  there  ", "count": 11},
    {"in": "a\nb", "alnum": "a b", "newlines": "a b", "non_word": "a b", "ascii": "a\nb", "clean": "a b", "count": 3},
    {"in": "snake_case", "alnum": "snake case", "newlines": "snake_case", "non_word": "snake_case",
     "ascii": "snake_case", "clean": "snake_case", "count": 10},
    {"in": "café 😀 ok", "alnum": "caf ok", "newlines": "café 😀 ok", "non_word": "café   ok", "ascii": "caf  ok",
     "clean": "caf   ok", "count": 8},
    {"in": "한글", "alnum": " ", "newlines": "한글", "non_word": "한글", "ascii": "", "clean": "", "count": 0},
    {"in": "", "alnum": "", "newlines": "", "non_word": "", "ascii": "", "clean": "", "count": 0},
]


def test_cleaning_functions(spark):
    df = spark.createDataFrame([(c["in"],) for c in CASES] + [(None,)], "t string")
    out = df.select(
        "t",
        tx.keep_alphanumeric(F.col("t")).alias("alnum"),
        tx.replace_newlines(F.col("t")).alias("newlines"),
        tx.replace_non_word(F.col("t")).alias("non_word"),
        tx.strip_non_ascii(F.col("t")).alias("ascii"),
    ).collect()
    got = {r["t"]: r for r in out}
    for c in CASES:
        row = got[c["in"]]
        for k in ("alnum", "newlines", "non_word", "ascii"):
            assert row[k] == c[k], (c["in"], k, row[k])
    assert all(v is None for v in got[None].asDict().values())


def test_clean_chain_drops_null_and_counts(spark):
    df = spark.createDataFrame([(i, c["in"]) for i, c in enumerate(CASES)] + [(99, None)], "sid int, description string")
    out = {r["sid"]: r for r in clean_text(df).collect()}
    assert 99 not in out
    for i, c in enumerate(CASES):
        assert out[i]["description"] == c["clean"]
        assert out[i]["count"] == c["count"]


def test_length_counts_code_points(spark):
    df = spark.createDataFrame([("😀",), ("👍🏽",), ("a\nb",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(tx.text_length(F.col("t"))).collect()]
    assert got == [1, 2, 3, 0, None]


def test_keep_alnum_is_idempotent(spark):
    df = spark.createDataFrame([(c["in"],) for c in CASES], "t string")
    once = df.select(tx.keep_alphanumeric(F.col("t")).alias("t"))
    twice = once.select(tx.keep_alphanumeric(F.col("t")).alias("t"))
    assert sorted(r[0] for r in once.collect()) == sorted(r[0] for r in twice.collect())
