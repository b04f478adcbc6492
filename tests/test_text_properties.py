"""Property check: the text functions agree with a plain-Python reading of their rules."""

import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions import text as tx

# Characters mixed into generated descriptions: ASCII, accents, combining marks,
# Hangul, CJK, other digits and numbers, emoji with modifiers, spaces and controls.
ALPHABET = (
    "abcXYZ019_ ,.!?'\"\t\n\r-"
    "éüñçÅ" "́̈"
    "한글가힣" "漢字" "٣۷²½Ⅷ" "😀👍🏽🇰🇷❤️" "  "
)


def py_non_word(s: str) -> str:
    return "".join(c if c == "_" or unicodedata.category(c)[0] in "LN" else " " for c in s)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=60, max_size=60))
def test_text_functions_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select(
        "i",
        tx.keep_alphanumeric(F.col("t")).alias("alnum"),
        tx.replace_newlines(F.col("t")).alias("nl"),
        tx.replace_non_word(F.col("t")).alias("nw"),
        tx.strip_non_ascii(F.col("t")).alias("ascii"),
        tx.text_length(F.col("t")).alias("n"),
    ).collect()
    for r in rows:
        s = texts[r["i"]]
        assert r["alnum"] == re.sub(r"[^0-9a-zA-Z]+", " ", s)
        assert r["nl"] == s.replace("\n", " ")
        assert r["nw"] == py_non_word(s)
        assert r["ascii"] == "".join(c for c in s if ord(c) < 128)
        assert r["n"] == len(s)
