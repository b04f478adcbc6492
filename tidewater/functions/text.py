"""Free-text cleaning expressions for descriptions and other text columns.

Every function keeps null as null and works on whole values, never prefixes.
Java regular expressions run inside whole-stage code generation, so none of
these needs Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each maximal run of characters outside ASCII letters and digits.
NON_ALNUM_RUN = "[^0-9a-zA-Z]+"
# One code point that is not a Unicode letter, a Unicode number or '_'.
NON_WORD_CHAR = r"[^\p{L}\p{N}_]"
# One code point above U+007F.
NON_ASCII_CHAR = r"[^\x00-\x7F]"


def keep_alphanumeric(col: Column) -> Column:
    """Replace each run of non-ASCII-alphanumeric characters with one space; no trim."""
    return F.regexp_replace(col, NON_ALNUM_RUN, " ")


def replace_newlines(col: Column) -> Column:
    """Replace each line feed with one space; carriage returns and tabs stay."""
    return F.translate(col, "\n", " ")


def replace_non_word(col: Column) -> Column:
    """Replace every code point that is not a letter, number or '_' with one space."""
    return F.regexp_replace(col, NON_WORD_CHAR, " ")


def strip_non_ascii(col: Column) -> Column:
    """Delete every code point above U+007F (emoji, accents, Hangul...)."""
    return F.regexp_replace(col, NON_ASCII_CHAR, "")


def text_length(col: Column) -> Column:
    """Number of Unicode code points (null for null)."""
    return F.char_length(col).cast("int")
