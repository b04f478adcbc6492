"""Values whose type is not the declared one, such as numbers sent as text.

The expressions are made as SQL text: they are long, and Spark parses a text much faster than
Python can put the same expression together.
"""

from __future__ import annotations

from pyspark.sql import types as T

# A JSON number: whole digits (1), fraction digits (3) and exponent (5).
JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.([0-9]+))?([eE]([+-]?[0-9]+))?\z"
# The next number outside quotes (2), after all that stands between it and the number before it (1).
NEXT_NUMBER = (r"""\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|\x27[^\x27\\]*+(?:\\.[^\x27\\]*+)*+\x27|[^"\x270-9-]++)*+)"""
               r"""(-?[0-9][0-9.eE+-]*+)""")


def is_number(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.LongType, T.IntegerType, T.DecimalType))


def numbers_quoted(json: str) -> str:
    """SQL for JSON text with every number in quotes: read as text, it keeps its digits, which Spark would rewrite."""
    return f"regexp_replace({json}, r'{NEXT_NUMBER}', '$1\"$2\"')"


def all_text(schema: T.StructType) -> T.StructType:
    """The fields of ``schema``, each declared as text."""
    return T.StructType([T.StructField(name, T.StringType()) for name in schema.fieldNames()])


def exact_number(text: str, dtype: T.DataType) -> str:
    """SQL for the number written in ``text`` (SQL too); null if ``dtype`` cannot hold it exactly, or it is none.

    3.0 and 1e2 are whole numbers, 1.5 is not; a space before or after the digits makes a text no number.
    """
    scale = dtype.scale if isinstance(dtype, T.DecimalType) else 0
    part = f"regexp_extract({text}, r'{JSON_NUMBER}', %d)"
    digits = f"concat({part % 1}, {part % 3})"
    decimals = f"length(rtrim('0', {digits})) - length({part % 1}) - coalesce(try_cast({part % 5} as int), 0)"
    return (f"case when {text} rlike r'{JSON_NUMBER}' and ({decimals} <= {scale} or {digits} rlike '^0*$') "
            f"then try_cast(try_cast({text} as decimal(38,{scale})) as {dtype.simpleString()}) end")


def with_exact_numbers(row: str, schema: T.StructType) -> str:
    """SQL for a struct of texts as sent (``row``, SQL too), turned into ``schema``; null stays null."""
    fields = [f"'{f.name}', " + (exact_number(f"{row}.{f.name}", f.dataType) if is_number(f.dataType) else f"{row}.{f.name}")
              for f in schema.fields]
    return f"case when {row} is not null then named_struct({', '.join(fields)}) end"
