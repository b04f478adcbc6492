"""Comma-separated lines split by position, quotes not special."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.events import integer_text


def split_delimited_records(lines: DataFrame, schema: T.StructType, sep: str = ",", line: str = "line") -> DataFrame:
    """Split each line at every ``sep`` into the schema's fields by position.

    Missing fields are null, extra fields are ignored, text is untouched.
    Integer fields take an optional minus and digits, else null.
    """
    parts = F.split(F.col(line), F.lit(sep), -1)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.get(parts, i)
        if isinstance(f.dataType, (T.LongType, T.IntegerType)):
            value = integer_text(raw).try_cast(f.dataType)
        else:
            value = raw.cast(f.dataType)
        cols.append(value.alias(f.name))
    return lines.select(*cols)
