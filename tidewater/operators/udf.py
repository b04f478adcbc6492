"""User functions on a column, vectorised through Arrow.

Library jobs use native expressions; this is the entry point for a caller's
own Python logic. A plain Python function of one value is applied to whole
Arrow batches (a pandas Series at a time), never row by row across the JVM
boundary.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def apply_scalar_udf(df: DataFrame, col: str, fn: Callable, return_type: T.DataType, out: str | None = None,
                     vectorized: bool = False) -> DataFrame:
    """Apply ``fn`` to column ``col`` into ``out`` (default: replace ``col``).

    With ``vectorized=True`` ``fn`` takes and returns a pandas Series;
    otherwise it takes one value (None stays None unless ``fn`` says otherwise).
    """

    def batch(values: pd.Series) -> pd.Series:
        if vectorized:
            return fn(values)
        return values.map(lambda v: None if v is None else fn(v))

    udf = F.pandas_udf(batch, return_type)
    return df.withColumn(out or col, udf(F.col(col)))
