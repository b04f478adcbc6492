"""General table operators: views, projections, null filters, conforming, sets, order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def temp_view_sql(spark: SparkSession, df: DataFrame, name: str, sql: str | None = None) -> DataFrame:
    """Register ``df`` as a session view and run ``sql`` on it (default ``SELECT *``)."""
    df.createOrReplaceTempView(name)
    return spark.sql(sql or f"SELECT * FROM {name}")


def global_view_sql(spark: SparkSession, df: DataFrame, name: str, sql: str | None = None) -> DataFrame:
    """Register ``df`` as a view visible to every session and query it through ``global_temp``."""
    df.createOrReplaceGlobalTempView(name)
    return spark.sql(sql or f"SELECT * FROM global_temp.{name}")


def project_columns(df: DataFrame, columns: Sequence[str], replace: dict[str, Column] | None = None) -> DataFrame:
    """Select ``columns`` in order; a column named in ``replace`` takes that expression."""
    replace = replace or {}
    return df.select(*[replace[c].alias(c) if c in replace else F.col(c) for c in columns])


def drop_null_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``subset``; empty strings are kept."""
    return df.na.drop(how="any", subset=list(subset))


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Impose a target's column names and types: match by name, cast, fail on missing columns."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the target schema: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column."""
    return df.distinct()


def sort_by_time(df: DataFrame, ts: str, folders: Sequence[str] = ()) -> DataFrame:
    """Sort ascending on ``ts``; before a write to ``folders`` only within each of them, without a shuffle."""
    return df.sortWithinPartitions(*folders, ts) if folders else df.orderBy(ts)


def limit_rows(df: DataFrame, n: int, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the result is repeatable (a top-n)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Concatenate by column name, keeping duplicates and filling missing columns with null."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
