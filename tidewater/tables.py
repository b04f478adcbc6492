"""Access to the input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least as many partitions as the cluster has cores.

    Large inputs already arrive in many file splits and are left alone (no
    shuffle). A small input held in a few splits (e.g. one Parquet row group)
    would leave CPU-heavy parsing to one task; it is redistributed
    round-robin, which costs one cheap shuffle of a small input.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def read_messages(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a message table spread for parallel parsing (see :func:`spread`)."""
    return spread(read_table(spark, root, name))
