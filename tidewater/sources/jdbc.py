"""Source-database scans over JDBC.

A whole table is read in parallel key ranges: the bounds come from a
``min``/``max`` query pushed to the database, and Spark issues one range
query per partition. A subquery scan pushes arbitrary SQL to the database.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcConnection:
    """Where and how to reach a source database; credentials come from the caller."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    fetch_size: int = 10_000


@dataclass(frozen=True)
class RangeSplit:
    """Split a scan on ``column`` into ``partitions`` ranges between its min and max."""

    column: str
    partitions: int = 8


def _reader(spark: SparkSession, conn: JdbcConnection):
    reader = spark.read.format("jdbc").option("url", conn.url).option("fetchsize", conn.fetch_size)
    for key, value in conn.properties.items():
        reader = reader.option(key, value)
    return reader


def jdbc_query_scan(spark: SparkSession, conn: JdbcConnection, sql: str) -> DataFrame:
    """Run ``sql`` in the database and read its result (one partition)."""
    return _reader(spark, conn).option("dbtable", f"({sql}) q").load()


def key_bounds(spark: SparkSession, conn: JdbcConnection, table: str, column: str) -> tuple[int, int] | None:
    """``(min, max)`` of ``column``, computed by the database; None for an empty table."""
    row = jdbc_query_scan(spark, conn, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}").first()
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def jdbc_table_scan(spark: SparkSession, conn: JdbcConnection, table: str, split: RangeSplit | None = None) -> DataFrame:
    """Read a whole table by its lower-cased name, in parallel ranges when ``split`` is given.

    Rows at the bounds and rows with a null key are included: Spark's first and
    last ranges are open-ended and the first also takes nulls.
    """
    name = table.lower()
    reader = _reader(spark, conn).option("dbtable", name)
    if split is not None:
        bounds = key_bounds(spark, conn, name, split.column)
        if bounds is not None and bounds[1] > bounds[0]:
            reader = (
                reader.option("partitionColumn", split.column)
                .option("lowerBound", bounds[0])
                .option("upperBound", bounds[1] + 1)
                .option("numPartitions", split.partitions)
            )
    return reader.load()
