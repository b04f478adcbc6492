"""A source database seen as named tables: over JDBC, or as a folder of Parquet tables.

Jobs such as the full load only need ``read(owner, table, split)``; the same
job code then runs against the live database or against a Parquet copy of it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.jdbc import JdbcConnection, RangeSplit, jdbc_table_scan


class SourceDatabase:
    """Interface: read one table, optionally split into key ranges."""

    def read(self, owner: str, table: str, split: RangeSplit | None = None) -> DataFrame:
        raise NotImplementedError


@dataclass
class JdbcDatabase(SourceDatabase):
    """Tables read over JDBC by their lower-cased ``owner.table`` name."""

    spark: SparkSession
    conn: JdbcConnection
    qualify: bool = True

    def read(self, owner: str, table: str, split: RangeSplit | None = None) -> DataFrame:
        name = f"{owner}.{table}" if self.qualify else table
        return jdbc_table_scan(self.spark, self.conn, name.lower(), split)


@dataclass
class ParquetDatabase(SourceDatabase):
    """Tables stored as ``<root>/<table in lower case>.parquet``."""

    spark: SparkSession
    root: str

    def read(self, owner: str, table: str, split: RangeSplit | None = None) -> DataFrame:
        df = self.spark.read.parquet(f"{self.root.rstrip('/')}/{table.lower()}.parquet")
        if split is None:
            return df
        return range_partitions(df, split)


def range_partitions(df: DataFrame, split: RangeSplit) -> DataFrame:
    """Lay rows out in ``split.partitions`` contiguous ranges of the split column.

    Range bounds are sampled from the data, so each range holds a similar
    share of rows even when keys are unevenly spread; nulls fall in the first.
    """
    return df.repartitionByRange(split.partitions, F.col(split.column).asc_nulls_first())
