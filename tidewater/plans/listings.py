"""Listing lines: comma-separated text loaded into a replaced table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.operators.delimited import split_delimited_records
from tidewater.operators.tables import conform_schema
from tidewater.session import run_database, run_folder
from tidewater.sinks.tables import table_overwrite
from tidewater.tables import read_table

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("price", T.LongType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("condition", T.StringType()),
    ]
)


def load_listings(spark: SparkSession, lines: DataFrame, target: str, path: str | None = None) -> None:
    """Split every line (headers and empty lines included) and replace ``target``."""
    table_overwrite(conform_schema(split_delimited_records(lines, LISTING_SCHEMA), LISTING_SCHEMA), target, path)


def listing_delimited_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all listing lines into a replaced table and return it."""
    out = run_folder(spark, "listings")
    database = run_database(spark, out, "listings")
    target = f"`{database}`.listings"
    load_listings(spark, read_table(spark, root, "listing_lines"), target, f"{out}/tables/listings")
    return spark.table(target)
