"""File scans: delimited text, JSON, Parquet globs and plain lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def csv_infer_scan(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Delimited text with a header and inferred types (batch only)."""
    return spark.read.csv(path, sep=sep, header=True, inferSchema=True)


def tsv_typed_scan(spark: SparkSession, path: str, schema: T.StructType | str, multiline: bool = False,
                   corrupt_column: str | None = None) -> DataFrame:
    """Tab-separated text with a header, read by position into a declared schema.

    Quoted fields may hold tabs, quotes (doubled) and, with ``multiline``, line
    feeds; a multi-line file is read by one task. With ``corrupt_column`` the
    schema should contain that string column, which receives malformed lines.
    """
    reader = spark.read.schema(schema).option("sep", "\t").option("header", True)
    reader = reader.option("quote", '"').option("escape", '"').option("multiLine", multiline)
    if corrupt_column:
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
    return reader.csv(path)


def json_infer_scan(spark: SparkSession, source: str | DataFrame, text_col: str = "text") -> DataFrame:
    """JSON with one schema inferred over all records; absent fields become null.

    ``source`` is a path of JSON Lines files or a DataFrame with one JSON text per
    row in ``text_col``; either way inference and parsing are distributed.
    Decimals are preferred for fractions so numbers keep every digit.
    """
    if isinstance(source, DataFrame):
        from pyspark.sql import functions as F

        from tidewater.operators.json_schema import as_variant, infer_schema

        schema = infer_schema(source, as_variant(F.col(text_col)))
        parsed = F.from_json(F.col(text_col), schema, {"allowSingleQuotes": "true"})
        return source.select(parsed.alias("_record")).select("_record.*")
    return spark.read.option("prefersDecimal", True).option("allowSingleQuotes", True).json(source)


def parquet_glob_scan(spark: SparkSession, pattern: str, recursive: bool = False) -> DataFrame:
    """Every Parquet file that matches a wildcard path (``recursive`` walks folders)."""
    if recursive:
        folder, _, name = pattern.rpartition("/")
        return spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", name).parquet(folder)
    return spark.read.parquet(pattern)


def text_line_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of text, in column ``value``."""
    return spark.read.text(path)


CORRUPT_COLUMN = "_corrupt_record"


def drop_malformed(spark: SparkSession, path: str, schema: T.StructType, staging: str, sep: str = "\t",
                   multiline: bool = True) -> tuple[DataFrame, DataFrame]:
    """Read delimited files into ``schema`` and split good rows from malformed lines.

    The permissive reader marks lines that do not fit (wrong field count, bad
    numbers) in a corrupt-record column. Which lines it marks can depend on the
    columns a later query selects, so every column is staged to Parquet first
    and both outputs are read from the stage: the split is then fixed.
    Returns ``(good, rejected)``; rejected rows hold the raw line.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    raw = tsv_typed_scan(spark, path, full, multiline, CORRUPT_COLUMN) if sep == "\t" else (
        spark.read.schema(full).option("sep", sep).option("header", True).option("quote", '"')
        .option("escape", '"').option("multiLine", multiline).option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN).csv(path)
    )
    raw.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    good = staged.filter(staged[CORRUPT_COLUMN].isNull()).drop(CORRUPT_COLUMN)
    rejected = staged.filter(staged[CORRUPT_COLUMN].isNotNull()).select(CORRUPT_COLUMN)
    return good, rejected
