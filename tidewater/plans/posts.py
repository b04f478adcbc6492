"""Staged post exports: typed load with rejects, then the daily text-cleaning rewrite.

The load splits and types the staged tab-separated files, keeps rejected
records beside the good rows, stages good rows as Parquet (replacing the
staging folder), loads the table from every staged file under the declared
schema and reports its row count. The cleaning step rewrites the whole table
(no row limit) through a staged copy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import text as tx
from tidewater.operators import posts as P
from tidewater.operators.tables import drop_null_rows, limit_rows
from tidewater.session import run_database, run_folder
from tidewater.sinks.files import parquet_overwrite
from tidewater.sinks.tables import table_load_files, table_rewrite, table_row_count
from tidewater.tables import read_table, spread


def _files(spark: SparkSession, root: str) -> DataFrame:
    """Staged post files, spread so that files are split into lines in parallel."""
    return spread(read_table(spark, root, "post_files"))


@dataclass
class PostLoad:
    """Outcome of one load: the loaded table, its rejects and the counts."""

    table: str
    rejects: DataFrame
    rows: int
    rejected: int


def typed_posts(spark: SparkSession, root: str) -> DataFrame:
    """Good post rows as written (line feeds kept), repeats kept."""
    return P.good_posts(P.parse_posts(_files(spark, root)))


def load_posts(spark: SparkSession, files: DataFrame, out: str, database: str) -> PostLoad:
    """Load staged post files into ``<database>.posts`` and keep rejects under ``out``."""
    parsed = P.parse_posts(files).persist()
    rejects_path = f"{out}/rejects"
    P.rejected_posts(parsed, with_reason=True).write.mode("overwrite").parquet(rejects_path)
    stage = f"{out}/staging/posts"
    parquet_overwrite(P.posts_for_load(P.good_posts(parsed)), stage)
    parsed.unpersist()
    target = f"`{database}`.posts"
    table_load_files(spark, f"{stage}/*.parquet", target, P.POST_SCHEMA, f"{out}/tables/posts")
    rejects = spark.read.parquet(rejects_path)
    return PostLoad(target, rejects, table_row_count(spark, target), rejects.count())


def clean_descriptions(df: DataFrame) -> DataFrame:
    """Descriptions reduced to ASCII letters, digits and single spaces between runs."""
    return df.withColumn("description", tx.keep_alphanumeric(F.col("description")))


def posts_batch_etl(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load staged post files into a typed table and return the loaded rows."""
    out = out or run_folder(spark, "posts")
    load = load_posts(spark, _files(spark, root), out, run_database(spark, out, "posts"))
    return spark.table(load.table)


def posts_text_rewrite(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load, then rewrite the posts table with cleaned descriptions through a staged copy."""
    out = out or run_folder(spark, "posts")
    load = load_posts(spark, _files(spark, root), out, run_database(spark, out, "posts"))
    table_rewrite(spark, load.table, clean_descriptions, f"{out}/staging/rewrite", f"{out}/tables/posts_clean")
    return spark.table(load.table)


def posts_typed_read(spark: SparkSession, root: str) -> DataFrame:
    """Staged post files read by position into the ten declared columns."""
    return typed_posts(spark, root)


def posts_malformed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Post records that do not fit the declared schema, with their file."""
    return P.rejected_posts(P.parse_posts(_files(spark, root)))


def posts_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected post records per staged file and first failing check."""
    return P.reject_summary(P.parse_posts(_files(spark, root)))


def posts_drop_null_description(spark: SparkSession, root: str) -> DataFrame:
    """Good posts without the rows whose description is null (empty ones stay)."""
    return drop_null_rows(typed_posts(spark, root), ["description"])


def posts_cleaned_first_rows(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """The first ``n`` cleaned posts by sid (nulls last), then by every other column."""
    cleaned = clean_descriptions(P.posts_for_load(typed_posts(spark, root)))
    order = [F.col("sid").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in P.POST_COLUMNS[1:]]
    return limit_rows(cleaned, n, order)


def _description(spark: SparkSession, root: str, fn, extra: list[Column] | None = None) -> DataFrame:
    posts = typed_posts(spark, root)
    return posts.select("sid", "post_id", fn(F.col("description")).alias("description"), *(extra or []))


def post_description_keep_alnum(spark: SparkSession, root: str) -> DataFrame:
    """Descriptions with each run of non-ASCII-alphanumerics replaced by one space."""
    return _description(spark, root, tx.keep_alphanumeric)


def post_description_newlines(spark: SparkSession, root: str) -> DataFrame:
    """Descriptions with every line feed replaced by a space."""
    return _description(spark, root, tx.replace_newlines)


def post_description_non_word(spark: SparkSession, root: str) -> DataFrame:
    """Descriptions with every non-word code point replaced by a space."""
    return _description(spark, root, tx.replace_non_word)


def post_description_ascii(spark: SparkSession, root: str) -> DataFrame:
    """Descriptions with every non-ASCII code point removed."""
    return _description(spark, root, tx.strip_non_ascii)


def post_description_length(spark: SparkSession, root: str) -> DataFrame:
    """Descriptions with their length in code points."""
    posts = typed_posts(spark, root)
    return posts.select("sid", "post_id", "description", tx.text_length(F.col("description")).alias("count"))


def clean_text(df: DataFrame, col: str = "description") -> DataFrame:
    """The cleaning chain in order: non-word to spaces, drop nulls, strip non-ASCII, count."""
    out = df.withColumn(col, tx.replace_non_word(F.col(col)))
    out = drop_null_rows(out, [col])
    out = out.withColumn(col, tx.strip_non_ascii(F.col(col)))
    return out.withColumn("count", tx.text_length(F.col(col)))


def post_description_clean(spark: SparkSession, root: str) -> DataFrame:
    """All ten post columns with the cleaned description and its length."""
    return clean_text(typed_posts(spark, root))
