"""Full load: copy enabled manifest tables to Parquet snapshots and warehouse tables.

The manifest lists ``OWNER.TABLE`` names; the source table is the lower-cased
name. Rename rules are read once. Each table is read (in key ranges when a
split column is given), renamed all at once, written to a snapshot folder
that refuses to be overwritten, and published to the warehouse from the
snapshot, so the source is scanned once. Tables load concurrently.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.names import lower_names, split_qualified_name
from tidewater.operators import mapping as M
from tidewater.operators.tables import global_view_sql
from tidewater.session import run_folder
from tidewater.sinks.files import parquet_snapshot
from tidewater.sinks.tables import load_report, table_overwrite
from tidewater.sources.database import ParquetDatabase, SourceDatabase
from tidewater.sources.jdbc import RangeSplit
from tidewater.tables import read_table

EXEMPT_OWNERS = ("MST0",)
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("owner", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
    ]
)


def manifest_names(manifest: DataFrame) -> DataFrame:
    """Split ``qualified_name`` into owner and table and derive the lower-case source name."""
    owner, table = split_qualified_name(F.col("qualified_name"))
    return manifest.select(
        "qualified_name", owner.alias("owner"), table.alias("table_name"),
        lower_names(F.col("qualified_name")).alias("source_table"), "enabled",
    )


def enabled_tables(manifest: DataFrame) -> DataFrame:
    return manifest_names(manifest).filter(F.col("enabled") & F.col("table_name").isNotNull())


def ensure_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")


def full_load(
    spark: SparkSession,
    db: SourceDatabase,
    manifest: DataFrame,
    mapping: DataFrame,
    snapshot_root: str,
    warehouse_root: str,
    exempt: Sequence[str] = EXEMPT_OWNERS,
    split_columns: dict[str, str] | None = None,
    partitions: int = 8,
    parallelism: int = 4,
) -> DataFrame:
    """Copy every enabled manifest table; returns one report row per table.

    ``split_columns`` maps a table name to a key column that splits its read
    into ``partitions`` ranges. The warehouse table is ``<OWNER>.<TABLE>``.
    """
    tables = enabled_tables(manifest)
    rules = M.collect_rules(M.applicable_rules(mapping, tables, exempt))
    names = [(r["owner"], r["table_name"]) for r in tables.select("owner", "table_name").collect()]
    split_columns = split_columns or {}

    def load_one(owner: str, table: str) -> tuple:
        split = RangeSplit(split_columns[table], partitions) if table in split_columns else None
        source = db.read(owner, table, split)
        renamed = M.rename_by_mapping(source, rules.get((owner, table), []))
        rows = load_report(renamed, lambda d: parquet_snapshot(d, snapshot_root, owner, table))
        snapshot = spark.read.parquet(f"{snapshot_root.rstrip('/')}/{owner}-{table}")
        ensure_database(spark, owner, f"{warehouse_root.rstrip('/')}/{owner}.db")
        table_overwrite(snapshot, f"`{owner}`.`{table}`", f"{warehouse_root.rstrip('/')}/{owner}.db/{table}")
        return owner, table, rows, renamed.columns

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        report = list(pool.map(lambda n: load_one(*n), names))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def reconcile(source: DataFrame, target: DataFrame) -> dict[str, int]:
    """Compare two tables as multisets, matching columns by position; nulls match nulls.

    One aggregation over both sides counts each distinct row per side, instead
    of two ``exceptAll`` passes.
    """
    cols = [f"c{i}" for i in range(len(source.columns))]
    s = source.toDF(*cols).withColumn("_s", F.lit(1)).withColumn("_t", F.lit(0))
    t = target.toDF(*cols).withColumn("_s", F.lit(0)).withColumn("_t", F.lit(1))
    counts = s.unionByName(t).groupBy(*cols).agg(F.sum("_s").alias("s"), F.sum("_t").alias("t"))
    row = counts.agg(
        F.sum("s").alias("source_rows"), F.sum("t").alias("target_rows"),
        F.sum(F.greatest(F.col("s") - F.col("t"), F.lit(0))).alias("only_in_source"),
        F.sum(F.greatest(F.col("t") - F.col("s"), F.lit(0))).alias("only_in_target"),
    ).first()
    return {k: int(row[k] or 0) for k in ("source_rows", "target_rows", "only_in_source", "only_in_target")}


# --------------------------------------------------------------------------- queries over a data folder


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "table_manifest"), read_table(spark, root, "rename_rules")


def manifest_name_split(spark: SparkSession, root: str) -> DataFrame:
    """Each manifest entry split into owner and table, with its lower-case source name."""
    return manifest_names(read_table(spark, root, "table_manifest"))


def rename_rule_lookup(spark: SparkSession, root: str, exempt: Sequence[str] = EXEMPT_OWNERS) -> DataFrame:
    """The rename rules that apply to each enabled manifest table."""
    manifest, rules = _inputs(spark, root)
    return M.applicable_rules(rules, enabled_tables(manifest), exempt)


def _table_rules(spark: SparkSession, root: str, owner: str, table: str) -> list[tuple[str, str]]:
    rules = read_table(spark, root, "rename_rules")
    tables = spark.createDataFrame([(owner, table)], "owner string, table_name string")
    return M.collect_rules(M.applicable_rules(rules, tables)).get((owner, table), [])


def rename_budget_columns(spark: SparkSession, root: str) -> DataFrame:
    """budget_lines with every column kept, renamed at once by the FIN0 BUDGET_LINES rules."""
    df = ParquetDatabase(spark, root).read("FIN0", "BUDGET_LINES")
    return M.rename_by_mapping(df, _table_rules(spark, root, "FIN0", "BUDGET_LINES"))


def select_by_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Only the mapped budget_lines columns, under their new names."""
    df = ParquetDatabase(spark, root).read("FIN0", "BUDGET_LINES")
    return M.select_by_mapping(df, _table_rules(spark, root, "FIN0", "BUDGET_LINES"))


def jdbc_range_scan(spark: SparkSession, root: str, partitions: int = 8) -> DataFrame:
    """budget_lines read in ``partitions`` key ranges of bdgt_id."""
    return ParquetDatabase(spark, root).read("FIN0", "BUDGET_LINES", RangeSplit("bdgt_id", partitions))


def full_load_copy(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the full load from the Parquet copy of the source database; returns the report."""
    out = out or run_folder(spark, "full-load")
    manifest, rules = _inputs(spark, root)
    report = full_load(spark, ParquetDatabase(spark, root), manifest, rules, f"{out}/snapshots",
                       f"{out}/warehouse", split_columns={"BUDGET_LINES": "bdgt_id"})
    return report


def global_view_copy(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Copy FIN0.CONTRACT_INFO with its renames through a global view, save it and read it back."""
    out = out or run_folder(spark, "view-copy")
    source = ParquetDatabase(spark, root).read("FIN0", "CONTRACT_INFO")
    renamed = M.rename_by_mapping(source, _table_rules(spark, root, "FIN0", "CONTRACT_INFO"))
    view = global_view_sql(spark, renamed, "fin0_contract_info")
    path = parquet_snapshot(view, out, "FIN0", "CONTRACT_INFO")
    return spark.read.parquet(path)


def full_load_reconcile(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """After a full load, compare each source table with its warehouse copy."""
    out = out or run_folder(spark, "full-load")
    report = full_load_copy(spark, root, out).collect()
    db = ParquetDatabase(spark, root)
    rows = []
    for r in report:
        counts = reconcile(db.read(r["owner"], r["table_name"]), spark.table(f"`{r['owner']}`.`{r['table_name']}`"))
        rows.append((r["owner"], r["table_name"], counts["source_rows"], counts["target_rows"],
                     counts["only_in_source"], counts["only_in_target"]))
    schema = "owner string, table_name string, source_rows bigint, target_rows bigint, " \
             "only_in_source bigint, only_in_target bigint"
    return spark.createDataFrame(rows, schema)
