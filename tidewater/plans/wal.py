"""Replication-slot capture: land raw records, then parse and apply them in parallel.

A slot is read serially and must not be consumed before the landed copy is
safe. The capture job therefore takes a *peeked* batch of slot records,
appends only records whose lsn has not landed yet, and only then calls the
caller's ``advance`` hook (e.g. a database call that moves the slot to the
last landed lsn). Parsing happens afterwards, over the landed table, in
parallel tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.times import utc_date
from tidewater.operators import wal as W
from tidewater.session import materialize, path_exists, run_folder
from tidewater.tables import read_table


def capture_slot(spark: SparkSession, peeked: DataFrame, landed_path: str,
                 advance: Callable[[str], None] | None = None) -> int:
    """Append peeked slot records whose lsn has not landed; then advance the slot.

    Returns how many records were appended. Records read twice count once. The landed table is
    partitioned by the UTC day of the commit, and only the days of the peeked records are read. The
    slot also advances when every record had landed before, so a run that died
    between the two steps is made good by the next one. The peeked records are
    stored first: a second read of the slot could return more than was landed.
    """
    landed = W.landed_records(peeked.dropDuplicates(["lsn"]))
    batch = materialize(landed.withColumn("commit_day", utc_date(F.col("commit_ts"))))
    fresh = batch
    if path_exists(spark, landed_path):
        days = [r[0] for r in batch.select("commit_day").distinct().collect()]
        earlier = spark.read.schema(batch.schema).parquet(landed_path).filter(
            F.col("commit_day").isin([d for d in days if d]) | (F.col("commit_day").isNull() & F.lit(None in days)))
        fresh = batch.join(earlier.select("lsn"), "lsn", "left_anti")
    n = fresh.count()
    if n:
        fresh.write.mode("append").partitionBy("commit_day").parquet(landed_path)
    last = batch.orderBy(F.col("lsn_hi").desc(), F.col("lsn_lo").desc()).select("lsn").first()
    if advance is not None and last is not None:
        advance(last[0])
    return n


def drain_slot(spark: SparkSession, peek: Callable[[], DataFrame], landed_path: str,
               advance: Callable[[str], None]) -> int:
    """Land all pending records, one bounded peek after the other, and return how many were appended.

    ``peek`` returns the slot's next records, at most as many as one task can hold, and none at the
    end. The slot moves on only once they have landed, so a run can stop anywhere and start again.
    """
    total = 0
    while not (peeked := materialize(peek())).isEmpty():
        total += capture_slot(spark, peeked, landed_path, advance)
    return total


def slot_peek_reader(spark: SparkSession, conn, slot: str, changes: int = 100_000) -> Callable[[], DataFrame]:
    """A reader of the slot's next records that does not consume them (PostgreSQL).

    It stops after the transaction that reaches ``changes``. The read is one JDBC query, so it runs
    serially, as a slot must be read.
    """
    from tidewater.sources.jdbc import jdbc_query_scan

    sql = (f"SELECT lsn::text AS lsn, xid::text AS xid, data FROM pg_logical_slot_peek_changes("
           f"'{slot}', NULL, {changes}, 'pretty-print', '1')")
    return lambda: jdbc_query_scan(spark, conn, sql)


def slot_advancer(spark: SparkSession, conn, slot: str) -> Callable[[str], None]:
    """Moves the slot past ``lsn`` once the landed copy is committed (PostgreSQL)."""
    from tidewater.sources.jdbc import jdbc_query_scan

    def advance(lsn: str) -> None:
        jdbc_query_scan(spark, conn, f"SELECT * FROM pg_replication_slot_advance('{slot}', '{lsn}'::pg_lsn)").collect()

    return advance


def wal_capture_job(spark: SparkSession, conn, slot: str, landed_path: str) -> int:
    """Land pending slot records without losing or doubling them, then advance the slot."""
    return drain_slot(spark, slot_peek_reader(spark, conn, slot), landed_path, slot_advancer(spark, conn, slot))


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "slot_records").distinct()


def wal_slot_capture(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the slot records (twice, to show a retry adds nothing) and return the landed table."""
    out = out or run_folder(spark, "slot")
    path = f"{out}/landed"
    peeked = read_table(spark, root, "slot_records")
    capture_slot(spark, peeked, path)
    capture_slot(spark, peeked, path)
    return spark.read.parquet(path).select("lsn", "xid", "lsn_hi", "lsn_lo", "commit_ts", "n_changes", "data")


def wal_change_explode(spark: SparkSession, root: str) -> DataFrame:
    """One row per change of each distinct slot record, values kept exactly as text."""
    return W.explode_changes(_records(spark, root)).drop("lsn_hi", "lsn_lo")


def wal_ledger_changes_typed(spark: SparkSession, root: str) -> DataFrame:
    """Ledger changes with one typed column per table column."""
    typed = W.typed_changes(W.explode_changes(_records(spark, root)))
    return typed.select("lsn", "position", "commit_ts", "kind", *W.LEDGER_COLUMNS.fieldNames())


def wal_apply_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current ledger rows after replaying every change in log order."""
    return W.apply_changes(W.explode_changes(_records(spark, root)))


def wal_daily_kind_summary(spark: SparkSession, root: str) -> DataFrame:
    """Changes per UTC commit day and kind, with transactions and keys touched."""
    return W.daily_kind_summary(W.explode_changes(_records(spark, root)))
