"""Batch reports and state over the change-message table.

Every function takes ``(spark, root)``, reads ``change_messages`` from the
data folder ``root`` and returns a DataFrame. They share one definition of a
valid change (see :mod:`tidewater.operators.changes`): non-empty UTF-8 JSON in
double or single quotes, op in c/u/d/r, with source table and lsn present;
``(table, lsn)`` identifies a change, so copies count once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.times import archive_key, epoch_ms_to_timestamp
from tidewater.operators import changes as ch
from tidewater.operators.quantiles import nearest_rank_quantiles
from tidewater.session import materialize, run_database, run_folder
from tidewater.sinks.tables import table_overwrite
from tidewater.tables import read_messages

MESSAGES = "change_messages"
ACCOUNT_FIELDS = ["name", "email", "balance", "status", "branch_id", "updated_at", "tier"]
TRANSFER_FIELDS = ["account_id", "amount", "currency", "memo", "status", "created_at"]


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_messages(spark, root, MESSAGES)


def distinct_valid_changes(spark: SparkSession, root: str, *columns: str | Column) -> DataFrame:
    """Distinct valid changes with ``table, lsn, message_id, publish_time, op, ts_ms`` and ``columns``.

    Copies are told apart after a shuffle, so ask only for what the report needs.
    """
    valid = ch.valid_changes(_messages(spark, root)).select(
        "table", "lsn", "message_id", "publish_time", "op", "ts_ms", *columns
    )
    return ch.distinct_changes(valid)


def change_message_decode(spark: SparkSession, root: str) -> DataFrame:
    """Decode each distinct message from bytes to text and flag null, empty and invalid payloads."""
    msgs = _messages(spark, root).select("message_id", "data").distinct()
    return msgs.select("message_id", ch.decode_status(F.col("data")).alias("status"),
                       ch.decode_text(F.col("data")).alias("text"))


def change_reject_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Set aside messages that are not valid changes, with the first failing reason.

    They are written to ``out`` with their bytes as received, so that they can be
    repaired and sent again. Messages are classified where they are read and only
    rejects (a small share) are shuffled to collapse redelivered copies.
    """
    out = out or run_folder(spark, "change-rejects")
    columns = ["message_id", "publish_time", "ordering_key", "reason"]
    rejects = ch.reject_messages(_messages(spark, root)).select(*columns, "data")
    rejects.dropDuplicates(columns).write.parquet(out)
    return spark.read.parquet(out).select(*columns)


def changelog_rows(spark: SparkSession, root: str) -> DataFrame:
    """The flat change log computed in batch: one row per distinct valid change."""
    return ch.changelog(_messages(spark, root)).select(*ch.CHANGELOG_COLUMNS)


def cdc_daily_op_summary(spark: SparkSession, root: str) -> DataFrame:
    """Changes per UTC day, table and op, with distinct row keys and the largest lsn."""
    changes = ch.with_change_time(distinct_valid_changes(spark, root, F.col("image.id").alias("id")))
    return changes.groupBy("change_day", "table", "op").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count_distinct("id").alias("n_keys"),
        F.max("lsn").alias("max_lsn"),
    )


def change_records_to_json(spark: SparkSession, root: str) -> DataFrame:
    """Each change-log row as one JSON object text, nulls written out."""
    log = changelog_rows(spark, root)
    return log.select(F.col("table").alias("_t"), F.col("lsn").alias("_l"), *ch.CHANGELOG_COLUMNS) \
        .transform(lambda d: ch.records_to_json(d, "record", ["_t", "_l"])) \
        .withColumnRenamed("_t", "table").withColumnRenamed("_l", "lsn")


def change_archive_key(spark: SparkSession, root: str) -> DataFrame:
    """UTC change time and archive path ``table/YYYY/MM/DD/<ts_ms>.json`` of each change."""
    changes = distinct_valid_changes(spark, root)
    return changes.select(
        "table", "lsn", "ts_ms",
        epoch_ms_to_timestamp(F.col("ts_ms")).alias("change_ts"),
        archive_key(F.col("table"), F.col("ts_ms")).alias("archive_key"),
    )


def cdc_daily_keys_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Changes per UTC day and table with a HyperLogLog estimate of distinct row keys."""
    changes = ch.with_change_time(distinct_valid_changes(spark, root, F.col("image.id").alias("id")))
    return changes.groupBy("change_day", "table").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.approx_count_distinct("id", rsd).cast("double").alias("n_keys_estimate"),
    )


def _with_lag(changes: DataFrame) -> DataFrame:
    return changes.withColumn("lag_ms", F.unix_millis(F.col("publish_time")) - F.col("ts_ms"))


def cdc_late_arrivals(spark: SparkSession, root: str, max_lag_ms: int = 3_600_000) -> DataFrame:
    """Changes first published more than ``max_lag_ms`` after their commit."""
    changes = _with_lag(distinct_valid_changes(spark, root))
    return changes.filter(F.col("lag_ms") > max_lag_ms).select("table", "lsn", "ts_ms", "publish_time", "lag_ms")


def cdc_publish_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per table: changes, nearest-rank median and 90th percentile of publish lag, and maximum."""
    changes = materialize(_with_lag(distinct_valid_changes(spark, root)).select("table", "lag_ms"))
    q = nearest_rank_quantiles(changes, "table", "lag_ms", [0.5, 0.9], ["p50_ms", "p90_ms"], bin_width=1000)
    mx = changes.groupBy("table").agg(F.count(F.lit(1)).alias("n_changes"), F.max("lag_ms").alias("max_ms"))
    return mx.join(q.drop("n"), "table", "left").select("table", "n_changes", "p50_ms", "p90_ms", "max_ms")


def cdc_redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Message ids delivered more than once, with delivery count and validity."""
    msgs = ch.classify_messages(_messages(spark, root).select("message_id", "publish_time", "data"))
    return (
        msgs.groupBy("message_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("publish_time").alias("publish_time"),
            F.bool_and(F.col("reason").isNull()).alias("valid"),
        )
        .filter(F.col("deliveries") > 1)
    )


def _table_changes(spark: SparkSession, root: str, table: str, fields: list[str]) -> DataFrame:
    """Valid changes of one table, copies included: a copy never alters which change is the latest."""
    changes = ch.valid_changes(_messages(spark, root)).filter(F.col("table") == table)
    return changes.select("table", "lsn", "message_id", "op", "ts_ms", F.col("image.id").alias("id"),
                          *[F.col("image")[f].alias(f) for f in fields])


def cdc_row_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity interval of every account version: when it began, when the next change ended it."""
    changes = materialize(ch.distinct_changes(_table_changes(spark, root, "accounts", ["name", "balance", "status"])))
    hist = ch.row_history(changes)
    return hist.select("id", "lsn", "op", "name", "balance", "status", "valid_from", "valid_to", "is_current")


def accounts_current_state_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every account that still exists: the change with the largest lsn wins."""
    changes = _table_changes(spark, root, "accounts", ACCOUNT_FIELDS).filter(F.col("id").isNotNull())
    state = ch.apply_change_log(changes, "id", "lsn", [*ACCOUNT_FIELDS, "ts_ms"])
    return state.select("id", *ACCOUNT_FIELDS, F.col("lsn").alias("last_lsn"), F.col("ts_ms").alias("last_ts_ms"))


AS_OF_DEFAULT = _dt.datetime(2025, 2, 1, tzinfo=_dt.timezone.utc)


def transfers_state_as_of(spark: SparkSession, root: str, as_of: _dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    """The transfers table as it stood at ``as_of``, rebuilt from changes committed before it."""
    as_of_ms = int(as_of.timestamp() * 1000)
    changes = _table_changes(spark, root, "transfers", TRANSFER_FIELDS)
    changes = changes.filter((F.col("ts_ms") < as_of_ms) & F.col("id").isNotNull())
    state = ch.apply_change_log(changes, "id", "lsn", TRANSFER_FIELDS)
    return state.select("id", *TRANSFER_FIELDS, F.col("lsn").alias("last_lsn"))


def cdc_transaction_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per source transaction: its changes, tables touched, and how far apart its messages were published.

    A transaction whose changes reach the queue over a long span is visible
    only in part to readers of the change log until the last one lands.
    """
    valid = ch.valid_changes(_messages(spark, root)).select(
        "table", "lsn", "message_id", "publish_time", "op", "ts_ms", F.col("payload.source.txId").alias("txId")
    )
    changes = ch.distinct_changes(valid).filter(F.col("txId").isNotNull())
    return changes.groupBy("txId").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count_distinct("table").alias("n_tables"),
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
        F.min("publish_time").alias("first_publish_time"),
        F.max("publish_time").alias("last_publish_time"),
        (F.unix_millis(F.max("publish_time")) - F.unix_millis(F.min("publish_time"))).alias("publish_spread_ms"),
    )


def change_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per table and row-image field: how many changes sent it, first and last commit time."""
    return ch.field_inventory(ch.valid_changes(_messages(spark, root)))


def accounts_current_state(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the current account state as a table replaced from a staged copy, and return it."""
    out = out or run_folder(spark, "accounts")
    database = run_database(spark, out, "state")
    stage = f"{out}/staging/accounts"
    accounts_current_state_rows(spark, root).write.mode("overwrite").parquet(stage)
    target = f"`{database}`.accounts"
    table_overwrite(spark.read.parquet(stage), target, f"{out}/tables/accounts")
    return spark.table(target)
