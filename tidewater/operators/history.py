"""Questions to a change log that need the state at another time or the other side of a change.

Log positions order everything. Keys with very many changes are split by ranges of the
position, and what one range hands to the next is a row per key and range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.times import epoch_ms_to_timestamp, utc_date
from tidewater.operators.changes import distinct_changes, envelope_schema, order_buckets, valid_changes
from tidewater.session import materialize

IMAGES_AS_SENT = envelope_schema(T.MapType(T.StringType(), T.VariantType()))


def join_as_of(events: DataFrame, versions: DataFrame, key: str, order: str, out: str = "version",
               bucket_rows: int = 10_000_000) -> DataFrame:
    """Add ``out`` to events: the row of ``versions`` of the same ``key`` with the largest smaller ``order``.

    Null where there is none, or where the event has no key. Both inputs are read several
    times, so pass stored results.
    """
    sides = [events.select(key, order, F.struct(*events.columns).alias("_event")),
             versions.filter(F.col(key).isNotNull()).select(key, order, F.struct(*versions.columns).alias("_version"))]
    rows = order_buckets(sides[0].unionByName(sides[1], allowMissingColumns=True), order, bucket_rows)
    # At one position events come first: a version does not count for an event of its own position.
    so_far = Window.partitionBy(key, "_bucket").orderBy(order, F.col("_version").isNotNull())
    last = rows.withColumn("_last", F.last("_version", ignorenulls=True).over(so_far)).filter("_event is not null")
    ends = rows.groupBy(key, "_bucket").agg(F.max_by("_version", F.when(F.col("_version").isNotNull(), F.col(order))).alias("_end"))
    ranges_before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(key, "_bucket", F.last("_end", ignorenulls=True).over(ranges_before).alias("_carried"))
    found = last.join(carried.filter("_carried is not null"), [key, "_bucket"], "left")
    return found.select("_event.*", F.coalesce("_last", "_carried").alias(out))


def daily_group_totals(changes: DataFrame, group: str, amount: str) -> DataFrame:
    """Per day and ``group``: how many rows of the table it held at the day's end, and their total ``amount``.

    ``changes`` has ``id``, ``lsn``, ``op`` and ``ts_ms``; those without ``id`` or ``ts_ms`` are left
    out. Each UTC day with a change gets a row for every group that holds rows then. The total is
    null if all amounts are. Rows are never copied per day: each change of a row's state moves it
    between groups once, and running sums over the days of a group do the rest.
    """
    dated = changes.filter("id is not null and ts_ms is not null").withColumn("day", utc_date(epoch_ms_to_timestamp(F.col("ts_ms"))))
    latest = dated.groupBy("id", "day").agg(
        F.max_by(F.struct("lsn", "op", F.col(group).alias("of"), F.col(amount).alias("amount")), "lsn").alias("last"))
    by_day = Window.partitionBy("id").orderBy("day")
    states = latest.withColumn("now", F.max("last").over(by_day)).withColumn("was", F.lag("now").over(by_day))

    def side(state: str, sign: int) -> Column:
        there = F.when(F.col(f"{state}.op") != "d", F.lit(sign))
        return F.struct(F.col(f"{state}.of").alias("of"), there.alias("rows"),
                        F.when(F.col(f"{state}.amount").isNotNull(), there).alias("filled"),
                        (F.col(f"{state}.amount") * there).cast("decimal(38,2)").alias("amount"))

    moves = states.filter("was is null or now.lsn != was.lsn").select("day", F.inline(F.array(side("now", 1), side("was", -1))))
    sums = moves.filter("rows is not null").groupBy("of", "day").agg(*[F.sum(c).alias(c) for c in ("rows", "filled", "amount")])
    days = dated.select("day").distinct()
    last_day = F.lit(days.agg(F.max("day")).first()[0])
    of_group = Window.partitionBy("of").orderBy("day")
    totals = sums.select("of", "day", *[F.sum(c).over(of_group).alias(c) for c in ("rows", "filled", "amount")],
                         F.coalesce(F.date_sub(F.lead("day").over(of_group), 1), last_day).alias("until"))
    daily = totals.filter("rows > 0").withColumn("day", F.explode(F.sequence("day", "until"))).join(days, "day", "left_semi")
    return daily.select("day", F.col("of").alias(group), F.col("rows").alias("n_rows"),
                        F.when(F.col("filled") > 0, F.col("amount")).cast("decimal(38,2)").alias("total"))


def value_text(value: Column) -> Column:
    """A JSON value as text: strings as they are, numbers in full without exponent or trailing zeros."""
    text = F.try_variant_get(value, "$", "string")
    full = F.regexp_replace(text.try_cast("double").try_cast("decimal(38,10)").cast("string"), r"\.?0+$", "")
    return F.when(F.schema_of_variant(value) == "DOUBLE", F.coalesce(full, text)).otherwise(text)


def field_changes(messages: DataFrame) -> DataFrame:
    """The fields that each update changed, with the values before and after as text.

    A field that one image lacks is null there. Numbers are compared by value and text exactly;
    a text is never equal to a number. The images are compared where the messages are read, so
    only changed fields are shuffled.
    """
    updates = valid_changes(messages, IMAGES_AS_SENT).filter(
        "op = 'u' and payload.before is not null and payload.after is not null")
    before, after = F.col("payload.before"), F.col("payload.after")

    def compared(name: Column) -> Column:
        old, new = F.try_element_at(before, name), F.try_element_at(after, name)
        is_text = [F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False)) for v in (old, new)]
        return F.struct(name.alias("field"), value_text(old).alias("old_value"), value_text(new).alias("new_value"),
                        (is_text[0] == is_text[1]).alias("alike"))

    fields = F.transform(F.array_union(F.map_keys(before), F.map_keys(after)), compared)
    changed = F.filter(fields, lambda f: ~(f["old_value"].eqNullSafe(f["new_value"])
                                           & (f["alike"] | f["old_value"].isNull())))
    row_id = F.try_variant_get(F.try_element_at(after, F.lit("id")), "$", "bigint")
    found = distinct_changes(updates.select("table", "lsn", "message_id", "ts_ms", row_id.alias("id"), changed.alias("changed")))
    return found.select("table", "lsn", "id", epoch_ms_to_timestamp(F.col("ts_ms")).alias("changed_at"), F.inline("changed")).drop("alike")


def log_gaps(commits: DataFrame, received: DataFrame, bucket_rows: int = 10_000_000) -> DataFrame:
    """Longest runs of commits that were never received, per table in order of ``lsn``.

    ``commits`` has ``table``, ``lsn`` and ``committed_at``, ``received`` has ``table`` and ``lsn``; repeats
    count once. All missing commits with the same number of received ones before them are one
    gap. That number is counted within ranges of the log, so no table is sorted as a whole.
    """
    marked = commits.groupBy("table", "lsn").agg(F.min("committed_at").alias("committed_at")).join(
        received.select("table", "lsn", F.lit(1).alias("came")).distinct(), ["table", "lsn"], "left")
    rows = order_buckets(materialize(marked), "lsn", bucket_rows)
    in_range = Window.partitionBy("table", "_bucket").orderBy("lsn")
    counted = rows.withColumn("_before", F.count("came").over(in_range)).filter("came is null")
    ranges_before = Window.partitionBy("table").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("table", "_bucket").agg(F.count("came").alias("_came")).select(
        "table", "_bucket", F.coalesce(F.sum("_came").over(ranges_before), F.lit(0)).alias("_start"))
    missing = counted.join(starts, ["table", "_bucket"]).withColumn("_gap", F.col("_start") + F.col("_before"))
    return missing.groupBy("table", "_gap").agg(
        F.min("lsn").alias("first_lsn"), F.max("lsn").alias("last_lsn"), F.count("*").alias("n_missing"),
        F.min_by("committed_at", "lsn").alias("first_committed_at"),
        F.max_by("committed_at", "lsn").alias("last_committed_at")).drop("_gap")


def compacted(log: DataFrame, old: Column) -> DataFrame:
    """A change log without the ``old`` changes that a later old change of the same row has replaced.

    If what is left of a row is one old delete, it goes too. The state at any time after the old
    changes stays the same. Changes without an id all stay, as do those where ``old`` is null.
    """
    marked = log.withColumn("_old", F.coalesce(old & F.col("id").isNotNull(), F.lit(False)))
    row = F.when(F.col("_old"), F.struct(*log.columns))
    last = marked.filter("id is not null").groupBy(F.col("table").alias("_table"), F.col("id").alias("_id")).agg(
        F.max_by(row, F.when(F.col("_old"), F.col("lsn"))).alias("_last"), F.count_if(~F.col("_old")).alias("_newer"))
    needed = last.filter("_last is not null and (_last.op != 'd' or _newer > 0)").select("_last.*")
    return marked.filter("not _old").drop("_old").unionByName(needed)


def orphans(changes: DataFrame, references: dict[str, tuple[str, str]]) -> DataFrame:
    """Current rows that refer to a row which does not exist now.

    ``references`` gives for a table the column that refers to another table, and that table.
    ``parent_state`` is ``deleted``, or ``unseen`` if the log has no change of the parent at all.
    """
    parent_id = F.coalesce(*[F.when(F.col("table") == t, F.col(c)) for t, (c, _) in references.items()])
    latest = materialize(changes.filter("id is not null").groupBy("table", "id").agg(
        F.max_by(F.struct("lsn", "op", parent_id.alias("parent_id")), "lsn").alias("last")).select("table", "id", "last.*"))
    parent = F.coalesce(*[F.when(F.col("table") == t, F.lit(p)) for t, (_, p) in references.items()])
    children = latest.filter("op != 'd' and parent_id is not null").select(
        "table", "id", F.col("lsn").alias("last_lsn"), parent.alias("parent_table"), "parent_id")
    parents = latest.select(F.col("table").alias("parent_table"), F.col("id").alias("parent_id"), F.col("op").alias("parent_op"))
    found = children.join(parents, ["parent_table", "parent_id"], "left").filter("parent_op is null or parent_op = 'd'")
    state = F.when(F.col("parent_op").isNull(), "unseen").otherwise("deleted")
    return found.select("table", "id", "last_lsn", "parent_table", "parent_id", state.alias("parent_state"))
