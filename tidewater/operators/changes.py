"""Change envelopes from a queue: decoding, validation, flattening and state.

A change message carries UTF-8 JSON ``{"payload": {"before", "after",
"source", "op", "ts_ms"}}``. ``(source.table, source.lsn)`` identifies a
change, so copies of one change (redeliveries, repeats) count once.

All work is expressed with native Spark expressions; the only shuffles are the
ones a change log needs: one on ``(table, lsn)`` to remove copies, and one on
the row key for state. Hot row keys (one key may carry a large share of all
changes) are pre-aggregated before the key shuffle or split by log position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.times import epoch_ms_to_timestamp, utc_date
from tidewater.operators.drift import all_text, exact_number, is_number, numbers_quoted, with_exact_numbers

VALID_OPS = ("c", "u", "d", "r")

# Row images of the captured tables (accounts, transfers, branches), as one
# sparse union in the change log's column order.
ROW_IMAGE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("balance", T.DecimalType(38, 2)),
        T.StructField("status", T.StringType()),
        T.StructField("branch_id", T.LongType()),
        T.StructField("updated_at", T.LongType()),
        T.StructField("tier", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("amount", T.DecimalType(38, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("memo", T.StringType()),
        T.StructField("created_at", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

# Source metadata of each change (connector, database, position).
SOURCE = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("connector", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("db", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("txId", T.LongType()),
        T.StructField("lsn", T.LongType()),
    ]
)

CORRUPT = "_corrupt_record"


def envelope_schema(row_schema: T.StructType = ROW_IMAGE, source_schema: T.StructType = SOURCE) -> T.StructType:
    """Declared schema of a change envelope, with a corrupt-record field."""
    payload = T.StructType(
        [
            T.StructField("before", row_schema),
            T.StructField("after", row_schema),
            T.StructField("source", source_schema),
            T.StructField("op", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
        ]
    )
    return T.StructType([T.StructField("payload", payload), T.StructField(CORRUPT, T.StringType())])


ENVELOPE = envelope_schema()

# What tells a change from others: its table, log position, time and op, without its row images.
POSITION = T.StructType(
    [
        T.StructField("payload", T.StructType([
            T.StructField("source", T.StructType([SOURCE[name] for name in ("ts_ms", "table", "lsn")])),
            T.StructField("op", T.StringType()),
        ])),
        T.StructField(CORRUPT, T.StringType()),
    ]
)
JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "true", "mode": "PERMISSIVE"}


# --------------------------------------------------------------------------- decoding


def decode_status(data: Column) -> Column:
    """'null', 'empty', 'invalid' (not UTF-8) or 'ok' for a binary payload."""
    return (
        F.when(data.isNull(), F.lit("null"))
        .when(F.octet_length(data) == 0, F.lit("empty"))
        .when(~F.is_valid_utf8(data.cast("string")), F.lit("invalid"))
        .otherwise(F.lit("ok"))
    )


def decode_text(data: Column) -> Column:
    """UTF-8 text of a binary payload; null when null, empty or not valid UTF-8."""
    return F.when(F.octet_length(data) > 0, F.try_validate_utf8(data.cast("string")))


def decode_messages(df: DataFrame, data: str = "data") -> DataFrame:
    """Add ``status`` and ``text`` (the decoded payload, unaltered) to messages."""
    return df.withColumn("status", decode_status(F.col(data))).withColumn("text", decode_text(F.col(data)))


# --------------------------------------------------------------------------- parsing


def parse_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add column ``name`` computed exactly once per row.

    A filter on a projected column is normally pushed below the projection with
    the expression copied into it, so an expensive parse would run once for
    the filter and again for every later use. Producing the value from a
    generator (one element per row) keeps it a single evaluation.
    """
    keep = [F.col(f"`{c}`") for c in df.columns if c != name]
    return df.select(*keep, F.inline(F.array(F.struct(value.alias(name)))))


def json_read(text: str, schema: T.StructType) -> str:
    """SQL that reads JSON text (SQL too) with ``schema``."""
    options = ", ".join(f"'{k}', '{v}'" for k, v in JSON_OPTIONS.items())
    return f"from_json({text}, '{schema.simpleString()}', map({options}))"


def images_as_sent(text: str, row_schema: T.StructType = ROW_IMAGE) -> str:
    """SQL for both row images of an envelope, with every value as text just as it was written."""
    images = T.StructType([T.StructField(side, all_text(row_schema)) for side in ("before", "after")])
    return json_read(numbers_quoted(text), T.StructType([T.StructField("payload", images)])) + ".payload"


def read_envelope(text: str, schema: T.StructType = ENVELOPE) -> Column:
    """The envelope written in column ``text``, with numbers that were sent as text, or as 3.0 for a whole number.

    Only an envelope in which some field did not have its declared type is read a second time.
    """
    payload = schema["payload"].dataType
    row = payload["after"].dataType if "after" in payload.fieldNames() else None
    if not isinstance(row, T.StructType) or not any(is_number(f.dataType) for f in row.fields):
        return F.from_json(text, schema, JSON_OPTIONS)
    fields = ", ".join(f"'{name}', " + (with_exact_numbers(f"sent.{name}", row) if name in ("before", "after")
                                        else f"read.payload.{name}") for name in payload.fieldNames())
    return F.expr(f"""
        transform(array({json_read(text, schema)}), read -> if(
            read.{CORRUPT} is null or read.payload is null, read,
            transform(array({images_as_sent(text, row)}), sent ->
                named_struct('payload', named_struct({fields}), '{CORRUPT}', read.{CORRUPT}))[0]))[0]""")


def parse_envelopes(df: DataFrame, text: str = "text", schema: T.StructType = ENVELOPE) -> DataFrame:
    """Parse envelope text (double or single quoted JSON) into column ``envelope``, once per row."""
    return parse_once(df, "envelope", read_envelope(text, schema))


def reject_reason(data: Column, text: Column, envelope: Column) -> Column:
    """Why a message is not a valid change, or null when it is one.

    The first failing test decides: 'null', 'empty', 'utf8', 'json' (not a
    JSON object), 'envelope' (op not in c/u/d/r, or table or lsn missing).
    """
    payload = envelope["payload"]
    # A field whose column cannot hold its value is null and makes no reject; text after the object does.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    parsed = (envelope.isNotNull() & (envelope[CORRUPT].isNull() | payload.isNotNull())
              & text.rlike(r"^\s*\{") & F.coalesce(alone, F.lit(False)))
    envelope_ok = (
        payload["op"].isin(*VALID_OPS)
        & payload["source"]["table"].isNotNull()
        & payload["source"]["lsn"].isNotNull()
    )
    return (
        F.when(data.isNull(), F.lit("null"))
        .when(F.octet_length(data) == 0, F.lit("empty"))
        .when(text.isNull(), F.lit("utf8"))
        .when(~parsed, F.lit("json"))
        .when(payload.isNull() | ~envelope_ok, F.lit("envelope"))
    )


def classify_messages(messages: DataFrame, schema: T.StructType = ENVELOPE) -> DataFrame:
    """Decode and parse messages; adds ``text``, ``envelope`` and ``reason``."""
    df = messages.withColumn("text", decode_text(F.col("data")))
    df = parse_envelopes(df, "text", schema)
    # The reason looks through the whole text again, and most callers filter by it and return it.
    return parse_once(df, "reason", reject_reason(F.col("data"), F.col("text"), F.col("envelope")))


def valid_changes(messages: DataFrame, schema: T.StructType = ENVELOPE) -> DataFrame:
    """Messages that are valid changes, with ``table``, ``lsn``, ``op``, ``ts_ms`` and ``image``.

    ``image`` is the row image: ``after``, or ``before`` for deletes.
    Copies are not removed; see :func:`distinct_changes`.
    """
    df = classify_messages(messages, schema).filter(F.col("reason").isNull())
    p = F.col("envelope.payload")
    return df.select(
        *[c for c in messages.columns if c != "data"],
        "text",
        p["source"]["table"].alias("table"),
        p["source"]["lsn"].alias("lsn"),
        p["op"].alias("op"),
        p["source"]["ts_ms"].alias("ts_ms"),
        F.coalesce(p["after"], p["before"]).alias("image"),
        p.alias("payload"),
    )


def change_positions(messages: DataFrame) -> DataFrame:
    """The messages of :func:`valid_changes` with ``text``, ``table``, ``lsn``, ``op`` and ``ts_ms`` only.

    Row images are most of a message, and reading their fields takes most of the time.
    """
    df = classify_messages(messages, POSITION).filter(F.col("reason").isNull())
    p = F.col("envelope.payload")
    return df.select(*[c for c in messages.columns if c != "data"], "text", p["source"]["table"].alias("table"),
                     p["source"]["lsn"].alias("lsn"), p["op"].alias("op"), p["source"]["ts_ms"].alias("ts_ms"))


def reject_messages(messages: DataFrame, schema: T.StructType = ENVELOPE, skip_empty: bool = False) -> DataFrame:
    """Messages that are not valid changes, with their ``reason`` and raw ``data``.

    With ``skip_empty=True`` null and empty payloads (tombstones) are left out,
    as a change-log job skips them rather than quarantining them.
    """
    df = classify_messages(messages, schema).filter(F.col("reason").isNotNull())
    if skip_empty:
        df = df.filter(~F.col("reason").isin("null", "empty"))
    return df.drop("text", "envelope")


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``(table, lsn)``: copies collapse to the smallest message_id.

    ``publish_time`` becomes the earliest publish time among the copies.
    Partial aggregation removes most copies before the shuffle.
    """
    rest = [c for c in changes.columns if c not in ("table", "lsn", "message_id", "publish_time")]
    aggs = [F.min("message_id").alias("message_id")]
    if "publish_time" in changes.columns:
        aggs.append(F.min("publish_time").alias("publish_time"))
    aggs.append(F.min_by(F.struct(*rest), F.col("message_id")).alias("_rest"))
    return changes.groupBy("table", "lsn").agg(*aggs).select("table", "lsn", "message_id",
                                                            *(["publish_time"] if "publish_time" in changes.columns else []),
                                                            "_rest.*")


# --------------------------------------------------------------------------- flattening


def flat_columns(
    payload: Column,
    row_schema: T.StructType = ROW_IMAGE,
    source_schema: T.StructType = SOURCE,
) -> list[Column]:
    """Columns of a flat change record: image fields, source fields, then op.

    On a name clash (case-insensitive) op beats source, which beats the image;
    the image's value is kept as ``row_<field>``.
    """
    taken = {f.name.lower() for f in source_schema.fields} | {"op"}
    image = F.coalesce(payload["after"], payload["before"])
    cols = [
        image[f.name].alias(f"row_{f.name}" if f.name.lower() in taken else f.name)
        for f in row_schema.fields
    ]
    cols += [payload["source"][f.name].alias(f.name) for f in source_schema.fields if f.name.lower() != "op"]
    cols.append(payload["op"].alias("op"))
    return cols


def flat_schema(row_schema: T.StructType = ROW_IMAGE, source_schema: T.StructType = SOURCE) -> list[str]:
    taken = {f.name.lower() for f in source_schema.fields} | {"op"}
    names = [f"row_{f.name}" if f.name.lower() in taken else f.name for f in row_schema.fields]
    names += [f.name for f in source_schema.fields if f.name.lower() != "op"]
    return names + ["op"]


CHANGELOG_COLUMNS = flat_schema()


def parse_json_messages(messages: DataFrame, schema: T.StructType = ENVELOPE) -> DataFrame:
    """Decode message bytes and parse them (double or single quoted JSON) with ``schema``."""
    return parse_envelopes(messages.withColumn("text", decode_text(F.col("data"))), "text", schema)


def records_to_json(df: DataFrame, out: str = "record", keep: Sequence[str] = ()) -> DataFrame:
    """Serialise each row as one JSON object text, null fields written as null."""
    cols = [c for c in df.columns if c not in keep]
    record = F.to_json(F.struct(*[F.col(f"`{c}`") for c in cols]), {"ignoreNullFields": "false"})
    return df.select(*keep, record.alias(out))


def cdc_flatten(changes: DataFrame, row_schema: T.StructType = ROW_IMAGE, source_schema: T.StructType = SOURCE,
                keep: Sequence[str] = ()) -> DataFrame:
    """Flatten valid changes (with a ``payload`` column) into change-log rows."""
    return changes.select(*keep, *flat_columns(F.col("payload"), row_schema, source_schema))


def changelog(messages: DataFrame) -> DataFrame:
    """The flat change log: one row per distinct valid change, in log columns."""
    valid = valid_changes(messages).select("table", "lsn", "message_id", "payload")
    return cdc_flatten(distinct_changes(valid))


def cdc_flatten_mixed(envelopes: DataFrame) -> DataFrame:
    """Flatten envelopes whose schema was inferred (many tables, drifting columns).

    ``envelopes`` has a ``payload`` struct as inferred by ``spark.read.json``;
    the row image columns are the union of all ``after`` and ``before`` fields.
    """
    payload_type = envelopes.schema["payload"].dataType
    sides = [s for s in ("after", "before")
             if s in payload_type.fieldNames() and isinstance(payload_type[s].dataType, T.StructType)]
    images: dict[str, T.DataType] = {}
    for side in sides:
        for f in payload_type[side].dataType.fields:
            images.setdefault(f.name, f.dataType)
    source_fields = payload_type["source"].dataType.fieldNames() if "source" in payload_type.fieldNames() else []
    taken = {n.lower() for n in source_fields} | {"op"}
    p = F.col("payload")

    def side_field(side: str, name: str) -> Column:
        if side in sides and name in payload_type[side].dataType.fieldNames():
            return p[side][name]
        return F.lit(None)

    after_present = p["after"].isNotNull() if "after" in sides else F.lit(False)
    cols = []
    for name, dtype in images.items():
        value = F.when(after_present, side_field("after", name)).otherwise(side_field("before", name))
        cols.append(value.cast(dtype).alias(f"row_{name}" if name.lower() in taken else name))
    cols += [p["source"][n].alias(n) for n in source_fields if n.lower() != "op"]
    cols.append(p["op"].alias("op"))
    return envelopes.select(*cols)


def lossless_changelog(messages: DataFrame) -> DataFrame:
    """The flat change log of messages whose row fields may have drifted types.

    A number column takes numbers, and text that is itself a number; a text column takes text, and
    numbers and booleans as written. What a column cannot hold exactly becomes null, and ``lost``
    lists it as ``(field, value)``, by the column's name and as it was sent (in an object or a list,
    numbers stand in quotes).
    """
    texts = [f.name for f in ROW_IMAGE.fields if not is_number(f.dataType)]
    kinds = envelope_schema(T.StructType([T.StructField(name, T.VariantType()) for name in texts]))
    sides = F.from_json(F.col("text"), kinds, JSON_OPTIONS)["payload"]
    typed = F.coalesce(sides["after"], sides["before"])
    names = dict(zip(ROW_IMAGE.fieldNames(), CHANGELOG_COLUMNS))

    def held(name: str) -> Column:
        sent, dtype = F.col("sent")[name], ROW_IMAGE[name].dataType
        if is_number(dtype):
            return F.expr(exact_number(f"sent.{name}", dtype))
        # Only a value that starts like an object or a list can be one, so few rows are read again.
        nested = F.when(sent.rlike(r"\A[\[{]"), F.schema_of_variant(typed[name]).rlike("^(OBJECT|ARRAY)"))
        return F.when(~F.coalesce(nested, F.lit(False)), sent)

    changes = parse_once(valid_changes(messages, envelope_schema(all_text(ROW_IMAGE))), "sides", F.expr(images_as_sent("text")))
    changes = changes.withColumn("sent", F.coalesce("sides.after", "sides.before"))
    rows = parse_once(changes, "held", F.struct(*[held(name).alias(name) for name in names]))
    lost = F.array_compact(F.array(*[
        F.when(F.col("sent")[name].isNotNull() & F.col("held")[name].isNull(),
               F.struct(F.lit(column).alias("field"), F.col("sent")[name].alias("value")))
        for name, column in sorted(names.items(), key=lambda pair: pair[1])]))
    source = [F.col("payload.source")[f.name].alias(f.name) for f in SOURCE.fields if f.name not in ("table", "lsn")]
    flat = rows.select("table", "lsn", "message_id", "op", *source, lost.alias("lost"),
                       *[F.col("held")[name].alias(column) for name, column in names.items()])
    return distinct_changes(flat).select(*CHANGELOG_COLUMNS, "lost")


# --------------------------------------------------------------------------- reports


def with_change_time(changes: DataFrame) -> DataFrame:
    """Add ``change_ts`` (UTC instant of ts_ms) and ``change_day`` (its UTC date)."""
    ts = epoch_ms_to_timestamp(F.col("ts_ms"))
    return changes.withColumn("change_ts", ts).withColumn("change_day", utc_date(ts))


def image_id(changes: DataFrame) -> Column:
    return F.col("image.id") if "image" in changes.columns else F.col("id")


# --------------------------------------------------------------------------- state


def latest_per_key(changes: DataFrame, key: str, order: str, value_cols: Sequence[str]) -> DataFrame:
    """Per key, the values of the row with the greatest ``order``.

    ``max_by`` is computed partially on each map task before the key shuffle,
    so a hot key costs one row per task, not one task for all of its rows.
    """
    winner = F.max_by(F.struct(order, *value_cols), F.col(order))
    return changes.groupBy(key).agg(winner.alias("_w")).select(key, "_w.*")


def apply_change_log(changes: DataFrame, key: str = "id", order: str = "lsn",
                     value_cols: Sequence[str] = (), op: str = "op") -> DataFrame:
    """Merge a change log into a snapshot: per key the last change wins; a delete removes the key."""
    latest = latest_per_key(changes, key, order, [op, *value_cols])
    return latest.filter(F.col(op) != "d").drop(op)


def order_buckets(df: DataFrame, order: str, bucket_rows: int) -> DataFrame:
    """Add ``_bucket``, a range of ``order`` with about ``bucket_rows`` rows; there are 32 ranges at least."""
    buckets = max(32, df.count() // bucket_rows)
    cuts = df.approxQuantile(order, [i / buckets for i in range(1, buckets)], 0.1 / buckets)
    splits = [-float("inf"), *sorted({0.0, *cuts}), float("inf")]
    return Bucketizer(splits=splits, inputCol=order, outputCol="_bucket").transform(df)


def next_by_key(df: DataFrame, key: str, order: str, carry: str, out: str,
                bucket_rows: int = 10_000_000) -> DataFrame:
    """Add ``out``: the ``carry`` value of the next row of the same key by ``order``.

    A plain ``lead`` over ``partitionBy(key)`` sends every row of a key to one
    task. Here quantiles of ``order`` split all rows into buckets of about
    ``bucket_rows`` rows (32 buckets at least), so a hot key spreads over many
    tasks. Within a bucket ``lead`` does the work; the last row of a bucket takes
    the first row of the key's next non-empty bucket, found from one summary row
    per bucket. ``df`` is read several times, so pass a stored result.
    """
    b = order_buckets(df, order, bucket_rows)
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(order)
    b = b.withColumn("_next", F.lead(carry).over(in_bucket))
    firsts = b.groupBy(key, "_bucket").agg(F.min_by(F.col(carry), F.col(order)).alias("_first"))
    over_buckets = Window.partitionBy(key).orderBy("_bucket")
    succ = firsts.withColumn("_succ", F.lead("_first").over(over_buckets)).select(key, "_bucket", "_succ")
    joined = b.join(succ, [key, "_bucket"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_next"), F.col("_succ"))).drop("_bucket", "_next", "_succ")


def row_history(changes: DataFrame) -> DataFrame:
    """Validity intervals of row versions from distinct changes of one table.

    Input columns: ``id``, ``lsn``, ``op``, ``ts_ms`` and image fields. Every
    change (any op) ends the previous version of its key; versions are the
    non-delete changes.
    """
    ts = epoch_ms_to_timestamp(F.col("ts_ms"))
    with_next = next_by_key(changes.withColumn("valid_from", ts), "id", "lsn", "valid_from", "valid_to")
    return with_next.filter(F.col("op") != "d").withColumn("is_current", F.col("valid_to").isNull())


def field_inventory(changes: DataFrame) -> DataFrame:
    """Per table and row-image field: changes that sent the key, first and last ts_ms.

    ``changes`` holds valid changes with ``message_id`` and ``text``; copies count
    once. Keys are read from the JSON text of the image, so fields the declared
    schema does not know are found too, including keys whose value is null. Only
    the keys are shuffled, not the texts.
    """
    sides = F.from_json(
        F.col("text"), "payload struct<after map<string,string>, before map<string,string>>", JSON_OPTIONS
    )["payload"]
    keyed = parse_once(changes.select("table", "lsn", "message_id", "ts_ms", "text"), "_sides", sides)
    image_keys = F.map_keys(F.coalesce(F.col("_sides.after"), F.col("_sides.before")))
    sent = distinct_changes(keyed.select("table", "lsn", "message_id", "ts_ms", image_keys.alias("_keys")))
    fields = sent.select("table", "ts_ms", F.explode("_keys").alias("field"))
    return fields.groupBy("table", "field").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
    )
