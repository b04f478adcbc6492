"""Staged tab-separated post exports: record splitting, typing and rejects.

Each staged file arrives as one row holding its whole text. A record ends at a
line feed outside double quotes, so records are found by quote parity over the
file's lines: a line starts a record when the quotes before it are balanced.
That is a running sum per file (a window partitioned by file, the same unit a
multi-line CSV reader could not split either); the lines of a record are then
joined on the same partitioning, without another shuffle. Fields are split at
tabs outside quotes with a fold over the tab-separated pieces.

Types are checked by rule, not by a permissive reader, so the outcome of a
record never depends on which columns a later query selects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import replace_newlines
from tidewater.operators.changes import parse_once

POST_SCHEMA = T.StructType(
    [
        T.StructField("sid", T.IntegerType()),
        T.StructField("sid_profile", T.IntegerType()),
        T.StructField("post_id", T.StringType()),
        T.StructField("profile_id", T.IntegerType()),
        T.StructField("location_id", T.IntegerType()),
        T.StructField("cts", T.TimestampType()),
        T.StructField("post_type", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("numbr_likes", T.IntegerType()),
        T.StructField("number_comments", T.IntegerType()),
    ]
)
POST_COLUMNS = POST_SCHEMA.fieldNames()

INT_TEXT = r"^-?[0-9]+\z"
TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"


# A field that starts with a quote runs to the quote that closes it; any other quote is text.
FIELD = r'(?:"(?:[^"]++|"")*+"[^\t\n]*+|[^\t\n]*+)'
RECORD = rf"(?!\z)({FIELD}(?:\t{FIELD})*+)(?:\n|\z)"


def split_records(files: DataFrame, path: str = "file_path", content: str = "content",
                  skip_header: bool = True) -> DataFrame:
    """One row per record: ``file_path``, ``record_no`` (0 is the header) and ``record`` text.

    Lines end in LF or CRLF; the line ending is not part of the record, while
    line feeds inside quoted fields are. The empty piece after a final line
    feed is not a record.
    """
    records = parse_once(files.select(F.col(path).alias("file_path"), F.col(content)), "_records",
                         F.regexp_extract_all(F.col(content), F.lit(RECORD), F.lit(1)))
    records = records.select("file_path", F.posexplode("_records").alias("record_no", "record"))
    records = records.withColumn("record", F.regexp_replace("record", r"\r\z", ""))
    if skip_header:
        records = records.filter(F.col("record_no") > 0)
    return records


def split_fields(record: Column) -> Column:
    """Fields of a record: tabs inside a quoted field do not split (quotes kept)."""
    return F.regexp_extract_all(F.concat(F.lit("\t"), record), F.lit(rf"\t({FIELD})"), F.lit(1))


def unquote(field: Column) -> Column:
    """A quoted field without its quotes and with doubled quotes undone; '' unquoted is null."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field == "", F.lit(None).cast("string")).when(quoted, inner).otherwise(field)


def _field_ok(field: Column) -> Column:
    """A field is malformed when it opens a quote it does not close."""
    return ~field.startswith('"') | (field.endswith('"') & (F.length(field) >= 2))


def type_records(records: DataFrame, schema: T.StructType = POST_SCHEMA) -> DataFrame:
    """Add ``ok``, ``reason`` and one typed column per schema field to split records.

    A record is good when it has exactly as many fields as the schema, its
    integers are an optional minus and digits within range, and its times are
    ``YYYY-MM-DD HH:MM:SS`` with an optional fraction (read as UTC). ``reason``
    names the first failing check: 'fields', 'quote', 'integer' or 'time'.
    """
    n = len(schema.fields)
    df = parse_once(records, "_f", split_fields(F.col("record")))
    checks = [(F.size("_f") == n, "fields")]
    typed = {}
    for i, f in enumerate(schema.fields):
        raw = F.get(F.col("_f"), i)
        text = unquote(raw)
        checks.append((F.coalesce(_field_ok(raw), F.lit(True)), "quote"))
        if isinstance(f.dataType, (T.IntegerType, T.LongType)):
            value = F.when(text.rlike(INT_TEXT), text.try_cast(f.dataType))
            checks.append((text.isNull() | value.isNotNull(), "integer"))
        elif isinstance(f.dataType, T.TimestampType):
            value = F.when(text.rlike(TIME_TEXT),
                           F.concat(F.replace(text, F.lit(" "), F.lit("T")), F.lit("Z")).try_cast("timestamp"))
            checks.append((text.isNull() | value.isNotNull(), "time"))
        else:
            value = text
        typed[f.name] = value
    reason = F.lit(None).cast("string")
    for cond, name in reversed(checks):
        reason = F.when(~cond, F.lit(name)).otherwise(reason)
    return df.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull()) \
        .withColumns(typed).drop("_f")


def parse_posts(files: DataFrame) -> DataFrame:
    """Split and type staged post files: ``file_path``, ``record``, ``ok`` and the ten columns."""
    return type_records(split_records(files))


def good_posts(parsed: DataFrame) -> DataFrame:
    """Rows of records that fit the declared schema, values as written."""
    return parsed.filter("ok").select(*POST_COLUMNS)


def rejected_posts(parsed: DataFrame, with_reason: bool = False) -> DataFrame:
    """Records that do not fit the schema, with their file and raw text (and reason)."""
    return parsed.filter(~F.col("ok")).select("file_path", "record", *(["reason"] if with_reason else []))


def reject_summary(parsed: DataFrame) -> DataFrame:
    """Rejected records per file and reason, for the load report."""
    return rejected_posts(parsed, True).groupBy("file_path", "reason").agg(F.count(F.lit(1)).alias("n_records"))


def posts_for_load(good: DataFrame) -> DataFrame:
    """The load form of good posts: line feeds in descriptions replaced by spaces."""
    return good.withColumn("description", replace_newlines(F.col("description")))
