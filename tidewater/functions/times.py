"""Time expressions that never depend on the session or machine time zone.

Dates and hours are derived from epoch arithmetic in UTC, and text is parsed
with an explicit offset, so a job gives the same answer wherever it runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
# Event-time text accepted by the event feeds: exactly YYYY-MM-DD HH:MM:SS.
PLAIN_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
PLAIN_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def epoch_ms_to_timestamp(col: Column) -> Column:
    """Epoch milliseconds to a TIMESTAMP instant, keeping the milliseconds."""
    return F.timestamp_millis(col)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The instant at which the UTC hour holding ``ts`` starts."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day (0-23) of a TIMESTAMP instant."""
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")


def _pad(col: Column, width: int) -> Column:
    return F.lpad(col.cast("string"), width, "0")


def time_parts(ts: Column, wall_clock: bool = False) -> dict[str, Column]:
    """Zero-padded ``year``, ``month``, ``day`` and ``hour`` text of a time.

    An instant (TIMESTAMP) is split in UTC. With ``wall_clock=True`` the value
    is a TIMESTAMP_NTZ and is split as written, with no zone shift.
    """
    if wall_clock:
        day = F.to_date(ts)
        hour = F.hour(ts)
    else:
        day = utc_date(ts)
        hour = utc_hour(ts)
    return {
        "year": _pad(F.year(day), 4),
        "month": _pad(F.month(day), 2),
        "day": _pad(F.dayofmonth(day), 2),
        "hour": _pad(hour, 2),
    }


def archive_key(table: Column, ts_ms: Column) -> Column:
    """``<table>/<YYYY>/<MM>/<DD>/<ts_ms>.json`` from the UTC date of ``ts_ms``."""
    parts = time_parts(epoch_ms_to_timestamp(ts_ms))
    return F.concat_ws(
        "/", table, parts["year"], parts["month"], parts["day"],
        F.concat(ts_ms.cast("string"), F.lit(".json")),
    )


def parse_utc_text(text: Column) -> Column:
    """Text of exactly ``YYYY-MM-DD HH:MM:SS`` read as a UTC instant, else null."""
    return F.when(
        text.rlike(PLAIN_TIME_PATTERN),
        F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit(PLAIN_TIME_FORMAT + " XXX")),
    )


def parse_wall_clock_text(text: Column) -> Column:
    """Text of exactly ``YYYY-MM-DD HH:MM:SS`` as a TIMESTAMP_NTZ, else null."""
    return F.when(
        text.rlike(PLAIN_TIME_PATTERN),
        F.try_make_timestamp_ntz(
            text.substr(1, 4).cast("int"),
            text.substr(6, 2).cast("int"),
            text.substr(9, 2).cast("int"),
            text.substr(12, 2).cast("int"),
            text.substr(15, 2).cast("int"),
            text.substr(18, 2).cast("decimal(8,6)"),
        ),
    )


def parse_timestamp(text: Column, ntz: bool = False) -> Column:
    """Cast free-form time text to a timestamp, null where it is not a time.

    Text with an explicit offset is read at that offset; text without one is
    read as UTC (or as a wall-clock time with ``ntz=True``).
    """
    if ntz:
        return text.try_cast("timestamp_ntz")
    has_zone = text.rlike(r"(Z|[+-]\d{2}(:?\d{2})?)$")
    return F.when(has_zone, text.try_cast("timestamp")).otherwise(
        F.concat(text, F.lit("Z")).try_cast("timestamp")
    )
