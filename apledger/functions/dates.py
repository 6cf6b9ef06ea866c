"""Calendar arithmetic and the time layouts found in mailbox snapshots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def friday_week_start(d: Column) -> Column:
    """The Friday on or before a date (reporting weeks run Friday to Thursday)."""
    return F.date_sub(d, F.pmod(F.dayofweek(d) - 6, F.lit(7)))


def monday_week_start(d: Column) -> Column:
    """The Monday on or before a date (mailbox weeks run Monday to Friday)."""
    return F.date_sub(d, F.pmod(F.dayofweek(d) - 2, F.lit(7)))


def weekday_sunday0(d: Column) -> Column:
    """Weekday number with Sunday = 0 ... Saturday = 6."""
    return F.dayofweek(d) - 1


def week_label(start: Column, end: Column) -> Column:
    """Display label such as '07 Aug - 13 Aug 2026'."""
    return F.concat(F.date_format(start, "dd MMM"), F.lit(" - "), F.date_format(end, "dd MMM yyyy"))


# Time layouts accepted in mailbox snapshots: ISO 8601 (T or space, optional
# seconds, fraction and zone), then day-first with seconds, with minutes, or date only.
SNAPSHOT_TIME_FORMATS = (
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS][XXX]",
    "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS][XXX]",
    "yyyy-MM-dd'T'HH:mm[XXX]",
    "yyyy-MM-dd HH:mm[XXX]",
    "yyyy-MM-dd",
    "d/M/yyyy H:m:s",
    "d/M/yyyy H:m",
    "d/M/yyyy",
)
_ZONE_SUFFIX = r"^\d{4}-\d{2}-\d{2}[T ].*(Z|[+-]\d{2}:\d{2})$"


def parse_snapshot_time(text: Column) -> Column:
    """Parse cleaned snapshot text to ``struct<ts timestamp, zoned boolean>``.

    Zoned values are converted to UTC, naive ones are taken as UTC, and
    fractions of a second are dropped.  Unparseable text gives null.
    """
    ts = F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in SNAPSHOT_TIME_FORMATS])
    ts = F.date_trunc("second", ts)
    return F.when(ts.isNotNull(), F.struct(ts.alias("ts"), text.rlike(_ZONE_SUFFIX).alias("zoned")))


def snapshot_time_text(ts: Column, zoned: Column) -> Column:
    """ISO text to whole seconds, with a trailing Z only for zoned input."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), F.when(zoned, F.lit("Z")).otherwise(F.lit("")))
