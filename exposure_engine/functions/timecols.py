"""Column expressions on zone-less timestamps.

Spark's date_trunc and timestamp_diff pass a TIMESTAMP_NTZ through the session time
zone, which shifts values inside a daylight-saving gap. Everything here is built from
field extraction and make_timestamp_ntz instead, so results never depend on the
session's zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = dt.date(1970, 1, 1)


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal. A date means midnight at its start."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def epoch_day(ts: Column) -> Column:
    """Days from 1970-01-01 to the calendar date of ts."""
    return F.datediff(ts.cast("date"), date_lit(_EPOCH)).cast("long")


def minute_index(ts: Column) -> Column:
    """Minutes from 1970-01-01 00:00 to the start of ts's minute."""
    return epoch_day(ts) * 1440 + F.hour(ts).cast("long") * 60 + F.minute(ts).cast("long")


def epoch_seconds(ts: Column) -> Column:
    """Seconds, with fraction, from 1970-01-01 00:00 to ts, as a double."""
    whole = epoch_day(ts) * 86400 + F.hour(ts).cast("long") * 3600 + F.minute(ts).cast("long") * 60
    return whole.cast("double") + F.extract(F.lit("SECOND"), ts).cast("double")


def truncate_to_minute(ts: Column) -> Column:
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.lit(0))


def truncate_to_hour(ts: Column) -> Column:
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def round_to_minute(ts: Column) -> Column:
    """Round to the nearest minute; exactly 30 seconds rounds up (23:59:45 becomes 00:00 next day).

    This is the rounding a minute-precision datetime column applies on insert.
    """
    return truncate_to_minute(ts + F.expr("INTERVAL 30 SECONDS"))


def minute_boundaries(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from start to end, not minutes elapsed.

    10:00:59 to 10:01:00 is 1; 10:01:00 to 10:01:59 is 0; negative when end precedes start.
    """
    return minute_index(end) - minute_index(start)
