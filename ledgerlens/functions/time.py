"""Time expressions: parsing invoice dates and counting whole days."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice dates are written month first, without leading zeros, on a 24-hour
# clock, e.g. "12/1/2010 8:26".
INVOICE_DATE_PATTERN = "M/d/yyyy H:mm"


def _may_fit(text: Column, pattern: str) -> Column:
    """Whether text has the separators of a pattern in their order; this costs far less than a failed attempt to parse."""
    if re.search(r"['\[\]%_\\]", pattern):
        return F.lit(True)
    return text.like(re.sub("[A-Za-z]+", "%", pattern))


def _try_ntz(text: Column, pattern: str) -> Column:
    """Text as a zone-less time, or null if it does not fit the pattern."""
    # Read as a time in UTC and counted from 1970, so that the session's zone has no say.
    instant = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
    parsed = F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.when(_may_fit(text, pattern), parsed)


def parse_invoice_ts(text: Column | str, *patterns: str) -> Column:
    """Zone-less sale time from invoice date text.

    Null text gives a null time.  Text that does not match the pattern fails
    the job rather than turning into a null that would silently drop the
    line from every period.  Of several patterns, the first that fits counts.
    """
    text = F.col(text) if isinstance(text, str) else text
    if len(patterns) < 2:
        parsed = [F.to_timestamp_ntz(text, F.lit(patterns[0] if patterns else INVOICE_DATE_PATTERN))]
    else:
        parsed = [_try_ntz(text, pattern) for pattern in patterns]
    failure = F.when(text.isNotNull(), F.raise_error(F.concat(F.lit("invoice date does not parse: "), text)))
    return F.coalesce(*parsed, failure.cast("timestamp_ntz"))


def ts_literal(value: str | dt.date | dt.datetime) -> Column:
    """A zone-less timestamp literal; a bare date means its midnight."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(str(value)).cast("timestamp_ntz")


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Complete 24-hour periods from ``start`` to ``end``.

    23:00 to 01:00 the next day is 0 days, not 1 as a calendar-day
    difference would say.
    """
    return F.timestamp_diff("DAY", start, end)
