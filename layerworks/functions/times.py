"""Date and time parsing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Date, then optionally ' ' or 'T', a time with up to six fraction digits and 'Z' or +HH:mm.
_TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)
_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def parse_date(c: Column) -> Column:
    """A date written strictly as yyyy-MM-dd that exists; anything else gives NULL.

    The pattern check fixes the layout; Spark's own date cast then checks the calendar.
    """
    return F.when(c.rlike(_DATE_PATTERN), c.try_cast("date"))


def _int(text: Column) -> Column:
    return text.try_cast("int")


def parse_timestamp(c: Column) -> Column:
    """Order time text to an instant; text without an offset is read as UTC.

    Accepted (surrounding spaces ignored): 'yyyy-MM-dd' alone, or followed by ' ' or 'T' and
    'HH:mm:ss' with an optional fraction of up to 6 digits and an optional 'Z' or +HH:mm/-HH:mm.
    Invalid dates or times and any other text give NULL.  One pattern check fixes the layout;
    the instant is then computed from the fields as microseconds since the epoch, so neither
    the session time zone nor a per-row date formatter is involved.
    """
    t = F.trim(c.cast("string"))
    day = F.substring(t, 1, 10).try_cast("date")
    has_clock = F.length(t) > 10
    hour = F.when(has_clock, _int(F.substring(t, 12, 2))).otherwise(F.lit(0))
    minute = F.when(has_clock, _int(F.substring(t, 15, 2))).otherwise(F.lit(0))
    second = F.when(has_clock, _int(F.substring(t, 18, 2))).otherwise(F.lit(0))
    # What follows the seconds: an optional '.digits', then an optional 'Z' or +HH:mm.
    rest = F.substring(t, 20, 64)
    rest_len = F.length(rest)
    offset_len = (
        F.when(rest.endswith("Z"), F.lit(1))
        .when((rest_len >= 6) & F.substring(rest, -6, 1).isin("+", "-"), F.lit(6))
        .otherwise(F.lit(0))
    )
    fraction = F.when(rest.startswith("."), rest.substr(F.lit(2), rest_len - 1 - offset_len)).otherwise(F.lit(""))
    fraction_micros = _int(F.rpad(fraction, 6, "0"))
    offset = F.substring(rest, -6, 6)
    offset_sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    ahead, past = _int(F.substring(offset, 2, 2)), _int(F.substring(offset, 5, 2))
    offset_minutes = F.when(offset_len == 6, offset_sign * (ahead * 60 + past)).otherwise(F.lit(0))
    # No place is more than 18 hours from UTC.
    valid_offset = F.when(offset_len == 6, (past < 60) & (ahead * 60 + past <= 18 * 60)).otherwise(F.lit(True))
    valid_clock = (hour < 24) & (minute < 60) & (second < 60) & valid_offset
    seconds = (hour * 3600 + minute * 60 + second).cast("long") - offset_minutes.cast("long") * 60
    micros = F.unix_date(day).cast("long") * F.lit(_MICROS_PER_DAY) + seconds * F.lit(1_000_000) + fraction_micros.cast("long")
    return F.when(t.rlike(_TIMESTAMP_PATTERN) & day.isNotNull() & valid_clock, F.timestamp_micros(micros))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_text(ts: Column) -> Column:
    """An instant as 'yyyy-MM-dd HH:mm:ss.SSSSSS' in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    day_micros = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    text = F.format_string(
        "%s %02d:%02d:%02d.%06d",
        utc_date(ts).cast("string"),
        (day_micros / 3_600_000_000).cast("int"),
        (F.pmod(day_micros, F.lit(3_600_000_000)) / 60_000_000).cast("int"),
        (F.pmod(day_micros, F.lit(60_000_000)) / 1_000_000).cast("int"),
        F.pmod(day_micros, F.lit(1_000_000)).cast("int"),
    )
    return F.when(ts.isNotNull(), text)


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours as a double, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(_MICROS_PER_HOUR))
