"""Text standardisation rules for customer and order fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_COUNTRY = "US"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_to_string(c: Column | str) -> Column:
    """Identifier as text, whatever its stored type, without trimming or reformatting.

    Integers give plain digits; doubles give Spark's (Java's) shortest round-trip text, so a
    double id 7 becomes '7.0' and never equals the text of the same id stored as an integer.
    """
    return _col(c).cast("string")


def upper_trim(c: Column | str) -> Column:
    """Upper-case by full Unicode case mapping (ß -> SS), then strip U+0020 at both ends.

    Tabs, no-break spaces and inner spaces are kept.  Idempotent.
    """
    return F.trim(F.upper(_col(c)))


def normalize_email(c: Column | str) -> Column:
    """Strip U+0020 at both ends, then lower-case.  No format check: 'n/a' stays 'n/a'."""
    return F.lower(F.trim(_col(c)))


def phone_digits(c: Column | str) -> Column:
    """Keep only the ASCII digits 0-9, in order; '' when there are none, NULL only for NULL."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def default_country(c: Column | str, default: str = DEFAULT_COUNTRY) -> Column:
    """NULL becomes the default code; anything else is upper-cased and space-trimmed.

    A blank country therefore becomes '' rather than the default.  Never NULL.
    """
    return F.coalesce(upper_trim(c), F.lit(default))
