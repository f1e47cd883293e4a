"""Reading prices and quantities that arrive as free text or as native numbers.

A number written as text is accepted only in plain decimal notation: optional sign, digits,
optional fraction, optional exponent, with surrounding U+0020 spaces ignored.  Currency signs,
thousands separators, 'N/A', '' and words give NULL.  The pattern check runs before the cast so
the result never depends on ANSI mode or on Spark's more liberal cast rules ('NaN', '1d').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

# Plain decimal notation: sign, digits with optional fraction (or a bare fraction), exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

MONEY_TYPE = "decimal(10,2)"
# Wide enough to hold any int-range value with the fraction that is truncated away.
_QUANTITY_STAGING_TYPE = "decimal(38,18)"


def number_text(c: Column) -> Column:
    """The trimmed text when it is a plain decimal number, else NULL."""
    t = F.trim(c.cast("string"))
    return F.when(t.rlike(NUMBER_PATTERN), t)


def _is_text(dtype: DataType | None) -> bool:
    return dtype is None or isinstance(dtype, StringType)


def read_double(c: Column, dtype: DataType | None = None) -> Column:
    """A raw value as a double: text through the number pattern, numbers as they are."""
    if _is_text(dtype):
        return number_text(c).try_cast("double")
    return c.cast("double")


def money_cast(c: Column, dtype: DataType | None = None) -> Column:
    """Raw price to decimal(10,2), rounded half-up; junk, NaN or |x| >= 10^8 give NULL.

    Doubles go through their shortest decimal text, so 1.005 becomes 1.01 as written.
    """
    if _is_text(dtype):
        return number_text(c).try_cast(MONEY_TYPE)
    if isinstance(dtype, NumericType) and dtype.typeName() in ("double", "float"):
        finite = ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
        return F.when(finite, c.cast("string").try_cast(MONEY_TYPE))
    return c.try_cast(MONEY_TYPE)


def _whole_of_exponent(text: Column) -> Column:
    """Whole part of a number written with an exponent, found by moving the point in its digits."""
    part = lambda i: F.regexp_extract(text, r"^([+-]?)([0-9]*)\.?([0-9]*)[eE]([+-]?[0-9]+)\z", i)
    written = F.concat(part(2), part(3))
    digits = F.regexp_replace(written, "^0+", "")
    # Digits before the point once it is moved; an exponent beyond int leaves nothing or too much.
    exponent = F.coalesce(part(4).try_cast("int"), F.when(part(4).startswith("-"), F.lit(-(10**9))).otherwise(F.lit(10**9)))
    before = F.length(part(2)).cast("bigint") + exponent - (F.length(written) - F.length(digits))
    size = F.least(F.greatest(before, F.lit(1)), F.lit(10)).cast("int")
    whole = F.concat(part(1), F.substring(F.rpad(digits, 10, "0"), F.lit(1), size)).try_cast("bigint").try_cast("int")
    return F.when((digits == "") | (before <= 0), F.lit(0)).when(before <= 10, whole)


def quantity_cast(c: Column, dtype: DataType | None = None) -> Column:
    """Raw quantity to int, truncating toward zero; junk or values outside int range give NULL."""
    if _is_text(dtype):
        text = number_text(c)
        # Cut the fraction as text: a long one would round up in any decimal type.
        whole = F.regexp_replace(text, r"^([+-]?)([0-9]*)(\.[0-9]*)?\z", "$10$2").try_cast("int")
        # Exponents are rare and their code is long.  Within a lambda it stays out of the method that
        # Spark generates for all columns, which the JVM would else find too long to compile.
        moved = F.transform(F.array(text), _whole_of_exponent)[0]
        return F.when(text.rlike("[eE]"), moved).otherwise(whole)
    if isinstance(dtype, NumericType) and dtype.typeName() in ("double", "float"):
        return F.when(~F.isnan(c), c.try_cast(_QUANTITY_STAGING_TYPE).try_cast("int"))
    return c.try_cast("int")


def line_amount(
    price: Column, quantity: Column, price_type: DataType | None = None, quantity_type: DataType | None = None
) -> Column:
    """Raw price times raw quantity as doubles, before either is rounded or truncated.

    NULL when either side is NULL or unreadable.  A NaN price gives NaN.
    """
    return read_double(price, price_type) * read_double(quantity, quantity_type)
