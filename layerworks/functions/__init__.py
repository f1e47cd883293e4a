"""Column expressions used by the cleaning rules.

Every function takes and returns a :class:`pyspark.sql.Column` and is built only from Spark's
built-in expressions, so it runs inside whole-stage code generation and behaves the same with
ANSI mode on or off (junk input gives NULL, never an error).
"""

from layerworks.functions.numbers import line_amount, money_cast, number_text, quantity_cast, read_double
from layerworks.functions.text import default_country, id_to_string, normalize_email, phone_digits, upper_trim
from layerworks.functions.times import hours_between, parse_date, parse_timestamp, utc_date, utc_text

__all__ = [
    "default_country",
    "hours_between",
    "id_to_string",
    "line_amount",
    "money_cast",
    "normalize_email",
    "number_text",
    "parse_date",
    "parse_timestamp",
    "phone_digits",
    "quantity_cast",
    "read_double",
    "upper_trim",
    "utc_date",
    "utc_text",
]
