"""Bronze -> silver cleaning, driven by column rule specs.

A spec maps each silver column to a :class:`Rule` over the bronze row.  Customers and sales
are two presets; the same machinery cleans any feed, whether its fields arrive as text or as
native types.  Every spec is a single projection, so cleaning is a narrow, map-only stage fused
into the scan by whole-stage code generation: it never shuffles and never drops a row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StructType, TimestampType

from layerworks.functions import (
    default_country,
    id_to_string,
    line_amount,
    money_cast,
    normalize_email,
    parse_date,
    parse_timestamp,
    phone_digits,
    quantity_cast,
    upper_trim,
)
from layerworks.operators.lineage import CARRIED_COLUMNS, processing_lineage


@dataclass(frozen=True)
class Rule:
    """One silver column: the bronze columns it reads, how it is built, and its type.

    ``build`` receives the input columns' types (None for an absent column), so one rule
    handles text feeds and natively typed feeds alike.  If an input is absent the silver column
    reads NULL of ``dtype``.
    """

    inputs: tuple[str, ...]
    build: Callable[..., Column]
    dtype: str = "string"

    def column(self, schema: StructType) -> Column:
        if not all(n in schema.names for n in self.inputs):
            return F.lit(None).cast(self.dtype)
        types = [schema[n].dataType for n in self.inputs]
        return self.build(*[F.col(f"`{n}`") for n in self.inputs], *types).cast(self.dtype)


def text_id(name: str) -> Rule:
    return Rule((name,), lambda c, t: id_to_string(c))


def standard_text(name: str) -> Rule:
    return Rule((name,), lambda c, t: upper_trim(c))


def email(name: str) -> Rule:
    return Rule((name,), lambda c, t: normalize_email(c))


def digits(name: str) -> Rule:
    return Rule((name,), lambda c, t: phone_digits(c.cast("string")))


def country(name: str) -> Rule:
    return Rule((name,), lambda c, t: default_country(c))


def money(name: str) -> Rule:
    return Rule((name,), lambda c, t: money_cast(c, t), "decimal(10,2)")


def whole_number(name: str) -> Rule:
    return Rule((name,), lambda c, t: quantity_cast(c, t), "int")


def amount(price: str, quantity: str) -> Rule:
    return Rule((price, quantity), lambda p, q, tp, tq: line_amount(p, q, tp, tq), "double")


def _native(t: DataType, kind: type) -> bool:
    return isinstance(t, kind)


def date_rule(name: str) -> Rule:
    return Rule((name,), lambda c, t: c if _native(t, DateType) else parse_date(c.cast("string")), "date")


def timestamp_rule(name: str) -> Rule:
    return Rule((name,), lambda c, t: c if _native(t, TimestampType) else parse_timestamp(c), "timestamp")


CUSTOMER_SPEC: Mapping[str, Rule] = {
    "customer_id": text_id("customer_id"),
    "first_name": standard_text("first_name"),
    "last_name": standard_text("last_name"),
    "email": email("email"),
    "phone": digits("phone"),
    "address": standard_text("address"),
    "city": standard_text("city"),
    "state": standard_text("state"),
    "zip_code": standard_text("zip_code"),
    "country": country("country"),
}

SALES_SPEC: Mapping[str, Rule] = {
    "order_id": text_id("order_id"),
    "customer_id": text_id("customer_id"),
    "product_name": standard_text("product_name"),
    "product_category": standard_text("product_category"),
    "unit_price": money("unit_price"),
    "quantity": whole_number("quantity"),
    "total_amount": amount("unit_price", "quantity"),
    "order_date": date_rule("order_date"),
    "order_timestamp": timestamp_rule("order_timestamp"),
    "order_status": standard_text("order_status"),
}


def apply_spec(
    df: DataFrame, spec: Mapping[str, Rule], run_time: datetime, carry: tuple[str, ...] = (), omit_absent: bool = False
) -> DataFrame:
    """Project a bronze frame through a spec, keep ``carry`` columns as they are, add lineage.

    With ``omit_absent`` a spec column whose inputs are all missing is left out instead of
    reading NULL (a drifted feed that no longer has the field).
    """
    schema = df.schema
    cols = [
        rule.column(schema).alias(name)
        for name, rule in spec.items()
        if not (omit_absent and not any(n in schema.names for n in rule.inputs))
    ]
    cols += [F.col(f"`{c}`") for c in carry if c in schema.names]
    cols += [F.col(c) for c in CARRIED_COLUMNS if c in schema.names]
    return processing_lineage(df.select(*cols), run_time)


def clean_customers(
    bronze: DataFrame, run_time: datetime, carry: tuple[str, ...] = (), omit_absent: bool = False
) -> DataFrame:
    """Silver customers: ids as text, names and address upper-trimmed, email lower-cased,
    phone digits, default country; silver lineage.  One row per bronze row.

    ``carry`` names extra bronze columns kept unchanged (for instance new columns of a drifted
    feed); they follow the standard columns.
    """
    return apply_spec(bronze, CUSTOMER_SPEC, run_time, carry=carry, omit_absent=omit_absent)


def clean_sales(bronze: DataFrame, run_time: datetime) -> DataFrame:
    """Silver sales: ids as text, standardised names, decimal price, integer quantity, raw line
    amount, parsed date and time; silver lineage.  Works on text and on natively typed feeds."""
    return apply_spec(bronze, SALES_SPEC, run_time)
