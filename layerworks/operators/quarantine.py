"""Tell order lines that cannot be trusted from those that can, and say why."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerworks.operators.cleaning import SALES_SPEC


def sales_faults(schema: StructType) -> Column:
    """Reasons, in ascending order, why a raw order line is faulty; empty for a sound line.

    A value that is present but unreadable is named by its column; a missing value is no fault.
    """

    def clean(name: str) -> Column:
        return SALES_SPEC[name].column(schema)

    def unreadable(name: str) -> Column:
        return F.col(name).isNotNull() & clean(name).isNull()

    faults = {
        "negative_amount": clean("total_amount") < 0,
        "order_date": unreadable("order_date"),
        "order_timestamp": unreadable("order_timestamp"),
        "quantity": unreadable("quantity"),
        "unit_price": unreadable("unit_price"),
        "zero_quantity": clean("quantity") <= 0,
    }
    return F.array_compact(F.array(*[F.when(found, F.lit(name)) for name, found in faults.items()]))
