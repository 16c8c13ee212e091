"""Filters that select the order lines for each analysis.

There are three populations: demand metrics exclude cancelled and fraudulent lines, delivery
metrics use only completed lines, and volume and profit metrics use all lines.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.functions.columns import all_not_null, expr_map
from shelfcast.operators.cleaning import with_order_date
from shelfcast.schema import CATEGORY
from shelfcast.settings import DELIVERED_STATUS, NON_DEMAND_STATUSES

IS_DEMAND = f"order_status NOT IN ({', '.join(map(repr, NON_DEMAND_STATUSES))})"
IS_DELIVERED = f"order_status = {DELIVERED_STATUS!r}"
IS_LATE = "coalesce(days_for_shipping_real > days_for_shipment_scheduled, false)"
IS_DATED_DEMAND = f"{IS_DEMAND} AND order_date_dateorders IS NOT NULL"
IS_POLICY_INPUT = f"{IS_DATED_DEMAND} AND {all_not_null('order_item_quantity', 'days_for_shipping_real')}"


def filter_valid_demand(lines: DataFrame) -> DataFrame:
    """Return lines whose status counts as demand, excluding those with a null status."""
    return lines.filter(IS_DEMAND)


def filter_dated_demand(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return demand lines with non-null ``keys`` and a valid ``order_date``."""
    demand_lines = filter_valid_demand(lines).filter(all_not_null(*keys))
    return with_order_date(demand_lines).filter("order_date IS NOT NULL")


def filter_policy_input(lines: DataFrame, keys: Sequence[str] = CATEGORY) -> DataFrame:
    """Return demand lines with non-null ``keys``, quantity, lead time and raw order timestamp.

    Lines with an unparseable timestamp are kept with a null ``order_date``. They do not contribute
    to daily demand, but their lead time is still a valid observation.
    """
    return with_order_date(lines.filter(f"{IS_POLICY_INPUT} AND {all_not_null(*keys)}"))


def compute_delivery_lateness(lines: DataFrame) -> DataFrame:
    """Return delivered lines with signed ``days_late`` and an ``is_late`` flag (false if unknown)."""
    return lines.filter(IS_DELIVERED).withColumns(
        expr_map(
            days_late="days_for_shipping_real - days_for_shipment_scheduled",
            is_late=IS_LATE,
        )
    )
