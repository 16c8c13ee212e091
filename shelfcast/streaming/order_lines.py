"""Streaming jobs over new order lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.dates import date_literal
from shelfcast.operators.cleaning import with_order_date
from shelfcast.operators.demand import aggregate_daily_totals
from shelfcast.operators.filters import filter_policy_input
from shelfcast.operators.forecast_views import plan_breaches
from shelfcast.operators.kpis import sliding_late_delivery_rate
from shelfcast.operators.policy import (
    merge_daily_statistics,
    aggregate_by_day,
    with_stock_levels,
)
from shelfcast.schema import SITE_CATEGORY
from shelfcast.streaming.job import StreamJob, recompute_groups


class LateDeliveryRate(StreamJob):
    """Tracks the late-delivery rate per shipping mode over sliding four-week windows."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.rates = self._table(
            "late_delivery_rate", ("shipping_mode", "window_start")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return sliding_late_delivery_rate(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rates.merge(batch_df, commit=batch_id)

    def result(self) -> DataFrame:
        return self.rates.read()


class PolicyRefresh(StreamJob):
    """Maintains the inventory policy for each site and category.

    The stream keeps one aggregate per site, category and day, since a day's lines can span many
    batches. Only site-category pairs with an updated daily aggregate are recomputed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.days = self._table(
            "policy_days", (*SITE_CATEGORY, "order_date"), SITE_CATEGORY
        )
        self.policies = self._table("site_policies", SITE_CATEGORY)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return aggregate_by_day(
            filter_policy_input(stream_df, SITE_CATEGORY), SITE_CATEGORY
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_df = self.days.merge(batch_df, commit=batch_id)
        recompute_groups(
            self.policies,
            changed_df,
            self.days,
            _compute_policies_from_daily_stats,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.policies.read()


class PlanBreaches(StreamJob):
    """Tracks the days on which a site's demand exceeds the upper bound of its saved forecast."""

    def __init__(
        self, spark: SparkSession, folder: str, forecasts_df: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.forecasts = forecasts_df
        self.totals = self._table("site_demand", (*SITE_CATEGORY, "ds"))
        self.breaches = self._table("plan_breaches", (*SITE_CATEGORY, "ds"))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Days before the oldest forecast can never be breaches, so they need no state.
        min_saved_date = self.forecasts.selectExpr("date(min(saved_at))").first()[0]
        eligible_df = with_order_date(stream_df).filter(
            f"order_date > {date_literal(min_saved_date or date.max)}"
        )
        return aggregate_daily_totals(eligible_df, SITE_CATEGORY)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_df = self.totals.merge(batch_df, commit=batch_id)
        # Distinct dates are few enough to collect, and are pushed down to the forecast scan.
        days = [ds for (ds,) in changed_df.select("ds").distinct().collect()]
        forecasts_df = self.forecasts.filter(
            f"ds IN ({', '.join(map(date_literal, days)) or 'NULL'})"
        )
        self.breaches.merge(
            plan_breaches(changed_df, forecasts_df), changed_df, batch_id
        )

    def result(self) -> DataFrame:
        return self.breaches.read()


def _compute_policies_from_daily_stats(days: DataFrame) -> DataFrame:
    return with_stock_levels(merge_daily_statistics(days, SITE_CATEGORY)).drop(
        "line_count"
    )
