"""Reorder alerts and inventory metrics from stock counts, policies, orders and forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.functions.columns import all_not_null, expr_map, aliased_exprs, over
from shelfcast.functions.dates import days_between, parse_minute_of_day
from shelfcast.operators.filters import filter_dated_demand
from shelfcast.operators.joins import join_lookup
from shelfcast.schema import CATEGORY, SITE_CATEGORY
from shelfcast.sources.scratch import materialize

_SITE_CATEGORY_KEYS = list(SITE_CATEGORY)
_COUNT_ORDER = "counted_at, count_id"
_LATEST_COUNT = f"max(struct({_COUNT_ORDER}, on_hand))"
_MINUTES_PER_DAY = 24 * 60
_ORDER_MINUTE = f"{_MINUTES_PER_DAY}L * unix_date(order_date) + {parse_minute_of_day('order_date_dateorders')}"
_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"


def filter_valid_counts(counts: DataFrame) -> DataFrame:
    """Keep stock counts with a non-null category and quantity."""
    return counts.filter(all_not_null("category_name", "on_hand")).select(
        "count_id", *_SITE_CATEGORY_KEYS, "counted_at", "on_hand"
    )


def get_latest_counts(counts: DataFrame) -> DataFrame:
    """Return the latest valid count per site and category, breaking ties by highest count ID."""
    return (
        filter_valid_counts(counts)
        .groupBy(*_SITE_CATEGORY_KEYS)
        .agg(*aliased_exprs(latest=_LATEST_COUNT))
        .selectExpr(*_SITE_CATEGORY_KEYS, "latest.counted_at", "latest.on_hand")
    )


def reorder_triggers(counts: DataFrame, policies: DataFrame) -> DataFrame:
    """Return the site-category pairs whose latest count is at or below the reorder point."""
    return (
        get_latest_counts(counts)
        .join(policies, _SITE_CATEGORY_KEYS)
        .filter("on_hand <= rop")
        .selectExpr(
            *_SITE_CATEGORY_KEYS,
            "counted_at",
            "on_hand",
            "rop",
            "round(rop - on_hand, 2) AS shortfall",
            "on_hand < safety_stock AS below_safety_stock",
        )
    )


def reorder_alerts(counts: DataFrame, policies: DataFrame) -> DataFrame:
    """Return counts at or below the reorder point whose previous count, if any, was above it.

    ``counts`` must already be validated and deduplicated.
    """
    with_rop = join_lookup(
        counts, policies.select(*_SITE_CATEGORY_KEYS, "rop"), _SITE_CATEGORY_KEYS
    )
    return (
        with_previous_count(with_rop)
        .filter("on_hand <= rop AND coalesce(previous_on_hand > rop, true)")
        .selectExpr(
            "count_id",
            *_SITE_CATEGORY_KEYS,
            "counted_at",
            "on_hand",
            "previous_on_hand",
            "rop",
        )
    )


def get_affected_counts(new_counts: DataFrame, history: DataFrame) -> DataFrame:
    """Return the counts whose alerts need recomputing after ``new_counts`` arrive.

    For each site and category, these are all counts from the earliest new one onward. The
    preceding count is included as the initial state, with a null ``count_id``.
    """
    earliest = new_counts.groupBy(*_SITE_CATEGORY_KEYS).agg(
        *aliased_exprs(since="min(counted_at)")
    )
    return (
        join_lookup(history, materialize(earliest), _SITE_CATEGORY_KEYS)
        .groupBy(
            *aliased_exprs(affected_id="if(counted_at >= since, count_id, NULL)"),
            *_SITE_CATEGORY_KEYS,
        )
        .agg(*aliased_exprs(latest=_LATEST_COUNT))
        .selectExpr(
            "affected_id AS count_id",
            *_SITE_CATEGORY_KEYS,
            "latest.counted_at",
            "latest.on_hand",
        )
    )


def with_previous_count(counts: DataFrame) -> DataFrame:
    """Add ``previous_on_hand``, the previous count's quantity for the same site and category.

    Range partitioning spreads a skewed key across partitions of similar size. Only the key's first
    and last row in each partition go to a single task, which resolves the lag across boundaries.
    """
    local_window = over([*_SITE_CATEGORY_KEYS, "part"], _COUNT_ORDER)
    boundary_window = over(
        [*_SITE_CATEGORY_KEYS, "if(isnull(earlier) OR isnull(later), NULL, part)"],
        _COUNT_ORDER,
    )
    return (
        counts.repartitionByRange(*_SITE_CATEGORY_KEYS, "counted_at", "count_id")
        .withColumns(expr_map(part="spark_partition_id()"))
        .withColumns(
            expr_map(
                earlier=f"lag(on_hand) {local_window}",
                later=f"lead(on_hand) {local_window}",
            )
        )
        .withColumns(
            expr_map(
                previous_on_hand=f"coalesce(earlier, lag(on_hand) {boundary_window})"
            )
        )
        .drop("part", "earlier", "later")
    )


def stockout_exposure(lines: DataFrame, counts: DataFrame) -> DataFrame:
    """Sum the demand received while the latest count showed no stock, per site and category.

    Implements an as-of join as a union and forward fill. Order lines and counts are combined into
    one timeline per key and aggregated by minute. The stock state is filled within each day, then
    across days, so each window partition is bounded by the minutes in a day or the days of history.
    """
    metrics = ("lines", "units", "sales")
    sum_exprs = {name: f"sum({name})" for name in metrics}
    per_minute = (
        _build_timeline(lines, filter_valid_counts(counts))
        .groupBy(*_SITE_CATEGORY_KEYS, "minute")
        .agg(*aliased_exprs(is_empty="max(is_empty)", **sum_exprs))
        .withColumns(expr_map(day=f"floor(minute / {_MINUTES_PER_DAY})"))
    )
    # Each day has up to three states: unknown (before its first count), out of stock and in stock.
    daily_states = (
        _forward_fill_state(per_minute, [*_SITE_CATEGORY_KEYS, "day"])
        .groupBy(*_SITE_CATEGORY_KEYS, "day", "is_empty")
        .agg(*aliased_exprs(minute="max(minute)", **sum_exprs))
    )
    exposure_exprs = {
        f"exposed_{name}": f"coalesce(sum({name}) FILTER (WHERE is_empty), 0)"
        for name in metrics
    }
    return (
        _forward_fill_state(daily_states, _SITE_CATEGORY_KEYS)
        .filter("is_empty IS NOT NULL AND lines > 0")
        .groupBy(*_SITE_CATEGORY_KEYS)
        .agg(*aliased_exprs(matched_lines="sum(lines)", **exposure_exprs))
    )


def projected_stockout(counts: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Project the expected and worst-case stockout dates from the latest counts."""
    cumulative_window = over(_SITE_CATEGORY_KEYS, "ds", _CUMULATIVE_FRAME)
    return (
        forecasts.withColumnRenamed("category", "category_name")
        .join(get_latest_counts(counts), _SITE_CATEGORY_KEYS)
        .filter("ds > date(counted_at)")
        .withColumns(
            expr_map(
                expected=f"round(sum(greatest(yhat, 0)) {cumulative_window}, 6)",
                worst_case=f"round(sum(greatest(yhat_upper, 0)) {cumulative_window}, 6)",
            )
        )
        .groupBy(*_SITE_CATEGORY_KEYS, "counted_at", "on_hand")
        .agg(
            *aliased_exprs(
                forecast_days="count(*)",
                expected_date="min(ds) FILTER (WHERE expected >= on_hand)",
                worst_case_date="min(ds) FILTER (WHERE worst_case >= on_hand)",
            )
        )
    )


def inventory_turnover(counts: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute inventory turnover and stock value for each site and category counted at least twice.

    The period runs from the first count (inclusive) to the last (exclusive). Each count applies
    until the next, and backorders count as zero stock. Stock is valued at the mean category price.
    """
    periods = materialize(_summarize_count_periods(counts))
    first_count_date = periods.selectExpr("date(min(first_count))").scalar()
    units_per_minute = materialize(
        filter_dated_demand(lines, _SITE_CATEGORY_KEYS)
        .filter(col("order_date") >= first_count_date)
        .groupBy(*_SITE_CATEGORY_KEYS, *aliased_exprs(minute=_ORDER_MINUTE))
        .agg(*aliased_exprs(units="sum(order_item_quantity)"))
    )
    in_period = f"minute >= {_ceil_to_epoch_minute('first_count')} AND minute < {_ceil_to_epoch_minute('last_count')}"
    units_sold = join_lookup(units_per_minute, periods, _SITE_CATEGORY_KEYS).filter(
        in_period
    )
    units_sold = units_sold.groupBy(*_SITE_CATEGORY_KEYS).agg(
        *aliased_exprs(units="sum(units)")
    )
    prices = lines.groupBy(*CATEGORY).agg(
        *aliased_exprs(price="avg(order_item_product_price)")
    )
    return (
        join_lookup(periods, materialize(prices), CATEGORY, "left")
        .join(units_sold, _SITE_CATEGORY_KEYS, "left")
        .fillna(0, ["units"])
        .selectExpr(
            *_SITE_CATEGORY_KEYS,
            "period_days",
            "avg_on_hand",
            "units",
            "try_divide(365 * units, period_days * avg_on_hand) AS annual_turns",
            "try_divide(period_days * avg_on_hand, units) AS days_of_supply",
            "avg_on_hand * price AS stock_value",
        )
    )


def _summarize_count_periods(counts: DataFrame) -> DataFrame:
    """Compute first and last count times and time-weighted mean stock per site and category."""
    stock_expr = (
        "struct(counted_at AS since, greatest(max_by(on_hand, count_id), 0) AS units)"
    )
    deduplicated = filter_valid_counts(counts).groupBy(
        *_SITE_CATEGORY_KEYS, "counted_at"
    )
    deduplicated = deduplicated.agg(
        *aliased_exprs(count_id="max(count_id)", on_hand=stock_expr)
    )
    interval_days = days_between("previous_on_hand.since", "counted_at")
    return (
        with_previous_count(deduplicated)
        .filter("previous_on_hand IS NOT NULL")
        .groupBy(*_SITE_CATEGORY_KEYS)
        .agg(
            *aliased_exprs(
                first_count="min(previous_on_hand.since)",
                last_count="max(counted_at)",
                unit_days=f"sum(previous_on_hand.units * {interval_days})",
            )
        )
        .withColumns(expr_map(period_days=days_between("first_count", "last_count")))
        .withColumns(expr_map(avg_on_hand="unit_days / period_days"))
    )


def _ceil_to_epoch_minute(timestamp: str) -> str:
    """Build a SQL expression that rounds a ``TIMESTAMP_NTZ`` up to minutes since the epoch."""
    return f"bigint(ceil(cast({timestamp} - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(20, 6)) / 60))"


def _forward_fill_state(timeline: DataFrame, keys: list[str]) -> DataFrame:
    """Forward-fill null ``is_empty`` values, partitioned by ``keys``."""
    window = over(keys, "minute", _CUMULATIVE_FRAME)
    return timeline.withColumns(
        expr_map(is_empty=f"last(is_empty) IGNORE NULLS {window}")
    )


def _build_timeline(lines: DataFrame, counts: DataFrame) -> DataFrame:
    """Union demand lines and stock states, keyed by epoch minute with count times rounded up."""
    states = counts.groupBy(
        *_SITE_CATEGORY_KEYS, *aliased_exprs(minute=_ceil_to_epoch_minute("counted_at"))
    ).agg(*aliased_exprs(is_empty=f"max_by(on_hand, struct({_COUNT_ORDER})) <= 0"))
    first_count_date = counts.selectExpr("date(min(counted_at))").scalar()
    orders = (
        filter_dated_demand(lines, _SITE_CATEGORY_KEYS)
        .filter(col("order_date") >= first_count_date)
        .withColumns(
            expr_map(minute=_ORDER_MINUTE, lines="1L", units="order_item_quantity")
        )
        .select(*_SITE_CATEGORY_KEYS, "minute", "lines", "units", "sales")
    )
    return orders.unionByName(states, allowMissingColumns=True)
