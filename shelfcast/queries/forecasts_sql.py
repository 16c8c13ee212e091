"""DuckDB reference SQL for the forecast queries that need no fitted model."""

from shelfcast.queries.common_sql import CATEGORY_RANKS, daily_demand
from shelfcast.queries.kpis_sql import TOP_CATEGORIES
from shelfcast.queries.saved_forecasts_sql import FORECAST_CATEGORIES

FORECAST_CHOICES = f"""
    WITH served AS (
        SELECT site_id FROM saved_forecasts INTERSECT SELECT site_id FROM saved_actuals),
    days AS (
        SELECT site_id, category, 'saved' AS source, category_rank, ds
        FROM ({FORECAST_CATEGORIES}) SEMI JOIN served USING (site_id)
        LEFT JOIN saved_actuals USING (site_id, category)
        UNION ALL
        SELECT site_id, category_name, 'live', category_rank, ds
        FROM ({TOP_CATEGORIES}) ANTI JOIN served USING (site_id)
        LEFT JOIN {daily_demand("site_id, category_name")} USING (site_id, category_name))
    SELECT site_id, category, source, category_rank, category_rank = 1 AS is_default,
           count(ds) AS series_days, max(ds) AS cutoff,
           source = 'saved' OR series_days >= 60 AS available
    FROM days GROUP BY site_id, category, source, category_rank"""

SERIES_ELIGIBILITY = f"""
    SELECT category_name, count(*) AS series_days, min(ds) AS first_date, max(ds) AS cutoff,
           (cutoff - first_date)::INT AS span_days, series_days >= 60 AS eligible,
           span_days >= 365 AS use_yearly
    FROM {daily_demand()} GROUP BY category_name"""

FORECAST_CALENDAR = f"""
    SELECT category_name, ds, false AS is_future FROM {daily_demand()}
    UNION ALL
    SELECT category_name, cutoff + unnest(range(1, 91))::INT, true FROM ({SERIES_ELIGIBILITY})"""

TOP_CATEGORY_ACTUALS = f"""
    SELECT category_name, ds, y, category_rank
    FROM {daily_demand()} JOIN {CATEGORY_RANKS} USING (category_name) WHERE category_rank <= 5"""

_SMOOTHING_LAMBDA = "lambda estimate, value: 0.9 * estimate + 0.1 * value"

SHORT_SERIES_FORECAST = f"""
    SELECT product_name, count(*) AS series_days, max(ds) AS cutoff,
           list_reduce(list(y ORDER BY ds), {_SMOOTHING_LAMBDA}) AS smoothed_size,
           list_reduce(list(gap ORDER BY ds) FILTER (gap IS NOT NULL), {_SMOOTHING_LAMBDA}) AS smoothed_gap,
           smoothed_size / smoothed_gap AS daily_rate, 90 * daily_rate AS units_90
    FROM (SELECT *, (ds - lag(ds) OVER (PARTITION BY product_name ORDER BY ds))::DOUBLE AS gap
          FROM {daily_demand("product_name")})
    GROUP BY product_name HAVING series_days < 60"""
