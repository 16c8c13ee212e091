"""Saved forecast views in DuckDB SQL."""

from shelfcast.queries.common_sql import daily_demand, stock_levels

_CUTOFFS = (
    "(SELECT site_id, category, max(ds) AS cutoff FROM saved_actuals GROUP BY ALL)"
)
_FUTURE_FORECASTS = f"""(
    SELECT *, category AS category_name,
           row_number() OVER (PARTITION BY site_id, category ORDER BY ds) AS day_no
    FROM saved_forecasts JOIN {_CUTOFFS} USING (site_id, category) WHERE ds > cutoff)"""

PROCUREMENT_PLAN = f"""
    SELECT site_id, category, ds, (ds - cutoff)::INT AS days_ahead, yhat, yhat_lower, yhat_upper
    FROM {_FUTURE_FORECASTS}"""

FORECAST_SUMMARY = f"""
    SELECT site_id, category, cutoff, count(*) AS future_days,
           avg(yhat) FILTER (day_no <= 30) AS avg_30_mean,
           avg(yhat_upper) FILTER (day_no <= 30) AS avg_30_upper,
           avg(yhat) AS avg_90_mean, avg(yhat_upper) AS avg_90_upper
    FROM {_FUTURE_FORECASTS} GROUP BY ALL"""

PEAK_RISK_DATE = f"""
    SELECT site_id, category, first(ds ORDER BY yhat_upper DESC, ds) AS peak_date,
           max(yhat_upper) AS peak_upper
    FROM {_FUTURE_FORECASTS} GROUP BY ALL"""

ACTUAL_VS_FORECAST = f"""
    SELECT site_id, category, ds, y, yhat, yhat_lower, yhat_upper, ds > cutoff AS is_future,
           y BETWEEN yhat_lower AND yhat_upper AS in_band
    FROM saved_forecasts
    LEFT JOIN saved_actuals USING (site_id, category, ds)
    LEFT JOIN {_CUTOFFS} USING (site_id, category)"""

FORECAST_CATEGORIES = """
    SELECT site_id, category,
           (row_number() OVER (PARTITION BY site_id ORDER BY min(line_no), category))::INT
               AS category_rank
    FROM saved_forecasts GROUP BY site_id, category QUALIFY category_rank <= 5"""

SAVED_FORECAST_ACCURACY = f"""
    SELECT site_id, category, count(*) AS scored_days, avg(abs(yhat - y)) AS mae,
           avg(yhat - y) AS bias,
           100 * count(*) FILTER (y BETWEEN yhat_lower AND yhat_upper) / count(*) AS coverage_pct,
           count(*) FILTER (y > yhat_upper) AS days_above_plan
    FROM {_FUTURE_FORECASTS}
    JOIN {daily_demand("site_id, category_name")} USING (site_id, category_name, ds)
    GROUP BY ALL"""

FORECAST_REORDER_POINTS = f"""
    SELECT site_id, category_name, greatest(avg_30_mean, 0) AS forecast_demand,
           {stock_levels(demand="forecast_demand")}, saved_rop
    FROM (SELECT site_id, category AS category_name, avg_30_mean FROM ({FORECAST_SUMMARY}))
    JOIN (SELECT * EXCLUDE (safety_stock, cycle_stock, rop), rop AS saved_rop FROM saved_policies)
    USING (site_id, category_name)"""
