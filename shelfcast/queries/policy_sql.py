"""Inventory policy queries in DuckDB SQL."""

from shelfcast.queries.common_sql import (
    DATED_POLICY_LINES,
    POLICY_LINES,
    policy,
    stock_levels,
)
from shelfcast.schema import POLICY_METRICS

INVENTORY_POLICY = f"SELECT * FROM {policy()}"

INVENTORY_POLICY_JOB = f"""
    SELECT *, row_number() OVER (ORDER BY rop DESC, category_name) AS rop_rank FROM {policy()}"""

POLICY_INPUT = f"""
    SELECT category_name, order_date, order_item_quantity, days_for_shipping_real
    FROM {POLICY_LINES} WHERE category_name IS NOT NULL"""

DEMAND_STATS = (
    f"SELECT category_name, avg_daily_demand, std_daily_demand FROM {policy()}"
)

LEAD_TIME_STATS = f"""
    SELECT category_name, avg(days_for_shipping_real) AS avg_lead_time,
           coalesce(stddev_samp(days_for_shipping_real), 0) AS std_lead_time
    FROM ({POLICY_INPUT}) GROUP BY category_name"""

POLICY_STATS = f"SELECT * EXCLUDE (safety_stock, cycle_stock, rop) FROM {policy()}"

SAFETY_STOCK = f"SELECT category_name, safety_stock FROM {policy()}"

REORDER_POINT = f"SELECT category_name, safety_stock, cycle_stock, rop FROM {policy()}"

TOP_REORDER_POINTS = f"""
    SELECT category_name, safety_stock, cycle_stock, rop, rop_rank::INT AS rop_rank
    FROM ({INVENTORY_POLICY_JOB}) WHERE rop_rank <= 10"""

POLICY_EXPORT = f"""
    SELECT category_name,
           {", ".join(f"printf('%.2f', {name})::DOUBLE AS {name}" for name in POLICY_METRICS)}
    FROM {policy()}"""

PRODUCT_MARKET_POLICY = f"""
    SELECT *, safety_stock > cycle_stock AS high_risk FROM {policy("product_name, market")}"""

SAFETY_STOCK_UPLIFT = f"""
    SELECT category_name,
           1.645 * sqrt(pow(std_daily_demand, 2) * avg_lead_time) AS simple_safety_stock,
           1.645 * sqrt(pow(std_daily_demand, 2) * avg_lead_time
                        + pow(avg_daily_demand, 2) * pow(std_lead_time, 2))
               AS combined_safety_stock,
           combined_safety_stock - simple_safety_stock AS uplift_units,
           100 * uplift_units / nullif(simple_safety_stock, 0) AS uplift_pct
    FROM {policy()}"""

_SCHEDULED_LINES = (
    f"(SELECT * FROM {POLICY_LINES} WHERE days_for_shipment_scheduled IS NOT NULL)"
)
_BY_MODE = "category_name, shipping_mode"

SCHEDULED_LEAD_TIME_GAP = f"""
    SELECT {_BY_MODE}, observed.avg_lead_time AS avg_real_days,
           planned.avg_lead_time AS avg_scheduled_days, observed.rop AS rop_real,
           planned.rop AS rop_scheduled, round(observed.rop - planned.rop, 1) AS rop_gap
    FROM {policy(_BY_MODE, _SCHEDULED_LINES)} observed
    JOIN {policy(_BY_MODE, _SCHEDULED_LINES, "days_for_shipment_scheduled")} planned
    USING ({_BY_MODE})"""

MODAL_SHIFT_SAVINGS = f"""
    WITH modes AS (
        SELECT {_BY_MODE}, avg(days_for_shipping_real) AS mean,
               stddev_samp(days_for_shipping_real) AS deviation
        FROM {POLICY_LINES} WHERE shipping_mode IS NOT NULL GROUP BY ALL HAVING count(*) >= 30),
    choices AS (
        SELECT {_BY_MODE}, safety_stock AS current_safety_stock,
               {stock_levels(lead_time="mean", lead_time_deviation="deviation", suffix="_new")}
        FROM {policy()} JOIN modes USING (category_name))
    SELECT category_name, current_safety_stock, count(*) AS candidate_modes,
           first(shipping_mode ORDER BY safety_stock_new, shipping_mode) AS best_mode,
           min(safety_stock_new) AS best_safety_stock,
           round(current_safety_stock - best_safety_stock, 1) AS saving_units
    FROM choices GROUP BY category_name, current_safety_stock"""

ZERO_FILLED_POLICY = f"""
    WITH used AS (SELECT * FROM {DATED_POLICY_LINES} WHERE product_name IS NOT NULL),
    days AS (
        SELECT product_name, order_date, sum(order_item_quantity) AS units FROM used GROUP BY ALL),
    supply AS (
        SELECT product_name, min(order_date) AS first_day,
               avg(days_for_shipping_real) AS avg_lead_time,
               stddev_samp(days_for_shipping_real) AS std_lead_time
        FROM used GROUP BY product_name),
    calendar AS (
        SELECT product_name,
               unnest(generate_series(first_day, (SELECT max(order_date) FROM used),
                                      INTERVAL 1 DAY))::DATE AS order_date
        FROM supply),
    demand AS (
        SELECT product_name, count(*) AS calendar_days, count(units) AS order_days,
               avg(coalesce(units, 0)) AS avg_daily_demand,
               coalesce(stddev_samp(coalesce(units, 0)), 0) AS std_daily_demand
        FROM calendar LEFT JOIN days USING (product_name, order_date) GROUP BY product_name)
    SELECT demand.*, {stock_levels()} FROM demand JOIN supply USING (product_name)"""

_TRAILING_LINES = f"""(
    SELECT line.*, months.order_month AS policy_month
    FROM (SELECT category_name, order_month, max(order_date) AS last_day
          FROM {DATED_POLICY_LINES} GROUP BY ALL) months
    JOIN {DATED_POLICY_LINES} line USING (category_name)
    WHERE date_diff('month', line.order_date, last_day) BETWEEN 0 AND 11)"""

ROLLING_POLICY_HISTORY = f"""
    SELECT category_name, policy_month AS order_month, avg_daily_demand, avg_lead_time,
           safety_stock, rop,
           round(rop - lag(rop) OVER (PARTITION BY category_name ORDER BY policy_month), 1)
               AS rop_change
    FROM {policy("category_name, policy_month", _TRAILING_LINES)}"""

POLICY_DRIFT = f"""
    SELECT site_id, category_name, saved.rop AS saved_rop, fresh.rop AS fresh_rop,
           round(fresh.rop - saved.rop, 2) AS rop_change,
           CASE WHEN saved.rop IS NULL THEN 'new' WHEN fresh.rop IS NULL THEN 'dropped'
                WHEN rop_change > 0 THEN 'raised' WHEN rop_change < 0 THEN 'lowered'
                ELSE 'same' END AS drift
    FROM saved_policies saved
    FULL JOIN {policy("site_id, category_name")} fresh USING (site_id, category_name)"""

SERVICE_LEVEL_BACKTEST = f"""
    WITH history AS (SELECT * FROM {DATED_POLICY_LINES} WHERE category_name IS NOT NULL),
    earlier AS (SELECT * FROM history WHERE order_date < DATE '2025-01-01'),
    windows AS (
        SELECT category_name, order_date, order_date + ceil(days_for_shipping_real)::INT AS last_day
        FROM history WHERE order_date >= DATE '2025-01-01'),
    outcomes AS (
        SELECT category_name,
               (SELECT coalesce(sum(order_item_quantity), 0) FROM history
                WHERE history.category_name = windows.category_name
                  AND history.order_date > windows.order_date
                  AND history.order_date <= windows.last_day) AS demand
        FROM windows WHERE last_day <= (SELECT max(order_date) FROM history))
    SELECT category_name, rop, count(*) AS trials, count(*) FILTER (demand <= rop) AS covered,
           100 * covered / trials AS achieved_pct, max(demand) AS worst_demand
    FROM outcomes JOIN {policy(lines="earlier")} USING (category_name)
    GROUP BY category_name, rop"""
