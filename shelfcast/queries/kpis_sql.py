"""Demand, KPI and segmentation queries in DuckDB SQL."""

from shelfcast.queries.common_sql import (
    CATEGORY_RANKS,
    IS_DEMAND,
    IS_LATE,
    LINES,
    daily_demand,
    policy,
)

_DEMAND_COLUMNS = "order_item_id, category_name, order_date_dateorders, order_status, order_item_quantity"

TABLE_SCAN = f"""
    SELECT {_DEMAND_COLUMNS} FROM order_lines JOIN {CATEGORY_RANKS} USING (category_name)
    WHERE category_rank = 1"""

VALID_DEMAND = f"SELECT {_DEMAND_COLUMNS} FROM order_lines WHERE {IS_DEMAND}"

DELIVERY_LATENESS = f"""
    SELECT order_item_id, shipping_mode,
           days_for_shipping_real - days_for_shipment_scheduled AS days_late, {IS_LATE} AS is_late
    FROM order_lines WHERE order_status = 'COMPLETE'"""

MONTHLY_DEMAND = f"""
    SELECT category_name, order_month,
           sum(order_item_quantity) AS monthly_units, sum(sales) AS monthly_sales
    FROM {LINES} WHERE {IS_DEMAND} GROUP BY ALL"""

DAILY_DEMAND = f"SELECT * FROM {daily_demand()}"

TOP_CATEGORIES = """
    SELECT site_id, category_name, sum(order_item_quantity) AS total_qty,
           (row_number() OVER (PARTITION BY site_id ORDER BY total_qty DESC, category_name))::INT
               AS category_rank
    FROM order_lines
    WHERE site_id IS NOT NULL AND category_name IS NOT NULL AND order_item_quantity IS NOT NULL
    GROUP BY site_id, category_name QUALIFY category_rank <= 5"""

DEMAND_ROLLUP = f"""
    SELECT CASE grouping(department_name, category_name, product_name)
               WHEN 0 THEN 'product' WHEN 1 THEN 'category' WHEN 3 THEN 'department' ELSE 'total'
           END AS level,
           department_name, category_name, product_name,
           count(*) AS line_count, count(DISTINCT order_id) AS order_count,
           sum(order_item_quantity) AS units, sum(sales) AS total_sales
    FROM order_lines WHERE {IS_DEMAND}
    GROUP BY ROLLUP (department_name, category_name, product_name)"""

SPIKE_TRIMMED_DEMAND = f"""
    WITH RECURSIVE passes AS (
        SELECT category_name, count(*) AS series_days, list(y) AS kept, 0 AS rounds
        FROM {daily_demand()} GROUP BY category_name
        UNION ALL
        SELECT category_name, series_days, list_filter(kept, lambda y: y - highest <= 1e-9),
               rounds + 1
        FROM (SELECT *, list_avg(kept) + 3 * coalesce(list_stddev_samp(kept), 0) AS highest
              FROM passes)
        WHERE list_max(kept) - highest > 1e-9)
    SELECT category_name, series_days, len(kept) AS kept_days, rounds,
           list_avg(kept) AS avg_daily_demand,
           coalesce(list_stddev_samp(kept), 0) AS std_daily_demand
    FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY category_name)"""

UNIT_VOLATILITY = f"""
    SELECT category_name, round(avg(monthly_units), 2) AS avg_demand,
           round(stddev_pop(monthly_units), 2) AS volatility_std,
           round(stddev_pop(monthly_units) / avg(monthly_units), 4) AS cv_score,
           row_number() OVER (ORDER BY cv_score DESC, category_name) AS cv_rank
    FROM ({MONTHLY_DEMAND}) GROUP BY category_name HAVING avg(monthly_units) > 0"""

_SALES_VOLATILITY = f"""(
    SELECT category_name, round(stddev_samp(sales) / avg(sales), 4) AS cv
    FROM (SELECT category_name, order_month, sum(sales) AS sales FROM {LINES}
          WHERE {IS_DEMAND} AND order_date_dateorders IS NOT NULL GROUP BY ALL)
    GROUP BY category_name HAVING avg(sales) > 0 AND count(sales) >= 2)"""

SALES_VOLATILITY_TOP = f"""
    SELECT *, (row_number() OVER (ORDER BY cv DESC, category_name))::INT AS cv_rank
    FROM {_SALES_VOLATILITY} QUALIFY cv_rank <= 10"""

SUPPLY_RELIABILITY = f"""
    SELECT shipping_mode, count(*) AS total_orders, round(avg(days_late), 2) AS avg_days_late,
           round(100 * count(*) FILTER (is_late) / count(*), 2) AS late_delivery_rate_pct,
           row_number() OVER (ORDER BY late_delivery_rate_pct DESC, shipping_mode) AS late_rank
    FROM ({DELIVERY_LATENESS}) GROUP BY shipping_mode"""

LATE_DELIVERY_RATE = f"""
    SELECT shipping_mode, count(*) AS total_orders, count(*) FILTER (is_late) AS late_orders,
           round(100 * late_orders / total_orders, 2) AS late_rate_pct
    FROM ({DELIVERY_LATENESS}) WHERE shipping_mode IS NOT NULL GROUP BY shipping_mode"""

INVENTORY_HEALTH = """
    SELECT category_name, sum(sales) AS total_sales, avg(order_profit_per_order) AS avg_profit
    FROM order_lines WHERE category_name IS NOT NULL GROUP BY category_name"""

KPI_REPORT_JOB = f"""
    SELECT 'volatility' AS report, category_name AS name, cv_rank::BIGINT AS report_rank, cv
    FROM ({SALES_VOLATILITY_TOP})
    UNION ALL BY NAME
    SELECT 'reliability' AS report, shipping_mode AS name, total_orders, late_orders, late_rate_pct,
           row_number() OVER (ORDER BY late_rate_pct DESC, shipping_mode) AS report_rank
    FROM ({LATE_DELIVERY_RATE})
    UNION ALL BY NAME
    SELECT 'health' AS report, category_name AS name, total_sales, avg_profit,
           row_number() OVER (ORDER BY round(total_sales, 2) DESC, category_name) AS report_rank
    FROM ({INVENTORY_HEALTH})"""

REPLENISHMENT_STRATEGY = f"""
    SELECT *, if(cv > 0.5, 'buffer_stock', 'just_in_time') AS strategy FROM {_SALES_VOLATILITY}"""

HEALTH_QUADRANTS = f"""
    SELECT category_name, total_sales, avg_profit,
           CASE WHEN sells AND earns THEN 'core'
                WHEN sells AND NOT earns THEN 'volume_trap'
                WHEN NOT sells AND earns THEN 'niche'
                WHEN NOT sells AND NOT earns THEN 'rationalize' END AS quadrant
    FROM (SELECT *, median(total_sales) OVER () AS mid_sales,
                 median(avg_profit) OVER () AS mid_profit,
                 total_sales - mid_sales > 1e-9 * abs(mid_sales) AS sells,
                 avg_profit - mid_profit > 1e-9 * abs(mid_profit) AS earns
          FROM ({INVENTORY_HEALTH}))"""

RATIONALIZATION_CANDIDATES = """
    SELECT level, name, sum(sales) AS total_sales,
           if(abs(avg(order_profit_per_order)) <= 1e-9, 0, avg(order_profit_per_order))
               AS avg_profit
    FROM (SELECT 'category' AS level, category_name AS name, * FROM order_lines
          UNION ALL SELECT 'product', product_name, * FROM order_lines)
    WHERE name IS NOT NULL GROUP BY level, name HAVING avg_profit <= 0"""

CATEGORY_SCORECARD = f"""
    SELECT category_name, total_sales, avg_profit, quadrant, cv, strategy, safety_stock, rop,
           safety_stock > cycle_stock AS high_risk, late_rate_pct,
           CASE WHEN category_name IN (SELECT name FROM ({RATIONALIZATION_CANDIDATES})
                                       WHERE level = 'category') THEN 'free_capital'
                WHEN strategy = 'buffer_stock' AND quadrant IN ('core', 'niche')
                    THEN 'add_safety_stock'
                ELSE 'keep' END AS action
    FROM ({HEALTH_QUADRANTS})
    LEFT JOIN ({REPLENISHMENT_STRATEGY}) USING (category_name)
    LEFT JOIN {policy()} USING (category_name)
    LEFT JOIN (SELECT category_name, 100 * avg({IS_LATE}::INT) AS late_rate_pct FROM order_lines
               WHERE order_status = 'COMPLETE' GROUP BY category_name) USING (category_name)"""
