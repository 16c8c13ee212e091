"""Batch DuckDB reference SQL for the final results of the merge and streaming queries."""

from shelfcast.queries.common_sql import (
    IS_DEMAND,
    IS_LATE,
    LINES,
    NULL_LEVEL,
    daily_demand,
    dated,
    policy,
)
from shelfcast.schema import REQUIRED_COLUMNS

_MAIN_LINE_COLUMNS = """order_id, site_id, order_date_dateorders, order_status, category_name,
    order_item_quantity, days_for_shipping_real, sales"""

STREAM_ORDER_STATE = f"""
    SELECT order_item_id, update_id, changed_at,
           count(DISTINCT update_id) OVER (PARTITION BY order_item_id) AS versions,
           {_MAIN_LINE_COLUMNS}
    FROM order_updates
    QUALIFY change_type != 'delete' AND row_number() OVER (
        PARTITION BY order_item_id ORDER BY changed_at DESC, update_id DESC) = 1"""

ORDER_LINES_UPSERT = f"""
    SELECT order_item_id, {_MAIN_LINE_COLUMNS}, NULL::BIGINT AS update_id
    FROM order_lines ANTI JOIN order_updates USING (order_item_id)
    UNION ALL
    SELECT order_item_id, {_MAIN_LINE_COLUMNS}, update_id FROM ({STREAM_ORDER_STATE})"""

DAILY_DEMAND_REFRESH = f"""
    SELECT category_name, ds, merged.y, earlier.y AS previous_y
    FROM {daily_demand(lines=dated(f"({ORDER_LINES_UPSERT})"))} merged
    LEFT JOIN {daily_demand()} earlier USING (category_name, ds)"""

STREAM_POLICY_REFRESH = f"SELECT * FROM {policy('site_id, category_name')}"

POLICY_UPSERT = f"""
    WITH computed AS (
        SELECT * FROM ({STREAM_POLICY_REFRESH})
        WHERE site_id NOT IN (SELECT site_id FROM saved_policies
                              WHERE saved_at >= TIMESTAMP '2026-01-01' - INTERVAL 7 DAY))
    SELECT site_id, category_name, saved_at, * EXCLUDE (site_id, category_name, saved_at, line_no),
           'kept' AS action
    FROM saved_policies ANTI JOIN computed USING (site_id, category_name)
    UNION ALL BY NAME
    SELECT computed.*, TIMESTAMP '2026-01-01' AS saved_at,
           if(line_no IS NULL, 'inserted', 'updated') AS action
    FROM computed LEFT JOIN saved_policies USING (site_id, category_name)"""

STREAM_DAILY_DEMAND = f"""
    SELECT category_name, order_date AS ds, sum(order_item_quantity) AS y, count(*) AS line_count
    FROM {dated(f"({STREAM_ORDER_STATE})")}
    WHERE {IS_DEMAND} AND category_name IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL HAVING y > 0"""

STREAM_FEED_QUALITY = " UNION ALL ".join(f"""
    SELECT received_at::DATE AS received_date, '{column}' AS column_name, count(*) AS updates,
           count(*) - count({column}) AS null_count, 100 * null_count / updates AS null_pct,
           {NULL_LEVEL} AS level
    FROM (SELECT DISTINCT * FROM order_updates WHERE change_type != 'delete')
    GROUP BY received_date""" for column in REQUIRED_COLUMNS)

STREAM_LATE_DELIVERY_RATE = f"""
    SELECT shipping_mode, window_start, count(*) AS total_orders,
           count(*) FILTER ({IS_LATE}) AS late_orders,
           100 * late_orders / total_orders AS late_rate_pct
    FROM (SELECT *, date_trunc('week', order_date)::DATE - unnest([0, 7, 14, 21]) AS window_start
          FROM {LINES})
    WHERE order_status = 'COMPLETE' AND shipping_mode IS NOT NULL AND order_date IS NOT NULL
    GROUP BY shipping_mode, window_start"""

STREAM_PLAN_BREACHES = f"""
    SELECT site_id, category AS category_name, ds, units, yhat_upper,
           units - yhat_upper AS excess_units
    FROM (SELECT site_id, category_name AS category, order_date AS ds,
                 sum(order_item_quantity) AS units
          FROM {LINES} WHERE {IS_DEMAND} GROUP BY ALL)
    JOIN saved_forecasts USING (site_id, category, ds)
    WHERE ds > saved_at::DATE AND units > yhat_upper"""

STREAM_REORDER_ALERTS = """
    SELECT count_id, site_id, category_name, counted_at, on_hand,
           lag(on_hand) OVER (PARTITION BY site_id, category_name ORDER BY counted_at, count_id)
               AS previous_on_hand,
           rop
    FROM (SELECT DISTINCT * FROM stock_counts WHERE on_hand IS NOT NULL)
    JOIN saved_policies USING (site_id, category_name)
    QUALIFY on_hand <= rop AND (previous_on_hand IS NULL OR previous_on_hand > rop)"""
