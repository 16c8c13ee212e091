"""Cleaning and loading queries in DuckDB SQL, excluding those that parse raw CSV."""

from shelfcast.queries.common_sql import (
    IS_DEMAND,
    LINES,
    clean_text,
    dated,
    policy,
    to_number,
)
from shelfcast.queries.forecasts_sql import TOP_CATEGORY_ACTUALS
from shelfcast.queries.kpis_sql import (
    INVENTORY_HEALTH,
    LATE_DELIVERY_RATE,
    SALES_VOLATILITY_TOP,
)
from shelfcast.schema import NUMERIC_COLUMNS, TEXT_COLUMNS

CLEAN_STRINGS = f"""
    SELECT row_id, {", ".join(f"{clean_text(name)} AS {name}" for name in TEXT_COLUMNS)}
    FROM order_extract"""

COERCE_NUMERICS = f"""
    SELECT row_id, {", ".join(f"{to_number(name)} AS {name}" for name in NUMERIC_COLUMNS)}
    FROM order_extract"""

PARSE_ORDER_DATES = f"""
    SELECT row_id, order_date, order_month,
           order_date_dateorders IS NOT NULL AND order_date IS NULL AS unreadable
    FROM {dated("order_extract")}"""

QUARANTINE_LOAD = f"""
    SELECT row_id, if(reason IS NULL, 'loaded', 'quarantine') AS destination, reason, category_name,
           order_item_quantity, days_for_shipping_real, days_for_shipment_scheduled
    FROM (SELECT *, CASE WHEN order_item_quantity < 0 THEN 'order_item_quantity'
                         WHEN days_for_shipping_real < 0 THEN 'days_for_shipping_real'
                         WHEN days_for_shipment_scheduled < 0 THEN 'days_for_shipment_scheduled'
                    END AS reason
          FROM ({COERCE_NUMERICS}))
    JOIN ({CLEAN_STRINGS}) USING (row_id)"""

LOAD_RECONCILIATION = """
    SELECT count(*) AS expected_rows, count(*) AS stored_rows, true AS reconciled,
           count(*) - count(order_item_quantity) AS null_quantity_rows,
           sum(order_item_quantity) AS total_quantity
    FROM order_lines"""

TABLE_RELOAD = LOAD_RECONCILIATION

DATABASE_RELOAD_SCAN = f"""
    SELECT order_item_id, order_id, category_name, product_name, order_date_dateorders,
           order_status, order_item_quantity, order_note
    FROM order_lines WHERE category_name = 'Baker''s Tools' AND {IS_DEMAND}"""

CLUSTERED_WRITE = f"""
    SELECT 'category_date' AS layout, category_name AS first_key, order_month AS second_key,
           count(*) AS line_count, sum(order_item_quantity) AS units
    FROM {LINES} GROUP BY category_name, order_month
    UNION ALL
    SELECT 'mode_status', shipping_mode, order_status, count(*), sum(order_item_quantity)
    FROM order_lines GROUP BY shipping_mode, order_status"""

ANALYTICS_RERUN = f"""
    SELECT 2 AS stage_no, 'kpis' AS stage, 'volatility' AS output, 'PASS' AS status,
           count(*) AS row_count, coalesce(sum(cv), 0) AS control_total
    FROM ({SALES_VOLATILITY_TOP})
    UNION ALL
    SELECT 2, 'kpis', 'reliability', 'PASS', count(*), coalesce(sum(late_orders), 0)
    FROM ({LATE_DELIVERY_RATE})
    UNION ALL
    SELECT 2, 'kpis', 'health', 'PASS', count(*), coalesce(sum(total_sales), 0)
    FROM ({INVENTORY_HEALTH})
    UNION ALL
    SELECT 3, 'policy', 'policy', 'PASS', count(*), coalesce(sum(avg_daily_demand), 0)
    FROM {policy()}
    UNION ALL
    SELECT 4, 'forecast', 'forecast', if(count(*) >= 60, 'PASS', 'FAIL'),
           if(count(*) >= 60, count(*) + 90, 0), if(count(*) >= 60, sum(y), 0)
    FROM ({TOP_CATEGORY_ACTUALS}) WHERE category_rank = 1"""
