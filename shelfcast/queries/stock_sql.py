"""DuckDB SQL for the stock-count queries."""

from shelfcast.queries.common_sql import IS_DEMAND, LINES

_LATEST_COUNTS = """(
    SELECT site_id, category_name, counted_at, on_hand FROM stock_counts WHERE on_hand IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id, category_name
                               ORDER BY counted_at DESC, count_id DESC) = 1)"""

REORDER_TRIGGERS = f"""
    SELECT site_id, category_name, counted_at, on_hand, rop, round(rop - on_hand, 2) AS shortfall,
           on_hand < safety_stock AS below_safety_stock
    FROM {_LATEST_COUNTS} JOIN saved_policies USING (site_id, category_name) WHERE on_hand <= rop"""

STOCKOUT_EXPOSURE = f"""
    WITH counts AS (
        SELECT site_id, category_name, counted_at, arg_max(on_hand, count_id) <= 0 AS is_empty
        FROM stock_counts WHERE on_hand IS NOT NULL GROUP BY ALL),
    demand AS (SELECT * FROM {LINES} WHERE {IS_DEMAND} AND order_time IS NOT NULL)
    SELECT counts.site_id, counts.category_name, count(*) AS matched_lines,
           count(*) FILTER (is_empty) AS exposed_lines,
           coalesce(sum(order_item_quantity) FILTER (is_empty), 0) AS exposed_units,
           coalesce(sum(sales) FILTER (is_empty), 0) AS exposed_sales
    FROM demand ASOF JOIN counts
        ON demand.site_id = counts.site_id AND demand.category_name = counts.category_name
       AND order_time >= counted_at
    GROUP BY ALL"""

PROJECTED_STOCKOUT = f"""
    SELECT site_id, category_name, counted_at, on_hand, count(*) AS forecast_days,
           min(ds) FILTER (round(expected, 6) >= on_hand) AS expected_date,
           min(ds) FILTER (round(worst_case, 6) >= on_hand) AS worst_case_date
    FROM (SELECT counts.*, ds, sum(greatest(yhat, 0)) OVER so_far AS expected,
                 sum(greatest(yhat_upper, 0)) OVER so_far AS worst_case
          FROM {_LATEST_COUNTS} counts JOIN saved_forecasts
              ON counts.site_id = saved_forecasts.site_id AND category_name = category
          WHERE ds > counted_at::DATE
          WINDOW so_far AS (PARTITION BY counts.site_id, category ORDER BY ds))
    GROUP BY ALL"""

INVENTORY_TURNOVER = f"""
    WITH counts AS (
        SELECT site_id, category_name, counted_at, greatest(arg_max(on_hand, count_id), 0) AS stock,
               lead(counted_at) OVER (PARTITION BY site_id, category_name ORDER BY counted_at)
                   AS until
        FROM stock_counts WHERE on_hand IS NOT NULL AND category_name IS NOT NULL
        GROUP BY site_id, category_name, counted_at),
    periods AS (
        SELECT site_id, category_name, min(counted_at) AS since, max(until) AS until,
               epoch(max(until) - min(counted_at)) / 86400 AS period_days,
               sum(stock * epoch(until - counted_at)) / 86400 / period_days AS avg_on_hand
        FROM counts WHERE until IS NOT NULL GROUP BY site_id, category_name),
    sold AS (
        SELECT site_id, category_name, sum(order_item_quantity) AS quantity
        FROM {LINES} JOIN periods USING (site_id, category_name)
        WHERE {IS_DEMAND} AND order_time >= since AND order_time < until GROUP BY ALL),
    prices AS (
        SELECT category_name, avg(order_item_product_price) AS price FROM order_lines GROUP BY ALL)
    SELECT site_id, category_name, period_days, avg_on_hand, coalesce(quantity, 0) AS units,
           365 * units / nullif(period_days * avg_on_hand, 0) AS annual_turns,
           period_days * avg_on_hand / nullif(units, 0) AS days_of_supply,
           avg_on_hand * price AS stock_value
    FROM periods LEFT JOIN sold USING (site_id, category_name)
    LEFT JOIN prices USING (category_name)"""
