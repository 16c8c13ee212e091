"""DuckDB reference SQL for the estimate queries whose results are exact."""

HEAVY_PRODUCTS_APPROX = """
    SELECT market, product_name, sum(order_item_quantity) AS estimated_units,
           sum(estimated_units) OVER (PARTITION BY market) AS market_units
    FROM order_lines
    WHERE market IS NOT NULL AND product_name IS NOT NULL AND order_item_quantity IS NOT NULL
    GROUP BY market, product_name
    QUALIFY market_units > 0 AND 200 * estimated_units >= market_units"""
