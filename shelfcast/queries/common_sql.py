"""DuckDB SQL fragments shared by the reference queries."""

IS_DEMAND = "order_status NOT IN ('CANCELED', 'SUSPECTED_FRAUD')"
IS_LATE = "coalesce(days_for_shipping_real > days_for_shipment_scheduled, false)"
NULL_LEVEL = "CASE WHEN null_pct > 20 THEN 'warning' WHEN null_pct > 0 THEN 'acceptable' ELSE 'none' END"


def dated(lines: str) -> str:
    """Build a subquery adding ``order_time``, ``order_date`` and ``order_month`` to ``lines``."""
    return rf"""(
        SELECT *,
               CASE WHEN regexp_full_match(order_date_dateorders,
                                           '\d\d?/\d\d?/\d{{4}} ([01]?\d|2[0-3]):[0-5]\d')
                         AND order_date_dateorders NOT LIKE '%/0000 %'
                    THEN try_strptime(order_date_dateorders, '%m/%d/%Y %H:%M') END AS order_time,
               order_time::DATE AS order_date,
               strftime(order_time, '%Y-%m') AS order_month
        FROM {lines})"""


LINES = dated("order_lines")
POLICY_LINES = f"""(
    SELECT * FROM {LINES}
    WHERE {IS_DEMAND} AND order_item_quantity IS NOT NULL
      AND days_for_shipping_real IS NOT NULL AND order_date_dateorders IS NOT NULL)"""
DATED_POLICY_LINES = f"(SELECT * FROM {POLICY_LINES} WHERE order_date IS NOT NULL)"
CATEGORY_RANKS = """(
    SELECT category_name,
           (row_number() OVER (ORDER BY sum(order_item_quantity) DESC, category_name))::INT
               AS category_rank
    FROM order_lines
    WHERE category_name IS NOT NULL AND order_item_quantity IS NOT NULL
    GROUP BY category_name)"""


def clean_text(column: str) -> str:
    """Build an expression that trims Unicode whitespace and converts ``nan`` to null."""
    whitespace = r"[\s\v\x85\pZ]+"
    return f"nullif(regexp_replace({column}, '^{whitespace}|{whitespace}$', '', 'g'), 'nan')"


def to_number(column: str) -> str:
    """Build an expression that parses a string as a finite decimal number, or null if invalid."""
    pattern = r"^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$"
    number = f"regexp_extract({column}, '{pattern}', 1)"
    return f"CASE WHEN isfinite(try_cast({number} AS DOUBLE)) THEN try_cast({number} AS DOUBLE) END"


def daily_demand(keys: str = "category_name", lines: str = LINES) -> str:
    """Build a subquery of positive daily totals ``(ds, y)`` grouped by ``keys``.

    ``keys`` is a comma-separated column list. Rows with a null key are excluded.
    """
    return f"""(
        SELECT {keys}, order_date AS ds, sum(order_item_quantity) AS y
        FROM {lines}
        WHERE {IS_DEMAND} AND order_date IS NOT NULL AND {_keys_not_null(keys)}
        GROUP BY ALL HAVING y > 0)"""


def stock_levels(
    demand: str = "avg_daily_demand",
    lead_time: str = "avg_lead_time",
    lead_time_deviation: str = "coalesce(std_lead_time, 0)",
    z: str = "1.645",
    suffix: str = "",
) -> str:
    """Build the SELECT expressions for safety stock, cycle stock and reorder point."""
    variance = (
        f"pow(std_daily_demand, 2) * ({lead_time})"
        f" + pow({demand}, 2) * pow({lead_time_deviation}, 2)"
    )
    return f"""
        round_even({z} * sqrt({variance}) * 10, 0) / 10 AS safety_stock{suffix},
        round_even({demand} * ({lead_time}) * 10, 0) / 10 AS cycle_stock{suffix},
        round_even((safety_stock{suffix} + cycle_stock{suffix}) * 10, 0) / 10 AS rop{suffix}"""


def policy(
    keys: str = "category_name",
    lines: str = POLICY_LINES,
    lead_time: str = "days_for_shipping_real",
) -> str:
    """Build a subquery of demand and lead time statistics and stock levels grouped by ``keys``.

    ``keys`` is a comma-separated column list. Rows with a null key are excluded.
    """
    return f"""(
        WITH used AS (SELECT * FROM {lines} WHERE {_keys_not_null(keys)}),
        days AS (
            SELECT {keys}, order_date, sum(order_item_quantity) AS units
            FROM used WHERE order_date IS NOT NULL GROUP BY ALL),
        demand AS (
            SELECT {keys}, avg(units) AS avg_daily_demand,
                   coalesce(stddev_samp(units), 0) AS std_daily_demand
            FROM days GROUP BY ALL),
        supply AS (
            SELECT {keys}, avg({lead_time}) AS avg_lead_time,
                   coalesce(stddev_samp({lead_time}), 0) AS std_lead_time
            FROM used GROUP BY ALL)
        SELECT *, {stock_levels()} FROM demand JOIN supply USING ({keys}))"""


def _keys_not_null(keys: str) -> str:
    return " AND ".join(f"{key} IS NOT NULL" for key in keys.split(","))
