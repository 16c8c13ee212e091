"""Data-quality queries in DuckDB SQL."""

from shelfcast.queries.common_sql import IS_DEMAND, LINES, NULL_LEVEL, to_number
from shelfcast.queries.loading_sql import CLEAN_STRINGS, COERCE_NUMERICS
from shelfcast.schema import COUNT_COLUMNS, NUMERIC_COLUMNS, REQUIRED_COLUMNS

NULL_RATES = f"""
    WITH cleaned AS (
        SELECT * FROM (SELECT row_id, order_date_dateorders FROM order_extract)
        JOIN ({CLEAN_STRINGS}) USING (row_id) JOIN ({COERCE_NUMERICS}) USING (row_id))
    """ + " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) - count({column}) AS null_count,
           100 * null_count / nullif(count(*), 0) AS null_pct, {NULL_LEVEL} AS level
    FROM cleaned""" for column in REQUIRED_COLUMNS
)

_NEGATIVE_COUNTS = " UNION ALL ".join(f"""
    SELECT {index} AS place, '{column}' AS column_name,
           count(*) FILTER ({to_number(column)} < 0) AS negative_count
    FROM order_extract""" for index, column in enumerate(COUNT_COLUMNS))

NEGATIVE_VALUES = f"""
    SELECT column_name, negative_count,
           negative_count > 0 AND sum(negative_count) OVER (ORDER BY place) = negative_count
               AS first_offender
    FROM ({_NEGATIVE_COUNTS})"""

COERCION_LOSSES = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(*) - count({column}) AS raw_nulls,
           count({column}) - count({to_number(column)}) AS lost_values,
           count({to_number(column)}) AS number_count
    FROM order_extract""" for column in NUMERIC_COLUMNS)

DUPLICATE_KEYS = """
    SELECT coalesce(sum(uses), 0)::BIGINT AS total_rows, count(*) AS distinct_ids,
           total_rows - distinct_ids AS duplicate_rows, count(*) FILTER (uses > 1) AS repeated_ids,
           duplicate_rows > 0 AS warn
    FROM (SELECT count(*) AS uses FROM order_lines GROUP BY order_id)"""

DATASET_SUMMARY = f"""
    SELECT count(*) AS total_rows,
           (SELECT count(*) FROM (DESCRIBE order_lines))::INT AS total_columns,
           count(DISTINCT category_name) AS categories,
           coalesce(string_agg(DISTINCT order_status, ',' ORDER BY order_status), '') AS statuses,
           min(order_date) AS first_date, max(order_date) AS last_date
    FROM {LINES}"""

SNAPSHOT_FRESHNESS = """
    SELECT site_id, max(saved_at) AS saved_at,
           epoch(TIMESTAMP '2026-01-01' - max(saved_at)) / 86400 AS age_days, age_days > 7 AS stale
    FROM saved_forecasts GROUP BY site_id"""

POLICY_INPUT_EXCLUSIONS = f"""
    SELECT category_name,
           CASE WHEN order_status IS NULL THEN 'no_status'
                WHEN NOT ({IS_DEMAND}) THEN 'not_demand'
                WHEN category_name IS NULL THEN 'no_category'
                WHEN order_item_quantity IS NULL THEN 'no_quantity'
                WHEN days_for_shipping_real IS NULL THEN 'no_lead_time'
                WHEN order_date_dateorders IS NULL THEN 'no_date'
                WHEN order_date IS NULL THEN 'lead_time_only'
                ELSE 'used' END AS outcome,
           count(*) AS line_count, sum(order_item_quantity) AS units
    FROM {LINES} GROUP BY ALL"""

CATEGORY_SPELLING_VARIANTS = """
    SELECT *, first(category_name) OVER (
                  PARTITION BY match_key ORDER BY line_count DESC, category_name) AS preferred_name
    FROM (SELECT category_name, lower(strip_accents(category_name)) AS match_key,
                 count(*) AS line_count
          FROM order_lines WHERE category_name IS NOT NULL GROUP BY category_name)
    QUALIFY count(*) OVER (PARTITION BY match_key) > 1"""
