"""DuckDB SQL for the saved-policy reports and what-if scenarios."""

from shelfcast.queries.common_sql import CATEGORY_RANKS, stock_levels

_STOCK_LEVEL_COLUMNS = "site_id, category_name, safety_stock, cycle_stock, rop"
_METRIC_COLUMNS = """avg_daily_demand, std_daily_demand, avg_lead_time,
    coalesce(std_lead_time, 0) AS std_lead_time, safety_stock, cycle_stock, rop"""
_IN_TOP_TEN = "row_number() OVER (PARTITION BY site_id ORDER BY rop DESC, line_no, category_name) <= 10"
_DELTA_PCT = (
    "100 * (total_rop_new - total_rop_base) / nullif(total_rop_base, 0) AS delta_pct"
)


def _recomputed_policy_sql(settings_sql: str) -> str:
    new_levels = stock_levels(
        "avg_daily_demand", "adj_avg_lt", "adj_std_lt", z="z", suffix="_new"
    )
    return f"""(
        SELECT *, avg_lead_time * lt_multiplier AS adj_avg_lt,
               coalesce(std_lead_time, 0) * lt_multiplier AS adj_std_lt,
               {new_levels}, {stock_levels(suffix="_base")}, rop_new - rop_base AS rop_delta
        FROM saved_policies, {settings_sql})"""


_SUPPLY_CRISIS = _recomputed_policy_sql(
    "(SELECT 2.326::DOUBLE AS z, 1.5::DOUBLE AS lt_multiplier)"
)

SCENARIO_POLICY = f"""
    SELECT site_id, category_name, adj_avg_lt, adj_std_lt,
           safety_stock_new, cycle_stock_new, rop_new
    FROM {_SUPPLY_CRISIS}"""

SCENARIO_DELTA = f"""
    SELECT site_id, category_name, rop_new, rop_base, rop_delta FROM {_SUPPLY_CRISIS}"""

SCENARIO_REPORT_JOB = f"""
    SELECT site_id, category_name, adj_avg_lt, adj_std_lt, safety_stock_new, cycle_stock_new,
           rop_new, rop_base, rop_delta,
           round(sum(rop_new) OVER (PARTITION BY site_id), 1) AS total_rop_new,
           round(sum(rop_base) OVER (PARTITION BY site_id), 1) AS total_rop_base, {_DELTA_PCT}
    FROM (SELECT * FROM {_SUPPLY_CRISIS} QUALIFY {_IN_TOP_TEN})"""

SCENARIO_GRID = f"""
    SELECT site_id, category_name, scenario_id, safety_stock_new, cycle_stock_new, rop_new,
           rop_base, rop_delta
    FROM {_recomputed_policy_sql("scenario_settings")}"""

SCENARIO_TOTALS = f"""
    SELECT site_id, scenario_id, count(*) FILTER (category_rank <= 10) AS selected_categories,
           round(coalesce(sum(rop_new) FILTER (category_rank <= 10), 0), 1) AS total_rop_new,
           round(coalesce(sum(rop_base) FILTER (category_rank <= 10), 0), 1) AS total_rop_base,
           {_DELTA_PCT}
    FROM ({SCENARIO_GRID}) LEFT JOIN {CATEGORY_RANKS} USING (category_name)
    GROUP BY site_id, scenario_id"""

POLICY_REPORT_JOB = f"""
    SELECT site_id, category_name,
           row_number() OVER (PARTITION BY site_id ORDER BY rop DESC, category_name)
               AS list_position,
           {_METRIC_COLUMNS}, safety_stock > cycle_stock AS high_risk
    FROM saved_policies WHERE regexp_matches(category_name, 'kit|gear|^é|s/l', 'i')"""

POLICY_REPORT_EXPORT = (
    f"SELECT site_id, category_name, {_METRIC_COLUMNS} FROM saved_policies"
)

POLICY_SEARCH = f"""
    SELECT {_STOCK_LEVEL_COLUMNS} FROM saved_policies WHERE regexp_matches(category_name, 'kit|gear', 'i')"""

SELECT_CATEGORIES = (
    f"SELECT {_STOCK_LEVEL_COLUMNS} FROM saved_policies QUALIFY {_IN_TOP_TEN}"
)

HIGH_RISK_FLAG = f"SELECT {_STOCK_LEVEL_COLUMNS}, safety_stock > cycle_stock AS high_risk FROM saved_policies"

POLICY_SUMMARY = """
    SELECT site_id,
           count(*) FILTER (regexp_matches(category_name, 'kit|gear', 'i')) AS matching_categories,
           count(*) FILTER (safety_stock > cycle_stock) AS high_risk_categories,
           max(rop) AS highest_rop,
           first(category_name ORDER BY rop DESC, line_no, category_name) AS highest_rop_category
    FROM saved_policies GROUP BY site_id"""

POLICY_SORT = """
    SELECT site_id, category_name,
           row_number() OVER (ORDER BY rop DESC, category_name, site_id) AS rop_position,
           row_number() OVER (ORDER BY safety_stock DESC, category_name, site_id)
               AS safety_position,
           row_number() OVER (ORDER BY avg_daily_demand DESC, category_name, site_id)
               AS demand_position,
           row_number() OVER (ORDER BY avg_lead_time DESC, category_name, site_id)
               AS lead_time_position,
           row_number() OVER (ORDER BY category_name, site_id) AS name_position
    FROM saved_policies"""
