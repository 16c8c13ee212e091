"""Search, sort and summarize inventory policies, for a single policy table or per site."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit

from shelfcast.functions.columns import aliased_exprs
from shelfcast.operators.ranking import (
    descending_order,
    with_row_number,
    get_top_n_rows,
)
from shelfcast.settings import REPORT_TOP_N

IS_HIGH_RISK = "safety_stock > cycle_stock"

# Maps each sortable policy column to its output position column.
SORT_POSITIONS = {
    "rop": "rop_position",
    "safety_stock": "safety_position",
    "avg_daily_demand": "demand_position",
    "avg_lead_time": "lead_time_position",
    "category_name": "name_position",
}


def with_lead_time_deviation(policy: DataFrame) -> DataFrame:
    """Default ``std_lead_time`` to 0 (fixed lead time) where older policies have no value."""
    std_expr = "std_lead_time" if "std_lead_time" in policy.columns else "NULL"
    return policy.withColumn("std_lead_time", expr(f"coalesce({std_expr}, 0D)"))


def with_high_risk_flag(policy: DataFrame) -> DataFrame:
    """Add a ``high_risk`` flag that is true when safety stock exceeds cycle stock."""
    return policy.withColumn("high_risk", expr(IS_HIGH_RISK))


def search_policy(policy: DataFrame, pattern: str) -> DataFrame:
    """Filter to categories whose name matches a case-insensitive regular expression."""
    return policy.filter(_search_condition(pattern))


def top_reorder_points(
    policy: DataFrame, n: int = REPORT_TOP_N, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows by reorder point, with their ``rop_rank``."""
    return get_top_n_rows(
        policy, descending_order("rop", *_tie_breakers(policy)), n, "rop_rank", within
    )


def select_categories(
    policy: DataFrame,
    categories: Collection[str] | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Filter to the given categories, defaulting to those with the highest reorder points."""
    if categories is None:
        return top_reorder_points(policy, within=within).drop("rop_rank")
    return policy.filter(col("category_name").isin(list(categories)))


def policy_order(sort_by: str = "rop") -> list[Column | str]:
    """Build a policy sort order: by a metric descending and then by name, or by name alone."""
    if sort_by not in SORT_POSITIONS:
        raise ValueError(
            f"cannot sort by {sort_by!r}; choose from {', '.join(SORT_POSITIONS)}"
        )
    by_name = sort_by == "category_name"
    return ["category_name"] if by_name else descending_order(sort_by, "category_name")


def compute_sort_positions(policy: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each row's position in every sort order; ``keys`` identify rows and break ties.

    The sort columns are unpivoted and sorted once to avoid a separate sort and join per column.
    """
    stack_args = ", ".join(
        f"{index}, double({'0' if column == 'category_name' else column})"
        for index, column in enumerate(SORT_POSITIONS)
    )
    unpivoted = policy.selectExpr(
        *keys, f"stack({len(SORT_POSITIONS)}, {stack_args}) AS (list, figure)"
    )
    numbered = with_row_number(
        unpivoted, ["list", *descending_order("figure", *keys)], "place"
    )
    row_count = policy.count()
    position_exprs = {
        position_col: f"max(place) FILTER (WHERE list = {index}) - {index * row_count}"
        for index, position_col in enumerate(SORT_POSITIONS.values())
    }
    return numbered.groupBy(*keys).agg(*aliased_exprs(**position_exprs))


def summarize_policy(
    policy: DataFrame, pattern: str = "", within: Sequence[str] = ()
) -> DataFrame:
    """Compute policy summary metrics. Only ``matching_categories`` depends on ``pattern``."""
    highest_rop_first = ", ".join(["-rop", *_tie_breakers(policy)])
    return policy.groupBy(*within).agg(
        count_if(_search_condition(pattern)).alias("matching_categories"),
        *aliased_exprs(
            high_risk_categories=f"count_if({IS_HIGH_RISK})",
            highest_rop="max(rop)",
            highest_rop_category=f"min_by(category_name, struct({highest_rop_first}))",
        ),
    )


def _search_condition(pattern: str) -> Column:
    return col("category_name").rlike(f"(?iu){pattern}") if pattern else lit(True)


def _tie_breakers(policy: DataFrame) -> list[str]:
    """Return the columns that break reorder point ties, keeping file order for saved policies."""
    return [name for name in ("line_no", "category_name") if name in policy.columns]
