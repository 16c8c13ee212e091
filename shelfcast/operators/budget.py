"""Safety-stock budget allocation that minimizes the expected shortage in units."""

import math
from statistics import NormalDist

from pyspark.sql import DataFrame

from shelfcast.functions.columns import expr_map, double
from shelfcast.functions.normal import normal_isf
from shelfcast.functions.stock import StockFormula
from shelfcast.operators.policy import policy_statistics
from shelfcast.settings import DEFAULT_Z
from shelfcast.sources.scratch import materialize

_BUDGET_TOLERANCE = 1e-12


def compute_risk_and_price(lines: DataFrame) -> DataFrame:
    """Return each category's lead-time demand standard deviation ``sigma`` and mean ``unit_price``."""
    return (
        policy_statistics(lines, extra_measures={"price": "order_item_product_price"})
        .selectExpr(
            "category_name",
            f"{StockFormula().sigma} AS sigma",
            "avg_price AS unit_price",
        )
        .filter("sigma > 0 AND unit_price > 0")
    )


def allocate_budget(risks: DataFrame, uniform_z: float = DEFAULT_Z) -> DataFrame:
    """Reallocate the budget implied by ``uniform_z``, adding ``z``, safety stock and service level.

    At the optimum, every stocked row has the same ratio of stockout probability to unit price. The
    ratio is found by Newton's method with a bisection fallback; each iteration runs one aggregation.
    """
    risks = materialize(risks)
    cost_per_z, min_log_price, max_log_price, weighted_mean_log_price = (
        risks.selectExpr(
            "sum(sigma * unit_price)",
            "ln(min(unit_price))",
            "ln(max(unit_price))",
            "sum(sigma * unit_price * ln(unit_price)) / sum(sigma * unit_price)",
        ).first()
    )
    log_ratio = 0.0
    if cost_per_z is not None:
        log_stockout_prob = math.log(NormalDist().cdf(-uniform_z))
        bracket = (log_stockout_prob - max_log_price, log_stockout_prob - min_log_price)
        log_ratio = _solve_log_ratio(
            risks,
            uniform_z * cost_per_z,
            log_stockout_prob - weighted_mean_log_price,
            bracket,
        )
    return (
        _with_z_scores(risks, log_ratio)
        .withColumns(
            expr_map(safety_stock="z * sigma", service_level="1 - stockout_chance")
        )
        .drop("stockout_chance")
    )


def _solve_log_ratio(
    risks: DataFrame, budget: float, guess: float, bracket: tuple[float, float]
) -> float:
    """Solve for the log ratio of stockout probability to price at which cost equals the budget."""
    low, high = bracket
    neg_z_derivative_expr = (
        "if(z > 0, stockout_chance * sqrt(2 * pi()) * exp(z * z / 2), 0)"
    )
    while high - low > _BUDGET_TOLERANCE:
        cost, neg_cost_derivative = (
            _with_z_scores(risks, guess)
            .selectExpr(
                "sum(sigma * unit_price * z)",
                f"sum(sigma * unit_price * {neg_z_derivative_expr})",
            )
            .first()
        )
        if abs(cost - budget) <= _BUDGET_TOLERANCE * budget:
            break
        low, high = (guess, high) if cost > budget else (low, guess)
        next_guess = (
            guess + (cost - budget) / neg_cost_derivative
            if neg_cost_derivative
            else low
        )
        guess = next_guess if low < next_guess < high else (low + high) / 2
    return guess


def _with_z_scores(risks: DataFrame, log_ratio: float) -> DataFrame:
    stockout_prob_expr = f"least(exp({double(log_ratio)} + ln(unit_price)), 0.5D)"
    with_stockout_prob = risks.withColumns(expr_map(stockout_chance=stockout_prob_expr))
    return with_stockout_prob.withColumns(expr_map(z=normal_isf("stockout_chance")))
