"""What-if analysis of inventory policies across service levels and lead-time multipliers."""

import json
import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode, from_json, lit

from shelfcast.functions.columns import expr_map, double, aliased_exprs, over
from shelfcast.functions.stock import StockFormula
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.policy_views import select_categories, with_lead_time_deviation
from shelfcast.operators.ranking import descending_order
from shelfcast.schema import TABLE_SCHEMAS
from shelfcast.settings import (
    DEFAULT_SERVICE_LEVEL,
    MAX_LEAD_TIME_MULTIPLIER,
    MIN_LEAD_TIME_MULTIPLIER,
    SERVICE_LEVEL_Z,
)

SCENARIOS_PER_BLOCK = 1_000
_SCENARIO_ARRAY_TYPE = (
    "array<struct<scenario_id: bigint, z: double, lt_multiplier: double>>"
)
_DELTA_PCT = "try_divide(100 * (total_rop_new - total_rop_base), total_rop_base)"

# Relative bucket width for pooling policy rows by their supply-to-demand risk ratio. Pooling is
# exact for equal ratios, and its relative error stays below step**2 / 32. Regardless of row count,
# a site has at most 23,026 pools per order of magnitude that its ratios span.
_RISK_RATIO_STEP = 1e-4
# Newton's method converges quadratically, so a step this small leaves only rounding error.
_CONVERGENCE_TOLERANCE = 1e-7
_MAX_NEWTON_STEPS = 30


@dataclass(frozen=True)
class Scenario:
    """A what-if scenario defined by a service level and a lead-time multiplier."""

    service_level: str = DEFAULT_SERVICE_LEVEL
    lead_time_multiplier: float = 1.0

    def __post_init__(self) -> None:
        if self.service_level not in SERVICE_LEVEL_Z:
            raise ValueError(
                f"the service level must be one of {', '.join(SERVICE_LEVEL_Z)}"
            )
        if (
            not MIN_LEAD_TIME_MULTIPLIER
            <= self.lead_time_multiplier
            <= MAX_LEAD_TIME_MULTIPLIER
        ):
            raise ValueError(
                "the lead-time multiplier must lie between "
                f"{MIN_LEAD_TIME_MULTIPLIER} and {MAX_LEAD_TIME_MULTIPLIER}"
            )


def build_scenario_settings(spark: SparkSession) -> DataFrame:
    """Build ``scenario_grid`` settings for every service level and multiplier, in steps of 0.05."""
    steps = range(
        round(20 * MIN_LEAD_TIME_MULTIPLIER), round(20 * MAX_LEAD_TIME_MULTIPLIER) + 1
    )
    settings = [
        (level, z, step / 20) for level, z in SERVICE_LEVEL_Z.items() for step in steps
    ]
    rows = [
        (scenario_id, *setting) for scenario_id, setting in enumerate(settings, start=1)
    ]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["scenario_settings"])


def apply_scenario(policy: DataFrame, scenario: Scenario) -> DataFrame:
    """Add the scenario's lead times and stock levels, and their change from the baseline.

    The baseline is recomputed from the statistics because the stored ``rop`` may be based on
    unrounded values. This ensures that the default scenario has a delta of exactly zero.
    """
    z = double(SERVICE_LEVEL_Z[scenario.service_level])
    return _recompute_policy(policy, z, double(scenario.lead_time_multiplier))


def scenario_grid(
    policy: DataFrame, scenarios: DataFrame, block_size: int = SCENARIOS_PER_BLOCK
) -> DataFrame:
    """Apply every scenario (``scenario_id``, ``z``, ``lt_multiplier``) to every policy row.

    Each policy row explodes an array of settings within its partition. Up to ``block_size``
    settings are embedded in the plan as a literal; larger sets are hashed into blocks of about
    that size and joined as a lookup table.
    """
    settings = scenarios.select("scenario_id", "z", "lt_multiplier")
    first_block = settings.take(block_size + 1)
    if len(first_block) <= block_size:
        json_lit = lit(json.dumps([row.asDict() for row in first_block]))
        with_settings = policy.withColumn(
            "_settings", from_json(json_lit, _SCENARIO_ARRAY_TYPE)
        )
    else:
        num_blocks = math.ceil(settings.count() / block_size)
        lookup = settings.groupBy(
            *aliased_exprs(_block=f"pmod(hash(scenario_id), {num_blocks})")
        ).agg(
            *aliased_exprs(
                _settings="collect_list(struct(scenario_id, z, lt_multiplier))"
            )
        )
        per_block = policy.selectExpr(
            "*", f"explode(sequence(0, {num_blocks - 1})) AS _block"
        )
        with_settings = join_lookup(per_block, lookup, ["_block"])
    exploded = with_settings.selectExpr("*", "inline(_settings)").drop(
        "_block", "_settings"
    )
    return _recompute_policy(exploded, "z", "lt_multiplier")


def scenario_totals(results: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum the new and baseline reorder points; ``delta_pct`` is null when the baseline is 0."""
    totals = results.groupBy(*group_cols).agg(
        *aliased_exprs(selected_categories="count(rop_new)", **_rop_total_exprs())
    )
    return totals.withColumns(expr_map(delta_pct=_DELTA_PCT))


def scenario_report(
    policy: DataFrame,
    scenario: Scenario,
    categories: Collection[str] | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply a scenario to the selected categories and add group totals to each row.

    ``categories`` defaults to those with the highest reorder points. In both cases group size is
    bounded by the number of selected categories, so a window is safe for computing the totals.
    """
    results = apply_scenario(
        select_categories(policy, categories, group_cols), scenario
    )
    totals = results.withColumns(expr_map(**_rop_total_exprs(over(group_cols))))
    return totals.withColumns(expr_map(delta_pct=_DELTA_PCT))


def sort_by_rop_delta_desc(
    results: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sort scenario results by group, then by ``rop_delta`` descending."""
    return results.orderBy(*group_cols, *descending_order("rop_delta", "category_name"))


def site_scenario_totals(
    policies: DataFrame, scenarios: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Compute totals over ``categories`` per site and scenario; sites with no match get 0."""
    selected = policies.filter(col("category_name").isin(list(categories)))
    # A placeholder row per site keeps the site in the result without affecting its totals.
    placeholders = policies.select("site_id").distinct()
    padded = selected.unionByName(placeholders, allowMissingColumns=True)
    return scenario_totals(scenario_grid(padded, scenarios), ["site_id", "scenario_id"])


def tolerable_delay(
    policies: DataFrame, service_levels: Mapping[str, float] = SERVICE_LEVEL_Z
) -> DataFrame:
    """Find the lead-time multiplier at which a site's required stock equals its saved ROP total.

    At multiplier ``m`` a row requires ``cycle * m + z * hypot(demand_risk * sqrt(m), supply_risk *
    m)``. Rows with proportional risks can be summed into one, so each site is aggregated to a
    bounded array of pools and solved within a single row. The multiplier is null for sites that
    require no stock at any lead time.
    """
    formula = StockFormula()
    risks = with_lead_time_deviation(policies).select(
        "site_id",
        "rop",
        *aliased_exprs(
            cycle="avg_daily_demand * avg_lead_time",
            demand_risk=f"sqrt({formula.demand_variance})",
            supply_risk=f"sqrt({formula.supply_variance})",
        ),
    )
    ratio_bucket = (
        f"floor((ln(supply_risk) - ln(demand_risk)) / {double(_RISK_RATIO_STEP)})"
    )
    pools = risks.groupBy(
        "site_id", *aliased_exprs(ratio=ratio_bucket, fixed="supply_risk = 0")
    ).agg(
        *aliased_exprs(
            **{
                name: f"sum({name})"
                for name in ("rop", "cycle", "demand_risk", "supply_risk")
            }
        )
    )
    sites = pools.groupBy("site_id").agg(
        *aliased_exprs(
            saved_rop_total="sum(rop)",
            cycle="sum(cycle)",
            needs_stock="max(cycle + demand_risk + supply_risk) > 0",
            pools="collect_list(struct(demand_risk, supply_risk))",
        )
    )
    z_by_level = create_map(
        *(lit(item) for entry in service_levels.items() for item in entry)
    )
    return sites.select(
        "*", explode(z_by_level).alias("service_level", "z")
    ).selectExpr(
        "site_id",
        "service_level",
        "saved_rop_total",
        f"""CASE
            WHEN NOT needs_stock THEN NULL
            WHEN saved_rop_total = 0 THEN 0D
            ELSE {_break_even_multiplier()}
        END AS multiplier""",
    )


def _break_even_multiplier() -> str:
    """Build a SQL expression that solves for the multiplier using Newton's method.

    Iterates in log-log space, where required stock is convex with a slope between 1/2 and 1.
    """
    demand_variance = "pool.demand_risk * pool.demand_risk * guess.m"
    supply_variance = "pow(pool.supply_risk * guess.m, 2)"
    sigma = f"sqrt({demand_variance} + {supply_variance})"
    derivative = (
        f"coalesce(try_divide({demand_variance} / 2 + {supply_variance}, {sigma}), 0D)"
    )
    next_estimate = f"""aggregate(
        pools,
        named_struct('need', cycle * guess.m, 'growth', cycle * guess.m),
        (site, pool) -> named_struct(
            'need', site.need + z * {sigma}, 'growth', site.growth + z * {derivative}
        ),
        site -> guess.m * pow(saved_rop_total / site.need, site.need / site.growth)
    )"""
    return f"""aggregate(
        sequence(1, {_MAX_NEWTON_STEPS}),
        named_struct('m', 1D, 'previous', 0D),
        (guess, step) -> if(
            abs(guess.m - guess.previous) < {double(_CONVERGENCE_TOLERANCE)} * guess.m,
            guess,
            named_struct('m', {next_estimate}, 'previous', guess.m)
        ),
        guess -> if(
            abs(guess.m - guess.previous) >= {double(_CONVERGENCE_TOLERANCE)} * guess.m,
            raise_error(concat('the multiplier of site ', site_id, ' has not converged')),
            guess.m
        )
    )"""


def _rop_total_exprs(window: str = "") -> dict[str, str]:
    return {
        f"total_{name}": f"round(coalesce(sum({name}) {window}, 0D), 1)"
        for name in ("rop_new", "rop_base")
    }


def _recompute_policy(policy: DataFrame, z: str, multiplier: str) -> DataFrame:
    formula = StockFormula(z=z).stretched(multiplier)
    return (
        with_lead_time_deviation(policy)
        .withColumns(
            expr_map(
                adj_avg_lt=formula.lead_time,
                adj_std_lt=formula.lead_time_deviation,
                **formula.levels("_new"),
                rop_base=StockFormula().reorder_point,
            )
        )
        .withColumns(expr_map(rop_delta="rop_new - rop_base"))
    )
