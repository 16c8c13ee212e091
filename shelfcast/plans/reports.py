"""Risk reports, the inventory policy, and scenario and search views of a saved policy."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from shelfcast.errors import JobError
from shelfcast.operators import kpis, policy_views
from shelfcast.operators.policy import inventory_policy
from shelfcast.operators.ranking import (
    descending_order,
    with_row_number,
    reset_row_numbers_per_group,
)
from shelfcast.operators.scenarios import (
    Scenario,
    sort_by_rop_delta_desc,
    scenario_report,
)
from shelfcast.plans.parallel import run_together
from shelfcast.settings import DEFAULT_Z, REPORT_TOP_N
from shelfcast.sources.datasets import empty_order_lines, write_dataset
from shelfcast.sources.policy_files import write_policy, write_policy_report
from shelfcast.sources.scratch import materialize

log = logging.getLogger(__name__)


def volatility_report(lines: DataFrame) -> DataFrame:
    """Return the categories with the most volatile monthly sales."""
    most_volatile = materialize(kpis.get_most_volatile_categories(lines))
    return most_volatile.selectExpr(
        "category_name", "cv", "bigint(cv_rank) AS report_rank"
    )


def reliability_report(lines: DataFrame) -> DataFrame:
    """Rank all shipping modes by late-delivery rate, highest first."""
    sort_order = descending_order("late_rate_pct", "shipping_mode")
    return with_row_number(kpis.late_delivery_rate(lines), sort_order, "report_rank")


def health_report(lines: DataFrame) -> DataFrame:
    """Return sales and profit for all categories, ranked by sales rounded to the cent."""
    sort_order = descending_order("round(total_sales, 2)", "category_name")
    return with_row_number(kpis.inventory_health(lines), sort_order, "report_rank")


RISK_REPORTS = {
    "volatility": volatility_report,
    "reliability": reliability_report,
    "health": health_report,
}


def publish_risk_reports(
    lines: DataFrame,
    output_dir: str,
    lines_by_mode: DataFrame | None = None,
    reports: Mapping[str, Callable[[DataFrame], DataFrame]] = RISK_REPORTS,
) -> dict[str, DataFrame]:
    """Overwrite each report's dataset. ``lines_by_mode`` is ``lines`` partitioned by shipping mode.

    An empty report logs a warning. A failed report does not block the others, but fails the job
    once they finish. Both cases write an empty dataset, so stale rows are not mistaken for new.
    """

    def publish_report(name: str) -> DataFrame:
        source = (
            lines_by_mode
            if name == "reliability" and lines_by_mode is not None
            else lines
        )
        try:
            report = write_dataset(reports[name](source), output_dir, name)
        except Exception:
            write_dataset(
                reports[name](empty_order_lines(lines.sparkSession)), output_dir, name
            )
            raise
        if report.isEmpty():
            log.warning("the %s report is empty", name)
        return report

    futures = run_together(
        lines.sparkSession, {name: partial(publish_report, name) for name in reports}
    )
    errors = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    for name, error in errors.items():
        log.error("the %s report failed: %s", name, error)
    if errors:
        raise JobError(f"failed reports: {', '.join(errors)}") from next(
            iter(errors.values())
        )
    return {name: future.result() for name, future in futures.items()}


def publish_policy(
    lines: DataFrame, output_dir: str, z: float = DEFAULT_Z
) -> DataFrame:
    """Write each category's policy as the CSV ``inventory_policy``; return it with ``rop_rank``.

    Also writes a one-row summary to ``policy_headlines``: the category count, the number of lines
    used, and the ten highest reorder points. On failure, both datasets describe an empty policy.
    """
    try:
        return _publish_policy(lines, output_dir, z)
    except Exception:
        _publish_policy(empty_order_lines(lines.sparkSession), output_dir, z)
        raise


def publish_scenario(
    policy: DataFrame,
    output_dir: str,
    scenario: Scenario,
    categories: Collection[str] | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Write the ``scenario_report`` dataset, largest reorder point increase first."""
    report = scenario_report(policy, scenario, categories, within)
    return write_dataset(
        sort_by_rop_delta_desc(report, within), output_dir, "scenario_report"
    )


def publish_policy_view(
    policy: DataFrame,
    output_dir: str,
    search_term: str = "",
    sort_by: str = "rop",
    within: Sequence[str] = (),
) -> DataFrame:
    """Search, sort and flag a policy, and export the view as the labelled CSV ``policy_report``."""
    matches = policy_views.search_policy(
        policy_views.with_lead_time_deviation(policy), search_term
    )
    # Numbering the rows globally already leaves them sorted in export order.
    sort_order = [*within, *policy_views.policy_order(sort_by)]
    ranked = policy_views.with_high_risk_flag(
        with_row_number(matches, sort_order, "list_position")
    )
    write_policy_report(ranked, output_dir, within=within)
    return reset_row_numbers_per_group(ranked, "list_position", within)


def _publish_policy(lines: DataFrame, output_dir: str, z: float) -> DataFrame:
    sort_order = descending_order("rop", "category_name")
    policy = with_row_number(inventory_policy(lines, z=z), sort_order, "rop_rank")
    write_policy(policy, output_dir)
    collect_expr = (
        "collect_list(struct(rop_rank, category_name, rop, cycle_stock, safety_stock))"
    )
    summary = policy.selectExpr(
        "count(*) AS categories",
        "coalesce(sum(line_count), 0) AS lines_used",
        f"sort_array({collect_expr} FILTER (WHERE rop_rank <= {REPORT_TOP_N})) AS highest",
    )
    category_count, line_count, top_rows = write_dataset(
        summary, output_dir, "policy_headlines"
    ).first()
    log.info(
        "analysed %d categories from %d lines; highest reorder points:",
        category_count,
        line_count,
    )
    for row in top_rows:
        log.info("%2d. %s: %.1f = %.1f cycle stock + %.1f safety stock", *row)
    return policy.drop("line_count")
