"""Jobs that fit, publish and serve demand forecasts."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.errors import JobError
from shelfcast.functions.columns import expr_map, aliased_exprs
from shelfcast.models.forecast import (
    DEFAULT_SETTINGS,
    ForecastSettings,
    backtest,
    backtest_scores,
    forecast_demand,
    compute_series_eligibility,
)
from shelfcast.operators import forecast_views as views
from shelfcast.operators.demand import (
    get_category_demand,
    daily_demand,
    get_top_categories,
    get_top_category_names,
)
from shelfcast.operators.quality import snapshot_freshness
from shelfcast.schema import (
    CATEGORY,
    FORECAST_BAND,
    FORECAST_COMPONENTS,
    SITE,
    SITE_CATEGORY,
    SITE_SERIES,
)
from shelfcast.settings import SNAPSHOT_TOP_N, STALE_AFTER_DAYS
from shelfcast.sources.datasets import empty_order_lines, write_dataset
from shelfcast.sources.scratch import materialize
from shelfcast.sources.snapshots import ForecastSnapshot

log = logging.getLogger(__name__)

_RANKED_CATEGORY = ("category", "category_rank")
_VIEW_COLUMNS = ("ds", "y", "cutoff", "is_future", *FORECAST_BAND)


def publish_forecast_report(
    lines: DataFrame,
    folder: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    strict: bool = True,
) -> DataFrame:
    """Write ``forecast_report`` and ``forecast_components`` for the highest-volume category.

    Insufficient history raises ``JobError`` if ``strict``; otherwise an error is logged and the
    result is empty. In either case, and after any other failure, both datasets are left empty.
    """
    try:
        categories = get_top_category_names(lines, 1)
        forecast = _write_forecast_report(
            get_category_demand(lines, categories), folder, settings
        )
    except Exception:
        _write_forecast_report(
            daily_demand(empty_order_lines(lines.sparkSession)), folder, settings
        )
        raise
    summary = views.summarize_future(
        forecast.filter("is_future"), [*CATEGORY, "use_yearly"]
    ).first()
    if summary is None:
        message = f"no top category with {settings.min_series_days} days of usable history: {categories}"
        if strict:
            raise JobError(message)
        log.error(message)
        return forecast

    if not summary.use_yearly:
        log.info("the history spans less than a year, so the yearly pattern is off")
    log.info(
        "%(category_name)s after %(cutoff)s, mean and worst-case units a day: "
        "%(avg_30_mean).1f and %(avg_30_upper).1f over 30 days, "
        "%(avg_90_mean).1f and %(avg_90_upper).1f over %(future_days)d days; "
        "peak risk of %(peak_upper).1f on %(peak_date)s",
        summary.asDict(),
    )
    return forecast


def publish_snapshot(
    lines: DataFrame,
    folder: str,
    n: int = SNAPSHOT_TOP_N,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> ForecastSnapshot:
    """Publish actuals and forecasts for the top ``n`` categories, skipping short histories."""
    categories = get_top_category_names(lines, n)
    series = get_category_demand(lines, categories).withColumnRenamed(
        "category_name", "category"
    )
    forecast = materialize(forecast_demand(series, _RANKED_CATEGORY, settings, tasks=n))
    snapshot = ForecastSnapshot(lines.sparkSession, folder)
    snapshot.write(forecast.filter("NOT is_future"), forecast)

    series_days = dict(
        forecast.filter("ds = cutoff").selectExpr("category", "series_days").take(n)
    )
    actual_rows = sum(series_days.values())
    forecast_rows = actual_rows + settings.horizon_days * len(series_days)
    log.info("wrote %d actual and %d forecast rows", actual_rows, forecast_rows)
    if skipped := [name for name in categories if name not in series_days]:
        log.warning("no forecast for %s: too little usable history", skipped)
    return snapshot


def category_choices(
    snapshot: ForecastSnapshot,
    read_lines: Callable[[], DataFrame],
    n: int = SNAPSHOT_TOP_N,
) -> list[str]:
    """List the top categories by descending volume from the snapshot, falling back to orders."""
    return (
        snapshot.categories(n)
        if snapshot.exists()
        else get_top_category_names(read_lines(), n)
    )


def site_choices(
    saved_forecasts: DataFrame,
    saved_actuals: DataFrame,
    lines: DataFrame,
    n: int = SNAPSHOT_TOP_N,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each site's top ``n`` selectable forecast categories without fitting any models.

    Sites with both saved forecasts and saved actuals use that snapshot; the rest fall back to
    their orders. A category from the orders is ``available`` only if it has enough history.
    """
    snapshot_sites = materialize(
        saved_forecasts.select(*SITE).intersect(saved_actuals.select(*SITE))
    )
    saved = views.get_forecast_categories(saved_forecasts, n, SITE).join(
        snapshot_sites, "site_id", "left_semi"
    )
    live, live_actuals = _prepare_unserved_site_inputs(lines, snapshot_sites, n)

    def add_metadata(choices: DataFrame, actuals: DataFrame, source: str) -> DataFrame:
        series_stats = actuals.groupBy(*SITE_SERIES).agg(
            *aliased_exprs(days="count(*)", cutoff="max(ds)")
        )
        min_days = settings.min_series_days if source == "live" else 0
        return choices.join(series_stats, list(SITE_SERIES), "left").selectExpr(
            *SITE_SERIES,
            f"'{source}' AS source",
            "category_rank",
            "category_rank = 1 AS is_default",
            "coalesce(days, 0) AS series_days",
            "cutoff",
            f"coalesce(days, 0) >= {min_days:d} AS available",
        )

    return add_metadata(saved, saved_actuals, "saved").union(
        add_metadata(live, live_actuals, "live")
    )


def category_forecast(
    snapshot: ForecastSnapshot,
    read_lines: Callable[[], DataFrame],
    category: str | None = None,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return actuals and forecast for a category, defaulting to the first in ``category_choices``.

    Uses the snapshot if it is complete, logging a warning if it is stale. Order lines are read and
    a model is fitted only as a fallback, so snapshot readers do not need access to the orders.
    """
    categories = (
        category_choices(snapshot, read_lines, 1) if category is None else [category]
    )
    if snapshot.exists():
        freshness = snapshot.freshness().first()
        if freshness.stale:
            log.warning("the forecast snapshot is %d days old", freshness.age_days)
        saved = snapshot.forecast().filter(col("category").isin(categories))
        forecast = views.align_actuals(saved, snapshot.actuals(), ["category"])
    else:
        series = get_category_demand(read_lines(), categories).withColumnRenamed(
            "category_name", "category"
        )
        forecast = forecast_demand(series, ["category"], settings, tasks=1)
    return forecast.selectExpr("category", *_VIEW_COLUMNS)


def publish_site_forecasts(
    saved_forecasts: DataFrame,
    saved_actuals: DataFrame,
    lines: DataFrame,
    folder: str,
    as_of: datetime,
    n: int = SNAPSHOT_TOP_N,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write every site's top ``n`` forecasts to ``site_forecasts`` and ``site_forecast_summary``.

    Sites with both saved forecasts and saved actuals use that snapshot, with a warning if it is
    stale at ``as_of``. Models are fitted only for the remaining sites, from their order lines.
    """
    snapshot_sites = materialize(
        snapshot_freshness(saved_forecasts, as_of, SITE)
        .join(saved_actuals.select("site_id").distinct(), "site_id")
        .selectExpr("site_id", "stale")
    )
    if num_stale := snapshot_sites.filter("stale").count():
        log.warning(
            "%d sites show forecasts that are over %d days old",
            num_stale,
            STALE_AFTER_DAYS,
        )

    saved_categories = views.get_forecast_categories(saved_forecasts, n, SITE).join(
        snapshot_sites, "site_id", "left_semi"
    )
    aligned = views.align_actuals(
        saved_forecasts.join(saved_categories, list(SITE_SERIES)),
        saved_actuals.join(saved_categories, list(SITE_SERIES), "left_semi"),
        SITE_SERIES,
    )
    saved = aligned.withColumns(expr_map(source="'saved'"))

    live_categories, demand = _prepare_unserved_site_inputs(lines, snapshot_sites, n)
    series = demand.join(live_categories, list(SITE_SERIES))
    keys = (*SITE, *_RANKED_CATEGORY)
    live = forecast_demand(series, keys, settings).withColumns(
        expr_map(source="'live'")
    )

    columns = (*keys, "source", *_VIEW_COLUMNS)
    combined = saved.selectExpr(*columns).unionByName(live.selectExpr(*columns))
    site_forecasts = write_dataset(combined, folder, "site_forecasts")
    summary = views.summarize_future(site_forecasts.filter("is_future"), SITE_SERIES)
    write_dataset(summary, folder, "site_forecast_summary")
    return site_forecasts


def publish_procurement_plan(
    series: DataFrame,
    keys: Sequence[str],
    folder: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write each series' forecast to ``daily_forecast`` and its summary to ``procurement_plan``.

    Series without a forecast are written to ``skipped_series`` with the reason.
    """
    series = materialize(series)
    forecast = write_dataset(
        forecast_demand(series, keys, settings), folder, "daily_forecast"
    )
    skipped = (
        compute_series_eligibility(series, keys, settings)
        .join(forecast.filter("ds = cutoff"), list(keys), "left_anti")
        .selectExpr(
            *keys, "series_days", "if(eligible, 'fit_failed', 'too_short') AS reason"
        )
    )
    write_dataset(skipped, folder, "skipped_series")
    summary = views.summarize_future(
        forecast.filter("is_future"), [*keys, "series_days"]
    )
    return write_dataset(summary.drop("future_days"), folder, "procurement_plan")


def publish_backtest(
    series: DataFrame,
    keys: Sequence[str],
    folder: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write holdout predictions to ``backtest`` and per-series errors to ``backtest_scores``."""
    holdout = write_dataset(backtest(series, keys, settings), folder, "backtest")
    write_dataset(backtest_scores(holdout, keys), folder, "backtest_scores")
    return holdout


def _write_forecast_report(
    series: DataFrame, folder: str, settings: ForecastSettings
) -> DataFrame:
    forecast = materialize(forecast_demand(series, CATEGORY, settings, tasks=1))
    report = forecast.selectExpr(*CATEGORY, "ds", "y", "is_future", *FORECAST_BAND)
    write_dataset(report, folder, "forecast_report")
    components = forecast.selectExpr(*CATEGORY, "ds", *FORECAST_COMPONENTS)
    write_dataset(components, folder, "forecast_components")
    return forecast


def _prepare_unserved_site_inputs(
    lines: DataFrame, snapshot_sites: DataFrame, n: int
) -> tuple[DataFrame, DataFrame]:
    """Return the top categories of sites without a snapshot, and daily demand to join them to.

    Both are aggregated before any join, so raw order lines are never shuffled.
    """
    top_categories = get_top_categories(lines, n, SITE).join(
        snapshot_sites, "site_id", "left_anti"
    )
    demand = daily_demand(lines, SITE_CATEGORY)
    return tuple(
        df.withColumnRenamed("category_name", "category")
        for df in (top_categories, demand)
    )
