"""Distributed forecasting of daily time series.

Spark aggregates order lines to ``(key, ds, y)`` rows, filters out series with too little history and
partitions the rest by key. Python workers process one series at a time, with one row per day.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.functions.columns import expr_map, aliased_exprs, over
from shelfcast.models import additive, problems
from shelfcast.schema import CATEGORY, FORECAST_BAND, FORECAST_COMPONENTS
from shelfcast.settings import HORIZON_DAYS, MIN_SERIES_DAYS, MIN_YEARLY_SPAN_DAYS

# Pickle these modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(additive)
cloudpickle.register_pickle_by_value(problems)

_Columns = dict[str, np.ndarray | float | int | bool]
_Fitter = Callable[..., additive.FittedModel]
_BAND_SCHEMA = ", ".join(f"{name} double" for name in FORECAST_BAND)
_COMPONENTS_SCHEMA = ", ".join(f"{name} double" for name in FORECAST_COMPONENTS)


@dataclass(frozen=True)
class ForecastSettings:
    """Forecast horizon, interval width, trend flexibility and minimum history requirements."""

    horizon_days: int = HORIZON_DAYS
    interval_width: float = 0.95
    changepoint_prior_scale: float = 0.1
    min_series_days: int = MIN_SERIES_DAYS
    min_yearly_span_days: int = MIN_YEARLY_SPAN_DAYS

    def __post_init__(self) -> None:
        if not 0 < self.interval_width < 1:
            raise ValueError("the interval width must lie strictly between 0 and 1")
        if (
            min(self.horizon_days, self.changepoint_prior_scale, self.min_series_days)
            <= 0
        ):
            raise ValueError(
                "horizon, prior scale and minimum history must be positive"
            )


DEFAULT_SETTINGS = ForecastSettings()


def compute_series_eligibility(
    series: DataFrame,
    keys: Sequence[str] = CATEGORY,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each series' length, span and eligibility for forecasting and yearly seasonality."""
    span_expr = "datediff(max(ds), min(ds))"
    return series.groupBy(*keys).agg(
        *aliased_exprs(
            series_days="count(*)",
            first_date="min(ds)",
            cutoff="max(ds)",
            span_days=span_expr,
            eligible=f"count(*) >= {settings.min_series_days}",
            use_yearly=f"{span_expr} >= {settings.min_yearly_span_days}",
        )
    )


def build_forecast_calendar(
    series: DataFrame, keys: Sequence[str] = CATEGORY, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each series' observed dates plus the ``horizon_days`` dates after its cutoff."""
    offsets_expr = f"sequence(0, if(ds = cutoff, {horizon_days:d}, 0))"
    return (
        series.withColumns(expr_map(cutoff=f"max(ds) {over(keys)}"))
        .selectExpr(*keys, "ds", f"explode({offsets_expr}) AS days_ahead")
        .selectExpr(
            *keys, "date_add(ds, days_ahead) AS ds", "days_ahead > 0 AS is_future"
        )
    )


def forecast_demand(
    series: DataFrame,
    keys: Sequence[str] = CATEGORY,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    tasks: int | None = None,
) -> DataFrame:
    """Fit each eligible series and predict the dates defined by ``build_forecast_calendar``.

    Rows contain the actual ``y``, the forecast, its prediction interval and its additive components.
    Values are not clipped at zero. Each action refits the models, so persist the result to reuse it.
    Set ``tasks`` to use fewer partitions when there are only a few series.
    """
    horizon = settings.horizon_days
    interval_width = settings.interval_width

    def forecast_series(fit: _Fitter, days: np.ndarray, demand: np.ndarray) -> _Columns:
        model = fit(days, demand)
        calendar = np.concatenate(
            [days, days[-1] + np.arange(1, horizon + 1, dtype=days.dtype)]
        )
        return {
            "ds": calendar,
            "y": np.concatenate([demand, np.full(horizon, np.nan)]),
            "cutoff": days[-1],
            "is_future": calendar > days[-1],
            "series_days": len(days),
            "use_yearly": len(model.yearly) > 0,
            **model.predict(calendar, interval_width),
        }

    result_ddl = (
        "ds date, y double, cutoff date, is_future boolean, series_days bigint, "
        f"use_yearly boolean, {_BAND_SCHEMA}, {_COMPONENTS_SCHEMA}"
    )
    return _apply_per_series(
        _prepare_eligible_series(series, keys, settings, tasks),
        keys,
        settings,
        forecast_series,
        result_ddl,
    )


def find_trend_changepoints(
    series: DataFrame,
    keys: Sequence[str] = CATEGORY,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the fitted trend's changepoints with the slope before and after, in units per day.

    The prior shrinks most slope changes to exactly zero, so a constant trend produces no rows.
    """

    def extract_changepoints(
        fit: _Fitter, days: np.ndarray, demand: np.ndarray
    ) -> _Columns:
        model = fit(days, demand)
        changepoint_indices = np.flatnonzero(model.slope_changes)
        slopes = np.cumsum([model.slope, *model.slope_changes[changepoint_indices]])
        return {
            "changepoint_date": model.changepoints[changepoint_indices],
            "slope_before": slopes[:-1],
            "slope_after": slopes[1:],
            "slope_change": np.diff(slopes),
        }

    result_ddl = "changepoint_date date, slope_before double, slope_after double, slope_change double"
    return _apply_per_series(
        _prepare_eligible_series(series, keys, settings),
        keys,
        settings,
        extract_changepoints,
        result_ddl,
    )


def backtest(
    series: DataFrame,
    keys: Sequence[str] = CATEGORY,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    prior_scales: Sequence[float] | None = None,
) -> DataFrame:
    """Hold out each series' last horizon and forecast it from earlier data, per ``prior_scale``.

    Each run returns one row per holdout day with demand. ``baseline`` is the training mean.
    """
    horizon = settings.horizon_days
    interval_width = settings.interval_width
    scales = [
        float(scale) for scale in prior_scales or [settings.changepoint_prior_scale]
    ]

    def backtest_series(fit: _Fitter, days: np.ndarray, demand: np.ndarray) -> _Columns:
        train_mask = days <= days[-1] - horizon
        forecasts = [
            fit(days[train_mask], demand[train_mask], s).predict(
                days[~train_mask], interval_width
            )
            for s in scales
        ]
        return {
            "ds": np.tile(days[~train_mask], len(scales)),
            "prior_scale": np.repeat(scales, (~train_mask).sum()),
            "y": np.tile(demand[~train_mask], len(scales)),
            "train_days": train_mask.sum(),
            "baseline": demand[train_mask].mean(),
            **{
                name: np.concatenate([forecast[name] for forecast in forecasts])
                for name in FORECAST_BAND
            },
        }

    result_ddl = f"ds date, prior_scale double, y double, train_days bigint, baseline double, {_BAND_SCHEMA}"
    eligible_series = _prepare_eligible_series(
        series, keys, settings, held_out_days=horizon
    )
    return _apply_per_series(
        eligible_series, keys, settings, backtest_series, result_ddl
    )


def backtest_scores(
    predictions: DataFrame, keys: Sequence[str] = CATEGORY
) -> DataFrame:
    """Compute model MAE, baseline MAE and interval coverage per series and prior scale."""
    return predictions.groupBy(*keys, "prior_scale", "train_days").agg(
        *aliased_exprs(
            test_days="count(*)",
            holdout_mae="avg(abs(yhat - y))",
            baseline_mae="avg(abs(baseline - y))",
            coverage_pct="100 * count_if(y BETWEEN yhat_lower AND yhat_upper) / count(*)",
        )
    )


def tune_prior_scale(
    series: DataFrame,
    keys: Sequence[str] = CATEGORY,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    prior_scales: Sequence[float] = (0.01, 0.05, 0.1, 0.5),
) -> DataFrame:
    """Flag the scale with the lowest backtest MAE per series as ``chosen``; ties use the smallest."""
    scores = backtest_scores(backtest(series, keys, settings, prior_scales), keys)
    rank_window = over(keys, "holdout_mae, prior_scale")
    return scores.withColumns(expr_map(chosen=f"row_number() {rank_window} = 1"))


def _prepare_eligible_series(
    series: DataFrame,
    keys: Sequence[str],
    settings: ForecastSettings,
    tasks: int | None = None,
    held_out_days: int = 0,
) -> DataFrame:
    """Repartition by key for fitting and keep the series with enough training days.

    Fitting is CPU-intensive relative to the data size, so an explicit partition count prevents AQE
    from coalescing small partitions. The window functions and the fit reuse that single shuffle.
    """
    spark = series.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks = tasks or max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    series_window = over(keys)
    is_training_day = (
        f"day <= max(day) {series_window} - {held_out_days:d}"
        if held_out_days
        else "true"
    )
    return (
        series.selectExpr(*keys, "unix_date(ds) AS day", "double(y) AS y")
        .repartition(tasks, *keys)
        .withColumns(expr_map(trains=is_training_day))
        .withColumns(expr_map(train_days=f"count_if(trains) {series_window}"))
        .where(f"train_days >= {settings.min_series_days}")
        .drop("trains", "train_days")
    )


def _apply_per_series(
    series: DataFrame,
    keys: Sequence[str],
    settings: ForecastSettings,
    evaluate: Callable[[_Fitter, np.ndarray, np.ndarray], _Columns],
    result_ddl: str,
) -> DataFrame:
    """Apply ``evaluate(fit, days, demand)`` to each series, sorted by day, and combine the results.

    The first result column sets the row count, scalars are repeated and NaN becomes null. A series
    that raises a numerical error returns no rows instead of failing the job. Numerical errors and
    convergence failures are logged as warnings on the driver, along with the series key.
    """
    key_names = list(keys)
    schema = StructType(
        [*(series.schema[key] for key in keys), *StructType.fromDDL(result_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)
    # Capture the settings as primitives so that executors do not need to import this module.
    default_scale = settings.changepoint_prior_scale
    min_yearly_span = settings.min_yearly_span_days
    problem_accumulator = series.sparkSession.sparkContext.accumulator(
        (0, []), problems.FitProblemsAccumulatorParam()
    )

    def process_group(group: pa.Table) -> pa.Table:
        key = {name: group[name][0] for name in key_names}

        def report_problem(message: str) -> None:
            problem_accumulator.add(
                (1, [f"{[value.as_py() for value in key.values()]} {message}"])
            )

        def fit(
            days: np.ndarray, demand: np.ndarray, scale: float = default_scale
        ) -> additive.FittedModel:
            model = additive.fit(
                days, demand, scale, use_yearly=days[-1] - days[0] >= min_yearly_span
            )
            if not model.converged:
                report_problem("did not converge")
            return model

        sort_indices = group["day"].to_numpy().argsort()
        try:
            with np.errstate(over="raise", invalid="raise"):
                result = evaluate(
                    fit,
                    group["day"].to_numpy()[sort_indices],
                    group["y"].to_numpy()[sort_indices],
                )
        except (ArithmeticError, np.linalg.LinAlgError) as error:
            report_problem(f"cannot be fitted: {error}")
            return arrow_schema.empty_table()
        num_rows = len(next(iter(result.values())))
        arrays = [pa.repeat(value, num_rows) for value in key.values()]
        for field in list(arrow_schema)[len(key) :]:
            values = np.broadcast_to(result[field.name], num_rows).copy()
            arrays.append(pa.array(values, field.type, from_pandas=True))
        return pa.Table.from_arrays(arrays, schema=arrow_schema)

    return series.groupBy(*keys).applyInArrow(process_group, schema)
