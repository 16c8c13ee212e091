"""Tests for the forecast model and the invariants shared by all forecast queries."""

import logging
from pathlib import Path

import numpy as np
import pytest

from shelfcast.errors import JobError
from shelfcast.models import additive, forecast
from shelfcast.operators.demand import daily_demand as demand_series
from shelfcast.plans import forecasts as jobs
from shelfcast.queries import forecasts as queries
from shelfcast.queries import kpis_sql, saved_forecasts_sql
from shelfcast.queries.common_sql import IS_DEMAND, LINES, daily_demand
from shelfcast.queries.forecasts_sql import SERIES_ELIGIBILITY, TOP_CATEGORY_ACTUALS
from shelfcast.schema import CATEGORY, FORECAST_BAND, PRODUCT
from shelfcast.sources.datasets import read_order_lines
from shelfcast.sources.snapshots import ForecastSnapshot
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    day,
    run_duckdb,
    make_df,
    line,
    order_lines,
    rows,
)

WEEKLY_SEASONALITY = np.array([6.0, 2, -1, -3, 0, 4, -8])


def make_series_components(days):
    """Return a trend with a changepoint on day 400, plus weekly and yearly seasonality."""
    trend = 80 + 0.1 * days - 0.16 * np.maximum(days - 400, 0)
    return trend, WEEKLY_SEASONALITY[days % 7], 12 * np.sin(2 * np.pi * days / 365.25)


def make_noisy_series(days, seed=0):
    return sum(make_series_components(days)) + np.random.default_rng(seed).normal(
        0, 3, len(days)
    )


def make_series_df(spark, **demand_by_category):
    records = [
        (category, day(n), float(y))
        for category, ys in demand_by_category.items()
        for n, y in enumerate(ys)
    ]
    return make_df(spark, "category_name string, ds date, y double", records)


def build_calendar_sql(demand_sql, keys):
    """Build SQL selecting ``keys, ds, y, is_future`` for each series with at least 60 observations.

    The result covers the observed dates plus a 90-day forecast horizon.
    """
    return f"""
        WITH long AS (SELECT * FROM ({demand_sql}) QUALIFY count(*) OVER (PARTITION BY {keys}) >= 60)
        SELECT {keys}, ds, y, false FROM long
        UNION ALL
        SELECT {keys}, cutoff + unnest(range(1, 91))::INT, NULL, true
        FROM (SELECT {keys}, max(ds) AS cutoff FROM long GROUP BY ALL)"""


def assert_good_fit(forecast_pdf, keys):
    assert np.isfinite(forecast_pdf[list(FORECAST_BAND)].to_numpy()).all()
    assert forecast_pdf.yhat.between(
        forecast_pdf.yhat_lower, forecast_pdf.yhat_upper
    ).all()
    history = forecast_pdf.dropna(subset="y")
    if history.empty:
        return
    history = history.assign(weekday=[ds.weekday() for ds in history.ds])
    squared_errors = history.assign(
        model=(history.yhat - history.y) ** 2,
        weekday_means=(
            history.groupby([*keys, "weekday"]).y.transform("mean") - history.y
        )
        ** 2,
    )
    sse = squared_errors.groupby(keys)[["model", "weekday_means"]].sum()
    assert (sse.model <= 1.05 * sse.weekday_means).all()
    assert sse.model.sum() < sse.weekday_means.sum()
    assert history.y.between(history.yhat_lower, history.yhat_upper).mean() >= 0.9
    assert (history.yhat_upper - history.yhat_lower).mean() / 2 < 2.5 * np.sqrt(
        squared_errors.model.mean()
    )


def test_fit_recovers_known_components_with_missing_days():
    days = np.sort(np.random.default_rng(1).choice(1000, 700, replace=False))
    model = additive.fit(
        days, make_noisy_series(days), prior_scale=0.1, use_yearly=True
    )
    calendar = np.arange(1090)
    prediction = model.predict(calendar, 0.95)
    for component, expected in zip(
        ("trend", "weekly", "yearly"), make_series_components(calendar)
    ):
        assert np.abs(prediction[component] - expected).mean() < 0.8, component


def test_prediction_interval_has_nominal_holdout_coverage_and_widens():
    days, covered = np.arange(890), []
    for seed in range(20):
        demand = make_noisy_series(days, seed)
        prediction = additive.fit(days[:800], demand[:800], 0.1, True).predict(
            days[800:], 0.95
        )
        covered += list(
            (prediction["yhat_lower"] <= demand[800:])
            & (demand[800:] <= prediction["yhat_upper"])
        )
        assert (np.diff(prediction["yhat_upper"] - prediction["yhat_lower"]) > 0).all()
    assert 0.92 < np.mean(covered) < 0.98


def test_prediction_interval_covers_history_with_frequent_spikes():
    days = np.arange(200)
    demand = np.where(days % 8 == 0, 50.0, 1.0)
    prediction = additive.fit(days, demand, 0.1, False).predict(days, 0.95)
    assert (
        (prediction["yhat_lower"] <= demand) & (demand <= prediction["yhat_upper"])
    ).mean() >= 0.9
    half_width = (prediction["yhat_upper"] - prediction["yhat_lower"]).mean() / 2
    assert half_width < 2.5 * np.sqrt(np.mean((demand - prediction["yhat"]) ** 2))


@pytest.mark.parametrize("cap", ["_MAX_VARIANCE_UPDATES", "_MAX_LASSO_STEPS"])
def test_fit_reports_non_convergence_at_iteration_limit(monkeypatch, cap):
    days = np.arange(800)
    assert additive.fit(days, make_noisy_series(days), 0.1, True).converged
    monkeypatch.setattr(additive, cap, 1)
    assert not additive.fit(days, make_noisy_series(days), 0.1, True).converged


def test_series_that_fails_to_fit_is_skipped_and_logged(spark, caplog):
    demand_df = make_series_df(
        spark, sound=make_noisy_series(np.arange(70)), overflowing=[1.7e308, 1] * 40
    )
    assert set(rows(forecast.forecast_demand(demand_df), "category_name")) == {
        ("sound",)
    }
    assert (
        "['overflowing'] cannot be fitted" in caplog.text and "sound" not in caplog.text
    )


def test_larger_prior_scale_increases_trend_flexibility():
    days = np.arange(800)
    models = [
        additive.fit(days, make_noisy_series(days), scale, True)
        for scale in (1e-5, 0.01, 0.5)
    ]
    total_slope_changes = [np.abs(model.slope_changes).sum() for model in models]
    assert 0 == total_slope_changes[0] < total_slope_changes[1] < total_slope_changes[2]


@pytest.mark.parametrize("seed", range(10))
def test_lasso_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    design = rng.normal(size=(40, 25)).cumsum(axis=1)
    gram = design.T @ design
    target = design.T @ rng.normal(size=40)
    penalty = 2.0**seed / 30
    x, converged = additive._solve_lasso(
        gram, target, penalty, start=rng.normal(size=25) * (seed % 2)
    )
    assert converged
    negative_gradient = target - gram @ x
    assert negative_gradient[x != 0] == pytest.approx(
        penalty * np.sign(x[x != 0]), rel=1e-5
    )
    assert (np.abs(negative_gradient) <= penalty * 1.0001).all()


def test_procurement_plan_handles_short_constant_and_failing_series(spark, folder):
    demand_df = make_series_df(
        spark, short=[2] * 59, constant=[0.1] * 60, overflowing=[1.7e308, 1] * 40
    )
    plan_df = jobs.publish_procurement_plan(demand_df, CATEGORY, folder)
    assert_same_rows(
        rows(plan_df, "category_name", "avg_90_upper"), [("constant", 0.1)]
    )
    assert sorted(rows(spark.read.parquet(f"{folder}/skipped_series"))) == [
        ("overflowing", 80, "fit_failed"),
        ("short", 59, "too_short"),
    ]
    forecast_df = spark.read.parquet(f"{folder}/daily_forecast")
    assert forecast_df.where("y BETWEEN yhat_lower AND yhat_upper").count() == 60


def test_yearly_seasonality_requires_history_spanning_one_year(spark):
    demand_df = make_series_df(
        spark,
        under=make_noisy_series(np.arange(365)),
        over=make_noisy_series(np.arange(366)),
    )
    forecast_df = forecast.forecast_demand(demand_df)
    flags = set(rows(forecast_df, "category_name", "use_yearly", "yearly != 0"))
    assert flags == {("under", False, False), ("over", True, True)}


def test_forecast_is_independent_of_row_order_and_partitioning(spark):
    demand_df = make_series_df(
        spark,
        a=make_noisy_series(np.arange(500)),
        b=make_noisy_series(np.arange(70), seed=3),
    )
    repartitioned_df = demand_df.orderBy("y").repartition(5)
    expected, actual = (
        set(rows(forecast.forecast_demand(df))) for df in (demand_df, repartitioned_df)
    )
    assert expected == actual


def test_detects_trend_changepoints(spark):
    demand_df = make_series_df(
        spark,
        turning=make_noisy_series(np.arange(1000)),
        steady=5 + np.arange(300) / 10,
    )
    changepoints = (
        forecast.find_trend_changepoints(demand_df)
        .toPandas()
        .sort_values("changepoint_date")
    )
    assert set(changepoints.category_name) == {"turning"}
    assert (
        abs(
            (
                changepoints.changepoint_date[changepoints.slope_change.idxmin()]
                - day(400)
            ).days
        )
        <= 32
    )
    assert changepoints.slope_before.iloc[0] == pytest.approx(0.1, abs=0.02)
    assert changepoints.slope_after.iloc[-1] == pytest.approx(-0.06, abs=0.02)
    assert list(changepoints.slope_before[1:]) == list(changepoints.slope_after[:-1])


def test_backtest_does_not_leak_holdout_data(spark):
    demand = make_noisy_series(np.arange(150))
    inflated_demand = np.concatenate([demand[:60], demand[60:] * 100])
    holdout_df = forecast.backtest(
        make_series_df(spark, a=demand, b=inflated_demand, too_short=demand[1:])
    )
    assert holdout_df.count() == 180
    assert (
        len(set(rows(holdout_df, "ds", "train_days", "baseline", *FORECAST_BAND))) == 90
    )


def test_category_forecasts_fit_history_and_match_components(spark, data_dir):
    expected = run_duckdb(
        data_dir, build_calendar_sql(kpis_sql.DAILY_DEMAND, "category_name")
    ).fetchall()
    forecast_df = queries.demand_forecast(spark, data_dir)
    actual = rows(forecast_df, "category_name", "ds", "is_future")
    assert_same_rows(
        actual, [(category, ds, is_future) for category, ds, _, is_future in expected]
    )

    demand = {(category, ds): y for category, ds, y, _ in expected}
    forecast_pdf = forecast_df.toPandas().merge(
        queries.seasonal_components(spark, data_dir).toPandas()
    )
    forecast_pdf["y"] = np.array(
        [demand[key] for key in zip(forecast_pdf.category_name, forecast_pdf.ds)], float
    )
    assert len(forecast_pdf) == len(expected)
    assert_good_fit(forecast_pdf, ["category_name"])
    for _, group in forecast_pdf.sort_values("ds").groupby("category_name"):
        future = group[group.is_future]
        assert np.allclose(group.trend + group.weekly + group.yearly, group.yhat)
        assert np.allclose(np.diff(future.trend, 2), 0)
        assert np.allclose(future.weekly.rolling(7).sum().dropna(), 0)
        assert group.use_yearly.all() or (group.yearly == 0).all()


def test_top_category_forecasts_are_consistent_across_queries(spark, data_dir):
    expected = run_duckdb(
        data_dir,
        build_calendar_sql(TOP_CATEGORY_ACTUALS, "category_name, category_rank"),
    )
    snapshot_df = queries.forecast_snapshot_job(spark, data_dir)
    actual = rows(snapshot_df, "category", "category_rank", "ds", "y", "y IS NULL")
    assert_same_rows(actual, expected.fetchall())
    assert_good_fit(snapshot_df.toPandas(), ["category"])

    report_df = queries.forecast_report_job(spark, data_dir)
    assert_good_fit(report_df.toPandas(), ["category_name"])
    top_category_df = snapshot_df.where("category_rank = 1")
    columns = ("ds", *FORECAST_BAND)
    for actual_df, expected_df in [
        (report_df, top_category_df),
        (queries.forecast_export(spark, data_dir), snapshot_df),
        (queries.top_category_forecasts(spark, data_dir), snapshot_df),
    ]:
        assert_same_rows(rows(actual_df, *columns), rows(expected_df, *columns))


def test_site_forecasts_use_snapshot_or_fall_back_to_live_fit(spark, data_dir):
    view_df = queries.forecast_view_job(spark, data_dir)
    saved_sites_sql = "(SELECT site_id FROM saved_forecasts INTERSECT SELECT site_id FROM saved_actuals)"
    columns = ("site_id", "category", "category_rank", "ds", "y", "is_future")
    expected_saved_sql = f"""
        SELECT {", ".join(columns)}, yhat, yhat_lower, yhat_upper
        FROM ({saved_forecasts_sql.ACTUAL_VS_FORECAST})
        JOIN ({saved_forecasts_sql.FORECAST_CATEGORIES}) USING (site_id, category)
        WHERE site_id IN {saved_sites_sql}"""
    actual_saved = rows(view_df.where("source = 'saved'"), *columns, *FORECAST_BAND)
    assert_same_rows(actual_saved, run_duckdb(data_dir, expected_saved_sql).fetchall())

    demand_sql = f"""
        SELECT * FROM {daily_demand("site_id, category_name")}
        JOIN ({kpis_sql.TOP_CATEGORIES}) USING (site_id, category_name)
        WHERE site_id NOT IN {saved_sites_sql}"""
    expected_live = run_duckdb(
        data_dir,
        build_calendar_sql(demand_sql, "site_id, category_name, category_rank"),
    )
    live_df = view_df.where("source = 'live'")
    assert_same_rows(rows(live_df, *columns), expected_live.fetchall())
    assert_good_fit(live_df.toPandas(), ["site_id", "category"])


def test_product_forecasts_satisfy_fit_invariants(spark, data_dir, caplog):
    demand_df = demand_series(read_order_lines(spark, data_dir), PRODUCT)
    assert_good_fit(
        forecast.forecast_demand(demand_df, PRODUCT).toPandas(), list(PRODUCT)
    )
    assert "problems" not in caplog.text


def test_product_plan_covers_every_eligible_series(spark, data_dir):
    plan_df = queries.product_procurement_plan(spark, data_dir)
    expected_sql = f"""
        SELECT product_name, count(*), max(ds), true FROM {daily_demand("product_name")}
        GROUP BY product_name HAVING count(*) >= 60"""
    is_consistent = """
        avg_30_upper BETWEEN avg_30_mean AND peak_upper
        AND avg_90_upper BETWEEN avg_90_mean AND peak_upper
        AND datediff(peak_date, cutoff) BETWEEN 1 AND 90"""
    actual = rows(plan_df, "product_name", "series_days", "cutoff", is_consistent)
    assert_same_rows(actual, run_duckdb(data_dir, expected_sql).fetchall())


def test_backtest_matches_tuning_and_beats_mean_baseline(spark, data_dir):
    backtest_df = queries.forecast_backtest(spark, data_dir)
    expected_sql = f"""
        SELECT category_name, ds, y, count(training) OVER own AS days, avg(training) OVER own
        FROM (SELECT *, if(ds <= max(ds) OVER (PARTITION BY category_name) - 90, y, NULL)
                            AS training
              FROM {daily_demand()})
        WINDOW own AS (PARTITION BY category_name) QUALIFY training IS NULL AND days >= 60"""
    assert_same_rows(
        rows(backtest_df.drop(*FORECAST_BAND)),
        run_duckdb(data_dir, expected_sql).fetchall(),
    )

    holdout_pdf = backtest_df.toPandas().assign(
        error=lambda pdf: (pdf.yhat - pdf.y).abs()
    )
    if len(holdout_pdf) >= 1000:
        assert (
            holdout_pdf.y.between(holdout_pdf.yhat_lower, holdout_pdf.yhat_upper).mean()
            >= 0.9
        )
        assert (
            holdout_pdf.error.median()
            < (holdout_pdf.baseline - holdout_pdf.y).abs().median()
        )

    mae_by_category = holdout_pdf.groupby("category_name").error.mean()
    tuning_pdf = queries.forecast_flexibility_tuning(spark, data_dir).toPandas()
    assert len(tuning_pdf) == 4 * len(mae_by_category)
    for category, group in tuning_pdf.sort_values(
        ["holdout_mae", "prior_scale"]
    ).groupby("category_name"):
        assert list(group.chosen) == [True, False, False, False]
        assert group.holdout_mae[group.prior_scale == 0.1].item() == pytest.approx(
            mae_by_category[category]
        )


def test_site_allocations_sum_to_category_forecast(spark, data_dir):
    future_df = queries.demand_forecast(spark, data_dir).where("is_future")
    total_rows = rows(future_df.groupBy("category_name").sum("yhat", "yhat_upper"))
    totals = {category: units for category, *units in total_rows}
    shares_sql = f"""
        SELECT category_name, site_id, cutoff, sum(order_item_quantity)
               / sum(sum(order_item_quantity)) OVER (PARTITION BY category_name)
        FROM {LINES} JOIN ({SERIES_ELIGIBILITY}) USING (category_name)
        WHERE eligible AND {IS_DEMAND} AND site_id IS NOT NULL
          AND order_date BETWEEN cutoff - 364 AND cutoff
        GROUP BY category_name, site_id, cutoff HAVING sum(order_item_quantity) > 0"""
    expected = [
        (category, site, cutoff, share, *(share * units for units in totals[category]))
        for category, site, cutoff, share in run_duckdb(data_dir, shares_sql).fetchall()
    ]
    assert_same_rows(rows(queries.site_forecast_allocation(spark, data_dir)), expected)


def test_report_rejects_short_history_and_logs_disabled_yearly_seasonality(
    spark, folder, caplog
):
    lines = [line(day=n, order_item_quantity=1 + n % 7) for n in range(60)]
    with pytest.raises(JobError, match="60 days"):
        jobs.publish_forecast_report(order_lines(spark, *lines[1:]), folder)
    with caplog.at_level(logging.INFO, "shelfcast"):
        jobs.publish_forecast_report(order_lines(spark, *lines), folder)
    assert "yearly pattern is off" in caplog.text
    assert "peak risk of 7.0" in caplog.text
    for dataset in ("forecast_report", "forecast_components"):
        assert spark.read.parquet(f"{folder}/{dataset}").count() == 150


def test_snapshot_overwrites_previous_and_is_served_without_reading_orders(
    spark, folder, caplog
):
    def make_daily_lines(category, num_days):
        return [
            line(day=n, category_name=category, order_item_quantity=1 + n % 5)
            for n in range(num_days)
        ]

    def fail_on_read():
        raise AssertionError("the order lines were read")

    lines_df = order_lines(
        spark, *make_daily_lines("Crates", 70), *make_daily_lines("New", 9)
    )
    snapshot = ForecastSnapshot(spark, folder)
    live_rows = rows(jobs.category_forecast(snapshot, lambda: lines_df))

    jobs.publish_snapshot(
        order_lines(
            spark, *make_daily_lines("Old", 80), *make_daily_lines("Bygone", 75)
        ),
        folder,
    )
    assert snapshot.categories() == ["Old", "Bygone"]
    Path(folder, "inventory_policy").write_text("not a forecast")
    with caplog.at_level(logging.INFO, "shelfcast"):
        jobs.publish_snapshot(lines_df, folder)

    assert "wrote 70 actual and 160 forecast rows" in caplog.text
    assert "no forecast for ['New']" in caplog.text
    assert Path(folder, "inventory_policy").read_text() == "not a forecast"
    assert read_csv_rows(f"{folder}/actuals")[0] == ["ds", "y", "category"]
    header, records = read_csv_rows(f"{folder}/forecast")
    assert (header, len(records)) == (["ds", *FORECAST_BAND, "category"], 160)
    assert set(rows(jobs.category_forecast(snapshot, fail_on_read, "Crates"))) == set(
        live_rows
    )


def test_defaults_to_first_saved_category_when_top_category_is_skipped(spark, folder):
    bulk_line = line(category_name="Bulk", order_item_quantity=10_000)
    lines_df = order_lines(spark, bulk_line, *(line(day=n) for n in range(60)))
    snapshot = ForecastSnapshot(spark, folder)
    assert jobs.category_choices(snapshot, lambda: lines_df) == ["Bulk", "Crates"]
    jobs.publish_snapshot(lines_df, folder)
    assert jobs.category_choices(snapshot, lambda: lines_df) == ["Crates"]
    assert (
        rows(jobs.category_forecast(snapshot, lambda: lines_df), "category")
        == [("Crates",)] * 150
    )
