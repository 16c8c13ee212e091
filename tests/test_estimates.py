"""Tests for sketches, sampling and ML models against exact results and holdout data."""

from datetime import date
from statistics import NormalDist

import numpy as np
import pytest

from shelfcast.errors import JobError
from shelfcast.functions.normal import normal_isf
from shelfcast.models.lateness import (
    backtest_lateness,
    predict_lateness,
    filter_labelled_deliveries,
)
from shelfcast.models.patterns import WEEKDAYS, cluster_profiles
from shelfcast.operators import estimates
from shelfcast.queries import estimates as queries
from shelfcast.queries.common_sql import IS_DEMAND, IS_LATE, LINES, daily_demand
from tests.support import (
    assert_same_rows,
    day,
    run_duckdb,
    make_df,
    line,
    order_lines,
    rows,
)

DELIVERIES = f"""(
    SELECT *, {IS_LATE} AS is_late, order_date >= DATE '2025-07-01' AS is_scored FROM {LINES}
    WHERE order_status = 'COMPLETE'
      AND days_for_shipping_real - days_for_shipment_scheduled IS NOT NULL)"""


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    lead_times_sql = """
        SELECT category_name, shipping_mode, list(days_for_shipping_real) FROM order_lines
        WHERE order_status = 'COMPLETE' AND category_name IS NOT NULL
          AND shipping_mode IS NOT NULL AND days_for_shipping_real IS NOT NULL GROUP BY ALL"""
    lead_times = {
        (category, mode): np.array(days)
        for category, mode, days in run_duckdb(data_dir, lead_times_sql).fetchall()
    }
    actual = rows(queries.lead_time_percentiles_approx(spark, data_dir))
    assert len(actual) == len(lead_times)
    for category, mode, count, *percentiles in actual:
        days = lead_times[category, mode]
        assert count == len(days)
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            assert value in days
            assert (days < value).sum() <= (quantile + 0.001) * count + 1
            assert (days <= value).sum() >= (quantile - 0.001) * count - 1


def test_distinct_counts_are_exact_within_sketch_capacity(spark, data_dir):
    expected_sql = f"""
        SELECT market, order_month, count(*), count(DISTINCT order_id), count(DISTINCT product_name)
        FROM {LINES} WHERE {IS_DEMAND} AND market IS NOT NULL AND order_month IS NOT NULL
        GROUP BY market, ROLLUP (order_month)"""
    actual = rows(queries.distinct_orders_approx(spark, data_dir))
    assert_same_rows(actual, run_duckdb(data_dir, expected_sql).fetchall())


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    lines_df = spark.range(120_000).selectExpr(
        "id AS order_id",
        "string(id % 50000) AS product_name",
        "'North' AS market",
        "'COMPLETE' AS order_status",
        "date_add(DATE '2024-01-01', int(id % 59)) AS order_date",
    )
    counts = set(rows(estimates.estimate_distinct_orders(lines_df).drop("line_count")))
    counts_with_duplicates_df = estimates.estimate_distinct_orders(
        lines_df.union(lines_df).repartition(3)
    ).drop("line_count")
    assert set(rows(counts_with_duplicates_df)) == counts
    (total,) = (row[2:] for row in counts if row[1] is None)
    assert total == pytest.approx((120_000, 50_000), rel=0.03)


def test_one_percent_sample_covers_most_of_date_range(spark, data_dir):
    dates_sql = (
        f"SELECT order_date FROM {LINES} WHERE order_date_dateorders IS NOT NULL"
    )
    dates = [ds for (ds,) in run_duckdb(data_dir, dates_sql).fetchall()]
    ((dated_count, sample_count, min_date, max_date),) = rows(
        queries.sampled_date_range(spark, data_dir)
    )
    assert dated_count == len(dates)
    assert abs(sample_count - dated_count / 100) <= dated_count**0.5 / 2 + 1
    assert {min_date, max_date} <= (set(dates) - {None} or {None})
    assert sum(not min_date <= ds <= max_date for ds in dates if ds) <= 1500


def test_lateness_model_scores_every_holdout_delivery(spark, data_dir):
    expected_sql = f"""
        SELECT order_item_id, order_date, shipping_mode, category_name, is_late, true
        FROM {DELIVERIES} WHERE is_scored"""
    actual = rows(queries.late_delivery_model(spark, data_dir))
    assert_same_rows(
        [(*r[:5], 0 <= r[5] <= 1) for r in actual],
        run_duckdb(data_dir, expected_sql).fetchall(),
    )

    if len(actual) >= 1000:
        baseline_brier_sql = f"""
            SELECT avg(pow(rate - is_late::INT, 2)) FILTER (is_scored)
            FROM (SELECT *, avg(is_late::INT) FILTER (NOT is_scored)
                                OVER (PARTITION BY shipping_mode) AS rate FROM {DELIVERIES})"""
        brier_score = np.mean(
            [(probability - is_late) ** 2 for *_, is_late, probability in actual]
        )
        assert (
            brier_score < 0.97 * run_duckdb(data_dir, baseline_brier_sql).fetchone()[0]
        )


def test_lateness_model_trains_only_on_lines_before_split_date(spark):
    train_lines = [
        line(site_id=n % 2, days_for_shipping_real=9 * (n % 2)) for n in range(200)
    ]
    holdout_lines = [
        line(day=9, site_id=site, days_for_shipping_real=days)
        for site in (0, 1, 77, None)
        for days in (0, 9)
    ]
    scored_df = backtest_lateness(
        order_lines(spark, *train_lines, *holdout_lines), day(9)
    )
    actual = set(rows(scored_df, "site_id", "late_probability"))
    probabilities = dict(actual)
    assert len(actual) == 4
    assert probabilities[0] < 0.2 < probabilities[None] < 0.8 < probabilities[1]


def test_lateness_model_converges_to_optimum_or_raises(spark):
    lines = [
        line(site_id=n % 7, days_for_shipping_real=n % 7 + n % 3) for n in range(300)
    ]
    deliveries_df = filter_labelled_deliveries(order_lines(spark, *lines))
    scored_df = predict_lateness(deliveries_df, deliveries_df)
    # At the optimum, site log-odds = shared log-odds + prior variance * the site's residual sum.
    sites = (
        scored_df.groupBy("site_id", "late_probability", "is_late").count().toPandas()
    )
    sites["error"] = sites["count"] * (sites.is_late - sites.late_probability)
    sites = sites.groupby("site_id").agg(
        chance=("late_probability", "max"), error=("error", "sum")
    )
    assert np.ptp(np.log(sites.chance / (1 - sites.chance)) - 0.25 * sites.error) < 0.02
    with pytest.raises(JobError, match="not converged after 2 passes"):
        predict_lateness(deliveries_df, deliveries_df, max_passes=2)


def test_normal_isf_matches_standard_library(spark):
    probabilities = [0.5, 0.3, 0.075, 0.0749, 1e-3, 1e-11, 1e-12, 1e-300]
    actual = rows(
        make_df(spark, "chance double", zip(probabilities)), normal_isf("chance")
    )
    expected = [-NormalDist().inv_cdf(probability) for probability in probabilities]
    assert [z_score for (z_score,) in actual] == pytest.approx(expected, rel=1e-14)


@pytest.mark.parametrize(
    "split_day, chances", [(date(2020, 1, 1), [None, None]), (day(1), [0])]
)
def test_lateness_model_handles_empty_or_single_class_training_set(
    spark, split_day, chances
):
    scored_df = backtest_lateness(order_lines(spark, line(), line(day=1)), split_day)
    assert [
        probability for (probability,) in rows(scored_df, "late_probability")
    ] == chances


def test_products_are_assigned_to_nearest_centroid(spark, data_dir):
    share_exprs = (
        f"coalesce(sum(y) FILTER (isodow(ds) = {n}), 0) / sum(y)" for n in range(1, 8)
    )
    profiles_sql = f"""
        SELECT product_name, {", ".join(share_exprs)} FROM {daily_demand("product_name")}
        GROUP BY product_name HAVING count(*) >= 60"""
    result_df = queries.demand_pattern_clusters(spark, data_dir)
    assert_same_rows(
        rows(result_df, "product_name", *WEEKDAYS),
        run_duckdb(data_dir, profiles_sql).fetchall(),
    )

    result_pdf = result_df.toPandas()
    if not result_pdf.empty:
        centroids = result_pdf.groupby("cluster_id")[list(WEEKDAYS)].mean()
        points = result_pdf[list(WEEKDAYS)].to_numpy()
        distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)
        assert list(centroids.index) == [1, 2, 3]
        assert list(distances.argmin(axis=1) + 1) == list(result_pdf.cluster_id)
        assert np.allclose(distances.min(axis=1), result_pdf.distance, atol=1e-3)


@pytest.mark.parametrize("sizes", [[5], [200, 1], [300, 1, 1]])
def test_cluster_count_matches_distinct_profile_count(spark, sizes):
    profiles = [
        tuple(np.eye(7)[index]) for index, size in enumerate(sizes) for _ in range(size)
    ]
    schema = ", ".join(f"{name} double" for name in WEEKDAYS)
    actual = set(
        rows(
            cluster_profiles(make_df(spark, schema, profiles)), "cluster_id", "distance"
        )
    )
    assert actual == {(index + 1, 0) for index in range(len(sizes))}
