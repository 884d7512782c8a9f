"""Test the ML models for holdout accuracy, target leakage and edge-case inputs."""

import math
import shutil
from datetime import date
from pathlib import Path

import duckdb
import numpy as np
import pytest

from starflow.expected_sql import build_statement
from starflow.learning.delay_risk import delay_risk_model
from starflow.learning.demand import daily_demand_forecast
from starflow.learning.fares import fare_model
from starflow.learning.segments import passenger_segments
from starflow.sources.table import Table
from tests.comparing import run_sql, collect_tuples


def collect_output_table(spark, output_dir: Path, table: str):
    return Table(spark, str(output_dir / table)).read().collect()


def copy_with_replaced_columns(
    data_dir: str, target_dir: Path, table: str, replace_sql: str
) -> str:
    """Copy a data directory, replace columns in one table, and return the new path."""
    shutil.copytree(data_dir, target_dir)
    relation = duckdb.sql(
        f"SELECT * REPLACE ({replace_sql}) FROM '{data_dir}/{table}.parquet'"
    )
    relation.write_parquet(str(target_dir / f"{table}.parquet"))
    return str(target_dir)


def test_delay_risk_meets_holdout_auc_threshold(spark, medium_data, tmp_path):
    scored = collect_tuples(delay_risk_model(spark, medium_data, str(tmp_path)))
    positive_scores, negative_scores = (
        np.array([p for _, label, p in scored if label is target])
        for target in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.62
    (metrics,) = collect_output_table(spark, tmp_path, "delay_model_quality")
    assert metrics.area_under_roc == pytest.approx(auc, abs=1e-3)
    assert abs(metrics.mean_probability - metrics.delayed_share) <= 0.06
    assert Path(metrics.model, "metadata").exists()


def test_delay_risk_has_no_target_leakage(spark, odd_data, tmp_path):
    relabel_sql = "if(departure_datetime LIKE '17/3/%', 'DELAYED', status) AS status"
    original, perturbed = (
        {
            row[0]: row[2]
            for row in collect_tuples(
                delay_risk_model(spark, data_dir, cutoff=date(2024, 3, 15))
            )
        }
        for data_dir in (
            odd_data,
            copy_with_replaced_columns(
                odd_data, tmp_path / "other", "flight_feed", relabel_sql
            ),
        )
    )
    assert original and all(0 <= probability <= 1 for probability in original.values())
    assert perturbed == pytest.approx(original, abs=1e-9)


def test_fare_model_outperforms_median_baseline(spark, medium_data, tmp_path):
    scored = collect_tuples(fare_model(spark, medium_data, str(tmp_path)))
    mae = np.mean(
        [abs(price - predicted) for _, price, predicted in scored if (price or 0) > 0]
    )
    (metrics,) = collect_output_table(spark, tmp_path, "fare_model_quality")
    assert metrics.mean_absolute_error == pytest.approx(mae)
    _, ((median,),) = run_sql(
        medium_data,
        "SELECT median(price_usd) FROM fact_flight JOIN dim_date ON departure_date_key = date_key"
        " WHERE calendar_date < '2023-10-01' AND price_usd > 0",
    )
    baseline_mae = np.mean(
        [abs(price - median) for _, price, _ in scored if (price or 0) > 0]
    )
    assert mae <= 0.55 * baseline_mae and metrics.baseline_error == pytest.approx(
        baseline_mae, rel=0.01
    )


def test_fare_model_has_no_target_leakage(spark, odd_data, tmp_path):
    holdout_filter = "departure_date_key BETWEEN 54 AND 66"
    perturbed_dir = copy_with_replaced_columns(
        odd_data,
        tmp_path / "other",
        "fact_flight",
        f"if({holdout_filter}, 9, price_usd) AS price_usd",
    )
    original, perturbed = (
        sorted(
            collect_tuples(
                fare_model(spark, data_dir, cutoff=date(2024, 2, 1)).drop("price_usd")
            )
        )
        for data_dir in (odd_data, perturbed_dir)
    )
    _, holdout_keys = run_sql(
        odd_data,
        f"SELECT DISTINCT fact_key FROM fact_flight WHERE {holdout_filter} ORDER BY 1",
    )
    assert [(key,) for key, fare in original if 0 <= fare < math.inf] == holdout_keys
    assert dict(perturbed) == pytest.approx(dict(original), rel=1e-9)


def test_segments_are_compact(spark, medium_data, tmp_path):
    rows = np.array(
        collect_tuples(passenger_segments(spark, medium_data, str(tmp_path)))
    )
    points = rows[:, 1:5] / rows[:, 1:5].std(axis=0)
    segments = rows[:, 5].astype(int) - 1
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    inertia = ((points - centroids[segments]) ** 2).sum()
    assert inertia <= 0.55 * ((points - points.mean(axis=0)) ** 2).sum()
    sizes = {
        row.segment: row.passengers
        for row in collect_output_table(spark, tmp_path, "segment_profiles")
    }
    assert sizes == dict(enumerate(np.bincount(segments), 1))


def test_segment_features(spark, odd_data):
    _, expected = run_sql(odd_data, build_statement("passenger_features"))
    features = collect_tuples(passenger_segments(spark, odd_data).drop("segment"))
    assert np.array(sorted(features)) == pytest.approx(np.array(sorted(expected)))


def test_forecast_outperforms_seasonal_naive_baseline(spark, medium_data, tmp_path):
    rows = collect_tuples(daily_demand_forecast(spark, medium_data, str(tmp_path)))
    rmse = math.sqrt(
        np.mean([(actual - forecast) ** 2 for *_, actual, forecast in rows])
    )
    (metrics,) = collect_output_table(spark, tmp_path, "demand_model_quality")
    assert metrics.root_mean_squared_error == pytest.approx(rmse)
    _, daily_counts = run_sql(medium_data, build_statement("daily_airline_tickets"))
    start = min(day for _, day, *_ in rows)
    last_week = {
        (airline, day.weekday()): n
        for airline, day, n in daily_counts
        if 0 < (start - day).days <= 7
    }
    baseline_residuals = [
        actual - last_week.get((airline, day.weekday()), 0)
        for airline, day, actual, _ in rows
    ]
    baseline_rmse = math.sqrt(np.mean(np.square(baseline_residuals)))
    assert rmse <= baseline_rmse and metrics.baseline_error == pytest.approx(
        baseline_rmse
    )


def test_forecast_has_no_target_leakage(spark, odd_data, tmp_path):
    start = date(2024, 2, 1)
    nullify_sql = (
        "if(departure_date_key BETWEEN 54 AND 66, NULL, airline_key) AS airline_key"
    )
    original, perturbed = (
        sorted(collect_tuples(daily_demand_forecast(spark, data_dir, start=start)))
        for data_dir in (
            odd_data,
            copy_with_replaced_columns(
                odd_data, tmp_path / "other", "fact_flight", nullify_sql
            ),
        )
    )
    _, daily_counts = run_sql(odd_data, build_statement("daily_airline_tickets"))
    assert len(original) == 28 * len(
        {airline for airline, day, _ in daily_counts if day < start}
    )
    assert [row[:3] for row in original if row[2]] == sorted(
        row for row in daily_counts if row[1] >= start
    )
    assert all(0 <= row[3] < math.inf for row in original)
    assert [row[3] for row in perturbed] == pytest.approx(
        [row[3] for row in original], rel=1e-12
    )
