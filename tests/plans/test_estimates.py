"""Tests for approximate jobs, validating sketches against exact results and models against held-out hours."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skerry.definitions import expand
from skerry.plans import air, linked, traffic
from skerry.sources.tables import read_table
from tests.support import assert_same_table, at, read_report, rows, run_sql, sample_dir

parametrize_scales = pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])


def run_exact_query(query, scale):
    return run_sql(expand(query), sample_dir(scale))


def error_ratio(output_dir, report_name):
    [(model_mae, baseline_mae)] = read_report(
        output_dir, report_name, "model_mae", "baseline_mae"
    )
    return float(model_mae) / float(baseline_mae)


def test_approx_percentiles_are_within_rank_error(spark):
    query = """
        SELECT component, year(timezone('UTC', time)), list(value ORDER BY value) FROM air_hours
        WHERE component IS NOT NULL AND time IS NOT NULL AND isfinite(value) AND value >= 0 GROUP BY ALL ORDER BY 1, 2
    """
    groups = [
        tuple(group.values()) for group in run_exact_query(query, "sf0.1").to_pylist()
    ]
    estimates = rows(air.air_percentiles_approx(spark, sample_dir("sf0.1")))
    for (*key, values), (component, year, count, *percentiles) in zip(
        groups, estimates, strict=True
    ):
        assert [component, year, count] == [*key, len(values)]
        for quantile, estimate in zip([0.5, 0.9, 0.98, 0.99], percentiles, strict=True):
            min_rank = values.index(estimate) + 1
            tolerance = 0.001 * count + 1
            assert (
                min_rank - tolerance
                <= quantile * count
                <= min_rank + values.count(estimate) - 1 + tolerance
            )


def test_approx_distinct_counts_are_within_five_percent(spark):
    query = """
        SELECT period, count(*), count(DISTINCT id), count(DISTINCT (id, time))
        FROM (SELECT *, unnest([month, month[:4], 'all']) AS period
              FROM (SELECT *, strftime(timezone('UTC', time), '%Y-%m') AS month FROM traffic_hours))
        WHERE time IS NOT NULL GROUP BY ALL ORDER BY 1
    """
    exact_rows = [
        tuple(record.values()) for record in run_exact_query(query, "sf0.1").to_pylist()
    ]
    expected = [
        (*row[:2], *(pytest.approx(count, rel=0.05, abs=2) for count in row[2:]))
        for row in exact_rows
    ]
    assert (
        rows(traffic.traffic_distinct_hours_approx(spark, sample_dir("sf0.1")))
        == expected
    )


@parametrize_scales
def test_clusters_are_compact_and_distances_are_exact(spark, scale, out):
    query = """
        SELECT id, list(mean ORDER BY slot) AS means
        FROM (SELECT id, hour(clock) + 24 * (isodow(clock) > 5)::INT AS slot, avg(volume) AS mean
              FROM {{counted_traffic_hours}} WHERE is_full GROUP BY ALL)
        GROUP BY id HAVING count(*) = 48 AND sum(mean) > 0 ORDER BY id
    """
    stations = run_exact_query(query, scale)
    profiles = np.array(stations["means"].to_pylist())
    profiles /= profiles.sum(axis=1, keepdims=True)
    ids, clusters, distances = map(
        np.array,
        zip(*rows(traffic.traffic_profile_clusters(spark, sample_dir(scale), out))),
    )
    assert list(ids) == stations["id"].to_pylist()
    assert set(clusters) == set(range(min(4, len(ids))))

    centroids = np.array(
        [
            profiles[clusters == cluster_id].mean(axis=0)
            for cluster_id in range(clusters.max() + 1)
        ]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        [
            centroid
            for _, centroid in rows(
                spark.read.parquet(f"{out}/cluster_profiles.parquet")
            )
        ],
        centroids,
    )
    np.testing.assert_allclose(
        distances, centroid_distances[np.arange(len(ids)), clusters], atol=1e-12
    )
    assert np.mean(centroid_distances.argmin(axis=1) == clusters) >= 0.95
    assert np.sum(distances**2) <= 0.5 * np.sum((profiles - profiles.mean(axis=0)) ** 2)


@parametrize_scales
def test_imputation_error_is_at_most_half_of_station_mean_baseline(spark, scale, out):
    query = """
        SELECT id, time, CASE WHEN NOT is_full THEN 'gap' WHEN day(time) IN (10, 20, 30) THEN 'test' END AS role,
               if(is_full, volume, NULL) AS volume, avg(volume) FILTER (role IS NULL) OVER (PARTITION BY id) AS baseline
        FROM {{counted_traffic_hours}}
        QUALIFY role IS NOT NULL AND count(*) FILTER (role IS NULL) OVER (PARTITION BY id) >= 168
    """
    expected = run_exact_query(query, scale)
    result_df = traffic.traffic_volume_imputation(spark, sample_dir(scale), out)
    assert_same_table(result_df.drop("predicted"), expected.drop_columns("baseline"))
    result_pdf = result_df.toArrow().to_pandas()
    baseline_pdf = expected.to_pandas()
    mae_ratio = (result_pdf.predicted - result_pdf.volume).abs().sum() / (
        baseline_pdf.baseline - baseline_pdf.volume
    ).abs().sum()
    assert result_pdf.predicted.between(0, np.inf, inclusive="left").all()
    assert mae_ratio <= 0.5 and error_ratio(
        out, "traffic_volume_errors"
    ) == pytest.approx(mae_ratio)


def test_held_out_volumes_do_not_leak_into_imputation(spark, landing):
    data_dir = sample_dir("sf0.001")
    query = "SELECT * REPLACE (volume * if(day(timezone('UTC', time)) % 10 = 0, 7, 1) AS volume) FROM traffic_hours"
    landing.add("traffic_hours", run_sql(query, data_dir))
    before_df, after_df = (
        traffic.traffic_volume_imputation(spark, input_dir).drop("volume")
        for input_dir in (data_dir, landing.dir)
    )
    assert_same_table(before_df, after_df)


@parametrize_scales
def test_no2_predictions_outperform_station_mean_baseline(spark, scale, out):
    query = """
        SELECT id, time, value AS observed, avg(value) FILTER (year(time) < 2024) OVER (PARTITION BY id) AS baseline
        FROM {{air_hourly_values}} WHERE component = 'NO2'
        QUALIFY year(time) >= 2024 AND count(*) FILTER (year(time) < 2024) OVER (PARTITION BY id) >= 168
    """
    result_df = linked.no2_hourly_prediction(spark, sample_dir(scale), out)
    assert_same_table(result_df.drop("predicted"), run_exact_query(query, scale))
    result_pdf = result_df.toArrow().to_pandas()
    mae_ratio = (result_pdf.predicted - result_pdf.observed).abs().sum() / (
        result_pdf.baseline - result_pdf.observed
    ).abs().sum()
    assert result_pdf.predicted.between(0, np.inf, inclusive="left").all()
    assert mae_ratio <= 0.75 and error_ratio(
        out, "no2_prediction_errors"
    ) == pytest.approx(mae_ratio)


def test_reading_affects_predictions_only_at_three_hour_lag_and_traffic_is_optional(
    spark, landing
):
    landing.add(
        "air_hours", read_table(spark, sample_dir("sf0.001"), "air_hours").toArrow()
    )
    reading_time = at("2024-06-01")
    [(station_id,)] = rows(
        linked.no2_hourly_prediction(spark, landing.dir).agg(F.min("id"))
    )
    landing.add(
        "air_hours",
        [
            (station_id, 2024, "NO2", at("2024-06-01", hour), 20.0, True)
            for hour in range(4)
        ],
    )
    before_df = linked.no2_hourly_prediction(spark, landing.dir)
    landing.add("air_hours", [(station_id, 2024, "NO2", reading_time, 60.0, True)])
    after_df = linked.no2_hourly_prediction(spark, landing.dir)
    pairs = zip(
        *(rows(df, "id", "time", "predicted") for df in (before_df, after_df)),
        strict=True,
    )
    assert [old[1] for old, new in pairs if old[2] != pytest.approx(new[2])] == [
        at("2024-06-01", 3)
    ]
