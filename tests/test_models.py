"""Test models against brute-force reference implementations and held-out data."""

import random
import statistics
from dataclasses import asdict
from datetime import date, datetime, timedelta
from math import nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.definitions import expand_subqueries
from skyledger.models import (
    baseline,
    climate,
    humidity,
    index,
    next_day,
    next_hour_rain,
    outliers,
    queries,
)
from skyledger.models.queries import HOURLY_TEST_FROM
from skyledger.models.store import ModelStore
from skyledger.operators.regression import fit_linear
from skyledger.readings import deduplicate_readings
from skyledger.sources.inputs import read_input_table, read_input_tables
from skyledger.sources.journal import Journal
from skyledger.sources.tables import Table
from skyledger.weather import CITY_SCHEMA, SILVER_SCHEMA
from tests.support import assert_rows, at_hour, run_sql, collect_sorted_tuples

NEW_YEAR = date(2024, 1, 1)
USABLE_DAYS_SQL = "SELECT * FROM serving_daily WHERE avg_temp_c BETWEEN -90 AND 60"
CLIMATE_SCHEMA = "city STRING, " + ", ".join(
    f"{name} DOUBLE" for name in climate.FEATURES
)


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> ModelStore:
    return ModelStore(spark, str(tmp_path / "model"))


def reference_sigma_clip(values: list[float]) -> tuple:
    retained, iterations = values, 0
    while True:
        mean, stddev = statistics.fmean(retained), statistics.pstdev(retained)
        inliers = [
            value for value in retained if abs(value - mean) <= 3 * stddev + 1e-9
        ]
        if len(inliers) == len(retained):
            return len(retained), len(values) - len(retained), iterations, mean, stddev
        retained, iterations = inliers, iterations + 1


def test_baselines_match_reference_sigma_clipping(spark, folder):
    finite_readings_sql = "FROM $distinct_silver WHERE isfinite(temperature_c)"
    cities = run_sql(
        expand_subqueries(
            f"SELECT city, list(temperature_c) {finite_readings_sql} GROUP BY city"
        ),
        folder,
    )
    expected = [
        (city, *reference_sigma_clip(values))
        for city, values in collect_sorted_tuples(cities)
    ]
    assert_rows(queries.robust_city_baseline(spark, folder), expected)


def test_sigma_clipping_converges_independently_per_city(frame):
    rng = random.Random(8)
    cities = {
        "wide": [rng.random() for _ in range(60)] + [30.0, -900.0],
        "wide and clean": [float(value) for value in range(20)],
        "narrow": [0.1] * 30 + [50.0],
        "single": [7.0],
    }
    rows = [
        (city, at_hour(hour), value, None, None, None, None)
        for city, values in cities.items()
        for hour, value in enumerate(values)
    ]
    baselines_df = baseline.compute_sigma_clipped_baselines(frame(rows, SILVER_SCHEMA))
    assert_rows(
        baselines_df,
        [(city, *reference_sigma_clip(values)) for city, values in cities.items()],
    )


def test_seasonal_curves_match_least_squares(spark, folder):
    expected = []
    for city, days in run_sql(USABLE_DAYS_SQL, folder).to_pandas().groupby("city"):
        if len(days) >= 180:
            angle = (
                2 * np.pi * days.obs_date.to_numpy("datetime64[D]").astype(int) / 365.25
            )
            design = np.column_stack([np.ones(len(days)), np.cos(angle), np.sin(angle)])
            coefficients, [residual_sum_squares], *_ = np.linalg.lstsq(
                design, days.avg_temp_c
            )
            expected.append(
                (
                    city,
                    len(days),
                    *coefficients,
                    np.sqrt(residual_sum_squares / len(days)),
                )
            )
    assert expected
    assert_rows(queries.city_seasonal_model(spark, folder), expected, tolerance=1e-8)


def index_by_least_squares(rows: list[tuple]) -> list[tuple]:
    """Compute the index for one connected component of cities using the full design matrix."""
    cities, days = (sorted({row[i] for row in rows}) for i in (0, 1))
    column_indices = {name: i for i, name in enumerate(days + cities)}
    design = np.zeros((len(rows) + 1, len(column_indices)))
    for row_index, (city, day, _) in enumerate(rows):
        design[row_index, [column_indices[city], column_indices[day]]] = 1
    design[-1, len(days) :] = 1
    solution = np.linalg.solve(
        design.T @ design, design.T @ [*(row[2] for row in rows), 0]
    )
    return list(zip(days, solution.tolist(), strict=False))


def test_index_matches_least_squares(spark, folder):
    rows = collect_sorted_tuples(
        run_sql(USABLE_DAYS_SQL, folder).select(["city", "obs_date", "avg_temp_c"])
    )
    actual_df = queries.network_temperature_index(spark, folder)
    assert_rows(
        actual_df.select("obs_date", "index_c"),
        index_by_least_squares(rows),
        tolerance=1e-6,
    )
    means_sql = f"SELECT obs_date, count(*), avg(avg_temp_c) FROM ({USABLE_DAYS_SQL}) GROUP BY obs_date"
    assert_rows(
        actual_df.drop("index_c"), collect_sorted_tuples(run_sql(means_sql, folder))
    )


def test_index_fits_each_connected_component_separately(frame):
    rng = random.Random(9)

    def make_history(city: str, *days: int) -> list[tuple]:
        return [(city, NEW_YEAR + timedelta(day), rng.uniform(-20, 30)) for day in days]

    chain = (
        make_history("a", 0, 2)
        + make_history("b", 2, 4)
        + make_history("c", 4, 6)
        + make_history("d", 6)
    )
    interleaved = make_history("e", 1, 3, 5) + make_history("f", 3)
    isolated = make_history("g", 9)
    serving_df = frame(
        chain + interleaved + isolated, "city STRING, obs_date DATE, avg_temp_c DOUBLE"
    )
    expected = [
        day
        for rows in (chain, interleaved, isolated)
        for day in index_by_least_squares(rows)
    ]
    actual_df = index.compute_temperature_index(serving_df).select(
        "obs_date", "index_c"
    )
    assert_rows(actual_df, expected, tolerance=1e-6)


def test_climate_groups_assign_cities_to_nearest_centroid(spark, folder):
    cities = (
        queries.climate_groups(spark, folder).toPandas().set_index("city").sort_index()
    )
    features = cities.drop(columns="group_no")
    expected_sql = """
        SELECT city, avg(avg_temp_c), avg(max_temp_c - min_temp_c), avg(avg_humidity_pct),
               avg(total_precip_mm)
        FROM serving_daily
        WHERE isfinite(COLUMNS('^(avg|min|max|total)_'))
        GROUP BY city
        HAVING count(*) >= 14"""
    assert_rows(run_sql(expected_sql, folder), features.itertuples())
    scaled_features = (features - features.mean()) / features.std(ddof=0).replace(0, 1)
    centroids = scaled_features.groupby(cities.group_no).mean()
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4]
    assert np.mean(distances.argmin(axis=1) + 1 == cities.group_no) >= 0.98


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_identical_climates_share_a_cluster_and_no_cluster_is_empty(
    spark, frame, tmp_path, distinct
):
    precip_values = [0.0] * 200 + [float(i**3) for i in range(distinct)]
    rows = [(str(i), 5.0, 0.1, 50.0, precip) for i, precip in enumerate(precip_values)]
    climates_df = frame(rows, CLIMATE_SCHEMA)
    journal = Journal(spark, str(tmp_path))
    journal.add(asdict(climate.fit_climate_clusters(climates_df)))
    assigned_df = climate.ClimateModel(**journal.read()).assign(climates_df)
    groups = collect_sorted_tuples(
        assigned_df.select("group_no", "mean_precip_mm").distinct()
    )
    assert [group_no for group_no, _ in groups] == list(range(1, distinct + 1))


def test_linear_fit_recovers_weights_with_a_constant_feature(spark):
    training_df = spark.range(100).selectExpr(
        "id % 7 AS a", "id % 10 AS b", "1 AS constant"
    )
    model = fit_linear(
        training_df, training_df.columns, "3 * a - 2 * b + 5", default=0.0
    )
    assert model.weights == pytest.approx({"a": 3, "b": -2, "constant": 0}, abs=0.01)
    assert model.intercept == pytest.approx(5, abs=0.01)


@pytest.mark.parametrize(
    ("model", "table", "test_from", "error_share"),
    [
        (next_day, "serving_daily", NEW_YEAR, 0.95),
        (next_hour_rain, "silver_readings", HOURLY_TEST_FROM, 0.5),
        (humidity, "silver_readings", HOURLY_TEST_FROM, 0.5),
    ],
    ids=["temperature", "rain", "humidity"],
)
def test_models_beat_their_baselines(
    spark, data_dir, store, model, table, test_from, error_share
):
    model.backtest(read_input_table(spark, data_dir, table), test_from, store)
    metrics = store.errors()
    assert min(metrics["held_out_rows"], store.model().cases) > 2000
    assert metrics["model_mse"] < error_share * metrics["baseline_mse"]


def test_temperature_forecasts_cover_all_eligible_rows_without_lookahead(
    spark, odd_dir, store
):
    serving_df = read_input_table(spark, odd_dir, "serving_daily")
    forecasts_df = next_day.backtest(serving_df, NEW_YEAR, store)
    expected_sql = f"""
        SELECT today.city, today.obs_date, today.avg_temp_c, previous.avg_temp_c AS previous_c
        FROM ({USABLE_DAYS_SQL}) AS today JOIN ({USABLE_DAYS_SQL}) AS previous
            ON today.city = previous.city AND today.obs_date = previous.obs_date + 1
        WHERE today.obs_date >= '{NEW_YEAR}'"""
    assert_rows(
        forecasts_df.drop("predicted_c"),
        collect_sorted_tuples(run_sql(expected_sql, odd_dir)),
    )

    perturbed_df = serving_df.withColumn(
        "avg_temp_c", F.expr("avg_temp_c + int(obs_date >= '2024-01-05')")
    )
    before_df, after_df = (
        df.where("obs_date <= '2024-01-05'").select("city", "obs_date", "predicted_c")
        for df in (forecasts_df, next_day.backtest(perturbed_df, NEW_YEAR, store))
    )
    assert_rows(after_df, collect_sorted_tuples(before_df))


def test_next_day_forecast_reverts_towards_recent_mean(frame):
    rng, temperatures = random.Random(10), [10.0]
    for _ in range(500):
        temperatures.append(5 + temperatures[-1] / 2 + rng.gauss(0, 1))
    values = [*temperatures, 20.0, None]
    rows = [("A", NEW_YEAR + timedelta(day), value) for day, value in enumerate(values)]
    serving_df = frame(rows, "city STRING, obs_date DATE, avg_temp_c DOUBLE")
    [forecast] = next_day.forecast_tomorrow(serving_df).collect()
    assert (forecast.obs_date, forecast.previous_c) == (rows[-1][1], 20.0)
    assert forecast.predicted_c == pytest.approx(15, abs=1)


def test_rain_probabilities_cover_all_eligible_rows_without_lookahead(
    spark, odd_dir, store
):
    silver_df = read_input_table(spark, odd_dir, "silver_readings")
    probabilities_df = next_hour_rain.backtest(silver_df, HOURLY_TEST_FROM, store)
    expected_sql = f"""
        WITH gauged AS (
            FROM $distinct_silver WHERE isfinite(precipitation_mm) AND precipitation_mm >= 0)
        SELECT a.city, a.obs_time, b.precipitation_mm > 0
        FROM gauged AS a JOIN gauged AS b
            ON a.city = b.city AND b.obs_time = a.obs_time + INTERVAL 1 HOUR
        WHERE a.obs_time >= '{HOURLY_TEST_FROM}'"""
    valid_df = probabilities_df.where("probability BETWEEN 0 AND 1").drop("probability")
    assert_rows(
        valid_df,
        collect_sorted_tuples(run_sql(expand_subqueries(expected_sql), odd_dir)),
    )

    original_model = store.model()
    training_df = silver_df.where(f"obs_time < '{HOURLY_TEST_FROM}'")
    next_hour_rain.backtest(training_df, HOURLY_TEST_FROM, store)
    assert store.model().cases == original_model.cases
    assert store.model().weights == pytest.approx(original_model.weights)


def test_humidity_estimates_cover_all_held_out_readings_without_target_leakage(
    spark, odd_dir, store
):
    silver_df = read_input_table(spark, odd_dir, "silver_readings")
    estimates_df = humidity.backtest(silver_df, HOURLY_TEST_FROM, store)
    is_held_out = f"obs_time >= '{HOURLY_TEST_FROM}'"
    expected_sql = f"""
        SELECT city, obs_time, if(humidity_pct BETWEEN 0 AND 100, humidity_pct, NULL)
        FROM $distinct_silver WHERE {is_held_out}"""
    valid_df = estimates_df.where(
        "estimated_pct BETWEEN 0 AND 100 AND filled_pct = coalesce(observed_pct, estimated_pct)"
    )
    assert_rows(
        valid_df.drop("estimated_pct", "filled_pct"),
        collect_sorted_tuples(run_sql(expand_subqueries(expected_sql), odd_dir)),
    )

    masked_humidity = F.expr(f"IF({is_held_out}, NULL, humidity_pct)")
    masked_df = deduplicate_readings(silver_df).withColumn(
        "humidity_pct", masked_humidity
    )
    assert_rows(
        humidity.backtest(masked_df, HOURLY_TEST_FROM, store).drop(
            "observed_pct", "filled_pct"
        ),
        collect_sorted_tuples(estimates_df.drop("observed_pct", "filled_pct")),
    )


def test_models_fall_back_to_defaults_without_training_data(spark, odd_dir, store):
    serving_df, silver_df = read_input_tables(
        spark, odd_dir, "serving_daily", "silver_readings"
    )
    early_cutoff = datetime(2000, 1, 1)
    forecasts_df = next_day.backtest(serving_df, early_cutoff.date(), store)
    predictions_by_default = {
        0.0: forecasts_df.selectExpr("predicted_c - previous_c"),
        0.5: next_hour_rain.backtest(silver_df, early_cutoff, store).select(
            "probability"
        ),
        50.0: humidity.backtest(silver_df, early_cutoff, store).select("estimated_pct"),
    }
    for default, predictions_df in predictions_by_default.items():
        assert_rows(predictions_df.distinct(), [(default,)])


def test_scores_flag_multivariate_outliers_and_invalid_values(spark, frame, tmp_path):
    rng = random.Random(11)

    def make_normal_row(city: str, hour: int, mean_temp: float) -> tuple:
        temp_offset = 8 * np.cos(2 * np.pi * hour / 24) + rng.gauss(0, 1)
        measures = (
            mean_temp + temp_offset,
            60 - 3 * temp_offset + rng.gauss(0, 2),
            0.0,
            rng.uniform(8, 12),
        )
        return city, at_hour(hour), *measures, None

    mean_temps = {"warm": 25, "cold": -10}
    normal_rows = [
        make_normal_row(city, hour, mean_temp)
        for city, mean_temp in mean_temps.items()
        for hour in range(480)
    ]
    normal_rows += [
        make_normal_row("newcomer", 0, 25),
        ("cold", at_hour(480), None, None, None, None, None),
    ]
    # Synthetic anomalies, each paired with the measure that should be flagged.
    anomalies = [
        (("cold", at_hour(504), 33.0, 36.0, 0.0, 10.0, None), "temperature_c"),
        (("warm", at_hour(492), 33.0, 84.0, 0.0, 10.0, None), "temperature_c"),
        (("warm", at_hour(504), 33.0, 90.0, 0.0, 10.0, None), "humidity_pct"),
        (("warm", at_hour(528), 33.0, 36.0, -0.1, 10.0, None), "precipitation_mm"),
        (("warm", at_hour(552), 33.0, 36.0, 0.0, nan, None), "wind_speed_kmh"),
        (("warm", at_hour(576), 33.0, 36.0, 0.0, -0.1, None), "wind_speed_kmh"),
        (("newcomer", at_hour(24), 33.0, 36.0, 0.0, 70.0, None), "wind_speed_kmh"),
    ]
    silver_df = frame(normal_rows + [row for row, _ in anomalies], SILVER_SCHEMA)
    cities_df = frame([("warm", 1.0, 1.0), ("newcomer", 2.0, 2.0)], CITY_SCHEMA)
    norms_table = Table(spark, str(tmp_path), outliers.NORMS_SCHEMA)
    scored_df = outliers.score_readings(silver_df, cities_df, norms_table)
    assert (
        scored_df.where("score >= 0 AND NOT isnan(score)").count() == silver_df.count()
    )
    assert_rows(
        scored_df.where("unusual").select("city", "obs_time", "odd_measure"),
        [(*row[:2], flagged_measure) for row, flagged_measure in anomalies],
    )
