"""Test models against exact fits and holdout data, and sketches against their error bounds."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from skyledger.plans.gold.tables import median_arrival_delay_approx
from skyledger.plans.models.forecast import airport_departure_forecast
from skyledger.plans.models.patterns import (
    airport_profile_clusters,
    delay_recovery_fit,
    unusual_flight_detection,
)
from skyledger.plans.models.predictions import (
    air_time_model,
    arrival_delay_classifier,
    cancellation_risk_model,
)
from skyledger.plans.reports.airports import (
    airport_delay_quantiles_approx,
    distinct_aircraft_approx,
)
from skyledger.schemas import FLIGHT_KEY
from tests.support import (
    add_rows,
    assert_same_rows,
    day,
    flight,
    run_sql,
    read_sample_rows,
    to_sorted_tuples,
)

KEY_COLUMNS_SQL = ", ".join(FLIGHT_KEY)
TEST_PERIOD_FILTER = "flightdate >= '2022-07-01'"
ARRIVED_FILTER = "arrivaldelaygroups IS NOT NULL AND cancelled IS DISTINCT FROM 1"
VALID_AIRTIME_DISTANCE_FILTER = "airtime > 0 AND distance > 0"

# Queries for the rows each model should score, with their ground-truth labels.
SCORED_ROWS_SQL = {
    arrival_delay_classifier: f"SELECT {KEY_COLUMNS_SQL}, arrivaldelaygroups > 0 FROM flights WHERE {TEST_PERIOD_FILTER} AND {ARRIVED_FILTER}",
    cancellation_risk_model: f"SELECT {KEY_COLUMNS_SQL}, (cancelled = 1) IS TRUE FROM flights WHERE {TEST_PERIOD_FILTER}",
    air_time_model: f"SELECT {KEY_COLUMNS_SQL}, airtime FROM flights WHERE {TEST_PERIOD_FILTER} AND {VALID_AIRTIME_DISTANCE_FILTER}",
}


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def query_scalar(sql: str, data_dir: str):
    return run_sql(sql, data_dir)[0][0].as_py()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def copy_with_replaced_outcomes(data_dir: str, folder, since: str, **outcomes) -> str:
    """Copy the flights and airports tables, replacing positive outcome values for flights on or after `since`."""
    rows = read_sample_rows(data_dir, "flights")
    for row in rows:
        if row["flightdate"] and row["flightdate"] >= day(since):
            row.update(
                {
                    name: value
                    for name, value in outcomes.items()
                    if (row[name] or 0) > 0
                }
            )
    return add_rows(
        folder, flights=rows, airports=read_sample_rows(data_dir, "airports")
    )


def test_arrival_delay_classifier_beats_random_baseline(spark, sample):
    scored = to_pandas(arrival_delay_classifier(spark, sample))
    train_delay_rate = query_scalar(
        f"SELECT avg((arrivaldelaygroups > 0)::int) FROM flights WHERE NOT {TEST_PERIOD_FILTER} AND {ARRIVED_FILTER}",
        sample,
    )
    assert area_under_roc(scored.is_arrival_delayed, scored.delay_probability) > 0.6
    assert scored.delay_probability.mean() == pytest.approx(train_delay_rate, abs=0.02)


def test_cancellation_model_beats_random_baseline(spark, sample):
    scored = to_pandas(cancellation_risk_model(spark, sample))
    assert area_under_roc(scored.is_cancelled, scored.cancellation_probability) > 0.55
    assert scored.cancellation_probability.mean() == pytest.approx(
        scored.is_cancelled.mean(), abs=0.01
    )


@pytest.mark.parametrize(
    "bound", [{}, {"max_per_outcome": 600}], ids=["all rows", "sampled"]
)
def test_cancellation_model_beats_schedule_baseline_on_storm_data(spark, inbox, bound):
    # Simulate random six-day storms at each airport, so the schedule alone has almost no predictive power.
    rng, rows = np.random.default_rng(0), []
    for airport in map(str, range(6)):
        for day_offset, is_stormy in enumerate(np.repeat(rng.random(45) < 0.15, 6)):
            date = day("2022-01-01") + dt.timedelta(day_offset)
            cancelled = rng.random(8) < (0.5 if is_stormy else 0.01)
            rows += [
                flight(flightdate=date, origin=airport, cancelled=float(is_cancelled))
                for is_cancelled in cancelled
            ]
    scored = to_pandas(
        cancellation_risk_model(spark, add_rows(inbox, flights=rows), **bound)
    )
    train_flights = pd.DataFrame(rows).loc[
        lambda flights: flights.flightdate < day("2022-07-01")
    ]
    baseline_auc = area_under_roc(
        scored.is_cancelled,
        scored.origin.map(train_flights.groupby("origin").cancelled.mean()),
    )
    assert area_under_roc(scored.is_cancelled, scored.cancellation_probability) > max(
        0.8, baseline_auc + 0.2
    )
    assert scored.cancellation_probability.mean() == pytest.approx(
        scored.is_cancelled.mean(), abs=0.03
    )


def test_air_time_model_handles_non_finite_coordinates(spark, inbox):
    latitudes = {"AAA": math.nan, "BBB": 40.0, "CCC": math.inf}
    airports = [
        {"iata": code, "country": "US", "lat": lat, "lon": -90.0}
        for code, lat in latitudes.items()
    ]
    dates = (day("2021-03-01"), day("2022-08-01"))
    flights = [
        flight(flightdate=date, origin=origin, airtime=60.0)
        for date in dates
        for origin in ("AAA", "CCC")
    ]
    scored = to_pandas(
        air_time_model(spark, add_rows(inbox, flights=flights, airports=airports))
    )
    assert scored.predicted_airtime.tolist() == pytest.approx([60, 60])


def test_air_time_model_beats_mean_baseline(spark, sample):
    scored = to_pandas(air_time_model(spark, sample))
    train_mean = query_scalar(
        f"SELECT avg(airtime) FROM flights WHERE NOT {TEST_PERIOD_FILTER} AND {VALID_AIRTIME_DISTANCE_FILTER}",
        sample,
    )
    assert (scored.airtime - scored.predicted_airtime).abs().mean() < 0.15 * (
        scored.airtime - train_mean
    ).abs().mean()


@pytest.mark.parametrize(
    ("model", "since", "outcomes", "highest"),
    [
        (
            arrival_delay_classifier,
            "2022-07-01",
            {"arrivaldelaygroups": 0, "depdelay": 1.0},
            1,
        ),
        (
            cancellation_risk_model,
            "2023-01-01",
            {"cancelled": 0.0, "depdel15": 0.0, "weatherdelay": 0.0},
            1,
        ),
        (
            air_time_model,
            "2022-07-01",
            {"airtime": 999.0, "crselapsedtime": 999.0, "crsarrtime": 1},
            math.inf,
        ),
    ],
)
def test_models_score_all_holdout_flights_without_target_leakage(
    spark, awkward, inbox, model, since, outcomes, highest
):
    scored = model(spark, awkward).toArrow()
    label_column, prediction_column = scored.column_names[-2:]
    assert_same_rows(
        scored.drop(prediction_column), run_sql(SCORED_ROWS_SQL[model], awkward)
    )
    assert all(0 < value < highest for value in scored[prediction_column].to_pylist())
    rescored = model(
        spark, copy_with_replaced_outcomes(awkward, inbox, since, **outcomes)
    )
    assert_same_rows(rescored.drop(label_column), scored.drop(label_column))


@pytest.mark.parametrize(
    "history",
    [[], [flight(airtime=60.0, arrivaldelaygroups=0)]],
    ids=["none", "one flight"],
)
@pytest.mark.parametrize("model", SCORED_ROWS_SQL)
def test_models_predict_with_little_or_no_training_data(spark, inbox, model, history):
    holdout_flight = flight(
        flightdate=day("2022-08-01"),
        airtime=70.0,
        arrivaldelaygroups=1,
        origin=None,
        crsdeptime=None,
    )
    (row,) = model(
        spark, add_rows(inbox, flights=[*history, holdout_flight], airports=[])
    ).collect()
    assert 0 < row[-1] < 100


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    forecast = to_pandas(airport_departure_forecast(spark, sample))
    squared_errors = (
        forecast[["forecast_departures", "naive_departures"]]
        .sub(forecast.actual_departures, axis=0)
        .pow(2)
        .sum()
    )
    assert squared_errors.forecast_departures < 0.85 * squared_errors.naive_departures


def test_forecast_covers_full_horizon_without_data_leakage(spark, awkward, inbox):
    daily_count_sql = "SELECT count(*) FROM flights WHERE upper(origin) = code AND flightdate = DATE '2022-12-04' +"
    counts_sql = f"""
        SELECT code, DATE '2022-12-04' + n, ({daily_count_sql} n), ({daily_count_sql} n % 7 - 7)
        FROM (SELECT DISTINCT upper(origin) code, unnest(range(28))::int n FROM flights WHERE flightdate < '2022-12-04')
        WHERE code IS NOT NULL
    """
    forecast = airport_departure_forecast(spark, awkward)
    assert_same_rows(forecast.drop("forecast_departures"), run_sql(counts_sql, awkward))
    assert to_pandas(forecast).forecast_departures.between(0, 100).all()

    history_dir = add_rows(
        inbox,
        flights=run_sql(
            "FROM flights WHERE flightdate < '2022-12-04'", awkward
        ).to_pylist(),
    )
    history_only_forecast = airport_departure_forecast(spark, history_dir)
    assert_same_rows(
        history_only_forecast.drop("actual_departures"),
        forecast.drop("actual_departures"),
    )


def test_delay_recovery_matches_ordinary_least_squares(spark, data):
    observations_sql = """
        SELECT upper(iata_code_reporting_airline) AS code, list([1, depdelay, taxiout, distance]), list(arrdelay)
        FROM flights WHERE code IS NOT NULL AND arrdelay + depdelay + taxiout + distance IS NOT NULL
        GROUP BY code HAVING count(*) >= 30
    """
    expected = []
    for code, predictors, delays in to_sorted_tuples(run_sql(observations_sql, data)):
        coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
            predictors, delays, rcond=None
        )
        expected.append(
            (
                code,
                len(delays),
                *coefficients,
                math.sqrt(residual_sum_squares / len(delays)),
            )
        )
    assert_same_rows(delay_recovery_fit(spark, data), expected)


def test_delay_recovery_is_null_without_a_unique_fit(spark, inbox):
    distance_fns = {
        "CONSTANT": lambda n: 345.1,
        "COLLINEAR": lambda n: 0.3 * n + 7,
        "EXACT": lambda n: n * n,
    }
    for batch in (range(49), range(49, 72), range(72, 83)):
        rows = [
            flight(
                iata_code_reporting_airline=code,
                depdelay=n,
                taxiout=n % 7,
                distance=distance_fn(n),
                arrdelay=2 * n + 3,
            )
            for code, distance_fn in distance_fns.items()
            for n in batch
        ]
        data_dir = add_rows(inbox, flights=rows)
    expected = [
        ("CONSTANT", 83, *[None] * 5),
        ("COLLINEAR", 83, *[None] * 5),
        ("EXACT", 83, 3.0, 2.0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(delay_recovery_fit(spark, data_dir), expected)


def test_airport_clustering_converges_with_low_inertia(spark, sample):
    profiles_sql = """
        SELECT upper(origin) AS code, count(*), avg(if(cancelled = 1, 1, 0)), avg(if(depdel15 = 1, 1, 0)),
            avg(distance), avg(taxiout)
        FROM flights WHERE code IS NOT NULL GROUP BY code HAVING count(*) >= 10 AND count(distance) * count(taxiout) > 0
    """
    result = airport_profile_clusters(spark, sample)
    assert_same_rows(result.drop("cluster"), run_sql(profiles_sql, sample))

    airports = to_pandas(result).set_index("cluster").drop(columns="origin_code")
    airports["departures"] = np.log(airports.departures)
    scaled_features = (airports - airports.mean()) / airports.std(ddof=0)
    centroids = scaled_features.groupby("cluster").mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == scaled_features.index).all()
    assert squared_distances.min(axis=1).sum() < 0.6 * scaled_features.size


def test_anomaly_detection_flags_injected_airtime_outlier(spark, inbox):
    samples = np.random.default_rng(3).normal(
        [15, 100, 6, 5, 0], [3, 5, 1, 10, 4], size=(300, 5)
    )
    rows = [
        flight(taxiout=a, airtime=b, taxiin=c, depdelay=d, arrdelay=d + e)
        for a, b, c, d, e in samples
    ]
    rows += [
        rows[0] | {"airtime": 240.0},
        rows[0] | {"airtime": 240.0, "dest": "FAR"},
        rows[0] | {"taxiin": None},
    ]
    scored = unusual_flight_detection(spark, add_rows(inbox, flights=rows))
    assert scored.count() == 302
    assert to_sorted_tuples(
        scored.where("is_unusual").select("dest", "airtime", "main_deviation")
    ) == [("BBB", 240.0, "airtime")]


def test_anomaly_rate_is_low_on_real_flights(spark, sample):
    scored = to_pandas(unusual_flight_detection(spark, sample))
    assert np.isfinite(scored.score).all()
    assert 0 < scored.is_unusual.mean() < 0.02


def test_approx_medians_are_within_rank_error_bounds(spark, data):
    delays_sql = """
        SELECT year(flightdate), month(flightdate), upper(iata_code_reporting_airline), reporting_airline,
            coalesce(list(arrdelayminutes ORDER BY arrdelayminutes) FILTER (arrdelayminutes IS NOT NULL), [])
        FROM flights GROUP BY ALL
    """
    estimates = to_sorted_tuples(median_arrival_delay_approx(spark, data))
    for (*key, count, median), (*expected_key, delays) in zip(
        estimates, to_sorted_tuples(run_sql(delays_sql, data)), strict=True
    ):
        median_index = (count - 1) // 2
        rank_tolerance = count // 1000
        assert (key, count) == (expected_key, len(delays))
        assert median in (
            delays[median_index - rank_tolerance : median_index + rank_tolerance + 1]
            or [None]
        )


def test_approx_quantiles_are_within_rank_error_bounds(spark, data):
    delays_sql = """
        SELECT year(flightdate), upper(origin), list(depdelay) FROM flights
        WHERE flightdate IS NOT NULL AND origin IS NOT NULL AND depdelay IS NOT NULL GROUP BY ALL
    """
    estimates = to_sorted_tuples(airport_delay_quantiles_approx(spark, data))
    for estimate, (*expected_key, delays) in zip(
        estimates, to_sorted_tuples(run_sql(delays_sql, data)), strict=True
    ):
        assert estimate[:3] == (*expected_key, len(delays))
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[3:], strict=True):
            assert value in delays
            assert (
                np.less(delays, value).mean() - 0.002
                <= quantile
                <= np.less_equal(delays, value).mean() + 0.002
            )


def test_approx_distinct_aircraft_is_within_tolerance_at_every_rollup_level(
    spark, data
):
    exact_counts_sql = """
        SELECT ['month', 'year', 'all'][1 + bit_count(grouping(y, m))], code, y, m,
            count(*), count(DISTINCT tail_number)
        FROM (SELECT upper(origin) code, year(flightdate) y, month(flightdate) m, tail_number FROM flights)
        WHERE code || y || tail_number IS NOT NULL GROUP BY code, ROLLUP (y, m)
    """
    estimates = to_sorted_tuples(distinct_aircraft_approx(spark, data))
    for (*key, estimate), (*expected_key, exact_count) in zip(
        estimates, to_sorted_tuples(run_sql(exact_counts_sql, data)), strict=True
    ):
        assert key == expected_key
        assert estimate == pytest.approx(exact_count, rel=0.02)


def test_sketch_size_is_bounded_at_high_cardinality(spark, inbox, out):
    rows = [
        flight(tail_number=f"N{n % 50_000}", flightdate=day(f"2021-0{n % 3 + 1}-01"))
        for n in range(90_000)
    ]
    estimates = distinct_aircraft_approx(spark, add_rows(inbox, flights=rows), out)
    assert estimates.where("level = 'all'").first().aircraft == pytest.approx(
        50_000, rel=0.03
    )
    assert (
        max(
            len(row.sketch)
            for row in spark.read.parquet(str(out / "aircraft_sketches")).collect()
        )
        < 17_000
    )
