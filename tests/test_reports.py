"""Test reports on small flight datasets against hand-computed expected results."""

import pytest

from skyledger.plans.dimensions.airports import airport_identifier_history
from skyledger.plans.gold.tables import (
    gold_annual_route_performance,
    gold_delay_cause_breakdown,
)
from skyledger.plans.network.routes import shortest_route_miles
from skyledger.plans.quality.deliveries import (
    corrected_column_report,
    delivery_completeness_drift,
)
from skyledger.plans.reports import aircraft, airlines, airports, routes
from skyledger.plans.reports.traffic import (
    airport_peak_departures,
    hub_connections,
    taxi_queue_effect,
    utc_hourly_traffic,
)
from tests.support import add_rows, assert_same_rows, day, flight, to_sorted_tuples


@pytest.fixture
def run(spark, inbox):
    """Return a function that runs a job on the given flights, with airport AAA in the New York time zone."""
    airport_rows = [{"iata": "AAA", "country": "US", "tz": "America/New_York"}]
    return lambda job, flights: job(
        spark, add_rows(inbox, flights=flights, airports=airport_rows)
    )


def march_date(day_of_month: int):
    return day(f"2021-03-{day_of_month:02d}")


def test_route_performance_counts_diversions_as_on_time_and_ignores_cancelled_delays(
    run,
):
    flights = [
        flight(diverted=1.0),
        flight(cancelled=1.0, arrdelayminutes=500.0),
        flight(
            arrivaldelaygroups=1, arrdelayminutes=20.0, iata_code_reporting_airline="xa"
        ),
    ]
    expected = [(2021, "AAA-BBB", "AAA", "BBB", 3, 20.0, 500.0, 1, 1, 1, 33.33)]
    assert to_sorted_tuples(run(gold_annual_route_performance, flights)) == expected


def test_delay_breakdown_leaves_unreported_causes_null_and_omits_nas_share(run):
    causes = run(
        gold_delay_cause_breakdown,
        [flight(arrdelayminutes=30.0, weatherdelay=10.0, nasdelay=20.0)],
    )
    assert to_sorted_tuples(causes) == [
        (2021, 3, "XA", 30.0, 10.0, None, None, None, 33.33, None, None, None)
    ]


def test_connections_span_midnight_and_exclude_return_flights(run):
    inbound = flight(crsdeptime=2100, crsarrtime=2330, arrdelay=15.5)
    onward = [
        (14, "CCC"),
        (15, "CCC"),
        (16, "CCC"),
        (100, "AAA"),
        (230, "CCC"),
        (231, "CCC"),
    ]
    outbound = [
        flight(flightdate=day("2021-03-02"), origin="BBB", crsdeptime=time, dest=dest)
        for time, dest in onward
    ]
    assert to_sorted_tuples(run(hub_connections, [inbound, *outbound])) == [
        ("BBB", "XA", 3, 1)
    ]


def test_connections_count_duplicates_and_skip_invalid_flights(run):
    inbound = flight(dest="bbb")
    outbound = flight(origin="BBB", dest="", crsdeptime=1200, crsarrtime=1400)
    required = (
        "iata_code_reporting_airline",
        "origin",
        "dest",
        "flightdate",
        "crsdeptime",
        "crsarrtime",
    )
    overrides = [
        *({name: None} for name in required),
        {"crsdeptime": 1160},
        {"crsarrtime": 1060},
    ]
    invalid_flights = [
        row | override for row in (inbound, outbound) for override in overrides
    ]
    flights = (
        [inbound] * 3
        + [inbound | {"cancelled": 1.0}] * 2
        + [outbound] * 4
        + invalid_flights
    )
    assert to_sorted_tuples(run(hub_connections, flights)) == [("BBB", "XA", 20, 8)]


@pytest.mark.parametrize(
    ("delay", "broken"),
    [
        (None, 0),
        (float("-inf"), 0),
        (15.0, 0),
        (15.5, 1),
        (150.0, 2),
        (150.5, 3),
        (float("nan"), 3),
    ],
)
def test_arrival_delay_breaks_connections_within_layover_window(run, delay, broken):
    onward = [(1, 2344), (1, 2345), (1, 2400), (2, 200), (2, 201)]
    outbound = [
        flight(origin="BBB", dest="CCC", flightdate=march_date(date), crsdeptime=time)
        for date, time in onward
    ]
    flights = [flight(crsarrtime=2300, arrdelay=delay), *outbound]
    assert to_sorted_tuples(run(hub_connections, flights)) == [("BBB", "XA", 3, broken)]


def test_peak_departure_window_spans_month_boundary(run):
    times = [
        ("2021-03-31", 2400),
        ("2021-04-01", 0),
        ("2021-04-01", 59),
        ("2021-04-01", 100),
    ]
    peaks = run(
        airport_peak_departures,
        [flight(flightdate=day(date), crsdeptime=time) for date, time in times],
    )
    assert to_sorted_tuples(peaks) == [
        ("AAA", 2021, month, 3, day("2021-04-01"), 0) for month in (3, 4)
    ]


def test_taxi_queue_counts_only_earlier_departures_still_taxiing(run):
    flights = [
        flight(depdelay=delay, taxiout=taxi)
        for delay, taxi in [(0.0, 10.0), (0.0, 20.0), (10.0, 8.0)]
    ]
    assert to_sorted_tuples(run(taxi_queue_effect, flights)) == [
        ("AAA", 0, 2, 15.0),
        ("AAA", 1, 1, 8.0),
    ]


def test_dst_gap_and_overlap_use_pre_transition_offset(run):
    spring = day("2021-03-14")
    autumn = day("2021-11-07")
    times = {spring: 230, autumn: 130}
    flights = [
        flight(flightdate=date, crsdeptime=time, crselapsedtime=30.0)
        for date, time in times.items()
    ]
    expected = [
        (spring, 7, 1, 0, 1),
        (spring, 8, 0, 1, 0),
        (autumn, 5, 1, 0, 1),
        (autumn, 6, 0, 1, 0),
    ]
    assert to_sorted_tuples(run(utc_hourly_traffic, flights)) == expected


def test_rebooking_skips_other_cancelled_flights(run):
    cancelled_by_time = {800: 1.0, 900: 1.0, 1000: 0.0, 2000: 1.0}
    flights = [
        flight(crsdeptime=time, cancelled=flag)
        for time, flag in cancelled_by_time.items()
    ]
    waits = run(airlines.cancellation_rebooking_wait, flights)
    assert to_sorted_tuples(waits) == [(2021, "XA", 3, 2, 90.0, 120)]


def test_completeness_drift_flags_columns_that_become_null(run):
    flights = [flight(month=1), flight(month=2, tail_number=None)] * 100 + [
        flight(month=3, distance=None)
    ] * 30
    drifted = run(delivery_completeness_drift, flights).filter(
        "has_drifted AND filled_share < earlier_share"
    )
    assert to_sorted_tuples(drifted.select("month", "column_name")) == [
        (2, "tail_number"),
        (3, "distance"),
    ]


def test_null_populated_by_later_delivery_counts_as_correction(run):
    flights = [
        flight(),
        flight(month=4, arrdelay=0.0),
        flight(dest="CCC"),
        flight(dest="CCC"),
        flight(dest="DDD"),
    ]
    assert to_sorted_tuples(
        run(corrected_column_report, flights).filter("corrected_flights > 0")
    ) == [("arrdelay", 2, 1, 0.5)]


def test_outlier_identifier_does_not_create_airport_version(run):
    first = day("2021-03-01")
    second = day("2021-03-05")
    observations = [(first, 7), (first, 7), (first, 1), (second, 8)]
    flights = [
        flight(flightdate=date, originairportseqid=seq_id, origincitymarketid=30)
        for date, seq_id in observations
    ]
    expected = [
        ("AAA", 7, 30, first, second, False),
        ("AAA", 8, 30, second, None, True),
    ]
    assert to_sorted_tuples(run(airport_identifier_history, flights)) == expected


def test_out_of_range_arrival_is_reported_with_null_date(run):
    traffic = run(
        utc_hourly_traffic, [flight(crselapsedtime=1e15), flight(crselapsedtime=1e300)]
    )
    assert to_sorted_tuples(traffic) == [
        (None, None, 0, 2, 0),
        (march_date(1), 14, 2, 0, 2),
    ]


def test_extreme_distances_sum_exactly_or_overflow_to_null(run):
    legs = [("A", "B", 1e13), ("B", "C", 1.5), ("C", "D", 1e300)]
    paths = run(
        shortest_route_miles,
        [
            flight(origin=origin, dest=dest, distance=miles)
            for origin, dest, miles in legs
        ],
    )
    expected = [
        ("A", "B", 10**13, 1, 10**13),
        ("A", "C", 10**13 + 2, 2, None),
        ("A", "D", None, 3, None),
    ]
    assert to_sorted_tuples(paths.filter("origin_code = 'A'")) == expected


def test_turnaround_spans_midnight_and_airport_mismatch_breaks_rotation(run):
    legs = [
        flight(crsdeptime=2000, arrtime=2350),
        flight(crsdeptime=2300, origin="bbb", dest="CCC", deptime=20),
        flight(crsdeptime=2359, origin="DDD"),
    ]
    assert to_sorted_tuples(run(aircraft.aircraft_turnarounds, legs)) == [
        ("BBB", 1, 0, 1, 30, 30),
        ("CCC", 0, 1, 0, None, None),
    ]


def test_delay_chain_starts_at_first_leg_and_ends_at_zero_late_aircraft_delay(run):
    delay_by_time = {600: 9.0, 800: 20.0, 1000: 5.0, 1200: 0.0}
    legs = [
        flight(crsdeptime=time, lateaircraftdelay=delay, arrdelayminutes=30.0)
        for time, delay in delay_by_time.items()
    ]
    assert to_sorted_tuples(run(aircraft.delay_propagation_chains, legs * 2)) == [
        ("N1", march_date(1), 600, "AAA", 30, 2, 25)
    ]


def test_aircraft_operator_is_most_frequent_airline_per_day(run):
    rows = [(1, "XA"), (9, "XA"), (9, "XB"), (10, "XB"), (10, "XB"), (10, "XA")]
    flights = [
        flight(flightdate=march_date(day_of_month), iata_code_reporting_airline=code)
        for day_of_month, code in rows
    ]
    assert to_sorted_tuples(run(aircraft.aircraft_operator_history, flights)) == [
        ("N1", "XA", march_date(1), march_date(9), march_date(10), 2),
        ("N1", "XB", march_date(10), march_date(10), None, 1),
    ]


def test_utilization_is_averaged_over_active_aircraft_days(run):
    flights = [flight(airtime=90.0)] * 4 + [
        flight(tail_number="N2"),
        flight(flightdate=march_date(2)),
    ]
    flights.append(flight(tail_number="N3", cancelled=1.0))
    assert to_sorted_tuples(run(aircraft.fleet_utilization, flights)) == [
        (2021, 3, "XA", 2, 3, 2.0, 2.0, 2)
    ]


def test_ranking_allows_ties_and_compares_across_year_boundary(run):
    rows = [
        ("2020-12-01", "XA", 1.0),
        ("2020-12-01", "XB", 0.0),
        ("2021-01-01", "XA", 0.0),
        ("2021-01-01", "XB", 0.0),
    ]
    flights = [
        flight(flightdate=day(date), iata_code_reporting_airline=code, cancelled=flag)
        for date, code, flag in rows
    ]
    ranks = run(airlines.airline_punctuality_ranking, [*flights, flight()]).filter(
        "airline_code = 'XA'"
    )
    assert to_sorted_tuples(ranks.drop("airline_code", "flights")) == [
        (2020, 12, 0.0, 2, None, None),
        (2021, 1, 1.0, 1, 2, 1),
        (2021, 3, 1.0, 1, None, None),
    ]


def test_delay_between_bucket_ranges_has_null_bucket(run):
    mix = run(
        airlines.arrival_delay_bucket_mix,
        [flight(arrdelayminutes=delay) for delay in (14.5, 45.0, 120.0, 121.0)],
    )
    assert [row[2:] for row in to_sorted_tuples(mix)] == [
        (None, 1, 0.25),
        ("Major Delay", 2, 0.5),
        ("Severe Delay", 1, 0.25),
    ]


def test_cancellation_reason_requires_exact_code_match(run):
    flights = [
        flight(cancelled=flag, cancellationcode=code)
        for flag in (0.0, 1.0)
        for code in "Bb"
    ]
    reasons = run(airlines.cancellation_reason_breakdown, flights)
    assert [row[3:] for row in to_sorted_tuples(reasons)] == [
        (None, 1, 0.5, 0.25),
        ("Weather", 1, 0.5, 0.25),
    ]


def test_airline_delay_is_compared_only_on_routes_with_competitors(run):
    rows = [
        ("XA", "BBB", 10.0),
        ("XA", "CCC", 99.0),
        ("XB", "BBB", 20.0),
        ("XB", "BBB", 40.0),
    ]
    flights = [
        flight(iata_code_reporting_airline=code, dest=dest, arrdelayminutes=delay)
        for code, dest, delay in rows
    ]
    assert to_sorted_tuples(run(airlines.route_adjusted_airline_delay, flights)) == [
        ("XA", 2, 1, 10, 30),
        ("XB", 2, 2, 30, 10),
    ]


def test_2400_maps_to_hour_zero_of_same_weekday(run):
    flights = [
        flight(crsdeptime=2400, depdelayminutes=4.0),
        flight(crsdeptime=59, cancelled=1.0, depdelayminutes=90.0),
    ]
    assert to_sorted_tuples(
        run(airports.departure_hour_profile, [*flights, flight(crsdeptime=60)])
    ) == [("AAA", 2, 0, 2, 1, 4)]


def test_rollup_counts_distinct_aircraft_in_each_subtotal(run):
    flights = [flight(originstate="NY"), flight(origin="CCC", depdel15=1.0)]
    assert to_sorted_tuples(
        run(airports.state_airport_rollup, flights).filter("level != 'airport'")
    ) == [
        ("state", 2021, None, None, 1, 0, 1, 0.0),
        ("state", 2021, "NY", None, 1, 0, 1, 1.0),
        ("total", None, None, None, 2, 0, 1, 0.5),
        ("year", 2021, None, None, 2, 0, 1, 0.5),
    ]


def test_rolling_window_covers_28_calendar_days(run):
    flights = [
        flight(cancelled=1.0),
        flight(flightdate=march_date(28)),
        flight(flightdate=march_date(29)),
    ]
    assert [
        row[3:]
        for row in to_sorted_tuples(run(airports.airport_rolling_punctuality, flights))
    ] == [(1, 0), (2, 0.5), (2, 1)]


def test_disruption_episode_ends_when_only_half_of_daily_flights_are_disrupted(run):
    flights = [
        flight(flightdate=march_date(day_of_month), depdel15=1.0, weatherdelay=5.0)
        for day_of_month in (1, 2, 3)
    ] * 2
    episodes = run(
        airports.airport_disruption_episodes,
        flights + [flight(flightdate=march_date(3))] * 2,
    )
    assert to_sorted_tuples(episodes) == [
        ("AAA", march_date(1), march_date(2), 2, 4, 4, 20.0)
    ]


def test_diversion_summary_counts_every_landing(run):
    diverted = flight(
        div1airport="ccc", div1wheelsoff=1200, div1totalgtime=30.0, div5airport="CCC"
    )
    assert to_sorted_tuples(run(airports.diversion_airport_summary, [diverted])) == [
        ("BBB", "CCC", 2, 1, 1, 30.0)
    ]


def test_nearest_alternate_search_crosses_antimeridian(spark, inbox):
    longitudes = {"BBB": 179.5, "EAST": -179.5, "WEST": 177.5}
    airport_rows = [
        {"iata": code, "country": "US", "lat": 0.0, "lon": lon}
        for code, lon in longitudes.items()
    ]
    nearest = airports.nearest_alternate_airports(
        spark, add_rows(inbox, flights=[flight()], airports=airport_rows)
    )
    assert_same_rows(
        nearest, [("BBB", 1, "EAST", 111.19493, 0), ("BBB", 2, "WEST", 222.38985, 0)]
    )


def test_routes_are_classified_as_new_dropped_or_continued(run):
    prior_year = [
        flight(flightdate=day("2020-12-31"), dest=dest, cancelled=1.0)
        for dest in ("BBB", "CCC")
    ]
    assert [
        row[2:]
        for row in to_sorted_tuples(
            run(
                routes.route_year_over_year, [*prior_year, flight(), flight(dest="DDD")]
            )
        )
    ] == [
        ("BBB", "continued", 1, 1, 1.0, 0.0),
        ("CCC", "dropped", 0, 1, None, 0.0),
        ("DDD", "new", 1, 0, 1.0, None),
    ]


def test_worst_routes_cumulative_share_is_relative_to_all_routes(run):
    worst = run(
        routes.worst_routes_per_airline,
        [flight(dest=f"{n:02d}", arrdelayminutes=5.0) for n in range(20)],
    )
    assert_same_rows(
        worst,
        [("XA", n + 1, "AAA", f"{n:02d}", 1, 5.0, (n + 1) / 20) for n in range(10)],
    )


def test_route_competition_treats_both_directions_as_one_market(run):
    flights = [
        flight(),
        *[flight(origin="BBB", dest="AAA", iata_code_reporting_airline="XB")] * 3,
    ]
    assert to_sorted_tuples(run(routes.route_competition, flights)) == [
        (2021, "AAA", "BBB", 4, 2, "XB", 0.75, 0.625)
    ]


def test_block_time_percentiles_are_not_interpolated(run):
    flights = [
        flight(actualelapsedtime=minutes, crselapsedtime=70.0)
        for minutes in (60.0, 70.0, 80.0, 200.0)
    ]
    assert to_sorted_tuples(run(routes.route_block_time_percentiles, flights)) == [
        ("XA", "AAA", "BBB", 4, 70, 200, 70, 0.5)
    ]


def test_delay_streak_skips_days_without_service_and_breaks_ties_by_earliest_start(run):
    flights = [
        flight(flightdate=march_date(day_of_month), cancelled=float(day_of_month != 9))
        for day_of_month in (1, 8, 9, 10, 11)
    ]
    assert [
        row[4:] for row in to_sorted_tuples(run(routes.flight_delay_streaks, flights))
    ] == [(5, 4, 2, march_date(1), march_date(8))]
