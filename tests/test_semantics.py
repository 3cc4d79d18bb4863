"""Semantics on small rows built here: failures, duplicates, empty input, equivalences.

All codes, names and tails are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from runway.operators.aggregates import count_by_airport
from runway.operators.filters import filter_country, filter_country_ranked, filter_year
from runway.operators.joins import join_airline_delays
from runway.plans import aircraft, airports, carriers, delays

FLIGHT_SCHEMA = (
    "flight_id long, carrier_code string, flight_number string, flight_date string, origin string, "
    "destination string, tail_number string, sched_dep string, sched_arr string, actual_dep string, "
    "actual_arr string, distance string"
)
AIRLINE_SCHEMA = "carrier_code string, airline_name string, country string"
AIRCRAFT_SCHEMA = "tail_number string, manufacturer string, model string"
US = "United States"


def flight(i, code, date, origin="AAA", tail="T1", times=("08:00:00", "10:00:00", "08:10:00", "10:00:00")):
    return (i, code, "1", date, origin, "BBB", tail, *times, "100")


@pytest.mark.parametrize("code", ["ZZ", "none", None])
@pytest.mark.parametrize(
    "job",
    [
        delays.avg_delay_by_carrier,
        delays.avg_delay_by_name,
        delays.avg_delay_by_carrier_by_year,
        lambda flights, airlines: join_airline_delays(
            delays.year_delays(flights, "1994"), filter_country(airlines, US)
        ),
    ],
)
def test_bad_time_in_qualifying_row_fails_for_any_carrier(spark, job, code):
    """A flight of a carrier abroad, of an unknown one or of none is read all the same."""
    bad = ("08:00:00", "10:00:00", "8h10", "10:00:00")
    flights = spark.createDataFrame(
        [flight(1, "AA", "1994-01-01"), flight(2, code, "1994-01-02", times=bad)], FLIGHT_SCHEMA
    )
    airlines = spark.createDataFrame([("AA", "Alpha", US), ("ZZ", "Zed", "Canada")], AIRLINE_SCHEMA)
    with pytest.raises((CapturedException, PySparkException), match="unreadable clock time"):
        job(flights, airlines).collect()


def test_bad_time_outside_the_year_or_incomplete_is_ignored(spark):
    flights = spark.createDataFrame(
        [
            flight(1, "AA", "1994-01-01"),
            flight(2, "AA", "1995-01-02", times=("08:00:00", "10:00:00", "CNL", "10:00:00")),
            flight(3, "AA", "1994-01-03", times=("08:00:00", "10:00:00", "CNL", "")),
        ],
        FLIGHT_SCHEMA,
    )
    airlines = spark.createDataFrame([("AA", "Alpha", US)], AIRLINE_SCHEMA)
    rows = delays.avg_delay_by_carrier(flights, airlines).collect()
    assert [(r.airline_name, r.avg_delay_minutes) for r in rows] == [("Alpha", 10.0)]


def test_duplicate_airline_rows_keep_mean_and_take_greatest_name(spark):
    flights = spark.createDataFrame(
        [flight(1, "AA", "1994-01-01"), flight(2, "AA", "1994-01-02", times=("08:00:00", "10:00:00", "08:00:00", "10:30:00"))],
        FLIGHT_SCHEMA,
    )
    airlines = spark.createDataFrame([("AA", "Alpha", US), ("AA", "Beta", US), ("AA", "Zeta", "Canada")], AIRLINE_SCHEMA)
    by_code = delays.carrier_delay_means(flights, airlines).collect()
    assert [(r.carrier_code, r.airline_name, r.avg_delay_minutes) for r in by_code] == [("AA", "Beta", 20.0)]
    by_name = sorted((r.airline_name, r.avg_delay_minutes) for r in delays.avg_delay_by_name(flights, airlines).collect())
    assert by_name == [("Alpha", 20.0), ("Beta", 20.0)]


def test_empty_and_null_names_are_ordinary(spark):
    flights = spark.createDataFrame(
        [flight(1, "AA", "1994-01-01", tail="T1"), flight(2, "BB", "1994-01-01", tail="T2"),
         flight(3, "CC", "1994-01-01", tail="T3")],
        FLIGHT_SCHEMA,
    )
    airlines = spark.createDataFrame([("AA", "", US), ("BB", None, US), ("CC", "Cee", US)], AIRLINE_SCHEMA)
    aircrafts = spark.createDataFrame([("T1", "MAKER", "M1"), ("T2", None, None), ("T3", "MAKER", "M3")], AIRCRAFT_SCHEMA)
    names = sorted(r.airline_name for r in delays.avg_delay_by_name(flights, airlines).collect())
    assert names == ["", "Cee"]
    lines = sorted(r.line for r in aircraft.model_list_lines(aircraft.popular_aircraft_types(flights, airlines, aircrafts)).collect())
    # '' and a null name are one airline; the null model reads as ''.
    assert lines == ["\t[MAKER M1,  ]", "Cee\t[MAKER M3]"]


def test_empty_input_gives_no_rows(spark):
    flights = spark.createDataFrame([], FLIGHT_SCHEMA)
    airlines = spark.createDataFrame([], AIRLINE_SCHEMA)
    aircrafts = spark.createDataFrame([], AIRCRAFT_SCHEMA)
    assert airports.top_airports(flights).count() == 0
    assert delays.avg_delay_by_carrier(flights, airlines).count() == 0
    assert aircraft.popular_aircraft_types(flights, airlines, aircrafts).count() == 0
    assert aircraft.model_list_lines(aircraft.busiest_aircraft(flights, airlines, aircrafts)).count() == 0


def test_year_is_a_substring(spark):
    flights = spark.createDataFrame(
        [flight(1, "AA", "1994-03-02"), flight(2, "AA", "03/02/1994"), flight(3, "AA", "1995-01-01"),
         flight(4, "AA", None), flight(5, "AA", "")],
        FLIGHT_SCHEMA,
    )
    assert sorted(r.flight_id for r in filter_year(flights, "1994").collect()) == [1, 2]
    assert sorted(r.flight_id for r in filter_year(flights, "199").collect()) == [1, 2, 3]
    assert sorted(r.flight_id for r in filter_year(flights, "").collect()) == [1, 2, 3, 5]


def test_null_origin_reads_as_empty_and_repeats_count(spark):
    flights = spark.createDataFrame(
        [flight(1, "AA", "1994-01-01", origin=None), flight(1, "AA", "1994-01-01", origin=None),
         flight(2, "AA", "1994-01-01", origin="")],
        FLIGHT_SCHEMA,
    )
    assert [(r.origin, r.departures) for r in count_by_airport(flights).collect()] == [("", 3)]


def _shared_tail_tables(spark, foreign: bool):
    flights = spark.createDataFrame(
        [flight(i, "AA", "1990-01-01", tail="T1") for i in range(3)]
        + [flight(10 + i, "CA", "1990-01-01", tail="T1") for i in range(5)]
        + [flight(20 + i, "AA", "1990-01-01", tail="T2") for i in range(2)],
        FLIGHT_SCHEMA,
    )
    country = "Canada" if foreign else US
    airlines = spark.createDataFrame([("AA", "Alpha", US), ("CA", "Maple", country)], AIRLINE_SCHEMA)
    aircrafts = spark.createDataFrame([("T1", "MAKER", "M1"), ("T2", "MAKER", "M2")], AIRCRAFT_SCHEMA)
    return flights, airlines, aircrafts


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_global_counting_equals_local_without_foreign_sharing(spark):
    tables = _shared_tail_tables(spark, foreign=False)
    assert _rows(aircraft.popular_aircraft_types(*tables)) == _rows(aircraft.popular_aircraft_types_global(*tables))


def test_global_counting_differs_with_foreign_sharing(spark):
    tables = _shared_tail_tables(spark, foreign=True)
    local = _rows(aircraft.popular_aircraft_types(*tables))
    glob = _rows(aircraft.popular_aircraft_types_global(*tables))
    assert local == [("Alpha", 1, "MAKER", "M1", "T1", 3), ("Alpha", 2, "MAKER", "M2", "T2", 2)]
    assert glob == [("Alpha", 1, "MAKER", "M2", "T2", 2)]
    ranked = aircraft.aircraft_types_all_countries(*tables)
    assert _rows(filter_country_ranked(ranked, "Canada").drop("country")) == [("Maple", 1, "MAKER", "M1", "T1", 8)]


def test_busiest_equals_popular_without_repeated_models(spark):
    tables = _shared_tail_tables(spark, foreign=False)
    assert _rows(aircraft.busiest_aircraft(*tables)) == _rows(aircraft.popular_aircraft_types(*tables))


def test_names_unique_means_by_code_equal_by_name(spark, sf001):
    from runway.sources import tables as t

    flights = t.flights(spark, sf001)
    airlines = t.airlines(spark, sf001)
    unique = airlines.dropDuplicates(["airline_name"]).dropDuplicates(["carrier_code"])
    by_code = _rows(delays.avg_delay_by_carrier(flights, unique))
    by_name = _rows(delays.avg_delay_by_name(flights, unique))
    assert by_code == by_name


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from runway.sources import tables as t

    flights, airlines, aircrafts = t.flights(spark, sf001), t.airlines(spark, sf001), t.aircrafts(spark, sf001)
    base = _rows(aircraft.popular_aircraft_types_global(flights, airlines, aircrafts))
    for n in (1, 13):
        shuffled = flights.repartition(n)
        assert _rows(aircraft.popular_aircraft_types_global(shuffled, airlines, aircrafts)) == base
    means = _rows(delays.avg_delay_by_carrier(flights, airlines))
    assert _rows(delays.avg_delay_by_carrier(flights.repartition(11), airlines)) == means


def test_bad_time_in_a_row_without_a_year_fails_the_by_year_job(spark):
    flights = spark.createDataFrame(
        [flight(1, "AA", "1994-01-01"), flight(2, "AA", None, times=("08:00:00", "10:00:00", "8h10", "10:00:00"))],
        FLIGHT_SCHEMA,
    )
    airlines = spark.createDataFrame([("AA", "Alpha", US)], AIRLINE_SCHEMA)
    with pytest.raises((CapturedException, PySparkException), match="unreadable clock time"):
        delays.avg_delay_by_carrier_by_year(flights, airlines).collect()


def test_arrivals_on_the_other_side_of_midnight(spark):
    arrivals = {
        "L1": ("23:50:00", "00:40:00"),  # 50 minutes late
        "L2": ("23:50:00", "00:05:00"),  # 15 minutes late
        "E1": ("00:05:00", "23:55:00"),  # 10 minutes early
        "E2": ("10:00:00", "09:00:00"),
        "L3": ("10:00:00", "10:16:00"),
    }
    rows = [
        flight(i, code, "1994-01-01", times=("08:00:00", due, "08:00:00", came))
        for i, (code, (due, came)) in enumerate(arrivals.items())
    ]
    found = carriers.on_time_arrivals_by_carrier(spark.createDataFrame(rows, FLIGHT_SCHEMA)).collect()
    assert {r.carrier_code: r.on_time for r in found} == {"L1": 0, "L2": 1, "E1": 1, "E2": 1, "L3": 0}
