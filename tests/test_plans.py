"""Physical plan checks: pushdown, pruning, no Python in the jobs, bounded windows."""

from __future__ import annotations

import pytest

from runway.plans import aircraft, airports, carriers, delays, flight_rows, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_airports_pushes_filters_and_prunes_columns(spark, sf001):
    plan = plan_text(airports.top_airports_job(spark, sf001))
    assert "StringContains(flight_date,1994)" in plan
    assert "ReadSchema: struct<flight_date:string,origin:string,actual_dep:string>" in plan
    assert "TakeOrderedAndProject" in plan
    assert plan.count("Exchange") == 1


def test_top_routes_pushes_filters_and_prunes_columns(spark, sf001):
    plan = plan_text(airports.top_routes_job(spark, sf001))
    assert "StringContains(flight_date,1994)" in plan
    assert "ReadSchema: struct<flight_date:string,origin:string,destination:string,actual_dep:string>" in plan
    assert "TakeOrderedAndProject" in plan
    assert plan.count("Exchange") == 1


def test_aircraft_jobs_read_two_fact_columns_and_limit_before_shuffle(spark, sf001):
    plan = plan_text(aircraft.popular_aircraft_types_job(spark, sf001))
    assert "ReadSchema: struct<carrier_code:string,tail_number:string>" in plan
    assert "partial_count" in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_delay_jobs_reduce_before_joining(spark, sf001):
    plan = plan_text(delays.avg_delay_by_carrier_job(spark, sf001))
    assert "partial_sum" in plan
    assert "StringContains(flight_date,1994)" in plan


JOBS = [
    airports.top_airports_job,
    airports.top_airports_by_year_job,
    delays.avg_delay_by_carrier_job,
    delays.avg_delay_by_name_job,
    delays.avg_delay_by_carrier_by_year_job,
    aircraft.popular_aircraft_types_job,
    aircraft.popular_aircraft_types_global_job,
    aircraft.busiest_aircraft_job,
    aircraft.format_model_list_job,
    flight_rows.invalid_time_rows_job,
    reports.csv_scan_masked_job,
    airports.top_routes_job,
    airports.top_arrival_airports_job,
    carriers.cancelled_flights_by_carrier_job,
    carriers.cancelled_flights_by_carrier_by_year_job,
    carriers.on_time_arrivals_by_carrier_job,
    delays.avg_delay_by_departure_hour_job,
    flight_rows.shared_tails_job,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _initial_plan(df):
    plan = df._jdf.queryExecution().executedPlan()
    return plan.inputPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan


def _shuffles_of_raw_fact_rows(node, fact: str, under_exchange=False):
    """Scans of ``fact`` reached from an exchange without a partial aggregate between."""
    name = node.nodeName()
    found = []
    if name.startswith("Scan") or "FileScan" in node.simpleString(200):
        if under_exchange and fact in node.simpleString(400):
            found.append(node.simpleString(200))
        return found
    if "Exchange" in name and "Broadcast" not in name:
        under_exchange = True
    elif name in ("HashAggregate", "SortAggregate", "ObjectHashAggregate"):
        under_exchange = False
    for child in _children(node):
        found += _shuffles_of_raw_fact_rows(child, fact, under_exchange)
    return found


FACT_JOBS = JOBS + [
    airports.count_by_airport_job,
    airports.departures_by_airport_year_job,
    delays.mean_delay_by_code_job,
    delays.avg_delay_by_origin_job,
    aircraft.count_by_tail_job,
    aircraft.aircraft_types_all_countries_job,
    flight_rows.duplicate_flight_rows_job,
    flight_rows.unmatched_carrier_codes_job,
    flight_rows.unmatched_tails_job,
]


@pytest.mark.parametrize("job", FACT_JOBS, ids=lambda j: j.__name__)
def test_fact_rows_are_reduced_before_any_shuffle(spark, sf001, job):
    assert _shuffles_of_raw_fact_rows(_initial_plan(job(spark, sf001)), "flights.parquet") == []


def test_shuffle_check_detects_raw_fact_shuffles(spark, sf001):
    from runway.sources import tables

    raw = tables.flights(spark, sf001).repartition(3, "origin").groupBy("origin").count()
    assert _shuffles_of_raw_fact_rows(_initial_plan(raw), "flights.parquet") != []
