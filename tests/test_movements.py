"""Rotations, connections, summaries, importance, predictions: small made-up flights and plain loops."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from runway.plans import delay_summaries, movements, network, predictions
from runway.sources import tables

COLUMNS = tables.SCHEMAS[tables.FLIGHTS]


def _clock(minute: int) -> str:
    return f"{minute // 60 % 24:02}:{minute % 60:02}:00"


@pytest.fixture(scope="module")
def busy(spark):
    """Made-up flights of five weeks; one hub and one tail hold over a third of them, some rows repeat."""
    rng = random.Random(8)
    rows = []
    for i in range(3000):
        origin, destination = rng.sample(["HUB", "HUB", "AAA", "BBB", "CCC", "DDD"], 2)
        tail = rng.choice(["N1", "N1", "N2", "N3", "N4"])
        day, dep, flown = date(1993, 12, 10 + rng.randrange(20)), rng.randrange(1440), rng.randrange(30, 300)
        day = day if rng.random() < 0.7 else date(1994, 1, 1 + rng.randrange(14))
        late, later = rng.choice([0, 0, -5, 12, 90, 400]), rng.choice([0, -9, 15, 200])
        times = [_clock(dep), _clock(dep + flown), _clock(dep + late), _clock(dep + flown + late + later)]
        rows.append((i, rng.choice("XY"), "1", str(day), origin, destination, tail, *times, "100"))
    rows += rng.sample(rows, 300)
    return spark.createDataFrame(rows, COLUMNS).repartition(7).cache()


def _moments(flights):
    """Each flight once: (id, date, origin, destination, tail, four times in minutes)."""
    found = {}
    for row in flights.collect():
        sched_dep, sched_arr, actual_dep, actual_arr = (
            int(t[:2]) * 60 + int(t[3:5]) for t in (row.sched_dep, row.sched_arr, row.actual_dep, row.actual_arr)
        )
        dep = date.fromisoformat(row.flight_date).toordinal() * 1440 + sched_dep
        arr = dep + (sched_arr - sched_dep) % 1440
        near = [next(d for d in range(x - 1440 * 2, 2000, 1440) if -720 < d <= 720) for x in (actual_dep - sched_dep, actual_arr - sched_arr)]
        found[row.flight_id] = (row.flight_id, row.flight_date, row.origin, row.destination, row.tail_number, dep, arr, dep + near[0], arr + near[1])
    return list(found.values())


@pytest.mark.parametrize("stretch_days", [1, 7, 400])
def test_rotations_follow_each_tail(busy, stretch_days):
    by_tail, want = defaultdict(list), set()
    for flight in _moments(busy):
        by_tail[flight[4]].append(flight)
    for flights in by_tail.values():
        flights.sort(key=lambda f: (f[5], f[0]))
        for one, two in zip(flights, flights[1:]):
            want.add((one[0], two[0], float(two[7] - one[8]), float(max(min(one[8], two[7]) - two[5], 0))))
    rows = movements.aircraft_rotations(busy, stretch_days).collect()
    assert len(rows) == len(want) and set(map(tuple, rows)) == want


@pytest.mark.parametrize("bounds", [(30, 180), (60, 60), (0, 700)])
def test_connections_match_all_pairs(busy, bounds):
    counts = defaultdict(lambda: [0, 0])
    flights = _moments(busy)
    for one in flights:
        for two in flights:
            if one[3] == two[2] and bounds[0] <= two[5] - one[6] <= bounds[1]:
                counts[one[1][:4], one[3]][0] += 1
                counts[one[1][:4], one[3]][1] += two[7] - one[8] < bounds[0]
    rows = movements.missed_connections(busy, *bounds).collect()
    assert {(r.year, r.airport): [r.connections, r.missed] for r in rows} == counts
    assert all(r.missed_share == r.missed / r.connections for r in rows)


def test_importance_solves_the_equations(spark, busy):
    links = [("AAA", "BBB", 3), ("BBB", "AAA", 1), ("BBB", "END", 2), ("CCC", "CCC", 1), ("AAA", "CCC", 1)]
    rows = [(1, "X", "1", "1994-01-01", a, b, "N", "", "", "CNL", "", "") for a, b, n in links for _ in range(n)]
    odd = [(2, "X", "1", None, a, b, "N", "", "", dep, "", "") for a, b, dep in [("Q", "", "1"), (None, "Q", "1"), ("Q", "R", "")]]
    small = spark.createDataFrame(rows + odd, COLUMNS)
    for flights in (small, busy):
        pairs = [(r.origin, r.destination) for r in flights.collect() if r.origin and r.destination and r.actual_dep]
        names = sorted({name for pair in pairs for name in pair})
        weights = np.zeros((len(names), len(names)))
        for a, b in pairs:
            weights[names.index(b), names.index(a)] += 1
        leaving = weights.sum(axis=0)
        passed = np.where(leaving > 0, weights / np.maximum(leaving, 1), 1 / len(names))
        exact = np.linalg.solve(np.eye(len(names)) - 0.85 * passed, np.full(len(names), 0.15 / len(names)))
        found = {r.airport: r.score for r in network.airport_importance(flights).collect()}
        assert sorted(found) == names
        assert np.allclose([found[name] for name in names], exact, rtol=1e-4)
    assert network.airport_importance(small.where("flight_id > 9")).count() == 0


def _share(values, value, q):
    """Whether ``value`` may pass for the quantile ``q`` with ranks off by 0.01."""
    return sum(v < value for v in values) / len(values) <= q + 0.01 and sum(v <= value for v in values) / len(values) >= q - 0.01


def test_quantiles_of_any_period_come_from_the_summaries(spark, busy, tmp_path):
    many = busy.selectExpr("* except (origin)", "'ONE' origin")
    delays = defaultdict(list)
    for flight in _moments(many):
        delays[flight[3], flight[1]].append(flight[8] - flight[6])
    target = delay_summaries.store_summaries(many, str(tmp_path / "summaries"))
    for first, last in [(None, None), (date(1993, 12, 20), date(1994, 1, 3)), (date(1994, 1, 2), None)]:
        rows = delay_summaries.route_delay_quantiles(delay_summaries.read_summaries(spark, target, first, last)).collect()
        assert len(rows) == 5
        for row in rows:
            inside = [
                delay
                for (destination, day), found in delays.items()
                if destination == row.destination and str(first or "") <= day <= str(last or "9")
                for delay in found
            ]
            assert row.flights == len(inside)
            assert _share(inside, row.median_minutes, 0.5) and _share(inside, row.p90_minutes, 0.9)


def test_tasks_that_summarise_days_follow_the_flights(spark, busy, monkeypatch):
    before = {(r.origin, r.destination, r.day): r.flights for r in delay_summaries.summarise_days(busy).collect()}
    monkeypatch.setattr(delay_summaries, "FLIGHTS_PER_TASK", 50)
    days = delay_summaries.summarise_days(busy)
    assert days.rdd.getNumPartitions() > busy.count() // 50
    assert {(r.origin, r.destination, r.day): r.flights for r in days.collect()} == before


def test_summaries_stored_again_replace_the_earlier(spark, busy, tmp_path):
    target = str(tmp_path / "summaries")
    for flights in (busy, busy.where("flight_id < 100")):
        delay_summaries.store_summaries(flights, target)
    assert delay_summaries.read_summaries(spark, target).agg({"flights": "sum"}).first()[0] == 100


def test_arrival_delays_are_predicted_better_than_by_the_median(spark, sf001):
    flights = tables.flights(spark, sf001)
    rows = predictions.predict_arrival_delay(flights).collect()
    earlier = predictions.departure_features(flights.where("flight_date rlike '1990|1991|1992|1993'")).collect()
    median = statistics.median(r.arrival_delay_minutes for r in earlier)
    error = sum(abs(r.predicted_minutes - r.arrival_delay_minutes) for r in rows)
    assert error <= 0.7 * sum(abs(median - r.arrival_delay_minutes) for r in rows)
    assert len({r.flight_id for r in rows}) == len(rows)


def test_outcomes_of_the_predicted_year_are_not_used(busy):
    changed = busy.selectExpr("* except (actual_arr)", "if(flight_date < '1994', actual_arr, '12:00:00') actual_arr")
    first, second = (
        {r.flight_id: r.predicted_minutes for r in predictions.predict_arrival_delay(flights.select(busy.columns)).collect()}
        for flights in (busy, changed)
    )
    assert first.keys() == second.keys() and np.allclose([first[k] for k in first], [second[k] for k in first])


def test_without_earlier_flights_the_late_start_is_the_prediction(busy):
    rows = predictions.predict_arrival_delay(busy, "1993").collect()
    late = {flight[0]: flight[7] - flight[5] for flight in _moments(busy)}
    assert rows and all(r.predicted_minutes == late[r.flight_id] for r in rows)


def test_monthly_forecasts_beat_the_year_before(spark, sf001):
    flights = tables.flights(spark, sf001)
    rows = predictions.forecast_departures(flights).collect()
    before = {(r.origin, r.month): r.departures for r in predictions.forecast_departures(flights, "2003").collect()}
    repeated = sum((before.get((r.origin, r.month), 0) - r.departures) ** 2 for r in rows)
    assert sum((r.predicted_departures - r.departures) ** 2 for r in rows) <= 0.65 * repeated
    assert {r.month for r in rows} == set(range(1, 13)) and all(r.predicted_departures >= 0 for r in rows)
    assert predictions.forecast_departures(flights.where("flight_date > '2004'"), "1990").count() == 0
