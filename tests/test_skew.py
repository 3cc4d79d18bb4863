"""Hot keys: one airport, carrier and tail each hold a third of all flights.

The jobs must give the brute-force answer and must never ship a hot key's rows
through a shuffle one by one: every exchange carries at most one row per key per
map task, so no single reduce task receives the hot third.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from runway.operators.aggregates import count_by_tail
from runway.plans import airports, carriers, delays, flight_rows
from runway.sources import tables

N = 30_000
AIRPORTS = [f"A{i:02d}" for i in range(40)]
CARRIERS = [f"C{i}" for i in range(10)]
TAILS = [f"N{i:03d}" for i in range(30)]


def _clock(seconds: int, unpadded: bool) -> str:
    h, m, s = seconds // 3600 % 24, seconds // 60 % 60, seconds % 60
    return f"{h}:{m}:{s}" if unpadded else f"{h:02d}:{m:02d}:{s:02d}"


def _made_up_flights() -> list[tuple]:
    """Made-up flight rows; every third row uses the hub, the big carrier and the hot tail."""
    rnd = random.Random(7)
    rows = []
    for i in range(N):
        hot = i % 3 == 0
        origin = "HUB" if hot else rnd.choice(AIRPORTS)
        carrier = "BG" if hot else rnd.choice(CARRIERS)
        tail = "N-HOT" if hot else rnd.choice(TAILS)
        year = rnd.choice(("1993", "1994", "1995"))
        month, day = rnd.randint(1, 12), rnd.randint(1, 28)
        date = f"{month:02d}/{day:02d}/{year}" if i % 97 == 0 else f"{year}-{month:02d}-{day:02d}"
        sd = rnd.randint(5 * 3600, 18 * 3600)
        sa = sd + rnd.randint(3600, 4 * 3600)
        ad = sd + rnd.randint(-600, 7200)
        aa = sa + rnd.randint(-900, 7200)
        times = [_clock(t, unpadded=i % 11 == 0) for t in (sd, sa, ad, aa)]
        if i % 50 == 1:
            times[2] = times[3] = ""  # cancelled
        if i % 71 == 2:
            times[3] = None  # diverted, loaded as null
        if i % 89 == 3:
            origin = None
        rows.append((i, carrier, str(100 + i % 900), date, origin, "DST", tail, *times, "500"))
    return rows


@pytest.fixture(scope="module")
def hot_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hot"))
    rows = _made_up_flights()
    flights = spark.createDataFrame(rows, tables.SCHEMAS[tables.FLIGHTS])
    flights.repartition(12).write.parquet(f"{folder}/flights.parquet")
    # Made-up airlines: every code once, the big one and half the others in the US.
    airline_rows = [("BG", "Big Air", "United States")] + [
        (c, f"Airline {c}", "United States" if n % 2 == 0 else "Canada") for n, c in enumerate(CARRIERS)
    ]
    spark.createDataFrame(airline_rows, tables.SCHEMAS[tables.AIRLINES]).write.parquet(
        f"{folder}/airlines.parquet"
    )
    aircraft_rows = [
        (t, "Fixed wing", "Maker", "01/01/1990", f"M{n % 7}", "V", "Jet", "2", "1990")
        for n, t in enumerate(["N-HOT", *TAILS])
    ]
    spark.createDataFrame(aircraft_rows, tables.SCHEMAS[tables.AIRCRAFTS]).write.parquet(
        f"{folder}/aircrafts.parquet"
    )
    return folder, rows, [r for r in airline_rows if r[2] == "United States"]


def _seconds(text: str) -> int:
    h, m, s = (int(p) for p in text.strip().split(":"))
    return h * 3600 + m * 60 + s


def _present(v) -> bool:
    return v is not None and v != ""


def _shuffle_records(df) -> list[int]:
    """Records written by each shuffle exchange of an executed query."""
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()
    found = []

    def walk(node):
        name = node.nodeName()
        if name.endswith("QueryStage"):  # adaptive stages hold their plan as a leaf
            walk(node.plan())
            return
        if name == "Exchange":
            found.append(int(node.metrics().apply("shuffleRecordsWritten").value()))
        kids = node.children()
        for i in range(kids.size()):
            walk(kids.apply(i))

    walk(plan)
    return found


def _scan_tasks(spark, folder) -> int:
    return tables.flights(spark, folder).rdd.getNumPartitions()


def test_top_airports_with_a_hub(spark, hot_tables):
    folder, rows, _ = hot_tables
    expected = Counter(
        (r[4] or "") for r in rows if "1994" in r[3] and _present(r[9])
    )
    ranked = sorted(expected.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    df = airports.top_airports_job(spark, folder, "1994", 3)
    assert [tuple(r) for r in df.collect()] == ranked
    assert ranked[0][0] == "HUB"
    shuffled = _shuffle_records(df)
    assert shuffled and max(shuffled) <= (len(AIRPORTS) + 2) * _scan_tasks(spark, folder)
    assert max(shuffled) < expected["HUB"] / 2


def test_top_arrival_airports_with_one_destination(spark, hot_tables):
    folder, rows, _ = hot_tables
    expected = Counter((r[5] or "") for r in rows if "1994" in r[3] and _present(r[10]))
    ranked = sorted(expected.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    df = airports.top_arrival_airports_job(spark, folder, "1994", 3)
    assert [tuple(r) for r in df.collect()] == ranked
    shuffled = _shuffle_records(df)
    assert shuffled and max(shuffled) <= 2 * _scan_tasks(spark, folder)


def test_top_routes_with_a_hot_route(spark, hot_tables):
    folder, rows, _ = hot_tables
    expected = Counter(
        ((r[4] or ""), (r[5] or "")) for r in rows if "1994" in r[3] and _present(r[9])
    )
    ranked = sorted(expected.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    df = airports.top_routes_job(spark, folder, "1994", 10)
    assert [(r.origin, r.destination, r.departures) for r in df.collect()] == [
        (o, d, n) for (o, d), n in ranked
    ]
    assert ranked[0][0] == ("HUB", "DST")
    shuffled = _shuffle_records(df)
    assert shuffled and max(shuffled) <= (len(AIRPORTS) + 2) * _scan_tasks(spark, folder)
    assert max(shuffled) < expected[("HUB", "DST")] / 2


def test_cancellations_with_a_dominant_carrier(spark, hot_tables):
    folder, rows, _ = hot_tables
    flights, cancelled = Counter(), Counter()
    for r in rows:
        if "1994" in r[3]:
            flights[r[1]] += 1
            cancelled[r[1]] += (r[9] or "").strip() in ("", "CNL")
    expected = sorted((c, n, cancelled[c], cancelled[c] / n) for c, n in flights.items())
    df = carriers.cancelled_flights_by_carrier_job(spark, folder, "1994")
    assert sorted(tuple(r) for r in df.collect()) == expected
    assert cancelled["BG"] > 0
    shuffled = _shuffle_records(df)
    assert shuffled and max(shuffled) <= (len(CARRIERS) + 1) * _scan_tasks(spark, folder)
    assert max(shuffled) < flights["BG"] / 2


def test_cancellations_by_year_with_a_dominant_carrier(spark, hot_tables):
    folder, rows, _ = hot_tables
    flights, cancelled = Counter(), Counter()
    for r in rows:
        year = r[3][-4:] if "/" in r[3] else r[3][:4]
        flights[year, r[1]] += 1
        cancelled[year, r[1]] += (r[9] or "").strip() in ("", "CNL")
    expected = sorted((y, c, n, cancelled[y, c], cancelled[y, c] / n) for (y, c), n in flights.items())
    df = carriers.cancelled_flights_by_carrier_by_year_job(spark, folder)
    assert sorted(tuple(r) for r in df.collect()) == expected


def test_on_time_arrivals_with_a_dominant_carrier(spark, hot_tables):
    folder, rows, _ = hot_tables
    flights, on_time = Counter(), Counter()
    for r in rows:
        if "1994" in r[3] and _present(r[8]) and _present(r[10]):
            flights[r[1]] += 1
            on_time[r[1]] += _seconds(r[10]) - _seconds(r[8]) <= 15 * 60
    expected = sorted((c, n, on_time[c], on_time[c] / n) for c, n in flights.items())
    df = carriers.on_time_arrivals_by_carrier_job(spark, folder, "1994")
    assert sorted(tuple(r) for r in df.collect()) == expected
    assert 0 < on_time["BG"] < flights["BG"]
    shuffled = _shuffle_records(df)
    assert shuffled and max(shuffled) <= (len(CARRIERS) + 1) * _scan_tasks(spark, folder)


def test_shared_tails_with_a_hot_tail(spark, hot_tables):
    folder, rows, _ = hot_tables
    codes, flights = defaultdict(set), Counter()
    for r in rows:
        if _present(r[6]) and _present(r[1]):
            codes[r[6]].add(r[1])
            flights[r[6]] += 1
    expected = sorted((t, len(c), flights[t]) for t, c in codes.items() if len(c) > 1)
    df = flight_rows.shared_tails_job(spark, folder)
    assert sorted(tuple(r) for r in df.collect()) == expected
    assert "N-HOT" not in {t for t, _, _ in expected}  # flown by the big carrier only
    shuffled = _shuffle_records(df)
    assert shuffled and max(shuffled) <= (len(TAILS) * len(CARRIERS) + 1) * _scan_tasks(spark, folder)
    assert max(shuffled) < N / 3 / 2


def test_mean_delays_with_a_dominant_carrier(spark, hot_tables):
    folder, rows, us_airlines = hot_tables
    sums, counts = defaultdict(int), Counter()
    for r in rows:
        times = r[7:11]
        if "1994" in r[3] and all(_present(t) for t in times):
            sd, sa, ad, aa = (_seconds(t) for t in times)
            sums[r[1]] += 1000 * (max(ad - sd, 0) + max(aa - sa, 0))
            counts[r[1]] += 1
    names = {code: name for code, name, _ in us_airlines}
    expected = sorted(
        (names[c], float(sums[c]) / counts[c] / 60000.0) for c in counts if c in names
    )
    df = delays.avg_delay_by_carrier_job(spark, folder, "1994")
    assert [tuple(r) for r in df.collect()] == expected
    shuffled = _shuffle_records(df)
    assert max(shuffled) <= (len(CARRIERS) + 1) * _scan_tasks(spark, folder)
    assert max(shuffled) < counts["BG"] / 2


def test_mean_delay_by_departure_hour(spark, hot_tables):
    folder, rows, _ = hot_tables
    sums, counts = defaultdict(int), Counter()
    for r in rows:
        times = r[7:11]
        if "1994" in r[3] and all(_present(t) for t in times):
            sd, sa, ad, aa = (_seconds(t) for t in times)
            sums[sd // 3600] += 1000 * (max(ad - sd, 0) + max(aa - sa, 0))
            counts[sd // 3600] += 1
    expected = sorted((h, n, float(sums[h]) / n / 60000.0) for h, n in counts.items())
    df = delays.avg_delay_by_departure_hour_job(spark, folder, "1994")
    assert sorted(tuple(r) for r in df.collect()) == expected
    shuffled = _shuffle_records(df)
    assert shuffled and max(shuffled) <= 25 * _scan_tasks(spark, folder)


def test_tail_counts_with_a_hot_tail(spark, hot_tables):
    folder, rows, us_airlines = hot_tables
    us_codes = {code for code, _, _ in us_airlines}
    expected = Counter(r[6] for r in rows if r[1] in us_codes)
    df = count_by_tail(
        tables.flights(spark, folder), tables.airlines(spark, folder), tables.aircrafts(spark, folder),
        "United States",
    ).select("tail_number", "flights")
    assert dict((r.tail_number, r.flights) for r in df.collect()) == dict(expected)
    pairs = {(r[1], r[6]) for r in rows}
    shuffled = _shuffle_records(df)
    assert max(shuffled) <= len(pairs) * _scan_tasks(spark, folder)
    assert max(shuffled) < expected["N-HOT"] / 2


def test_shuffle_count_sees_raw_rows(spark, hot_tables):
    folder, rows, _ = hot_tables
    raw = tables.flights(spark, folder).repartition(8, "origin").groupBy("origin").count()
    raw.collect()
    assert max(_shuffle_records(raw)) == len(rows)


def test_by_year_jobs_shuffle_one_row_per_year_and_key(spark, hot_tables):
    folder, _, _ = hot_tables
    years, tasks = 3, _scan_tasks(spark, folder)
    for job, keys in (
        (airports.departures_by_airport_year_job(spark, folder), len(AIRPORTS) + 2),
        (carriers.cancelled_flights_by_carrier_by_year_job(spark, folder), len(CARRIERS) + 1),
        (delays.avg_delay_by_carrier_by_year_job(spark, folder), len(CARRIERS) + 1),
    ):
        job.collect()
        assert max(_shuffle_records(job)) <= years * keys * tasks
