"""Incremental jobs: files arriving over time, stops and restarts, failures."""

from __future__ import annotations

import os

import pytest
from edge_files import AIRLINES_CSV
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from runway.operators.aggregates import count_by_airport
from runway.operators.filters import filter_departed, filter_year
from runway.plans import delays, reports
from runway.streaming import incremental

HEADER = "flight_id,carrier_code,u2,flight_date,origin,u5,tail_number,sched_dep,sched_arr,actual_dep,actual_arr,u11"


def flight_file(rows: list[str]) -> str:
    return "\n".join([HEADER, *rows]) + "\n"


# Three batches of made-up flight lines; the second repeats a line of the first.
BATCHES = [
    [
        "1,AA,,1994-01-01,ORD,,N1,08:00:00,10:00:00,08:10:00,10:20:00,",
        "2,US,,1994-01-02,DFW,,N2,00:05:00,02:00:00,23:55:00,01:50:00,",
        "3,AA,,1995-01-02,ORD,,N1,08:00:00,10:00:00,08:10:00,10:20:00,",
    ],
    [
        "1,AA,,1994-01-01,ORD,,N1,08:00:00,10:00:00,08:10:00,10:20:00,",
        "4,A2,,01/03/1994,ATL,,N3,23:00:00,23:50:00,23:00:00,24:00:00,",
        "5,AA,,1994-01-04,ORD,,N1,08:00:00,10:00:00,,,",
        "short,line",
    ],
    [
        "6,UN,,1994-02-01,SEA,,N4,09:00:00,11:00:00,09:00:00,11:30:00\r",
        "7,AA,,1994-02-02,ORD,,N1,7:5:0,10:00:00,7:10:0,10:00:00 ,",
    ],
]


def _write_batch(folder: str, i: int) -> None:
    with open(os.path.join(folder, f"flights_{i}.csv"), "w", newline="") as f:
        f.write(flight_file(BATCHES[i]))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_departures_survive_restarts(spark, tmp_path):
    src, table, ckpt = (str(tmp_path / n) for n in ("src", "table", "ckpt"))
    os.makedirs(src)
    for i in range(len(BATCHES)):
        _write_batch(src, i)
        query = incremental.departures_stream_by_airport(
            spark, src, table, ckpt, max_files_per_trigger=1, available_now=True
        )
        query.awaitTermination()
    parsed = reports.read_flight_file_fields(spark, src, reports.pos.AIRPORT_FIELDS)
    batch = count_by_airport(filter_departed(filter_year(parsed, "1994")))
    assert _rows(incremental.read_departures(spark, table)) == _rows(batch)
    assert dict(_rows(incremental.read_departures(spark, table)))["ORD"] == 3

    # A restart with nothing new changes nothing.
    incremental.departures_stream_by_airport(spark, src, table, ckpt, available_now=True).awaitTermination()
    assert _rows(incremental.read_departures(spark, table)) == _rows(batch)


def test_snapshots_are_pruned_only_within_a_run(spark, tmp_path):
    src, table, ckpt = (str(tmp_path / n) for n in ("src", "table", "ckpt"))
    os.makedirs(src)
    os.makedirs(table)
    with open(os.path.join(table, "README"), "w") as f:
        f.write("not a snapshot")
    _write_batch(src, 0)
    incremental.departures_stream_by_airport(spark, src, table, ckpt, available_now=True).awaitTermination()
    first_run = {n for n in os.listdir(table) if n.startswith(incremental.SNAPSHOT_PREFIX)}
    assert len(first_run) == 1

    # The second run processes three more files in three batches and keeps its
    # newest two snapshots; the first run's snapshot and the foreign file stay.
    _write_batch(src, 1)
    _write_batch(src, 2)
    with open(os.path.join(src, "flights_again.csv"), "w", newline="") as f:
        f.write(flight_file(BATCHES[0]))
    incremental.departures_stream_by_airport(
        spark, src, table, ckpt, max_files_per_trigger=1, available_now=True
    ).awaitTermination()
    names = set(os.listdir(table))
    assert "README" in names and first_run <= names
    second_run = {n for n in names if n.startswith(incremental.SNAPSHOT_PREFIX)} - first_run
    assert len(second_run) == incremental.KEEP_SNAPSHOTS
    assert incremental.latest_snapshot(spark, table).endswith(max(second_run))
    parsed = reports.read_flight_file_fields(spark, src, reports.pos.AIRPORT_FIELDS)
    batch = count_by_airport(filter_departed(filter_year(parsed, "1994")))
    assert _rows(incremental.read_departures(spark, table)) == _rows(batch)


def test_a_table_belongs_to_one_checkpoint(spark, tmp_path):
    src, table, ckpt, other = (str(tmp_path / n) for n in ("src", "table", "ckpt", "other"))
    os.makedirs(src)
    _write_batch(src, 0)
    incremental.departures_stream_by_airport(spark, src, table, ckpt, available_now=True).awaitTermination()
    before = sorted(os.listdir(table))
    query = incremental.departures_stream_by_airport(spark, src, table, other, available_now=True)
    with pytest.raises((CapturedException, PySparkException), match="another checkpoint"):
        query.awaitTermination()
    assert sorted(os.listdir(table)) == before

    _write_batch(src, 1)
    incremental.departures_stream_by_airport(spark, src, table, ckpt, available_now=True).awaitTermination()
    assert dict(_rows(incremental.read_departures(spark, table)))["ORD"] == 2


def test_delays_survive_restarts_and_match_batch(spark, tmp_path):
    src, dims, table, ckpt = (str(tmp_path / n) for n in ("src", "dims", "table", "ckpt"))
    os.makedirs(src)
    os.makedirs(dims)
    with open(os.path.join(dims, "ontime_airlines.csv"), "w") as f:
        f.write(AIRLINES_CSV)
    for i in range(len(BATCHES)):
        _write_batch(src, i)
        incremental.avg_delay_stream_by_carrier(
            spark, src, dims, table, ckpt, max_files_per_trigger=1, available_now=True
        ).awaitTermination()
    flights = reports.read_flight_file_fields(spark, src, reports.pos.DELAY_FIELDS)
    batch = delays.carrier_delay_means(flights, reports.read_airline_file(spark, dims))
    assert _rows(incremental.read_carrier_delays(spark, table)) == _rows(batch)


def test_delay_stream_fails_on_unreadable_time(spark, tmp_path):
    src, dims, table, ckpt = (str(tmp_path / n) for n in ("src", "dims", "table", "ckpt"))
    os.makedirs(src)
    os.makedirs(dims)
    with open(os.path.join(dims, "ontime_airlines.csv"), "w") as f:
        f.write(AIRLINES_CSV)
    with open(os.path.join(src, "bad.csv"), "w") as f:
        f.write(flight_file(["1,AA,,1994-01-01,ORD,,N1,08:00:00,10:00:00,8h10,10:20:00,"]))
    query = incremental.avg_delay_stream_by_carrier(spark, src, dims, table, ckpt, available_now=True)
    with pytest.raises((CapturedException, PySparkException)):
        query.awaitTermination()


def test_late_files_with_old_times_are_counted(spark, tmp_path):
    src, table, ckpt = (str(tmp_path / n) for n in ("src", "table", "ckpt"))
    os.makedirs(src)
    for i in range(2):
        _write_batch(src, i)
        if i:
            path = os.path.join(src, f"flights_{i}.csv")
            old = os.path.getmtime(path) - 30 * 24 * 3600
            os.utime(path, (old, old))
        incremental.departures_stream_by_airport(
            spark, src, table, ckpt, available_now=True
        ).awaitTermination()
    assert _rows(incremental.read_departures(spark, table)) == [("ATL", 1), ("DFW", 1), ("ORD", 2)]
