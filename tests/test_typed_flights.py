"""Loading flight files: every line is accepted or rejected, and loading again changes nothing."""

from __future__ import annotations

import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

from runway.plans import typed_flights
from runway.sources import tables
from runway.sources.files import number_lines

# Made-up lines with the fault that each should be rejected for, or none.
HEADER = "\ufeffid,carrier,number,date,from,to,tail,sd,sa,ad,aa,miles"
LINES = [
    ("1,AA,10,1994-02-28,AAA,BBB,N1,08:15:00,9:5:0,08:20:00 ,24:00:00,300", None),
    ("2,AA,10,02/28/1994,AAA,BBB,N1,08:15:00,,CNL,,\r", None),
    ("3,,,,,,,,,,,,,extra", None),
    ("1,A2,11,1994-03-01,AAA,BBB,N1,08:15:00,,,,300", None),  # replaces the first one
    ("", "fewer than 12 fields"),
    ("4,AA,10,1994-02-28,AAA,BBB,N1,08:15:00,,,", "fewer than 12 fields"),
    (",AA,10,1994-02-28,AAA,BBB,N1,08:15:00,,,,1", "flight_id is missing"),
    ('"5,A",10,1994-02-28,AAA,BBB,N1,08:15:00,,,,1', "flight_id does not fit"),
    ("99999999999999999999,AA,10,,,,,,,,,", "flight_id does not fit"),
    ("\u0661,AA,10,,,,,,,,,", "flight_id does not fit"),
    ("6,AA,10,,,,,,,,,-1", "distance does not fit"),
    ("6,AA,10,,,,,,,,,1\r\r", "distance does not fit"),
    ("7,AA,10,1994-02-29,,,,,,,,", "flight_date does not fit"),
    ("7,AA,10,13/01/1994,,,,,,,,", "flight_date does not fit"),
    ("7,AA,10,1994-02-28 ,,,,,,,,", "flight_date does not fit"),
    ("8,AA,10,,,,,CNL,,,,", "sched_dep does not fit"),
    ("8,AA,10,,,,,,,,9223372036854775807:0:0,", "actual_arr does not fit"),
    ("8,AA,10,,,,,,9999999999999999:0:0,,,", "sched_arr does not fit"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("raw")
    (path / "a.csv").write_text("\n".join([HEADER, *(line for line, _ in LINES)]) + "\n", newline="")
    (path / "b.csv").write_text(f"{HEADER}\n3,ZZ,1,,,,,,,,,\n", newline="")
    return path


@pytest.fixture(scope="module")
def target(spark, folder, tmp_path_factory):
    return typed_flights.load_flight_files(number_lines(spark, str(folder)), str(tmp_path_factory.mktemp("table")))


def _flights(spark, target):
    return sorted(map(tuple, typed_flights.read_flights(spark, target).collect()))


def test_flights_are_typed_and_the_last_version_counts(spark, target):
    day = date(1994, 2, 28)
    assert _flights(spark, target) == [
        (1, "A2", "11", date(1994, 3, 1), "AAA", "BBB", "N1", 29700, None, None, None, 300, 1994),
        (2, "AA", "10", day, "AAA", "BBB", "N1", 29700, None, None, None, None, 1994),
        (3, "ZZ", "1", *[None] * 10),
    ]


def test_every_line_is_accepted_or_rejected(spark, folder, target):
    rejected = {(r.file_name, r.line_no): r.reason for r in typed_flights.read_rejected(spark, target).collect()}
    assert rejected == {("a.csv", number): reason for number, (_, reason) in enumerate(LINES, 2) if reason}
    parsed = typed_flights.parse_flight_lines(number_lines(spark, str(folder)))
    assert parsed.count() == len(LINES) + 1


def test_loading_again_from_another_application_leaves_the_same_table(spark, folder, target):
    before = _flights(spark, target)
    root = Path(typed_flights.__file__).parents[2]
    command = ["--master", "local[2]", "load-flights", "--flights", str(folder), "--out", target]
    subprocess.run([sys.executable, "-m", "runway", *command], cwd=root, check=True)
    assert _flights(spark, target) == before
    assert len(list(Path(target).iterdir())) == 2


def test_a_load_that_fails_changes_nothing(spark, target, monkeypatch):
    before = _flights(spark, target)
    monkeypatch.setattr(typed_flights, "mark_complete", lambda *_: 1 / 0)
    lines = spark.createDataFrame([("c.csv", 2, "9,,,,,,,,,,,")], tables.SCHEMAS[tables.FLIGHT_LINES])
    with pytest.raises(ZeroDivisionError):
        typed_flights.load_flight_files(lines, target)
    assert _flights(spark, target) == before


def test_empty_files_give_an_empty_table(spark, tmp_path):
    lines = spark.createDataFrame([], tables.SCHEMAS[tables.FLIGHT_LINES])
    target = typed_flights.load_flight_files(lines, str(tmp_path))
    assert _flights(spark, target) == [] and typed_flights.read_rejected(spark, target).count() == 0


def test_folders_with_other_files_are_refused(spark, folder):
    with pytest.raises(ValueError, match="other folder|another folder"):
        typed_flights.load_flight_files(number_lines(spark, str(folder)), str(folder))


def test_lines_keep_their_numbers_when_a_file_is_split(spark, tmp_path):
    texts = {f"{name}.csv": [f"{name} {i}" * (i % 7) for i in range(900)] for name in "xy"}
    for name, lines in texts.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        rows = number_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {(r.file_name, r.line_no, r.line) for r in rows} == {
        (name, number, line) for name, lines in texts.items() for number, line in enumerate(lines, 1)
    }
