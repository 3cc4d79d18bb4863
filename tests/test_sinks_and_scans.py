"""Report sinks (round trips, existing targets, quoting) and the positional scan laws."""

from __future__ import annotations

import csv
import glob
import io
import os

from pyspark.sql import functions as F

from runway.operators.ordering import with_position
from runway.plans import reports
from runway.sources import tables
from runway.sources.files import stream_lines
from runway.sources.sinks import read_report_lines, write_csv_report, write_text_report


def test_text_report_round_trip_and_rewrite(spark, tmp_path):
    target = str(tmp_path / "report")
    first = spark.createDataFrame([(i, f"line {i}") for i in range(50)], "k int, line string").repartition(7)
    write_text_report(first, "line", ["k"], target)
    assert [r.line for r in read_report_lines(spark, target).orderBy("line_no").collect()] == [
        f"line {i}" for i in range(50)
    ]
    # Writing again to the same target leaves only the second result for readers.
    second = spark.createDataFrame([(2, " b\t"), (1, "a ")], "k int, line string")
    write_text_report(second, "line", ["k"], target)
    rows = read_report_lines(spark, target).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in rows] == [(1, "a "), (2, " b\t")]
    third = spark.createDataFrame([("q", 2), ("p", 1)], "name string, k int")
    write_csv_report(third, ["name", "k"], ["k"], target)
    assert [r.line for r in read_report_lines(spark, target).orderBy("line_no").collect()] == ["p,1", "q,2"]


def test_csv_report_quotes_only_when_needed(spark, tmp_path):
    target = str(tmp_path / "csv")
    # Made-up airline names with separators, quotes and blanks.
    names = ["a,b", " lead", "trail ", "", 'q"x', "Ünïcode", "plain"]
    df = spark.createDataFrame([(n, f"{i}.0") for i, n in enumerate(names)], "airline_name string, v string")
    write_csv_report(df, ["airline_name", "v"], ["airline_name"], target)
    (part,) = glob.glob(os.path.join(target, "run-*", "part-*"))
    text = open(part, encoding="utf-8").read()
    assert '"a,b",0.0' in text and '"q""x",4.0' in text and " lead,1.0" in text and "trail ,2.0" in text
    back = list(csv.reader(io.StringIO(text)))
    assert sorted((r[0], r[1]) for r in back) == sorted((n, f"{i}.0") for i, n in enumerate(names))
    order = [r.line for r in read_report_lines(spark, target).orderBy("line_no").collect()]
    assert order == text.splitlines()


def test_position_follows_a_global_order(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("v")).repartition(9)
    rows = with_position(df, ["v"]).collect()
    assert sorted((r.position, r.v) for r in rows) == [(i + 1, i) for i in range(5000)]


def test_scan_and_dropped_lines_cover_every_data_line(spark, sf001):
    lines = tables.flight_lines(spark, sf001)
    kept = reports.csv_scan_masked_job(spark, sf001).select("file_name", "line_no")
    dropped = reports.csv_drop_invalid_job(spark, sf001).select("file_name", "line_no")
    data = lines.where("line_no <> 1").select("file_name", "line_no")
    both = kept.unionByName(dropped)
    assert both.count() == data.count()
    assert both.exceptAll(data).count() == 0 and data.exceptAll(both).count() == 0


def test_scan_keeps_text_exactly(spark):
    lines = spark.createDataFrame(
        [
            ("f.csv", 1, "header"),
            ("f.csv", 2, '1,AA,x,1994-01-01,ORD,y,N1,08:00:00 , 10:00:00,"08:10:00,10:20:00\r'),
            ("f.csv", 3, "2,AA,x,1994-01-01,ORD,y,N1,a,b,c"),
            ("f.csv", 4, ""),
        ],
        "file_name string, line_no long, line string",
    )
    rows = reports.scan_flight_lines(lines).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.sched_dep, r.sched_arr, r.actual_dep, r.actual_arr) == ("08:00:00 ", " 10:00:00", '"08:10:00', "10:20:00\r")
    dropped = sorted((r.line_no, r.fields) for r in reports.dropped_flight_lines(lines).collect())
    assert dropped == [(3, 10), (4, 1)]


def test_raw_file_reader_skips_one_header_per_file(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    (folder / "a.csv").write_bytes(b"h1,h2\r\n1,2\r\nh1,h2\r\n\n3,4")
    (folder / "b.csv").write_bytes(b"\xef\xbb\xbfhdr\nx,y\n")
    rows = sorted((r.file_name, r.line) for r in reports.read_lines(spark, str(folder)).collect())
    assert rows == [("a.csv", "1,2\r"), ("a.csv", "3,4"), ("a.csv", "h1,h2\r"), ("b.csv", "x,y")]


def test_a_blank_first_line_is_the_header(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    (folder / "a.csv").write_bytes(b"\n1,2\n3,4\n")
    (folder / "b.csv").write_bytes(b" \r\n5,6\n")
    (folder / "c.csv").write_bytes(b"h1,h2\n\n7,8\n")
    want = ["1,2", "3,4", "5,6", "7,8"]
    assert sorted(r.line for r in reports.read_lines(spark, str(folder)).collect()) == want
    query = stream_lines(spark, str(folder)).writeStream.format("memory").queryName("blank_first_lines")
    query.trigger(availableNow=True).start().awaitTermination()
    assert sorted(r.line for r in spark.table("blank_first_lines").collect()) == want


def test_raw_file_reader_splits_large_files_without_losing_header_rule(spark, tmp_path):
    folder = tmp_path / "big"
    folder.mkdir()
    with open(folder / "c.csv", "w") as f:
        f.write("HEADER\n")
        for i in range(100000):
            f.write(f"{i},x\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = reports.read_lines(spark, str(folder))
        assert df.rdd.getNumPartitions() > 5
        assert df.count() == 100000
        assert df.where(F.col("line") == "HEADER").count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_sinks_leave_folders_of_others_alone(spark, tmp_path):
    import pytest

    target = tmp_path / "not-a-report"
    target.mkdir()
    (target / "notes.txt").write_text("keep me")
    df = spark.createDataFrame([("x",)], "line string")
    with pytest.raises(ValueError, match="no reports"):
        write_text_report(df, "line", ["line"], str(target))
    assert (target / "notes.txt").read_text() == "keep me"
    # A folder of other Spark output is left alone too.
    earlier = str(tmp_path / "other-output")
    df.write.text(earlier)
    before = sorted(os.listdir(earlier))
    with pytest.raises(ValueError, match="no reports"):
        write_csv_report(df, ["line"], ["line"], earlier)
    assert sorted(os.listdir(earlier)) == before


def test_read_back_numbers_lines_across_splits(spark, tmp_path):
    target = tmp_path / "multi"
    target.mkdir()
    run = target / "run-0000000001-x"
    run.mkdir()
    (run / "_SUCCESS").touch()
    (run / "part-00000.txt").write_text("".join(f"a{i}\n" for i in range(30000)))
    (run / "part-00001.txt").write_text("b0\nb1\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_report_lines(spark, str(target)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    expected = [f"a{i}" for i in range(30000)] + ["b0", "b1"]
    assert sorted((r.line_no, r.line) for r in rows) == list(enumerate(expected, start=1))


def test_column_masks_select_named_positions(spark):
    import pytest

    from runway.sources.positional import mask_positions, scan_masked

    positions = mask_positions("000110000100", ["flight_date", "origin", "actual_dep"])
    assert positions == {"flight_date": 3, "origin": 4, "actual_dep": 9}
    with pytest.raises(ValueError):
        mask_positions("0101", ["only_one"])
    lines = spark.createDataFrame([("1,AA,x,1994-01-01,ORD,y,N1,a,b,08:00:00",), ("too,short",)], "line string")
    rows = scan_masked(lines, positions).collect()
    assert [tuple(r) for r in rows] == [("1994-01-01", "ORD", "08:00:00")]


def test_failed_report_write_can_be_retried(spark, tmp_path):
    import pytest
    from pyspark.errors import PySparkException
    from pyspark.sql.utils import CapturedException

    target = str(tmp_path / "retried")
    failing = spark.createDataFrame([("x",)], "line string").select(
        F.raise_error(F.lit("failed on purpose")).cast("string").alias("line")
    )
    with pytest.raises((CapturedException, PySparkException)):
        write_text_report(failing, "line", ["line"], target)
    good = spark.createDataFrame([("ok",)], "line string")
    write_text_report(good, "line", ["line"], target)
    assert [r.line for r in read_report_lines(spark, target).collect()] == ["ok"]


def test_readers_skip_an_unfinished_report(spark, tmp_path):
    target = tmp_path / "report"
    write_text_report(spark.createDataFrame([("old",)], "line string"), "line", ["line"], str(target))
    # What a run that stopped halfway leaves behind.
    (target / "run-0000000002-x").mkdir()
    (target / "run-0000000002-x" / "part-00000.txt").write_text("half\n")
    assert [r.line for r in read_report_lines(spark, str(target)).collect()] == ["old"]
    write_text_report(spark.createDataFrame([("new",)], "line string"), "line", ["line"], str(target))
    assert [r.line for r in read_report_lines(spark, str(target)).collect()] == ["new"]
    assert len(list(target.glob("run-*"))) == 3
