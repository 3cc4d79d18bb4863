"""Column expressions: lenient clock times, delay, report text."""

from __future__ import annotations

import decimal
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.utils import CapturedException

from runway.functions.clock import clock_seconds, fits_clock, lenient_seconds
from runway.functions.delay import lateness_ms
from runway.functions.text import double_text, model_list_line

CLOCK_CASES = [
    ("24:00:00", 86400),
    ("25:61:00", 93660),
    ("7:5:0", 25500),
    ("08:15:00 ", 29700),
    (" 1: -2: 3x", 3483),
    ("-1:00:00", -3600),
    ("12:30:00\r", 45000),
    ("00:00:00", 0),
]


def test_lenient_clock(spark):
    df = spark.createDataFrame(CLOCK_CASES, "t string, expected long")
    rows = df.select("expected", clock_seconds("t").alias("s")).collect()
    assert [(r.expected, r.s) for r in rows] == [(e, e) for _, e in CLOCK_CASES]


@pytest.mark.parametrize("text", ["CNL", "1:2", "ab:cd:ef", " :00:00", "9999999999999999999:0:0"])
def test_unreadable_clock_fails(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(fits_clock("t")).first()[0] is False or text.startswith("9999")
    with pytest.raises((CapturedException, PySparkException)):
        df.select(clock_seconds("t")).collect()


def test_missing_clock_is_null(spark):
    df = spark.createDataFrame([("",), (None,)], "t string")
    assert [r[0] for r in df.select(clock_seconds("t")).collect()] == [None, None]
    assert [r[0] for r in df.select(lenient_seconds("t")).collect()] == [None, None]


def test_lateness_clamps_each_leg(spark):
    # (sched_dep, sched_arr, actual_dep, actual_arr) in seconds.
    cases = [
        ((28800, 36000, 28200, 36300), 300_000),  # early departure, late arrival
        ((85800, 3600, 600, 4800), 1_200_000),  # departure across midnight counts 0
        ((300, 7200, 86100, 6600), 85_800_000),  # early departure across midnight
        ((0, 0, 0, 0), 0),
    ]
    df = spark.createDataFrame([(*c, e) for c, e in cases], "sd long, sa long, ad long, aa long, e long")
    out = df.select("e", lateness_ms(F.col("sd"), F.col("sa"), F.col("ad"), F.col("aa")).alias("ms")).collect()
    assert all(r.e == r.ms for r in out)


def java_double(x: float) -> str:
    """Java's Double.toString layout from Python's shortest round-trip digits."""
    if x == 0:
        return "0.0"
    sign = "-" if x < 0 else ""
    d = decimal.Decimal(repr(abs(x)))
    digits = "".join(map(str, d.as_tuple().digits)).rstrip("0") or "0"
    exp10 = d.adjusted()
    if 1e-3 <= abs(x) < 1e7:
        if exp10 < 0:
            return f"{sign}0.{'0' * (-exp10 - 1)}{digits}"
        whole, frac = digits[: exp10 + 1].ljust(exp10 + 1, "0"), digits[exp10 + 1 :]
        return f"{sign}{whole}.{frac or '0'}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp10}"


def test_double_text_matches_java_layout(spark):
    rng = random.Random(7)
    values = [20.0, 18.333333333333332, 5.0e-4, 1.2345678e7, 0.0, 1430.0, 8.333333333333334e-4, 0.001, 1e7]
    values += [rng.randint(0, 10**11) / rng.randint(1, 10**6) / 60000.0 for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(double_text("v")).collect()]
    assert got == [java_double(v) for v in values]


def test_model_list_line_keeps_text(spark):
    df = spark.createDataFrame(
        [("Alpha Air", [("GARNET", "737 ", 4), (None, "A1", 2)])],
        "name string, models array<struct<manufacturer:string,model:string,flights:bigint>>",
    )
    plain, counted = df.select(
        model_list_line("name", F.col("models")), model_list_line("name", F.col("models"), True)
    ).first()
    assert plain == "Alpha Air\t[GARNET 737 ,  A1]"
    assert counted == "Alpha Air\t[GARNET 737  (4),  A1 (2)]"


def test_fast_clock_path_equals_the_pattern(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from runway.functions.clock import pattern_seconds

    alphabet = st.sampled_from(list("0123456789::: -\tx\r+."))
    texts = st.lists(st.text(alphabet, min_size=0, max_size=12), min_size=50, max_size=50)
    canonical = [f"{h:02d}:{m:02d}:{s:02d}{tail}" for h in (0, 7, 23, 24, 99) for m in (0, 5, 59)
                 for s in (0, 9) for tail in ("", " ", "1", "x", "\r", "0:1")]

    @settings(max_examples=20, deadline=None)
    @given(texts)
    def check(sample):
        df = spark.createDataFrame([(t,) for t in sample + canonical], "t string")
        rows = df.select(lenient_seconds("t").alias("a"), pattern_seconds("t").alias("b")).collect()
        assert all(r.a == r.b for r in rows)

    check()


def test_fits_clock_agrees_with_the_pattern(spark):
    import re

    rnd = random.Random(11)
    alphabet = "0123456789::::  -\ta+"
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 11))) for _ in range(2000)]
    # Near-canonical shapes: two-digit fields with a digit, a letter or nothing after them.
    for _ in range(1000):
        h, m, s = (rnd.randint(0, 99) for _ in range(3))
        texts.append(f"{h:02d}:{m:02d}:{s:02d}{rnd.choice(['', '7', 'x', ' '])}")
    pattern = re.compile(r"[ \t\n\x0b\f\r]*(-?[0-9]+):[ \t\n\x0b\f\r]*(-?[0-9]+):[ \t\n\x0b\f\r]*(-?[0-9]+)")
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(fits_clock("t")).collect()]
    assert got == [pattern.match(t) is not None for t in texts]
