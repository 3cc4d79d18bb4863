"""Stored delivery totals: adding, adding again, and what each delivery revised. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from runway.plans import deliveries
from runway.sources import tables


@pytest.fixture
def delivered(spark):
    """Builds delivered flights from (id, carrier, date, minutes late, receipt day) rows."""

    def build(rows):
        flights = [
            (i, code, "1", day, "A", "B", "N", "08:00:00", "09:00:00", f"08:{late:02}:00" if late < 60 else "8h", "09:00:00", "")
            for i, code, day, late, _ in rows
        ]
        receipts = spark.createDataFrame([(row[0], row[4]) for row in rows if row[4] != "none"], "flight_id long, received_on string")
        return deliveries.with_delivery(spark.createDataFrame(flights, tables.SCHEMAS[tables.FLIGHTS]), receipts)

    return build


FIRST = [(1, "AA", "1994-01-01", 10, "1994-01-01"), (2, "AA", "1994-01-02", 20, "none"), (3, "AA", "1994-01-02", 0, None)]
LATER = [(4, "AA", "01/03/1994", 30, "2005-01-10"), (5, "AA", "1995-01-03", 40, "2005-01-10"), (6, "", "1994-01-03", 9, "2005-01-10")]


def _revisions(spark, target):
    rows = deliveries.delay_revisions(deliveries.read_totals(spark, target)).collect()
    return sorted((r.year, r.carrier_code, r.delivered_on, r.new_flights, r.flights, r.avg_delay_minutes) for r in rows)


def test_each_delivery_revises_the_mean_once(spark, delivered, tmp_path):
    target = str(tmp_path / "totals")
    deliveries.add_deliveries(delivered(FIRST), target)
    before = [("1994", "AA", deliveries.BODY_END, 3, 3, 10.0)]
    assert _revisions(spark, target) == before
    after = [*before, ("1994", "AA", "2005-01-10", 1, 4, 15.0), ("1995", "AA", "2005-01-10", 1, 1, 40.0)]
    for _ in range(2):
        deliveries.add_deliveries(delivered(LATER), target)
        assert _revisions(spark, target) == after
    deliveries.add_deliveries(delivered(FIRST), target)
    assert _revisions(spark, target) == after


@pytest.mark.parametrize(("code", "day"), [(None, "1994-01-01"), ("", "1994-01-01"), ("AA", None)])
def test_unreadable_times_fail_whatever_the_carrier_or_date(delivered, tmp_path, code, day):
    with pytest.raises((CapturedException, PySparkException), match="unreadable clock time"):
        deliveries.add_deliveries(delivered([(1, code, day, 99, "none")]), str(tmp_path))
