"""Flight lateness.

Departure lateness plus arrival lateness, each clamped at zero on its own, in
milliseconds. There is no midnight correction: scheduled 23:50 and actual 00:10
counts 0, scheduled 00:05 and actual 23:55 counts 1,430 minutes. An early leg
counts 0 and does not offset a late one.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from runway.functions.clock import present_clock_seconds


def lateness_ms(
    sched_dep: Column, sched_arr: Column, actual_dep: Column, actual_arr: Column
) -> Column:
    """Clamped departure plus arrival lateness from times in seconds."""
    zero = F.lit(0)
    late = F.greatest(actual_dep - sched_dep, zero) + F.greatest(actual_arr - sched_arr, zero)
    return late * 1000


@functools.lru_cache(maxsize=4)
def _delay_ms_of(application_id: str) -> Column:
    return lateness_ms(
        present_clock_seconds("sched_dep"),
        present_clock_seconds("sched_arr"),
        present_clock_seconds("actual_dep"),
        present_clock_seconds("actual_arr"),
    ).cast("bigint")


def delay_ms() -> Column:
    """Lateness in milliseconds of a flights row whose four times are present.

    Apply it only after filtering to complete times: a missing time fails like an
    unreadable one. The expression is built once per Spark application and reused,
    as assembling its few hundred nodes costs more than planning a small job.
    """
    active = SparkSession.getActiveSession()
    return _delay_ms_of(active.sparkContext.applicationId if active else "")


def mean_minutes(total_ms: Column, flights: Column) -> Column:
    """Exact integer total divided by the count, then by 60000, in double arithmetic."""
    return total_ms.cast("double") / flights.cast("double") / F.lit(60000.0)
