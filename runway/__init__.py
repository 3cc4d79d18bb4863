"""Airline on-time analytics on Spark.

The package answers three questions about airline on-time data — the busiest
departure airports of a year, the mean delay per airline and the most used
aircraft models per airline — as Spark DataFrame jobs:

* ``runway.sources``   reading tables and raw comma-separated files, writing reports
* ``runway.functions`` column expressions: lenient clock times, delays, report text
* ``runway.operators`` DataFrame -> DataFrame building blocks (filters, joins, aggregates,
  ranking windows, ordering)
* ``runway.plans``     the end-to-end jobs built from the operators
* ``runway.streaming`` incremental versions of the airport and delay jobs
"""

from runway.session import build_session, scratch_path

__all__ = ["build_session", "scratch_path"]
