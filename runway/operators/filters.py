"""Row filters and projections.

Each is a plain ``where``/``select`` so that Catalyst can push it into the Parquet
scan (``contains`` and ``!= ''`` become pushed ``StringContains``/``Not(EqualTo)``
filters) and prune the columns nobody reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.functions.clock import TIME_COLUMNS, all_present, is_present
from runway.functions.text import or_empty


def filter_year(flights: DataFrame, year: str) -> DataFrame:
    """Rows whose date text contains ``year``; the date is never parsed.

    ``'1994'`` matches ``1994-03-02`` and ``03/02/1994``; ``'199'`` matches a decade;
    a null date never matches.
    """
    return flights.where(F.col("flight_date").contains(year))


def filter_departed(flights: DataFrame) -> DataFrame:
    """Rows with an actual departure time present (any text but null or ``''``)."""
    return flights.where(is_present("actual_dep"))


def filter_complete_times(flights: DataFrame) -> DataFrame:
    """Rows whose four scheduled and actual times are all present."""
    return flights.where(all_present(*TIME_COLUMNS))


def filter_country(airlines: DataFrame, country: str) -> DataFrame:
    """``carrier_code, airline_name`` of airlines registered in ``country`` exactly."""
    return airlines.where(F.col("country") == country).select("carrier_code", "airline_name")


def filter_country_ranked(ranked: DataFrame, country: str) -> DataFrame:
    """Finished per-airline rows of one country (null country read as ``''``)."""
    return ranked.where(or_empty("country") == country)


def project_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Narrow and reorder columns."""
    return df.select(*columns)
