"""Inner equi-joins of the fact table with the two dimensions.

No join carries a strategy hint. The airline dimension is small and stays small as
the fact table grows, so Spark's size check (``autoBroadcastJoinThreshold``, and
adaptive execution at run time) broadcasts it; the aircraft dimension grows with
the fleet and is broadcast only while it is below that threshold, otherwise the
join shuffles on the tail number. Keys compare as exact text; null keys never
match. Duplicate keys multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_airline_delays(delays: DataFrame, airlines: DataFrame) -> DataFrame:
    """``carrier_code, airline_name, delay_ms``: per-flight delays with airline names."""
    return delays.join(airlines, "carrier_code", "inner").select(
        "carrier_code", "airline_name", "delay_ms"
    )


def join_airline_flights(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Every flight with the name and country of each airline row of its code."""
    return flights.join(airlines, "carrier_code", "inner").select(
        "flight_id", "carrier_code", "flight_date", "tail_number", "airline_name", "country"
    )


def join_aircraft(airline_flights: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """Attach manufacturer and model of each aircraft row with the flight's tail."""
    return airline_flights.join(aircrafts, "tail_number", "inner")
