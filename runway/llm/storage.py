"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from runway.session import scratch_path


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once as Parquet below the session's checkpoint folder, and read back.

    Used where several later steps need the same costly rows. Executors share that folder,
    so nothing is computed again when one of them is lost.
    """
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
