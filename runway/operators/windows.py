"""Ranking windows over credited tails.

Both are ``row_number`` filters, which Spark plans as a ``WindowGroupLimit``: each
map task keeps only the top rows of every group before the shuffle, so a group
holding most of the data (one dominant airline) ships at most k rows per task.
Ties are broken by tail number, so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tail_order() -> tuple[Column, Column]:
    """Tails rank by flights, most first, then by tail number."""
    return F.col("flights").desc(), F.col("tail_number").asc()


def first_tail_per_model(tails: DataFrame, group: Sequence[str] = ("airline_name",)) -> DataFrame:
    """Per group and model string, the busiest tail of that model.

    Only the model text is compared, so one model under two manufacturers is one
    group and the winning tail supplies the manufacturer.
    """
    w = Window.partitionBy(*group, "model").orderBy(*tail_order())
    return tails.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_k_per_airline(
    tails: DataFrame, k: int, group: Sequence[str] = ("airline_name",)
) -> DataFrame:
    """The first ``k`` rows per group by flights and tail number, with ``rank`` 1..k."""
    w = Window.partitionBy(*group).orderBy(*tail_order())
    ranked = tails.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k)
