"""Sorts, top-k and position columns.

A global top-k is ``orderBy().limit()``, which Spark plans as
``TakeOrderedAndProject``: every task keeps its own k best rows and only those
reach the final merge.

A position column over a global order is computed without a single-partition
window: the data is range-sorted, each row is tagged with its partition and
sequence, the tagged rows are checkpointed to shared storage (so the tags survive
a recomputation), and each partition's offset is the sum of the sizes of the
partitions before it. Only one small row per partition is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runway.session import checkpoint_root


def top_k_global(
    counts: DataFrame, k: int, count_col: str = "departures", key_col: str = "origin"
) -> DataFrame:
    """The ``k`` rows with the largest count, ties to the smallest key."""
    return counts.orderBy(F.col(count_col).desc(), F.col(key_col).asc()).limit(k)


def with_position(
    df: DataFrame, order: Sequence[Column | str], name: str = "position"
) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order``, which must be a total order."""
    checkpoint_root(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .select(
            "*",
            F.spark_partition_id().alias("_position_part"),
            F.monotonically_increasing_id().alias("_position_seq"),
        )
        .checkpoint(eager=True)
    )
    part, seq = F.col("_position_part"), F.col("_position_seq")
    sizes = tagged.groupBy(part).agg(
        F.count(F.lit(1)).alias("_position_n"), F.min(seq).alias("_position_first")
    )
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        part,
        "_position_first",
        F.coalesce(F.sum("_position_n").over(before), F.lit(0)).alias("_position_before"),
    )
    position = F.col("_position_before") + seq - F.col("_position_first") + 1
    positioned = tagged.join(F.broadcast(offsets), "_position_part").withColumn(
        name, position.cast("int")
    )
    return positioned.drop("_position_part", "_position_seq", "_position_first", "_position_before")


def sort_by_airline(means: DataFrame) -> DataFrame:
    """Per-carrier means in report order (name, then code, binary) with ``position``."""
    positioned = with_position(means, [F.col("airline_name").asc(), F.col("carrier_code").asc()])
    return positioned.select("position", "carrier_code", "airline_name", "avg_delay_minutes")


def sort_tail_usage(tails: DataFrame) -> DataFrame:
    """Credited tails by airline name, most flights first, then tail, with ``position``."""
    order = [F.col("airline_name").asc(), F.col("flights").desc(), F.col("tail_number").asc()]
    positioned = with_position(tails, order)
    return positioned.select(
        "position", "airline_name", "tail_number", "manufacturer", "model", "flights"
    )
