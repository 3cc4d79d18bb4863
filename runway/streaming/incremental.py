"""Incremental departures and delays over arriving flight files.

Both jobs are Structured Streaming queries over a folder of raw flight files: new
files are picked up as they arrive (``runway.sources.files.stream_lines``, which
skips each file's header), parsed by position and folded into a streaming
aggregate. The running sums and counts live in Spark's state store under the
checkpoint location, and the source offsets are committed with them, so a stopped
and restarted query neither loses nor double-counts a line.

After every micro-batch the complete aggregate (one row per airport or carrier
code, bounded by the dimension) is written as a new snapshot folder below the
result table, named after the batch id. Readers take the newest complete snapshot
(``latest_snapshot``), so they never see a half-written result, and nothing is
overwritten: a batch replayed after a failure writes another snapshot of the same
content. A running query removes only snapshots it wrote itself, keeping the last
two so that a reader of the previous one can finish. A result table belongs to one
checkpoint location, whose batch ids keep increasing across restarts. Snapshot names
carry the query id that the checkpoint keeps, and a batch of another query is refused
before it writes anything.

An unreadable non-empty clock time in a qualifying line fails the delay query, as
it fails the batch job.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runway.functions.delay import mean_minutes
from runway.operators.aggregates import count_by_airport, delay_totals
from runway.operators.filters import filter_departed, filter_year
from runway.plans.delays import US, us_names_per_code, year_delays
from runway.plans.reports import read_airline_file
from runway.sources import positional as pos
from runway.sources.files import stream_lines
from runway.sources.versions import entries, filesystem, newest_complete


# State partitions of the streaming aggregates. Their keys are airports or carrier
# codes, a few thousand at most, and every batch arrives pre-aggregated per task,
# so a few state stores suffice whatever the input rate.
STATE_PARTITIONS = 8

# Serialises query starts in this process: each start sets the session's shuffle
# partition count for its state and restores it afterwards.
_START_LOCK = threading.Lock()


SNAPSHOT_PREFIX = "snapshot-"
# Snapshots a running query keeps of those it wrote: the newest and the one before.
KEEP_SNAPSHOTS = 2


def _snapshot_writer(
    spark: SparkSession, table_path: str, result: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's result as a new snapshot."""
    written: list[str] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Spark sets the id of the running query, which its checkpoint keeps, on the thread.
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        owner = uuid.UUID(query).hex
        if not written:
            _refuse_other_owner(spark, table_path, owner)
        folder = f"{table_path.rstrip('/')}/{SNAPSHOT_PREFIX}{batch_id:020d}-{owner}-{uuid.uuid4().hex}"
        result(batch).write.parquet(folder)
        written.append(folder)
        while len(written) > KEEP_SNAPSHOTS:
            old, fs = filesystem(spark, written.pop(0))
            fs.delete(old, True)

    return write_batch


def _refuse_other_owner(spark: SparkSession, table_path: str, owner: str) -> None:
    """Fail if the newest snapshot belongs to a query with another checkpoint."""
    snapshots = [name for name in entries(spark, table_path) if name.startswith(SNAPSHOT_PREFIX)]
    for name in snapshots[:1]:
        if f"-{owner}-" not in name:
            raise ValueError(
                f"result table {table_path} belongs to another checkpoint location; "
                "go on with that one, or write to a new table"
            )


def latest_snapshot(spark: SparkSession, table_path: str) -> str:
    """The newest complete snapshot folder of a result table."""
    return newest_complete(spark, table_path, SNAPSHOT_PREFIX)


def _start(
    aggregate: DataFrame,
    write_batch,
    checkpoint_path: str,
    name: str,
    available_now: bool,
    processing_time: str | None,
    state_partitions: int,
) -> StreamingQuery:
    writer = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .queryName(name)
        .foreachBatch(write_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    # A query takes the session's settings when it starts (and the state partition
    # count from its checkpoint on restarts), so the setting is applied only here.
    spark = aggregate.sparkSession
    with _START_LOCK:
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
        try:
            return writer.start()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", previous)


def departure_counts_stream(
    spark: SparkSession, flights_path: str, year: str = "1994", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming ``origin, departures`` of the departed lines of ``year``."""
    lines = stream_lines(spark, flights_path, max_files_per_trigger)
    flights = pos.scan_masked(lines, pos.positions_for(pos.AIRPORT_FIELDS, pos.FLIGHT_POSITIONS))
    return count_by_airport(filter_departed(filter_year(flights, year)))


def departures_stream_by_airport(
    spark: SparkSession,
    flights_path: str,
    table_path: str,
    checkpoint_path: str,
    year: str = "1994",
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Start maintaining ``origin, departures`` for ``year`` as snapshots below ``table_path``."""
    counts = departure_counts_stream(spark, flights_path, year, max_files_per_trigger)
    write_batch = _snapshot_writer(
        spark, table_path, lambda batch: batch.select("origin", F.col("departures").cast("bigint"))
    )
    return _start(
        counts, write_batch, checkpoint_path, f"departures-{year}", available_now, processing_time, state_partitions
    )


def delay_totals_stream(
    spark: SparkSession, flights_path: str, year: str = "1994", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming ``carrier_code, total_ms, flights`` of the qualifying lines of ``year``."""
    lines = stream_lines(spark, flights_path, max_files_per_trigger)
    flights = pos.scan_masked(lines, pos.positions_for(pos.DELAY_FIELDS, pos.FLIGHT_POSITIONS))
    return delay_totals(year_delays(flights, year))


def avg_delay_stream_by_carrier(
    spark: SparkSession,
    flights_path: str,
    airlines_path: str,
    table_path: str,
    checkpoint_path: str,
    year: str = "1994",
    country: str = US,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Start maintaining per-code mean delays of ``country`` for ``year`` at ``table_path``.

    The table holds ``carrier_code, airline_name, total_ms, flights,
    avg_delay_minutes``; the airline file is a fixed lookup.
    """
    totals = delay_totals_stream(spark, flights_path, year, max_files_per_trigger)
    names = us_names_per_code(read_airline_file(spark, airlines_path), country)

    def means(batch: DataFrame) -> DataFrame:
        return batch.join(names, "carrier_code").select(
            "carrier_code",
            "airline_name",
            F.col("total_ms").cast("bigint"),
            F.col("flights").cast("bigint"),
            mean_minutes(F.col("total_ms"), F.col("flights")).alias("avg_delay_minutes"),
        )

    write_batch = _snapshot_writer(spark, table_path, means)
    return _start(
        totals, write_batch, checkpoint_path, f"delays-{year}", available_now, processing_time, state_partitions
    )


def read_departures(spark: SparkSession, table_path: str) -> DataFrame:
    """The running departure counts: ``origin, departures``."""
    return spark.read.parquet(latest_snapshot(spark, table_path)).select("origin", "departures")


def read_carrier_delays(spark: SparkSession, table_path: str) -> DataFrame:
    """The running mean delays: ``carrier_code, airline_name, avg_delay_minutes``."""
    snapshot = spark.read.parquet(latest_snapshot(spark, table_path))
    return snapshot.select("carrier_code", "airline_name", "avg_delay_minutes")
