"""Dispatch without double bookings: assign jobs in time order to a free walker in the same zip, if any.

This greedy algorithm is sequential within a zip, and the data is skewed: one zip may hold a third of
all jobs. Each zip's timeline is therefore split into busy periods (`stretch`) at points where none of
its jobs could be running. All walkers are free at those points, so periods are processed independently.

The sweep-line pass also runs on aggregated counts. Jobs with the same zip, start and end are
interchangeable and get consecutive indices, as do the walkers in a zip (`seat`). The sweep reads one
row per distinct start and end, and matches job index ranges to walker index ranges. Individual jobs
and walkers are only paired through equi-joins on those indices.
"""

import heapq
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    when,
)

from leashline.functions.calendar import epoch_seconds, add_minutes
from leashline.marketplace.assignment import Roster, with_client_location
from leashline.operators.grids import repartition_by_keys
from leashline.operators.joins import join_service_catalog
from leashline.operators.ordering import number_rows
from leashline.operators.selection import deduplicate_by_key
from leashline.session import runs_on_executors

# Cap the range length so that exploding the ranges is distributed across many tasks.
_MAX_RANGE_LENGTH = 10_000
_RANGES_PER_BATCH = 10_000
_RANGE_COLUMNS = ["first_job", "first_seat", "length"]
_RANGE_SCHEMA = "first_job bigint, first_seat bigint, length bigint"

# Zero-duration jobs cannot conflict with any other, so they are processed first, while all walkers are free.
_MIN_TIME_SENTINEL = -(2**62)


def dispatch_requests(
    requests: DataFrame, owners: DataFrame, walkers: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return one row per valid request with its assigned walker, or null if no walker in its zip is free."""
    deduplicated = deduplicate_by_key(
        requests, "request_id", "client_id", "service_type", "scheduled_at"
    )
    with_duration = join_service_catalog(
        deduplicated.dropna(subset="scheduled_at"), catalog, "duration_min", how="inner"
    )
    ends_at = add_minutes(col("scheduled_at"), col("duration_min")).alias("ends_at")
    jobs = with_client_location(with_duration, owners).where("client_known")
    jobs = jobs.select("request_id", "zip", "scheduled_at", ends_at)
    indexed_jobs = number_rows(
        jobs, ["zip", "scheduled_at", "ends_at", "request_id"]
    ).rows
    roster = Roster.of(walkers)

    ranges = group_slots_by_busy_period(indexed_jobs, roster).mapInArrow(
        _sweep_pools, _RANGE_SCHEMA
    )
    exploded = repartition_by_keys(ranges, "first_job").withColumn(
        "step", explode(sequence(lit(0), col("length") - 1))
    )
    assignments = exploded.select(
        (col("first_job") + col("step")).alias("row_index"),
        (col("first_seat") + col("step")).alias("seat"),
    )
    return indexed_jobs.join(
        assignments.join(roster.seats, "seat"), "row_index", "left"
    ).select(*jobs.columns, "walker_id")


def group_slots_by_busy_period(jobs: DataFrame, roster: Roster) -> DataFrame:
    """Aggregate indexed jobs by pool, start and end, partitioned by busy period and sorted by time."""
    start, end = (
        when(col("ends_at") > col("scheduled_at"), epoch_seconds(col(name))).otherwise(
            _MIN_TIME_SENTINEL
        )
        for name in ("scheduled_at", "ends_at")
    )
    intervals = jobs.withColumns(
        {"start": start, "end": end, "hour": floor(start / 3600)}
    )
    slots = intervals.groupBy(
        "zip", "scheduled_at", "ends_at", "start", "end", "hour"
    ).agg(F.min("row_index").alias("first_job"), count("*").alias("jobs"))
    return (
        slots.join(
            _find_busy_periods(intervals).join(roster.pools, "zip"), ["zip", "hour"]
        )
        .select(
            "stretch", "first_seat", "pool_size", "start", "end", "first_job", "jobs"
        )
        .repartition("first_seat", "stretch")
        .sortWithinPartitions("first_seat", "start", "first_job")
    )


def _find_busy_periods(intervals: DataFrame) -> DataFrame:
    """Map each zip and start hour to a busy period id (`stretch`), which increments once all earlier jobs have ended."""
    hourly = intervals.groupBy("zip", "hour").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    zip_window = Window.partitionBy("zip").orderBy("hour")
    all_free = col("start") >= F.max("end").over(
        zip_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = hourly.withColumn("all_free", all_free)
    return flagged.select(
        "zip", "hour", count_if("all_free").over(zip_window).alias("stretch")
    )


@runs_on_executors
def _sweep_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    ranges = (
        assigned_range
        for (_, *pool), slots in groupby(rows, key=lambda row: row[:3])
        for assigned_range in _sweep_slots(*pool, (slot[3:] for slot in slots))
    )
    for chunk in batched(ranges, _RANGES_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), names=_RANGE_COLUMNS)


def _sweep_slots(
    pool_start: int, pool_size: int, slots: Iterable[tuple]
) -> Iterator[tuple[int, int, int]]:
    """Assign each slot's jobs to the lowest free walker indices, which limits fragmentation of the free ranges."""
    free_heap = [(pool_start, pool_start + pool_size)]
    busy_heap = []
    for start, end, job_index, remaining in slots:
        while remaining:
            while busy_heap and busy_heap[0][0] <= start:
                heapq.heappush(free_heap, heapq.heappop(busy_heap)[1:])
            if not free_heap:
                break
            low, high = heapq.heappop(free_heap)
            while free_heap and free_heap[0][0] == high:
                high = heapq.heappop(free_heap)[1]
            length = min(remaining, high - low, _MAX_RANGE_LENGTH)
            yield job_index, low, length
            heapq.heappush(busy_heap, (end, low, low + length))
            if low + length < high:
                heapq.heappush(free_heap, (low + length, high))
            job_index = job_index + length
            remaining = remaining - length
