"""Assign each request to a walker in the client's zip code."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, pmod, xxhash64

from leashline.operators.joins import splittable
from leashline.operators.ordering import number_rows
from leashline.operators.selection import deduplicate_by_key


@dataclass(frozen=True)
class Roster:
    """Walkers with a sequential index (`seat`) ordered by zip, so each zip's pool is a contiguous range.

    Selecting from a pool then needs only arithmetic and an equi-join, regardless of pool size.
    """

    seats: DataFrame
    pools: DataFrame
    size: int

    @classmethod
    def of(cls, walkers: DataFrame) -> "Roster":
        """Build a roster with `seats` (seat, walker_id) and `pools` (zip, first_seat, pool_size)."""
        indexed, size = number_rows(
            walkers.select("zip", "user_id"), ["zip", "user_id"]
        )
        pools = indexed.groupBy("zip").agg(
            F.min("row_index").alias("first_seat"), count("*").alias("pool_size")
        )
        seats = indexed.select(
            col("row_index").alias("seat"), col("user_id").alias("walker_id")
        )
        return cls(seats, splittable(pools), size)


def with_client_location(requests: DataFrame, owners: DataFrame) -> DataFrame:
    """Add the client's zip, lat and lng, and `client_known`, which is null for an unknown client."""
    locations = owners.select(col("user_id").alias("client_id"), "zip", "lat", "lng")
    joined = requests.join(
        locations.withColumn("client_known", lit(True)), "client_id", "left"
    )
    return joined.select(*requests.columns, "zip", "lat", "lng", "client_known")


def with_assigned_walker(requests: DataFrame, roster: Roster) -> DataFrame:
    """Add a `walker_id` from the request's zip, falling back to all walkers if the zip has none.

    The walker is selected by hashing the request id, which balances load and is deterministic across runs.
    """
    with_pool = requests.join(roster.pools, "zip", "left").withColumns(
        {
            "same_zip": col("pool_size").isNotNull(),
            "first_seat": coalesce("first_seat", lit(0)),
            "pool_size": coalesce("pool_size", lit(roster.size)),
        }
    )
    walker_index = col("first_seat") + pmod(
        xxhash64("request_id"), greatest("pool_size", lit(1))
    )
    assigned = with_pool.withColumn("seat", walker_index).join(
        roster.seats, "seat", "left"
    )
    return assigned.select(*requests.columns, "same_zip", "pool_size", "walker_id")


def assign_walkers(
    requests: DataFrame, owners: DataFrame, walkers: DataFrame
) -> DataFrame:
    """Return deduplicated requests from known clients, with the client's location and an assigned walker."""
    with_location = with_client_location(
        deduplicate_by_key(requests, "request_id", "client_id"), owners
    )
    return with_assigned_walker(
        with_location.where("client_known").drop("client_known"), Roster.of(walkers)
    )
