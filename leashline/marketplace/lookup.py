"""Look up bookings and walker profiles by walker id and status, with a row limit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, row_number

from leashline.marketplace.walkers import find_walkers
from leashline.operators.selection import filter_status
from leashline.reports.bookings import (
    DEFAULT_LISTING_LIMIT,
    validate_limit,
    newest_first,
    recent_bookings,
)
from leashline.sources.formats import create_local_table

_BOOKING_COLUMNS = ("booking_id", "scheduled_at", "service_type", "final_price")


def look_up_bookings(
    bookings: DataFrame,
    walkers: DataFrame,
    walker_ids: Sequence[str] | DataFrame | None = None,
    status: str | None = None,
    limit: int = DEFAULT_LISTING_LIMIT,
) -> DataFrame:
    """Return each walker's profile and latest bookings with `status`, or the latest overall if no ids are given.

    A list of ids is pushed down to both scans. For many ids, pass a DataFrame with a `walker_id` column.
    An id with no matching bookings gets one row at position 0. An unknown id has `found` set to false,
    but its bookings are still returned. `matching_bookings` is the count before the limit is applied.
    If `status` is omitted, all statuses match.
    """
    validate_limit(limit)
    if not isinstance(walker_ids, DataFrame):
        if not walker_ids:
            return recent_bookings(bookings, status, limit)
        bookings = bookings.where(col("walker_id").isin(*walker_ids))
        walkers = walkers.where(col("user_id").isin(*walker_ids))
        walker_ids = create_local_table(
            bookings.sparkSession, zip(walker_ids), "walker_id string"
        )

    matching = filter_status(bookings, status).dropna(subset="walker_id")
    counts = matching.groupBy("walker_id").agg(count("*").alias("matching_bookings"))
    # Each task applies the per-walker limit before the shuffle, so a busy walker does not become a hot key.
    position = row_number().over(
        Window.partitionBy("walker_id").orderBy(*newest_first())
    )
    latest = matching.select(
        "walker_id", *_BOOKING_COLUMNS, position.alias("position")
    ).where(col("position") <= limit)

    joined = (
        find_walkers(walkers, walker_ids)
        .join(counts, "walker_id", "left")
        .join(latest, "walker_id", "left")
    )
    result = joined.select(
        "walker_id",
        "position",
        "found",
        "name",
        "rating",
        "matching_bookings",
        *_BOOKING_COLUMNS
    )
    return result.fillna(0, ["position", "matching_bookings"])
