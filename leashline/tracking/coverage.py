"""Completeness of the GPS traces of trackable walks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count_distinct,
    floor,
    greatest,
    lit,
    pmod,
    when,
)

from leashline import rules
from leashline.functions.numeric import clip, total
from leashline.operators.selection import completed, deduplicate_by_key

_WORD_BITS = 64


def filter_trackable_walks(bookings: DataFrame) -> DataFrame:
    """Return completed bookings for GPS-tracked service types."""
    return completed(bookings).where(col("service_type").isin(*rules.TRACKED_SERVICES))


def walk_coverage(bookings: DataFrame, pings: DataFrame) -> DataFrame:
    """Count the expected, received and missing pings of each trackable walk.

    Received ping indexes are packed into 64-bit bitmaps first, so that the join gets about one row
    per walk instead of one per ping.
    """
    expected_pings = (
        floor(col("duration_min") / rules.PING_INTERVAL_MIN)
        .cast("int")
        .alias("expected_pings")
    )
    walks = deduplicate_by_key(
        filter_trackable_walks(bookings),
        "booking_id",
        "walker_id",
        "service_type",
        expected_pings,
    )
    bitmaps = pings.groupBy(
        "booking_id", floor(col("ping_index") / _WORD_BITS).alias("word")
    ).agg(
        count_distinct("gps_id").alias("pings"),
        bit_or(_shift_left(1, pmod("ping_index", _WORD_BITS))).alias("seen"),
    )
    expected_in_word = clip(
        col("expected_pings") - col("word") * _WORD_BITS, 0, _WORD_BITS
    ).cast("int")
    expected_mask = when(expected_in_word == _WORD_BITS, -1).otherwise(
        bitwise_not(_shift_left(-1, expected_in_word))
    )
    received_in_word = when(
        col("word") >= 0, bit_count(col("seen").bitwiseAND(expected_mask))
    )
    ping_counts = (
        walks.join(bitmaps, "booking_id", "left")
        .groupBy(*walks.columns)
        .agg(
            total("pings").alias("received_pings"),
            (greatest("expected_pings", lit(0)) - total(received_in_word)).alias(
                "missing_pings"
            ),
        )
    )
    coverage = when(col("received_pings") == 0, "none").when(
        col("missing_pings") == 0, "full"
    )
    return ping_counts.withColumn("coverage", coverage.otherwise("partial"))


def _shift_left(value: int, num_bits: Column) -> Column:
    return call_function("shiftleft", lit(value).cast("long"), num_bits)
