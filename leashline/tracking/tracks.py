"""Duration, distance and speed of each walk, computed from its raw pings."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from leashline.functions.calendar import epoch_seconds
from leashline.functions.geo import great_circle_km
from leashline.functions.numeric import total
from leashline.operators.joins import HOT_KEY_MIN_ROWS, broadcast_if_small
from leashline.operators.ordering import number_rows
from leashline.operators.selection import deduplicate_by_key

# A leg faster than this is treated as a GPS jump and excluded from the distance.
MAX_SPEED_KMH = 20.0

_CHUNK_KEYS = ("hour", "part")
_PING_ORDER = ("recorded_at", "gps_id")


def summarize_tracks(
    pings: DataFrame, max_chunk_size: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Return one summary row per booking. Distance is the sum of the legs between fixes, excluding jumps.

    A phone left running can produce any number of pings for one booking. To handle this skew, tracks
    are aggregated in chunks of bounded size, and then the legs between adjacent chunks are added.
    """
    fix = struct(epoch_seconds(col("recorded_at")).alias("second"), "lat", "lng")
    points = _split_into_chunks(pings, max_chunk_size).withColumn(
        "fix", when(isnotnull("lat") & isnotnull("lng"), fix)
    )
    chunk_window = Window.partitionBy("booking_id", *_CHUNK_KEYS).orderBy(*_PING_ORDER)
    steps = points.withColumns(
        {
            "step": row_number().over(chunk_window),
            "previous": _previous_non_null("fix", chunk_window),
        }
    )
    fix_step = when(col("fix").isNotNull(), col("step"))
    chunk_stats = (
        _with_leg_distance(steps, "previous", "fix")
        .groupBy("booking_id", *_CHUNK_KEYS)
        .agg(
            count("*").alias("pings"),
            count("fix").alias("fixes"),
            F.min("recorded_at").alias("started_at"),
            F.max("recorded_at").alias("ended_at"),
            F.sum("speed_mph").alias("speed_sum"),
            count("speed_mph").alias("speeds"),
            count_if("is_jump").alias("inner_jumps"),
            total("walked_km").alias("inner_km"),
            min_by("fix", fix_step).alias("first_fix"),
            max_by("fix", fix_step).alias("last_fix"),
        )
    )
    track_window = Window.partitionBy("booking_id").orderBy(*_CHUNK_KEYS)
    return (
        _with_leg_distance(
            chunk_stats.withColumn(
                "previous", _previous_non_null("last_fix", track_window)
            ),
            "previous",
            "first_fix",
        )
        .groupBy("booking_id")
        .agg(
            F.sum("pings").alias("pings"),
            F.sum("fixes").alias("fixes"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_speed_mph"),
            (F.sum("inner_jumps") + count_if("is_jump")).alias("jump_legs"),
            (F.sum("inner_km") + total("walked_km")).alias("distance_km"),
        )
    )


def _split_into_chunks(pings: DataFrame, max_chunk_size: int) -> DataFrame:
    """Deduplicate pings and add the chunk keys: `hour`, and `part` to split a walk's oversized hours."""
    hour_keys = ["booking_id", "hour"]
    pings_with_hour = pings.withColumn(
        "hour", floor(epoch_seconds(col("recorded_at")) / 3600)
    )
    points = deduplicate_by_key(
        pings_with_hour, "gps_id", *hour_keys, "recorded_at", "lat", "lng", "speed_mph"
    )
    hot_keys = broadcast_if_small(
        pings_with_hour.groupBy(hour_keys).count().where(col("count") > max_chunk_size)
    )
    unsplit_points = points.withColumn("part", lit(0))
    if hot_keys.isEmpty():
        return unsplit_points
    numbered = number_rows(
        points.join(hot_keys, hour_keys, "left_semi"), ["booking_id", *_PING_ORDER]
    ).rows
    split_points = numbered.withColumn(
        "part", floor(col("row_index") / max_chunk_size)
    ).drop("row_index")
    return unsplit_points.join(hot_keys, hour_keys, "left_anti").unionByName(
        split_points
    )


def _previous_non_null(column: str, window: WindowSpec) -> Column:
    return last(column, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_leg_distance(df: DataFrame, from_fix: str, to_fix: str) -> DataFrame:
    """Add `is_jump` and `walked_km`, which is null for jumps. Both are null if either fix is null."""
    start = col(from_fix)
    end = col(to_fix)
    leg_km = col("leg_km")
    legs = df.withColumn(
        "leg_km", great_circle_km(start["lat"], start["lng"], end["lat"], end["lng"])
    )
    is_jump = leg_km > MAX_SPEED_KMH * (end["second"] - start["second"]) / 3600
    return legs.withColumns({"is_jump": is_jump, "walked_km": when(~is_jump, leg_km)})
