"""Walker profiles, rankings and workload."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    least,
    substring,
    substring_index,
    when,
)

from leashline import rules
from leashline.functions.calendar import add_minutes
from leashline.functions.numeric import holds, percent, total
from leashline.operators.intervals import with_overlap_counts
from leashline.operators.ordering import with_position
from leashline.operators.selection import completed, has_status, deduplicate_by_key

PUBLIC_PROFILE_COLUMNS = ("name", "email", "zip", "rating", "total_walks")


def build_walker_directory(walkers: DataFrame) -> DataFrame:
    """Select the public profile columns and add `is_complete`, which is true if none are null."""
    public_columns = ["user_id", *PUBLIC_PROFILE_COLUMNS]
    is_complete = least(*(col(name).isNotNull() for name in public_columns))
    return walkers.select(*public_columns, is_complete.alias("is_complete"))


def find_walkers(walkers: DataFrame, walker_ids: DataFrame) -> DataFrame:
    """Return the public profile for each distinct `walker_id` in `walker_ids`, with `found` false if unmatched."""
    distinct_ids = walker_ids.select("walker_id").dropna().distinct()
    joined = distinct_ids.join(walkers, col("walker_id") == col("user_id"), "left")
    return joined.select(
        "walker_id", col("user_id").isNotNull().alias("found"), *PUBLIC_PROFILE_COLUMNS
    )


def walker_performance(bookings: DataFrame, walkers: DataFrame) -> DataFrame:
    """Return walk count and revenue for known walkers with completed bookings, ranked by ascending walk count."""
    by_walker = completed(bookings).groupBy("walker_id")
    metrics = by_walker.agg(
        count("*").alias("walks"), total("final_price").alias("revenue")
    )
    performance = metrics.join(walkers, col("walker_id") == col("user_id")).select(
        "walker_id",
        "name",
        "rating",
        "walks",
        "revenue",
        holds(col("rating") < rules.LOW_RATING_THRESHOLD).alias("low_rating"),
    )
    return with_position(performance, ["walks", "walker_id"])


def build_walker_leaderboard(walkers: DataFrame) -> DataFrame:
    """Rank all walkers by their stored `total_walks` and add the dashboard's badge columns."""
    profiles = walkers.select("user_id", "name", "rating", "total_walks")
    ranked = with_position(profiles, [desc("total_walks"), "user_id"])
    max_walks = walkers.agg(F.max("total_walks")).scalar()
    return ranked.select(
        "user_id",
        "position",
        "total_walks",
        percent(col("total_walks"), max_walks).alias("pct_of_leader"),
        (col("position") <= 3).alias("is_top_three"),
        holds(col("rating") >= rules.TOP_RATING_THRESHOLD).alias("is_top_rated"),
        substring_index("name", " ", 1).alias("first_name"),
        substring("name", 1, 1).alias("initial"),
    )


def walker_totals(walkers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Recompute `total_walks` from completed bookings, keeping the old value as `previous_total`."""
    by_walker = completed(bookings).groupBy(col("walker_id").alias("user_id"))
    walk_counts = by_walker.agg(count_distinct("booking_id").alias("total_walks"))
    joined = walkers.withColumnRenamed("total_walks", "previous_total").join(
        walk_counts, "user_id", "left"
    )
    return joined.fillna(0, ["total_walks"]).select(*walkers.columns, "previous_total")


def build_walker_scorecard(
    walkers: DataFrame, bookings: DataFrame, reviews: DataFrame, pings: DataFrame
) -> DataFrame:
    """Return booking, repeat-client, review and tracking metrics for every walker, including those with no activity.

    Each table is aggregated to one row per walker before joining, so large agency accounts do not skew the joins.
    """
    is_completed = has_status(rules.COMPLETED)
    aggregations = {
        "bookings": count("*"),
        "completed": count_if(is_completed),
        "cancelled": count_if(has_status(rules.CANCELLED)),
        "no_shows": count_if(has_status(rules.NO_SHOW)),
        "revenue": total(when(is_completed, col("final_price"))),
    }
    booking_metrics = (
        deduplicate_by_key(
            bookings, "booking_id", "walker_id", "client_id", "status", "final_price"
        )
        .groupBy("walker_id", "client_id")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .groupBy("walker_id")
        .agg(
            *(F.sum(name).alias(name) for name in aggregations),
            count_if(col("completed") >= 1).alias("clients"),
            count_if(col("completed") >= 2).alias("repeat_clients"),
        )
    )
    valid_rating = when(
        col("rating").between(rules.MIN_STARS, rules.MAX_STARS), col("rating")
    )
    review_metrics = (
        deduplicate_by_key(reviews, "review_id", "walker_id", "rating")
        .groupBy("walker_id")
        .agg(count("*").alias("reviews"), avg(valid_rating).alias("avg_review_rating"))
    )
    tracking_metrics = pings.groupBy("walker_id").agg(
        count_distinct("booking_id").alias("tracked_walks")
    )

    scorecard = walkers.select(col("user_id").alias("walker_id"))
    for metrics in (booking_metrics, review_metrics, tracking_metrics):
        scorecard = scorecard.join(metrics, "walker_id", "left")
    return scorecard.fillna(
        0, [name for name in scorecard.columns if name != "avg_review_rating"]
    )


def find_double_bookings(bookings: DataFrame) -> DataFrame:
    """Return completed bookings that overlap others for the same walker, with the number of overlaps."""
    assigned = completed(bookings).where(
        col("walker_id").isNotNull() & (col("duration_min") > 0)
    )
    ends_at = add_minutes(col("scheduled_at"), col("duration_min")).alias("ends_at")
    intervals = deduplicate_by_key(
        assigned, "booking_id", "walker_id", "scheduled_at", ends_at
    )
    return with_overlap_counts(intervals, "walker_id", "scheduled_at", "ends_at").where(
        col("overlap_count") > 0
    )
