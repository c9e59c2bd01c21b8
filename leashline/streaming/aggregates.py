"""Stateful streaming aggregations. Each micro-batch upserts only the rows that changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct

from leashline import rules
from leashline.functions.calendar import truncate_to_hour
from leashline.functions.numeric import total
from leashline.functions.text import rating_to_sentiment
from leashline.operators.selection import completed
from leashline.sources.keyed_table import KeyedTable
from leashline.streaming.runtime import StreamJob, deduplicate_stream


def slot_counts(bookings: DataFrame, out_dir: str) -> StreamJob:
    """Maintain the `slots` table: completed bookings, revenue and average surge per hour."""
    completed_df = deduplicate_stream(
        completed(bookings),
        "booking_id",
        "scheduled_at",
        "final_price",
        "surge_multiplier",
    )
    slots_df = completed_df.groupBy(
        truncate_to_hour("scheduled_at").alias("slot_start")
    ).agg(
        count("*").alias("booking_count"),
        total("final_price").alias("revenue"),
        avg("surge_multiplier").alias("avg_surge"),
    )
    return _build_upsert_job(slots_df, "slot_start", out_dir, "slots")


def walker_ratings(reviews: DataFrame, out_dir: str) -> StreamJob:
    """Maintain the `ratings` table: each walker's average rating, latest rating and low-rating flag."""
    rating = col("rating")
    valid_df = reviews.where(
        col("walker_id").isNotNull() & rating.between(rules.MIN_STARS, rules.MAX_STARS)
    )
    # Put the rating after the sort keys in a struct, so a single max returns the latest review.
    latest_review = F.max(struct("posted_at", "review_id", rating))
    ratings_df = (
        deduplicate_stream(valid_df, "review_id", "walker_id", "rating", "posted_at")
        .groupBy("walker_id")
        .agg(
            count("*").alias("reviews"),
            avg(rating).alias("avg_rating"),
            count_if(rating_to_sentiment(rating) == "negative").alias(
                "negative_reviews"
            ),
            (avg(rating) < rules.LOW_RATING_THRESHOLD).alias("low_rating"),
            latest_review["posted_at"].alias("last_posted_at"),
            latest_review["rating"].alias("last_rating"),
        )
    )
    return _build_upsert_job(ratings_df, "walker_id", out_dir, "ratings")


def _build_upsert_job(
    agg_df: DataFrame, key: str, out_dir: str, table_name: str
) -> StreamJob:
    spark = agg_df.sparkSession
    table = KeyedTable(spark, f"{out_dir}/{table_name}", key, agg_df.schema.toDDL())
    return StreamJob(
        spark,
        out_dir,
        agg_df.writeStream.outputMode("update").foreachBatch(table.upsert),
        table.read,
    )
