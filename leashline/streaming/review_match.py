"""Join a stream of reviews to a stream of bookings, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, floor, lit, struct

from leashline.functions.calendar import add_minutes, seconds_between
from leashline.operators.joins import mentioned_in, union_by_name
from leashline.operators.selection import completed, deduplicate_by_key
from leashline.sources.keyed_table import KeyedTable
from leashline.sources.workspace import temporary_table
from leashline.streaming.runtime import StreamJob

# A review is timely if posted within this inclusive range of hours after the booking's start.
REVIEW_WINDOW_HOURS = (1, 72)

_BOOKING_EVENT_COLUMNS = ("booking_id", "scheduled_at")
_REVIEW_EVENT_COLUMNS = ("review_id", "booking_id", "rating", "posted_at")
_EVENT_SCHEMA = (
    "event_id string, booking_id string, scheduled_at timestamp_ntz, "
    "review_id string, rating int, posted_at timestamp_ntz"
)
_MATCH_SCHEMA = "booking_id string, timely_reviews bigint, first_review_id string, first_rating int, minutes_to_review bigint"


def match_reviews(bookings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each booking's timely review count and first timely review. Inputs must be deduplicated."""
    scheduled_at = col("scheduled_at")
    posted_at = col("posted_at")
    in_window = posted_at.between(
        *(add_minutes(scheduled_at, lit(hours * 60)) for hours in REVIEW_WINDOW_HOURS)
    )
    timely_df = reviews.join(bookings, "booking_id").where(in_window)
    # Union in all bookings to retain those without reviews. With an outer join, Spark would reuse the
    # join's partitioning for the aggregation and could not split partitions skewed by a hot booking.
    review = struct(posted_at, "review_id", "rating").alias("review")
    combined_df = union_by_name([timely_df.select(*bookings.columns, review), bookings])
    first_review = F.min("review")
    return combined_df.groupBy("booking_id").agg(
        count("review").alias("timely_reviews"),
        first_review["review_id"].alias("first_review_id"),
        first_review["rating"].alias("first_rating"),
        floor(
            seconds_between(F.min(scheduled_at), first_review["posted_at"]) / 60
        ).alias("minutes_to_review"),
    )


def review_match(bookings: DataFrame, reviews: DataFrame, out_dir: str) -> StreamJob:
    """Maintain the `matches` table for all completed bookings, including those without a review yet.

    Spark's stream-stream outer join requires a watermark and would drop late data. Instead, both
    sides are persisted to a table, and each micro-batch recomputes only the affected bookings.
    """
    spark = bookings.sparkSession
    events_table = KeyedTable(
        spark, f"{out_dir}/events", "event_id", _EVENT_SCHEMA, sort_by="booking_id"
    )
    matches_table = KeyedTable(spark, f"{out_dir}/matches", "booking_id", _MATCH_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = events_table.upsert(batch_df.distinct(), batch_id)
        with temporary_table(
            spark,
            mentioned_in(events_table.read_with_repeats(), incoming_df, "booking_id"),
        ) as events_df:
            affected_bookings_df = deduplicate_by_key(
                events_df.dropna(subset="scheduled_at"), *_BOOKING_EVENT_COLUMNS
            )
            candidate_reviews_df = deduplicate_by_key(
                events_df.dropna(subset="review_id"), *_REVIEW_EVENT_COLUMNS
            )
            matches_table.upsert(
                match_reviews(affected_bookings_df, candidate_reviews_df), batch_id
            )

    event_stream = union_by_name(
        [
            _as_events(completed(bookings), *_BOOKING_EVENT_COLUMNS),
            _as_events(reviews, *_REVIEW_EVENT_COLUMNS),
        ]
    )
    return StreamJob(
        spark,
        out_dir,
        event_stream.writeStream.foreachBatch(process_batch),
        matches_table.read,
    )


def _as_events(df: DataFrame, key: str, *columns: str) -> DataFrame:
    return df.select(concat(lit(f"{key}="), key).alias("event_id"), key, *columns)
