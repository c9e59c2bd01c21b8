"""Query wrappers for the streaming jobs. Each replays tables from `data_dir` and returns the final output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leashline.pricing.training import stored_surge_model
from leashline.sources.tables import Tables
from leashline.streaming.aggregates import slot_counts, walker_ratings
from leashline.streaming.feed_revenue import feed_revenue
from leashline.streaming.quotes import price_quotes
from leashline.streaming.replay import replay
from leashline.streaming.review_match import review_match
from leashline.streaming.sessions import walk_sessions


def stream_slot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running demand and revenue per hour."""
    return replay(Tables(spark, data_dir), ["bookings"], slot_counts)


def stream_walker_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running review ratings per walker."""
    return replay(Tables(spark, data_dir), ["reviews"], walker_ratings)


def stream_feed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals with the feed's corrections applied."""
    return replay(Tables(spark, data_dir), ["booking_feed"], feed_revenue)


def stream_walk_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions of each walk, split at gaps in the GPS signal."""
    return replay(Tables(spark, data_dir), ["gps_traces"], walk_sessions)


def stream_review_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed bookings with their timely reviews, including bookings that have none yet."""
    return replay(Tables(spark, data_dir), ["bookings", "reviews"], review_match)


def stream_price_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one quote per price request from the saved surge model, deduplicating retries."""
    tables = Tables(spark, data_dir)
    job_factory = partial(
        price_quotes, stored_surge_model(tables), tables["service_catalog"]
    )
    return replay(tables, ["price_requests"], job_factory)
