"""Walker, owner and review queries. Each reads its input tables from `data_dir` and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from leashline import rules
from leashline.marketplace import (
    assignment,
    dispatch,
    lookup,
    owners,
    reviews,
    sentiment,
    supply,
    walkers,
)
from leashline.sources.tables import Tables, read_table


def walker_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the public profile of every walker."""
    return walkers.build_walker_directory(read_table(spark, data_dir, "walkers"))


def find_walkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the profile for each walker id in bookings, flagging unmatched ids."""
    tables = Tables(spark, data_dir)
    return walkers.find_walkers(tables["walkers"], tables["bookings"])


def walker_booking_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile and the 50 latest completed bookings for every walker id."""
    bookings, profiles = (
        read_table(spark, data_dir, name) for name in ("bookings", "walkers")
    )
    walker_ids = bookings.select("walker_id").union(profiles.select("user_id"))
    return lookup.look_up_bookings(bookings, profiles, walker_ids, rules.COMPLETED)


def walker_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed walks and revenue per walker, with a low-rating flag."""
    tables = Tables(spark, data_dir)
    return walkers.walker_performance(tables["bookings"], tables["walkers"])


def walker_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all walkers by number of walks."""
    return walkers.build_walker_leaderboard(read_table(spark, data_dir, "walkers"))


def walker_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per walker with booking, review and GPS tracking metrics."""
    tables = Tables(spark, data_dir)
    return walkers.build_walker_scorecard(
        tables["walkers"], tables["bookings"], tables["reviews"], tables["gps_traces"]
    )


def walker_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed bookings that overlap another one for the same walker."""
    return walkers.find_double_bookings(read_table(spark, data_dir, "bookings"))


def owners_without_pets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return owners with no registered pets."""
    tables = Tables(spark, data_dir)
    return owners.find_owners_without_pets(tables["pet_owners"], tables["pets"])


def pets_per_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every owner with their pet ids."""
    tables = Tables(spark, data_dir)
    return owners.collect_pets_per_owner(tables["pet_owners"], tables["pets"])


def owner_pet_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's pets in pages of ten, keeping rows small even for large accounts such as shelters."""
    tables = Tables(spark, data_dir)
    return owners.paginate_pets(tables["pet_owners"], tables["pets"])


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall rating and sentiment metrics."""
    return reviews.summarize_reviews(read_table(spark, data_dir, "reviews"))


def enrich_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews enriched with walker and pet names for display."""
    tables = Tables(spark, data_dir)
    return reviews.enrich_reviews(
        tables["reviews"], tables["bookings"], tables["walkers"], tables["pets"]
    )


def sentiment_label_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews whose sentiment label should be corrected to match the star rating."""
    return reviews.find_sentiment_label_repairs(read_table(spark, data_dir, "reviews"))


def review_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sentiment from review text for a chronological test split and for unlabelled reviews."""
    return sentiment.predict_review_sentiment(read_table(spark, data_dir, "reviews"))


def assign_walkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a nearby walker to each booking request, balancing load across walkers."""
    tables = Tables(spark, data_dir)
    return assignment.assign_walkers(
        tables["booking_requests"], tables["pet_owners"], tables["walkers"]
    )


def conflict_free_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each booking request to a nearby walker who is free at that time, if there is one."""
    tables = Tables(spark, data_dir)
    return dispatch.dispatch_requests(
        tables["booking_requests"],
        tables["pet_owners"],
        tables["walkers"],
        tables["service_catalog"],
    )


def zip_supply_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics on local walker shortages by zip and month."""
    tables = Tables(spark, data_dir)
    return supply.compute_supply_pressure(tables["bookings"], tables["walkers"])
