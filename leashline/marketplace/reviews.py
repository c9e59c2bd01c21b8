"""Summarize and enrich client reviews, and find sentiment labels that need correcting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit

from leashline.functions.numeric import percent
from leashline.functions.text import (
    first_word,
    rating_to_sentiment,
    format_sentiment_label,
)
from leashline.operators.selection import deduplicate_by_key

# Fallback display names used when the walker or pet name is unknown.
DEFAULT_WALKER_NAME = "your walker"
DEFAULT_PET_NAME = "your dog"


def summarize_reviews(reviews: DataFrame) -> DataFrame:
    """Return one row with the mean rating and the percentages of all reviews labelled positive and negative."""
    label = col("sentiment_label")
    return reviews.agg(
        avg("rating").alias("avg_rating"),
        percent(count_if(label == "positive"), count("*")).alias("positive_pct"),
        percent(count_if(label == "negative"), count("*")).alias("negative_pct"),
    )


def enrich_reviews(
    reviews: DataFrame, bookings: DataFrame, walkers: DataFrame, pets: DataFrame
) -> DataFrame:
    """Deduplicate reviews and add the walker's first name and the name of the pet on the booking."""
    walker_names = walkers.select(
        col("user_id").alias("walker_id"), first_word(col("name")).alias("walker")
    )
    pet_names = pets.where(col("name") != "").select("pet_id", col("name").alias("pet"))
    booked_pets = deduplicate_by_key(bookings, "booking_id", "pet_id").join(
        pet_names, "pet_id"
    )
    return (
        deduplicate_by_key(
            reviews, "review_id", "booking_id", "walker_id", "rating", "body"
        )
        .join(booked_pets, "booking_id", "left")
        .join(walker_names, "walker_id", "left")
        .select(
            "review_id",
            "booking_id",
            "rating",
            "body",
            coalesce("walker", lit(DEFAULT_WALKER_NAME)).alias("walker_first_name"),
            coalesce("pet", lit(DEFAULT_PET_NAME)).alias("pet_name"),
        )
    )


def find_sentiment_label_repairs(reviews: DataFrame) -> DataFrame:
    """Return rated reviews whose stored sentiment label is missing or inconsistent with the rating."""
    labels = reviews.where(col("rating").isNotNull()).withColumns(
        {
            "stored_label": col("sentiment_label"),
            "derived_label": rating_to_sentiment(col("rating")),
        }
    )
    mismatched = labels.where(~col("stored_label").eqNullSafe(col("derived_label")))
    repairs = deduplicate_by_key(
        mismatched, "review_id", "rating", "stored_label", "derived_label"
    )
    return repairs.withColumn(
        "display_label", format_sentiment_label(col("derived_label"))
    )
