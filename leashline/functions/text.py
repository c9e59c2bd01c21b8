"""Column helpers for display labels, string matching and sentiment labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    regexp_substr,
    substring,
    when,
)

from leashline import rules
from leashline.functions.numeric import first_match


def hour_label(hour: Column) -> Column:
    """Format an hour as a time label, such as '7:00'."""
    return concat(hour.cast("string"), lit(":00"))


def day_name(day: Column) -> Column:
    return get(lit(list(rules.DAY_NAMES)), day)


def short_day_name(day: Column) -> Column:
    return substring(day_name(day), 1, 3)


def coalesce_subtotal_label(dimension: Column) -> Column:
    """Replace null with 'all', the label for a rolled-up dimension in a subtotal row."""
    return coalesce(dimension, lit("all"))


def first_word(text: Column) -> Column:
    """Return the first run of non-whitespace characters, or null if there is none."""
    return regexp_substr(text, lit(r"(?U)\S+"))


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether all of `text` matches `pattern`. Unlike `$`, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_valid_zip(zip_code: Column) -> Column:
    return is_full_match(zip_code, "[0-9]{5}")


def rating_to_sentiment(rating: Column) -> Column:
    """Map a star rating to a sentiment label, or null if the rating is null."""
    return (
        when(rating >= 4, "positive")
        .when(rating == 3, "neutral")
        .when(rating < 3, "negative")
    )


def format_sentiment_label(label: Column) -> Column:
    """Capitalize a sentiment label for display in reports."""
    return first_match((label == name, name.capitalize()) for name in rules.SENTIMENTS)


def known_sentiment(label: Column) -> Column:
    """Return the sentiment that matches `label` case-insensitively, or null if none does."""
    return first_match(
        (is_full_match(label, f"(?i){name}"), name) for name in rules.SENTIMENTS
    )
