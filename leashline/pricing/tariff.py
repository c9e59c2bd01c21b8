"""Conversion of raw surge to client-facing prices, and rule-based pricing that needs no model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit, weekday, when

from leashline import rules
from leashline.functions.calendar import is_peak, is_weekend
from leashline.functions.numeric import clip, first_match, round_exact
from leashline.operators.joins import join_service_catalog
from leashline.operators.selection import deduplicate_by_key

# Rule-based demand factors by hour, weekday/weekend and month. The first match applies.
_HOUR_FACTORS = {
    rules.MORNING_PEAK: 1.8,
    rules.EVENING_PEAK: 1.5,
    (11, 12, 13): 0.9,
    rules.OPERATING_HOURS: 0.7,
}
_NIGHT_FACTOR = 0.05
_WEEKDAY_FACTOR = 1.2
_WEEKEND_FACTOR = 0.8
_SEASON_FACTORS = {(3, 4, 5, 9, 10): 1.3, (6, 7, 8): 1.0}
_WINTER_FACTOR = 0.75

# Demand at which rule-based pricing reaches its maximum markup over the minimum surge.
_SATURATING_DEMAND = 2
_MAX_MARKUP = 0.5


def with_price(df: DataFrame, raw_surge: Column) -> DataFrame:
    """Add `surge_multiplier`, clipped and rounded to four decimals, and the resulting `final_price`."""
    surge = col("surge_multiplier")
    return (
        df.withColumn("surge_multiplier", raw_surge)
        .withColumn("surge_multiplier", clip(surge, rules.MIN_SURGE, rules.MAX_SURGE))
        .withColumn("surge_multiplier", round_exact(surge, 4))
        .withColumn("final_price", round_exact(col("base_price") * surge, 2))
    )


def price_tier(surge: Column) -> Column:
    return (
        when(surge >= rules.HIGH_TIER_THRESHOLD, "high")
        .when(surge >= rules.MEDIUM_TIER_THRESHOLD, "medium")
        .when(surge.isNotNull(), "standard")
    )


def price_explanation(surge: Column, hour: Column) -> Column:
    """Return the message shown with a price. The percentage is truncated, not rounded, so 1.2 shows as 19%."""
    peak_message = format_string(
        "Peak hour — %d%% surge", ((surge - 1) * 100).cast("int")
    )
    return when(
        is_peak(hour) & (surge > rules.SURGE_EXPLANATION_THRESHOLD), peak_message
    ).otherwise("Standard pricing")


def demand_weight(timestamp: Column) -> Column:
    """Return the rule-based demand weight of a timestamp. Typical demand is close to 1."""
    hour = F.hour(timestamp)
    month = F.month(timestamp)
    hour_factor = first_match(
        ((hour.isin(*hours), factor) for hours, factor in _HOUR_FACTORS.items()),
        _NIGHT_FACTOR,
    )
    day_factor = when(is_weekend(weekday(timestamp)), _WEEKEND_FACTOR).otherwise(
        _WEEKDAY_FACTOR
    )
    season_factor = first_match(
        ((month.isin(*months), factor) for months, factor in _SEASON_FACTORS.items()),
        _WINTER_FACTOR,
    )
    return hour_factor * day_factor * season_factor


def with_rule_price(df: DataFrame) -> DataFrame:
    """Add rule-based prices from `scheduled_at`, `base_price` and `zip_factor` (treated as 1 if null)."""
    demand = col("demand_weight") * coalesce("zip_factor", lit(1.0))
    surge = rules.MIN_SURGE + clip(demand / _SATURATING_DEMAND, 0.0, 1.0) * _MAX_MARKUP
    return with_price(
        df.withColumn("demand_weight", demand_weight(col("scheduled_at"))), surge
    )


def rule_price(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rule-based price of each booking request with a scheduled time and a catalog service."""
    deduplicated = deduplicate_by_key(
        requests, "request_id", "service_type", "scheduled_at", "zip_factor"
    )
    priced = with_rule_price(
        join_service_catalog(
            deduplicated.dropna(subset="scheduled_at"),
            catalog,
            "base_price",
            how="inner",
        )
    )
    return priced.select(
        "request_id", "base_price", "demand_weight", "surge_multiplier", "final_price"
    )
