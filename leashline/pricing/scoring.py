"""Surge model scoring for price requests and weekly price schedules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, when, zeroifnull

from leashline import rules
from leashline.functions.calendar import is_peak
from leashline.functions.numeric import percent, round_exact
from leashline.functions.text import hour_label
from leashline.operators.grids import explode_weekly_grid
from leashline.operators.joins import join_service_catalog
from leashline.operators.selection import deduplicate_by_key
from leashline.operators.validation import (
    answer_valid,
    range_checks,
    with_validation_result,
)
from leashline.pricing.model import SurgeModel
from leashline.pricing.tariff import price_explanation, price_tier

_SLOT_COLUMNS = ("hour_of_day", "day_of_week", "month")
REQUEST_FIELDS = (*_SLOT_COLUMNS, "service_type", "zip_hour_demand")


def check_price_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fill defaults in batch or streaming requests, and add `base_price` and the validation result."""
    defaults = {
        "service_type": rules.DEFAULT_SERVICE,
        "zip_hour_demand": rules.DEFAULT_ZIP_DEMAND,
    }
    enriched = join_service_catalog(requests.fillna(defaults), catalog, "base_price")
    service_check = {"service_type": col("base_price").isNotNull()}
    checks = (
        range_checks(*_SLOT_COLUMNS) | service_check | range_checks("zip_hour_demand")
    )
    return with_validation_result(
        enriched.select(*requests.columns, "base_price"), checks
    )


def validate_price_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Deduplicate requests, fill defaults and report the fields that fail validation."""
    return check_price_requests(
        deduplicate_by_key(requests, "request_id", *REQUEST_FIELDS), catalog
    ).drop("base_price")


def score_price(
    model: SurgeModel, requests: DataFrame, catalog: DataFrame, out_dir: str
) -> DataFrame:
    """Deduplicate requests and score the valid ones. Write results and rejected requests to `out_dir`."""
    surge = col("surge_multiplier")
    hour = col("hour_of_day")

    def score_requests(valid_requests: DataFrame) -> DataFrame:
        return model.price(valid_requests).select(
            "request_id",
            "service_type",
            "base_price",
            surge,
            "final_price",
            "pricing_tier",
            is_peak(hour).alias("is_peak_hour"),
            price_explanation(surge, hour).alias("price_explanation"),
        )

    validated = check_price_requests(
        deduplicate_by_key(requests, "request_id", *REQUEST_FIELDS), catalog
    )
    return answer_valid(validated, score_requests, out_dir)


def price_schedule(
    model: SurgeModel, catalog: DataFrame, month: int = rules.DEFAULT_MONTH
) -> DataFrame:
    """Return surge and price per service and operating hour of a week, assuming one booking per zip and hour."""
    grid = explode_weekly_grid(catalog.select("service_type", "base_price"), month)
    return model.price(
        grid.withColumn("zip_hour_demand", lit(rules.DEFAULT_ZIP_DEMAND))
    ).select(
        "month",
        "day_of_week",
        "hour_of_day",
        "service_type",
        col("surge_multiplier").alias("surge"),
        "final_price",
    )


def tier_mix(schedule: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the `price_schedule` slot count per tier and the mean price for each catalog service."""
    slot_counts = {
        tier: count_if(price_tier(col("surge")) == tier)
        for tier in ("high", "medium", "standard")
    }

    def rounded_tier_pct(tier: str) -> Column:
        return (
            zeroifnull(F.round(percent(slot_counts[tier], F.count("surge"))))
            .cast("int")
            .alias(f"{tier}_pct")
        )

    service_slots = catalog.select("service_type").join(
        schedule, "service_type", "left"
    )
    tier_stats = service_slots.groupBy("service_type").agg(
        *(count.alias(f"{tier}_slots") for tier, count in slot_counts.items()),
        rounded_tier_pct("high"),
        rounded_tier_pct("medium"),
        avg("final_price").alias("avg_price"),
    )
    return tier_stats.withColumn("avg_price", round_exact(col("avg_price"), 2))


def price_curve(
    schedule: DataFrame, day_of_week: int = 0, service: str = rules.DEFAULT_SERVICE
) -> DataFrame:
    """Filter `price_schedule` to one day and service. Peak hours get the 'peak' band regardless of surge."""
    hour, surge = col("hour_of_day"), col("surge")
    band = (
        when(is_peak(hour), "peak")
        .when(surge >= rules.MEDIUM_TIER_THRESHOLD, "medium")
        .otherwise("standard")
    )
    day_schedule = schedule.where(
        (col("day_of_week") == day_of_week) & (col("service_type") == service)
    )
    return day_schedule.select(
        hour,
        hour_label(hour).alias("hour_label"),
        surge,
        "final_price",
        band.alias("band"),
    )
