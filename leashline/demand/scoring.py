"""Demand model inference: batch scoring of requests and weekly forecasts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, try_divide

from leashline import rules
from leashline.demand.model import DemandModel
from leashline.functions.calendar import is_peak
from leashline.functions.numeric import first_match
from leashline.functions.text import day_name
from leashline.operators.grids import explode_weekly_grid, join_counts_to_grid
from leashline.operators.selection import deduplicate_by_key
from leashline.operators.validation import (
    answer_valid,
    range_checks,
    with_validation_result,
)
from leashline.sources.formats import create_local_table

_SLOT_COLUMNS = ("hour_of_day", "day_of_week", "month")

# Heatmap band -> exclusive lower bound, as a fraction of the maximum predicted demand.
_INTENSITY_THRESHOLDS = {3: 0.75, 2: 0.5, 1: 0.25}


def validate_demand_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by `request_id`, apply the default year and list any invalid fields."""
    year = coalesce("year", lit(rules.DEFAULT_YEAR)).alias("year")
    return with_validation_result(
        deduplicate_by_key(requests, "request_id", *_SLOT_COLUMNS, year),
        range_checks(*_SLOT_COLUMNS),
    )


def score_demand(model: DemandModel, requests: DataFrame, out_dir: str) -> DataFrame:
    """Score each valid request once, writing predictions and rejected requests to `out_dir`."""

    def score_requests(valid_requests: DataFrame) -> DataFrame:
        forecast = model.forecast_many(
            valid_requests.select("request_id", *_SLOT_COLUMNS, "year")
        )
        return forecast.withColumn("is_peak_hour", is_peak(col("hour_of_day")))

    return answer_valid(validate_demand_requests(requests), score_requests, out_dir)


def forecast_week(
    model: DemandModel, month: int = rules.DEFAULT_MONTH, year: int = rules.DEFAULT_YEAR
) -> DataFrame:
    """Forecast bookings for each operating hour of a week in the given month and year."""
    grid = explode_weekly_grid(
        create_local_table(model.prior.sparkSession, [[year]], "year int"), month
    )
    return model.forecast(grid).select(
        *grid.columns,
        day_name(col("day_of_week")).alias("day_label"),
        col("predicted_bookings").alias("predicted"),
        is_peak(col("hour_of_day")).alias("is_peak"),
    )


def average_forecast_by_hour(weekly_forecast: DataFrame) -> DataFrame:
    """Average the output of `forecast_week` by operating hour, filling missing hours with 0."""
    hours = create_local_table(
        weekly_forecast.sparkSession,
        [[hour] for hour in rules.OPERATING_HOURS],
        "hour_of_day int",
    )
    return join_counts_to_grid(
        hours,
        weekly_forecast.groupBy("hour_of_day").agg(avg("predicted").alias("hour_avg")),
        "hour_avg",
    )


def compute_forecast_intensity(weekly_forecast: DataFrame) -> DataFrame:
    """Normalize the output of `forecast_week` by its maximum, bucket it into four bands and add hourly averages."""
    period_cols = ["year", "month"]
    intensity = try_divide(
        "predicted", F.max("predicted").over(Window.partitionBy(*period_cols))
    )
    return weekly_forecast.withColumn("intensity", intensity).select(
        "day_of_week",
        "hour_of_day",
        "predicted",
        "intensity",
        first_match(
            (
                (col("intensity") > threshold, band)
                for band, threshold in _INTENSITY_THRESHOLDS.items()
            ),
            0,
        ).alias("band"),
        avg("predicted")
        .over(Window.partitionBy(*period_cols, "hour_of_day"))
        .alias("hour_avg"),
        "is_peak",
    )
