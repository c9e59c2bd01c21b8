"""Weekly demand and surge patterns of completed bookings, based on the stored hour and day of week."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, posexplode, try_divide, when

from leashline import rules
from leashline.functions.calendar import is_peak, is_weekend
from leashline.functions.numeric import total
from leashline.functions.text import hour_label, short_day_name
from leashline.operators.selection import completed
from leashline.reports.tally import with_tally_measures


def demand_by_hour(bookings: DataFrame) -> DataFrame:
    """Count bookings per hour and flag peak hours. Hours without bookings are omitted."""
    hour = col("hour_of_day")
    counts = (
        completed(with_tally_measures(bookings))
        .groupBy(hour)
        .agg(F.sum("n_bookings").alias("bookings"))
    )
    return counts.select(
        hour,
        hour_label(hour).alias("hour_label"),
        "bookings",
        is_peak(hour).alias("is_peak"),
    )


def demand_matrix(bookings: DataFrame) -> DataFrame:
    """Return one row per day of week that has bookings, with a count for each operating hour (h06 to h20)."""
    hourly_counts = [
        _count_if(col("hour_of_day") == hour).alias(f"h{hour:02}")
        for hour in rules.OPERATING_HOURS
    ]
    return (
        completed(with_tally_measures(bookings))
        .groupBy("day_of_week")
        .agg(*hourly_counts)
    )


def demand_by_weekday(bookings: DataFrame) -> DataFrame:
    """Count bookings for all seven days of the week, with the matching weekday or weekend mean.

    The mean is over whole-period totals (five for weekdays, two for the weekend), not over dates.
    """
    day = col("day_of_week")
    week_counts = completed(with_tally_measures(bookings)).agg(
        array(*(_count_if(day == d) for d in rules.DAYS)).alias("week")
    )
    day_counts = week_counts.select(posexplode("week").alias("day_of_week", "bookings"))
    return day_counts.select(
        day,
        short_day_name(day).alias("day_label"),
        "bookings",
        is_weekend(day).alias("is_weekend"),
        avg("bookings")
        .over(Window.partitionBy(is_weekend(day)))
        .alias("avg_total_per_weekday"),
    )


def weekday_vs_weekend(bookings: DataFrame) -> DataFrame:
    """Return one row with the mean whole-period booking total per weekday and per weekend day."""
    weekend_flag = col("is_weekend")
    count = col("bookings")
    return demand_by_weekday(bookings).agg(
        avg(when(~weekend_flag, count)).alias("weekday_avg_total"),
        avg(when(weekend_flag, count)).alias("weekend_avg_total"),
    )


def surge_by_dimension(bookings: DataFrame, *dimensions: str) -> DataFrame:
    """Compute booking count and mean surge per value of each given calendar column in a single scan."""
    measures = ["n_bookings", "n_surges", "surge_total"]
    unpivoted = completed(with_tally_measures(bookings)).unpivot(
        measures, list(dimensions), "dimension", "value"
    )
    return unpivoted.groupBy("dimension", "value").agg(
        F.sum("n_bookings").alias("bookings"),
        try_divide(F.sum("surge_total"), F.sum("n_surges")).alias("avg_surge"),
    )


def _count_if(condition: Column) -> Column:
    return total(when(condition, col("n_bookings")))
