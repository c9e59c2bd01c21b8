"""Calendar expressions on local wall-clock timestamps.

All timestamps are TIMESTAMP_NTZ. Times of day are never converted through the session time zone,
so results are identical on any cluster, including across daylight saving time transitions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    lit,
    make_dt_interval,
    month,
    to_date,
    trunc,
    weekday,
)

from leashline import rules


def is_peak(hour: Column) -> Column:
    return hour.isin(*rules.MORNING_PEAK, *rules.EVENING_PEAK)


def is_weekend(day: Column) -> Column:
    return day.isin(*rules.WEEKEND)


def time_flags(hour: Column, day: Column) -> dict[str, Column]:
    """Return the 0/1 indicator columns for an hour and weekday, keyed by column name."""
    return {
        "is_peak_hour": is_peak(hour).cast("int"),
        "is_weekend": is_weekend(day).cast("int"),
        "is_morning": hour.isin(*rules.MORNING_PEAK).cast("int"),
        "is_evening": hour.isin(*rules.EVENING_PEAK).cast("int"),
    }


def calendar_columns(timestamp: Column) -> dict[str, Column]:
    """Derive a booking's five calendar columns from `timestamp`, keyed by column name."""
    hour = F.hour(timestamp)
    day = weekday(timestamp)
    return {
        "hour_of_day": hour,
        "day_of_week": day,
        "month": month(timestamp),
        "is_peak_hour": is_peak(hour).cast("int"),
        "is_weekend": is_weekend(day).cast("int"),
    }


def month_start(timestamp: Column | str) -> Column:
    """Truncate to the first day of the month, a cheaper grouping key than a formatted month string."""
    return trunc(to_date(timestamp), "month")


def year_month(timestamp: Column | str) -> Column:
    return date_format(to_date(timestamp), "yyyy-MM")


def at_hour(date: Column, hour: Column) -> Column:
    return add_minutes(date.cast("timestamp_ntz"), hour * 60)


def truncate_to_hour(timestamp: Column | str) -> Column:
    return at_hour(to_date(timestamp), F.hour(timestamp))


def add_minutes(timestamp: Column, minutes: Column) -> Column:
    return timestamp + make_dt_interval(mins=minutes)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole wall-clock seconds from `start` to `end`."""
    return (end - start).cast("long")


def epoch_seconds(timestamp: Column) -> Column:
    return seconds_between(lit("1970-01-01").cast("timestamp_ntz"), timestamp)
