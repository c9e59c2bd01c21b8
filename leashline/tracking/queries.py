"""GPS queries: each reads the tables in `data_dir` and returns its result."""

from pyspark.sql import DataFrame, SparkSession

from leashline.sources.tables import Tables, read_table
from leashline.tracking import areas, coverage, tracks


def trackable_walk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the GPS coverage of each trackable walk as full, partial or none."""
    tables = Tables(spark, data_dir)
    return coverage.walk_coverage(tables["bookings"], tables["gps_traces"])


def walk_track_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the duration, distance and speed of each tracked walk."""
    return tracks.summarize_tracks(read_table(spark, data_dir, "gps_traces"))


def walking_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected regions of frequently walked grid cells."""
    return areas.find_walking_areas(read_table(spark, data_dir, "gps_traces"))
