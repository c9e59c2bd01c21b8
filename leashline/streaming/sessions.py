"""Sessionization of GPS pings that handles late and out-of-order events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from leashline.functions.calendar import epoch_seconds
from leashline.operators.intervals import merge_nearby_intervals
from leashline.operators.joins import mentioned_in
from leashline.sources.keyed_table import KeyedTable
from leashline.sources.workspace import temporary_table
from leashline.streaming.runtime import StreamJob, deduplicate_stream

# A gap between pings longer than this ends a session.
MAX_GAP_SECONDS = 300

_SESSION_SCHEMA = "booking_id string, session_start timestamp_ntz, session_end timestamp_ntz, pings bigint, max_speed_mph double"


def walk_sessions(pings: DataFrame, out_dir: str) -> StreamJob:
    """Incrementally maintain the `sessions` table, including open sessions.

    Without a watermark, Spark's session windows emit all sessions ever seen in every batch. Instead,
    new pings are merged into the stored sessions of the affected walks, and only those are upserted.
    """
    spark = pings.sparkSession
    sessions = KeyedTable(spark, f"{out_dir}/sessions", "booking_id", _SESSION_SCHEMA)
    aggregations = {"pings": F.sum("pings"), "max_speed_mph": F.max("max_speed_mph")}

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_table(
            spark, _aggregate_partial_sessions(batch)
        ) as partial_sessions:
            existing = mentioned_in(
                sessions.read(before=batch_id), partial_sessions, "booking_id"
            )
            merged = merge_nearby_intervals(
                existing.unionByName(partial_sessions),
                "booking_id",
                "session_start",
                "session_end",
                MAX_GAP_SECONDS,
                aggregations,
            )
            sessions.upsert(merged, batch_id)

    new_pings = deduplicate_stream(
        pings, "gps_id", "booking_id", "recorded_at", "speed_mph"
    )
    return StreamJob(
        spark, out_dir, new_pings.writeStream.foreachBatch(upsert_batch), sessions.read
    )


def _aggregate_partial_sessions(pings: DataFrame) -> DataFrame:
    """Pre-aggregate pings into time buckets of `MAX_GAP_SECONDS`.

    Pings in one bucket always share a session, so a walk's row count is bounded by its duration.
    """
    bucket = floor(epoch_seconds(col("recorded_at")) / MAX_GAP_SECONDS).alias("bucket")
    partial_sessions = pings.groupBy("booking_id", bucket).agg(
        F.min("recorded_at").alias("session_start"),
        F.max("recorded_at").alias("session_end"),
        count("*").alias("pings"),
        F.max("speed_mph").alias("max_speed_mph"),
    )
    return partial_sessions.drop("bucket")
