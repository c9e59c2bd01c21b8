"""Shared streaming utilities: file sources, deduplication and checkpointed execution.

No job sets a watermark, because corrections can arrive weeks late and must still be applied. State
is therefore retained indefinitely, in RocksDB and persisted tables, where it can exceed memory.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from leashline.session import runs_on_executors
from leashline.sources.schemas import SCHEMAS

MAX_BYTES_PER_BATCH = 256 * 2**30

# State store defaults, applied unless already set in the session.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a function that reads its output from `out_dir`."""

    spark: SparkSession
    out_dir: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the query or resume from its checkpoint with the given trigger, e.g. processingTime='1 minute'."""
        with _override_state_settings(self.spark):
            return self.writer.trigger(**trigger).start(
                checkpointLocation=f"{self.out_dir}/_checkpoint"
            )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def read_stream(spark: SparkSession, landing_dir: str, table_name: str) -> DataFrame:
    """Stream Parquet files recursively from `<landing_dir>/<table_name>` using the table's declared schema."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=MAX_BYTES_PER_BATCH
    )
    return reader.schema(SCHEMAS[table_name]).parquet(f"{landing_dir}/{table_name}")


def deduplicate_stream(stream_df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select `key` and `columns` and deduplicate by `key`, no matter how late a duplicate arrives.

    Streaming deduplication has no map-side combine, so a retry storm would go to a single task.
    To limit that skew, duplicates within each Arrow batch are dropped before the shuffle.
    """
    projected_df = stream_df.select(key, *columns)
    return projected_df.mapInArrow(
        _deduplicate_batches, projected_df.schema
    ).dropDuplicates([key])


@contextmanager
def _override_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults. A query copies the session config when it starts."""
    with _settings_lock:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_SETTINGS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@runs_on_executors
def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct_rows = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        yield from distinct_rows.to_batches()
