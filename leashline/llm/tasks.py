"""Helpers for running NumPy code on executors, over size-bounded slices of Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leashline.sources import storage
from leashline.sources.workspace import work_root

ColumnBatch = Mapping[str, ArrayLike]

# Small enough that the arrays derived from one slice fit in the CPU cache.
MAX_SLICE_BYTES = 1 << 17
MAX_SLICE_ROWS = 1 << 12

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source_file in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source_file.read_bytes(),
                )
        path = f"{work_root(spark)}/{_PACKAGE_DIR.name}-tasks.zip"
        storage.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def iter_slices(texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most `max_bytes` and `MAX_SLICE_ROWS` rows. An oversized text gets its own slice."""
    byte_offsets = np.append(
        0, np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    )
    start = 0
    while start < len(texts):
        max_stop = (
            int(
                np.searchsorted(
                    byte_offsets, byte_offsets[start] + max_bytes, side="right"
                )
            )
            - 1
        )
        stop = min(max(max_stop, start + 1), start + MAX_SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def normalize_text_array(texts: pa.Array) -> pa.StringArray:
    """Cast to `pa.string()` regardless of the session's Arrow settings, and replace nulls with empty strings."""
    return texts.cast(pa.string()).fill_null("")


def map_texts(
    spark: SparkSession,
    text: Column,
    func: Callable[[pa.StringArray], ColumnBatch],
    schema: str,
) -> Column:
    """Return a struct column computed by applying `func` to slices of whole texts. Nulls are passed as empty strings."""
    ship_library(spark)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch):
                yield pa.RecordBatch.from_pydict(
                    func(normalize_text_array(batch[row_slice])), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so that a filter on its result does not make Spark evaluate it twice.
    return arrow_udf(compute_batches, spark_schema).asNondeterministic()(text)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition and return its output as a DataFrame."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_pydict(x, arrow_schema) for x in func(batches)
        ),
        spark_schema,
    )
