"""CSV, JSON and Parquet I/O, and small DataFrames built from Python values.

Every writer overwrites the output of a previous run, but never its own input or unrelated files.
It returns a lazy read of the written data, so downstream steps use what was actually persisted.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, replace
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, TimestampNTZType

from leashline.sources import storage

# RFC 4180: include a header, escape quotes by doubling them, and preserve whitespace.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task per file), so keep them small.
_CSV_ROWS_PER_FILE = 1_000_000
_MULTI_LINE_MARKER = "_MULTILINE"


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, multi_line: bool = False
) -> DataFrame:
    """Read CSV with a header. Empty strings become null; a header mismatch or malformed value is an error.

    Large files are split across tasks unless multiline mode is enabled, either by `multi_line`
    or by the marker file that `write_csv` adds to its output directory.
    """
    multi_line = multi_line or storage.exists(spark, f"{path}/{_MULTI_LINE_MARKER}")
    reader = spark.read.options(
        **_CSV_DIALECT, multiLine=multi_line, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(schema).csv(path)


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write UTF-8 CSV with a header. Timestamps are ISO 8601, with fractional seconds only if nonzero."""
    iso_timestamps = {
        field.name: replace(col(field.name).cast("string"), lit(" "), lit("T"))
        for field in rows.schema
        if isinstance(field.dataType, TimestampNTZType)
    }
    writer = _overwrite_writer(rows.withColumns(iso_timestamps), path)
    writer.options(
        **_CSV_DIALECT, emptyValue="", maxRecordsPerFile=_CSV_ROWS_PER_FILE
    ).csv(path)
    storage.write_text(rows.sparkSession, f"{path}/{_MULTI_LINE_MARKER}")
    return read_csv(rows.sparkSession, path, rows.schema)


def write_json(rows: DataFrame, path: str) -> DataFrame:
    """Write one JSON record per line, including null fields."""
    _overwrite_writer(rows, path).json(path, ignoreNullFields=False)
    return rows.sparkSession.read.json(path, schema=rows.schema, mode="FAILFAST")


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    _overwrite_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of constants or model parameters as a local relation, so Spark knows its size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    storage.require_no_source_overlap(rows.sparkSession, path, rows)
    storage.require_safe_to_overwrite(rows.sparkSession, path)
    return rows.write.mode("overwrite")
