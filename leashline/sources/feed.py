"""Parse the nightly feed of raw CSV lines, each a new or corrected version of one booking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    from_csv,
    greatest,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType, StructField

from leashline.functions.numeric import first_match
from leashline.functions.text import is_full_match
from leashline.sources.schemas import BOOKING_COLUMNS, DOUBLE, INT, SCHEMAS, TIME

# Columns that order the versions of a booking; the greatest value is the latest version.
VERSION_COLUMNS = ("exported_at", "line_id")
VERSION_SCHEMA = "exported_at timestamp_ntz, line_id bigint"
REJECTED_SCHEMA = f"{VERSION_SCHEMA}, csv_line string, reject_reason string"

# Booking columns that may be empty in a feed line.
_NULLABLE_COLUMNS = (
    "walker_id",
    "pet_id",
    "zip",
    "lat",
    "lng",
    "surge_multiplier",
    "final_price",
    "status",
)

# Required format for each data type. Spark's casts alone would also accept 'NaN', ' 30' or '1d'.
_TYPE_PATTERNS = {
    INT: r"[+-]?\d+",
    DOUBLE: r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?",
    TIME: r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d",
}


def parse_feed(lines_df: DataFrame) -> DataFrame:
    """Add `reject_reason` and the booking columns, which are null for rejected lines.

    Empty lines and headers are skipped. Materialize the result before filtering on it, or
    predicate pushdown will cause each line to be parsed many times.
    """
    line = col("csv_line")
    string_schema = ", ".join(
        f"{name} string" for name in (*BOOKING_COLUMNS, "_misfit")
    )
    record = from_csv(
        line, string_schema, {"escape": '"', "columnNameOfCorruptRecord": "_misfit"}
    )
    raw_df = lines_df.where((line != "") & ~line.startswith("booking_id,")).withColumn(
        "text", record
    )
    typed_df = raw_df.withColumns(
        {field.name: _cast_field(field) for field in SCHEMAS["bookings"]}
    )

    null_checks = [
        isnull(name) for name in BOOKING_COLUMNS if name not in _NULLABLE_COLUMNS
    ]
    reason = first_match(
        [
            (isnotnull("text._misfit"), "field_count"),
            (greatest(*map(_has_unparseable_field, _TYPE_PATTERNS)), "bad_value"),
            (greatest(*null_checks), "missing_value"),
        ]
    )
    validated_df = typed_df.select(
        *lines_df.columns,
        reason.alias("reject_reason"),
        struct(*BOOKING_COLUMNS).alias("row"),
    )
    # Nulling the whole struct at once keeps the generated code small enough for the JVM to compile.
    accepted_row = when(isnull("reject_reason"), array("row"))
    return validated_df.select(
        *lines_df.columns, "reject_reason", inline_outer(accepted_row)
    )


def accepted_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(isnull("reject_reason")).select(
        *BOOKING_COLUMNS, *VERSION_COLUMNS
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.dropna(subset="reject_reason").select(
        *VERSION_COLUMNS, "csv_line", "reject_reason"
    )


def _cast_field(field: StructField) -> Column:
    value = col("text")[field.name].try_cast(field.dataType)
    return (
        when(F.abs(value) < float("inf"), value) if field.dataType == DOUBLE else value
    )


def _has_unparseable_field(kind: DataType) -> Column:
    """Check whether any non-empty field of this type is malformed or casts to null, using one regex match."""
    names = [field.name for field in SCHEMAS["bookings"] if field.dataType == kind]
    raw_values = [col("text")[name] for name in names]
    is_malformed = ~is_full_match(
        concat_ws(",", *raw_values, lit("")), f"(?:{_TYPE_PATTERNS[kind]},)*"
    )
    return greatest(
        is_malformed,
        *(raw.isNotNull() & isnull(name) for name, raw in zip(names, raw_values)),
    )
