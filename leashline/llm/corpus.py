"""Corpus table schemas and column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from leashline.session import shuffle_partitions

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_TYPE = "struct<id: bigint, content: bigint>"

_MAX_DOC_ID = 2**63 - 1


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, is `fold`. False for null IDs."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def document_key(docs_df: DataFrame) -> Column:
    """Build a key that identifies a document even if `doc_id` is null or reused. Only duplicate rows share a key.

    The key is never null and sorts by `doc_id`, nulls last.
    """
    content_hash = xxhash64(
        *(docs_df[name] for name in DOCUMENT_COLUMNS if name in docs_df.columns),
        docs_df["text"].isNull(),
    )
    # Cast to the type the key has once materialized. Otherwise a join would add a cast and an extra shuffle.
    return F.struct(coalesce(docs_df["doc_id"], lit(_MAX_DOC_ID)), content_hash).cast(
        KEY_TYPE
    )


def salt(spark: SparkSession) -> Column:
    """Return a salt column that spreads a hot key across the shuffle partitions. Materialize it before use."""
    return (
        pmod(xxhash64(monotonically_increasing_id()), shuffle_partitions(spark))
        .cast("int")
        .alias("salt")
    )


def get_unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing any existing columns with the same names."""
    temp_col = get_unused_column_name(df, "result")
    struct_df = df.select("*", struct.alias(temp_col))
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Used directly in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def uniform(*seeds: Column) -> Column:
    """Return a hash-based pseudo-random number strictly between 0 and 1 that is stable across task retries."""
    return (shiftrightunsigned(xxhash64(*seeds), 12) + 0.5) / 2.0**52
