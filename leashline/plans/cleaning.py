"""Publish deduplicated marketplace tables with valid foreign keys and an audit log of every change."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    inline,
    lit,
    lower,
    lpad,
    size,
    struct,
    transform,
    trim,
    when,
)

from leashline.functions.calendar import calendar_columns
from leashline.functions.text import is_full_match
from leashline.operators.joins import split_by_bloom_filter, union_by_name
from leashline.session import run_concurrently
from leashline.sources.formats import write_parquet
from leashline.sources.releases import ReleaseStore
from leashline.sources.schemas import FOREIGN_KEYS
from leashline.sources.storage import require_no_source_overlap
from leashline.sources.tables import Tables
from leashline.sources.workspace import temporary_table

# Dependency order: tables in each stage only reference tables from earlier stages.
_CLEANING_STAGES = (
    ("pet_owners", "walkers"),
    ("pets",),
    ("bookings",),
    ("gps_traces", "reviews"),
)

_BROKEN_REFERENCES_TYPE = "array<struct<column: string, value: string>>"


def publish_clean_dataset(tables: Tables, out_dir: str) -> DataFrame:
    """Publish the six tables as a new version in `out_dir` and return the audit log.

    Rows are deduplicated and repaired. Rows that reference an unpublished parent row are instead written
    to `quarantine` unrepaired. Readers see the previous version until all writes complete.
    """
    spark = tables.spark
    source_tables = tables.marketplace()
    log_dfs = []
    require_no_source_overlap(spark, out_dir, *source_tables.values())
    with ReleaseStore(spark, out_dir).publishing() as version:
        for stage in _CLEANING_STAGES:
            log_dfs += run_concurrently(
                spark,
                *(
                    partial(_publish_table, name, source_tables[name], version)
                    for name in stage
                ),
            )
    return union_by_name(log_dfs)


def read_clean_tables(spark: SparkSession, out_dir: str) -> Tables:
    """Return the most recently published tables in `out_dir`."""
    return Tables(spark, ReleaseStore(spark, out_dir).current())


def _publish_table(name: str, rows: DataFrame, version: str) -> DataFrame:
    """Write one cleaned table, its quarantined rows and its audit log, and return the log."""
    spark = rows.sparkSession
    repairs = _repair_expressions(name, rows.columns)
    with _deduplicate_and_check_references(
        name, rows, Tables(spark, version)
    ) as validated_df:
        is_valid = size("broken_references") == 0
        clean_df = (
            validated_df.where(is_valid).withColumns(repairs).select(*rows.columns)
        )
        log_df, *_ = run_concurrently(
            spark,
            lambda: write_parquet(
                _log(name, validated_df, repairs), f"{version}/log/{name}"
            ),
            lambda: write_parquet(clean_df, f"{version}/{name}.parquet"),
            lambda: write_parquet(
                validated_df.where(~is_valid).drop("copies"),
                f"{version}/quarantine/{name}",
            ),
        )
    return log_df


@contextmanager
def _deduplicate_and_check_references(
    name: str, rows: DataFrame, published: Tables
) -> Iterator[DataFrame]:
    """Yield the distinct rows with their occurrence count (`copies`) and `broken_references`.

    Violations are detected from the key columns alone. Only candidate rows that may have a violation
    are shuffled and materialized in full.
    """
    spark = rows.sparkSession
    parents = _parent_ids(name, published)
    with temporary_table(spark, _find_key_violations(rows, parents)) as violations_df:
        violations = {
            key: violations_df.where(col("column") == key).select("value")
            for key in (rows.columns[0], *parents)
        }
        candidates_df, valid_df = split_by_bloom_filter(rows, violations)
        deduped_df = candidates_df.groupBy(*rows.columns).agg(
            count("*").alias("copies")
        )
        orphan_keys = {column: violations[column] for column in parents}
        with temporary_table(
            spark, _with_broken_references(deduped_df, orphan_keys)
        ) as validated_df:
            valid_defaults = {
                "copies": lit(1),
                "broken_references": array().cast(_BROKEN_REFERENCES_TYPE),
            }
            yield union_by_name([validated_df, valid_df.withColumns(valid_defaults)])


def _parent_ids(name: str, published: Tables) -> dict[str, DataFrame]:
    """Map each foreign key column of the table to the published IDs of its parent table."""
    parents = {}
    for parent_key, references in FOREIGN_KEYS.items():
        parent_table, parent_id = parent_key.split(".")
        for column in (
            ref.removeprefix(f"{name}.")
            for ref in references
            if ref.startswith(f"{name}.")
        ):
            parents[column] = published[parent_table].select(parent_id)
    return parents


def _find_key_violations(
    rows: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return duplicate primary keys and orphaned foreign keys as distinct (`column`, `value`) pairs."""
    primary_key = rows.columns[0]
    violations = {
        primary_key: rows.groupBy(primary_key).count().where(col("count") > 1)
    }
    for column, parent_ids_df in parents.items():
        violations[column] = (
            rows.select(column)
            .dropna()
            .distinct()
            .join(parent_ids_df.toDF(column), column, "left_anti")
        )
    return union_by_name(
        keys_df.select(lit(column), column).toDF("column", "value")
        for column, keys_df in violations.items()
    )


def _with_broken_references(
    rows: DataFrame, orphan_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Add `broken_references`, an array of (`column`, `value`) structs for the row's orphaned foreign keys."""
    joined_df, violation_exprs = rows, []
    for column, keys_df in orphan_keys.items():
        foreign_key = col(column)
        orphan_key = col(f"unknown_{column}")
        joined_df = joined_df.join(
            keys_df.toDF(f"unknown_{column}"), foreign_key == orphan_key, "left"
        )
        violation_exprs.append(
            when(
                orphan_key.isNotNull(), struct(lit(column), foreign_key.alias("value"))
            )
        )
    broken_references = array_compact(
        array(*violation_exprs).cast(_BROKEN_REFERENCES_TYPE)
    )
    return joined_df.select(*rows.columns, broken_references.alias("broken_references"))


def _repair_expressions(name: str, columns: list[str]) -> dict[str, Column]:
    """Map each repairable column of the table to an expression for its corrected value."""
    zip_code = col("zip")
    repairs = {
        "status": lower(trim("status")),
        "sentiment_label": lower(trim("sentiment_label")),
        "zip": when(
            is_full_match(zip_code, "[0-9]{1,4}"), lpad(zip_code, 5, "0")
        ).otherwise(zip_code),
        **(calendar_columns(col("scheduled_at")) if name == "bookings" else {}),
    }
    return {column: expr for column, expr in repairs.items() if column in columns}


def _log(
    name: str, validated_df: DataFrame, repairs: Mapping[str, Column]
) -> DataFrame:
    primary_key = validated_df.columns[0]
    broken_references = col("broken_references")

    def build_entry(
        column: Column | str,
        action: str,
        old_value: Column | None = None,
        new_value: Column | None = None,
    ) -> Column:
        fields = {
            "column_name": column,
            "action": action,
            "old_value": old_value,
            "new_value": new_value,
        }
        return struct(
            *(lit(value).cast("string").alias(field) for field, value in fields.items())
        )

    dedup_entry = when(col("copies") > 1, build_entry(primary_key, "deduplicated"))
    repair_entries = (
        when(
            (size(broken_references) == 0) & (col(column) != expr),
            build_entry(column, "repaired", col(column), expr),
        )
        for column, expr in repairs.items()
    )
    quarantine_entries = transform(
        broken_references,
        lambda ref: build_entry(ref["column"], "quarantined", ref["value"]),
    )
    entries = concat(
        array_compact(array(dedup_entry, *repair_entries)), quarantine_entries
    )
    return validated_df.select(
        lit(name).alias("table_name"), col(primary_key).alias("row_id"), inline(entries)
    )
