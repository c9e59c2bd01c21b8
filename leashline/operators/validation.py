"""Batch request validation. Invalid requests are flagged with their errors and never fail the job."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, least, lit, when

from leashline.functions.numeric import holds
from leashline.session import run_concurrently
from leashline.sources.formats import write_parquet
from leashline.sources.workspace import materialize, releasing_intermediates

# Inclusive (min, max) bounds for each request field.
_VALID_RANGES = {
    "hour_of_day": (0, 23),
    "day_of_week": (0, 6),
    "month": (1, 12),
    "zip_hour_demand": (1, 20),
}


def range_checks(*fields: str) -> dict[str, Column]:
    return {field: col(field).between(*_VALID_RANGES[field]) for field in fields}


def with_validation_result(
    requests_df: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    """Add `is_valid` and `errors`, a comma-separated list of the checks that evaluate to false or null."""
    check_results = {name: holds(check) for name, check in checks.items()}
    return requests_df.withColumns(
        {
            "is_valid": least(lit(True), *check_results.values()),
            "errors": concat_ws(
                ",", *(when(~passed, name) for name, passed in check_results.items())
            ),
        }
    )


@releasing_intermediates()
def answer_valid(
    checked: DataFrame, answer: Callable[[DataFrame], DataFrame], out_dir: str
) -> DataFrame:
    """Write the results for valid requests to `answers` and return them; write invalid requests to `rejected`."""
    materialized_df = materialize(checked)
    is_valid = col("is_valid")
    answers_df, _ = run_concurrently(
        checked.sparkSession,
        lambda: write_parquet(
            answer(materialized_df.where(is_valid)), f"{out_dir}/answers"
        ),
        lambda: write_parquet(
            materialized_df.where(~is_valid).drop("is_valid"), f"{out_dir}/rejected"
        ),
    )
    return answers_df
