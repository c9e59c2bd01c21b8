"""CSV exports for tools that do not read Parquet."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from leashline.operators.selection import completed
from leashline.session import run_concurrently
from leashline.sources.formats import write_csv
from leashline.sources.storage import require_no_source_overlap
from leashline.sources.tables import Tables, write_table

# The columns of the feature export, in file order.
EXPORTED_FEATURES = (
    "booking_id",
    "hour_of_day",
    "day_of_week",
    "month",
    "is_peak_hour",
    "is_weekend",
    "zip",
    "service_type",
    "surge_multiplier",
    "final_price",
    "base_price",
)


def export_features(bookings: DataFrame, out_dir: str) -> DataFrame:
    """Write the model-ready columns of completed bookings to `features` and return the written data."""
    return write_csv(
        completed(bookings).select(*EXPORTED_FEATURES), f"{out_dir}/features"
    )


def export_dataset(tables: Tables, out_dir: str) -> Mapping[str, DataFrame]:
    """Write the six marketplace tables and return them, read back from the output.

    `out_dir` can be used as the input of a later run. If an output path overlaps the current input,
    the export fails before anything is written.
    """
    source_tables = tables.marketplace()
    for name in source_tables:
        require_no_source_overlap(
            tables.spark, f"{out_dir}/{name}.csv", *source_tables.values()
        )
    write_tasks = [
        partial(write_table, df, out_dir, name) for name, df in source_tables.items()
    ]
    return dict(zip(source_tables, run_concurrently(tables.spark, *write_tasks)))
