"""Update the walk counts in the stored walkers table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leashline.marketplace.walkers import walker_totals
from leashline.sources.keyed_table import KeyedTable
from leashline.sources.schemas import SCHEMAS
from leashline.sources.tables import Tables


def open_walkers_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{out_dir}/walkers", "user_id", SCHEMAS["walkers"].toDDL()
    )


def update_walker_totals(tables: Tables, out_dir: str) -> DataFrame:
    """Recompute walk counts in the stored table, initializing it from the input on the first run.

    Only walkers whose count changed are upserted. The result compares each stored count with the
    count in the input table.
    """
    walkers_df = tables["walkers"]
    table = open_walkers_table(tables.spark, out_dir)
    if not table.exists():
        table.replace(walkers_df)
    is_changed = col("total_walks") != col("previous_total")
    table.upsert(walker_totals(table.read(), tables["bookings"]).where(is_changed))

    source_totals_df = walkers_df.select(
        "user_id", col("total_walks").alias("previous_total")
    )
    comparison_df = table.read().join(source_totals_df, "user_id", "left")
    return comparison_df.select(
        "user_id", "previous_total", "total_walks", is_changed.alias("changed")
    )
