"""Split a stored table into input batches (deliveries) to backfill an incremental job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from leashline.functions.numeric import bucket_index
from leashline.sources import storage
from leashline.sources.workspace import new_temp_path


def split_into_deliveries(df: DataFrame, num_batches: int) -> list[str]:
    """Split a file-backed DataFrame into `num_batches` Parquet folders in storage order and return their paths.

    The batches are roughly equal in size. Input with fewer than `num_batches` rows produces fewer folders.
    """
    spark = df.sparkSession
    folder = new_temp_path(df.sparkSession, "deliveries")
    indexed = df.withColumn("_place", monotonically_increasing_id())
    upper_bounds = indexed.approxQuantile(
        "_place", [i / num_batches for i in range(1, num_batches)], 0.01
    )
    batch_index = bucket_index(
        col("_place"), [int(bound) + 1 for bound in upper_bounds]
    )
    indexed.select(*df.columns, batch_index.alias("delivery")).write.parquet(
        folder, partitionBy="delivery"
    )
    paths = [f"{folder}/delivery={index}" for index in range(num_batches)]
    return [path for path in paths if storage.exists(spark, path)]
