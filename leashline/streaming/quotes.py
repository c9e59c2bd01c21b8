"""Streaming scoring of price requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from leashline.pricing.model import SurgeModel
from leashline.pricing.scoring import REQUEST_FIELDS, check_price_requests
from leashline.streaming.runtime import StreamJob, deduplicate_stream


def price_quotes(
    model: SurgeModel, catalog: DataFrame, requests: DataFrame, out_dir: str
) -> StreamJob:
    """Append exactly one row per request to `answers`. Invalid requests get null pricing columns."""
    spark = requests.sparkSession
    path = f"{out_dir}/answers"
    validated_df = check_price_requests(
        deduplicate_stream(requests, "request_id", *REQUEST_FIELDS), catalog
    )
    quote_columns = ("surge_multiplier", "final_price", "pricing_tier")
    quotes_df = model.price(validated_df).select(
        "request_id",
        "is_valid",
        *(when(col("is_valid"), col(name)).alias(name) for name in quote_columns),
    )
    writer = quotes_df.writeStream.format("parquet").option("path", path)
    return StreamJob(
        spark,
        out_dir,
        writer,
        lambda: spark.read.schema(quotes_df.schema).parquet(path),
    )
