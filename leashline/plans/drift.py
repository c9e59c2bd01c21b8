"""Measure feature drift between the models' training data and their scoring requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, try_divide

from leashline.demand.features import DemandHistory
from leashline.demand.scoring import validate_demand_requests
from leashline.operators.joins import union_by_name
from leashline.operators.splits import TRAIN, in_split
from leashline.pricing.features import PricingHistory
from leashline.pricing.scoring import REQUEST_FIELDS, validate_price_requests
from leashline.session import run_concurrently
from leashline.sources.tables import Tables
from leashline.sources.workspace import materialize

_DEMAND_FIELDS = ("hour_of_day", "day_of_week", "month", "year")


def compute_request_drift(tables: Tables) -> DataFrame:
    """Compute the `drift` of each field of the valid requests for the 'demand' and 'pricing' models."""

    def compute_demand_drift() -> DataFrame:
        train_df = DemandHistory.of(tables["bookings"]).rows.where(in_split(TRAIN))
        requests_df = validate_demand_requests(tables["demand_requests"]).where(
            "is_valid"
        )
        return drift(train_df, requests_df, _DEMAND_FIELDS).select(
            lit("demand").alias("model"), "*"
        )

    def compute_pricing_drift() -> DataFrame:
        train_df = PricingHistory.of(tables["bookings"]).train_rows()
        requests_df = validate_price_requests(
            tables["price_requests"], tables["service_catalog"]
        ).where("is_valid")
        return drift(train_df, requests_df, REQUEST_FIELDS).select(
            lit("pricing").alias("model"), "*"
        )

    return union_by_name(
        run_concurrently(tables.spark, compute_demand_drift, compute_pricing_drift)
    )


def drift(
    train_df: DataFrame, requests_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return the count and share of each feature value in both datasets, flagging values unseen in training.

    `drift` is the feature's total variation distance: the share of requests that would have to change
    value for the two distributions to match. It is null if either dataset is empty.
    """

    def unpivot_features(df: DataFrame, is_train: bool) -> DataFrame:
        stringified_df = df.select(
            lit(is_train).alias("trains"),
            *(col(name).cast("string") for name in features),
        )
        return stringified_df.unpivot("trains", list(features), "feature", "value")

    combined_df = unpivot_features(train_df, True).union(
        unpivot_features(requests_df, False)
    )
    is_train_row = col("trains")
    count_exprs = [
        count_if(is_train_row).alias("train_rows"),
        count_if(~is_train_row).alias("request_rows"),
    ]
    counts_df = materialize(combined_df.groupBy("feature", "value").agg(*count_exprs))

    # Safe to broadcast: totals and distances have one row per feature, regardless of cardinality.
    datasets = ("train", "request")
    totals_df = counts_df.groupBy("feature").agg(
        *(F.sum(f"{dataset}_rows").alias(dataset) for dataset in datasets)
    )
    shares_df = counts_df.join(broadcast(totals_df), "feature").select(
        *counts_df.columns,
        *(
            try_divide(f"{dataset}_rows", dataset).alias(f"{dataset}_share")
            for dataset in datasets
        ),
        (col("train_rows") == 0).alias("is_unseen"),
    )
    distance = F.sum(F.abs(col("train_share") - col("request_share"))) / 2
    return shares_df.join(
        broadcast(shares_df.groupBy("feature").agg(distance.alias("drift"))), "feature"
    )
