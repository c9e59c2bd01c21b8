"""Build the dashboard's four JSON feeds and its panel metrics."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    sort_array,
    struct,
)

from leashline import rules
from leashline.demand.model import DemandModel
from leashline.demand.scoring import average_forecast_by_hour, forecast_week
from leashline.functions.text import hour_label
from leashline.marketplace.walkers import build_walker_directory
from leashline.operators.joins import union_by_name
from leashline.pricing.model import SurgeModel
from leashline.pricing.scoring import price_curve, price_schedule
from leashline.reports.bookings import booking_summary
from leashline.reports.revenue import recent_monthly_revenue
from leashline.session import run_concurrently
from leashline.sources.formats import write_json
from leashline.sources.tables import Tables


def refresh_dashboard(
    tables: Tables,
    demand_model: DemandModel,
    surge_model: SurgeModel,
    out_dir: str,
    month: int = rules.DEFAULT_MONTH,
    year: int = rules.DEFAULT_YEAR,
) -> DataFrame:
    """Overwrite the feeds in `out_dir` and return the panel metrics computed from the written feeds."""
    feeds = {
        "summary": build_summary_feed(tables["bookings"]),
        "walkers": build_walker_directory(tables["walkers"]),
        "heatmap": forecast_week(demand_model, month, year),
        "schedule": price_schedule(surge_model, tables["service_catalog"], month),
    }
    write_tasks = [
        partial(write_json, df, f"{out_dir}/{name}") for name, df in feeds.items()
    ]
    return build_panel_metrics(
        dict(zip(feeds, run_concurrently(tables.spark, *write_tasks)))
    )


def build_summary_feed(bookings_df: DataFrame) -> DataFrame:
    """Return the booking summary with the last six months of revenue as a map column."""
    revenue_entries = sort_array(collect_list(struct("year_month", "revenue")))
    recent_revenue = recent_monthly_revenue(bookings_df).agg(revenue_entries).scalar()
    return booking_summary(bookings_df).withColumn(
        "monthly_revenue", map_from_entries(recent_revenue)
    )


def build_panel_metrics(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per panel and item. The demand panel populates `forecast`; the others populate `value`."""
    summary_df = feeds["summary"]
    schedule_df = feeds["schedule"]
    hour = hour_label(col("hour_of_day"))
    avg_prices_df = schedule_df.groupBy("service_type").agg(
        avg("final_price").alias("price")
    )

    def build_panel(
        name: str,
        df: DataFrame,
        item: Column | str,
        metric_column: str,
        output_column: str = "value",
    ) -> DataFrame:
        return df.select(lit(name), item, col(metric_column).cast("double")).toDF(
            "panel", "item", output_column
        )

    return union_by_name(
        [
            build_panel(
                "kpi",
                summary_df.drop("monthly_revenue").unpivot([], None, "key", "value"),
                "key",
                "value",
            ),
            build_panel(
                "revenue", summary_df.select(explode("monthly_revenue")), "key", "value"
            ),
            build_panel("walkers", feeds["walkers"], "user_id", "total_walks"),
            build_panel("surge", price_curve(schedule_df), hour, "surge"),
            build_panel("service_price", avg_prices_df, "service_type", "price"),
            build_panel(
                "demand",
                average_forecast_by_hour(feeds["heatmap"]),
                hour,
                "hour_avg",
                output_column="forecast",
            ),
        ]
    )
