"""Exploratory data analysis job that writes all descriptive reports to one directory."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from leashline.functions.numeric import total
from leashline.marketplace.reviews import summarize_reviews
from leashline.marketplace.walkers import walker_performance
from leashline.operators.joins import combine_single_row_tables
from leashline.plans.exports import export_features
from leashline.reports import distributions, revenue, weekly
from leashline.reports.bookings import peak_comparison, table_counts
from leashline.reports.tally import monthly_tally
from leashline.session import run_concurrently
from leashline.sources.formats import write_csv
from leashline.sources.tables import Tables
from leashline.sources.workspace import releasing_intermediates, temporary_table


def compute_headline_metrics(tables: Tables, monthly_agg_df: DataFrame) -> DataFrame:
    """Return the key metrics of the analysis as a single row."""
    tables_to_count = {
        name: tables[name] for name in ("reviews", "pet_owners", "walkers", "pets")
    }
    return combine_single_row_tables(
        monthly_agg_df.agg(total("n_bookings").alias("booking_rows")),
        table_counts(tables_to_count),
        peak_comparison(monthly_agg_df),
        weekly.weekday_vs_weekend(monthly_agg_df),
        revenue.revenue_totals(monthly_agg_df),
        summarize_reviews(tables_to_count["reviews"]),
    )


@releasing_intermediates()
def explore(tables: Tables, out_dir: str) -> DataFrame:
    """Write each report and the feature export as a CSV directory, and return the headline metrics.

    Reports that only need counts and sums share one pre-aggregated bookings table. The others each
    read only the columns they need.
    """
    spark = tables.spark
    bookings_df = tables["bookings"]

    def write_reports(**report_builders: Callable[[], DataFrame]) -> list[DataFrame]:
        def write_report(name: str) -> DataFrame:
            return write_csv(report_builders[name](), f"{out_dir}/{name}")

        return run_concurrently(
            spark, *(partial(write_report, name) for name in report_builders)
        )

    def write_preaggregated_reports() -> list[DataFrame]:
        with temporary_table(spark, monthly_tally(bookings_df)) as monthly_agg_df:
            return write_reports(
                headline=lambda: compute_headline_metrics(tables, monthly_agg_df),
                value_counts=lambda: distributions.category_counts(
                    monthly_agg_df, tables["reviews"]
                ),
                demand_by_hour=lambda: weekly.demand_by_hour(monthly_agg_df),
                demand_by_weekday=lambda: weekly.demand_by_weekday(monthly_agg_df),
                demand_matrix=lambda: weekly.demand_matrix(monthly_agg_df),
                surge_by_hour=lambda: weekly.surge_by_dimension(
                    monthly_agg_df, "hour_of_day"
                ),
                monthly_revenue=lambda: revenue.monthly_revenue(monthly_agg_df),
                service_breakdown=lambda: revenue.service_breakdown(
                    monthly_agg_df, tables["service_catalog"]
                ),
            )

    def write_row_level_reports() -> list[DataFrame]:
        return write_reports(
            price_statistics=lambda: distributions.describe_price_and_surge(
                bookings_df
            ),
            walker_performance=lambda: walker_performance(
                bookings_df, tables["walkers"]
            ),
            correlation_matrix=lambda: distributions.correlation_matrix(bookings_df),
            surge_histogram=lambda: distributions.surge_histogram(bookings_df),
        )

    (headline_df, *_), *_ = run_concurrently(
        spark,
        write_preaggregated_reports,
        write_row_level_reports,
        partial(export_features, bookings_df, out_dir),
    )
    return headline_df
