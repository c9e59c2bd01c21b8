"""Query entry points for the reports. Each reads the tables in `data_dir` and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from leashline.reports import audits, bookings, clients, distributions, revenue, weekly
from leashline.sources.tables import Tables, read_table


def booking_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of bookings, completion, revenue, surge and peak prices."""
    return bookings.booking_summary(read_table(spark, data_dir, "bookings"))


def recent_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest bookings overall and per status."""
    return bookings.recent_bookings_by_status(read_table(spark, data_dir, "bookings"))


def peak_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak-hour share of completed bookings and the mean peak and off-peak prices."""
    return bookings.peak_comparison(read_table(spark, data_dir, "bookings"))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each marketplace table."""
    return bookings.table_counts(Tables(spark, data_dir).marketplace())


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset's row counts, date range and key rates as a quick completeness check."""
    return bookings.dataset_summary(Tables(spark, data_dir).marketplace())


def demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed bookings per hour of the day."""
    return weekly.demand_by_hour(read_table(spark, data_dir, "bookings"))


def demand_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot completed booking counts, with days of the week as rows and operating hours as columns."""
    return weekly.demand_matrix(read_table(spark, data_dir, "bookings"))


def demand_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed bookings per day of the week."""
    return weekly.demand_by_weekday(read_table(spark, data_dir, "bookings"))


def weekday_vs_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean booking totals for weekdays and weekend days."""
    return weekly.weekday_vs_weekend(read_table(spark, data_dir, "bookings"))


def surge_by_hour_and_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean surge per hour and per day of the week."""
    return weekly.surge_by_dimension(
        read_table(spark, data_dir, "bookings"), "hour_of_day", "day_of_week"
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and booking count per month."""
    return revenue.monthly_revenue(read_table(spark, data_dir, "bookings"))


def recent_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for the latest six months that have completed bookings."""
    return revenue.recent_monthly_revenue(read_table(spark, data_dir, "bookings"))


def revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue and mean monthly revenue."""
    return revenue.revenue_totals(read_table(spark, data_dir, "bookings"))


def service_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking count and revenue per service."""
    tables = Tables(spark, data_dir)
    return revenue.service_breakdown(tables["bookings"], tables["service_catalog"])


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and client counts by month, zip and service, with subtotals and a grand total."""
    return revenue.revenue_rollup(read_table(spark, data_dir, "bookings"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each status, service, rating and sentiment."""
    tables = Tables(spark, data_dir)
    return distributions.category_counts(tables["bookings"], tables["reviews"])


def describe_price_and_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics, including exact quartiles, for price and surge."""
    return distributions.describe_price_and_surge(
        read_table(spark, data_dir, "bookings")
    )


def surge_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram of surge."""
    return distributions.surge_histogram(read_table(spark, data_dir, "bookings"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations among calendar columns, surge and price."""
    return distributions.correlation_matrix(read_table(spark, data_dir, "bookings"))


def surge_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank booking columns by the strength of their correlation with surge."""
    return distributions.surge_correlations(read_table(spark, data_dir, "bookings"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price quantiles per month and service."""
    return distributions.approx_price_quantiles(read_table(spark, data_dir, "bookings"))


def client_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and revenue for each monthly cohort of new clients."""
    return clients.cohort_retention(read_table(spark, data_dir, "bookings"))


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of active clients by zip and month."""
    return clients.approx_active_clients(read_table(spark, data_dir, "bookings"))


def booking_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per booking and violated business rule."""
    tables = Tables(spark, data_dir)
    return audits.audit_booking_consistency(
        tables["bookings"], tables["service_catalog"]
    )


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys across the marketplace tables."""
    return audits.orphan_keys(Tables(spark, data_dir).marketplace())
