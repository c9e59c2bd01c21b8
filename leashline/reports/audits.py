"""Data-quality checks to run before reports and models rely on the tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from leashline import rules
from leashline.functions.calendar import calendar_columns
from leashline.functions.numeric import holds, total
from leashline.functions.text import is_valid_zip
from leashline.operators.joins import join_service_catalog, union_by_name
from leashline.sources.schemas import FOREIGN_KEYS

# Allow half a cent for rounding, plus a margin for floating-point error.
_PRICE_TOLERANCE = 0.00501


def audit_booking_consistency(bookings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per booking and violated business rule. Valid bookings are omitted."""
    renamed_catalog = catalog.withColumnsRenamed(
        {"base_price": "list_price", "duration_min": "list_minutes"}
    )
    base_price = col("base_price")
    surge = col("surge_multiplier")
    price = col("final_price")
    calendar = calendar_columns(col("scheduled_at"))
    checks = {
        "status": col("status").isin(*rules.STATUSES),
        "service": (base_price == col("list_price"))
        & (col("duration_min") == col("list_minutes")),
        "surge": surge.between(rules.MIN_SURGE, rules.MAX_SURGE),
        "price": price.isNotNull()
        & (surge.isNull() | (F.abs(price - base_price * surge) <= _PRICE_TOLERANCE)),
        "hours": calendar["hour_of_day"].isin(*rules.OPERATING_HOURS),
        "calendar": array(*calendar) == array(*calendar.values()),
        "zip": is_valid_zip(col("zip")),
    }
    # Shuffle only the id and one flag per rule to detect duplicates.
    violation_flags = join_service_catalog(
        bookings, renamed_catalog, "list_price", "list_minutes"
    ).select(
        "booking_id",
        *((~holds(condition)).alias(rule) for rule, condition in checks.items()),
    )
    per_booking = violation_flags.groupBy(*violation_flags.columns).agg(
        (count("*") > 1).alias("repeated")
    )
    check_results = per_booking.unpivot(
        "booking_id", ["repeated", *checks], "rule", "broken"
    )
    return check_results.where("broken").select("booking_id", "rule")


def orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null and orphaned references for each foreign key between the marketplace tables."""
    return union_by_name(
        _audit_key(tables, key, foreign_keys)
        for key, foreign_keys in FOREIGN_KEYS.items()
    )


def _audit_key(
    tables: Mapping[str, DataFrame], parent_key: str, foreign_keys: Sequence[str]
) -> DataFrame:
    """Count a parent key and all references to it in one aggregation, avoiding join skew on hot keys."""

    def select_ids(source_index: int, qualified_column: str) -> DataFrame:
        table, column = qualified_column.split(".")
        return tables[table].select(
            lit(source_index).alias("source"), col(column).alias("id")
        )

    def integrity_metrics(source_index: int, foreign_key: str) -> Column:
        ref_count = col(f"uses_{source_index}")
        is_orphan = isnotnull("id") & (col("uses_0") == 0) & (ref_count > 0)
        return struct(
            lit(foreign_key).alias("relation"),
            total(ref_count).alias("child_rows"),
            total(when(isnull("id"), ref_count)).alias("null_rows"),
            total(when(is_orphan, ref_count)).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )

    sources = list(enumerate([parent_key, *foreign_keys]))
    by_id = union_by_name(select_ids(*source) for source in sources).groupBy("id")
    id_counts = by_id.agg(
        *(
            count_if(col("source") == index).alias(f"uses_{index}")
            for index, _ in sources
        )
    )
    return id_counts.select(
        inline(array(*(integrity_metrics(*source) for source in sources[1:])))
    )
