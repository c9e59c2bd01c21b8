"""Cyclic and one-hot encodings for calendar and categorical features."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, pmod

from leashline.functions.numeric import literal_array

# Output column prefix -> (source column, period).
_CYCLE_PERIODS = {
    "hour": ("hour_of_day", 24),
    "dow": ("day_of_week", 7),
    "month": ("month", 12),
}
_TRIG_FUNCTIONS = {"sin": math.sin, "cos": math.cos}

CYCLIC_FEATURES = tuple(
    f"{prefix}_{suffix}" for prefix in _CYCLE_PERIODS for suffix in _TRIG_FUNCTIONS
)

# sin(pi) evaluates to about 1e-16. Feature scaling would amplify this floating-point error, so round it to 0.
_ZERO_TOLERANCE = 1e-12


def cyclic_columns() -> dict[str, Column]:
    """Encode hour, weekday and month as sine/cosine pairs, so that December is adjacent to January.

    Each cycle has few distinct values, so they are precomputed in a lookup array rather than evaluated per row.
    """
    columns = {}
    for prefix, (source_col, period) in _CYCLE_PERIODS.items():
        for suffix, trig_fn in _TRIG_FUNCTIONS.items():
            values = [trig_fn(math.tau * step / period) for step in range(period)]
            lookup = literal_array(
                [0.0 if abs(value) < _ZERO_TOLERANCE else value for value in values],
                "double",
            )
            columns[f"{prefix}_{suffix}"] = lookup[pmod(source_col, period)]
    return columns


def one_hot_columns(
    column: str, categories: Iterable[str], prefix: str
) -> dict[str, Column]:
    """Return a 0/1 column per category. Null and unknown values are encoded as all zeros."""
    return {
        f"{prefix}{category}": col(column).eqNullSafe(category).cast("int")
        for category in categories
    }
