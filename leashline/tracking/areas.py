"""Detection of popular walking areas on a latitude/longitude grid."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, floor

from leashline.operators.regions import with_regions

# Cells of 1/500 degree are about 220 m from north to south.
CELLS_PER_DEGREE = 500


def find_busy_cells(pings: DataFrame, min_walks: int = 3) -> DataFrame:
    """Return grid cells with at least `min_walks` distinct walks. Pings at (0, 0) have no GPS fix and are ignored."""
    lat, lng = col("lat"), col("lng")
    valid_pings = pings.dropna(subset=["lat", "lng"]).where((lat != 0) | (lng != 0))
    cells = valid_pings.groupBy(
        floor(lat * CELLS_PER_DEGREE).alias("cell_row"),
        floor(lng * CELLS_PER_DEGREE).alias("cell_col"),
    )
    return cells.agg(count_distinct("booking_id").alias("walks")).where(
        col("walks") >= min_walks
    )


def find_walking_areas(pings: DataFrame, min_walks: int = 3) -> DataFrame:
    """Label each busy cell with its connected component of adjacent busy cells."""
    return with_regions(find_busy_cells(pings, min_walks))
