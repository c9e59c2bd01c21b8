"""Connected-component labeling of grid cells, for regions of any size or shape.

Regions are merged tile by tile. The first pass resolves the edges inside small tiles; each later
pass uses tiles eight times as wide and processes only the edges that crossed the previous tile
boundaries. A task's input is therefore bounded by the tile size, and the number of passes depends on
the extent of the grid (five for the whole globe in 200 m cells), not on the shape of the regions.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr

from leashline.operators.joins import with_group_size
from leashline.session import runs_on_executors
from leashline.sources.workspace import materialize

_TILE_GROWTH = 8

# Adjacency is symmetric, so four of the eight neighbors are enough to find every edge.
_FORWARD_NEIGHBOR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def with_regions(cells_df: DataFrame, tile_side: int = 128) -> DataFrame:
    """Label distinct (`cell_row`, `cell_col`) rows with their 8-connected region.

    Adds `area_row` and `area_col`, the region's first cell in row-major order, and `area_cells`, its cell count.
    """
    cells_df = materialize(cells_df)
    bounds = cells_df.agg(
        *(
            agg_fn(name)
            for name in ("cell_row", "cell_col")
            for agg_fn in (F.min, F.max)
        )
    ).first()
    min_row, max_row, min_col, max_col = (bound or 0 for bound in bounds)
    height = max_row - min_row + 1
    width = max_col - min_col + 1
    # Cell IDs are row-major. A padding column keeps the end of a row from being adjacent to the start of the next.
    stride = width + 1

    def get_tile_coords(id_col: str, tile_size: int) -> list[Column]:
        return [
            expr(f"{id_col} div {stride * tile_size}"),
            expr(f"{id_col} % {stride} div {tile_size}"),
        ]

    labeled_df = cells_df.withColumn(
        "region", (col("cell_row") - min_row) * stride + (col("cell_col") - min_col)
    )
    edges_df = _build_adjacency_edges(
        labeled_df.select(col("region").alias("cell")), stride
    )
    tile_size = tile_side
    while True:
        is_same_tile = array(*get_tile_coords("cell", tile_size)) == array(
            *get_tile_coords("neighbour", tile_size)
        )
        tile_edges_df = edges_df.where(is_same_tile).select(
            array(*get_tile_coords("cell", tile_size)).alias("tile"), "a", "b"
        )
        mapping_df = materialize(
            tile_edges_df.groupBy("tile").applyInPandas(
                _merge_connected_regions, "old bigint, new bigint"
            )
        )
        labeled_df = _relabel_regions(labeled_df, "region", mapping_df)
        if tile_size >= max(height, width):
            break
        edges_df = materialize(
            _relabel_regions(
                _relabel_regions(edges_df.where(~is_same_tile), "a", mapping_df),
                "b",
                mapping_df,
            )
        )
        tile_size *= _TILE_GROWTH

    area_row, area_col = get_tile_coords("region", 1)
    return with_group_size(labeled_df, ["region"], "area_cells").select(
        *cells_df.columns,
        (area_row + min_row).alias("area_row"),
        (area_col + min_col).alias("area_col"),
        "area_cells",
    )


def _build_adjacency_edges(cells_df: DataFrame, stride: int) -> DataFrame:
    """Return one edge per pair of adjacent cells, with their initial region labels in `a` and `b`."""
    neighbor_ids = array(
        *(
            col("cell") + (row_offset * stride + col_offset)
            for row_offset, col_offset in _FORWARD_NEIGHBOR_OFFSETS
        )
    )
    candidates_df = cells_df.select("cell", explode(neighbor_ids).alias("neighbour"))
    edges_df = candidates_df.join(
        cells_df.withColumnRenamed("cell", "neighbour"), "neighbour", "left_semi"
    )
    return edges_df.withColumns({"a": col("cell"), "b": col("neighbour")})


def _relabel_regions(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    joined_df = df.join(mapping_df.withColumnRenamed("old", column), column, "left")
    return joined_df.withColumn(column, coalesce("new", column)).drop("new")


@runs_on_executors
def _merge_connected_regions(links: pd.DataFrame) -> pd.DataFrame:
    """Run union-find on one tile's edges, mapping each merged region to the smallest label in its component."""
    parent = {}

    def find_root(region: int) -> int:
        while (parent_region := parent.get(region, region)) != region:
            parent[region] = parent.get(parent_region, parent_region)
            region = parent_region
        return region

    for a, b in zip(links["a"].tolist(), links["b"].tolist()):
        min_root, max_root = sorted((find_root(a), find_root(b)))
        if min_root != max_root:
            parent[max_root] = min_root
    merged_regions = list(parent)
    return pd.DataFrame(
        {
            "old": merged_regions,
            "new": [find_root(region) for region in merged_regions],
        },
        dtype="int64",
    )
