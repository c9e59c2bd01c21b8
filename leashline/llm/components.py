"""Distributed connected components for graphs of any size, without collecting edges to the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, greatest, least, posexplode

from leashline.llm.tasks import ColumnBatch, map_partitions
from leashline.operators.joins import splittable
from leashline.sources.workspace import materialize, release_materialized

EDGE_SCHEMA = "node bigint, root bigint"
MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges_df: DataFrame, links_at_once: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots get no row of their own.

    `edges_df` has the same two columns, and edge direction is ignored. Each iteration attaches every node
    to its smallest grandparent, then merges the edges within each task using union-find. These are the
    large-star and small-star steps of Kiveris et al. (2014); the number of iterations is logarithmic in
    the longest path. Edges are partitioned by their larger endpoint, so the root of a huge component does
    not become a hot key.
    """
    endpoint_cols = ("node", "root")
    edges_df = edges_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    stars_df = materialize(_contract_edges(edges_df, links_at_once))
    while not _has_converged(stars_df):
        min_parents_df = (
            stars_df.groupBy("node")
            .agg(F.min("root").alias("higher"))
            .withColumnRenamed("node", "root")
        )
        reparented_df = stars_df.join(
            splittable(min_parents_df), "root", "left"
        ).select("node", least("higher", "root").alias("root"))
        previous_df = stars_df
        stars_df = materialize(_contract_edges(reparented_df, links_at_once))
        release_materialized(previous_df)
    return stars_df


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each index pair in place. On entry and exit, `roots` maps each index to its set's smallest member."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> ColumnBatch:
    non_root_indices = np.flatnonzero(roots != np.arange(len(roots)))
    return {"node": nodes[non_root_indices], "root": nodes[roots[non_root_indices]]}


def _contract_edges(edges_df: DataFrame, links_at_once: int) -> DataFrame:
    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_at_once:
                yield _contract_to_stars(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(pa.concat_batches(buffer))

    return map_partitions(
        edges_df.repartition("node").sortWithinPartitions("node"),
        contract_partition,
        EDGE_SCHEMA,
    )


def _contract_to_stars(edges: pa.RecordBatch) -> ColumnBatch:
    nodes, node_indices = np.unique(
        np.append(edges["node"].to_numpy(), edges["root"].to_numpy()),
        return_inverse=True,
    )
    roots = np.arange(len(nodes))
    union_pairs(roots, *node_indices.reshape(2, -1))
    return build_star_edges(nodes, roots)


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("node", "root")).alias("side", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return degrees_df.where("side = 0 AND links > 1").count() == 0
