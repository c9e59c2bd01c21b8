"""Hamming-distance similarity join on 64-bit fingerprints using anchor points (Afrati et al., 2012 and 2014).

The anchors are the codewords of a Hamming code, which has covering radius 1: every bit string has a home
anchor at most one bit away. If two strings differ in at most d bits, each is within 1 + d bits of the
other's home anchor. Each fingerprint is therefore replicated to the anchors within that distance, as a
"visitor", and compared with their "residents", the fingerprints whose home anchor it is. For any pair,
only the fingerprint with the lower home anchor needs to be replicated.

With 64 bits and d = 4, the replication factor would be about 65,000. The bits are therefore split into
segments, each with its own code, and the distance is divided among them so that matching fingerprints
must be close in at least one segment. There are no false negatives for any number of segments.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import combinations, pairwise
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from leashline.functions.numeric import literal_array
from leashline.llm.components import EDGE_SCHEMA, build_star_edges, union_pairs
from leashline.llm.tasks import ColumnBatch, map_partitions
from leashline.operators.joins import broadcast_if_small
from leashline.sources.workspace import materialize

FINGERPRINT_BITS = 64
TILE_ROWS = 2_048
MAX_REPLICATION_FACTOR = 1_000

# Approximate cost of shuffling one row, measured in comparisons.
_COMPARISONS_PER_REPLICA = 300


@dataclass(frozen=True)
class CoveringCode:
    """A Hamming code over `width` bits at offset `shift`, for matching strings within `distance` on those bits."""

    shift: int
    width: int
    distance: int

    @property
    def checks(self) -> int:
        return (self.width + 1).bit_length() - 1

    @property
    def copies(self) -> float:
        """The replication factor: the average number of anchors within `distance + 1` bits of a string."""
        return (
            sum(
                math.comb(self.width, num_flips)
                for num_flips in range(self.distance + 2)
            )
            / 2**self.checks
        )

    @cached_property
    def bit_syndromes(self) -> list[int]:
        """The syndrome of each bit. Every nonzero syndrome occurs, so an anchor is at most one flip away."""
        return [bit % (2**self.checks - 1) + 1 for bit in range(self.width)]

    def flips_by_syndrome(self) -> list[list[int]]:
        """Return, per syndrome, the XOR masks that map a string to each anchor in range, home anchor first."""
        masks = [[] for _ in range(2**self.checks)]
        for num_flips in range(self.distance + 2):
            for bits in combinations(range(self.width), num_flips):
                masks[reduce(xor, (self.bit_syndromes[bit] for bit in bits), 0)].append(
                    sum(1 << bit for bit in bits)
                )
        return masks

    def part(self, fingerprint: Column) -> Column:
        return shiftrightunsigned(fingerprint, self.shift).bitwiseAND(2**self.width - 1)

    def syndrome(self, segment: Column) -> Column:
        def compute_parity_bit(check: int) -> Column:
            parity_mask = sum(
                1 << bit
                for bit, syndrome in enumerate(self.bit_syndromes)
                if syndrome >> check & 1
            )
            return bit_count(segment.bitwiseAND(parity_mask)) % 2 * 2**check

        return reduce(add, map(compute_parity_bit, range(self.checks)))


def build_covering_codes(distance: int, num_segments: int) -> list[CoveringCode]:
    """Build per-segment codes so that strings within `distance` bits match under at least one of them."""
    bounds = [
        math.ceil(FINGERPRINT_BITS * i / num_segments) for i in range(num_segments + 1)
    ]
    codes = (
        CoveringCode(low, high - low, (distance - i) // num_segments)
        for i, (low, high) in enumerate(pairwise(bounds))
    )
    return [code for code in codes if code.distance >= 0]


def select_cheapest_codes(distance: int, num_fingerprints: int) -> list[CoveringCode]:
    """Return the covering codes with the lowest estimated cost. The choice does not affect which pairs match.

    Fewer segments mean more replication, but also more anchors and therefore fewer comparisons.
    """
    if not 0 <= distance < FINGERPRINT_BITS // 2:
        raise ValueError(
            f"the distance must be from 0 to {FINGERPRINT_BITS // 2 - 1} bits, got {distance}"
        )

    def estimate_cost(codes: list[CoveringCode]) -> float:
        return sum(
            x.copies
            * (_COMPARISONS_PER_REPLICA + num_fingerprints / 2 ** (x.width - x.checks))
            for x in codes
        )

    candidates = (
        build_covering_codes(distance, num_segments)
        for num_segments in range(2, max(distance // 2, 1) + 2)
    )
    return min(
        (
            codes
            for codes in candidates
            if sum(code.copies for code in codes) <= MAX_REPLICATION_FACTOR
        ),
        key=estimate_cost,
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame,
    distance: int,
    codes: list[CoveringCode],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges with the same connected components as the graph of all fingerprint pairs within `distance`.

    The input must be materialized and have distinct `fingerprint` values. Each task emits a spanning forest
    of its matches rather than every pair. To handle skew, a hot anchor is split into a grid of tiles, each
    with about `tile_rows` residents and `tile_rows` visitors.
    """
    replicas_df = reduce(
        DataFrame.union,
        (
            _replicate_to_anchors(fingerprints_df, code, i)
            for i, code in enumerate(codes)
        ),
    )
    grid_dims = [
        ceil(count_if(col("resident") == is_resident) / tile_rows)
        for is_resident in (True, False)
    ]
    grids_df = (
        replicas_df.groupBy("anchor")
        .agg(grid_dims[0].alias("height"), grid_dims[1].alias("width"))
        .where("width > 1")
    )

    height = coalesce("height", lit(1))
    width = coalesce("width", lit(1))
    tile_hash = xxhash64("fingerprint")
    row_start = pmod(tile_hash, height) * width
    column = pmod(tile_hash, width)
    row_tiles = sequence(row_start, row_start + width - 1)
    column_tiles = sequence(column, height * width - 1, width)
    tiled_df = (
        replicas_df.join(broadcast_if_small(materialize(grids_df)), "anchor", "left")
        .where(height > 0)
        .select(
            *replicas_df.columns,
            explode(when(col("resident"), row_tiles).otherwise(column_tiles)).alias(
                "tile"
            ),
        )
    )
    sorted_df = tiled_df.repartition("anchor", "tile").sortWithinPartitions(
        "anchor", "tile", "resident"
    )
    return map_partitions(
        sorted_df,
        lambda batches: (
            _compare_within_tiles(x, distance) for x in _align_batches_to_tiles(batches)
        ),
        EDGE_SCHEMA,
    )


def _replicate_to_anchors(
    fingerprints_df: DataFrame, code: CoveringCode, code_index: int
) -> DataFrame:
    """Emit each fingerprint as a `resident` of its home `anchor` and a visitor to it and higher anchors in range."""
    segment = code.part(col("fingerprint"))
    masks_by_syndrome = literal_array(
        [[masks[0], *masks] for masks in code.flips_by_syndrome()], "array<bigint>"
    )
    encoded_df = fingerprints_df.select(
        "fingerprint", segment.alias("part"), code.syndrome(segment).alias("syndrome")
    )
    flip_masks = masks_by_syndrome[col("syndrome")]
    anchor = col("part").bitwiseXOR(col("flip"))
    home_anchor = col("part").bitwiseXOR(flip_masks[0])
    return (
        encoded_df.select("*", posexplode(flip_masks).alias("stop", "flip"))
        .where(anchor >= home_anchor)
        .select(
            (anchor + (code_index << 32)).alias("anchor"),
            (col("stop") == 0).alias("resident"),
            "fingerprint",
        )
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    buffer = []
    for batch in batches:
        combined = pa.concat_batches([*buffer, batch])
        last_tile_start = _find_tile_starts(combined)[-1]
        buffer = [combined[last_tile_start:]]
        if last_tile_start:
            yield combined[:last_tile_start]
    yield from buffer


def _find_tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    is_boundary = (np.diff(batch["anchor"].to_numpy()) != 0) | (
        np.diff(batch["tile"].to_numpy()) != 0
    )
    return np.append(0, np.flatnonzero(is_boundary) + 1)


def _compare_within_tiles(batch: pa.RecordBatch, distance: int) -> ColumnBatch:
    """Match residents with visitors in each tile and return the resulting components as star edges.

    Iteration k compares every resident with its tile's k-th visitor, vectorized across all tiles.
    Visitors must sort before residents.
    """
    fingerprints = batch["fingerprint"].to_numpy()
    is_resident = batch["resident"].to_numpy(zero_copy_only=False)
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = fingerprints.view(np.uint64)

    tile_starts = _find_tile_starts(batch)
    resident_rows = np.flatnonzero(is_resident)
    visitor_rows = tile_starts[
        np.searchsorted(tile_starts, resident_rows, side="right") - 1
    ]
    while (is_active := ~is_resident[visitor_rows]).any():
        resident_rows = resident_rows[is_active]
        visitor_rows = visitor_rows[is_active]
        is_match = (
            np.bitwise_count(bits[resident_rows] ^ bits[visitor_rows]) <= distance
        )
        union_pairs(
            roots,
            node_indices[resident_rows[is_match]],
            node_indices[visitor_rows[is_match]],
        )
        visitor_rows += 1
    return build_star_edges(nodes, roots)
