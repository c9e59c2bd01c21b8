"""Build training-ready token matrices with document boundaries, using best-fit decreasing packing.

Each task tokenizes its documents and packs them one shard at a time, so tokens are never shuffled
and memory is bounded by one shard. Pieces are placed longest first, each into the tightest-fitting
sequence, which is found with a segment tree over the remaining capacities (Ding et al., 2024).
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from leashline.llm.features import sizes_to_offsets
from leashline.llm.tasks import ColumnBatch, map_partitions
from leashline.llm.tokens import (
    SEQUENCE_TOKENS,
    TokenPieces,
    Vocabulary,
    tokenize_batches,
)
from leashline.sources.formats import write_parquet

SHARD_TOKENS = 1 << 23

_SCHEMA = """shard bigint, row int, n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>,
    doc_ids array<bigint>, doc_starts array<bigint>"""
_POSITION_DTYPE = np.dtype("<u2")
_ROWS_PER_BATCH = 256


class TrainingBatch(NamedTuple):
    """Packed sequences in trainer input format. `cu_seqlens` indexes the flattened rows; padding counts as a segment."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: np.ndarray


class CapacitySegmentTree:
    """Index of open sequences by remaining capacity. Each node stores the maximum capacity in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence_id: int, remaining: int) -> None:
        self._sequences[remaining].append(sequence_id)
        self._update(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for `length` and return its id and remaining capacity, or None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        remaining = node - self._leaves
        sequence_id = self._sequences[remaining].pop()
        self._update(remaining)
        return sequence_id, remaining

    def _update(self, remaining: int) -> None:
        node = self._leaves + remaining
        subtree_max = remaining if self._sequences[remaining] else 0
        while node and self._largest[node] != subtree_max:
            self._largest[node] = subtree_max
            node, subtree_max = node // 2, max(subtree_max, self._largest[node ^ 1])


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack pieces into sequences and return each sequence's indices into `lengths`. Ties are placed in input order."""
    tree = CapacitySegmentTree(capacity)
    sequences = []
    for index in sorted(range(len(lengths)), key=lambda index: -lengths[index]):
        sequence_id, remaining = tree.take_tightest(lengths[index]) or (
            len(sequences),
            capacity,
        )
        if sequence_id == len(sequences):
            sequences.append([])
        sequences[sequence_id].append(index)
        tree.add(sequence_id, remaining - lengths[index])
    return sequences


def build_packed_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence, keyed by `shard` and `row`.

    - `input_ids`: `capacity` little-endian token ids, as uint16 if the vocabulary fits and uint32 otherwise.
      Positions after the first `n_tokens` are padded with the end-of-document id.
    - `position_ids`: `capacity` uint16 positions, reset to 0 at the start of each segment and of the padding.
    - `cu_seqlens`: cumulative segment lengths, starting with 0.
    - `doc_ids` and `doc_starts`: each segment's document id, and its token offset within that document.

    Every token is in exactly one segment, and only documents longer than `capacity` are split. A null or
    empty text yields only the end-of-document id. Each input row is a separate document regardless of
    its id, and other columns are ignored. Empty input gives empty output.
    """
    if not 0 < capacity <= np.iinfo(_POSITION_DTYPE).max + 1:
        raise ValueError(f"a sequence holds 1 to 65,536 tokens, got {capacity}")
    max_token_id = max(vocabulary.load().get_vocab_size() - 1, vocabulary.end_id)
    pad_id = np.array(vocabulary.end_id, "<u2" if max_token_id < 1 << 16 else "<u4")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        shards = _coalesce_batches(
            tokenize_batches(batches, vocabulary, capacity), shard_tokens
        )
        for shard_id, pieces in enumerate(
            shards, start=TaskContext.get().partitionId() << 20
        ):
            sequences = best_fit_decreasing(
                pieces["ids"].value_lengths().to_pylist(), capacity
            )
            for start in range(0, len(sequences), _ROWS_PER_BATCH):
                rows = sequences[start : start + _ROWS_PER_BATCH]
                key_columns = {
                    "shard": np.full(len(rows), shard_id),
                    "row": start + np.arange(len(rows)),
                }
                yield key_columns | _build_shard_columns(pieces, rows, capacity, pad_id)

    return map_partitions(docs.select("doc_id", "text"), pack_partition, _SCHEMA)


def write_token_shards(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Write the output of `build_packed_sequences` as Parquet, so task retries are idempotent, and return the written rows."""
    return write_parquet(
        build_packed_sequences(docs, vocabulary, capacity, shard_tokens), path
    )


def to_training_batch(rows: pa.Table | pa.RecordBatch) -> TrainingBatch:
    """Decode one or more stored rows into NumPy arrays for a data loader. Does not require Spark."""
    position_ids = np.frombuffer(
        b"".join(rows["position_ids"].to_pylist()), _POSITION_DTYPE
    ).reshape(len(rows), -1)
    id_bytes = b"".join(rows["input_ids"].to_pylist())
    input_ids = np.frombuffer(
        id_bytes, f"<u{len(id_bytes) // position_ids.size}"
    ).reshape(position_ids.shape)
    return TrainingBatch(
        input_ids,
        position_ids,
        np.append(np.flatnonzero(position_ids == 0), position_ids.size).astype(
            np.int32
        ),
    )


def _coalesce_batches(
    batches: Iterable[TokenPieces], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_tokens = [], 0
    for pieces in batches:
        buffer.append(pa.record_batch(pieces._asdict()))
        num_tokens += len(pieces.ids.values)
        if num_tokens >= shard_tokens:
            shard = pa.concat_batches(buffer)
            buffer = []
            num_tokens = 0
            yield shard
    if buffer:
        yield pa.concat_batches(buffer)


def _build_shard_columns(
    pieces: pa.RecordBatch,
    sequences: list[list[int]],
    capacity: int,
    pad_id: np.ndarray,
) -> dict:
    piece_indices = pa.array(sequences, pa.list_(pa.int32()))
    segments = pieces.take(piece_indices.values)
    token_ids = segments["ids"].values.to_numpy()
    lengths = pc.list_value_length(pieces["ids"]).to_numpy()
    positions = np.arange(capacity, dtype=_POSITION_DTYPE)

    input_ids = np.full((len(sequences), capacity), pad_id)
    position_ids, cu_seqlens, offset = [], [], 0
    for row, sequence in enumerate(sequences):
        cu_seqlens.append(sizes_to_offsets(lengths[sequence]).astype(np.int32))
        num_tokens = int(cu_seqlens[-1][-1])
        input_ids[row, :num_tokens] = token_ids[offset : offset + num_tokens]
        position_ids.append(
            b"".join(
                positions[:size] for size in (*lengths[sequence], capacity - num_tokens)
            )
        )
        offset += num_tokens
    return {
        "n_tokens": [row[-1] for row in cu_seqlens],
        "input_ids": [row.tobytes() for row in input_ids],
        "position_ids": position_ids,
        "cu_seqlens": cu_seqlens,
        "doc_ids": pa.ListArray.from_arrays(piece_indices.offsets, segments["doc_id"]),
        "doc_starts": pa.ListArray.from_arrays(
            piece_indices.offsets, segments["start"]
        ),
    }
