"""Train word vectors on a full corpus using random indexing (Kanerva, Kristoferson and Holst, 2000).

Each word has a fixed sparse index vector of +1 and -1 derived from its hash. A word's context vector
is the sum of its neighbours' index vectors over all occurrences. The sums are integers, so they can be
computed per partition and merged in any order. Words are hashed into a fixed-size table, as are their
shapes (case, punctuation and length), which act as a fallback for words too rare to have a context.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leashline.llm import features
from leashline.llm.features import SymbolSequences
from leashline.llm.tasks import (
    ColumnBatch,
    map_partitions,
    normalize_text_array,
    iter_slices,
)

DIMENSIONS = 64
CONTEXT_WINDOW = 2
WORD_SLOTS = 1 << 15
SHAPE_SLOTS = 1 << 12
POOLED_SIZE = 3 * DIMENSIONS + 1

_TOTAL_SLOTS = WORD_SLOTS + SHAPE_SLOTS
_MAX_SHAPE_LENGTH = 8
_WORDS_PER_BATCH = 1_024
_VECTOR_COLUMNS = [f"d{dimension}" for dimension in range(DIMENSIONS)]

# Character class of a word's first or last byte. Punctuation maps to itself; non-ASCII counts as lowercase.
_BYTE_CLASS = np.arange(256, dtype=np.uint64)
_BYTE_CLASS[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_BYTE_CLASS[[*string.ascii_uppercase.encode()]] = ord("A")
_BYTE_CLASS[[*string.digits.encode()]] = ord("0")


class _TermIndices(NamedTuple):
    """The table row and the +1 and -1 dimensions for each vocabulary entry's word and shape."""

    slots: np.ndarray
    plus: np.ndarray
    minus: np.ndarray


@dataclass(frozen=True)
class WordVectors:
    """Embedding table of unit vectors for `WORD_SLOTS` + `SHAPE_SLOTS` terms (9 MB regardless of corpus size)."""

    table: np.ndarray

    def pool(self, texts: pa.StringArray) -> np.ndarray:
        """Pool each text's word vectors into mean, standard deviation, RMS successive difference and log word count."""
        words, vocabulary = features.words(texts)
        slots = _hash_terms(vocabulary).slots
        pooled = np.zeros((len(texts), POOLED_SIZE), np.float32)
        for row, (start, stop) in enumerate(pairwise(words.offsets)):
            if start < stop:
                mean, mean_sq, mean_sq_diff = self._sums(
                    slots[:, words.values[start:stop]]
                ) / (stop - start)
                std = np.sqrt(np.maximum(mean_sq - mean * mean, 0))
                pooled[row] = np.concatenate(
                    [mean, std, np.sqrt(mean_sq_diff), [np.log1p(stop - start)]]
                )
        return pooled

    def _sums(self, slots: np.ndarray) -> np.ndarray:
        """Sum a text's vectors, their squares and their squared successive differences, in bounded batches."""
        sums = np.zeros((3, DIMENSIONS))
        for start in range(0, slots.shape[1], _WORDS_PER_BATCH):
            with_lookahead = np.add(
                *self.table.take(slots[:, start : start + _WORDS_PER_BATCH + 1], axis=0)
            )
            vectors, diffs = with_lookahead[:_WORDS_PER_BATCH], np.diff(
                with_lookahead, axis=0
            )
            sums += [
                np.einsum("wd->d", vectors),
                *(np.einsum("wd,wd->d", array, array) for array in (vectors, diffs)),
            ]
        return sums


def train_word_vectors(docs: DataFrame) -> WordVectors:
    """Train word vectors on all documents, projecting out the corpus-wide mean context direction."""
    contexts = compute_context_sums(docs).astype(np.float64)
    mean_direction = _l2_normalize(contexts.sum(axis=0))
    return WordVectors(
        _l2_normalize(
            contexts - np.outer(contexts @ mean_direction, mean_direction)
        ).astype(np.float32)
    )


def compute_context_sums(docs: DataFrame) -> np.ndarray:
    """For each term, sum the index vectors of all words within `CONTEXT_WINDOW` positions in the same text."""
    schema = ", ".join(["slot int", *(f"{name} bigint" for name in _VECTOR_COLUMNS)])
    partial_sums = map_partitions(docs.select("text"), _sum_partition_contexts, schema)
    totals = partial_sums.groupBy("slot").sum(*_VECTOR_COLUMNS).toArrow()
    contexts = np.zeros((_TOTAL_SLOTS, DIMENSIONS), np.int64)
    contexts[totals["slot"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in totals.columns[1:]]
    )
    return contexts


def _sum_partition_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    contexts = np.zeros((_TOTAL_SLOTS, DIMENSIONS), np.int64)
    for batch in batches:
        texts = normalize_text_array(batch["text"])
        for rows in iter_slices(texts):
            words, vocabulary = features.words(texts[rows])
            _accumulate_contexts(contexts.reshape(-1), words, _hash_terms(vocabulary))
    nonzero_slots = np.flatnonzero(contexts.any(axis=1))
    yield {
        "slot": nonzero_slots,
        **dict(zip(_VECTOR_COLUMNS, contexts[nonzero_slots].T)),
    }


def _accumulate_contexts(
    flat_contexts: np.ndarray, words: SymbolSequences, terms: _TermIndices
) -> None:
    rows = words.rows()
    offsets, plus, minus = (
        array.take(words.values, axis=1)
        for array in (terms.slots * DIMENSIONS, *terms[1:])
    )
    for distance in range(1, CONTEXT_WINDOW + 1):
        same_text = (rows[:-distance] == rows[distance:]).astype(np.int64)
        left = slice(None, -distance)
        right = slice(distance, None)
        for centre, neighbour in ((left, right), (right, left)):
            for dimensions, increments in ((plus, same_text), (minus, -same_text)):
                for indices in (
                    offsets[:, None, centre] + dimensions[None, :, neighbour]
                ).reshape(4, -1):
                    np.add.at(flat_contexts, indices, increments)


def _hash_terms(vocabulary: pa.StringArray) -> _TermIndices:
    utf8 = features.to_utf8_bytes(vocabulary)
    first = _BYTE_CLASS[utf8.values[utf8.offsets[:-1]]]
    last = _BYTE_CLASS[utf8.values[utf8.offsets[1:] - 1]]
    length = np.minimum(np.diff(utf8.offsets), _MAX_SHAPE_LENGTH).astype(np.uint64)
    shape_hash = (first << 16 | last << 8 | length) * np.uint64(0x9E3779B97F4A7C15)
    hashes = (np.stack([features.hash_strings(vocabulary), shape_hash]) >> 33).astype(
        np.int32
    )
    slots = np.stack([hashes[0] % WORD_SLOTS, WORD_SLOTS + hashes[1] % SHAPE_SLOTS])
    plus = (hashes >> 16) % DIMENSIONS
    return _TermIndices(
        slots, plus, (plus + 1 + (hashes >> 22) % (DIMENSIONS - 1)) % DIMENSIONS
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-3)
