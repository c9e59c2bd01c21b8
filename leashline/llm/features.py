"""Vectorized tokenization and hashed n-gram features for batches of texts."""

import sys
from collections.abc import Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A bucket index and a row index within the batch fit together in one 32-bit key.
BUCKET_BITS = 18
NUM_BUCKETS = 1 << BUCKET_BITS

SPARSE_SCHEMA = "buckets array<int>, amounts array<float>"

_FIBONACCI_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SYMBOLS_AT_ONCE = 1 << 20


class SymbolSequences(NamedTuple):
    """Texts as integer sequences in one flat array. Text i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(
            np.arange(len(self.offsets) - 1, dtype=np.uint32), np.diff(self.offsets)
        )

    def where(self, kept: np.ndarray) -> Self:
        return SymbolSequences(
            self.values[kept],
            self.offsets - np.searchsorted(np.flatnonzero(~kept), self.offsets),
        )


class SparseRows(NamedTuple):
    """One sparse vector per text in compressed sparse row (CSR) format, with offsets as in `SymbolSequences`."""

    buckets: np.ndarray
    amounts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> Self:
        buckets, amounts = (
            pc.list_flatten(table[name]).to_numpy() for name in ("buckets", "amounts")
        )
        return cls(
            buckets,
            amounts,
            sizes_to_offsets(pc.list_value_length(table["buckets"]).to_numpy()),
        )

    def columns(self) -> dict[str, pa.Array]:
        offsets = pa.array(self.offsets, pa.int32())
        return {
            name: pa.ListArray.from_arrays(offsets, getattr(self, name))
            for name in ("buckets", "amounts")
        }

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(self.offsets[index], self.offsets[index + 1])
        return self.buckets[row_slice], self.amounts[row_slice]

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense weight matrix with one row per bucket."""
        product = np.zeros((len(self.offsets) - 1, weights.shape[1]))
        for index, (start, stop) in enumerate(pairwise(self.offsets)):
            product[index] = self.amounts[start:stop] @ weights.take(
                self.buckets[start:stop], axis=0
            )
        return product

    def damped(self, scale: np.ndarray | None = None) -> Self:
        """Apply sublinear TF scaling, 1 + log(count), and any per-bucket `scale`, then L2-normalize each row."""
        amounts = 1 + np.log(self.amounts)
        if scale is not None:
            amounts *= scale[self.buckets]
        norms = np.sqrt(self.row_sums(amounts * amounts))
        return self._replace(amounts=amounts / np.repeat(norms, np.diff(self.offsets)))

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` by row, given one value per stored entry."""
        sums = np.zeros(len(self.offsets) - 1, values.dtype)
        is_nonempty = np.diff(self.offsets) > 0
        sums[is_nonempty] = np.add.reduceat(values, self.offsets[:-1][is_nonempty])
        return sums


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def to_utf8_bytes(texts: pa.StringArray) -> SymbolSequences:
    """Return a zero-copy view of the texts' UTF-8 bytes."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return SymbolSequences(
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.StringArray) -> SymbolSequences:
    utf32_bytes = to_utf8_bytes(texts).values.tobytes().decode().encode("utf-32-le")
    return SymbolSequences(
        np.frombuffer(utf32_bytes, "<u4"),
        sizes_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


def normalize_letters(texts: pa.StringArray) -> SymbolSequences:
    """Pad with spaces, lowercase, and collapse non-letter runs to one space. A text with no letters gives one space."""
    padded = to_code_points(pc.binary_join_element_wise(" ", texts, " ", ""))
    normalized = _build_letter_table().take(padded.values)
    is_letter = normalized != ord(" ")
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[padded.offsets[:-1]] = True
    return SymbolSequences(normalized, padded.offsets).where(keep_mask)


def numbered(token_lists: pa.ListArray) -> tuple[SymbolSequences, pa.StringArray]:
    """Dictionary-encode lists of strings, dropping empty strings. Return the token IDs and the vocabulary."""
    tokens = token_lists.flatten()
    encoded = tokens.dictionary_encode()
    token_ids = SymbolSequences(
        encoded.indices.to_numpy(),
        sizes_to_offsets(token_lists.value_lengths().to_numpy()),
    )
    return token_ids.where(pc.binary_length(tokens).to_numpy() > 0), encoded.dictionary


def words(texts: pa.StringArray) -> tuple[SymbolSequences, pa.StringArray]:
    """Split texts on ASCII whitespace and dictionary-encode the tokens with `numbered`."""
    return numbered(pc.ascii_split_whitespace(texts))


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def as_bytes(strings: pa.StringArray) -> np.ndarray:
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False)


def count_ngrams(*ngram_specs: tuple[SymbolSequences, Sequence[int]]) -> SparseRows:
    """Count n-grams per text and hash bucket. Each spec pairs 32-bit symbol sequences with their n-gram orders."""
    chunk_counts = [
        np.unique(_compute_ngram_keys(ngram_specs, start), return_counts=True)
        for start in range(
            0,
            max(1, *(len(symbols.values) for symbols, _ in ngram_specs)),
            _SYMBOLS_AT_ONCE,
        )
    ]
    keys, counts = map(np.concatenate, zip(*chunk_counts))
    if len(chunk_counts) > 1:
        keys, key_indices = np.unique(keys, return_inverse=True)
        counts = np.bincount(key_indices, counts)
    offsets = np.searchsorted(
        keys >> BUCKET_BITS, np.arange(len(ngram_specs[0][0].offsets), dtype=np.uint32)
    )
    return SparseRows(
        (keys % NUM_BUCKETS).astype(np.int32), counts.astype(np.float32), offsets
    )


def _compute_ngram_keys(
    ngram_specs: Sequence[tuple[SymbolSequences, Sequence[int]]], start: int
) -> np.ndarray:
    """Return packed (row, bucket) keys for the n-grams starting in one chunk. Chunking bounds memory on huge texts."""
    keys = []
    for seed, (symbols, orders) in enumerate(ngram_specs, start=1):
        values = symbols.values[start : start + _SYMBOLS_AT_ONCE + max(orders) - 1]
        row_bits = (
            SymbolSequences(
                values, np.clip(symbols.offsets - start, 0, len(values))
            ).rows()
            << BUCKET_BITS
        )
        hashes = np.full(min(len(values), _SYMBOLS_AT_ONCE), seed << 24, np.uint32)
        for offset in range(max(orders)):
            size = min(len(hashes), max(len(values) - offset, 0))
            hashes = (
                hashes[:size] ^ (hashes[:size] >> 15) ^ values[offset : offset + size]
            ) * _FIBONACCI_HASH_MULTIPLIER
            if offset + 1 in orders:
                in_same_text = row_bits[:size] == row_bits[offset : offset + size]
                keys.append(
                    (row_bits[:size] | hashes >> (32 - BUCKET_BITS))[in_same_text]
                )
    return np.concatenate(keys)


@cache
def _build_letter_table() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    table = np.full_like(code_points, ord(" "))
    table[is_letter] = [
        ord(chr(code_point).lower()[0])
        for code_point in code_points[is_letter].tolist()
    ]
    return table
