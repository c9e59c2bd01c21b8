"""Tokenize whole documents and split them losslessly into chunks that fit a training sequence.

A subword tokenizer never merges across word boundaries, and words repeat throughout a corpus.
Each worker therefore tokenizes a word once and serves later occurrences from a cache.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32
from tokenizers import Tokenizer

from leashline.llm.features import sizes_to_offsets, to_utf8_bytes
from leashline.llm.tasks import (
    ColumnBatch,
    map_partitions,
    normalize_text_array,
    iter_slices,
)

SEQUENCE_TOKENS = 2_048
MAX_CACHED_WORDS = 450_000
MAX_CACHED_BYTES = 16 << 20

_BYTES_PER_LOOKUP = 4 << 20
_WORDS_PER_CALL = 128
_PROBE_TEXT = "It's 12.5%, isn't it?\n\n  Ça va;\tΟΔΟΣ é \N{COMBINING ACUTE ACCENT}x  (a) b.\nc... 日本 語!\r\n"


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer configuration: the path to a `tokenizers` file and the end-of-document token id.

    The file must exist at `path` on every node. If `literal_specials` is set, special tokens that
    appear in the input are encoded as ordinary text.
    """

    path: str
    end_id: int
    literal_specials: bool = False

    def load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = self.literal_specials
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class TokenPieces(NamedTuple):
    """Columnar batch of chunks: document id, chunk index, starting token offset and token ids."""

    doc_id: pa.Array
    piece: np.ndarray
    start: np.ndarray
    ids: pa.ListArray


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per chunk: `doc_id`, zero-based `piece`, `start`, `length` and `ids` (little-endian uint32).

    The end-of-document id is appended to every document, so a null or empty text yields one token.
    Documents longer than `capacity` are split into full chunks and a remainder. Each row is treated as a
    separate document, even if ids repeat, and other columns are ignored. Empty input gives empty output.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for chunks in tokenize_batches(batches, vocabulary, capacity):
            buffers = [
                None,
                pa.py_buffer(chunks.ids.offsets.to_numpy() * 4),
                chunks.ids.values.buffers()[1],
            ]
            packed_ids = pa.Array.from_buffers(pa.binary(), len(chunks.ids), buffers)
            yield {
                **chunks._asdict(),
                "length": chunks.ids.value_lengths(),
                "ids": packed_ids,
            }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_partitions(docs.select("doc_id", "text"), encode_partition, schema)


def with_checksum(chunks: DataFrame) -> DataFrame:
    """Replace `ids` with the unsigned checksum `ids_crc32`, giving a manifest that is cheap to shuffle."""
    return chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")


def tokenize_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, capacity: int
) -> Iterator[TokenPieces]:
    """Tokenize batches of `doc_id` and `text` within a task, yielding chunks for a few documents at a time."""
    for batch in batches:
        row_offset = 0
        for encoded in _get_encoder(vocabulary).encode(
            normalize_text_array(batch["text"])
        ):
            doc_offsets = encoded.offsets.to_numpy()
            ids = np.insert(
                encoded.values.to_numpy(), doc_offsets[1:], vocabulary.end_id
            )
            lengths = np.diff(doc_offsets) + 1
            chunk_counts = -(-lengths // capacity)
            doc_idx = np.repeat(np.arange(len(encoded)), chunk_counts)
            chunk_idx = (
                np.arange(len(doc_idx)) - sizes_to_offsets(chunk_counts)[doc_idx]
            )
            offsets = sizes_to_offsets(
                np.minimum(lengths[doc_idx] - chunk_idx * capacity, capacity)
            ).astype(np.int32)
            doc_id = batch["doc_id"].take(row_offset + doc_idx)
            yield TokenPieces(
                doc_id,
                chunk_idx,
                chunk_idx * capacity,
                pa.ListArray.from_arrays(offsets, ids),
            )
            row_offset += len(encoded)


class CachingWordEncoder:
    """Tokenizer wrapper that caches recently used words and gives the same ids as encoding whole texts."""

    def __init__(self, tokenizer: Tokenizer, capacity: int = MAX_CACHED_WORDS):
        self._tokenizer = tokenizer
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        special_chars = "".join(
            token.content[1:] for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._ends_word = _build_word_boundary_table(special_chars.encode())
        probes = [_PROBE_TEXT[start:] for start in range(len(_PROBE_TEXT))]
        (probe_ids,) = self.encode(pa.array(probes))
        if probe_ids.to_pylist() != [
            tokenizer.encode(probe, add_special_tokens=False).ids for probe in probes
        ]:
            raise ValueError(
                "this tokenizer merges across the ends of words, which is not supported"
            )

    def encode(self, texts: pa.StringArray) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text, in input order, in arrays of bounded size."""
        for rows in iter_slices(texts, _BYTES_PER_LOOKUP):
            utf8 = to_utf8_bytes(texts[rows])
            is_boundary = self._cuts(utf8.values)
            is_boundary[utf8.offsets] = True
            boundaries = np.flatnonzero(is_boundary).astype(np.int32)
            cache_indices = self._look_up(_to_string_array(utf8.values, boundaries))
            word_offsets = np.searchsorted(boundaries, utf8.offsets)
            for output_rows in iter_slices(texts[rows], 1 << 20):
                bounds = word_offsets[output_rows.start : output_rows.stop + 1]
                ids = self._ids.take(cache_indices[bounds[0] : bounds[-1]])
                yield pa.ListArray.from_arrays(
                    ids.offsets.take(bounds - bounds[0]), ids.values
                )
            self._forget_beyond_capacity(cache_indices)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over byte positions, including the end, marking boundaries that no token can span."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._ends_word[data[:-1].astype(np.uint16) << 8 | data[1:]]
        # Split after a non-ASCII character only if it is two bytes long and at least U+00C0 (past the no-break space).
        after_non_ascii = 1 + np.flatnonzero(is_boundary[1:] & (data >= 0x80))
        is_boundary[after_non_ascii] = data[after_non_ascii - 2] >= 0xC3
        return is_boundary

    def _look_up(self, words: pa.StringArray) -> np.ndarray:
        """Return each word's cache index, tokenizing and inserting any cache misses."""
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        if len(encoded.dictionary) > num_cached:
            ids = pa.concat_arrays(
                [self._ids, self._tokenize(encoded.dictionary[num_cached:])]
            )
            self._words, self._ids = encoded.dictionary, ids
        return encoded.indices.to_numpy()[num_cached:]

    def _tokenize(self, words: pa.StringArray) -> pa.ListArray:
        """Tokenize words, concatenating them wherever the boundary is preserved to amortize per-call overhead."""
        utf8 = to_utf8_bytes(words)
        is_batch_start = ~self._cuts(utf8.values)[utf8.offsets]
        is_batch_start[::_WORDS_PER_CALL] = True
        bounds = np.flatnonzero(is_batch_start)
        char_offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
        ids, counts = [], []
        for text, (first, end) in zip(
            _to_string_array(utf8.values, utf8.offsets[bounds]).to_pylist(),
            pairwise(bounds),
        ):
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            token_starts = char_offsets[first] + np.array(
                [start for start, _ in encoding.offsets], np.int64
            )
            ids.append(np.array(encoding.ids, np.uint32))
            counts.append(
                np.diff(
                    np.searchsorted(token_starts, char_offsets[first:end]),
                    append=len(token_starts),
                )
            )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.concatenate(counts)).astype(np.int32),
            np.concatenate(ids),
        )

    def _forget_beyond_capacity(self, used_indices: np.ndarray) -> None:
        """If the cache exceeds its limits, move the words just used to the front and evict from the back."""
        if len(self._words) > self._capacity or self._words.nbytes > MAX_CACHED_BYTES:
            is_unused = np.ones(len(self._words), bool)
            is_unused[used_indices] = False
            retained = np.argsort(is_unused, kind="stable")[: self._capacity]
            retained = retained[
                np.cumsum(pc.binary_length(self._words).to_numpy()[retained])
                <= MAX_CACHED_BYTES
            ]
            self._words, self._ids = self._words.take(retained), self._ids.take(
                retained
            )


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> CachingWordEncoder:
    return CachingWordEncoder(vocabulary.load())


def _build_word_boundary_table(protected_bytes: bytes) -> np.ndarray:
    """Build a byte-pair lookup table of word boundaries: before whitespace, or between a letter and punctuation."""
    all_bytes = [bytes([byte]) for byte in range(256)]
    is_space = np.array([byte.isspace() for byte in all_bytes])
    is_letter = np.array([byte.isalpha() for byte in all_bytes])
    is_punctuation = np.array(
        [b" " < byte < b"\x7f" and not byte.isalnum() for byte in all_bytes]
    )
    table = np.outer(np.arange(256) > ord(" "), is_space) | np.outer(
        is_letter, is_punctuation
    )
    table[:, list(protected_bytes)] = False
    return table.reshape(-1)


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
