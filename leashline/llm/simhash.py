"""Near-duplicate detection with SimHash (Charikar, 2002): match fingerprints within a small Hamming distance."""

import re
from collections.abc import Iterable, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from leashline.llm.anchors import (
    FINGERPRINT_BITS,
    find_near_duplicate_edges,
    select_cheapest_codes,
)
from leashline.llm.components import connected_components
from leashline.llm.corpus import document_key, salt, get_unused_column_name
from leashline.llm.features import as_bytes
from leashline.llm.tasks import ColumnBatch, map_texts
from leashline.sources.workspace import materialize, temporary_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

# Split texts at word boundaries into chunks short enough that the per-bit counts fit in 16 bits.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bitwise majority of the XXH64 hashes of a text's shingles as a signed integer, or 0 if it has no words.

    Shingles are ASCII-lowercased word n-grams, joined by a space and counted once per occurrence.
    A text with fewer than `shingle_words` words forms a single shingle.
    """
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    carryover = []
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        words = carryover + chunk[0].lower().split()
        bit_counts += _count_set_bits(
            zip(*(words[offset:] for offset in range(shingle_words)))
        )
        num_new_shingles = max(len(words) - shingle_words + 1, 0)
        num_shingles = num_shingles + num_new_shingles
        carryover = words[num_new_shingles:]
    if carryover and not num_shingles:
        bit_counts = _count_set_bits([carryover])
        num_shingles = 1
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `key`, `doc_id` and `fingerprint`, with the `component_id` and `first_key` of its group.

    Groups are the connected components of the graph linking fingerprints within Hamming distance
    `max_distance`. `component_id` is the group's smallest `doc_id`, and is null only if all its ids are.
    Texts that are null or have no words get fingerprint 0 and are linked like any other. Duplicate rows
    each produce an output row, sharing a `doc_id` does not link rows, and other columns are ignored.
    Empty input gives empty output.
    """
    spark = docs.sparkSession

    def compute_fingerprints(texts: pa.StringArray) -> ColumnBatch:
        return {
            "fingerprint": [simhash(text, shingle_words) for text in as_bytes(texts)]
        }

    fingerprint = map_texts(
        spark, col("text"), compute_fingerprints, "fingerprint bigint"
    )["fingerprint"]
    keyed_df = docs.select(
        document_key(docs).alias("key"), "doc_id", fingerprint.alias("fingerprint")
    )
    hashed_df = materialize(keyed_df.select("*", salt(spark)))
    # Exact duplicates share a fingerprint, so any number of them collapses into one graph node.
    with temporary_table(spark, hashed_df.select("fingerprint").distinct()) as nodes_df:
        codes = select_cheapest_codes(max_distance, nodes_df.count())
        roots_df = connected_components(
            find_near_duplicate_edges(nodes_df, max_distance, codes)
        )

    # Salt the join keys to avoid skew: the other side of each join has one row per salt for each fingerprint or group.
    salted_roots_df = (
        hashed_df.select("fingerprint", "salt")
        .distinct()
        .join(roots_df, col("fingerprint") == col("node"))
    )
    joined_df = hashed_df.join(
        salted_roots_df.drop("node"), ["fingerprint", "salt"], "left"
    )
    grouped_df = materialize(
        joined_df.withColumn("root", coalesce("root", "fingerprint"))
    )
    group_window = Window.partitionBy("root")
    group_mins_df = grouped_df.groupBy("root", "salt").agg(
        F.min(F.min("doc_id")).over(group_window).alias("component_id"),
        F.min(F.min("key")).over(group_window).alias("first_key"),
    )
    return grouped_df.join(group_mins_df, ["root", "salt"]).select(
        "key", "doc_id", "fingerprint", "component_id", "first_key"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest `doc_id`, unchanged, in each group from `find_near_duplicate_groups`.

    Ties are broken by a content hash.
    """
    key_col = get_unused_column_name(docs, "key")
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    first_keys_df = groups_df.select(col("first_key").alias(key_col)).distinct()
    return (
        docs.withColumn(key_col, document_key(docs))
        .dropDuplicates([key_col])
        .join(first_keys_df, key_col, "left_semi")
        .drop(key_col)
    )


def _count_set_bits(shingles: Iterable[Sequence[bytes]]) -> np.ndarray:
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    return (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint16)
    )
