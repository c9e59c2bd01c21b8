"""Pack a corpus into as few sequences as possible, using a plan computed from its length histogram.

Spark counts the pieces of each length. The configuration linear program turns this histogram of at
most `capacity` bins into packing patterns with multiplicities. Spark then ranks the pieces by
length, and each piece's sequence and offset are derived from its rank alone.
"""

from collections.abc import Iterator, Mapping
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from leashline.llm.configuration_lp import Configuration, pack_histogram
from leashline.llm.tokens import SEQUENCE_TOKENS
from leashline.operators.ordering import number_rows
from leashline.sources.formats import create_local_table
from leashline.sources.workspace import temporary_table

_SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, per_sequence bigint, sequence bigint, offset bigint"


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `piece` and a `length` from 1 to `capacity`.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are placed
    in `doc_id`, `piece` order; duplicate rows and rows with null ids each get their own position.
    Other columns, such as the token ids, pass through; existing `sequence_id` and `offset` columns are
    overwritten. Empty input gives empty output. Raises ValueError if a length is null or out of range.
    """
    spark = pieces.sparkSession
    sort_cols = ["length", "doc_id", "piece"]
    wrapped_df = pieces.drop("sequence_id", "offset").select(
        *sort_cols, struct("*").alias("row")
    )
    with temporary_table(spark, wrapped_df) as staged_df:
        histogram = dict(
            staged_df.groupBy(when(col("length").between(1, capacity), col("length")))
            .count()
            .collect()
        )
        if None in histogram:
            raise ValueError(
                f"{histogram[None]} pieces have no length from 1 to {capacity}"
            )
        ranked_df = number_rows(staged_df, sort_cols).rows

    # Safe to broadcast: the plan size is bounded by the capacity, at a few dozen configurations per length.
    slots_df = broadcast(
        create_local_table(
            spark, _slots(pack_histogram(histogram, capacity)), _SLOT_SCHEMA
        )
    )
    rank = col("row_index")
    assigned_df = ranked_df.join(slots_df, "length").where(
        (rank >= col("first_rank")) & (rank < col("end_rank"))
    )
    return assigned_df.select(
        "row.*",
        expr("sequence + (row_index - first_rank) DIV per_sequence").alias(
            "sequence_id"
        ),
        expr("`offset` + (row_index - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces by `sequence_id`, concatenating their `ids` and collecting `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _slots(plan: Mapping[Configuration, int]) -> Iterator[tuple[int, ...]]:
    """Yield a `_SLOT_SCHEMA` row per configuration and length, with the rank range that fills it across its sequences."""
    slots, sequence_id = [], 0
    for configuration, num_sequences in sorted(plan.items()):
        offset = 0
        for length, group in groupby(configuration):
            count = len(list(group))
            slots.append((length, sequence_id, offset, count, num_sequences))
            offset += length * count
        sequence_id += num_sequences

    rank = 0
    for length, first_sequence_id, offset, count, num_sequences in sorted(slots):
        yield length, rank, rank + count * num_sequences, count, first_sequence_id, offset
        rank += count * num_sequences
