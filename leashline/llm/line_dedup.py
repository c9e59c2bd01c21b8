"""Deduplicate runs of lines across a corpus with content-defined chunking, using DataFrame operations only.

A rolling hash is computed over each text's line hashes. The text is chunked twice: once at windows with
an even hash and once at windows with an odd hash. A chunk includes the boundary windows at both ends, so
its boundaries depend only on its own lines and a passage is chunked the same way wherever it appears.

Among any three windows, two have the same parity. A passage two lines longer than the window therefore
always contains a chunk, and its chunks cover all but at most one of its lines.

Long passages do not rely on these boundaries: the shortest run over the word threshold that starts at a line
is also a chunk, as is the shortest that ends at it. Within a long passage, these chunks cover every word.

Hashes identify candidate duplicates; only those candidates are then compared byte for byte.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    array_prepend,
    array_repeat,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    get,
    greatest,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from leashline.llm.corpus import (
    WORD_PATTERN,
    document_key,
    let,
    salt,
    get_unused_column_name,
    with_struct_fields,
    word_count,
)
from leashline.operators.joins import splittable
from leashline.sources.workspace import materialize, temporary_table


@dataclass(frozen=True)
class ChunkingSettings:
    """Chunking parameters. The rolling hash spans `window` lines.

    Rolling-hash chunks have at least two lines. Since a paragraph may be stored as one line or many, any run
    of lines with more than `paragraph_words` words is also covered by its own chunks. None disables this.
    """

    window: int = 2
    paragraph_words: int | None = 50

    def __post_init__(self):
        if self.window < 1:
            raise ValueError(
                f"the rolling hash needs a window of at least one line, got {self.window}"
            )


def remove_repeated_chunks(
    docs: DataFrame, settings: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Remove the lines of duplicate chunks from `text`, and add `removed_chunks` and `removed_lines`.

    Among byte-identical chunks, only the first is kept, ordered by `doc_id` (nulls last) and then by
    position in the text. Chunks overlap, but the first occurrence of a line is always kept. Documents
    that share an id are ordered by content hash. Rows that are equal in all document columns count as
    one document and get the same result. A short line that repeats without its neighbours is kept, and
    a chunk with no words is never treated as a duplicate.

    All rows are preserved. A null text stays null, and a fully duplicated text becomes empty. Other
    columns pass through unchanged; existing columns with either count's name are overwritten. Empty
    input produces empty output.
    """
    candidates_col = get_unused_column_name(docs, "found")
    first_col = get_unused_column_name(docs, "first")
    candidates_df = _find_candidate_duplicates(docs, settings).select(
        struct("key", "chunks").alias(candidates_col)
    )
    # Both consumers of this join need the same columns of `docs`, so Spark shuffles the texts only once.
    with_candidates_df = docs.join(
        candidates_df.hint("shuffle_hash"),
        document_key(docs) == col(candidates_col)["key"],
        "left",
    )
    first_occurrences_df = _find_first_occurrences(
        with_candidates_df.select("text", f"{candidates_col}.*")
    ).select(struct("key", "chunks").alias(first_col))
    joined_df = with_candidates_df.join(
        splittable(first_occurrences_df).hint("shuffle_hash"),
        document_key(docs) == col(first_col)["key"],
        "left",
    )
    repeats = array_except(
        *(
            coalesce(col(name)["chunks"], array())
            for name in (candidates_col, first_col)
        )
    )
    return with_struct_fields(joined_df, let(repeats, _remove_chunks)).drop(
        candidates_col, first_col
    )


def chunk_lines(
    lines: Column, settings: ChunkingSettings = ChunkingSettings()
) -> Column:
    """Split an array of lines into chunks, each encoded as `start * 2^32 + length` with a zero-based start line."""
    line_indices = sequence(lit(0), size(lines) - 1)

    def compute_rolling_hashes(line_hashes: Column) -> Column:
        """Return the cyclic polynomial hash of the window starting at each line, or null if it overruns the text."""
        return transform(
            line_indices,
            lambda index: reduce(
                lambda acc, line_hash: _rotate_left(acc).bitwiseXOR(line_hash),
                (get(line_hashes, index + offset) for offset in range(settings.window)),
            ),
        )

    def boundaries_to_chunks(boundaries: Column) -> Column:
        ends = transform(boundaries, lambda boundary: boundary + settings.window)
        return zip_with(
            array_prepend(boundaries, 0), array_append(ends, size(lines)), _encode_chunk
        )

    def chunk_by_parity(window_hashes: Column, parity: int) -> Column:
        return let(
            F.filter(
                line_indices, lambda index: window_hashes[index].bitwiseAND(1) == parity
            ),
            boundaries_to_chunks,
        )

    window_hashes = let(
        transform(lines, lambda line: xxhash64(line)), compute_rolling_hashes
    )
    all_chunks = let(
        window_hashes,
        lambda hashes: array_union(
            chunk_by_parity(hashes, 0), chunk_by_parity(hashes, 1)
        ),
    )
    chunks = F.filter(all_chunks, lambda chunk: _chunk_length(chunk) > 1)
    if settings.paragraph_words is None:
        return chunks
    return array_union(chunks, _find_paragraph_chunks(lines, settings.paragraph_words))


def chunk_digest(content: Column) -> Column:
    return xxhash64(content)


def _find_paragraph_chunks(lines: Column, words: int) -> Column:
    """Return the shortest runs of more than `words` words that start or end at each line containing a word."""

    def build_chunks(word_to_line: Column) -> Column:
        def build_chunk(first_line: Column, word_index: Column) -> Column:
            prev_word_line, last_line, next_word_line = (
                get(word_to_line, word_index + offset)
                for offset in (-1, words, words + 1)
            )
            return when(
                ~(
                    prev_word_line.eqNullSafe(first_line)
                    & next_word_line.eqNullSafe(last_line)
                ),
                _encode_chunk(first_line, last_line + 1),
            )

        return array_compact(transform(word_to_line, build_chunk))

    repeated_indices = transform(
        lines, lambda line, index: array_repeat(index, word_count(line).cast("int"))
    )
    return let(flatten(repeated_indices), build_chunks)


def _find_candidate_duplicates(
    docs: DataFrame, settings: ChunkingSettings
) -> DataFrame:
    """For each document `key`, return the `chunks` whose hash occurs more than once in the corpus."""

    def hash_chunks(lines: Column) -> Column:
        def hash_chunk(chunk: Column) -> Column:
            digest = let(
                _chunk_text(lines, chunk),
                lambda content: when(
                    content.rlike(WORD_PATTERN), chunk_digest(content)
                ),
            )
            return struct(chunk.alias("chunk"), digest.alias("digest"))

        return transform(chunk_lines(lines, settings), hash_chunk)

    spark = docs.sparkSession
    digests_df = docs.select(document_key(docs).alias("key"), "text").select(
        "key", inline(let(_split_lines(), hash_chunks))
    )
    with temporary_table(spark, digests_df.select("*", salt(spark))) as chunks_df:
        occurrences = F.sum(F.count("*")).over(Window.partitionBy("digest"))
        duplicate_digests_df = (
            chunks_df.groupBy("digest", "salt")
            .agg(occurrences.alias("occurrences"))
            .where("occurrences > 1")
        )
        candidates_df = chunks_df.join(
            duplicate_digests_df, ["digest", "salt"], "left_semi"
        )
        return materialize(
            candidates_df.groupBy("key").agg(collect_set("chunk").alias("chunks"))
        )


def _find_first_occurrences(candidates_df: DataFrame) -> DataFrame:
    """For each document `key`, return the candidate `chunks` that have no earlier byte-identical chunk."""

    def extract_contents(lines: Column) -> Column:
        return transform(
            "chunks",
            lambda chunk: struct(
                chunk.alias("chunk"), _chunk_text(lines, chunk).alias("content")
            ),
        )

    occurrences_df = candidates_df.select(
        "key",
        inline(when(col("chunks").isNotNull(), let(_split_lines(), extract_contents))),
    )
    first_occurrences_df = occurrences_df.groupBy(col("content").cast("binary")).agg(
        F.min(struct("key", "chunk")).alias("first")
    )
    return (
        first_occurrences_df.select("first.*")
        .groupBy("key")
        .agg(collect_list("chunk").alias("chunks"))
    )


def _remove_chunks(repeats: Column) -> Column:
    """Return the deduplicated `text` and removal counts. Each line is copied at most once, however many chunks are removed."""

    def make_result(text: Column, removed_lines: Column) -> Column:
        counts = {"removed_chunks": size(repeats), "removed_lines": removed_lines}
        return struct(
            text.alias("text"),
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )

    def drop_duplicate_lines(lines: Column) -> Column:
        """Keep the gaps between chunks. Even with overlaps, each runs from the n-th smallest end to the (n + 1)-th smallest start."""
        gap_starts = array_prepend(sort_array(transform(repeats, _chunk_end)), 0)
        gap_ends = array_append(
            sort_array(transform(repeats, _chunk_start)), size(lines)
        )
        gaps = zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.slice(lines, start + 1, greatest(end - start, lit(0))),
        )
        return let(
            flatten(gaps),
            lambda kept_lines: make_result(
                array_join(kept_lines, "\n"), size(lines) - size(kept_lines)
            ),
        )

    return when(size(repeats) > 0, let(_split_lines(), drop_duplicate_lines)).otherwise(
        make_result(col("text"), lit(0))
    )


def _split_lines() -> Column:
    return split(col("text"), "\n")


def _encode_chunk(start: Column, end: Column) -> Column:
    """Pack a chunk into a long, because Spark's array set functions run in linear time on primitives but not structs.

    They hash a long by XORing its halves, so storing the end instead of the length would make most chunks collide.
    """
    return shiftleft(start.cast("long"), 32) + (end - start)


def _chunk_start(chunk: Column) -> Column:
    return shiftright(chunk, 32).cast("int")


def _chunk_length(chunk: Column) -> Column:
    return chunk.bitwiseAND(2**32 - 1).cast("int")


def _chunk_end(chunk: Column) -> Column:
    return _chunk_start(chunk) + _chunk_length(chunk)


def _chunk_text(lines: Column, chunk: Column) -> Column:
    return array_join(
        F.slice(lines, _chunk_start(chunk) + 1, _chunk_length(chunk)), "\n"
    )


def _rotate_left(bits: Column) -> Column:
    return shiftleft(bits, 1).bitwiseOR(shiftrightunsigned(bits, 63))
