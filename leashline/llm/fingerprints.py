"""Document fingerprints as a homomorphic multiset hash of paragraphs, built from column expressions only.

Each paragraph (a non-empty line) is hashed to a vector of 64 lanes, and the fingerprint is the sum of
these vectors modulo 2^32 (Bellare and Micciancio, 1997). The hash is independent of paragraph order
and can be updated incrementally on insert or delete, without reading the rest of the text.

The upper 16 bits of each lane are random, giving 1,024 bits of protection against accidental collisions.
The lower 16 bits hold +1 or -1. Their sums form a random projection of the multiset (Alon, Matias and
Szegedy, 1996), which `estimate_similarity` uses to estimate the paragraph overlap between two texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    conv,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    split,
    substring,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from leashline.llm.corpus import let

NUM_LANES = 64

_LANE_DIGITS = 8
_LANE_MASK = 0xFFFFFFFF
# Keeps the upper 16 bits of a lane plus bit 1 (value 2). Subtracting 1 then leaves +1 or -1 in the lower half.
_VECTOR_MASK = 0xFFFF0002


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add a `fingerprint` column computed from the full text, without a shuffle.

    All rows are preserved, including duplicates. Other columns pass through unchanged, including nulls;
    an existing `fingerprint` column is overwritten. Empty input produces empty output.
    """
    return docs.withColumn("fingerprint", fingerprint(col("text")))


def fingerprint(text: Column) -> Column:
    """Return the fingerprint as 512 lowercase hex digits, all zeros if the text is null or has no paragraphs."""
    return _lanes_to_hex(_sum_paragraph_hashes(text))


def insert_paragraphs(base_fingerprint: Column, text: Column) -> Column:
    """Return the updated fingerprint after inserting the paragraphs of `text` anywhere in the document."""
    return _lanes_to_hex(
        zip_with(
            _hex_to_lanes(base_fingerprint),
            _sum_paragraph_hashes(text),
            lambda lane, added: lane + added,
        )
    )


def delete_paragraphs(base_fingerprint: Column, text: Column) -> Column:
    """Return the updated fingerprint after deleting the paragraphs of `text` from the document."""
    return _lanes_to_hex(
        zip_with(
            _hex_to_lanes(base_fingerprint),
            _sum_paragraph_hashes(text),
            lambda lane, removed: lane - removed,
        )
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the Tanimoto similarity (0 to 1) of two documents' paragraphs from their fingerprints.

    Equal fingerprints return 1. Otherwise the error is about 0.07, regardless of text length.
    """

    def tanimoto(a: Column, b: Column) -> Column:
        return let(
            _dot(a, b),
            lambda overlap: try_divide(overlap, _dot(a, a) + _dot(b, b) - overlap),
        )

    estimate = let(
        _extract_projection(left),
        lambda a: let(_extract_projection(right), lambda b: tanimoto(a, b)),
    )
    return when(left == right, 1.0).otherwise(greatest(estimate, lit(0.0)))


def _sum_paragraph_hashes(text: Column) -> Column:
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))

    def add_digest(acc: Column, digest: Column) -> Column:
        return transform(
            acc,
            lambda lane, index: lane
            + xxhash64(index, digest).bitwiseAND(_VECTOR_MASK)
            - 1,
        )

    return aggregate(digests, array_repeat(lit(0).cast("long"), NUM_LANES), add_digest)


def _lanes_to_hex(lanes: Column) -> Column:
    digits = transform(
        lanes, lambda lane: lpad(F.hex(lane.bitwiseAND(_LANE_MASK)), _LANE_DIGITS, "0")
    )
    return lower(array_join(digits, ""))


def _hex_to_lanes(hex_fingerprint: Column) -> Column:
    # Cast to binary, because indexing into a string requires scanning it from the start.
    offsets = sequence(lit(1), lit(NUM_LANES * _LANE_DIGITS), lit(_LANE_DIGITS))
    return let(
        hex_fingerprint.cast("binary"),
        lambda digits: transform(
            offsets,
            lambda offset: conv(
                substring(digits, offset, _LANE_DIGITS).cast("string"), 16, 10
            ).cast("long"),
        ),
    )


def _extract_projection(hex_fingerprint: Column) -> Column:
    """Return the sign-extended lower 16 bits of each lane."""
    return transform(
        _hex_to_lanes(hex_fingerprint), lambda lane: shiftright(shiftleft(lane, 48), 48)
    )


def _dot(a: Column, b: Column) -> Column:
    return aggregate(
        zip_with(a, b, lambda x, y: x * y),
        lit(0).cast("long"),
        lambda acc, term: acc + term,
    )
