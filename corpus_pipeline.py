"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the
last return the `documents` columns; extra input columns are ignored regardless of name. Handling of nulls,
long texts, ties and duplicate rows is defined by each stage's operator. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from leashline.llm import language, line_dedup, mixing, packing, simhash, tokens
from leashline.llm.corpus import DOCUMENT_COLUMNS, read_corpus
from leashline.llm.queries import SOURCE_WEIGHTS, word_vocabulary
from leashline.sources.workspace import (
    keep,
    materialize,
    release_materialized,
    releasing_intermediates,
)

MIN_LANGUAGE_SCORE = 0.5
MIN_LANGUAGE_COVERAGE = 0.25


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a low-confidence or unknown language and fill null `lang` values with the prediction.

    The model is trained on documents with a non-null `lang`. Null texts and texts with no letters are
    dropped. If no document has a `lang`, the result is empty.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    predictions = language.identify_language(docs, language.train_language_model(docs))
    confident_docs = predictions.where(
        (col("score") >= MIN_LANGUAGE_SCORE)
        & (col("coverage") >= MIN_LANGUAGE_COVERAGE)
    )
    return confident_docs.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate chunks of lines, recompute `n_chars`, and drop documents that become blank.

    Documents with no removed chunks pass through unchanged, including null or empty texts and duplicate rows.
    """
    deduped = line_dedup.remove_repeated_chunks(docs.select(*DOCUMENT_COLUMNS))
    is_unchanged = col("removed_chunks") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return (
        deduped.where(is_unchanged | col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the smallest id. Null and empty texts form one group."""
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each up to three times, shuffled within shards.

    Null is treated as a separate source. Documents with no words are never sampled.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    sizes = mixing.compute_document_sizes(docs)
    plan = mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    return mixing.apply_mix_plan(docs, plan).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack all its pieces into sequences. Duplicates are kept; null text is treated as empty."""
    return packing.pack_pieces(
        tokens.with_checksum(tokens.tokenize_documents(docs, word_vocabulary()))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet for the next."""
    docs = read_corpus(spark, sf_dir)
    previous_docs = None
    for _, stage in STAGES:
        with releasing_intermediates():
            docs = keep(materialize(stage(spark, docs, sf_dir)))
        if previous_docs is not None:
            release_materialized(previous_docs)
        previous_docs = docs
    return docs
