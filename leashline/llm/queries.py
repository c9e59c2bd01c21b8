"""Queries that run each corpus operator with its production settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    left,
    length,
    lower,
    lpad,
    sha2,
    shiftright,
    size,
)

from leashline.llm import (
    extraction,
    fingerprints,
    language,
    mixing,
    quality_classifier,
    quality_rules,
    simhash,
)
from leashline.llm.corpus import in_fold, read_corpus, text_or_empty
from leashline.llm.line_dedup import remove_repeated_chunks
from leashline.llm.neighbours import with_next_document
from leashline.llm.packing import pack_pieces
from leashline.llm.token_shards import write_token_shards
from leashline.llm.tokens import (
    Vocabulary,
    tokenize_documents,
    resolve_tokenizer_path,
    with_checksum,
)
from leashline.sources.workspace import new_temp_path

SOURCE_WEIGHTS = (5, 2, 1)
MIN_GOOD_SCORE = 0.3


def word_vocabulary(folder: str | None = None) -> Vocabulary:
    """Return the lowercase word-level BPE vocabulary, whose end-of-document token id is 0."""
    return Vocabulary(resolve_tokenizer_path("word_bpe_49k.json", folder), end_id=0)


def byte_vocabulary(folder: str | None = None) -> Vocabulary:
    """Return the byte-level BPE vocabulary, which encodes any text losslessly."""
    return Vocabulary(
        resolve_tokenizer_path("byte_bpe_50k.json", folder),
        end_id=50_256,
        literal_specials=True,
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The quarter of documents marked `held_out` is excluded from training."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", in_fold(2, 4))
    model = language.train_language_model(docs.where(~col("held_out")))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality filters."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    model = quality_rules.train_ngram_quality_model(
        docs, read_corpus(spark, data_dir, "labels")
    )
    return quality_rules.apply_quality_rules(docs, model).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good. Labels of the fifth marked `held_out` are not trained on."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(0, 5)
    model = quality_classifier.train_quality_classifier(
        docs, read_corpus(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= MIN_GOOD_SCORE).cast("int")
    scored_df = quality_classifier.score_quality(docs, model)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that already occur earlier in the corpus."""
    return remove_repeated_chunks(read_corpus(spark, data_dir).select("doc_id", "text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the mix, and the shards they are assigned to."""
    sizes_df = mixing.compute_document_sizes(read_corpus(spark, data_dir))
    plan_df = mixing.plan_mix(
        sizes_df, mixing.assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS)
    )
    sampled_words = (col("size") * size("draws")).alias("taken")
    shards = array_join(col("draws")["shard"], ",").alias("shards")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", shards
    )


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and its estimated similarity to an edited copy and to the next document.

    The edit replaces the second half of the text with the beginning of the next document.
    """
    docs = read_corpus(spark, data_dir).select("doc_id", text_or_empty().alias("text"))
    paired_df = with_next_document(
        fingerprints.with_fingerprint(docs), "text", "fingerprint"
    )
    n_chars = length("text")
    half_length = shiftright(n_chars, 1)
    edited_df = paired_df.withColumn(
        "edited",
        concat(left("text", n_chars - half_length), left("next.text", half_length)),
    )
    return edited_df.withColumn(
        "edited_fingerprint", fingerprints.fingerprint(col("edited"))
    ).select(
        "doc_id",
        n_chars.cast("long").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        fingerprints.estimate_similarity(
            col("fingerprint"), col("edited_fingerprint")
        ).alias("near_edited"),
        fingerprints.estimate_similarity(
            col("fingerprint"), col("next.fingerprint")
        ).alias("near_next"),
    )


def token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed rows of token ids with their boundaries, and return the written rows."""
    return write_token_shards(
        read_corpus(spark, data_dir),
        new_temp_path(spark, "token-shards"),
        byte_vocabulary(),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_corpus(spark, data_dir, "pages")
    weights = extraction.train_token_weights(extraction.label_by_markup(pages))
    return extraction.extract_main_text(pages, weights).select(
        "page_id", "url", "text", "n_chars"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest `doc_id` in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return groups_df.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum of its token ids."""
    return pack_pieces(
        with_checksum(
            tokenize_documents(read_corpus(spark, data_dir), word_vocabulary())
        )
    )


ALL_QUERIES = (
    language_predictions,
    quality_verdicts,
    quality_scores,
    deduplicated_lines,
    source_mix,
    edit_fingerprints,
    token_matrices,
    page_texts,
    simhash_components,
    packed_pieces,
)
