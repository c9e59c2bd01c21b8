"""Language identification with sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted on a bounded sample using
follow-the-regularised-leader (FTRL) with an elastic net, and the temperature is calibrated on a holdout set.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from leashline.llm.calibration import fit_temperature, softmax
from leashline.llm.corpus import with_struct_fields
from leashline.llm.examples import (
    TrainingExamples,
    SampleLimits,
    draw_balanced_sample,
    fit_on_sample,
)
from leashline.llm.features import (
    NUM_BUCKETS,
    SPARSE_SCHEMA,
    SparseRows,
    normalize_letters,
    count_ngrams,
)
from leashline.llm.ftrl import FtrlSettings, LinearModel, fit_ftrl
from leashline.llm.tasks import (
    ColumnBatch,
    map_partitions,
    map_texts,
    normalize_text_array,
    iter_slices,
)
from leashline.sources.workspace import temporary_table

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3)
# An n-gram is used as a feature if it occurs in more than this fraction of the texts of at least one language.
MIN_DOCUMENT_FREQUENCY = 1e-4


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    regression: LinearModel
    temperature: float
    prior_shift: np.ndarray

    def predict(self, texts: pa.StringArray) -> ColumnBatch:
        if not self.languages:
            zeros = np.zeros(len(texts))
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": zeros,
                "coverage": zeros,
            }
        normalized = normalize_letters(texts)
        counts = count_ngrams((normalized, NGRAM_ORDERS))
        has_letter = np.diff(normalized.offsets) > 1
        probabilities = softmax(
            self.regression.logits(counts.damped(self.idf)) / self.temperature
            + self.prior_shift
        )
        predicted_indices = np.where(
            has_letter, probabilities.argmax(axis=1), len(self.languages)
        )
        in_vocab_counts = counts.row_sums(
            counts.amounts * (self.idf.take(counts.buckets) > 0)
        )
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(
                predicted_indices
            ),
            "score": probabilities.max(axis=1) * has_letter,
            "coverage": in_vocab_counts / counts.row_sums(counts.amounts) * has_letter,
        }


def train_language_model(
    docs: DataFrame,
    limits: SampleLimits = SampleLimits(),
    settings: FtrlSettings = FtrlSettings(),
) -> LanguageModel:
    """Train on the `text` and `lang` columns. Rows with a null language or no letters are ignored."""
    is_usable = col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    labelled_df = docs.where(is_usable).select("text", col("lang").alias("label"))
    idf = compute_idf(docs.where(is_usable))

    def compute_tf_idf(texts: pa.StringArray) -> ColumnBatch:
        return (
            count_ngrams((normalize_letters(texts), NGRAM_ORDERS)).damped(idf).columns()
        )

    def fit(examples: TrainingExamples) -> LanguageModel:
        vectors, (train_indices, holdout_indices) = (
            SparseRows.from_table(examples.features),
            examples.split(),
        )
        regression = fit_ftrl(
            vectors, examples.targets, train_indices, len(examples.classes), settings
        )
        temperature = fit_temperature(
            regression.logits(vectors)[holdout_indices],
            examples.targets[holdout_indices],
        )
        return LanguageModel(
            examples.classes, idf, regression, temperature, examples.prior_shift()
        )

    return fit_on_sample(
        draw_balanced_sample(labelled_df, limits), compute_tf_idf, SPARSE_SCHEMA, fit
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its probability `score`, and `coverage`, using only the full text and without a shuffle.

    The score assumes the text is in one of the training languages. `coverage` is the fraction of the
    text's n-grams that are model features, and is near 0 for a script not seen in training.

    Null texts and texts without letters get `und` with a score and coverage of 0, as do all texts if the
    model has no languages. Ties go to the language that sorts first. All rows are preserved, including
    duplicates. Other columns pass through unchanged, including nulls; existing columns with one of the
    three output names are overwritten. Empty input produces empty output.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, coverage double"
    return with_struct_fields(
        docs,
        map_texts(
            spark,
            col("text"),
            lambda texts: broadcast_model.value.predict(texts),
            schema,
        ),
    )


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Return the smoothed IDF over all rows for each of the `NUM_BUCKETS` buckets, or 0 if too rare in every `lang`."""
    partial_counts_df = map_partitions(
        docs.select("text", "lang"),
        _count_document_frequencies,
        "lang string, bucket int, docs bigint",
    )
    counts_df = partial_counts_df.groupBy("lang", "bucket").agg(
        F.sum("docs").alias("docs")
    )
    with temporary_table(docs.sparkSession, counts_df) as stored_df:
        lang_totals_df = stored_df.where(col("bucket") == NUM_BUCKETS).select(
            "lang", col("docs").alias("texts")
        )
        by_bucket = stored_df.join(broadcast(lang_totals_df), "lang").groupBy("bucket")
        bucket_stats = by_bucket.agg(
            F.sum("docs"), F.max(col("docs") / col("texts"))
        ).toArrow()
    buckets, *stat_columns = (column.to_numpy() for column in bucket_stats.columns)
    frequencies, max_fractions = np.zeros((2, NUM_BUCKETS + 1))
    frequencies[buckets], max_fractions[buckets] = stat_columns
    doc_counts = frequencies[:NUM_BUCKETS]
    num_docs = frequencies[NUM_BUCKETS]
    return np.where(
        max_fractions[:NUM_BUCKETS] > MIN_DOCUMENT_FREQUENCY,
        1 + np.log((1 + num_docs) / (1 + doc_counts)),
        0,
    ).astype(np.float32)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    """Yield bucket document frequencies per batch and language. Sentinel bucket `NUM_BUCKETS` holds the text count."""
    for batch in batches:
        languages = normalize_text_array(batch["lang"])
        for lang in languages.unique():
            texts = normalize_text_array(
                batch["text"].filter(pc.equal(languages, lang))
            )
            frequencies = np.zeros(NUM_BUCKETS + 1, np.int64)
            frequencies[NUM_BUCKETS] = len(texts)
            for row_slice in iter_slices(texts):
                np.add.at(
                    frequencies,
                    count_ngrams(
                        (normalize_letters(texts[row_slice]), NGRAM_ORDERS)
                    ).buckets,
                    1,
                )
            nonzero_buckets = np.flatnonzero(frequencies)
            yield {
                "lang": pa.repeat(lang, len(nonzero_buckets)),
                "bucket": nonzero_buckets,
                "docs": frequencies[nonzero_buckets],
            }
