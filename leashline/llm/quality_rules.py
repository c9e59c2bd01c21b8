"""Quality filters: count-based heuristics reject clearly bad texts, and a trained model decides the rest.

The model is a logistic regression on hashed word and character n-grams. Its margin is calibrated
to a probability on held-out texts, so that one fixed threshold works for every corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leashline.llm import features
from leashline.llm.calibration import fit_sigmoid, sigmoid
from leashline.llm.corpus import WORD_PATTERN, with_struct_fields
from leashline.llm.examples import (
    TrainingExamples,
    SampleLimits,
    draw_balanced_sample,
    fit_on_sample,
    select_quality_labels,
)
from leashline.llm.features import SPARSE_SCHEMA, SparseRows, SymbolSequences
from leashline.llm.ftrl import FtrlSettings, LinearModel, fit_ftrl
from leashline.llm.tasks import ColumnBatch, map_texts

SYMBOL_CHARS = b"#*$%&|<>"
REPEAT_WINDOW = 8
WORD_NGRAM_ORDERS = (1, 2)
CHAR_NGRAM_ORDERS = (2, 3)
REPETITION_NGRAM_ORDERS = (2, 3, 4)
# Only a few of a text's many n-grams signal low quality, so their weights must be able to grow large.
TRAINING_SETTINGS = FtrlSettings(rate=1.0, l1=0.05, l2=0.1)

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOL_CHARS))
_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, quality double"""


@dataclass(frozen=True)
class QualityThresholds:
    min_words: int = 20
    max_repeat_percent: int = 30
    min_quality: float = 0.5


@dataclass(frozen=True)
class NgramQualityModel:
    regression: LinearModel
    slope: float
    intercept: float

    def judge(
        self, texts: pa.StringArray, thresholds: QualityThresholds
    ) -> ColumnBatch:
        words, vocabulary = features.words(texts)
        counts = _compute_base_counts(texts, words, vocabulary)
        too_short = counts["n_words"] < thresholds.min_words
        base_failed = too_short | (
            100 * counts["n_repeat_words"]
            > thresholds.max_repeat_percent * counts["n_words"]
        )
        margins = _compute_margins(
            self.regression, _build_ngram_vectors(texts, words, vocabulary)
        )
        quality = sigmoid(self.slope * margins + self.intercept)
        passed = ~base_failed & (quality >= thresholds.min_quality)
        return {
            **counts,
            "base_failed": base_failed,
            "kept": passed,
            "quality": quality,
        }


def train_ngram_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    settings: FtrlSettings = TRAINING_SETTINGS,
) -> NgramQualityModel:
    """Train on the texts whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    A text with conflicting labels is trained on with both. If there are no labels, every text gets probability 0.5.
    """

    def extract_features(texts: pa.StringArray) -> ColumnBatch:
        return _build_ngram_vectors(texts, *features.words(texts)).columns()

    def fit(examples: TrainingExamples) -> NgramQualityModel:
        vectors, (train_rows, holdout_rows) = (
            SparseRows.from_table(examples.features),
            examples.split(),
        )
        regression = fit_ftrl(vectors, examples.targets, train_rows, 2, settings)
        slope, intercept = fit_sigmoid(
            _compute_margins(regression, vectors)[holdout_rows],
            examples.targets[holdout_rows],
        )
        bad_shift, good_shift = examples.prior_shift()
        return NgramQualityModel(regression, slope, intercept + good_shift - bad_shift)

    return fit_on_sample(
        draw_balanced_sample(docs, limits, select_quality_labels(labels)),
        extract_features,
        SPARSE_SCHEMA,
        fit,
        classes=[0, 1],
    )


def apply_quality_rules(
    docs: DataFrame,
    model: NgramQualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics over the full text, and the filter result. Words are split on ASCII whitespace.

    - `n_words` and `word_chars`: the number of words, and of code points in them.
    - `n_symbols`: the number of characters that are in `SYMBOL_CHARS`.
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: the number of words inside any eight-word window that occurs more than once.
    - `base_failed`: whether the text has too few words, or too many repeated words.
    - `quality`: the model's probability that the text is good.
    - `kept`: true if not `base_failed` and `quality` is at or above the threshold.

    A null text is treated as empty: all counts are 0 and it fails. All rows are preserved, including
    duplicates. Other columns pass through, including nulls; existing columns with these names are
    overwritten. Empty input gives empty output.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    result_struct = map_texts(
        spark,
        col("text"),
        lambda texts: broadcast_model.value.judge(texts, thresholds),
        _SCHEMA,
    )
    return with_struct_fields(docs, result_struct)


def _build_ngram_vectors(
    texts: pa.StringArray, words: SymbolSequences, vocabulary: pa.StringArray
) -> SparseRows:
    """Build n-gram features over words, characters, and flags marking whether each word repeats the previous one."""
    word_hashes = words._replace(
        values=features.hash_strings(vocabulary).astype(np.uint32)[words.values]
    )
    is_repeat = (np.diff(words.values, prepend=-1) == 0) & (
        np.diff(words.rows(), prepend=0) == 0
    )
    repeat_flags = words._replace(values=is_repeat.astype(np.uint32))
    ngram_specs = (
        (word_hashes, WORD_NGRAM_ORDERS),
        (features.to_code_points(texts), CHAR_NGRAM_ORDERS),
        (repeat_flags, REPETITION_NGRAM_ORDERS),
    )
    return features.count_ngrams(*ngram_specs).damped()


def _compute_margins(regression: LinearModel, vectors: SparseRows) -> np.ndarray:
    bad_logits, good_logits = regression.logits(vectors).T
    return good_logits - bad_logits


def _compute_base_counts(
    texts: pa.StringArray, words: SymbolSequences, vocabulary: pa.StringArray
) -> dict[str, np.ndarray]:
    utf8_bytes = features.to_utf8_bytes(texts)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": _sum_segments(
            pc.utf8_length(vocabulary).to_numpy()[words.values], words.offsets
        ),
        "n_symbols": np.diff(
            np.searchsorted(
                np.flatnonzero(_IS_SYMBOL[utf8_bytes.values]), utf8_bytes.offsets
            )
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _sum_segments(_flag_repeated_windows(words), words.offsets),
    }


def _count_duplicate_lines(texts: pa.StringArray) -> np.ndarray:
    lines, distinct_lines = features.numbered(pc.split_pattern(texts, "\n"))
    has_word = pc.match_substring_regex(distinct_lines, WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    lines = lines.where(has_word[lines.values])
    is_duplicate = np.ones(len(lines.values), bool)
    is_duplicate[
        np.unique(_factorize_pairs(lines.rows(), lines.values), return_index=True)[1]
    ] = False
    return _sum_segments(is_duplicate, lines.offsets)


def _flag_repeated_windows(words: SymbolSequences) -> np.ndarray:
    """Flag the words inside repeated windows. Window ids come from prefix doubling, so there are no hash collisions."""
    row_ids = words.rows()
    window_ids = _factorize_pairs(row_ids, words.values)
    width = 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        window_ids = _factorize_pairs(window_ids[:-step], window_ids[step:])
        width = width + step
    # A window that spans two texts has a unique pattern of row ids, so it never counts as repeated.
    starts = np.flatnonzero(np.bincount(window_ids)[window_ids] > 1)
    is_repeated = np.zeros(len(row_ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return is_repeated


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dictionary-encode `(left, right)` pairs, giving each distinct pair a dense integer id."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(features.sizes_to_offsets(values)[offsets])
