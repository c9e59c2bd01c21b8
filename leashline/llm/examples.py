"""Bounded, deterministic sampling of labelled texts, and model fitting on the sample."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from leashline.llm.corpus import text_or_empty, uniform
from leashline.llm.tasks import ColumnBatch, map_partitions, map_texts
from leashline.session import shuffle_partitions
from leashline.sources.formats import create_local_table
from leashline.sources.workspace import temporary_table

MAX_CLASSES = 1_000

_CALIBRATION_STRIDE = 5
_ROWS_PER_TASK = 500


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the number of distinct texts and total bytes in a training sample. Texts are never truncated."""

    rows: int = 6_000
    text_bytes: int = 24 << 20


class TrainingSample(NamedTuple):
    """`rows` has `text`, `label` and a hash `key`. `class_sizes` counts distinct texts per label before sampling."""

    rows: DataFrame
    class_sizes: dict


class TrainingExamples(NamedTuple):
    """A featurized sample in pseudo-random order. `targets` are indices into `classes`."""

    features: pa.Table
    classes: list
    targets: np.ndarray
    class_sizes: np.ndarray

    def split(self) -> tuple[np.ndarray, np.ndarray]:
        """Return training and calibration indices, holding out every fifth example of each class."""
        is_holdout = np.zeros(len(self.targets), bool)
        for target in range(len(self.classes)):
            is_holdout[
                np.flatnonzero(self.targets == target)[
                    _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
                ]
            ] = True
        return np.flatnonzero(~is_holdout), np.flatnonzero(is_holdout)

    def prior_shift(self) -> np.ndarray:
        """Return the per-class logit offset that corrects for the overrepresentation of rare classes."""
        return np.log(
            (self.class_sizes + 1)
            / (np.bincount(self.targets, minlength=len(self.classes)) + 1)
        )


def draw_balanced_sample(
    docs_df: DataFrame, limits: SampleLimits, labels_df: DataFrame | None = None
) -> TrainingSample:
    """Sample distinct labelled texts within `limits`, balancing the classes as far as their sizes allow.

    Labels come from the `label` column of `docs_df`, or of `labels_df` joined on `doc_id`. Unlabelled rows
    are ignored and duplicates count once. Until the sample is selected, hashes are shuffled instead of texts.
    """
    spark = docs_df.sparkSession
    text = text_or_empty()
    key = xxhash64(text).alias("key")
    size = octet_length(text).alias("size")
    if labels_df is None:
        candidates_df = docs_df.select("label", key, size)
    else:
        candidates_df = docs_df.select("doc_id", key, size).join(
            labels_df.select("doc_id", "label").distinct(), "doc_id"
        )
    distinct_df = (
        candidates_df.select("label", "key", "size")
        .where("label IS NOT NULL")
        .distinct()
    )

    with temporary_table(spark, distinct_df) as materialized_df:
        class_sizes = dict(
            materialized_df.groupBy("label").count().take(MAX_CLASSES + 1)
        )
        if len(class_sizes) > MAX_CLASSES:
            raise ValueError(
                f"a classifier can learn at most {MAX_CLASSES} different labels"
            )
        label_type = materialized_df.schema["label"].dataType.simpleString()
        class_sizes_df = create_local_table(
            spark, class_sizes.items(), f"label {label_type}, texts bigint"
        )
        approx_rank_in_class = uniform(col("key")) * col("texts")
        ranked_rows = (
            materialized_df.join(broadcast(class_sizes_df), "label")
            .orderBy(approx_rank_in_class, "key", "label")
            .take(limits.rows)
        )

    selected, remaining_bytes = [], limits.text_bytes
    for row in ranked_rows:
        if row["size"] <= remaining_bytes:
            selected.append((row["key"], row["label"]))
            remaining_bytes -= row["size"]
    selected_keys_df = broadcast(
        create_local_table(spark, selected, f"key bigint, label {label_type}")
    )
    sample_df = (
        docs_df.select(key, text.alias("text")).join(selected_keys_df, "key").distinct()
    )
    return TrainingSample(
        sample_df.repartition(
            min(shuffle_partitions(spark), 1 + len(selected) // _ROWS_PER_TASK)
        ),
        class_sizes,
    )


def fit_on_sample[Model](
    sample: TrainingSample,
    featurize: Callable[[pa.StringArray], ColumnBatch],
    schema: str,
    fit: Callable[[TrainingExamples], Model],
    classes: list | None = None,
) -> Model:
    """Featurize the sample and train a model with `fit`. `classes` defaults to the observed labels.

    The features are several times larger than the texts, so they stay on the executors: they are computed
    in parallel and shuffled to a single task, bounded by the sample limits. Only the model is collected.
    """
    features = map_texts(sample.rows.sparkSession, col("text"), featurize, schema)
    features_df = sample.rows.select("key", "label", features.alias("features")).select(
        "key", "label", "features.*"
    )
    empty_table = to_arrow_schema(features_df.schema).empty_table()
    classes = classes or sorted(sample.class_sizes)
    class_sizes = np.array([sample.class_sizes.get(label, 0) for label in classes])

    def build_examples(batches: Iterable[pa.RecordBatch]) -> TrainingExamples:
        table = (
            pa.Table.from_batches(batch_list)
            if (batch_list := list(batches))
            else empty_table
        )
        table = table.sort_by([("key", "ascending"), ("label", "ascending")])
        targets = np.array(
            [classes.index(label) for label in table["label"].to_pylist()], np.int64
        )
        return TrainingExamples(table, classes, targets, class_sizes)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        model = fit(build_examples(batches))
        # The Python worker is reused, so Arrow would otherwise retain the feature memory for its lifetime.
        pa.default_memory_pool().release_unused()
        yield {"model": [pickle.dumps(model)]}

    model_rows = map_partitions(
        features_df.repartition(1), fit_partition, "model binary"
    ).collect()
    # Spark may not run any task for an empty sample.
    return pickle.loads(model_rows[0].model) if model_rows else fit(build_examples([]))


def select_quality_labels(labels_df: DataFrame) -> DataFrame:
    """Select rows with a quality of 0 or 1, in the schema that `draw_balanced_sample` expects."""
    return labels_df.where(col("quality").isin(0, 1)).select(
        "doc_id", col("quality").alias("label")
    )
