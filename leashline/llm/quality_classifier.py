"""Score text quality with a two-layer network over pooled word vectors, calibrated by temperature scaling.

The word vectors are trained unsupervised on all texts. The network is trained on a bounded sample
of the labelled texts.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leashline.llm.calibration import fit_temperature, softmax
from leashline.llm.corpus import with_struct_fields
from leashline.llm.examples import (
    TrainingExamples,
    SampleLimits,
    draw_balanced_sample,
    fit_on_sample,
    select_quality_labels,
)
from leashline.llm.tasks import ColumnBatch, map_texts
from leashline.llm.word_vectors import POOLED_SIZE, WordVectors, train_word_vectors


@dataclass(frozen=True)
class NetworkSettings:
    hidden: int = 64
    steps: int = 1_500
    batch: int = 64
    rate: float = 0.003
    decay: float = 0.001
    seed: int = 42


class FeedForwardNetwork(NamedTuple):
    """A network with one ReLU hidden layer that outputs logits for the bad and good classes."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def hidden(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self.hidden(inputs) @ self.output_weights + self.output_bias

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gradients of the mean log loss, in field order."""
        hidden = self.hidden(inputs)
        output_grad = (
            softmax(hidden @ self.output_weights + self.output_bias)
            - np.eye(2)[targets]
        ) / len(targets)
        hidden_grad = output_grad @ self.output_weights.T * (hidden > 0)
        return (
            inputs.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            hidden.T @ output_grad,
            output_grad.sum(axis=0),
        )


@dataclass(frozen=True)
class QualityClassifier:
    vectors: WordVectors
    network: FeedForwardNetwork
    temperature: float
    prior_shift: np.ndarray

    def score(self, texts: pa.StringArray) -> ColumnBatch:
        logits = self.network.logits(self.vectors.pool(texts))
        # Round so identical texts get identical scores: matmul rounding error depends on a row's position in the batch.
        return {
            "score": softmax(logits / self.temperature + self.prior_shift)[:, 1].round(
                9
            )
        }


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    settings: NetworkSettings = NetworkSettings(),
) -> QualityClassifier:
    """Train word vectors on all of `docs`, and the classifier on those labelled 0 or 1 in `labels`.

    A text with conflicting labels is trained on with both. If there are no labels, every text scores 0.5.
    """
    vectors = train_word_vectors(docs)

    def extract_features(texts: pa.StringArray) -> ColumnBatch:
        return {"pooled": list(vectors.pool(texts))}

    def fit(examples: TrainingExamples) -> tuple[FeedForwardNetwork, float, np.ndarray]:
        pooled = (
            pc.list_flatten(examples.features["pooled"])
            .to_numpy()
            .reshape(-1, POOLED_SIZE)
        )
        train_rows, holdout_rows = examples.split()
        network = fit_network(
            pooled[train_rows], examples.targets[train_rows], settings
        )
        return (
            network,
            fit_temperature(
                network.logits(pooled[holdout_rows]), examples.targets[holdout_rows]
            ),
            examples.prior_shift(),
        )

    sample = draw_balanced_sample(docs, limits, select_quality_labels(labels))
    return QualityClassifier(
        vectors,
        *fit_on_sample(
            sample, extract_features, "pooled array<float>", fit, classes=[0, 1]
        ),
    )


def score_quality(docs: DataFrame, model: QualityClassifier) -> DataFrame:
    """Add `score`, the probability that the text is good, computed over the full text without a shuffle.

    A text that is null or has no words is scored as the zero vector. All rows are preserved, and
    identical texts get identical scores. Other columns pass through, including nulls; an existing
    `score` column is overwritten. Empty input gives empty output.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    return with_struct_fields(
        docs,
        map_texts(
            spark,
            col("text"),
            lambda texts: broadcast_model.value.score(texts),
            "score double",
        ),
    )


def fit_network(
    inputs: np.ndarray, targets: np.ndarray, settings: NetworkSettings
) -> FeedForwardNetwork:
    """Train on standardised inputs with Adam and linear learning rate decay. The returned network takes raw inputs."""
    rng = np.random.default_rng(settings.seed)
    input_dim = inputs.shape[1]
    initial_weights = rng.normal(0, input_dim**-0.5, (input_dim, settings.hidden))
    network = FeedForwardNetwork(
        initial_weights,
        np.zeros(settings.hidden),
        np.zeros((settings.hidden, 2)),
        np.zeros(2),
    )
    if not len(targets):
        return network

    mean = inputs.mean(axis=0, dtype=np.float64)
    scale = inputs.std(axis=0, dtype=np.float64) + 1e-3
    standardised = (inputs - mean) / scale
    moments = [np.zeros((2, *param.shape)) for param in network]
    for step in range(1, settings.steps + 1):
        batch = rng.integers(len(targets), size=settings.batch)
        learning_rate = (
            settings.rate
            * (1 - step / settings.steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            network, network.gradients(standardised[batch], targets[batch]), moments
        ):
            gradient = gradient + settings.decay * param
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)

    weights = network.hidden_weights / scale[:, None]
    return network._replace(
        hidden_weights=weights, hidden_bias=network.hidden_bias - mean @ weights
    )
