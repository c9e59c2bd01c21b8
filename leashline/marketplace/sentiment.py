"""Text-only sentiment classifier for filling in missing review labels."""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    concat,
    get,
    lit,
    transform,
    trim,
)

from leashline.functions.text import known_sentiment
from leashline.operators.ordering import index_rows_by_period
from leashline.operators.selection import deduplicate_by_key
from leashline.operators.splits import TEST, TRAIN, in_split, split_by_row, train_size

_HASH_BUCKETS = 2**17

# Use light smoothing: adding one count per bucket would overwhelm the minority neutral and negative classes.
_SMOOTHING = 0.02


@dataclass(frozen=True)
class SentimentModel:
    """Naive Bayes on hashed unigrams and bigrams. Bigrams distinguish "late" from "not late"."""

    classifier: NaiveBayesModel
    labels: list[str]

    @classmethod
    def fit(cls, labelled: DataFrame) -> "SentimentModel":
        """Train a model to predict `label` from `body`, in one pass over the text and without a vocabulary."""
        labels = sorted(
            row.label for row in labelled.select("label").distinct().collect()
        )
        if not labels:
            raise ValueError("there are no labelled reviews to learn from")
        class_index = array_position(lit(labels), col("label")) - 1
        examples = _with_features(labelled.select("body", class_index.alias("label")))
        return cls(NaiveBayes(smoothing=_SMOOTHING).fit(examples), labels)

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add `predicted_label` and its probability, `confidence`."""
        return self.classifier.transform(_with_features(reviews)).select(
            *reviews.columns,
            lit(self.labels)[col("prediction").cast("int")].alias("predicted_label"),
            array_max(vector_to_array("probability")).alias("confidence"),
        )


def predict_review_sentiment(reviews: DataFrame) -> DataFrame:
    """Train on the earliest 80% of labelled reviews, then predict on the rest and on unlabelled reviews."""
    non_empty = reviews.where(trim("body") != "").withColumn(
        "label", known_sentiment(col("sentiment_label"))
    )
    texts = deduplicate_by_key(non_empty, "review_id", "posted_at", "body", "label")
    periods = index_rows_by_period(
        texts.dropna(subset="label"),
        ["posted_at", "review_id"],
        lambda size: [train_size(size)],
    )
    labelled = split_by_row(periods)
    unlabelled = texts.where(col("label").isNull()).withColumn(
        "split", lit("unlabelled")
    )

    model = SentimentModel.fit(labelled.where(in_split(TRAIN)))
    to_score = labelled.where(in_split(TEST)).drop("row_index").unionByName(unlabelled)
    return model.predict(to_score).select(
        "review_id", "split", "label", "predicted_label", "confidence"
    )


def _with_features(reviews: DataFrame) -> DataFrame:
    """Add `features`, a binary vector of the hashed lowercase unigrams and bigrams in `body`."""
    tokenizer = RegexTokenizer(
        inputCol="body", outputCol="words", pattern=r"[\p{L}\p{N}]+", gaps=False
    )
    # Hash terms to integers to avoid building a string for each bigram.
    unigrams = transform("words", lambda word: F.hash(word))
    bigrams = transform("words", lambda word, i: F.hash(word, get("words", i + 1)))
    terms = tokenizer.transform(reviews).withColumn("terms", concat(unigrams, bigrams))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_HASH_BUCKETS, binary=True
    )
    return hashing_tf.transform(terms)
