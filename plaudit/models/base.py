"""Shared training data and prediction interface for classifiers of text embeddings."""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    explode,
    lit,
    var_pop,
    xxhash64,
)

from plaudit.cluster import checkpoint
from plaudit.functions.labels import (
    CLASSES,
    label_counts,
    probability_columns,
    argmax_label,
)
from plaudit.operators.embedding import Embedder
from plaudit.operators.splits import with_folds

# Give each training task enough rows to amortize its startup cost, but few enough to finish quickly.
MIN_ROWS_PER_TASK = 2_000
MAX_ROWS_PER_TASK = 200_000
# The maximum tree depth supported by Spark ML.
MAX_TREE_DEPTH = 30
SEED = 42
# Sentinel for holding out no fold, so that the model trains on all examples.
NO_FOLD = -1


def count_classes(train: DataFrame) -> dict[str, int]:
    """Return the review count for each observed class, in ``CLASSES`` order."""
    counts = {
        name: count
        for name, count in zip(CLASSES, train.agg(*label_counts("gold_label")).first())
        if count
    }
    if not counts:
        raise ValueError("There are no labelled reviews to learn from.")
    return counts


def num_training_partitions(
    spark: SparkSession, n_rows: int, min_rows: int = MIN_ROWS_PER_TASK
) -> int:
    """Return the number of partitions to use for iterative training."""
    cores = spark.sparkContext.defaultParallelism
    return max(min(cores, math.ceil(n_rows / min_rows)), n_rows // MAX_ROWS_PER_TASK)


@dataclass
class TrainingSet:
    """Checkpointed ``examples`` with columns ``(review_id, gold_label, class_no, fold, vector)``.

    ``class_sizes`` maps each observed class to its row count, and ``class_no`` is an index into its keys.
    """

    examples: DataFrame
    class_sizes: dict[str, int]
    dimensions: int

    @classmethod
    def embed(
        cls, train: DataFrame, embedder: Embedder, in_folds: bool = False
    ) -> "TrainingSet":
        """Embed labelled reviews once, ordered by id so seeded training is reproducible for any input partitioning."""
        class_sizes = count_classes(train)
        class_index = array_position(lit(list(class_sizes)), col("gold_label")) - 1
        texts = train.select(
            "review_id",
            "gold_label",
            class_index.alias("class_no"),
            lit(0).alias("fold"),
            "text",
        )
        if in_folds:
            folds = with_folds(train.select("review_id", "gold_label")).drop(
                "gold_label"
            )
            texts = texts.drop("fold").join(folds, "review_id", "left")
        embedded = embedder.embed_in_order(
            texts,
            num_training_partitions(train.sparkSession, sum(class_sizes.values())),
        )
        examples = checkpoint(
            embedded.select("review_id", "gold_label", "class_no", "fold", "vector")
        )
        return cls(examples, class_sizes, embedder.dimensions)

    @property
    def classes(self) -> list[str]:
        return list(self.class_sizes)

    @property
    def n_rows(self) -> int:
        return sum(self.class_sizes.values())

    @cached_property
    def variance(self) -> float:
        """The population variance over all feature values."""
        return (
            self.examples.select(explode("vector").alias("value"))
            .agg(var_pop("value"))
            .first()[0]
        )

    def pick_vectors(self, sample_size: int) -> np.ndarray:
        """Return the distinct vectors from a hash-based sample of ``sample_size`` examples."""
        sampled = (
            self.examples.orderBy(xxhash64("review_id"), "review_id")
            .limit(sample_size)
            .select("vector")
        )
        return np.unique([row.vector for row in sampled.collect()], axis=0)


@dataclass
class Classifier(ABC):
    """Base class for fitted classifiers. ``classes`` lists the labels seen in training."""

    classes: list[str]

    def predict(self, embedded: DataFrame) -> DataFrame:
        """Add per-class probabilities (0 for unseen classes), the ``predicted`` class and its ``confidence``."""
        prob_by_class = {
            name: col("probabilities")[index] for index, name in enumerate(self.classes)
        }
        aligned = array(*(prob_by_class.get(name, lit(0.0)) for name in CLASSES))
        return (
            self._with_probabilities(embedded)
            .withColumn("aligned", aligned)
            .select(
                *embedded.columns,
                argmax_label("aligned").alias("predicted"),
                array_max("aligned").alias("confidence"),
                *probability_columns("aligned"),
            )
        )

    @abstractmethod
    def _with_probabilities(self, embedded: DataFrame) -> DataFrame:
        """Add ``probabilities``, an array in the order of ``classes``, to rows with a ``vector``."""


@dataclass
class SparkClassifier(Classifier):
    """A probabilistic Spark ML model."""

    model: Model

    @classmethod
    def fit(
        cls, estimator: Estimator, training: TrainingSet, held_out_fold: int = NO_FOLD
    ) -> "SparkClassifier":
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(CLASSES)}}
        train = training.examples.filter(col("fold") != held_out_fold).select(
            array_to_vector("vector").alias(
                "features", metadata={"ml_attr": {"num_attrs": training.dimensions}}
            ),
            col("class_no").cast("double").alias("label", metadata=label_metadata),
        )
        return cls(training.classes, estimator.fit(train))

    def _with_probabilities(self, embedded: DataFrame) -> DataFrame:
        scored = self.model.transform(
            embedded.withColumn("features", array_to_vector("vector"))
        )
        return scored.withColumn("probabilities", vector_to_array("probability"))
