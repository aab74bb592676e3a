"""Train classifiers on a DataFrame and use them to score new data."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, isnotnull, zeroifnull
from pyspark.sql.types import NumericType, StringType

from propensity.concurrency import parallel_map
from propensity.functions.names import quoted
from propensity.ml.encoding import Encoder
from propensity.sources.scratch import checkpoint

DECISION_THRESHOLD = 0.5

_PARTITIONS_CONF_KEY = "spark.propensity.fitPartitions"
_MIN_PARTITION_ROWS = 10_000
_MAX_PARTITION_ROWS = 500_000


@dataclass(frozen=True)
class Formula:
    """A model's label and feature columns. The `key` identifies a row and is never a feature."""

    key: str
    label: str
    numeric: Sequence[str]
    categorical: Sequence[str] = ()

    @classmethod
    def from_other_columns(
        cls, df: DataFrame, key: str, label: str, exclude: Collection[str] = ()
    ) -> Formula:
        """Infer ``label ~ . - key`` from the schema, treating string columns as categorical."""
        fields = [
            field for field in df.schema if field.name not in {key, label, *exclude}
        ]
        numeric = tuple(f.name for f in fields if isinstance(f.dataType, NumericType))
        categorical = tuple(
            f.name for f in fields if isinstance(f.dataType, StringType)
        )
        unsupported = [f.name for f in fields if f.name not in numeric + categorical]
        if unsupported:
            raise ValueError(
                f"Exclude the columns that are neither number nor text: {unsupported}"
            )
        return cls(key, label, numeric, categorical)

    @property
    def columns(self) -> list[str]:
        """All columns required for training."""
        return [self.key, self.label, *self.numeric, *self.categorical]


def predict(
    classifier: Transformer, encoded_df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return `keep_cols`, the ``probability`` of label 1 and the ``prediction`` for each row."""
    class_probabilities = vector_to_array(col("probability"))
    # A random forest trained only on label 0 has no probability entry for label 1.
    probability = zeroifnull(get(class_probabilities, 1)).alias("probability")
    scored_df = classifier.transform(encoded_df).select(
        *map(quoted, keep_cols), probability
    )
    return scored_df.withColumn(
        "prediction", (col("probability") > DECISION_THRESHOLD).cast("int")
    )


@dataclass(frozen=True)
class Model:
    """A fitted classifier together with the encoder used to train it."""

    encoder: Encoder
    classifier: Transformer

    def score(self, df: DataFrame, keep_features: bool = False) -> DataFrame:
        """Add ``probability``, ``prediction`` and optionally ``features`` to every row."""
        keep_cols = [*df.columns, "features"] if keep_features else df.columns
        return predict(self.classifier, self.encoder.transform(df), keep_cols)

    def save(self, path: str) -> None:
        """Save the ``encoder`` and the ``classifier`` (a plain ``PipelineModel``) under `path`."""
        self.encoder.save(f"{path}/encoder")
        PipelineModel([self.classifier]).save(f"{path}/classifier")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        """Load a model written by `save`, regardless of classifier type."""
        [classifier] = (
            PipelineModel.read().session(spark).load(f"{path}/classifier").stages
        )
        return cls(Encoder.load(spark, f"{path}/encoder"), classifier)


def choose_partition_count(rows: int) -> int:
    """Choose a partition count, balancing per-row and per-task costs with square-root scaling."""
    rows_per_partition = min(
        max(40 * math.sqrt(rows), _MIN_PARTITION_ROWS), _MAX_PARTITION_ROWS
    )
    return max(math.ceil(rows / rows_per_partition), 1)


class TrainingSet:
    """Labelled rows, encoded once and reused across fits.

    Encoding scans `rows` three times, so they should come from a table or a checkpoint.

    The vectors are checkpointed, so a fit never rereads the source tables, even after executor
    loss. They are partitioned and sorted by key because tree models draw random numbers per
    partition, and results would otherwise depend on input order and cluster size. The partition
    count, and so the number of tasks per pass, is derived from the row count unless it is set
    through `partitions` or the session config ``spark.propensity.fitPartitions``.

    With `pair_levels`, a multi-partition training set uses a paired `Encoder`, which is suitable
    only for trees. Rounding may then break ties between equally good splits differently, as the
    order in which task results are merged already can. A single-partition training set keeps
    one-hot encoding, since its fits are bit-for-bit reproducible.
    """

    def __init__(
        self,
        rows: DataFrame,
        formula: Formula,
        partitions: int | None = None,
        pair_levels: bool = False,
    ):
        rows = rows.where(isnotnull(formula.label)).select(
            *map(quoted, formula.columns)
        )
        self.size, max_label = rows.agg(count("*"), F.max(formula.label)).first()
        if self.size == 0:
            raise ValueError("There are no labelled rows to train on.")
        partitions = partitions or int(
            rows.sparkSession.conf.get(_PARTITIONS_CONF_KEY, "0")
        )
        partitions = partitions or choose_partition_count(self.size)
        encoder = Encoder.fit(rows, formula.numeric, formula.categorical)
        self.encoder = replace(encoder, paired=pair_levels and partitions > 1)
        encoded_df = (
            self.encoder.transform(rows)
            .repartition(partitions, formula.key)
            .sortWithinPartitions(formula.key)
        )
        # Recording the number of classes in the metadata saves a pass over the data in each fit.
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": int(max_label) + 1}
        }
        label = (
            col(formula.label).cast("double").alias("label", metadata=label_metadata)
        )
        self.vectors = checkpoint(
            encoded_df.select(col(formula.key).alias("key"), "features", label)
        )

    def fit(self, estimator: Estimator) -> Model:
        """Fit one classifier."""
        return Model(self.encoder, estimator.fit(self.vectors))

    def fit_all(self, estimators: Mapping[str, Estimator]) -> dict[str, Model]:
        """Fit several classifiers concurrently."""
        models = parallel_map(self.vectors.sparkSession, self.fit, estimators.values())
        return dict(zip(estimators, models, strict=True))
