"""Export business predictions for downstream tools. Each job reads back and returns its output."""

from __future__ import annotations

from typing import Literal

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from propensity.delivery.baseline import BASELINE_INPUTS, read_baseline
from propensity.delivery.experiment import Experiment, score_businesses
from propensity.delivery.features import CUTOFF
from propensity.delivery.labels import LABEL
from propensity.delivery.tables import KEY
from propensity.functions.vectors import unpack_sparse_vector
from propensity.ml.training import Model
from propensity.operators.cleaning import Day
from propensity.operators.evaluation import area_under_roc
from propensity.plans.tuning import boosted_grid_search
from propensity.sources.exports import (
    read_csv,
    vectors_to_arrays,
    write_csv,
    write_json,
)
from propensity.sources.json_files import read_json_lines
from propensity.sources.reports import publish_reports
from propensity.sources.scratch import checkpoint, scratch_folder

FileFormat = Literal["json", "csv"]

_FORMATS = {"json": (write_json, read_json_lines), "csv": (write_csv, read_csv)}


def _export(
    rows: DataFrame, file_format: FileFormat, output_dir: str | None, files: int | None
) -> DataFrame:
    write, read = _FORMATS[file_format]
    output_dir = output_dir or scratch_folder(
        rows.sparkSession, f"predictions-{file_format}"
    )
    write(rows, output_dir, files=files)
    return read(rows.sparkSession, output_dir, vectors_to_arrays(rows).schema)


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    assembler = VectorAssembler(inputCols=list(BASELINE_INPUTS), outputCol="features")
    assembled_df = assembler.transform(read_baseline(spark, data_dir))
    return assembled_df.select(
        KEY, "name", "city", "features", "label", "score", "prediction"
    )


def export_predictions_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Export the baseline predictions with their feature vectors as gzipped JSON Lines."""
    return _export(_predictions(spark, data_dir), "json", output_dir, files)


def export_predictions_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Export the baseline predictions as CSV with a header, serializing vectors as JSON arrays."""
    return _export(_predictions(spark, data_dir), "csv", output_dir, files)


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    file_format: FileFormat = "json",
    files: int | None = None,
    report_dir: str | None = None,
    cutoff: Day = CUTOFF,
) -> DataFrame:
    """Score the test set with any saved model and export the predictions with all features.

    The model is not refitted. Its feature vector is exported in sparse form as ``vector_size``,
    ``slots`` (indices of non-zero entries) and ``slot_values``. Output is gzipped JSON Lines or
    CSV with a header. Also reports the model's test AUC.
    """
    test_df = Experiment.read(spark, data_dir, cutoff).test.drop("split")
    scored_df = score_businesses(
        Model.load(spark, model_dir), test_df, keep_features=True
    )
    vector_cols = [
        col.alias(name) for name, col in unpack_sparse_vector("features").items()
    ]
    df = checkpoint(
        scored_df.select(*test_df.columns, *vector_cols, "probability", "prediction")
    )
    publish_reports(
        spark, {"test_auc": area_under_roc(df, "probability", LABEL)}, report_dir
    )
    return _export(df, file_format, output_dir, files)


def score_with_tuned_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    file_format: FileFormat = "json",
    files: int | None = None,
    report_dir: str | None = None,
    cutoff: Day = CUTOFF,
) -> DataFrame:
    """Tune boosted trees, save the best model to `model_dir`, then run `score_with_saved_model`."""
    model_dir = model_dir or scratch_folder(spark, "model")
    boosted_grid_search(spark, data_dir, model_dir=model_dir, cutoff=cutoff)
    return score_with_saved_model(
        spark, data_dir, model_dir, output_dir, file_format, files, report_dir, cutoff
    )
