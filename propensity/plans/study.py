"""End-to-end delivery prediction pipeline, from raw JSON files to exported predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from propensity.delivery import basetable
from propensity.delivery.categories import default_rules
from propensity.delivery.experiment import Experiment, model_quality
from propensity.delivery.features import CUTOFF
from propensity.delivery.raw_files import load_raw_tables
from propensity.delivery.tables import KEY, Sources
from propensity.ml.explain import compute_linear_importance, compute_tree_importance
from propensity.operators.cleaning import Day
from propensity.operators.columns import union_named
from propensity.operators.profiling import column_profile, table_counts
from propensity.sources.exports import write_json
from propensity.sources.json_files import LoadResult
from propensity.sources.parquet import write_and_read
from propensity.sources.reports import publish_reports

_TOP_FEATURES = 10


def _source_reports(load_results: dict[str, LoadResult]) -> dict[str, DataFrame]:
    profiles = {
        table: column_profile(result.records) for table, result in load_results.items()
    }
    rejected = {
        table: result.rejected.groupBy().count()
        for table, result in load_results.items()
    }
    return {
        "source_profile": union_named(profiles, "table_name"),
        "rejected_input": union_named(rejected, "table_name"),
    }


def delivery_prediction_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    cutoff: Day = CUTOFF,
    rules_path: str | None = None,
) -> DataFrame:
    """Run the full pipeline on raw JSON files and return each classifier's test predictions.

    `input_dir` must contain a directory ``<table>`` or a file ``<table>.json`` for each of
    business, checkin, tip, review and lockdown. `rules_path` points to a Parquet table that
    overrides the default category rules. Output is written to the new directory `output_dir`:

    ``sources/``
        Each table as Parquet, with malformed input quarantined. The JSON is parsed only once.
    ``basetable/``
        The modelling table as Parquet.
    ``reports/``
        Source profile, table sizes, class balance, model metrics and top features, as JSON Lines.
        ``ridge_features`` comes from a regularised fit, so its ranking is more stable than the
        logistic model's own.
    ``predictions/``
        The logistic model's test predictions as gzipped JSON Lines.
    """
    load_results = load_raw_tables(spark, input_dir, f"{output_dir}/sources")
    rules = spark.read.parquet(rules_path) if rules_path else default_rules(spark)
    records = {table: result.records for table, result in load_results.items()}
    sources = Sources(**records, category_bucket=rules)
    basetable_df = write_and_read(
        basetable.delivery_basetable(sources, cutoff), f"{output_dir}/basetable"
    )
    experiment = Experiment(basetable_df)
    datasets = {
        "basetable": basetable_df,
        "train": experiment.train,
        "test": experiment.test,
    }
    # Publish these before training, so they can help diagnose a failure due to too few usable rows.
    data_reports = _source_reports(load_results) | {
        "table_sizes": table_counts(datasets, KEY),
        "class_balance": basetable.compute_label_distribution(basetable_df),
    }
    publish_reports(spark, data_reports, f"{output_dir}/reports")

    models = experiment.fit_all()
    training = experiment.training
    predictions = experiment.predictions(models)
    model_reports = {
        "model_quality": model_quality(predictions, models),
        "logistic_features": compute_linear_importance(
            models["logistic"], training, _TOP_FEATURES
        ),
        "ridge_features": experiment.logistic_importance(_TOP_FEATURES),
        "forest_features": compute_tree_importance(
            models["forest"], training, _TOP_FEATURES
        ),
    }
    publish_reports(spark, model_reports, f"{output_dir}/reports")

    test_predictions = predictions.where(col("split") == "test").drop("split")
    write_json(
        test_predictions.where(col("model") == "logistic"), f"{output_dir}/predictions"
    )
    return test_predictions
