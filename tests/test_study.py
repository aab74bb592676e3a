"""End-to-end CLI tests for the full study pipeline and individual jobs."""

import gzip
import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from propensity import cli
from propensity.delivery.experiment import Experiment, score_businesses
from propensity.delivery.tables import JSON_FIELDS
from propensity.ml.explain import compute_linear_importance
from propensity.plans import (
    audits_sql,
    features,
    features_sql,
    ingest,
    profiles,
    profiles_sql,
    words,
    words_sql,
)
from propensity.plans.catalog import JOBS
from propensity.sources.json_files import REJECTED
from tests import brute_force
from tests.comparison import assert_matches_sql, assert_same_rows

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def _read_raw_records(data_dir, table):
    rows = pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()
    return [
        {JSON_FIELDS.get(name, name): value for name, value in row.items()}
        for row in rows
    ]


@pytest.fixture(scope="module")
def raw_dir(sample_dir, tmp_path_factory):
    """Write the sample tables as raw JSON and return the directory."""
    json_dir = tmp_path_factory.mktemp("raw")
    businesses = _read_raw_records(sample_dir, "business")
    (json_dir / "business").mkdir()
    for part in range(3):
        (json_dir / "business" / f"{part}.json").write_text(
            json.dumps(businesses[part::3], indent=2)
        )
    # The truncated file and lines are synthetic test data.
    (json_dir / "business" / "cut.json").write_text('[{"business_id": "x"}, {"bus')
    for table in ("checkin", "tip", "review", "lockdown"):
        lines = [
            *map(json.dumps, _read_raw_records(sample_dir, table)),
            '{"business_id": "x',
        ]
        (json_dir / f"{table}.json").write_text("\n".join(lines))
    return str(json_dir)


@pytest.fixture(scope="module")
def study_dir(spark, raw_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("study")
    args = [
        "--input-dir",
        raw_dir,
        "--output-dir",
        str(out_dir),
        "--save",
        str(out_dir / "result"),
    ]
    cli.main(["delivery_prediction_job", *args, "--cutoff", "2018-12-31"])
    return out_dir


@pytest.fixture
def report(spark, study_dir):
    return lambda name, schema=None: spark.read.json(
        str(study_dir / "reports" / name), schema
    )


def test_study_builds_basetable_from_raw_files(spark, sample_dir, study_dir):
    basetable_df = spark.read.parquet(str(study_dir / "basetable"))
    assert_matches_sql(basetable_df, features_sql.DELIVERY_BASETABLE, sample_dir)


def test_study_writes_data_quality_reports(sample_dir, report):
    columns = ["table_name", "column_name", "row_count", "null_count", "distinct_count"]
    profile_df = report("source_profile").select(*columns)
    assert_matches_sql(profile_df, profiles_sql.SOURCE_PROFILE, sample_dir)
    assert [row["count"] for row in report("rejected_input").collect()] == [1] * 5

    counts_schema = (
        "businesses long, share double, train_businesses long, test_businesses long"
    )
    balance_df = report("class_balance", f"delivery_takeout int, {counts_schema}")
    assert_matches_sql(balance_df, audits_sql.CLASS_BALANCE, sample_dir)
    row_counts = dict(report("table_sizes").select("table_name", "row_count").collect())
    assert row_counts == {
        "basetable": sum(row.businesses for row in balance_df.collect()),
        "train": sum(row.train_businesses for row in balance_df.dropna().collect()),
        "test": sum(row.test_businesses for row in balance_df.dropna().collect()),
    }


def test_study_writes_model_evaluation_reports(spark, study_dir, report, food_auc):
    predictions = spark.read.parquet(str(study_dir / "result")).collect()
    assert report("model_quality").count() == 6
    for metrics in report("model_quality").where("split = 'test'").collect():
        scored = [
            (row.probability, row.label)
            for row in predictions
            if row.model == metrics.model
        ]
        assert food_auc - 0.15 < metrics.auc == pytest.approx(brute_force.auc(scored))
    assert (
        report("logistic_features").count() == report("forest_features").count() == 10
    )


def test_logistic_feature_report_matches_exported_model(spark, study_dir, report):
    experiment = Experiment(spark.read.parquet(str(study_dir / "basetable")))
    model = experiment.fit("logistic")
    exported_df = spark.read.json(str(study_dir / "predictions")).select(
        "business_id", "probability"
    )
    assert_same_rows(
        score_businesses(model, experiment.test).select(*exported_df.columns),
        exported_df,
    )
    expected_df = compute_linear_importance(model, experiment.training)
    assert_same_rows(
        report("logistic_features").select(*expected_df.columns), expected_df
    )


def test_study_exports_logistic_predictions(spark, study_dir):
    exported_rows = [
        json.loads(line).values()
        for file in (study_dir / "predictions").glob("*.json.gz")
        for line in gzip.decompress(file.read_bytes()).splitlines()
    ]
    result_df = spark.read.parquet(str(study_dir / "result"))
    assert_same_rows(exported_rows, result_df.where("model = 'logistic'"))


def test_downstream_jobs_can_read_ingested_tables(spark, sample_dir, raw_dir, tmp_path):
    data_dir = str(tmp_path)
    counts_df = ingest.ingest_raw_tables(spark, raw_dir, data_dir)
    assert [
        row.row_count for row in counts_df.where("status = 'rejected'").collect()
    ] == [1] * 5
    [rejected_row] = spark.read.parquet(f"{data_dir}/rejected/business").collect()
    assert rejected_row[REJECTED].file.endswith("cut.json")
    profile_df = profiles.source_profile(spark, data_dir)
    assert_matches_sql(profile_df, profiles_sql.SOURCE_PROFILE, sample_dir)
    basetable_df = features.delivery_basetable(spark, data_dir)
    assert_matches_sql(basetable_df, features_sql.DELIVERY_BASETABLE, sample_dir)
    assert_matches_sql(
        words.tip_top_terms(spark, data_dir), words_sql.TIP_TOP_TERMS, data_dir
    )


def test_cli_passes_job_options_and_prints_result(spark, odd_dir, capsys):
    cli.main(["top_categories", "--data-dir", odd_dir, "--k", "1"])
    stdout = capsys.readouterr().out
    assert "Pizza" in stdout
    assert "Local Services" not in stdout


def test_cli_rejects_invalid_option_before_running_job(odd_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["delivery_basetable", "--data-dir", odd_dir, "--cutoff", "31.12.2018"]
        )
    assert "--cutoff" in capsys.readouterr().err


def test_readme_lists_every_job():
    assert [name for name in JOBS if f"`{name}`" not in README] == []


def test_readme_custom_data_example_runs(frame):
    [example] = re.findall(r"## Your own data.*?```python\n(.*?)```", README, re.DOTALL)
    customers = [(customer_id, "basic", customer_id % 2) for customer_id in range(100)]
    logins = [(customer_id, "2019-01-07 09:00:00") for customer_id in range(0, 100, 2)]
    namespace = {
        "customers": frame(customers, "customer_id int, plan string, churned int"),
        "logins": frame(logins, "customer_id int, logged_in_at string"),
    }
    exec(example, namespace)
    assert namespace["lift"].sort("bin").first().gain == 1
