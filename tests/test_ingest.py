"""Tests for field discovery and date normalisation on synthetic files, including malformed ones."""

import pytest

from propensity.plans import features, ingest
from tests import odd_tables
from tests.comparison import assert_same_rows

FILES = [
    r"""[
        {"business_id": "a", "stars": 4, "attributes.pets": true,
         "wifi": "x", "attributes.wifi": "y"},
        {"business_id": null, "stars": 4.5, "Stars": "s\"4", "hours": {"mon": ["s9", 5]}, "": null}
    ]""",
    '{"stars": 1, "stars": 2, "big": 99999999999999999999}',
    "[{}]",
    '[{"lost": 1}, {"cut',
    '[{"lost": 1}, 2]',
]


def test_field_discovery_reports_and_loads_all_fields(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    for index, body in enumerate(FILES):
        (tmp_path / "raw" / f"{index}.json").write_text(body)
    dirs = {"input_dir": str(tmp_path / "raw"), "output_dir": str(tmp_path)}
    assert_same_rows(
        ingest.discover_business_fields(spark, **dirs),
        [
            ("", "", "string", 0, 4, True),
            ("Stars", "Stars", "string", 1, 3, True),
            ("attributes.pets", "pets", "boolean", 1, 3, True),
            ("attributes.wifi", "wifi", "string", 1, 3, False),
            ("big", "big", "bigint", 1, 3, True),
            ("business_id", "business_id", "string", 1, 3, False),
            ("hours", "hours", "struct", 1, 3, True),
            ("stars", "stars", "double", 3, 1, False),
            ("wifi", "wifi", "string", 1, 3, False),
        ],
    )
    rows = [row.asDict() for row in spark.read.parquet(f"{tmp_path}/objects").collect()]
    non_null = [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ]
    assert sorted(non_null, key=len) == [
        {},
        {"stars_2": 2.0, "big": "99999999999999999999"},
        {"stars_2": 4.5, "Stars": 's"4', "hours": '{"mon":["s9",5]}'},
        {"stars_2": 4.0, "business_id": "a", "pets": True, "wifi": "y", "wifi_2": "x"},
    ]
    collisions = spark.read.json(f"{tmp_path}/reports/name_clashes").collect()
    assert {row.field for row in collisions} == {
        "",
        "Stars",
        "stars",
        "attributes.wifi",
        "wifi",
    }
    rejected = spark.read.parquet(f"{tmp_path}/rejected").collect()
    assert {row.body for row in rejected} == set(FILES[3:])
    with pytest.raises(ValueError, match="max_fields"):
        ingest.discover_business_fields(
            spark, input_dir=dirs["input_dir"], max_fields=8
        )


def test_feature_jobs_retain_parseable_rows_after_date_normalisation(spark, tmp_path):
    dates = [
        "2019-01-07",
        " 07/01/2019 23:59",
        "2019-01-07T00:00:01",
        "2018-12-31",
        "07.01.19",
        None,
    ]
    tips = [{"business_id": "b", "date": date, "compliment_count": 2} for date in dates]
    data_dir = odd_tables.write_tables(tmp_path / "in", {"tip": tips})
    output_dir = f"{tmp_path}/out"
    result = ingest.normalize_activity_dates(spark, data_dir, output_dir)
    expected = zip(dates, [3, 4, 2, 3, None, None], [True] * 3 + [False] * 3)
    assert_same_rows(result.select("date", "format_number", "is_recent"), expected)
    assert_same_rows(features.tip_features(spark, output_dir), [("b", 3, 6)])
    invalid_df = spark.read.parquet(f"{output_dir}/unreadable/tip")
    assert_same_rows(
        invalid_df.select("date", "compliment_count"), [("07.01.19", 2), (None, 2)]
    )
