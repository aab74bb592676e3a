"""Test the vectors and vocabulary produced by the TF-IDF job."""

import re

import pytest

from propensity.operators import terms
from propensity.plans.words import business_text_features
from propensity.plans.words_sql import BUSINESS_TEXT_FEATURES
from tests import odd_tables
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.plan_rules import largest_partition_share, get_query_plan


def test_saved_vectors_match_weights_and_vocabulary_is_reusable(
    spark, tiny_dir, tmp_path
):
    weights = business_text_features(spark, tiny_dir, str(tmp_path)).collect()
    saved_weights = [
        (row.business_id, row.split, slot, weight)
        for row in spark.read.parquet(f"{tmp_path}/vectors").collect()
        for slot, weight in zip(
            row.features.indices.tolist(), row.features.values.tolist()
        )
    ]
    assert_same_rows(
        saved_weights,
        [(r.business_id, r.split, r.slot, r.weight) for r in weights if r.weight],
    )

    rarest = max(weights, key=lambda row: row.slot)
    tip = {
        "business_id": "new",
        "date": "2020-01-01 00:00:00",
        "text": f"{rarest.term} unheardof",
    }
    new_data_dir = odd_tables.write_tables(tmp_path / "later", {"tip": [tip, tip]})
    result_df = business_text_features(
        spark, new_data_dir, vocabulary_path=f"{tmp_path}/vocabulary"
    )
    assert_same_rows(
        result_df.drop("split"), [("new", rarest.term, rarest.slot, 2, 1.0)]
    )


def test_partition_count_scales_with_text_size(
    spark, sample_dir, as_if_large, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", 2)
    monkeypatch.setattr(terms, "TEXT_BYTES_PER_TASK", 30_000)
    weights_df = business_text_features(spark, sample_dir)
    assert_matches_sql(weights_df, BUSINESS_TEXT_FEATURES, sample_dir)
    assert largest_partition_share(weights_df) < 0.2


def test_repartitions_by_key_before_tokenizing_except_for_hot_keys(frame):
    texts_df = frame([("a", "the soup")], "key string, text string")
    counts_df = terms.term_counts_per_key(
        texts_df, "text", frame([("the",)], "word string"), "key", 5
    )
    pattern = (
        r"partial_count|Generate|hashpartitioning\(key#\d+, 5\)|\[key#\d+\], Left\w+"
    )
    plan_nodes = re.sub(
        r"#\d+", "", " ".join(re.findall(pattern, get_query_plan(counts_df, "simple")))
    )
    assert (
        "partial_count Generate hashpartitioning(key, 5) [key], LeftAnti" in plan_nodes
    )
    assert "partial_count Generate [key], LeftSemi" in plan_nodes


@pytest.mark.parametrize("large", [False, True])
def test_term_counts_include_null_keys_and_duplicates(frame, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    # These texts are synthetic test data.
    rows = [("hot", "The soup, the SOUP")] * 600 + [("twice", "cold soup")] * 2
    rows += [
        (None, "soup"),
        ("", "tea"),
        ("hot", None),
        ("mute", ""),
        ("mute", "the 1 a"),
    ]
    texts_df = frame(rows, "key string, text string")
    stop_words_df = frame([("the",), ("the",), (None,)], "word string")
    expected = [("hot", "soup", 1200), ("twice", "cold", 2), ("twice", "soup", 2)]
    expected += [(None, "soup", 1), ("", "tea", 1)]
    assert_same_rows(
        terms.term_counts(texts_df, "text", stop_words_df, ["key"]), expected
    )
    assert_same_rows(
        terms.term_counts_per_key(texts_df, "text", stop_words_df, "key", 3), expected
    )
    assert terms.term_counts_per_key(
        texts_df.limit(0), "text", stop_words_df, "key", 3
    ).isEmpty()
