"""Tests for near-duplicate detection against brute-force pairwise comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit, sequence

from propensity.llm import jobs, set_links
from propensity.llm.arrays import GOLDEN_GAMMA, RaggedArray, sizes_to_offsets, mix64
from propensity.llm.components import connected_components
from propensity.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from propensity.llm.superminhash import compute_signatures
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    replace_words,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def _to_ragged_sets(*rows):
    values = mix64(np.array([value for row in rows for value in row], np.uint64))
    return RaggedArray(values, sizes_to_offsets(np.array([len(row) for row in rows])))


def _brute_force_signature(elements, slots):
    signature = [2**64 - 1] * slots
    for element in elements:
        random_values = mix64(
            element + np.arange(1, slots + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).tolist()
        permutation = list(range(slots))
        for rank, value in enumerate(random_values):
            swap_index = rank + (value >> 32) * (slots - rank) // 2**32
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank * 2**32 + value % 2**32
            )
    return signature


def _expected_groups(rows, n):
    def build_shingles(text):
        words = split_words(text)
        return {
            tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
        }

    shingle_sets = [build_shingles(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for (a, set_a), (b, set_b) in itertools.combinations(enumerate(shingle_sets), 2):
        passes_size_filter = 5 * min(len(set_a), len(set_b)) >= 4 * max(
            len(set_a), len(set_b), 1
        )
        if passes_size_filter and 9 * len(set_a & set_b) >= 4 * (
            len(set_a) + len(set_b)
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        min_doc_id = min({rows[member][0] for member in group} - {None}, default=None)
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def test_early_stopping_does_not_change_signatures():
    sets = _to_ragged_sets([], [1], range(5), range(3, 40), range(500))
    expected = [_brute_force_signature(sets.row(row), 24) for row in range(sets.n_rows)]
    assert compute_signatures(sets, 24).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    sets = _to_ragged_sets(range(18), range(2, 20))
    slots = 64
    estimates = [
        np.mean(np.equal(*compute_signatures(sets, slots, seed))) for seed in range(400)
    ]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.008)
    assert np.var(estimates) < 0.7 * 0.8 * 0.2 / slots


def test_finds_connected_components_across_partitions(frame, configure):
    configure("spark.sql.shuffle.partitions", 2)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    chain = [(node, node + 1) for node in range(-20, 20)]
    star = [(node, 100) for node in range(101, 160)]
    labels = dict(
        connected_components(
            frame([*chain, *star, (500, 500)], "a long, b long")
        ).collect()
    )
    groups = {
        frozenset(n for n in labels if labels[n] == label) for label in labels.values()
    }
    assert groups == {
        frozenset(range(-20, 21)),
        frozenset(range(100, 160)),
        frozenset([500]),
    }


def test_groups_match_pairwise_comparison(
    documents, as_if_large, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", True)
    monkeypatch.setattr(set_links, "DIRECT_PROBES", 4)
    monkeypatch.setattr(set_links, "TILE_ROWS", 16)
    rng = random.Random(1)
    words = " ".join(f"w{i}" for i in range(300)).split()
    # Sliding windows match only their neighbours; variant pairs are near the similarity threshold.
    chain = [" ".join(words[start : start + 46]) for start in range(0, 100, 5)]
    below_threshold = [" ".join(words[start : start + 45]) for start in (200, 205)]
    base = generate_text("swarm", 80)
    variants = [replace_words(base, rng.sample(range(0, 80, 6), 4)) for _ in range(60)]
    boilerplate = [
        generate_text("footer", 70) + " " + generate_text(i, 8 + i % 12)
        for i in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *chain,
        *below_threshold,
        *variants,
        *boilerplate,
        *[chain[0].upper()] * 80,
    ]
    rng.shuffle(texts)
    docs = with_conflicting_columns(documents(texts, EDGE_CASE_ROWS))
    expected = list(_expected_groups([*enumerate(texts), *EDGE_CASE_ROWS], 2))
    assert 30 < sum(row[3] for row in expected) < 120
    assert_same_rows(
        find_near_duplicate_groups(docs, SimilarityConfig(shingle_words=2)), expected
    )


def test_bitmap_filter_prunes_only_dissimilar_pairs_at_any_set_size(frame):
    shifts = {size: [size // 9, size // 3] for size in (9, 90, 900, 9_000, 90_000)}
    pairs = [(range(n), range(shift, n + shift)) for n in shifts for shift in shifts[n]]
    pairs += [(range(8_000), range(10_000)), (range(8_000), range(3_000, 12_000))]
    rows = []
    for pair in pairs:
        coarse, fine = (
            bitmaps.to_arrow().tolist()
            for bitmaps in set_links.build_parity_bitmaps(_to_ragged_sets(*pair))
        )
        rows.append((*map(len, pair), *coarse, *fine))
    columns = {"size": "long", "coarse": "array<long>", "fine": "array<long>"}
    schema = ", ".join(
        f"{name} {dtype}, other_{name} {dtype}" for name, dtype in columns.items()
    )
    actual = (
        frame(rows, schema)
        .select(set_links._passes_lower_bounds(Fraction(4, 5)))
        .collect()
    )
    assert actual == [(True,), (False,)] * 6


def test_shared_boilerplate_alone_produces_no_candidates(spark):
    unique_shingles = sequence(1_000 * col("id"), 1_000 * col("id") + 14)
    sets = spark.range(1, 400).select(
        col("id").alias("node"),
        lit(100).alias("size"),
        concat(sequence(lit(1), lit(85).cast("long")), unique_shingles).alias(
            "shingles"
        ),
    )
    nodes = sets.select("node", col("node").alias("component"))
    assert set_links._bucket_by_rare_shingles(nodes, sets, Fraction(4, 5)).isEmpty()


def test_deduplication_keeps_one_row_per_group_with_all_columns(documents):
    base = generate_text("base", 200)
    texts = [
        replace_words(base, [7]),
        base,
        base,
        replace_words(base, list(range(0, 200, 20))),
        None,
        None,
        "",
    ]
    docs = with_conflicting_columns(
        documents(texts, [*EDGE_CASE_ROWS, (None, base), (0, texts[0])])
    )
    expected = [(i, texts[i]) for i in (0, 3, 4, 5, 6)] + EDGE_CASE_ROWS[:-1]
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_same_rows(result, with_conflicting_columns(documents(rows=expected)))


def test_near_duplicate_job_on_sample_data(spark, tiny_dir):
    rows = (
        jobs.read_table(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    )
    assert_same_rows(
        jobs.near_duplicate_components(spark, tiny_dir), _expected_groups(rows, 2)
    )


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
