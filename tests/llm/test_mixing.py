"""Tests for source mixing against an iterative water-filling reference implementation."""

import math
import random
from collections import Counter

import pytest

from propensity.llm import jobs
from propensity.llm.mixing import DataMixture, assign_cyclic_weights, water_fill
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.plan_rules import assert_scalable_plan

SCHEMA = "doc_id long, text string, source string"
WEIGHTS = "source string, weight double"


def _expected_targets(weights, capacities, budget):
    capped = {}
    while uncapped := {
        name: weight for name, weight in weights.items() if name not in capped
    }:
        level = (budget - sum(capped.values())) / (sum(uncapped.values()) or 1)
        allocations = {name: level * weight for name, weight in uncapped.items()}
        newly_capped = {
            name: float(capacities[name])
            for name in allocations
            if allocations[name] > capacities[name]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped
    return capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "Z", "a", "Ａ", "😀", "", None], [20, 1, 5, 9, 2, 7, 4], k=600
    )
    generated_rows = [
        (n, generate_text(n, rng.randrange(40)), source)
        for n, source in enumerate(sources)
    ]
    edge_cases = [
        (*row, "a")
        for row in [*enumerate(EDGE_CASE_TEXTS[:7], start=1_000), *EDGE_CASE_ROWS]
    ]
    return [*generated_rows, *edge_cases, (2_000, None, "wordless")]


@pytest.mark.parametrize("budget", [0, 40, 600, 2_000, 10_000])
def test_water_filling(frame, budget):
    weights = {name: float(name % 4) for name in range(12)}
    capacities = {name: 2**name - 2 * (name == 1) for name in weights}
    sources = [(name, weights[name], capacities[name]) for name in weights]
    targets = water_fill(
        frame(sources, "source int, weight double, capacity long"), budget
    )
    assert_same_rows(
        targets.select("source", "target"),
        _expected_targets(weights, capacities, budget).items(),
    )


def test_mix_meets_targets_and_is_deterministic(
    frame, rows, as_if_large, checked_plans
):
    docs = with_conflicting_columns(frame(rows, SCHEMA))
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = [*sorted(set(sizes) - {None}), None]
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = _expected_targets(
        weights, {s: 2 * size for s, size in sizes.items()}, 1.5 * sizes.total()
    )

    mixed = jobs.build_training_mix(docs).documents()
    assert_scalable_plan(mixed)
    assert mixed.columns == docs.columns
    row_counts = Counter(row[:3] for row in mixed.collect())
    for source, target in targets.items():
        sampled_words = sum(
            n * len(split_words(text))
            for (_, text, row_source), n in row_counts.items()
            if row_source == source
        )
        assert abs(sampled_words - target) <= 30

    expected = []
    for row in rows:
        size, copies = len(split_words(row[1])), row_counts[row] // rows.count(row)
        assert copies <= 2
        expected.append(
            (row[0], size, sizes[row[2]], targets[row[2]], copies * size, copies)
        )
    assert_same_rows(
        jobs.build_training_mix(docs.repartition(3)).allocations(), expected
    )


def test_sampling_depends_on_seed_and_excludes_unweighted_sources(frame, rows):
    weight_rows = [
        ("hot", 1.0),
        ("hot", 2.0),
        ("a", None),
        ("Z", -1.0),
        ("", math.nan),
        ("gone", 5.0),
    ]
    mixes = [
        DataMixture(frame(rows, SCHEMA), frame(weight_rows, WEIGHTS), 0.2, seed=seed)
        for seed in (1, 2)
    ]
    first, second = (set(mix.documents().collect()) for mix in mixes)
    assert first != second
    assert {(row.source, row.epoch) for row in first | second} == {("hot", 0)}


def test_weights_cycle_by_code_point_with_null_last(frame):
    docs = frame(
        [(0, "", source) for source in [None, "😀", "Ａ", "a", "a", "Z"]], SCHEMA
    )
    expected = [("Z", 3.0), ("a", 1.0), ("Ａ", 2.0), ("😀", 3.0), (None, 1.0)]
    assert_same_rows(assign_cyclic_weights(docs, (3, 1, 2)), expected)
