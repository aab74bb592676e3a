"""Quality rules as a short-circuit cascade, using only DataFrame operations.

A document is rejected by the first rule it fails, and later rules are not evaluated. Rule order
does not affect which documents are kept, but it does affect cost, which is lowest when the rules
with the highest rejection rate per unit of cost run first.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    octet_length,
    try_divide,
    when,
    zeroifnull,
)

from propensity.llm.columns import text_or_empty, make_temp_column_name
from propensity.llm.quality_measures import build_measures, split_words

# Timing differences below this are noise.
_MIN_SECONDS = 0.005


class QualityRule(NamedTuple):
    """A named rule. `fails` maps text measures to a rejection predicate; null counts as a pass."""

    name: str
    fails: Callable[[Mapping[str, Column]], Column]


class RuleEstimate(NamedTuple):
    """The fraction of a sample that `rule` rejects, and its runtime on that sample in `seconds`."""

    rule: QualityRule
    selectivity: float
    seconds: float


TOO_SHORT = QualityRule("too_short", lambda m: m["n_words"] < 10)
REPETITIVE = QualityRule(
    "repetitive", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]
)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule("symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    QualityRule("shouting", lambda m: 100 * m["n_capitals"] > 50 * m["n_words"]),
    QualityRule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 40 * m["n_lines"]),
    QualityRule(
        "word_length",
        lambda m: ~m["word_chars"].between(2 * m["n_words"], 15 * m["n_words"]),
    ),
)


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = 2_000,
    seed: int = 0,
    text: str = "text",
) -> list[RuleEstimate]:
    """Measure each rule's selectivity and runtime on a cached sample of about `sample_rows` rows.

    The runtime of a no-op baseline pass is subtracted. An empty sample gives selectivities of 0.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    texts = docs.select(text_or_empty(text).alias("text")).sample(fraction, seed)
    # Use few partitions so that task overhead does not dominate the rule timings.
    sample = (
        texts.repartition(2).withColumn("words", split_words(col("text"))).persist()
    )

    def profile_predicate(predicate: Column) -> tuple[float, float]:
        selectivity_df = sample.agg(
            zeroifnull(try_divide(count_if(predicate), count("*")))
        )
        start_time = time.perf_counter()
        return selectivity_df.collect()[0][0], time.perf_counter() - start_time

    try:
        sample.count()
        _, baseline = profile_predicate(octet_length("text") < 0)
        measures = build_measures(col("text"), col("words"))
        runs = [(rule, *profile_predicate(rule.fails(measures))) for rule in rules]
    finally:
        sample.unpersist()
    return [
        RuleEstimate(rule, selectivity, max(elapsed - baseline, _MIN_SECONDS))
        for rule, selectivity, elapsed in runs
    ]


def order_rules(estimates: Sequence[RuleEstimate]) -> list[QualityRule]:
    """Sort rules by descending rejection rate per unit of cost, breaking ties by lowest cost."""
    ranked = sorted(
        estimates, key=lambda est: (-est.selectivity / est.seconds, est.seconds)
    )
    return [est.rule for est in ranked]


def apply_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    report: Sequence[str] = (),
    text: str = "text",
) -> DataFrame:
    """Add ``failed_rule`` (the first of `rules` that a text fails, or null) and a ``kept`` flag.

    The measures named in `report` are added as columns for every row and reused by the rules. A
    null text is treated as empty, so all its measures are 0.
    """
    words_col = make_temp_column_name()
    measures = build_measures(text_or_empty(text), col(words_col))
    tokenized = docs.withColumn(words_col, split_words(text_or_empty(text)))
    with_measures = tokenized.withColumns({name: measures[name] for name in report})
    measures |= {name: col(name) for name in report}
    failures = [when(rule.fails(measures), rule.name) for rule in rules]
    evaluated = with_measures.withColumn(
        "failed_rule", coalesce(*failures, lit(None).cast("string"))
    )
    return evaluated.withColumn("kept", isnull("failed_rule")).drop(words_col)


def check_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2_000,
    text: str = "text",
) -> DataFrame:
    """Run `apply_cascade` on `docs`, using the rule order that is cheapest on a sample.

    ``kept`` is deterministic. If a text fails several rules, the one reported in ``failed_rule``
    depends on the measured timings.
    """
    ordered_rules = order_rules(estimate_rules(docs, rules, sample_rows, text=text))
    return apply_cascade(docs, ordered_rules, report, text)
