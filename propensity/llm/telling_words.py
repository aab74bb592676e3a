"""Word feature selection by G-test, counted in Spark for all categories and folds in one pass."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log,
    struct,
)

from propensity.llm.classifier_chain import NO_FOLD, ChainSettings, Vocabularies
from propensity.operators.ranking import top_rows_per_group


def select_word_features(
    texts: DataFrame, labels: Sequence[str], settings: ChainSettings
) -> Vocabularies:
    """Select features per label index, once using all folds and once with each fold held out.

    `texts` has each text's distinct ``words``, its ``fold``, and 1, 0 or null in each label column.
    """
    folds = range(settings.folds)
    cells = list(product(labels, (0, 1), folds))
    counts = array(
        *[
            expr(f"count_if({name} = {value} AND fold = {fold})")
            for name, value, fold in cells
        ]
    )
    totals = texts.agg(counts).first()[0]

    def build_contingency_table(label_idx: int, held_out: int) -> Column:
        """Build a word's 2x2 contingency table for one label, excluding the `held_out` fold."""
        fields = {"label": label_idx, "left_out": held_out}
        for value, count_field, total_field in [
            (1, "hits", "positives"),
            (0, "misses", "negatives"),
        ]:
            cell_indices = [
                cells.index((labels[label_idx], value, fold))
                for fold in folds
                if fold != held_out
            ]
            fields[count_field] = expr(
                " + ".join(f"counts[{cell}]" for cell in cell_indices)
            )
            fields[total_field] = float(sum(totals[cell] for cell in cell_indices))
        return struct(*[lit(value).alias(name) for name, value in fields.items()])

    vocab_keys = list(product(range(len(labels)), [NO_FOLD, *folds]))
    word_counts = (
        texts.withColumn("word", explode("words"))
        .groupBy("word")
        .agg(counts.alias("counts"))
    )
    tables = word_counts.select(
        "word", inline(array(*[build_contingency_table(*key) for key in vocab_keys]))
    )
    positively_associated = tables.where("hits * negatives > misses * positives")
    scored = positively_associated.select(
        "label", "left_out", "word", _g_statistic().alias("evidence")
    )
    significant = scored.where(col("evidence") >= settings.min_evidence)
    order = [desc("evidence"), "word"]
    vocabularies = {key: [] for key in vocab_keys}
    for row in top_rows_per_group(
        significant, ["label", "left_out"], settings.max_words, order
    ).collect():
        vocabularies[row.label, row.left_out].append(row.word)
    return {
        key: np.array(sorted(words), np.int64).view(np.uint64)
        for key, words in vocabularies.items()
    }


def _g_statistic() -> Column:
    def entropy(ones: Column, zeros: Column) -> Column:
        total_term, *class_terms = (
            n * log(greatest(n, lit(1))) for n in (ones + zeros, ones, zeros)
        )
        return total_term - sum(class_terms)

    hits, misses, positives, negatives = map(
        col, ("hits", "misses", "positives", "negatives")
    )
    conditional_entropy = entropy(hits, misses) + entropy(
        positives - hits, negatives - misses
    )
    return 2 * (entropy(positives, negatives) - conditional_entropy)
