"""Toxicity filtering with a classifier chain: fitted on a bounded sample, applied to all texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from propensity.functions.names import as_column, quoted
from propensity.llm.arrays import RaggedArray
from propensity.llm.batches import Batches, map_batches, make_text_udf
from propensity.llm.classifier_chain import ClassifierChain, ChainSettings, fit_chain
from propensity.llm.columns import expand_struct
from propensity.llm.telling_words import select_word_features
from propensity.llm.words import PUNCTUATION_SPLIT_TABLE, hash_words
from propensity.sources.scratch import checkpoint


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier chain and its category names."""

    categories: tuple[str, ...]
    chain: ClassifierChain

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add a ``<category>_score`` probability column per category. Texts are not truncated.

        A text with no words scores 0 in every category.
        """
        return expand_struct(docs, self._scores(text))

    def drop_toxic(
        self,
        docs: DataFrame,
        categories: Sequence[str],
        threshold: float = 0.5,
        text: str = "text",
    ) -> DataFrame:
        """Drop the rows of `docs` that score above `threshold` in any of `categories`."""
        scored = docs.select(
            struct("*").alias("row"), self._scores(text).alias("scores")
        )
        category_scores = array(
            *[col("scores")[f"{name}_score"] for name in categories]
        )
        return scored.where(array_max(category_scores) <= threshold).select("row.*")

    def _scores(self, text: str) -> Column:
        def predict(texts: pa.Array) -> np.ndarray:
            words = hash_words(texts, PUNCTUATION_SPLIT_TABLE)
            return self.chain.probabilities(words).T * (words.sizes > 0)

        schema = ", ".join(
            f"{quoted(name + '_score')} double" for name in self.categories
        )
        return make_text_udf(predict, schema)(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
    sample_rows: int = 30_000,
    sample_words: int = 8_000_000,
    id_column: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit a chain on `categories` (0/1 columns of `labels`) in order; put the broadest last.

    At most `sample_rows` labelled ids are sampled by hash. Word counting and feature selection run
    in Spark. Only the selected features are collected to fit the weights, and rows are downsampled
    if those features occur more than about `sample_words` times.

    A null label is treated as missing for that category only. Duplicate texts count once, and
    conflicting labels for the same id or text resolve to 1. Labels without a text are ignored. A
    category with no labels scores 0.5, which rejects nothing at the default threshold.
    """
    if not categories:
        raise ValueError("Name at least one category.")
    label_cols = [f"label_{i}" for i in range(len(categories))]
    max_labels = [F.max(name).alias(name) for name in label_cols]
    flags = [
        (as_column(category).cast("int") > 0).cast("double") for category in categories
    ]
    labelled = labels.select(as_column(id_column), *flags).toDF("id", *label_cols)
    by_id = (
        labelled.dropna(subset="id")
        .dropna("all", subset=label_cols)
        .groupBy("id")
        .agg(*max_labels)
    )
    sampled_labels = broadcast(by_id.orderBy(xxhash64("id"), "id").limit(sample_rows))
    texts = (
        docs.select(as_column(id_column), as_column(text)).toDF("id", "text").dropna()
    )
    by_text = texts.join(sampled_labels, "id").groupBy("text").agg(*max_labels)
    tokenized = by_text.select(
        xxhash64("text").alias("hash"), *label_cols, _extract_word_sets().alias("sets")
    )
    fold = pmod("hash", lit(settings.folds)).alias("fold")
    sample = checkpoint(tokenized.select("sets.*", "hash", fold, *label_cols))

    vocabularies = select_word_features(sample, label_cols, settings)
    train_table = _downsample_to_word_budget(
        _filter_to_vocabulary(sample, np.concatenate([*vocabularies.values()])),
        sample_words,
    )
    label_matrix = np.column_stack(
        [train_table[name].to_numpy() for name in label_cols]
    )
    word_sets = RaggedArray.from_arrow(train_table["words"])
    n_words = train_table["n_words"].to_numpy()
    folds = train_table["fold"].to_numpy()
    chain = fit_chain(
        word_sets, n_words, label_matrix, folds, vocabularies, settings.penalty
    )
    return ToxicityModel(tuple(categories), chain)


def _extract_word_sets() -> Column:
    def tokenize(texts: pa.Array) -> tuple:
        words = hash_words(texts, PUNCTUATION_SPLIT_TABLE)
        return words.distinct().to_arrow(), words.sizes

    return make_text_udf(tokenize, "words array<long>, n_words long")("text")


def _filter_to_vocabulary(sample: DataFrame, features: np.ndarray) -> DataFrame:
    """Keep only `features` in ``words``, which must be the first column of `sample`."""

    def filter_words(batches: Batches) -> Batches:
        for batch in batches:
            words = RaggedArray.from_arrow(batch["words"])
            vocab_words = words.where(pd.Index(words.values).isin(features))
            yield batch.set_column(0, "words", vocab_words.to_arrow())

    return checkpoint(map_batches(sample, filter_words, sample.schema.toDDL()))


def _downsample_to_word_budget(sample: DataFrame, max_words: int) -> pa.Table:
    """Downsample rows by hash to about `max_words` words in total and collect them as Arrow."""
    total_words = sample.agg(F.sum(size("words"))).first()[0] or 1
    normalized_hash = col("hash") / 2.0**64 + 0.5
    return sample.where(normalized_hash <= max_words / total_words).toArrow()
