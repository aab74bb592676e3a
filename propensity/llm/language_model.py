"""A hidden Markov language model, trained with Baum-Welch on the full training corpus.

Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-sequence (EOS) token
appended. The states emit the most frequent tokens directly. All other tokens map to one shared
symbol, whose probability is split by their exact corpus counts. This keeps the broadcast model at
a fixed size, while the full vocabulary stays in a table that grows with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    log10,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from propensity.functions.names import as_column
from propensity.llm.arrays import RaggedArray
from propensity.llm.batches import Batches, map_batches, make_text_udf, iter_text_slices
from propensity.llm.columns import text_or_empty
from propensity.llm.forward_backward import HmmParameters, Trellis
from propensity.llm.words import hash_words
from propensity.sources.scratch import scratch_table

# Additive smoothing for every token count, including the single out-of-vocabulary token.
PSEUDO_COUNT = 0.5

_EOS_TOKEN = np.uint64(0)
_SLICE_BYTES = 2**21
_SLICES_PER_COUNT = 16
_COUNTS_PER_ROW = 512
_TASKS_PER_SUM = 256
_COUNTS_TYPE = pa.list_(pa.float64())


@dataclass(frozen=True)
class Vocabulary:
    """Training vocabulary: the most frequent tokens in memory, all tokens in the ``counts`` table."""

    common: np.ndarray
    common_counts: np.ndarray
    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @property
    def total_mass(self) -> float:
        return self.n_tokens + PSEUDO_COUNT * (self.n_distinct + 1)

    @property
    def symbol_masses(self) -> np.ndarray:
        """Smoothed counts of the common tokens, followed by the total for rare and unseen tokens."""
        smoothed_counts = self.common_counts + PSEUDO_COUNT
        return np.append(smoothed_counts, self.total_mass - smoothed_counts.sum())


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary and the parameters of a hidden Markov model over its symbols."""

    vocabulary: Vocabulary
    parameters: HmmParameters

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return the id, ``n_tokens``, ``n_known``, ``unigram_score`` and ``score`` of each row.

        ``score`` is the exact log10 probability of the whole text under the model, and
        ``unigram_score`` is the same under the smoothed token counts alone. ``n_known`` counts the
        tokens seen in training. A null or empty text consists of only the EOS token.
        """
        vocabulary = self.vocabulary
        scored_df = docs.select(
            monotonically_increasing_id().alias("row"),
            as_column(id_column).alias("id"),
            self._symbol_scores(docs)(text).alias("scored"),
        )
        scored_df = scratch_table(scored_df.select("row", "id", "scored.*"))
        rare_df = scored_df.select("row", explode("rare").alias("token"))
        known_rare_df = rare_df.join(vocabulary.counts, "token")
        gains_df = known_rare_df.groupBy("row").agg(
            count("*").alias("n_rare_known"),
            F.sum(log10(col("count") / PSEUDO_COUNT + 1)).alias("gain"),
        )
        n_tokens = col("n_tokens")
        n_rare = col("n_rare")
        rare_log_counts = n_rare * math.log10(PSEUDO_COUNT) + zeroifnull("gain")
        total_log_counts = col("common") + rare_log_counts
        unigram_score = total_log_counts - n_tokens * math.log10(vocabulary.total_mass)
        rare_log_prob = rare_log_counts - n_rare * math.log10(
            vocabulary.symbol_masses[-1]
        )
        return scored_df.join(gains_df, "row", "left").select(
            col("id").alias(id_column),
            n_tokens,
            (n_tokens - n_rare + zeroifnull("n_rare_known")).alias("n_known"),
            unigram_score.alias("unigram_score"),
            (col("symbols") + rare_log_prob).alias("score"),
        )

    def _symbol_scores(self, docs: DataFrame) -> Callable[[str], Column]:
        """Build a UDF that computes all score components except the ``rare`` token counts."""
        log_counts = np.append(np.log10(self.vocabulary.symbol_masses[:-1]), 0)
        sc = docs.sparkSession.sparkContext
        model_bc = sc.broadcast(
            (pd.Index(self.vocabulary.common), log_counts, self.parameters)
        )

        def score_batch(texts: pa.Array) -> tuple:
            vocab_index, log_counts, parameters = model_bc.value
            tokens = _tokenize(texts)
            symbols = _symbols(tokens, vocab_index)
            rare_tokens = tokens.where(symbols.values == len(vocab_index))
            log_likelihoods = Trellis(parameters, symbols).log10_likelihoods()
            common_log_counts = symbols.sums(log_counts[symbols.values])
            return (
                tokens.sizes,
                rare_tokens.sizes,
                common_log_counts,
                log_likelihoods,
                rare_tokens.to_arrow(),
            )

        schema = "n_tokens long, n_rare long, common double, symbols double, rare array<long>"
        return make_text_udf(score_batch, schema, _SLICE_BYTES)


def fit_language_model(
    docs: DataFrame,
    states: int = 8,
    iterations: int = 4,
    common_tokens: int = 2**16,
    seed: int = 0,
    text: str = "text",
) -> LanguageModel:
    """Build the vocabulary of `docs`, then run `iterations` Baum-Welch passes over all documents.

    Each task holds `states` x `common_tokens` parameters. If `docs` is empty, the model has an
    empty vocabulary and assigns probability 1 to every text.
    """
    texts_df = docs.select(text_or_empty(text).alias("text"))
    vocabulary = _count_tokens(texts_df, common_tokens)
    unigram_probs = vocabulary.symbol_masses / vocabulary.total_mass
    parameters = _init_parameters(unigram_probs, states, seed)
    for _ in range(iterations):
        parameters = _reestimate(
            _compute_expected_counts(texts_df, vocabulary.common, parameters)
        )
    return LanguageModel(vocabulary, parameters)


def _tokenize(texts: pa.Array) -> RaggedArray:
    words = hash_words(texts)
    tokens_with_eos = np.insert(words.values, words.offsets[1:], _EOS_TOKEN)
    return RaggedArray(tokens_with_eos, words.offsets + np.arange(len(words.offsets)))


def _symbols(tokens: RaggedArray, vocab_index: pd.Index) -> RaggedArray:
    indices = vocab_index.get_indexer(tokens.values)
    return RaggedArray(np.where(indices < 0, len(vocab_index), indices), tokens.offsets)


def _count_tokens(texts_df: DataFrame, common_tokens: int) -> Vocabulary:
    def count_partition(batches: Batches) -> Batches:
        token_arrays = (
            _tokenize(texts).values for texts in iter_text_slices(batches, _SLICE_BYTES)
        )
        while buffered := list(islice(token_arrays, _SLICES_PER_COUNT)):
            tokens, counts = np.unique(np.concatenate(buffered), return_counts=True)
            yield pa.record_batch({"token": tokens.view(np.int64), "count": counts})

    partial_counts_df = map_batches(texts_df, count_partition, "token long, count long")
    counts_df = scratch_table(
        partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct = counts_df.agg(zeroifnull(F.sum("count")), count("*")).first()
    # Always treat singleton tokens as rare, so the model learns where unseen tokens occur.
    ranked_df = counts_df.where("count > 1").orderBy(desc("count"), "token")
    top_tokens = ranked_df.limit(common_tokens).toArrow()
    tokens = top_tokens["token"].to_numpy().view(np.uint64)
    return Vocabulary(
        tokens, top_tokens["count"].to_numpy(), counts_df, n_tokens, n_distinct
    )


def _init_parameters(
    unigram_probs: np.ndarray, states: int, seed: int
) -> HmmParameters:
    """Initialize sticky states, with enough emission noise to separate them in a few iterations."""
    noise = np.random.default_rng(seed).gamma(4, size=(len(unigram_probs), states))
    emission = unigram_probs[:, None] * noise
    transition = 0.995 * np.eye(states) + 0.005 / states
    return HmmParameters(
        np.full(states, 1 / states), transition, emission / emission.sum(axis=0)
    )


def _reestimate(counts: HmmParameters) -> HmmParameters:
    """Run the M-step, splitting each symbol's pseudo count across states by their occupancy."""
    initial = counts.initial + PSEUDO_COUNT
    transition = counts.transition + PSEUDO_COUNT
    emission = (
        counts.emission + PSEUDO_COUNT * transition.sum(axis=1) / transition.sum()
    )
    return HmmParameters(
        initial / initial.sum(),
        transition / transition.sum(axis=1, keepdims=True),
        emission / emission.sum(axis=0),
    )


def _compute_expected_counts(
    texts_df: DataFrame, top_tokens: np.ndarray, parameters: HmmParameters
) -> HmmParameters:
    """Run the E-step. Each task emits one count vector, split into rows and summed in two stages."""
    model_bc = texts_df.sparkSession.sparkContext.broadcast(
        (pd.Index(top_tokens), parameters)
    )
    shapes = [param.shape for param in parameters]
    split_offsets = np.cumsum([param.size for param in parameters])
    n_rows = math.ceil(split_offsets[-1] / _COUNTS_PER_ROW)

    def unpack_counts(rows: np.ndarray) -> HmmParameters:
        return HmmParameters(
            *map(np.reshape, np.split(rows.ravel(), split_offsets), shapes)
        )

    def accumulate_counts(batches: Batches) -> Batches:
        vocab_index, model = model_bc.value
        rows = np.zeros((n_rows, _COUNTS_PER_ROW))
        for texts in iter_text_slices(batches, _SLICE_BYTES):
            Trellis(model, _symbols(_tokenize(texts), vocab_index)).add_expected_counts(
                unpack_counts(rows)
            )
        nonzero_idx = np.flatnonzero(rows.any(axis=1))
        yield pa.record_batch(
            {
                "row": nonzero_idx,
                "counts": pa.array(list(rows[nonzero_idx]), _COUNTS_TYPE),
            }
        )

    schema = "row long, counts array<double>"
    partial_counts_df = map_batches(texts_df, accumulate_counts, schema)
    task_group = floor(spark_partition_id() / _TASKS_PER_SUM)
    subtotals_df = (
        partial_counts_df.withColumn("tasks", task_group)
        .groupBy("row", "tasks")
        .applyInArrow(_sum_count_rows, schema)
    )
    totals = subtotals_df.groupBy("row").applyInArrow(_sum_count_rows, schema).toArrow()
    model_bc.unpersist()
    rows = np.zeros((n_rows, _COUNTS_PER_ROW))
    rows[totals["row"].to_numpy()] = _as_matrix(totals)
    return unpack_counts(rows)


def _as_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["counts"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _COUNTS_PER_ROW)
    )


def _sum_count_rows(rows: pa.Table) -> pa.Table:
    return pa.table({"row": rows["row"][:1], "counts": [_as_matrix(rows).sum(axis=0)]})
