"""Mix sources to target weights by capped water-filling, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from propensity.functions.names import as_column
from propensity.llm.columns import text_or_empty, make_temp_column_name, word_count
from propensity.operators.joins import enrich_with_dimension
from propensity.operators.ranking import number_rows, running_totals
from propensity.sources.scratch import checkpoint, scratch_table


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from `cycle`, round-robin in code point order, null last."""
    sources_df = docs.select(as_column(source).alias("source")).distinct()
    numbered_df = number_rows(sources_df, [asc_nulls_last("source")], "number", start=0)
    weights = array(*[lit(float(weight)) for weight in cycle])
    return numbered_df.select(
        "source", weights[col("number") % len(cycle)].alias("weight")
    )


def water_fill(sources: DataFrame, budget: float) -> DataFrame:
    """Add each source's ``target``: its share of `budget` by ``weight``, capped at ``capacity``.

    The excess from saturated sources is redistributed to the others by weight until none exceeds
    its capacity. Each iteration runs one aggregation. If all sources are saturated, the remaining
    budget is left unallocated.
    """
    sources = checkpoint(sources)
    level = 0.0
    prev_n_saturated = -1
    while True:
        is_saturated = col("capacity") <= level * col("weight")
        n_saturated, saturated_capacity, unsaturated_weight = sources.agg(
            count_if(is_saturated),
            F.sum(when(is_saturated, col("capacity")).otherwise(0.0)),
            F.sum(when(~is_saturated, col("weight"))),
        ).first()
        if n_saturated == prev_n_saturated or not unsaturated_weight:
            return sources.withColumn(
                "target", least("capacity", level * col("weight"))
            )
        level = max(level, (budget - saturated_capacity) / unsaturated_weight)
        prev_n_saturated = n_saturated


class DataMixture:
    """Resamples `docs` so that the word counts per source follow `weights`.

    The total target is `budget` times the corpus word count, with each source capped at
    `max_epochs` times its own word count. A source allocated 1.3 epochs uses every document once,
    then samples documents in an order determined by `seed`, stopping as close to its target as
    possible. Results are deterministic regardless of partitioning.

    `weights` has ``source`` and ``weight``. Weights are summed per source, and sources without a
    positive, finite weight are excluded. Null is treated as a regular source, and a null text has
    zero words. Rows with the same source, id and text get the same number of copies.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budget: float = 1.0,
        max_epochs: float = 4,
        seed: int = 0,
        id_column: str = "doc_id",
        source: str = "source",
        text: str = "text",
    ) -> None:
        if budget < 0 or max_epochs < 0:
            raise ValueError("The budget and the number of epochs cannot be negative.")
        self._docs, self._id_column = docs, id_column
        # Wrap the source in a struct to make the join key null-safe.
        self._source = struct(as_column(source).alias("name"))
        self._draw = xxhash64(lit(seed), as_column(id_column), text_or_empty(text))
        doc_sizes_df = docs.select(
            as_column(id_column), self._source, self._draw, word_count(text)
        )
        self._measured = scratch_table(
            doc_sizes_df.toDF("id", "source", "draw", "size")
        )

        source_sizes_df = self._measured.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        valid_weights_df = weights.where(
            (col("weight") > 0) & (col("weight") < float("inf"))
        )
        source_weights_df = valid_weights_df.groupBy(
            struct(col("source").alias("name")).alias("source")
        ).agg(F.sum(col("weight").cast("double")).alias("weight"))
        sources_df = source_sizes_df.join(
            source_weights_df, "source", "left"
        ).withColumns(
            {
                "weight": zeroifnull("weight"),
                "capacity": col("source_size") * float(max_epochs),
            }
        )
        total_words = self._measured.agg(zeroifnull(F.sum("size"))).first()[0]
        self._quotas = checkpoint(
            self._with_cutoffs(water_fill(sources_df, budget * total_words))
        )

    def allocations(self) -> DataFrame:
        """Return each row's id, ``size``, ``source_size``, source ``target``, number of words
        contributed (``taken``) and number of ``copies``."""
        joined_df = enrich_with_dimension(
            self._measured, self._quotas, ["source"], "draw"
        )
        n_copies = _num_copies(col("quota"), col("draw"))
        return joined_df.select(
            col("id").alias(self._id_column),
            *("size", "quota.source_size", "quota.target"),
            (n_copies * col("size")).alias("taken"),
            n_copies.alias("copies"),
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with one row per copy and a zero-based ``epoch`` column."""
        source_column = make_temp_column_name()
        hash_column = make_temp_column_name()
        quota_column = make_temp_column_name()
        keyed_df = self._docs.withColumns(
            {source_column: self._source, hash_column: self._draw}
        )
        joined_df = enrich_with_dimension(
            keyed_df,
            self._quotas.toDF(source_column, quota_column),
            [source_column],
            hash_column,
        )
        n_copies = _num_copies(col(quota_column), col(hash_column))
        epoch = explode(sequence(lit(0), n_copies - 1))
        return (
            joined_df.where(n_copies > 0)
            .withColumn("epoch", epoch)
            .drop(source_column, hash_column, quota_column)
        )

    def _with_cutoffs(self, targets_df: DataFrame) -> DataFrame:
        """Compute each source's ``quota``: ``whole`` epochs and the partial epoch's ``last_draw``."""
        full_epochs = zeroifnull(floor(try_divide("target", "source_size")))
        quotas_df = targets_df.select(
            "source", "source_size", "target", full_epochs.alias("whole")
        )
        sizes_by_hash_df = self._measured.groupBy("source", "draw").agg(
            F.sum("size").alias("size")
        )
        cumulative_df = running_totals(
            sizes_by_hash_df, ["draw"], ["size"], by=["source"]
        )
        remainder = col("target") - col("whole") * col("source_size")
        within_quota_df = enrich_with_dimension(
            cumulative_df, quotas_df, ["source"], "draw"
        ).where(col("running_size") - col("size") / 2 < remainder)
        cutoffs_df = within_quota_df.groupBy("source").agg(
            F.max("draw").alias("last_draw")
        )
        quota = struct("source_size", "target", "whole", "last_draw")
        return quotas_df.join(cutoffs_df, "source", "left").select(
            "source", quota.alias("quota")
        )


def _num_copies(quota: Column, sample_hash: Column) -> Column:
    return quota["whole"] + when(sample_hash <= quota["last_draw"], 1).otherwise(0)
