"""License scanning by diagonal voting.

Each word k-gram of a text is joined to its occurrences in the templates. A match votes for a
diagonal: its text position minus its template position. An exact copy puts all its votes on one
diagonal, while insertions and deletions shift the subsequent votes to a nearby diagonal.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    exists,
    explode,
    flatten,
    get,
    greatest,
    isnull,
    lag,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from propensity.functions.names import as_column
from propensity.llm.batches import make_text_udf
from propensity.llm.columns import document_key
from propensity.llm.license_templates import TEMPLATES, Template
from propensity.llm.words import PUNCTUATION_SPLIT_TABLE, hash_ngrams, hash_words
from propensity.sources.frames import local_frame

MAX_TEMPLATE_WORDS = 1_000_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    k: int = 3,
    max_drift: int | None = None,
    min_score: float = 0.7,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, ``n_words`` and matched ``spans`` (in text order) for each row of `docs`.

    A span has ``start`` and ``stop`` (zero-based word offsets, `stop` exclusive), its ``template``
    index, its ``label`` and a ``score``: the number of words matched in order, divided by the
    length of the template or the span, whichever is longer. Spans below `min_score` are dropped,
    and templates of up to ``2 * k`` words must match exactly. Diagonals are merged across gaps of
    up to `max_drift`, which defaults to the longest insertion or deletion that the template's
    score threshold allows.

    Words are runs of ASCII letters, digits and non-ASCII characters. A text without words has no
    spans. Templates are broadcast, and are limited to `MAX_TEMPLATE_WORDS` words in total.
    """
    index_df, ngram_lengths = _build_template_ngrams(docs.sparkSession, templates, k)
    ngrams_df = _build_text_ngrams(
        docs.select(document_key(id_column, text), as_column(text)), ngram_lengths
    )
    joined_df = ngrams_df.join(broadcast(index_df), "gram", "left")
    matches_df = joined_df.where("template IS NOT NULL OR gram IS NULL")
    diagonal = (col("position") - col("place")).alias("diagonal")
    votes_df = matches_df.groupBy("key", "n_words", "template", diagonal).agg(
        sort_array(collect_set("place")).alias("places"),
        count_if(isnull("gram")).alias("rows"),
    )
    threshold = when(col("template.words") <= 2 * k, 1.0).otherwise(min_score)
    drift_limit = _max_insertions(threshold) if max_drift is None else lit(max_drift)
    candidates_df = _merge_diagonals(votes_df.repartition("key"), drift_limit)
    spans = flatten(collect_list(_verify_spans(threshold)))
    spans_df = candidates_df.groupBy("key", "n_words").agg(
        sort_array(spans).alias("spans"), F.sum("rows").alias("rows")
    )
    exploded_df = spans_df.withColumn("row", explode(sequence(lit(1), "rows")))
    return exploded_df.select(col("key.id").alias(id_column), "n_words", "spans")


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], k: int
) -> tuple[DataFrame, list[int]]:
    """Return the template n-grams with their offsets (``place``), and the distinct n-gram lengths.

    A template with fewer than `k` words produces a single, shorter n-gram.
    """
    words = hash_words(
        pa.array([template.text for template in templates], pa.string()),
        PUNCTUATION_SPLIT_TABLE,
    )
    if len(words.values) > MAX_TEMPLATE_WORDS or not words.sizes.all():
        raise ValueError(
            f"Each template needs a word, and all at most {MAX_TEMPLATE_WORDS}."
        )
    ngrams = hash_ngrams(words, k, keep_short=True)
    sizes = words.sizes.tolist()
    rows = [
        (ngram, offset, (idx, template.label, sizes[idx], min(sizes[idx], k)))
        for idx, template in enumerate(templates)
        for offset, ngram in enumerate(ngrams.row(idx).view(np.int64).tolist())
    ]
    schema = "gram long, place int, template struct<number: int, label: string, words: int, k: int>"
    return local_frame(spark, rows, schema), sorted({min(size, k) for size in sizes})


def _build_text_ngrams(
    keyed_texts_df: DataFrame, ngram_lengths: list[int]
) -> DataFrame:
    """Return ``key``, ``n_words``, ``position`` and ``gram`` for each n-gram of the given lengths.

    Each row also gets a null sentinel n-gram, which keeps it in the result if nothing matches.
    """

    def extract_ngrams(texts: pa.Array) -> list:
        words = hash_words(texts, PUNCTUATION_SPLIT_TABLE)
        return [
            words.sizes,
            *[hash_ngrams(words, length).to_arrow() for length in ngram_lengths],
        ]

    ngram_columns = [f"grams_{length}" for length in ngram_lengths]
    schema = ", ".join(
        ["n_words long", *[f"{name} array<long>" for name in ngram_columns]]
    )
    hashed_df = keyed_texts_df.toDF("key", "text").select(
        "key", make_text_udf(extract_ngrams, schema)("text").alias("t")
    )
    wide_df = hashed_df.select(
        "key", "t.*", array(lit(None).cast("long")).alias("none")
    )
    unpivoted_df = wide_df.unpivot(
        ["key", "n_words"], ["none", *ngram_columns], "length", "grams"
    )
    return unpivoted_df.select(
        "key", "n_words", posexplode("grams").alias("position", "gram")
    )


def _max_insertions(min_score: Column) -> Column:
    """Return the maximum word insertions that `min_score` allows. This also bounds deletions."""
    template_length = col("template.words")
    return when(
        min_score > 0, ceil(template_length / min_score) - template_length
    ).otherwise(float("inf"))


def _merge_diagonals(votes_df: DataFrame, max_drift: Column) -> DataFrame:
    """Merge each run of nearby diagonals into one row, with its ``pieces`` in text order.

    A diagonal that matches the full template is never merged, so adjacent copies stay separate.
    """
    is_complete = F.size("places") == col("template.words") - col("template.k") + 1
    group_keys = ["key", "n_words", "template", "complete"]
    window = Window.partitionBy(*group_keys).orderBy("diagonal")
    is_near = col("diagonal") - lag("diagonal").over(window) <= max_drift
    run_start_flag = when(is_near & ~col("complete"), 0).otherwise(1)
    flagged_df = votes_df.withColumn("complete", is_complete).withColumn(
        "begins", run_start_flag
    )
    runs = flagged_df.withColumn("run", F.sum("begins").over(window)).groupBy(
        *group_keys, "run"
    )
    return runs.agg(
        sort_array(flatten(collect_list(_pieces()))).alias("pieces"),
        F.sum("rows").alias("rows"),
    )


def _pieces() -> Column:
    """Return a diagonal's matching segments: ``start`` in text, ``place`` in template, ``size``."""
    offsets = col("places")

    def find_boundaries(step: int) -> Column:
        return F.filter(
            offsets, lambda offset, i: ~get(offsets, i + step).eqNullSafe(offset + step)
        )

    def make_segment(first: Column, last: Column) -> Column:
        size = last - first + col("template.k")
        return _record(start=first + col("diagonal"), place=first, size=size)

    return zip_with(find_boundaries(-1), find_boundaries(1), make_segment)


def _verify_spans(min_score: Column) -> Column:
    """Chain a run's segments (``pieces``) and return the spans that score at least `min_score`.

    A span covers a chain of segments that advances in both the text and the template. A run can
    contain multiple copies and spurious matches, so every chain that meets the threshold is kept
    unless it overlaps a better one.
    """
    template_length = col("template.words")
    empty_chains = array().cast(
        "array<struct<matched: int, start: int, stop: int, place: int>>"
    )

    def score_chain(chain: Column) -> Column:
        return chain.matched / greatest(template_length, chain.stop - chain.start)

    def meets_threshold(chain: Column) -> Column:
        return score_chain(chain) >= min_score

    def append_unless_dominated(acc: Column, chain: Column) -> Column:
        """Keep a chain with fewer matches only if it starts late enough to make up for them."""
        last = try_element_at(acc, lit(-1))
        is_dominated = (
            chain.start - last.start
        ) * min_score <= last.matched - chain.matched
        return when(is_dominated, acc).otherwise(array_append(acc, chain))

    def update_chains(chains: Column, segment: Column) -> Column:
        """Add the best chains ending in `segment`; prune out-of-range chains below the threshold."""
        end_offsets = {
            "stop": segment.start + segment["size"],
            "place": segment.place + segment["size"],
        }

        def extend_chain(chain: Column) -> Column:
            gain = least(
                end_offsets["stop"] - chain.stop,
                end_offsets["place"] - chain.place,
                segment["size"],
            )
            extended = _record(
                matched=chain.matched + gain, start=chain.start, **end_offsets
            )
            return when((gain > 0) & is_in_range(chain), extended)

        def is_in_range(chain: Column) -> Column:
            return (segment.start - chain.start) * min_score <= template_length

        new_chain = _record(matched=segment["size"], start=segment.start, **end_offsets)
        candidates = array_append(
            array_compact(transform(chains, extend_chain)), new_chain
        )
        best_chains = aggregate(
            sort_array(candidates, asc=False), empty_chains, append_unless_dominated
        )
        return concat(
            F.filter(chains, lambda chain: is_in_range(chain) | meets_threshold(chain)),
            best_chains,
        )

    def append_if_disjoint(acc: Column, chain: Column) -> Column:
        overlaps = exists(
            acc, lambda other: (other.start < chain.stop) & (chain.start < other.stop)
        )
        return when(overlaps, acc).otherwise(array_append(acc, chain))

    def make_span(chain: Column) -> Column:
        return _record(
            start=chain.start.cast("long"),
            stop=chain.stop.cast("long"),
            template=col("template.number"),
            label=col("template.label"),
            score=score_chain(chain),
        )

    valid_chains = F.filter(
        aggregate("pieces", empty_chains, update_chains), meets_threshold
    )
    scored_chains = transform(
        valid_chains, lambda chain: _record(score=score_chain(chain), chain=chain)
    )
    ranked_chains = sort_array(scored_chains, asc=False)["chain"]
    return transform(
        aggregate(ranked_chains, empty_chains, append_if_disjoint), make_span
    )


def _record(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])
