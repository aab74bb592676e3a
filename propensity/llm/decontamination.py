"""Benchmark decontamination: candidate retrieval, match verification and BM25 scoring.

For each text, block-max WAND retrieves every item that shares at least the minimum number of
n-grams a leak of that item requires, so retrieval misses nothing that verification would accept.
For scoring, items are split into chunks (``piece``) of at most `stride` words, and texts into
passages of twice that length starting every `stride` words, so a copied chunk always falls within
a single passage. Word matching ignores ASCII case and punctuation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    floor,
    inline,
    isnotnull,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from propensity.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    mark_run_starts,
)
from propensity.llm.batches import make_text_udf
from propensity.llm.block_max_wand import BlockMaxIndex
from propensity.llm.columns import join_document_results, document_key
from propensity.llm.words import PUNCTUATION_SPLIT_TABLE, hash_ngrams, hash_words
from propensity.operators.joins import enrich_with_dimension, salted_join
from propensity.sources.scratch import checkpoint, scratch_table

# Standard BM25 parameters: term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75
# Relax the retrieval threshold by this amount so rounding errors never cause a missed leak.
_TOLERANCE = 1e-9

_LEAK_SCHEMA = (
    "item long, start long, bm25 double, question_overlap double, answer_overlap double"
)

_SearchFn = Callable[[str], Column]


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a text contains a benchmark item.

    The overlap of a question or answer is the fraction of its words covered by n-grams of `ngram`
    words that also occur in the text. An item has leaked if both parts reach `min_overlap`, if one
    does with at least `min_words_alone` matching words, or, regardless of overlap, if the text
    contains `long_run` consecutive words of the item. An empty part always matches; an item that
    shares no n-gram with the text never does.
    """

    ngram: int = 4
    min_overlap: float = 0.6
    min_words_alone: int = 10
    stride: int = 64
    long_run: int = 13

    @property
    def run_grams(self) -> int:
        """The number of consecutive n-grams needed to cover `long_run` words."""
        return max(self.long_run - self.ngram + 1, 1)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig = MatchConfig(),
    index_words: int = 2_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row for each match between a document and a benchmark item.

    `items` has ``item_id``, ``question`` and ``answer``; null text is treated as empty. The result
    has the document id, ``item_id``, the ``start`` word offset and ``bm25`` score of the best
    passage, ``question_overlap`` and ``answer_overlap``. The score is normalized by the item
    chunk's score against itself and is used only for ranking. Duplicate input rows count once.

    The index is broadcast in shards of about `index_words` words, each requiring one scan of
    `docs`. Term weights are computed over all items, so sharding does not affect the results.
    """
    leaks = _find_leaks_by_key(
        docs, items, config, index_words, id_column, text_column
    ).distinct()
    return leaks.select(col("key.id").alias(id_column), *leaks.drop("key").columns)


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig = MatchConfig(),
    index_words: int = 2_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``contaminated`` flag and best `find_leaks` match for each row of `docs`.

    ``item_ids`` lists all matched items, sorted with nulls first. A clean document has an empty
    list, a null ``item_id`` and overlaps of 0.
    """
    metrics = ["bm25", "question_overlap", "answer_overlap"]
    leaks = _find_leaks_by_key(docs, items, config, index_words, id_column, text_column)
    # Wrap the id in a struct so that collect_set does not drop nulls.
    item_ids = sort_array(collect_set(struct("item_id")))["item_id"].alias("item_ids")
    best_matches = scratch_table(
        leaks.groupBy("key").agg(
            F.max(struct(*metrics, "item_id")).alias("best"), item_ids
        )
    )
    keys = docs.select(document_key(id_column, text_column).alias("key"))
    return join_document_results(keys, col("key"), best_matches).select(
        col("key.id").alias(id_column),
        isnotnull("best").alias("contaminated"),
        *[zeroifnull(col("best")[name]).alias(name) for name in metrics],
        "best.item_id",
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig = MatchConfig(),
    index_words: int = 2_000_000,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of `docs` with no `find_leaks` match, including rows with null text.

    Documents are filtered map-side, without a shuffle. The output of each index shard is
    materialized before the next is applied, so a task holds only one shard in memory.
    """
    for shard, search in enumerate(
        _iter_shard_search_udfs(_hash_items(items), config, index_words)
    ):
        remaining = scratch_table(docs) if shard else docs
        searched = remaining.select(
            struct("*").alias("row"), search(text_column).alias("found")
        )
        docs = searched.where(size("found.leaks") == 0).select("row.*")
    return docs


def _find_leaks_by_key(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig,
    index_words: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    def search_shard(search: _SearchFn) -> DataFrame:
        key = document_key(id_column, text_column)
        searched = docs.select(key.alias("key"), search(text_column).alias("found"))
        return scratch_table(searched.select("key", inline("found.leaks")))

    hashed = _hash_items(items)
    leaks = reduce(
        DataFrame.union,
        map(search_shard, _iter_shard_search_udfs(hashed, config, index_words)),
    )
    enriched = enrich_with_dimension(
        leaks, hashed.select("item", "item_id"), ["item"], "key"
    )
    return enriched.select(
        "key", "item_id", "start", "bm25", "question_overlap", "answer_overlap"
    )


def _iter_shard_search_udfs(
    hashed: DataFrame, config: MatchConfig, index_words: int
) -> Iterator[_SearchFn]:
    """Lazily build one UDF per index shard, mapping a text column to a struct of its ``leaks``."""
    n_chunks = ceil(size("words") / config.stride)
    total_words, total_chunks = hashed.agg(
        F.sum(size("words")), F.sum(n_chunks)
    ).first()
    postings = checkpoint(
        _postings(
            hashed.withColumn("n_pieces", n_chunks), total_words or 1, total_chunks or 1
        )
    )
    n_shards = math.ceil((total_words or 1) / index_words)

    def make_search_udf(shard: int) -> _SearchFn:
        in_shard = pmod(xxhash64("item"), lit(n_shards)) == shard
        shard_items = hashed.where(in_shard).drop("item_id").toArrow()
        searcher = _ShardSearcher(
            shard_items, postings.where(in_shard).toArrow(), config
        )
        searcher_bc = hashed.sparkSession.sparkContext.broadcast(searcher)
        return make_text_udf(
            lambda texts: [searcher_bc.value.leaks(texts)],
            f"leaks array<struct<{_LEAK_SCHEMA}>>",
        )

    return map(make_search_udf, range(n_shards))


def _hash_items(items: DataFrame) -> DataFrame:
    """Return a surrogate key ``item``, ``item_id``, hashed ``words`` and question word count."""
    hash_udf = make_text_udf(
        lambda texts: [hash_words(texts, PUNCTUATION_SPLIT_TABLE).to_arrow()],
        "w array<long>",
    )
    parts = items.select(
        "item_id", hash_udf("question").alias("q"), hash_udf("answer").alias("a")
    )
    combined = parts.select(
        "item_id", concat("q.w", "a.w").alias("words"), size("q.w").alias("n_question")
    )
    deduplicated = combined.where(size("words") > 0).distinct()
    return scratch_table(deduplicated.withColumn("item", monotonically_increasing_id()))


def _postings(hashed: DataFrame, total_words: int, total_chunks: int) -> DataFrame:
    """Compute the BM25 ``weight`` of each ``term`` per ``item`` and chunk (``piece``)."""
    tokens = hashed.select(
        "item", "n_pieces", size("words").alias("size"), posexplode("words")
    )
    chunk = floor(col("pos") * col("n_pieces") / col("size")).alias("piece")
    length = (col("size") / col("n_pieces")).alias("length")
    counts = checkpoint(
        tokens.groupBy("item", chunk, length, col("col").alias("term")).count()
    )
    doc_freq = count("*")
    idf = counts.groupBy("term").agg(
        log1p((total_chunks - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    )
    length_norm = _K1 * (1 - _B + _B * col("length") * total_chunks / total_words)
    weight = col("idf") * col("count") * (_K1 + 1) / (col("count") + length_norm)
    weighted = salted_join(counts, idf, ["term"], "item", "inner")
    return weighted.select("item", "piece", "term", weight.alias("weight"))


class _ShardSearcher:
    """Searches one shard of benchmark items using an n-gram index and per-chunk BM25 weights."""

    def __init__(
        self, items: pa.Table, postings: pa.Table, config: MatchConfig
    ) -> None:
        items = items.sort_by("item")
        self._matching = config
        self._items = items["item"].to_numpy()
        words = RaggedArray.from_arrow(items["words"])
        self._grams = hash_ngrams(words, config.ngram)
        self._n_question = items["n_question"].to_numpy()
        self._index = _build_ngram_index(self._grams, self._fewest_grams(words.sizes))

        postings = postings.sort_by(
            [(name, "ascending") for name in ("item", "piece", "term")]
        )
        item, chunk, terms, self._weights = (
            column.to_numpy() for column in postings.columns
        )
        starts = np.flatnonzero(mark_run_starts(item) | mark_run_starts(chunk))
        self._pieces = RaggedArray(terms.view(np.uint64), np.append(starts, len(terms)))
        self._first_pieces = np.append(
            np.searchsorted(item[starts], self._items), len(starts)
        )

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the verified matches for each text."""
        words = hash_words(texts, PUNCTUATION_SPLIT_TABLE)
        ngrams = hash_ngrams(words, self._matching.ngram)
        terms = self._index.vocabulary.get_indexer(ngrams.values)
        queries = RaggedArray(terms, ngrams.offsets).where(terms >= 0).distinct()
        rows, items, _ = self._index.search(queries, 1 - _TOLERANCE)
        candidates_by_row: dict[int, list[int]] = {}
        for row, item in zip(rows.tolist(), items.tolist()):
            candidates_by_row.setdefault(row, []).append(item)

        leaks = [[] for _ in range(len(texts))]
        for row, candidates in candidates_by_row.items():
            text = _HashedText(words.row(row), ngrams.row(row), self._matching)
            for item in candidates:
                if overlaps := self._verify(text, item):
                    start, score = self._best_passage(text, item)
                    leaks[row].append((self._items[item], start, score, *overlaps))
        return leaks

    def _fewest_grams(self, n_words: np.ndarray) -> np.ndarray:
        """Return a per-item lower bound on the number of matching n-grams `_verify` requires."""
        config = self._matching
        part_lengths = np.stack([self._n_question, n_words - self._n_question])
        min_per_part = np.ceil(part_lengths * config.min_overlap * (1 - _TOLERANCE))
        min_single_part = np.maximum(min_per_part.min(axis=0), config.min_words_alone)
        min_words = np.minimum(min_per_part.sum(axis=0), min_single_part)
        return np.clip(np.ceil(min_words / config.ngram), 1, config.run_grams)

    def _verify(self, text: _HashedText, item: int) -> list[float] | None:
        """Return the question and answer overlaps if `text` leaks `item`, otherwise None."""
        config = self._matching
        ngrams = self._grams.row(item)
        is_match = _isin_sorted(ngrams, text.grams)
        is_covered = np.convolve(is_match, np.ones(config.ngram)) > 0
        parts = np.split(is_covered, [self._n_question[item]])
        overlaps = [part.mean() if len(part) else 1.0 for part in parts]
        matched = [
            part
            for part, overlap in zip(parts, overlaps)
            if overlap >= config.min_overlap
        ]
        if len(matched) == 2 or any(
            part.sum() >= config.min_words_alone for part in matched
        ):
            return overlaps
        if is_match.sum() < config.run_grams:
            return None
        return (
            overlaps
            if _isin_sorted(_hash_long_runs(ngrams, config), text.long_runs).any()
            else None
        )

    def _best_passage(self, text: _HashedText, item: int) -> tuple[int, float]:
        """Return the start offset and normalized BM25 score of the first top-scoring passage."""
        best_scores = 0.0
        for chunk in range(*self._first_pieces[item : item + 2]):
            weights = self._weights[slice(*self._pieces.offsets[chunk : chunk + 2])]
            scores = text.passages_with(self._pieces.row(chunk)) @ weights
            best_scores = np.maximum(best_scores, np.round(scores / weights.sum(), 9))
        return best_scores.argmax() * self._matching.stride, best_scores.max()


class _HashedText:
    """A text's word, n-gram and long-run hashes, each sorted once and reused across lookups."""

    def __init__(
        self, words: np.ndarray, ngrams: np.ndarray, config: MatchConfig
    ) -> None:
        self._words = words
        self._grams_in_order = ngrams
        self._matching = config
        self.grams = np.sort(ngrams)

    @cached_property
    def long_runs(self) -> np.ndarray:
        return np.sort(_hash_long_runs(self._grams_in_order, self._matching))

    @cached_property
    def _word_order(self) -> np.ndarray:
        return np.argsort(self._words)

    def passages_with(self, terms: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of which passages (rows) contain which `terms` (columns)."""
        words = self._words
        order = self._word_order
        stride = self._matching.stride
        starts = np.searchsorted(words, terms, sorter=order)
        counts = np.searchsorted(words, terms, side="right", sorter=order) - starts
        positions = RaggedArray(
            order[concat_ranges(starts, counts)], sizes_to_offsets(counts)
        )
        # The last stride does not start a passage unless it is the text's only stride.
        in_stride = np.zeros((max(math.ceil(len(words) / stride), 2), len(terms)), bool)
        in_stride[positions.values // stride, positions.owners] = True
        return in_stride[:-1] | in_stride[1:]


def _build_ngram_index(ngrams: RaggedArray, min_matches: np.ndarray) -> BlockMaxIndex:
    """Index `ngrams` so that a row scores 1 when a query matches `min_matches` of its positions."""
    order = np.argsort(ngrams.values, kind="stable")
    terms = ngrams.values[order]
    rows = ngrams.owners[order]
    starts = np.flatnonzero(mark_run_starts(terms) | mark_run_starts(rows))
    counts = np.diff(starts, append=len(terms))
    return BlockMaxIndex(
        terms[starts], rows[starts], counts / min_matches[rows[starts]]
    )


def _hash_long_runs(ngrams: np.ndarray, config: MatchConfig) -> np.ndarray:
    """Hash every window of `run_grams` consecutive n-grams in a single text."""
    return hash_ngrams(
        RaggedArray(ngrams, sizes_to_offsets([len(ngrams)])), config.run_grams
    ).values


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, values, side="right") > np.searchsorted(
        sorted_values, values
    )
