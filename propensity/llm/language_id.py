"""Compression-based language identification: a text compresses best with its language's dictionary."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from propensity.functions.names import as_column
from propensity.llm.arrays import RaggedArray, concat_ranges
from propensity.llm.batches import make_text_udf
from propensity.llm.columns import expand_struct
from propensity.llm.words import make_split_table, text_bytes
from propensity.sources.scratch import checkpoint

UNDETERMINED = "und"

_NON_LETTER_SPLIT_TABLE = make_split_table(
    "".join(c for c in map(chr, range(128)) if not c.isalpha())
)
# Compress in chunks, since a long text would otherwise act as its own dictionary.
_CHUNK_BYTES = 1_024
_COMPRESSION_LEVEL = 5
# This level's default greedy strategy accepts short matches, so a text of a few sentences often
# gains nothing from its dictionary and is rejected. Binary tree search finds the longer matches.
_COMPRESSION_STRATEGY = zstandard.STRATEGY_BTLAZY2


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one raw-content dictionary per language, most common first."""

    dictionaries: dict[str, bytes]

    def identify(
        self, docs: DataFrame, min_margin: float = 0.02, text: str = "text"
    ) -> DataFrame:
        """Add the ``lang_pred``, ``score`` and ``accepted`` columns.

        ``lang_pred`` is the language that compresses the whole text best; ties go to the more
        common language. ``score`` is the fraction of bytes saved over the next best option,
        including no dictionary, and a text is ``accepted`` if it scores at least `min_margin`.
        Mixed-language, unknown-language and very short texts score below the margin. Null texts,
        texts without letters, and all texts if the model has no languages, are labelled ``und``
        with a score of 0 and are not accepted.
        """
        return expand_struct(docs, self._verdict(docs, min_margin, text))

    def drop_unidentified(
        self, docs: DataFrame, min_margin: float = 0.02, text: str = "text"
    ) -> DataFrame:
        """Filter `docs` to the rows that `identify` accepts, preserving the input columns."""
        prediction = self._verdict(docs, min_margin, text)
        scored_df = docs.select(struct("*").alias("row"), prediction.alias("verdict"))
        return scored_df.where("verdict.accepted").select("row.*")

    def _verdict(self, docs: DataFrame, min_margin: float, text: str) -> Column:
        dictionaries_bc = docs.sparkSession.sparkContext.broadcast(self.dictionaries)

        def predict_batch(texts: pa.Array) -> tuple:
            languages = np.array([*dictionaries_bc.value, UNDETERMINED], object)
            sizes = compute_compressed_sizes(
                texts, [*dictionaries_bc.value.values(), b""]
            )
            has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            is_scorable = has_letter.to_numpy(zero_copy_only=False) & bool(
                dictionaries_bc.value
            )
            best_idx = np.where(
                is_scorable, sizes[:, : max(len(languages) - 1, 1)].argmin(axis=1), -1
            )
            row_idx = np.arange(len(texts))
            best_size, sizes[row_idx, best_idx] = sizes[row_idx, best_idx], np.inf
            margin = is_scorable * np.maximum(
                1 - best_size / np.maximum(sizes.min(axis=1), 1), 0
            )
            return languages[best_idx], margin, is_scorable & (margin >= min_margin)

        predict_udf = make_text_udf(
            predict_batch, "lang_pred string, score double, accepted boolean"
        )
        return predict_udf(make_valid_utf8(as_column(text)))


def fit_languages(
    docs: DataFrame,
    dictionary_bytes: int = 2**16,
    sample_rows: int = 1_000,
    max_languages: int = 1_000,
    label: str = "lang",
    text: str = "text",
) -> LanguageIdentifier:
    """Build each language's dictionary from the words with the highest document frequency.

    Samples about `sample_rows` distinct texts per language by hash, regardless of duplicates. Rows
    with no label or no letters contribute no words. Raises an error if there are more than
    `max_languages` labels, since every task holds `dictionary_bytes` per language.
    """
    labelled_df = docs.select(as_column(label).cast("string"), as_column(text)).toDF(
        "lang", "text"
    )
    labelled_df = labelled_df.dropna()
    n_texts = count_distinct(xxhash64("text")).alias("n_texts")
    counts_df = checkpoint(
        labelled_df.groupBy("lang").agg(count("*").alias("count"), n_texts)
    )
    if counts_df.count() > max_languages:
        raise ValueError(
            f"{label!r} has more than max_languages={max_languages} values."
        )
    unit_hash = xxhash64("text") / 2.0**64 + 0.5
    sample_df = labelled_df.join(broadcast(counts_df), "lang").where(
        unit_hash * col("n_texts") <= sample_rows
    )
    words = array_distinct(
        regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}]{1,64}"), 0)
    )
    words_df = sample_df.distinct().select(
        "lang", "count", explode(words).alias("word")
    )
    frequency_window = Window.partitionBy("lang", "count").orderBy(desc("uses"), "word")
    ranked_df = words_df.groupBy("lang", "count", "word").agg(count("*").alias("uses"))
    ranked_df = ranked_df.withColumn(
        "filled", F.sum(octet_length("word") + 1).over(frequency_window)
    )
    # Put the most frequent words last, where back-reference offsets are smallest.
    sorted_words = sort_array(collect_list(struct("filled", "word")), asc=False)["word"]
    top_words_by_lang = ranked_df.where(col("filled") <= dictionary_bytes).groupBy(
        "lang", "count"
    )
    rows = top_words_by_lang.agg(
        array_join(sorted_words, " ").alias("content")
    ).collect()
    rows.sort(key=lambda row: (-row["count"], row.lang))
    return LanguageIdentifier({row.lang: f" {row.content} ".encode() for row in rows})


def compute_compressed_sizes(texts: pa.Array, dictionaries: list[bytes]) -> np.ndarray:
    """Return compressed byte sizes per text (row) and dictionary (column), excluding frame headers."""
    normalized = _normalize_texts(texts)
    n_chunks = -(-normalized.sizes // _CHUNK_BYTES)
    text_idx = np.repeat(np.arange(len(texts)), n_chunks)
    starts = normalized.offsets[text_idx] + _CHUNK_BYTES * concat_ranges(0, n_chunks)
    stops = np.minimum(starts + _CHUNK_BYTES, normalized.offsets[text_idx + 1])
    buffer = memoryview(normalized.values)
    chunks = [
        buffer[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    sizes = np.empty((len(texts), len(dictionaries)))
    for column, dictionary in enumerate(dictionaries):
        compress = _make_compressor(dictionary).compress
        header_size = len(compress(b""))
        chunk_sizes = [len(compress(chunk)) - header_size for chunk in chunks]
        sizes[:, column] = np.bincount(text_idx, chunk_sizes, len(texts))
    return sizes


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        strategy=_COMPRESSION_STRATEGY,
        source_size=_CHUNK_BYTES,
        dict_size=len(dictionary),
        write_content_size=False,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)


def _normalize_texts(texts: pa.Array) -> RaggedArray:
    """Lowercase and pad the texts, collapsing each run of ASCII non-letters to a single space."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, separator)
    content = text_bytes(padded, _NON_LETTER_SPLIT_TABLE)
    keep_mask = content.values != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[content.offsets[:-1][content.sizes > 0]] = True
    return content.where(keep_mask)
