"""Jobs that run the operators on a data directory and report one row per page or document.

A data directory contains ``<table>.parquet`` for ``documents`` (doc_id, text, lang, source),
``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``pages``
(page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    ceil,
    col,
    crc32,
    lit,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from propensity.functions.names import let
from propensity.llm import quality
from propensity.llm.columns import text_or_empty
from propensity.llm.decontamination import flag_contaminated
from propensity.llm.language_id import LanguageIdentifier, fit_languages
from propensity.llm.language_model import fit_language_model
from propensity.llm.license_templates import KEY_PHRASES, TEMPLATES
from propensity.llm.licenses import scan_licenses
from propensity.llm.mixing import DataMixture, assign_cyclic_weights
from propensity.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from propensity.llm.quality_measures import split_words
from propensity.llm.toxicity import ToxicityModel, fit_toxicity
from propensity.llm.url_filter import UrlRule, classify_urls

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a classifier chain on the available labels: ``spam`` (low quality), then ``toxic``."""
    labels = read_table(spark, data_dir, "labels")
    categories = labels.select("doc_id", (1 - col("quality")).alias("spam"), "toxic")
    return fit_toxicity(
        read_table(spark, data_dir, "documents"), categories, ["spam", "toxic"]
    )


def train_language_identifier(spark: SparkSession, data_dir: str) -> LanguageIdentifier:
    """Train language dictionaries on the documents, holding out fold 0."""
    return fit_languages(read_table(spark, data_dir, "documents").where(~_in_fold(0)))


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark items, treating the last third of each text as the answer."""

    def split_question_answer(words: Column) -> Column:
        n_question = ceil(size(words) * 2 / 3)
        return struct(
            array_join(F.slice(words, 1, n_question), " ").alias("question"),
            array_join(F.slice(words, n_question + 1, size(words)), " ").alias(
                "answer"
            ),
        )

    parts = let(split_words(text_or_empty("text")), split_question_answer).alias(
        "parts"
    )
    items = read_table(spark, data_dir, "benchmark")
    return items.select("item_id", parts).select("item_id", "parts.*")


def build_training_mix(docs: DataFrame) -> DataMixture:
    """Mix sources with cyclic weights 3, 1, 2, a 150% word budget and at most two epochs each."""
    return DataMixture(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), budget=1.5, max_epochs=2
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to the host link graph."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and spam, flagging toxicity above `TOXICITY_THRESHOLD`."""
    scored = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    is_toxic = (col("toxic_score") > TOXICITY_THRESHOLD).alias("toxic")
    return scored.select("doc_id", is_toxic, "toxic_score", "spam_score")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and a similarity threshold of 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, SimilarityConfig(shingle_words=2))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document names or quotes, and the ``score`` of its best span.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover only the `KEY_PHRASES`.
    """

    def format_labels(spans_column: str) -> Column:
        return array_join(sort_array(array_distinct(f"{spans_column}.label")), ",")

    key_phrase_ids = [TEMPLATES.index(phrase) for phrase in KEY_PHRASES]
    base_spans = F.filter("spans", lambda span: span.template.isin(key_phrase_ids))
    scanned = scan_licenses(read_table(spark, data_dir, "documents")).withColumn(
        "base", base_spans
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("spans").alias("labels"),
        zeroifnull(array_max("spans.score")).alias("score"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. ``held_out`` marks the 20% reserved for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    predictions = train_language_identifier(spark, data_dir).identify(docs)
    held_out = _in_fold(0).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "accepted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the hidden Markov model and a unigram
    baseline (``base_score``). Both are trained on all but the ``held_out`` fold."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~_in_fold(1)))
    return model.score(docs).select(
        "doc_id",
        _in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and best match."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contaminated(docs, load_benchmark_items(spark, data_dir))


def mix_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the `build_training_mix` mixture."""
    return build_training_mix(read_table(spark, data_dir, "documents")).allocations()


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main quality metrics and whether it passes all rules (``kept``).

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    metric_columns = {name: col(name) for name in metrics}
    base_failed = quality.TOO_SHORT.fails(metric_columns) | quality.REPETITIVE.fails(
        metric_columns
    )
    checked = quality.check_quality(
        read_table(spark, data_dir, "documents"), report=metrics
    )
    return checked.select("doc_id", *metrics, base_failed.alias("base_failed"), "kept")


def _in_fold(fold: int) -> Column:
    """Test membership in one of five folds. A null id gives null, so the row is in no split."""
    return crc32(col("doc_id").cast("string")) % 5 == fold
