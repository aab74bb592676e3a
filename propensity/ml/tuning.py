"""Cross-validation and resumable grid search."""

from __future__ import annotations

import hashlib
import itertools
import json
import logging
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cache, cached_property, partial

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_xor,
    col,
    count,
    explode,
    format_string,
    get,
    isnotnull,
    lit,
    map_from_arrays,
    nanvl,
    xxhash64,
)

from propensity.concurrency import DEFAULT_PARALLELISM, parallel_map
from propensity.functions.levels import hash_bucket
from propensity.functions.names import quoted
from propensity.ml.ensembles import (
    fit_and_score,
    get_size_parameter,
    suits_paired_levels,
)
from propensity.ml.training import Formula, Model, TrainingSet
from propensity.operators.columns import union_all
from propensity.operators.evaluation import area_under_roc
from propensity.sources.scratch import checkpoint
from propensity.sources.store import AppendOnlyTable, Store

log = logging.getLogger(__name__)

Hyperparameters = Mapping[str, object]
EncodedFold = tuple[TrainingSet, DataFrame | None]


def _describe_estimator(estimator: Estimator, without: str | None = None) -> str:
    """Serialize an estimator's class name and params to JSON, omitting the param `without`."""
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    params.pop(without, None)
    return json.dumps([type(estimator).__name__, params], sort_keys=True, default=str)


def _encode_fold(
    rows: DataFrame,
    formula: Formula,
    fold: int | None = None,
    pair_levels: bool = False,
) -> EncodedFold:
    """Encode the training and validation rows for `fold`. If it is None, nothing is held out."""
    if fold is None:
        return TrainingSet(rows.where(isnotnull("fold")), formula), None
    training_set = TrainingSet(
        rows.where(col("fold") != fold), formula, pair_levels=pair_levels
    )
    validation_df = training_set.encoder.transform(rows.where(col("fold") == fold))
    return training_set, checkpoint(
        validation_df.select(formula.key, "fold", formula.label, "features")
    )


@dataclass(frozen=True)
class CrossValidation:
    """K-fold cross-validation over labelled `rows`, using the same folds for all estimators.

    Each row is assigned a zero-based fold by a seeded hash of its key. Each fold's encoder is
    fitted on the other folds only, and is applied once regardless of the number of estimators.
    """

    rows: DataFrame
    formula: Formula
    folds: int
    seed: int
    parallelism: int = DEFAULT_PARALLELISM

    def __post_init__(self) -> None:
        if self.folds < 2:
            raise ValueError(
                f"Cross-validation needs at least 2 folds, not {self.folds}."
            )

    def out_of_fold_scores(
        self, estimators: Mapping[str, Estimator]
    ) -> Iterator[DataFrame]:
        """Yield every row's ``fold`` and out-of-fold ``probability`` for each named ``model``.

        An estimator's scores are yielded as soon as all its folds are fitted, while other fits are
        still running. Boosted models that differ only in size share fits and are yielded together.

        Tree training holds every slot of every row in memory and reads them all in each pass,
        including zeros, so levels are paired when all `estimators` support it.
        """
        if not estimators:
            return
        groups: dict[str, dict[str, Estimator]] = defaultdict(dict)
        for name, estimator in estimators.items():
            groups[
                _describe_estimator(estimator, without=get_size_parameter(estimator))
            ][name] = estimator
        keep_cols = [self.formula.key, "fold", self.formula.label]

        def score_fold(
            job: tuple[str, TrainingSet, DataFrame],
        ) -> tuple[str, DataFrame]:
            group_key, training_set, validation_df = job
            names, group_estimators = zip(*groups[group_key].items())
            scored_df, probabilities = fit_and_score(
                group_estimators, training_set.vectors, validation_df
            )
            score_map = map_from_arrays(lit(list(names)), array(*probabilities))
            return group_key, scored_df.select(
                *keep_cols, explode(score_map).alias("model", "probability")
            )

        folds = self._encoded_folds(all(map(suits_paired_levels, estimators.values())))
        jobs = [(group_key, *fold) for group_key in groups for fold in folds]
        results = parallel_map(
            self.rows.sparkSession, score_fold, jobs, self.parallelism, ordered=False
        )
        scored_folds = defaultdict(list)
        with closing(results):
            for group_key, scores_df in results:
                scored_folds[group_key].append(scores_df)
                if len(scored_folds[group_key]) == self.folds:
                    yield union_all(scored_folds.pop(group_key))

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when the data or the fold assignment changes.

        Computed floating-point values differ in their last bits between runs, so those columns are
        summarized by a rounded sum of absolute values instead of a hash.
        """
        dtypes = dict(self.rows.dtypes)
        float_cols = [
            quoted(c) for c in self.formula.columns if dtypes[c] in ("float", "double")
        ]
        hash_cols = [
            quoted(c) for c in self.formula.columns if quoted(c) not in float_cols
        ]
        summary_df = self.rows.agg(
            count("*"),
            bit_xor(xxhash64(*hash_cols)),
            *[
                format_string("%.6e", F.sum(F.abs(nanvl(c, lit(0.0)))))
                for c in float_cols
            ],
        )
        return repr((tuple(summary_df.first()), self.formula, self.folds, self.seed))

    @property
    def whole(self) -> TrainingSet:
        """The full training set, encoded for refitting the best estimator."""
        return self._encode_once()[0]

    @cached_property
    def _encode_once(self) -> Callable[..., EncodedFold]:
        # The prefix makes the folds independent of a train/test split with the same seed.
        fold = hash_bucket(self.formula.key, f"fold-{self.seed}", self.folds)
        return cache(
            partial(_encode_fold, self.rows.withColumn("fold", fold), self.formula)
        )

    def _encoded_folds(self, pair_levels: bool) -> list[EncodedFold]:
        """Return each fold's training and validation data, also encoding `whole` in parallel."""
        fold_jobs = [
            partial(self._encode_once, fold, pair_levels) for fold in range(self.folds)
        ]
        jobs = [*fold_jobs, self._encode_once]
        *encoded_folds, _ = parallel_map(
            self.rows.sparkSession, lambda job: job(), jobs, self.parallelism
        )
        return encoded_folds


@dataclass(frozen=True)
class SearchResult:
    """Each candidate's mean AUC across folds, the best hyperparameters and the refitted model."""

    scores: Sequence[tuple[Hyperparameters, float | None]]
    best: Hyperparameters
    model: Model


def _copy_with_params(estimator: Estimator, params: Hyperparameters) -> Estimator:
    return estimator.copy(
        {estimator.getParam(name): value for name, value in params.items()}
    )


def grid_search(
    estimator: Estimator,
    grid: Mapping[str, Sequence[object]],
    cv: CrossValidation,
    state_dir: str,
) -> SearchResult:
    """Cross-validate every parameter combination in `grid` and refit the best on all rows.

    Each candidate's score is saved under `state_dir` as soon as it is computed. A later call with
    the same directory skips completed candidates, provided that the data, the folds and all of the
    candidate's parameters are unchanged. Ties are broken by grid order.
    """
    spark = cv.rows.sparkSession
    label = cv.formula.label
    search_id = hashlib.sha256(cv.fingerprint().encode()).hexdigest()[:16]
    store = Store(spark, f"{state_dir}/{search_id}", {"scores": AppendOnlyTable()})
    mean_aucs = {} if store.is_empty else dict(store.read("scores").collect())

    combinations = [
        dict(zip(grid, values)) for values in itertools.product(*grid.values())
    ]
    candidates = {
        _describe_estimator(_copy_with_params(estimator, params)): params
        for params in combinations
    }
    pending = [name for name in candidates if name not in mean_aucs]
    log.info(
        "%d of %d candidates are still to be evaluated", len(pending), len(candidates)
    )

    # Use short IDs: a description is hundreds of bytes, too large to shuffle and sort per score.
    estimators_by_id = {
        str(i): _copy_with_params(estimator, candidates[name])
        for i, name in enumerate(pending)
    }
    description = get(lit(pending), col("model").cast("int")).alias("model")
    with closing(cv.out_of_fold_scores(estimators_by_id)) as score_dfs:
        for scores_df in score_dfs:
            fold_auc_df = area_under_roc(
                scores_df, "probability", label, by=["model", "fold"]
            )
            with store.commit() as write:
                mean_auc_df = write(
                    "scores",
                    fold_auc_df.groupBy(description).agg(avg("auc").alias("auc")),
                )
            for name, mean_auc in mean_auc_df.collect():
                mean_aucs[name] = mean_auc
                log.info("Mean AUC %s with %s", mean_auc, candidates[name])

    best_params = candidates[max(candidates, key=lambda name: mean_aucs[name] or 0)]
    model = cv.whole.fit(_copy_with_params(estimator, best_params))
    return SearchResult(
        [(params, mean_aucs[name]) for name, params in candidates.items()],
        best_params,
        model,
    )
