"""Everything needed to score a business record later, saved in one folder."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from propensity.delivery import basetable
from propensity.delivery.experiment import Experiment, score_businesses
from propensity.delivery.features import CUTOFF, business_features
from propensity.delivery.labels import delivery_labels
from propensity.delivery.tables import KEY, Sources
from propensity.ml.training import Model
from propensity.operators.cleaning import Day
from propensity.operators.joins import join_on_key, filter_by_keys
from propensity.sources.files import create_marker, list_names
from propensity.sources.parquet import write_and_read


@dataclass(frozen=True)
class ScoringBundle:
    """The logistic model, with the activity features and category rules it was trained with."""

    model: Model
    activity: DataFrame
    rules: DataFrame

    @classmethod
    def load_or_build(
        cls, folder: str, sources: Sources, cutoff: Day = CUTOFF
    ) -> ScoringBundle:
        """Load the kit saved in `folder`, first building it from `sources` if there is none.

        A build counts only once it is complete; one that was stopped is started afresh.
        """
        spark = sources.business.sparkSession
        if not list_names(spark, f"{folder}/_complete"):
            attempt = uuid.uuid4().hex
            _build_bundle(f"{folder}/{attempt}", sources, cutoff)
            create_marker(spark, f"{folder}/_complete/{attempt}")
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ScoringBundle:
        """Load the kit saved in `folder`."""
        builds = list_names(spark, f"{folder}/_complete")
        if not builds:
            raise LookupError(f"No scoring kit has been saved in {folder}.")
        saved = f"{folder}/{builds[0]}"
        activity, rules = (
            spark.read.parquet(f"{saved}/{part}") for part in ("activity", "rules")
        )
        return cls(Model.load(spark, f"{saved}/model"), activity, rules)

    def score(self, business: DataFrame) -> DataFrame:
        """The ``probability`` and ``prediction`` of each business record, active or not."""
        own = business_features(business, self.rules)
        wide = own.join(filter_by_keys(self.activity, business, KEY), KEY, "left")
        rows = basetable.conform_to_basetable_schema(
            basetable.fill_missing_activity_counts(wide)
        )
        return score_businesses(self.model, rows).select(
            KEY, "probability", "prediction"
        )


def _build_bundle(folder: str, sources: Sources, cutoff: Day) -> None:
    # Unlisted ids stay in, as their business records may yet arrive.
    first, *others = basetable.build_activity_features(sources, cutoff)
    activity = write_and_read(
        join_on_key(first, others, KEY, "full"), f"{folder}/activity"
    )
    rules = write_and_read(sources.category_bucket, f"{folder}/rules")
    own = business_features(sources.business, rules)
    wide = join_on_key(own, [activity, delivery_labels(sources.lockdown)], KEY, "inner")
    experiment = Experiment(
        basetable.conform_to_basetable_schema(basetable.filter_active_businesses(wide))
    )
    experiment.fit("logistic").save(f"{folder}/model")
