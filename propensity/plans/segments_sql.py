"""DuckDB reference queries for the jobs in `segments`."""

from itertools import combinations

from propensity.plans.common_sql import (
    BUCKETED_BUSINESSES,
    KNOWN_LABELS,
    NUMERIC_FEATURES,
    SPLIT,
)
from propensity.plans.features_sql import DELIVERY_BASETABLE
from propensity.plans.scores_sql import RANK_SUM_AUC, with_mean_rank

_LABELLED = f"(FROM ({DELIVERY_BASETABLE}) WHERE delivery_takeout IS NOT NULL)"


def _unpivot_features(columns: list[str], relation: str = _LABELLED) -> str:
    values = ", ".join(
        f"if(isnan({column}::DOUBLE), NULL, {column})" for column in columns
    )
    return f"""(
        SELECT delivery_takeout AS label, unnest({columns}) AS feature, unnest([{values}]) AS value
        FROM {relation})"""


DELIVERY_SHARE_BY_CATEGORY = f"""
SELECT *, delivering / nullif(labelled, 0) AS delivery_share FROM (
    SELECT bucket, count(*) AS businesses, count(label) AS labelled,
           count(*) FILTER (label = 1) AS delivering
    FROM {BUCKETED_BUSINESSES} LEFT JOIN {KNOWN_LABELS} USING (business_id) GROUP BY bucket)
"""

LABEL_SEGMENT_PROFILE = f"""
SELECT label, feature, count(*) AS businesses, count(value) AS value_count, avg(value) AS mean_value
FROM {_unpivot_features(NUMERIC_FEATURES)} GROUP BY label, feature
"""

_FLAGS = ["category_food_beverage", "category_beauty_lifestyle", "category_nightlife"]
_TEST_ROWS = f"{_LABELLED} WHERE {SPLIT} = 'test'"

CATEGORY_FLAG_SHARES = f"""
SELECT feature AS flag, value::INT AS flag_value, count(*) AS businesses,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY feature) AS "percent",
       count(*) FILTER (label = 1) AS delivering
FROM {_unpivot_features(_FLAGS, _TEST_ROWS)} GROUP BY feature, value
"""

_FEATURES_AS_SCORES = f"""(
    SELECT feature, label, if(feature = 'star_centered_mean', round(value, 9), value) AS score
    FROM {_unpivot_features(NUMERIC_FEATURES)} WHERE value IS NOT NULL
)"""

FEATURE_AUC_RANKING = f"""
SELECT feature, coalesce(businesses, 0) AS businesses, auc, greatest(auc, 1 - auc) AS strength
FROM (SELECT unnest({NUMERIC_FEATURES}) AS feature)
LEFT JOIN (SELECT feature, count(*) AS businesses, {RANK_SUM_AUC} AS auc
           FROM {with_mean_rank(_FEATURES_AS_SCORES, group="feature")} GROUP BY feature)
USING (feature)
"""

_IMPUTED_FEATURES = ", ".join(
    f"if(isnan({feature}::DOUBLE), 0, coalesce({feature}, 0)) AS {feature}"
    for feature in NUMERIC_FEATURES
)
_CORRELATIONS = ", ".join(
    f"{{feature: '{a}', other_feature: '{b}', correlation: nullif(corr({a}, {b}), 'NaN'::DOUBLE)}}"
    for a, b in combinations(NUMERIC_FEATURES, 2)
)

FEATURE_CORRELATIONS = f"""
SELECT unnest(cells, recursive := true)
FROM (SELECT [{_CORRELATIONS}] AS cells FROM (SELECT {_IMPUTED_FEATURES} FROM {_LABELLED}))
"""
