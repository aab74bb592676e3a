"""DuckDB reference queries for the exact (non-approximate) jobs in `scores`."""

from propensity.plans.common_sql import BASELINE_CASES


def with_mean_rank(relation: str, group: str = "1") -> str:
    """Build a subquery that ranks rows by ascending ``score`` per group, averaging tied ranks."""
    return f"""(
        SELECT *, rank() OVER (PARTITION BY {group} ORDER BY score)
                  + (count(*) OVER (PARTITION BY {group}, score) - 1) / 2 AS mean_rank
        FROM {relation})"""


# Rank-sum (Mann-Whitney U) AUC, as an aggregate over the output of `with_mean_rank`.
RANK_SUM_AUC = """
    (sum(mean_rank * label) - sum(label) * (sum(label) + 1) / 2)
    / nullif(sum(label) * sum(1 - label), 0)"""

_CURVE_POINTS = f"""(
    SELECT row_number() OVER falling AS point, score AS threshold,
           count(*) AS cases, sum(label) AS positives,
           sum(count(*)) OVER falling AS selected, sum(count(*)) OVER () AS everyone,
           sum(sum(label)) OVER falling AS hits, sum(sum(label)) OVER () AS all_positives
    FROM {BASELINE_CASES} GROUP BY score WINDOW falling AS (ORDER BY score DESC)
)"""

ROC_CURVE = f"""
SELECT point, threshold, (selected - hits) / nullif(everyone - all_positives, 0) AS fpr,
       hits / nullif(all_positives, 0) AS tpr
FROM {_CURVE_POINTS} UNION ALL SELECT 0, NULL, 0, 0
"""

PRECISION_RECALL_CURVE = f"""
SELECT point, threshold, hits / nullif(all_positives, 0) AS recall, hits / selected AS "precision"
FROM {_CURVE_POINTS} UNION ALL SELECT 0, NULL, 0, hits / selected FROM {_CURVE_POINTS} WHERE point = 1
"""

CUMULATIVE_GAINS = f"""
SELECT point, threshold, selected / everyone AS targeted, hits / nullif(all_positives, 0) AS gain
FROM {_CURVE_POINTS} UNION ALL SELECT 0, NULL, 0, 0
"""

LIFT_TABLE = f"""
SELECT *, gain / targeted AS lift FROM (
    SELECT ((10 * selected + everyone - 1) // everyone)::INT AS decile,
           sum(cases)::BIGINT AS businesses, sum(positives)::BIGINT AS positives,
           max(selected / everyone) AS targeted, max(hits / nullif(all_positives, 0)) AS gain
    FROM {_CURVE_POINTS} GROUP BY decile)
"""

AREA_UNDER_ROC = f"""
SELECT count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       {RANK_SUM_AUC} AS auc
FROM {with_mean_rank(BASELINE_CASES)}
"""

METRICS_BY_STATE = f"""
SELECT state, count(*) AS businesses, count(*) FILTER (label = 1) AS positives,
       {RANK_SUM_AUC} AS auc, avg((prediction = label)::INT) AS accuracy
FROM {with_mean_rank(BASELINE_CASES, group="state")} GROUP BY state
"""

CLASS_METRICS = f"""
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", tp / (tp + fn) AS recall,
       2 * tp / (2 * tp + fp + fn) AS f1, (tp + tn) / (tp + fp + fn + tn) AS accuracy
FROM (
    SELECT own AS label,
           count(*) FILTER (actual = own AND prediction = own) AS tp,
           count(*) FILTER (actual <> own AND prediction = own) AS fp,
           count(*) FILTER (actual = own AND prediction <> own) AS fn,
           count(*) FILTER (actual <> own AND prediction <> own) AS tn
    FROM (SELECT label AS actual, prediction, unnest([0, 1]) AS own FROM {BASELINE_CASES})
    GROUP BY own
) WHERE tp + fn > 0
"""
