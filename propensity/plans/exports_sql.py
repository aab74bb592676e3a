"""DuckDB reference query for the JSON and CSV baseline prediction jobs in `exports`."""

from propensity.plans.common_sql import BASELINE_CASES

EXPORTED_PREDICTIONS = f"""
SELECT business_id, name, city, [review_count, is_open, latitude]::DOUBLE[] AS features, label,
       score, prediction
FROM {BASELINE_CASES}
"""
