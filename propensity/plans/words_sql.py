"""DuckDB reference queries for the exact (non-approximate) jobs in `words`.

DuckDB lowercases per character, so it differs from Spark on a word-final Σ and on İ.
"""

from propensity.plans.common_sql import KNOWN_LABELS, SPLIT, after_cutoff


def term_occurrences(relation: str) -> str:
    """Build a subquery with one row per ``term`` occurrence in ``text``, excluding stop words."""
    token_pattern = r"\p{L}{2,}"
    return f"""(
        SELECT * FROM (SELECT * EXCLUDE (text),
                              unnest(regexp_extract_all(lower(text), '{token_pattern}')) AS term
                       FROM {relation})
        WHERE term NOT IN (SELECT word FROM stop_word))"""


TIP_TOP_TERMS = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, term))::INT AS rank, term,
       count(*) AS occurrences
FROM {term_occurrences(after_cutoff("tip"))} GROUP BY term QUALIFY rank <= 200
"""

_LABELLED_REVIEWS = f"{after_cutoff('review')} JOIN {KNOWN_LABELS} USING (business_id)"

REVIEW_TERMS_BY_LABEL = f"""
SELECT label, (row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, term))::INT AS rank,
       term, count(*) AS occurrences
FROM {term_occurrences(_LABELLED_REVIEWS)} GROUP BY label, term QUALIFY rank <= 200
"""

_RECENT_TEXTS = f"""(
    SELECT business_id, text FROM {after_cutoff("tip")}
    UNION ALL SELECT business_id, text FROM {after_cutoff("review")})"""

BUSINESS_TEXT_FEATURES = f"""
WITH counts AS (
    SELECT business_id, {SPLIT} AS split, term, count(*) AS occurrences
    FROM {term_occurrences(_RECENT_TEXTS)} WHERE business_id IS NOT NULL GROUP BY ALL
), training AS (
    FROM counts WHERE split = 'train'
), vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS slot,
           ln(((SELECT count(DISTINCT business_id) FROM training) + 1) / (count(*) + 1)) AS idf
    FROM training GROUP BY term
)
SELECT business_id, split, term, slot, occurrences,
       coalesce(occurrences * idf / nullif(
           sqrt(sum((occurrences * idf) ** 2) OVER (PARTITION BY business_id)), 0), 0) AS weight
FROM counts JOIN vocabulary USING (term)
"""
