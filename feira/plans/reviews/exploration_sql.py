"""DuckDB SQL equivalents of the exploratory review reports."""

from feira.plans.relations_sql import REVIEWS
from feira.plans.reviews.documents_sql import LABEL, WORDS

REVIEW_SCORE_HISTOGRAM_SQL = f"""
WITH bins AS (
    SELECT bin_number, (low * (6 - bin_number) + high * (bin_number - 1)) / 5 AS lower_edge,
           (low * (5 - bin_number) + high * bin_number) / 5 AS upper_edge
    FROM (SELECT unnest([1, 2, 3, 4, 5]) AS bin_number, if(min(review_score) = max(review_score), 0.5, 0) AS margin,
                 min(review_score)::DOUBLE - margin AS low, max(review_score)::DOUBLE + margin AS high
          FROM order_reviews HAVING count(review_score) > 0)
)
SELECT bins.*, count(review_score) AS review_count
FROM bins LEFT JOIN {REVIEWS} ON review_score >= lower_edge AND (review_score < upper_edge OR bin_number = 5)
GROUP BY ALL
"""

REVIEW_SENTIMENT_DISTRIBUTION_SQL = f"""
SELECT {LABEL} AS sentiment, count(*) AS review_count, 100 * count(*) / sum(count(*)) OVER () AS percentage
FROM {REVIEWS} GROUP BY sentiment
"""

# Selects the most frequent words. The caller must define a relation of reviews named ``chosen``.
TOP_WORDS = f"""
SELECT word, row_number() OVER (ORDER BY count(*) DESC, word)::INT AS position, count(*) AS word_count
FROM (SELECT unnest({WORDS}) AS word FROM chosen) GROUP BY word QUALIFY position <= 200
"""

NEGATIVE_REVIEW_WORDS_SQL = (
    f"WITH chosen AS (SELECT * FROM {REVIEWS} WHERE review_score < 3) {TOP_WORDS}"
)
