"""DuckDB reference SQL for the sentiment stream's output after all input is processed."""

from feira.plans.relations_sql import REVIEWS
from feira.plans.reviews.sentiment_sql import NAIVE_BAYES_PREDICTIONS

DAILY_SENTIMENT_SQL = f"""
SELECT review_creation_date::DATE AS review_date, predicted_label, count(*) AS review_count,
       avg(confidence) AS avg_confidence
FROM {REVIEWS} JOIN {NAIVE_BAYES_PREDICTIONS} USING (review_id, order_id) GROUP BY ALL
"""
