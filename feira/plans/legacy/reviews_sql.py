"""The legacy text queries in plain DuckDB SQL."""

from feira.plans.reviews.documents_sql import LABELLED_REVIEWS
from feira.plans.reviews.exploration_sql import TOP_WORDS

LEGACY_REVIEW_WORDS_SQL = f"WITH chosen AS (SELECT * FROM order_reviews) {TOP_WORDS}"

LEGACY_REVIEW_TRAINING_SET_SQL = f"""
SELECT review_id, order_id, processed_comment, label, split FROM {LABELLED_REVIEWS.replace("strip_accents", "")}
"""
