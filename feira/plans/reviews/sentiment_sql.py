"""DuckDB SQL equivalents of the Naive Bayes sentiment classifier and its evaluation metrics."""

from feira.plans.reviews.documents_sql import WITH_VOCABULARY

_LABELS = "['negative', 'neutral', 'positive']"

# Predictions for all documents in both the training and test sets.
NAIVE_BAYES_PREDICTIONS = f"""({WITH_VOCABULARY}, known AS (
    SELECT * FROM occurrences SEMI JOIN vocabulary USING (term)
), seen AS (
    SELECT label AS guess, term, count(*) AS times FROM known WHERE split = 'train' GROUP BY ALL
), classes AS (
    SELECT label AS guess, count(*) / sum(count(*)) OVER () AS prior,
           (SELECT coalesce(sum(times), 0) FROM seen WHERE seen.guess = label)
               + (SELECT count(*) FROM vocabulary) AS mass
    FROM corpus WHERE split = 'train' GROUP BY label
), scores AS (
    SELECT review_id, order_id, label, split, guess,
           ln(prior) + coalesce(sum(ln((coalesce(times, 0) + 1) / mass)) FILTER (term IS NOT NULL), 0) AS score
    FROM (SELECT *, unnest((SELECT list(guess) FROM classes)) AS guess FROM corpus)
         JOIN classes USING (guess) LEFT JOIN known USING (review_id, order_id, label, split)
         LEFT JOIN seen USING (guess, term)
    GROUP BY review_id, order_id, label, split, guess, prior
)
SELECT review_id, order_id, label, split, min(guess) FILTER (behind > -1e-12) AS predicted_label,
       1 / sum(exp(behind)) AS confidence
FROM (SELECT *, score - max(score) OVER (PARTITION BY review_id, order_id) AS behind FROM scores) GROUP BY ALL)"""

SENTIMENT_NAIVE_BAYES_SQL = (
    f"SELECT * EXCLUDE (split) FROM {NAIVE_BAYES_PREDICTIONS} WHERE split = 'test'"
)

SENTIMENT_CONFUSION_MATRIX_SQL = f"""
SELECT label, predicted_label, count(review_id) AS review_count
FROM (SELECT *, unnest({_LABELS}) AS predicted_label FROM (SELECT unnest({_LABELS}) AS label))
     LEFT JOIN ({SENTIMENT_NAIVE_BAYES_SQL}) USING (label, predicted_label)
GROUP BY ALL
"""

SENTIMENT_CLASSIFICATION_REPORT_SQL = f"""
WITH per_label AS (
    SELECT label AS class_name, coalesce(review_count / nullif(guesses, 0), 0) AS precision_score,
           coalesce(review_count / nullif(support, 0), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
           support::BIGINT AS support
    FROM (SELECT *, sum(review_count) OVER (PARTITION BY label) AS support,
                 sum(review_count) OVER (PARTITION BY predicted_label) AS guesses
          FROM ({SENTIMENT_CONFUSION_MATRIX_SQL}))
    WHERE label = predicted_label
), weighted AS (
    SELECT 'weighted avg', coalesce(sum(COLUMNS('_score$') * support) / nullif(sum(support), 0), 0),
           sum(support)::BIGINT
    FROM per_label
)
SELECT *, (SELECT recall_score FROM weighted) AS accuracy FROM (
    SELECT * FROM per_label
    UNION ALL SELECT 'macro avg', avg(COLUMNS('_score$')), sum(support)::BIGINT FROM per_label
    UNION ALL SELECT * FROM weighted)
"""
