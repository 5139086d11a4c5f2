"""DuckDB SQL equivalents of review preprocessing, train/test splitting and vectorization."""

from feira.functions.stemming_sql import STEMS_SQL
from feira.plans.relations_sql import REVIEWS, build_split_sql

WORDS = "regexp_extract_all(strip_accents(lower(review_comment_message)), '[a-z0-9]+')"
LABEL = "CASE WHEN review_score >= 4 THEN 'positive' WHEN review_score < 3 THEN 'negative' ELSE 'neutral' END"

LABELLED_REVIEWS = f"""(
WITH kept AS (
    SELECT * FROM (SELECT review_id, order_id, unnest(words) AS token, generate_subscripts(words, 1) AS place
                   FROM (SELECT *, {WORDS} AS words FROM {REVIEWS}))
    WHERE token NOT IN (SELECT strip_accents(lower(word)) FROM stop_words)
), distinct_tokens AS (
    SELECT DISTINCT token FROM kept
), rejoined AS (
    SELECT review_id, order_id, list(token ORDER BY place) AS listed, string_agg(stem, ' ' ORDER BY place) AS joined
    FROM kept JOIN ({STEMS_SQL}) USING (token) GROUP BY ALL
)
SELECT *, coalesce(listed, []) AS tokens, coalesce(joined, '') AS processed_comment,
       {LABEL} AS label, {build_split_sql("review_id")} AS split
FROM {REVIEWS} LEFT JOIN rejoined USING (review_id, order_id))"""

PREPROCESS_REVIEWS_SQL = (
    f"SELECT review_id, order_id, tokens, processed_comment FROM {LABELLED_REVIEWS}"
)

REVIEW_TEXT_BEFORE_AFTER_SQL = f"""
SELECT review_id, order_id, review_score, review_comment_message, {WORDS} AS words, tokens, processed_comment
FROM {LABELLED_REVIEWS} WHERE review_comment_message IS NOT NULL
"""

REVIEW_TRAINING_SET_SQL = f"""
SELECT review_id, order_id, processed_comment, label, split
FROM {LABELLED_REVIEWS} WHERE review_comment_message IS NOT NULL
"""

REVIEW_SPLIT_SUMMARY_SQL = f"""
SELECT split, label, count(*) AS documents, (sum(count(*)) OVER (PARTITION BY split))::BIGINT AS split_documents,
       documents / split_documents AS label_share
FROM ({REVIEW_TRAINING_SET_SQL}) GROUP BY split, label
"""

# Defines the ``corpus``, ``occurrences`` (one row per term occurrence) and ``vocabulary`` CTEs.
WITH_VOCABULARY = f"""
WITH corpus AS MATERIALIZED ({REVIEW_TRAINING_SET_SQL}), occurrences AS (
    SELECT * EXCLUDE (processed_comment), unnest(string_split(processed_comment, ' ')) AS term FROM corpus
), vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, term_count, doc_count,
           ln((SELECT count(*) + 1 FROM corpus WHERE split = 'train') / (doc_count + 1)) + 1 AS idf
    FROM (SELECT term, count(*) AS term_count, count(DISTINCT (review_id, order_id)) AS doc_count
          FROM occurrences WHERE split = 'train' AND length(term) >= 2
          GROUP BY term ORDER BY term_count DESC, term LIMIT 5000)
)"""

REVIEW_VOCABULARY_SQL = f"{WITH_VOCABULARY} SELECT * FROM vocabulary"

REVIEW_TFIDF_SQL = f"""{WITH_VOCABULARY}
SELECT * EXCLUDE (weight), weight / sqrt(sum(weight * weight) OVER (PARTITION BY review_id, order_id)) AS tfidf
FROM (SELECT review_id, order_id, term, split, count(*) AS term_count, count(*) * any_value(idf) AS weight
      FROM occurrences JOIN vocabulary USING (term) GROUP BY ALL)
"""

TOP_TERM_MATRIX_SQL = f"""{WITH_VOCABULARY}
SELECT review_id, order_id, term, term_rank, corpus_count,
       len(list_filter(string_split(processed_comment, ' '), lambda word: word = term)) AS term_count
FROM (SELECT *, unnest((SELECT list(commonest) FROM (
                            SELECT term, row_number() OVER (ORDER BY term_count DESC, term)::INT AS term_rank,
                                   term_count AS corpus_count
                            FROM vocabulary QUALIFY term_rank <= 10) AS commonest), recursive := true)
      FROM (SELECT * FROM corpus WHERE split = 'train' ORDER BY review_id, order_id LIMIT 5))
"""
