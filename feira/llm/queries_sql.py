"""Reference implementations of the corpus queries expressible in plain DuckDB SQL. Not designed to scale."""

import string

_split_words_sql = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')".format
_LOWERCASE_TEXT_SQL = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)

UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_split_words_sql(_LOWERCASE_TEXT_SQL)}, ' end ')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT sum(seen) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(seen, 0) + 0.5) / (SELECT sum(seen) + 0.5 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""

REPEATED_PASSAGES_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, {_split_words_sql("text")} AS list FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS length
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT doc_id, word, place, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM (SELECT *, length = 50 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeated FROM windows)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM (SELECT doc_id, length(coalesce(text, '')) AS code_points,
             sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256 FROM documents)
"""

JACCARD_COMPONENTS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(list[n:n + 3], ' ') FOR n IN range(1, greatest(len(list) - 2, 2))])
    FROM (SELECT doc_id, {_split_words_sql(_LOWERCASE_TEXT_SQL)} AS list FROM documents) WHERE len(list) > 0
), sized(doc_id, shingle, size) AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, from_id) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT other_id, from_id FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, (SELECT count(*) FROM sized WHERE sized.doc_id = reached.doc_id) AS n_shingles,
       min(from_id) AS component_id
FROM reached GROUP BY doc_id
"""
