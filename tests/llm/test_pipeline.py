from collections import Counter
from pathlib import Path

import corpus_pipeline
from feira.llm.bpe import decode_documents
from feira.llm.queries import LANGUAGE_WEIGHTS, load_multilingual_ranks
from feira.sources.scratch import materialize, get_checkpoint_folder
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, run_corpus_sql, split_words


def test_pipeline_cleans_mixes_and_encodes_corpus(spark, sample):
    scratch_dir = Path(get_checkpoint_folder(spark), "feira-scratch")
    existing_paths = set(scratch_dir.glob("*"))
    encoded = corpus_pipeline.run(spark, sample)
    assert len(set(scratch_dir.glob("*")) - existing_paths) == 1

    rows = decode_documents(encoded, load_multilingual_ranks()).collect()
    documents = {
        row["doc_id"]: row
        for row in run_corpus_sql(
            sample, "FROM documents LEFT JOIN labels USING (doc_id)"
        )
    }
    retained_ids = {row.doc_id for row in rows}
    assert all(row.text == documents[row.doc_id]["text"] for row in rows)
    assert len(
        {"".join(split_words(documents[n]["text"])) for n in retained_ids}
    ) == len(retained_ids)
    assert sum(documents[n]["toxic"] == 1 for n in retained_ids) <= 0.15 * sum(
        row["toxic"] == 1 for row in documents.values()
    )
    word_counts = Counter(
        documents[row.doc_id]["lang"] for row in rows for _ in split_words(row.text)
    )
    assert all(
        abs(word_counts[language] / word_counts.total() - weight) < 0.05
        for language, weight in LANGUAGE_WEIGHTS.items()
    )


def test_stages_drop_expected_rows_and_handle_edge_cases(spark, sample):
    sql_template = "SELECT text FROM documents JOIN labels USING (doc_id) WHERE lang = 'en' AND n_chars > 2000 AND toxic = {}"
    clean, toxic = (
        run_corpus_sql(sample, f"{sql_template.format(label)} ORDER BY doc_id")[0][
            "text"
        ]
        for label in (0, 1)
    )
    docs = make_corpus(
        spark,
        [
            (1, clean),
            (2, toxic),
            (3, clean.replace(" ", "\n")),
            (4, f"{clean} and more"),
            *EDGE_CASE_ROWS,
        ],
    )
    columns, dropped_ids = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, sample))
        assert docs.columns == columns
        dropped_ids.append(
            sorted(
                row.doc_id
                for row in input_docs.select("doc_id")
                .exceptAll(docs.select("doc_id"))
                .collect()
            )
        )
    assert dropped_ids[:3] == [[2], [-5, 3, 9001, 9002], [4]]
    assert corpus_pipeline.encode_tokens(spark, docs, sample).count() == docs.count()


def test_empty_input(spark, sample):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_corpus(spark, []), sample).collect() == []
