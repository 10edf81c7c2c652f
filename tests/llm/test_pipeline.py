"""End-to-end tests for the four-stage corpus pipeline."""

import corpus_pipeline
from tests.llm.corpus import (
    unpack_token_ids,
    documents,
    make_labelled_rows,
    prose,
    rude_prose,
)
from tests.support import make_df


def run(spark, input_dir, rows, labels):
    documents(spark, rows).write.parquet(f"{input_dir}/documents.parquet")
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return corpus_pipeline.run(spark, str(input_dir))


def test_packs_only_non_toxic_deduplicated_documents(spark, tmp_path, library_ids):
    labelled_rows = make_labelled_rows(200)
    duplicate_text = prose(900, 200)
    near_duplicate_text = prose(901, 5000)
    retained_rows = [
        *[(doc_id, text) for doc_id, text, toxic in labelled_rows if not toxic],
        (1001, duplicate_text),
        (1002, near_duplicate_text),
        (1006, None),
        (None, prose(902, 80)),
    ]
    dropped_rows = [
        *[(doc_id, text) for doc_id, text, toxic in labelled_rows if toxic],
        (1000, duplicate_text),
        (1001, duplicate_text),
        (
            1003,
            near_duplicate_text.upper().replace("Ü", "ü").replace("Ñ", "ñ") + " kalo",
        ),
        (1004, rude_prose(903, 300)),
        (1005, ""),
        (None, rude_prose(904, 80)),
    ]
    labels = [(doc_id, toxic) for doc_id, _, toxic in labelled_rows]
    token_ids_by_doc = {}
    for row in (
        run(spark, tmp_path, retained_rows + dropped_rows, labels)
        .orderBy("start")
        .collect()
    ):
        token_ids_by_doc.setdefault(row.doc_id, []).extend(unpack_token_ids(row.ids))
    assert token_ids_by_doc == {
        doc_id: library_ids(text) for doc_id, text in retained_rows
    }


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert run(spark, tmp_path, [], []).collect() == []
