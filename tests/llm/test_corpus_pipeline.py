"""Tests for the output of each corpus pipeline stage. All documents are synthetic."""

from collections import Counter

import corpus_pipeline
from statmirror.llm.tables import SCHEMAS, read_table, checkpoint_step
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_df,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_TEXT = generate_text(777, 30, vocabulary=90)
EMAIL_ADDRESS = "ada.9@mail.example"


def write_corpus_tables(spark, data_dir, documents, labels, benchmark):
    tables = {"documents": documents, "labels": labels, "benchmark": benchmark}
    for name, rows in tables.items():
        make_df(spark, rows, SCHEMAS[name]).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def test_each_stage_removes_or_modifies_only_expected_documents(
    spark, tmp_path, encode
):
    toxic_ids = range(0, 200, 5)
    texts = {
        n: generate_text(n, 120) + " groblin" * 4 * (n in toxic_ids) for n in range(200)
    }
    texts |= {
        201: texts[1].upper().replace("É", "é"),
        202: f"{generate_text(202, 80)} {BENCHMARK_TEXT}",
    }
    texts |= {203: f"{generate_text(203, 80)} {EMAIL_ADDRESS}"}
    documents = [
        (n, text, None, "web", len(text or ""))
        for n, text in [*texts.items(), *EDGE_CASE_DOCS]
    ]
    labels = [(n, 1, int(n in toxic_ids)) for n in range(150)]
    data_dir = write_corpus_tables(
        spark, tmp_path, documents, labels, [(1, BENCHMARK_TEXT)]
    )
    docs = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    expected_removed = {
        "toxicity": list(toxic_ids),
        "near_duplicates": [201, 9002, 9003, 9006, 9007],
        "decontamination": [202],
        "personal_data": [],
    }
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(expected_removed)
    before = docs.collect()
    for name, stage in filter_stages:
        filtered_docs = checkpoint_step(stage(spark, docs, data_dir))
        assert filtered_docs.dtypes == docs.dtypes
        after = filtered_docs.collect()
        removed_ids = Counter(row.doc_id for row in before) - Counter(
            row.doc_id for row in after
        )
        assert sorted(removed_ids.elements()) == expected_removed[name]
        changed = {row[:2] for row in after} - {row[:2] for row in before}
        assert [doc_id for doc_id, _ in changed] == [203] * (name == "personal_data")
        docs, before = filtered_docs, after
    assert not any(EMAIL_ADDRESS in (row.text or "") for row in after)
    token_counts = Counter()
    for segment in pack(spark, docs, data_dir).collect():
        token_counts[segment.doc_id] += segment.length
    assert token_counts == {row.doc_id: len(encode(row.text)) + 1 for row in after}


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus_tables(spark, tmp_path, [], [], [])
        ).count()
        == 0
    )
