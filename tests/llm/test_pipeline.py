"""Tests for each stage of the corpus pipeline, including edge-case and empty inputs."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    assert_columns_preserved,
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    prose,
)


def test_each_stage_removes_expected_documents(spark, tmp_path, configure):
    configure("spark.sql.session.timeZone", "Europe/Paris")
    clean_texts = {
        doc_id: prose(doc_id, 200, ("ka", "br")[doc_id % 2]) for doc_id in range(20)
    }
    dirty_texts = {
        30: "404 - 500",
        35: "U29tZSBtYWRlLXVwIGJ5dGVzIGluIHBsYWNlIG9mIHByb3Nl",
        31: clean_texts[0].upper(),
        32: replace_random_words(clean_texts[2], "near", 2),
        33: f"{prose('own')}#{clean_texts[4][100:500]}#",
        34: clean_texts[6][200:400],
    }
    rows = [*clean_texts.items(), *dirty_texts.items(), *edge_case_rows()]
    labels = [("ka", "br")[i % 2] if i < 20 else None for i in range(len(rows))]
    docs = make_documents_df(spark, rows, lang=labels)
    nested_column = "map(1, array(current_timestamp())) AS fetched"
    docs = docs.selectExpr("bigint(length(text)) AS n_chars", nested_column, "*")

    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, "unused").write.parquet(f"{tmp_path}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{tmp_path}/{name}")
        assert_columns_preserved(docs, input_docs)
        removed_ids[name] = {row.doc_id for row in input_docs.collect()} - {
            r.doc_id for r in docs.collect()
        }
    assert removed_ids == {
        "language_id": {30, 35, 9001, 9002, 9003, 9004, 9009},
        "exact_dedup": {0, 9005},
        "jaccard_join": {32},
        "suffix_array_dedup": {34},
    }
    remaining_rows = docs.collect()
    texts = {row.doc_id: row.text for row in remaining_rows}
    assert texts[33] == f"{prose('own')}##" and all(
        texts[n] == clean_texts[n] for n in range(1, 20)
    )
    assert all(row.n_chars == len(row.text) for row in remaining_rows)
    layout = corpus_pipeline.STAGES[-1][1](spark, docs, "unused")
    assert layout.filter("piece = 0").count() == len(remaining_rows)
    assert layout.filter(
        "length(ids) != 4 * length OR crc32(ids) != ids_crc32"
    ).isEmpty()


def test_handles_empty_corpus(spark, tmp_path):
    make_documents_df(spark, [], lang=[]).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        corpus_pipeline.run(spark, str(tmp_path), folder=f"{tmp_path}/stages").collect()
        == []
    )
    assert "pieces" in spark.read.parquet(f"{tmp_path}/stages/sequences/*").columns


def test_failed_run_resumes_from_incomplete_stage(spark, tmp_path, monkeypatch):
    def run_with_filters(**conditions):
        stages = [
            (name, make_filter_stage(condition))
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages, packing_stage])
        return corpus_pipeline.run(spark, str(tmp_path), folder=f"{tmp_path}/stages")

    def make_filter_stage(condition):
        return lambda spark, docs, sf_dir: docs.filter(condition)

    packing_stage = corpus_pipeline.STAGES[-1]
    make_documents_df(spark, [(n, prose(n)) for n in range(6)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    failing_condition = "if(doc_id = 4, raise_error('the job was stopped'), true)"
    with pytest.raises(Exception, match="the job was stopped"):
        run_with_filters(first="doc_id > 1", second=failing_condition)
    resumed = run_with_filters(first=failing_condition, second="doc_id < 5")
    assert sorted(row.doc_id for row in resumed.collect()) == [2, 3, 4]
    (sequence,) = spark.read.parquet(f"{tmp_path}/stages/sequences/*").collect()
    assert sequence.ids == b"".join(
        row.ids for row in resumed.orderBy("offset").collect()
    )
