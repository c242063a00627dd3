"""Tests for the corpus pipeline. All documents defined here, including the toxic ones, are synthetic test data."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starsift.llm import queries
from starsift.plans.reuse import materialize
from starsift.session import settings
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    corpus,
    generate_words,
    with_conflicting_columns,
)
from tests.support import get_data_folder, collect_sorted_rows, table

FOOTER = "Subscribe to our newsletter today."
BENCHMARK_ITEM = "what is the tallest mountain on the smallest moon"
TOXIC_DOC_IDS = range(100, 115)


def text(seed):
    return " ".join(generate_words(seed, 40, 300))


ROWS = [
    *((doc_id, text(doc_id)) for doc_id in range(60)),
    *((doc_id, f"{text(doc_id)} nitwit dolt") for doc_id in TOXIC_DOC_IDS),
    *((doc_id, f"{text(doc_id)}\n{FOOTER}") for doc_id in (200, 201, 202)),
    (300, text(200).upper()),
    (400, f"{text(400)} {BENCHMARK_ITEM}"),
    (500, None),
    (501, ""),
    *[(502, " ".join(generate_words(502, 30_000)))] * 2,
    (None, text(600)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id in TOXIC_DOC_IDS))
        for doc_id in [*range(60), *TOXIC_DOC_IDS]
    ]
    table(spark, {"doc_id": "bigint", "toxic": "int"}, *labels).write.parquet(
        f"{path}/labels.parquet"
    )
    table(
        spark, {"item_id": "bigint", "text": "string"}, (1, BENCHMARK_ITEM)
    ).write.parquet(f"{path}/benchmark.parquet")
    corpus(spark, []).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs = with_conflicting_columns(
        corpus(spark, ROWS).withColumn("n_chars", F.length("text")),
        "n_dropped",
        "others",
    )
    stages = dict(corpus_pipeline.STAGES)
    input_ids = {doc_id for doc_id, _ in ROWS}
    dropped_ids_by_stage = {}
    encode = stages.pop("bpe_encoding")
    for name, stage in stages.items():
        output_df = materialize(stage(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes
        output_ids = {doc_id for (doc_id,) in collect_sorted_rows(output_df, "doc_id")}
        docs, input_ids, dropped_ids_by_stage[name] = (
            output_df,
            output_ids,
            input_ids - output_ids,
        )
    assert dropped_ids_by_stage == {
        "toxicity": set(TOXIC_DOC_IDS),
        "line_dedup": set(),
        "simhash_near_dedup": {300, 501},
        "benchmark_decontamination": {400},
    }
    assert collect_sorted_rows(
        docs.filter("doc_id IN (200, 202)"), "doc_id", "text", "n_chars", "n_dropped"
    ) == [
        (200, text(200), len(text(200)), "mine"),
        (202, f"{text(202)}\n{FOOTER}", len(text(202)) + 1 + len(FOOTER), "mine"),
    ]
    assert_conflicting_columns_preserved(docs)
    token_counts = collect_sorted_rows(
        encode(spark, docs, folder), "doc_id", "n_tokens"
    )
    assert [(doc_id,) for doc_id, _ in token_counts] == collect_sorted_rows(
        docs, "doc_id"
    )
    assert [doc_id for doc_id, count in token_counts if not count] == [500]


def test_empty_labels_and_benchmark_leave_documents_and_session_config_unchanged(
    spark, tmp_path
):
    table(spark, {"doc_id": "bigint", "toxic": "int"}).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table(spark, {"item_id": "bigint", "text": "string"}).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs = corpus(spark, ROWS)
    original_conf = spark.conf.getAll
    for stage in (
        corpus_pipeline.drop_toxic_documents,
        corpus_pipeline.drop_benchmark_leaks,
    ):
        assert collect_sorted_rows(
            stage(spark, docs, str(tmp_path))
        ) == collect_sorted_rows(docs)
    assert spark.conf.getAll == original_conf


def test_run_matches_sequential_stages_and_keeps_only_final_checkpoint(spark, tmp_path):
    data_folder = get_data_folder("sf0.001")
    docs = queries.read(spark, data_folder, "documents")
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_folder))
    with (
        settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}),
        settings(spark, {"spark.checkpoint.dir": tmp_path}),
    ):
        result_df = corpus_pipeline.run(spark, data_folder)
    assert len(list(tmp_path.iterdir())) == 1
    assert (
        collect_sorted_rows(result_df, "doc_id", "ids_sha256")
        == collect_sorted_rows(docs, "doc_id", "ids_sha256")
        != []
    )


def test_empty_corpus_returns_no_rows(spark, folder):
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, folder), "doc_id", "token_ids")
        == []
    )
