"""End-to-end CLI tests for each job. All documents, including the toxic ones, are synthetic test data."""

import os

import pytest

from starsift.llm import jobs
from tests.llm.support import corpus, generate_words
from tests.support import collect_sorted_rows, stored, table

FOOTER = "Released under the MIT license."
BENCHMARK_ITEM = "what is the tallest mountain on the smallest moon"


def text(seed):
    return " ".join(generate_words(seed, 60, 300))


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes the input tables, runs a job and returns its output path."""

    def run_job(job, *options, **tables):
        path_args = [
            f"--{name}={stored(df, tmp_path / f'{job}-{name}')}"
            for name, df in tables.items()
        ]
        jobs.main([job, *path_args, f"--output={tmp_path / job}", *options], spark)
        return str(tmp_path / job)

    return run_job


def test_trained_lexicon_is_saved_and_applied(spark, run):
    train_df = corpus(
        spark, [(n, text(n) + " nitwit" * (n % 5 == 0)) for n in range(100)]
    )
    labels_df = table(
        spark,
        {"doc_id": "bigint", "toxic": "int"},
        *((n, int(n % 5 == 0)) for n in range(100)),
    )
    lexicon_path = run("learn-toxicity-lexicon", input=train_df, labels=labels_df)
    output_path = run(
        "drop-toxic-documents",
        f"--lexicon={lexicon_path}",
        input=corpus(spark, [(1, "you n1twit"), (2, None)]),
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [(2, None)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_path}_rejected"), "doc_id"
    ) == [(1,)]


def test_lexicon_file_requires_only_weights(spark, run, tmp_path):
    (tmp_path / "short.json").write_text('{"weights": {"dolt*": 2}}')
    (tmp_path / "empty.json").write_text("{}")
    assert jobs.read_lexicon(
        spark, str(tmp_path / "short.json")
    ) == jobs.toxicity.ToxicityLexicon({"dolt*": 2})
    with pytest.raises(SystemExit, match="has no weights"):
        run(
            "drop-toxic-documents",
            f"--lexicon={tmp_path / 'empty.json'}",
            input=corpus(spark, []),
        )


def test_trained_language_model_is_saved_and_applied(spark, run):
    schema = {"doc_id": "bigint", "text": "string", "lang": "string"}
    model_path = run(
        "learn-languages",
        input=table(spark, schema, (1, "the small house", "en"), (2, "das Haus", "de")),
    )
    output_path = run(
        "identify-languages",
        f"--model={model_path}",
        input=corpus(spark, [(1, "das"), (2, "smaller"), (3, "")]),
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "doc_id", "lang_pred"
    ) == [(1, "de"), (2, "en"), (3, "und")]


def test_scans_licenses_and_drops_frequent_lines(spark, run):
    docs = corpus(spark, [(1, f"one\n{FOOTER}"), (2, FOOTER), (3, None)])
    licenses_df = spark.read.parquet(run("scan-licenses", input=docs))
    assert collect_sorted_rows(licenses_df, "doc_id", "licenses") == [
        (1, ["MIT"]),
        (2, ["MIT"]),
        (3, []),
    ]
    deduped_df = spark.read.parquet(
        run("drop-frequent-lines", "--min-documents=2", input=docs)
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "n_dropped") == [
        (1, "one", 1),
        (2, FOOTER, 0),
        (3, None, 0),
    ]


def test_removes_repeated_passages(spark, run):
    output_path = run(
        "drop-repeated-passages",
        "--window=4",
        input=corpus(spark, [(1, "a b c d"), (2, "x a b c d y")]),
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        (1, "a b c d", 0),
        (2, "x y", 4),
    ]


def test_reports_dropped_near_duplicates_and_benchmark_leaks(spark, run):
    docs = corpus(
        spark, [(1, text(1)), (2, text(1).upper()), (3, f"{text(3)} {BENCHMARK_ITEM}")]
    )
    output_path = run("drop-near-duplicates", input=docs)
    assert collect_sorted_rows(spark.read.parquet(output_path), "doc_id") == [
        (1,),
        (3,),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{output_path}_copies")) == [(2, 1)]
    benchmark_df = table(
        spark, {"item_id": "bigint", "text": "string"}, (7, BENCHMARK_ITEM)
    )
    output_path = run("drop-benchmark-leaks", input=docs, benchmark=benchmark_df)
    assert collect_sorted_rows(spark.read.parquet(output_path), "doc_id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_path}_leaks"), "doc_id", "item_id", "start"
    ) == [(3, 7, 60)]


def test_encode_decode_round_trip(spark, run):
    rows = [(1, "Größe  matters\n"), (2, "")]
    tokenizer_arg = f"--tokenizer={os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    encoded_path = run("encode-corpus", tokenizer_arg, input=corpus(spark, rows))
    assert (
        collect_sorted_rows(
            spark.read.parquet(
                run("decode-corpus", tokenizer_arg, f"--input={encoded_path}")
            )
        )
        == rows
    )


def test_sharding_writes_bounds_and_refuses_to_overwrite(spark, run):
    docs = spark.range(8).selectExpr("id AS doc_id", "7 - id AS size")
    options = ["--dimensions=size", "--shards=2"]
    output_path = run("shard-corpus", *options, input=docs)
    assert collect_sorted_rows(spark.read.parquet(output_path), "size", "shard") == [
        (size, size // 4) for size in range(8)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_path}_bounds"), "shard", "lowest.size"
    ) == [(0, 0), (1, 4)]
    with pytest.raises(SystemExit, match="new folder"):
        run("shard-corpus", *options, input=docs)


def test_embedding_search_returns_nearest_neighbors(spark, run):
    vectors_df = table(
        spark,
        {"vec_id": "bigint", "embedding": "array<double>"},
        (1, [1, 0]),
        (2, [1, 1]),
        (3, [0, 2]),
    )
    output_path = run(
        "search-embeddings",
        "--k=1",
        "--exclude-own-id",
        queries=vectors_df,
        input=vectors_df,
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "query_id", "vec_id"
    ) == [(1, 2), (2, 3), (3, 2)]


def test_missing_text_column_exits_with_error_message(spark, run):
    with pytest.raises(SystemExit, match="text"):
        run("scan-licenses", input=spark.range(1).toDF("doc_id"))


def test_resampling_writes_sample_and_all_scores(spark, run):
    docs = corpus(spark, [(n, text(n)) for n in range(30)])
    output_path = run(
        "resample-corpus",
        "--percent=20",
        "--longest-run=2",
        input=docs,
        target=corpus(spark, [(0, text(0))]),
    )
    sampled_rows = collect_sorted_rows(
        spark.read.parquet(output_path), "rank", "doc_id", "text"
    )
    assert [rank for rank, _, _ in sampled_rows] == [1, 2, 3, 4, 5, 6] and all(
        doc_text == text(doc_id) for _, doc_id, doc_text in sampled_rows
    )
    assert spark.read.parquet(f"{output_path}_scores").count() == 30


def test_compares_corpus_versions_by_fingerprint(spark, run, tmp_path):
    baseline_path = run(
        "fingerprint-corpus",
        input=corpus(spark, [(1, text(1)), (1, text(1)), (2, text(2)), (3, None)]),
    )
    earlier_path = stored(spark.read.parquet(baseline_path), tmp_path / "earlier")
    updated_docs = corpus(
        spark, [(1, text(1)), (2, f"{text(2)} {text(9)}"), (None, "no id")]
    )
    later_path = run(
        "fingerprint-corpus",
        f"--entropies={baseline_path}_entropies",
        input=updated_docs,
    )
    comparison_path = run(
        "compare-fingerprints", f"--earlier={earlier_path}", f"--later={later_path}"
    )
    unchanged_row, extended_row, deleted_row = collect_sorted_rows(
        spark.read.parquet(comparison_path)
    )
    assert (unchanged_row, deleted_row) == ((1, 1.0, 1.0), (3, None, None))
    assert extended_row == pytest.approx((2, 0.65, 0.95), abs=0.12)


def test_writes_repaired_conversations_with_faults_and_edits(spark, run):
    schema = {"conv_id": "bigint", "turn": "int", "role": "string", "text": "string"}
    output_path = run(
        "repair-conversations",
        input=table(spark, schema, (1, 3, "user", "Hi!"), (1, 5, "user", "Hello.")),
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        (1, 0, "user", "Hi!"),
        (1, 1, "assistant", "Hello."),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{output_path}_faults")) == [
        (1, 1, 0, 0, 0, 1, 3)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_path}_edits"), "turn", "edit", "new_role"
    ) == [(5, "R", "assistant")]
