import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starsift.llm import queries, selection
from starsift.llm.resampling import (
    SamplingConfig,
    FeatureConfig,
    sample_documents,
    fit_log_ratios,
    keep_sampled,
    resample,
    with_importance_weights,
)
from starsift.plans.reuse import materialize
from starsift.session import settings
from tests.llm.support import (
    LARGE_INPUT_SETTINGS,
    assert_conflicting_columns_preserved,
    corpus,
    generate_words,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import get_data_folder, collect_sorted_rows

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def noise(doc_id, seed=2024):
    hash_value = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 2**32)))


def brute_force_resample(
    rows, target_texts, sampling_config=SamplingConfig(), feature_config=FeatureConfig()
):
    def tokenize(text):
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)

    def hash_ngrams(text):
        words = tokenize(text)
        lengths = range(1, feature_config.longest_run + 1)
        ngrams = (
            " ".join(words[start : start + n])
            for n in lengths
            for start in range(len(words) - n + 1)
        )
        return [zlib.crc32(ngram.encode()) % feature_config.buckets for ngram in ngrams]

    buckets_by_doc = {doc_id: hash_ngrams(text) for doc_id, text in rows}
    source_counts = Counter(
        bucket for buckets in buckets_by_doc.values() for bucket in buckets
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    source_total = source_counts.total() + feature_config.buckets
    target_total = target_counts.total() + feature_config.buckets
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1)
                * source_total
                / ((count + 1) * target_total)
            )
        )
        for bucket, count in source_counts.items()
    }
    weights = {
        doc_id: sum(map(log_ratios.get, buckets)) // max(len(buckets), 1)
        for doc_id, buckets in buckets_by_doc.items()
    }
    scores = {
        doc_id: weight + noise(doc_id, sampling_config.seed)
        for doc_id, weight in weights.items()
    }
    eligible = sorted(
        (-scores[doc_id], doc_id)
        for doc_id, text in rows
        if len(tokenize(text)) >= sampling_config.min_words
    )
    ranks = {
        doc_id: rank
        for rank, (_, doc_id) in enumerate(
            eligible[: sampling_config.percent * len(eligible) // 100], 1
        )
    }
    return [
        (
            doc_id,
            len(buckets_by_doc[doc_id]),
            weights[doc_id],
            scores[doc_id],
            ranks.get(doc_id),
        )
        for doc_id in sorted(buckets_by_doc)
    ]


def create_key_table(spark, keys):
    major_keys, minor_keys = zip(*keys, strict=True)
    return materialize(
        spark.createDataFrame(pa.table({"a": list(major_keys), "b": list(minor_keys)}))
    )


def test_matches_brute_force_on_stored_documents(spark):
    rows = [(row["doc_id"], row["text"]) for row in stored_rows("sf0.01", "documents")]
    target_texts = [row["text"] for row in stored_rows("sf0.01", "benchmark")]
    scored_df = queries.benchmark_like_sample(spark, get_data_folder("sf0.01"))
    assert scored_df.dtypes == [(name, "bigint") for name in COLUMNS]
    assert collect_sorted_rows(scored_df) == brute_force_resample(rows, target_texts)


def test_matches_brute_force_on_edge_case_texts_and_ngrams(spark):
    edge_case_texts = [
        None,
        "",
        "?!_",
        "ÉCOLE école Ab1_c\0d",
        "İ ß\xa0中文 \N{GRINNING FACE}",
        "one",
        "long " * 300_000,
    ]
    rows = list(
        enumerate(
            [
                *edge_case_texts,
                *(" ".join(generate_words(seed, seed % 9, 40)) for seed in range(400)),
            ],
            -5,
        )
    )
    target_texts = [
        None,
        "école one one",
        "école one one",
        " ".join(generate_words(0, 50, 10)),
    ]
    sampling_config = SamplingConfig(percent=37, min_words=3, seed=7)
    feature_config = FeatureConfig(longest_run=3, buckets=97)
    with settings(spark, LARGE_INPUT_SETTINGS):
        docs = with_conflicting_columns(
            corpus(spark, rows), "weight", "score", "rank", "best"
        )
        scored_df = resample(
            docs,
            corpus(spark, list(enumerate(target_texts))),
            sampling_config,
            feature_config,
        )
        assert collect_sorted_rows(scored_df, *COLUMNS) == brute_force_resample(
            rows, target_texts, sampling_config, feature_config
        )
        sampled_df = keep_sampled(docs, scored_df)
        assert_conflicting_columns_preserved(sampled_df)
        assert collect_sorted_rows(sampled_df, "rank", "doc_id") == collect_sorted_rows(
            scored_df.filter("rank > 0"), "rank", "doc_id"
        )


def test_oversamples_documents_similar_to_target(spark):
    def generate_text(seed, is_target_like):
        return " ".join(
            word + "x" * is_target_like for word in generate_words(seed, 40, 200)
        )

    docs = corpus(spark, [(n, generate_text(n, n % 10 == 0)) for n in range(600)])
    sampled_df = resample(
        docs, corpus(spark, [(n, generate_text(-n, True)) for n in range(1, 200)])
    ).filter("rank > 0")
    assert (
        sampled_df.count() == 60 and sampled_df.filter("doc_id % 10 = 0").count() >= 48
    )


def test_breaks_score_ties_by_smallest_id(spark):
    noise_cancelling_weights = pa.table(
        {"doc_id": range(500), "weight": [-noise(doc_id) for doc_id in range(500)]}
    )
    weighted_df = spark.createDataFrame(noise_cancelling_weights).withColumns(
        {"n_words": F.lit(20), "n_features": F.lit(20)}
    )
    sampled_df = sample_documents(weighted_df).filter("rank > 0")
    assert collect_sorted_rows(sampled_df, "doc_id", "score", "rank") == [
        (doc_id, 0, doc_id + 1) for doc_id in range(50)
    ]


def test_handles_duplicate_ids_null_ids_and_empty_tables(spark):
    docs = corpus(spark, [(1, "a b"), (1, "a b"), (1, "z"), (None, "a b"), (2, "z")])
    empty_df = corpus(spark, [])
    scored_df = resample(
        docs, corpus(spark, [(0, "z z z")]), SamplingConfig(percent=100, min_words=2)
    )
    assert collect_sorted_rows(scored_df, "doc_id", "n_words", "rank") == [
        (1, 2, 1),
        (2, 1, None),
    ]
    assert collect_sorted_rows(resample(docs, empty_df), "doc_id", "rank") == [
        (1, None),
        (2, None),
    ]
    empty_result_df = resample(empty_df, docs)
    assert empty_result_df.dtypes == scored_df.dtypes and empty_result_df.isEmpty()
    assert_conflicting_columns_preserved(
        with_importance_weights(
            with_conflicting_columns(docs, "weight"), fit_log_ratios(empty_df, empty_df)
        )
    )


@pytest.mark.parametrize("layout", ["shuffled", "sorted", "one key"])
def test_selection_matches_sorting_and_prunes_at_least_a_quarter_per_iteration(
    spark, monkeypatch, layout
):
    rng = random.Random(1)
    keys = [(rng.randrange(40), rng.randrange(-(2**63), 2**63)) for _ in range(4000)]
    keys += [
        (-(2**63), -(2**63)),
        (2**63 - 1, 2**63 - 1),
        *[(30, 5)] * 2000 * (layout == "one key"),
    ]
    if layout == "sorted":
        keys.sort()
    original_weighted_median = selection.weighted_median
    candidate_counts = []

    def spy_weighted_median(blocks):
        candidate_counts.append(sum(block.size for block in blocks))
        return original_weighted_median(blocks)

    monkeypatch.setattr(selection, "weighted_median", spy_weighted_median)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}):
        keys_df = create_key_table(spark, keys)
        for rank in (1, 3500):
            candidate_counts.clear()
            assert (
                selection.key_at(keys_df, rank, block_rows=300)
                == sorted(keys)[rank - 1]
            )
            assert candidate_counts and all(
                current <= 0.75 * previous
                for previous, current in zip(candidate_counts, candidate_counts[1:])
            )


def test_rejects_invalid_config_and_out_of_range_rank(spark):
    docs = corpus(spark, [(1, "a")])
    for sampling_config, feature_config in [
        (SamplingConfig(percent=101), FeatureConfig()),
        (SamplingConfig(), FeatureConfig(0)),
        (SamplingConfig(), FeatureConfig(1, 2**30)),
    ]:
        with pytest.raises(ValueError, match="percent|buckets"):
            resample(docs, docs, sampling_config, feature_config)
    with pytest.raises(ValueError, match="no place 2 among 1"):
        selection.key_at(create_key_table(spark, [(1, 1)]), 2)
