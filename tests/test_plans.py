"""Tests for the query plan properties that determine performance on large, skewed tables."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starsift.plans import reuse
from starsift.plans.joins import join_lookup, join_skewed, get_anti_join_keys
from starsift.plans.lookups import TokenLookup
from starsift.plans.ranking import (
    with_row_number,
    sample_rows,
    top_n_per_group,
    with_exclusive_cumsum,
)
from starsift.plans.sizing import (
    BROADCAST_BYTES_SETTING,
    INLINE_ROWS_SETTING,
    broadcast_if_small,
    is_broadcastable,
    collect_if_inlinable,
)
from starsift.queries.catalog import ANALYSES
from starsift.session import settings
from starsift.sources.filesystem import exists
from starsift.validation import InvalidInputError
from tests.support import (
    get_data_folder,
    collect_sorted_rows,
    get_shuffle_row_counts,
    table,
)

NO_BROADCAST = {BROADCAST_BYTES_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(name):
        ANALYSES[name](spark, get_data_folder("sf0.001")).explain()
        return capsys.readouterr().out

    return explain


def count_required_shuffles(plan):
    return len(re.findall(r"Exchange .*ENSURE_REQUIREMENTS", plan))


def get_largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    ("name", "python_steps"),
    [
        ("clean_text", 0),
        ("score_with_both", 0),
        ("lemmatize_reviews", 0),
        ("tfidf_weights", 1),
        ("assign_themes", 1),
    ],
)
def test_per_review_transforms_avoid_shuffle_and_prune_columns(
    plan_of, name, python_steps
):
    plan = plan_of(name)
    assert count_required_shuffles(plan) == 0
    assert plan.count("Python") == plan.count("ArrowEvalPython") == python_steps
    assert "ReadSchema: struct<ingest_seq:bigint,review_text:string>" in plan


def test_reviews_are_cleaned_once_and_deduplicated_before_shuffle(plan_of):
    plan = plan_of("top_themes_by_bank")
    assert plan.count("http|www") == 1
    assert re.search(
        r"Exchange hashpartitioning\(review_id.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert "percentile" not in plan


def test_median_is_not_computed_when_rating_is_unused(spark, plan_of):
    with settings(spark, NO_BROADCAST):
        plan = plan_of("top_themes_by_bank")
    assert "Join" not in plan and "starsift-table" not in plan


@pytest.mark.parametrize(
    "name",
    ["theme_scores", "theme_cooccurrence", "monthly_theme_trends", "version_sentiment"],
)
def test_themes_are_matched_once(plan_of, name):
    plan = plan_of(name)
    assert plan.count("match_themes(") == 1
    assert not re.search("CartesianProduct|NestedLoopJoin", plan)


def test_bank_filter_is_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(bank_id,\d+\)", plan_of("reviews_for_bank")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_salts_hot_key_when_too_large_to_broadcast(spark, how):
    df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    with settings(spark, {**NO_BROADCAST, **NO_COALESCING}):
        joined = join_lookup(df, lookup, ["key"], how, salt_by=["id"])
        assert collect_sorted_rows(joined) == collect_sorted_rows(
            df.join(lookup, "key", how)
        )
        assert get_largest_task_share(joined) < 0.25


def test_join_skewed_replicates_lookup_rows_only_for_hot_keys(spark):
    df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup = spark.range(9000).selectExpr("id AS key", "-id AS value")
    with settings(spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}):
        joined = join_skewed(df, lookup, ["key"], "inner", salt_by=["id"])
        assert len(joined.collect()) == 9000
    assert get_shuffle_row_counts(joined) == [9000, 8999 + 48]


@pytest.mark.parametrize(
    ("broadcast_bytes", "keys_to_join"),
    [(0, 100_000), (20_000, 1), (10**9, 100_000)],
    ids=["nothing fits", "the batch fits", "all fits"],
)
def test_anti_join_excludes_existing_keys_at_any_broadcast_threshold(
    spark, broadcast_bytes, keys_to_join
):
    batch = table(spark, {"id": "bigint"}, (5,), (-5,))
    history = spark.range(100_000)
    with settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        existing_keys = get_anti_join_keys(batch, history, "id")
    assert collect_sorted_rows(batch.join(existing_keys, "id", "left_anti")) == [(-5,)]
    assert existing_keys.count() == keys_to_join


def test_row_numbers_are_contiguous_when_hot_key_spans_partitions(spark):
    df = spark.range(6000).selectExpr("id", "if(id % 2 = 0, 17, id % 50) AS day")
    with settings(spark, NO_COALESCING):
        numbered = with_row_number(df, ["day", "id"], "number")
        assert [
            number
            for _, _, number in collect_sorted_rows(numbered, "day", "id", "number")
        ] == list(range(1, 6001))
        assert len(numbered.inputFiles()) == 8


def test_exclusive_cumsum_accumulates_across_partitions(spark):
    df = spark.range(500).selectExpr("id", "id % 7 AS weight")
    with settings(spark, NO_COALESCING):
        totals = collect_sorted_rows(
            with_exclusive_cumsum(df, ["id"], "weight", "before"), "id", "before"
        )
    assert totals == [(n, sum(i % 7 for i in range(n))) for n in range(500)]
    assert with_exclusive_cumsum(df.limit(0), ["id"], "weight", "before").count() == 0


def test_top_n_is_exact_above_window_group_limit_threshold(spark):
    df = spark.range(5000).selectExpr("id", "id % 2 AS parity")
    ranked = top_n_per_group(df, ["parity"], ["id"], 1200, "rank")
    assert collect_sorted_rows(ranked, "id", "rank") == [
        (n, n // 2 + 1) for n in range(2400)
    ]


def test_sample_has_exact_size_and_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(50_000)
    sample = collect_sorted_rows(sample_rows(df, "id", 1000, seed=42))
    assert len(set(sample)) == 1000
    assert sum(key < 25_000 for (key,) in sample) == pytest.approx(500, abs=50)
    assert (
        collect_sorted_rows(sample_rows(df.repartition(3), "id", 1000, seed=42))
        == sample
    )
    assert collect_sorted_rows(sample_rows(df, "id", 1000, seed=43)) != sample
    assert [
        sample_rows(spark.range(size), "id", 1000, seed=42).count() for size in (0, 7)
    ] == [0, 7]


@pytest.mark.parametrize("inline_rows", [0, 100])
def test_token_lookup_rejects_duplicate_keys(spark, inline_rows):
    entries = table(spark, {"word": "string", "value": "int"}, ("a", 1), ("a", 2))
    with settings(spark, {INLINE_ROWS_SETTING: inline_rows}), pytest.raises(
        InvalidInputError, match="more than once"
    ):
        TokenLookup(entries, "word", "value")


def test_large_token_lookup_is_broadcast_without_shuffle(spark):
    entries = table(
        spark,
        {"word": "string", "lemma": "string"},
        ("ran", "run"),
        ("cafés", "café"),
        ("odd", None),
    )
    token_lists = [["ran", "far", "ran"], [], None, [None, "cafés", "odd"]]
    df = table(spark, {"id": "int", "words": "array<string>"}, *enumerate(token_lists))
    with settings(spark, {INLINE_ROWS_SETTING: 2}):
        lookup = TokenLookup(entries, "word", "lemma")
    result = lookup.attach(
        lookup.attach(df, "words", "listed"), "words", "all", keep_unlisted=True
    )
    assert collect_sorted_rows(result, "id", "listed", "all") == [
        (0, ["run", None, "run"], ["run", "far", "run"]),
        (1, [], []),
        (2, None, None),
        (3, [None, "café", None], [None, "café", "odd"]),
    ]
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["tfidf_weights", "assign_themes"])
def test_large_vocabulary_or_taxonomy_avoids_join(spark, plan_of, name):
    with settings(spark, {INLINE_ROWS_SETTING: 0}):
        plan = plan_of(name)
    assert count_required_shuffles(plan) == 0 and "Join" not in plan


def test_broadcast_tagger_matches_inlined_tagger(spark):
    def run_tagger():
        return collect_sorted_rows(
            ANALYSES["train_review_tagger"](spark, get_data_folder("sf0.001"))
        )

    with settings(spark, {INLINE_ROWS_SETTING: 0}):
        broadcast_rows = run_tagger()
    assert broadcast_rows and broadcast_rows == run_tagger()


def test_table_is_not_broadcast_when_uncompressed_size_exceeds_threshold(spark):
    padded = reuse.materialize(
        spark.range(1000, numPartitions=1).selectExpr(
            "id", "repeat('x', 1000) AS value"
        )
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: 100_000}):
        assert is_broadcastable(padded) and broadcast_if_small(padded) is None


def test_rows_are_inlined_only_within_byte_limit(spark):
    def make_words(max_length):
        return spark.range(3).selectExpr(
            f"repeat('x', if(id = 0, {max_length}, 1)) AS word", "NULL AS value"
        )

    with settings(spark, {INLINE_ROWS_SETTING: 4}):
        assert [
            collect_if_inlinable(make_words(max_length)) for max_length in (1, 3000)
        ] == [make_words(1).collect(), make_words(3000).collect()]
        assert collect_if_inlinable(make_words(5000)) is None


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = reuse.materialize(spark.range(3)).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in path for path in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        reuse.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=cluster_context), "table"
        )


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped_path = reuse.create_scratch_folder(spark, "earlier")
    with reuse.scratch_scope():
        scoped_path = reuse.create_scratch_folder(spark, "scoped")
        assert exists(spark, scoped_path)
    assert (exists(spark, unscoped_path), exists(spark, scoped_path)) == (True, False)


def test_materialize_steps_deletes_intermediate_files(spark):
    intermediate_files = []

    def run_steps():
        intermediate = reuse.materialize(spark.range(10))
        intermediate_files.extend(intermediate.inputFiles())
        return intermediate.groupBy(F.col("id") < 3).count().select("count")

    assert collect_sorted_rows(reuse.materialize_steps(spark, run_steps)) == [
        (3,),
        (7,),
    ]
    assert intermediate_files and not any(
        exists(spark, path) for path in intermediate_files
    )
