import math
import operator

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm.top_k_search import ImpactIndex, top_k_search
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows


def embeddings(spark, rows):
    ids, vectors = zip(*rows, strict=True) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns))


def brute_force_top_k(query, vectors, k, exclude_id=None):
    scored = (
        (-sum(map(operator.mul, query, vector)), vec_id)
        for vec_id, vector in vectors
        if vec_id != exclude_id
    )
    return [(vec_id, -score) for score, vec_id in sorted(scored)[:k]]


@pytest.mark.parametrize(
    ("largest", "density"), [(1000, 1), (1000, 0.1), (2, 1), (2**28, 1)]
)
def test_index_search_matches_brute_force(largest, density):
    rng = np.random.default_rng(largest)
    vectors = rng.integers(-largest, largest, (700, 16)) * (
        rng.random((700, 16)) < density
    )
    vectors[:230], vectors[-1] = vectors[0], 0
    ids = rng.permutation(700)
    index = ImpactIndex(ids, vectors)
    rows = list(zip(ids.tolist(), vectors.tolist(), strict=True))
    for query_id, query in rows[:1] + rows[-25:]:
        actual = zip(
            *(array.tolist() for array in index.search(np.array(query), 10, query_id)),
            strict=True,
        )
        assert list(actual) == brute_force_top_k(query, rows, 10, query_id)


def test_score_bounds_terminate_search_early():
    vectors = np.floor(
        128 * np.random.default_rng(0).standard_normal((8000, 64))
    ).astype(np.int64)
    candidates, postings_scanned = ImpactIndex(
        np.arange(8000), vectors
    ).possible_members(vectors[0], 10, np.arange(1, 8000))
    assert len(candidates) <= 500 and postings_scanned < 0.9 * vectors.size


def test_score_threshold_from_other_shards_reduces_postings_scanned():
    vectors = np.floor(
        128 * np.random.default_rng(0).standard_normal((8000, 64))
    ).astype(np.int64)
    index = ImpactIndex(np.arange(8000), vectors)
    search_args = (vectors[0], 10, np.arange(1, 8000))
    score_threshold = (vectors[1:] @ vectors[0]).max()
    candidates, postings_scanned = index.possible_members(*search_args, score_threshold)
    assert (
        score_threshold in vectors[candidates] @ vectors[0]
        and postings_scanned < index.possible_members(*search_args)[1]
    )


@pytest.mark.parametrize(
    "shard_rows", [200, 30], ids=["blocks of queries", "waves of shards"]
)
def test_sharded_search_with_query_blocks_matches_brute_force(spark, shard_rows):
    vectors = np.random.default_rng(1).normal(0, 0.2, (600, 8))
    vectors[::3] = vectors[0]
    vectors_df = embeddings(spark, list(enumerate(vectors.tolist())))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = top_k_search(
        queries_df,
        vectors_df,
        exclude_own_id=True,
        shard_rows=shard_rows,
        block_rows=12,
    )
    quantized_rows = list(enumerate(np.floor(1024 * vectors).astype(int).tolist()))
    assert collect_sorted_rows(result_df) == [
        (query_id, rank, *hit)
        for query_id, query in quantized_rows[::20]
        for rank, hit in enumerate(
            brute_force_top_k(query, quantized_rows, 10, query_id), 1
        )
    ]


def test_handles_invalid_duplicate_and_variable_length_vectors(spark):
    invalid_rows = [
        (10, None),
        (11, [1.0, None]),
        (12, [math.nan]),
        (13, [-math.inf]),
        (None, [9.0, 9.0]),
    ]
    rows = [
        (1, [1.0, -0.25]),
        (2, [2.0]),
        (2, [2.0]),
        (2, [7.0]),
        (3, []),
        (4, [-1.0, 0.0, 5.0]),
        *invalid_rows,
    ]
    vectors_df = with_conflicting_columns(
        embeddings(spark, rows), "score", "shard", "vector"
    )
    result_df = top_k_search(
        vectors_df.filter("vec_id NOT IN (2, 4)"), vectors_df, scale=2
    )
    assert collect_sorted_rows(result_df) == [
        *[(1, 1, 2, 8), (1, 2, 1, 5), (1, 3, 3, 0), (1, 4, 4, -4)],
        *[(3, 1, 1, 0), (3, 2, 2, 0), (3, 3, 3, 0), (3, 4, 4, 0)],
    ]


def test_scores_large_finite_vectors_exactly_and_raises_on_overflow(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [3e6, 0.0]),
        (3, [0.5, 1e308]),
        (4, [-1e30, 0.0]),
        (5, [0.25, -1.0]),
    ]
    vectors_df = embeddings(spark, rows)
    result_df = top_k_search(
        vectors_df.filter("vec_id <= 2"), vectors_df, k=3, exclude_own_id=True
    )
    assert collect_sorted_rows(result_df) == [
        *[(1, 1, 2, 3_000_000 * 2**20), (1, 2, 3, 2**19), (1, 3, 5, 2**18)],
        *[
            (2, 1, 1, 3_000_000 * 2**20),
            (2, 2, 3, 3_000_000 * 2**19),
            (2, 3, 5, 3_000_000 * 2**18),
        ],
    ]
    cancellation_inputs = embeddings(spark, [(6, [1e30, 1e30, 1.0])]), embeddings(
        spark, [(7, [1e30, -1e30, 3.0])]
    )
    assert collect_sorted_rows(top_k_search(*cancellation_inputs)) == [
        (6, 1, 7, 3 * 2**20)
    ]
    with pytest.raises(
        Exception, match="the score of 4 for the query 1 exceeds 64 bits"
    ):
        top_k_search(vectors_df.filter("vec_id = 1"), vectors_df).collect()


def test_empty_tables_return_no_rows(spark):
    non_empty_df = embeddings(spark, [(1, [1.0])])
    empty_df = embeddings(spark, [])
    assert (
        top_k_search(non_empty_df, empty_df).collect()
        == top_k_search(empty_df, non_empty_df).collect()
        == []
    )
