import itertools
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starsift.llm import queries
from starsift.llm.sharding import (
    assign_shards,
    hilbert_index,
    shard_bounds,
    write_shards,
)
from starsift.session import settings
from tests.llm.support import (
    LARGE_INPUT_SETTINGS,
    assert_conflicting_columns_preserved,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import get_data_folder, collect_sorted_rows, table


def assert_balanced_contiguous_shards(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    curve_indices = [
        row["curve_index"]
        for row in sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    ]
    assert curve_indices == sorted(curve_indices)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 1)])
def test_hilbert_index_is_bijective_and_consecutive_cells_are_adjacent(
    spark, dimensions, bits
):
    column_names = [f"x{axis}" for axis in range(dimensions)]
    grid_df = table(
        spark,
        dict.fromkeys(column_names, "int"),
        *itertools.product(range(2**bits), repeat=dimensions),
    )
    curve_points = collect_sorted_rows(
        grid_df.select(
            hilbert_index([F.col(name) for name in column_names], bits), *column_names
        )
    )
    assert [point[0] for point in curve_points] == list(range(2 ** (bits * dimensions)))
    for point, next_point in itertools.pairwise(curve_points):
        assert (
            sum(abs(a - b) for a, b in zip(point[1:], next_point[1:], strict=True)) == 1
        )


def build_hilbert_curve(order):
    """Return the cells of a 2D grid in Hilbert order, built from four subcurves with the first and last reflected."""
    if not order:
        return [(0, 0)]
    subcurve = build_hilbert_curve(order - 1)
    half = 2 ** (order - 1)
    return [
        *((y, x) for x, y in subcurve),
        *((x, y + half) for x, y in subcurve),
        *((x + half, y + half) for x, y in subcurve),
        *((2 * half - 1 - y, half - 1 - x) for x, y in subcurve),
    ]


def test_shard_assignment_matches_brute_force_on_random_rows(spark):
    rng = random.Random(0)
    num_shards = 7
    num_rows = 500
    sources = [None, "hot", "hot", "hot", *"abcdeé"]
    rows = [
        (doc_id, rng.choice(sources), int(rng.paretovariate(0.5)))
        for doc_id in range(num_rows)
    ]

    def compute_quantile_bin(row, column):
        row_value = row[column]
        values = [other[column] for other in rows]
        if row_value is None:
            return 0
        return int(
            (
                sum(value is None or value < row_value for value in values)
                + values.count(row_value) / 2
            )
            * 16
            // num_rows
        )

    curve = build_hilbert_curve(4)
    sorted_rows = sorted(
        (
            curve.index((compute_quantile_bin(row, 1), compute_quantile_bin(row, 2))),
            row[0],
        )
        for row in rows
    )
    shard_groups = itertools.groupby(
        enumerate(sorted_rows),
        lambda indexed_row: indexed_row[0] * num_shards // num_rows,
    )
    expected = [
        (shard, slot, *row)
        for shard, group in shard_groups
        for slot, (_, row) in enumerate(group)
    ]
    docs = table(
        spark, {"doc_id": "bigint", "source": "string", "size": "bigint"}, *rows
    )
    sharded_df = assign_shards(docs, ["source", "size"], num_shards, bits=4)
    assert (
        collect_sorted_rows(sharded_df, "shard", "slot", "curve_index", "doc_id")
        == expected
    )


def test_shards_are_clustered_on_every_dimension_despite_skew(spark, tmp_path):
    docs = spark.range(1024).selectExpr(
        "id AS doc_id", "exp(id % 32) AS size", "lpad(id div 32, 2, '0') AS source"
    )
    with settings(spark, LARGE_INPUT_SETTINGS):
        sharded_df = assign_shards(docs, ["size", "source"], 16)
    bounds = shard_bounds(sharded_df, ["size", "source"]).collect()
    assert (
        sum(shard.lowest.source <= "13" <= shard.highest.source for shard in bounds)
        == 4
    )
    assert (
        sum(shard.lowest["size"] <= 100 <= shard.highest["size"] for shard in bounds)
        == 4
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(
        written_df, "doc_id", "shard", "slot"
    ) == collect_sorted_rows(sharded_df, "doc_id", "shard", "slot")


def test_handles_nulls_ties_duplicate_rows_and_conflicting_columns(spark):
    rows = [(n, "hot", 1.0, None) for n in range(30)] + [
        (7, "hot", 1.0, None),
        (None, None, None, None),
    ]
    rows += [(40, "x" * 100_000, float("nan"), None), (41, "", float("-inf"), None)]
    docs = table(
        spark,
        {"doc_id": "bigint", "source": "string", "score": "double", "day": "date"},
        *rows,
    )
    with settings(spark, LARGE_INPUT_SETTINGS):
        sharded_df = assign_shards(
            with_conflicting_columns(docs, "shard", "_slice"),
            ["source", "score", "day"],
            5,
        )
    sharded_rows = sharded_df.collect()
    assert_balanced_contiguous_shards(sharded_rows, 5)
    assert [
        (row["shard"], row["slot"]) for row in sharded_rows if row["doc_id"] is None
    ] == [(0, 0)]
    assert_conflicting_columns_preserved(sharded_df)


@pytest.mark.parametrize("count", [0, 3])
def test_allows_more_shards_than_rows(spark, count):
    sharded_rows = assign_shards(
        spark.range(count).selectExpr("id AS doc_id"), ["doc_id"], 24
    ).collect()
    assert len(sharded_rows) == count
    assert_balanced_contiguous_shards(sharded_rows, 24)


def test_rejects_index_wider_than_63_bits(spark):
    with pytest.raises(ValueError, match="bits"):
        assign_shards(
            spark.range(1).selectExpr("id AS doc_id"), ["doc_id"] * 4, 2, bits=16
        )


def test_all_stored_documents_are_sharded(spark):
    sharded_rows = queries.hilbert_shards(spark, get_data_folder("sf0.01")).collect()
    assert_balanced_contiguous_shards(sharded_rows, 24)
    texts = {
        doc["doc_id"]: (doc["text"] or "").encode()
        for doc in stored_rows("sf0.01", "documents")
    }
    expected = {
        doc_id: (len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: (row["size"], row.text_crc32, row.law, row.grown_shard)
        for row in sharded_rows
    } == expected
