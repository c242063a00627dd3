import random

import numpy as np
import pytest
import xxhash

from starsift.llm import queries
from starsift.llm.components import connected_components
from starsift.llm.simhash import (
    drop_near_duplicates,
    fingerprints,
    group_fingerprints,
    find_near_duplicate_groups,
)
from starsift.session import settings
from tests.llm.support import (
    LARGE_INPUT_SETTINGS,
    assert_conflicting_columns_preserved,
    corpus,
    generate_words,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import get_data_folder, collect_sorted_rows, table


def compute_reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_connected_components(fingerprints_by_id, max_distance):
    """Connect all pairs within the Hamming distance limit, then propagate the minimum ID until convergence."""
    values = np.array(list(fingerprints_by_id.values()), np.uint64)
    labels = np.array(list(fingerprints_by_id))
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = min_labels
    return dict(zip(fingerprints_by_id, labels.tolist(), strict=True))


def test_fingerprints_match_reference_simhash(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "two\tWORDS",
        "a b c d",
        "É é\xa0x\x1cy z",
        "to be " * 9,
    ]
    texts.append(" ".join(generate_words(0, 70_000)))
    actual = collect_sorted_rows(fingerprints(corpus(spark, list(enumerate(texts)))))
    assert [value % 2**64 for _, value in actual] == [
        compute_reference_simhash(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("max_distance", "plans"),
    [(0, {}), (2, LARGE_INPUT_SETTINGS), (3, {})],
    ids=["0", "2", "3"],
)
def test_ring_filter_has_no_false_negatives_in_skewed_buckets(
    spark, max_distance, plans
):
    rng = random.Random(max_distance)
    values = []
    for cluster_size, bit_positions in [
        (500, range(64)),
        (300, range(50, 64)),
        *[(3, range(64))] * 150,
    ]:
        center = rng.getrandbits(64)
        bit_flips = (
            rng.sample(bit_positions, rng.randint(0, 5)) for _ in range(cluster_size)
        )
        values += [
            center ^ sum(1 << bit for bit in flipped_bits) for flipped_bits in bit_flips
        ]
    fingerprints_by_id = dict(
        zip(rng.sample(range(10**6), len(values)), values, strict=True)
    )
    signed_rows = [
        (doc_id, value - (value >> 63 << 64))
        for doc_id, value in fingerprints_by_id.items()
    ]
    fingerprints_df = table(
        spark, {"doc_id": "bigint", "fingerprint": "bigint"}, *signed_rows
    )
    with settings(spark, plans):
        actual = collect_sorted_rows(
            group_fingerprints(fingerprints_df, max_distance, bucket_rows=32),
            "doc_id",
            "component_id",
        )
    assert dict(actual) == brute_force_connected_components(
        fingerprints_by_id, max_distance
    )


def test_long_chain_across_partitions_forms_one_component(spark):
    edges_df = spark.range(400).selectExpr(
        "(id * 173) % 401 AS node", "((id + 1) * 173) % 401 AS target"
    )
    assert collect_sorted_rows(connected_components(edges_df.repartition(4))) == [
        (node, 0) for node in range(1, 401)
    ]


def test_deduplicates_edges_across_partitions(spark):
    assert collect_sorted_rows(
        connected_components(
            spark.range(0, 3, 1, 3).selectExpr("2L AS node", "1L AS target")
        )
    ) == [(2, 1)]


def test_keeps_one_document_per_near_duplicate_group(spark):
    words = generate_words(0, 5000)
    text = " ".join(words)
    edited_text = " ".join(words[:-1])
    unrelated_text = " ".join(generate_words(1, 50))
    rows = [
        (1, text),
        (1, text),
        (2, text.upper()),
        (3, edited_text),
        (4, unrelated_text),
        (5, None),
        (6, ""),
        (None, text),
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(corpus(spark, rows), "fingerprint", "component_id")
    )
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (1,),
        (1,),
        (4,),
        (5,),
        (None,),
    ]
    assert_conflicting_columns_preserved(deduped_df)


def test_empty_corpus_returns_no_groups(spark):
    assert (
        collect_sorted_rows(
            find_near_duplicate_groups(corpus(spark, [])),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == []
    )


def test_grouping_matches_brute_force_on_stored_documents(spark):
    fingerprints_by_id = {
        doc["doc_id"]: compute_reference_simhash(doc["text"])
        for doc in stored_rows("sf0.001", "documents")
    }
    expected = [
        (doc_id, f"{fingerprints_by_id[doc_id]:016x}", component_id)
        for doc_id, component_id in sorted(
            brute_force_connected_components(fingerprints_by_id, 2).items()
        )
    ]
    assert (
        collect_sorted_rows(
            queries.near_duplicate_components(spark, get_data_folder("sf0.001"))
        )
        == expected
    )
