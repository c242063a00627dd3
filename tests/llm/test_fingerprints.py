import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm import fingerprints
from starsift.llm.batches import chain_hashes
from starsift.llm.fingerprints import (
    containment,
    compute_entropy_histogram,
    fingerprint,
    likeness,
    compute_rarity_ranks,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    corpus,
    get_physical_plan,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    "a",
    "x" * 31,
    "x" * 32,
    "x" * 5000,
    "ab" * 900,
    "中文\N{GRINNING FACE}\0" * 40,
]


def text(seed, num_words):
    return " ".join(generate_words(seed, num_words))


def extract_byte_windows(value):
    data = (value or "").encode().ljust(32, b"\xff")
    return [data[start : start + 32] for start in range(len(data) - 31)]


def entropy(window):
    return 4000 - sum(
        round(4000 * n * math.log(n) / (32 * math.log(32)))
        for n in Counter(window).values()
    )


def brute_force_fingerprint(value, ranks):
    windows = extract_byte_windows(value)
    ranked_offsets = [
        (ranks[entropy(window)], offset) for offset, window in enumerate(windows)
    ]
    popularity = Counter(
        min(ranked_offsets[max(start, 0) : start + 32])[1]
        for start in range(-31, len(windows))
    )
    features = list(
        dict.fromkeys(
            windows[offset] for offset in sorted(popularity) if popularity[offset] >= 8
        )
    )
    bits = np.zeros((math.ceil(len(features) / 160), 2048), bool)
    for feature_index, feature in enumerate(features):
        feature_hash = np.zeros(1, np.uint64)
        for byte_offset in range(0, 32, 8):
            feature_hash = chain_hashes(
                feature_hash ^ np.frombuffer(feature, "<u8", 1, byte_offset),
                np.uint64(byte_offset),
            )
        bits[
            feature_index // 160,
            [int(feature_hash[0]) >> shift & 2047 for shift in range(0, 55, 11)],
        ] = True
    return np.packbits(bits).tobytes()


@pytest.fixture(scope="module")
def ranks(spark):
    return compute_rarity_ranks(
        compute_entropy_histogram(
            corpus(spark, [(seed, text(seed, 500)) for seed in range(50)])
        )
    )


@pytest.fixture
def compare(spark, ranks):
    """Return a function that computes each text pair's similarity and the containment of the first text in the second."""

    def compare_pairs(*pairs):
        left_texts, right_texts = (
            pa.array(side, pa.string()) for side in zip(*pairs, strict=True)
        )
        pairs_df = spark.createDataFrame(
            pa.table({"pair": range(len(pairs)), "a": left_texts, "b": right_texts})
        )
        fingerprints_df = pairs_df.withColumns(
            {name: fingerprint(name, ranks) for name in "ab"}
        )
        rows = collect_sorted_rows(
            fingerprints_df,
            "pair",
            likeness("a", "b"),
            likeness("b", "a"),
            containment("a", "b"),
        )
        assert [row[1] for row in rows] == pytest.approx([row[2] for row in rows])
        return [row[1] for row in rows], [row[3] for row in rows]

    return compare_pairs


def test_histogram_and_fingerprints_match_brute_force(spark):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                text(1, 25_000),
                *(text(seed, 7 * seed) for seed in range(30)),
                text(9, 63),
            ]
        )
    )
    docs = corpus(spark, rows)
    counts = Counter(
        entropy(window) for _, value in rows for window in extract_byte_windows(value)
    )
    assert dict(collect_sorted_rows(compute_entropy_histogram(docs))) == counts
    ranks = compute_rarity_ranks(compute_entropy_histogram(docs))
    high_entropy_levels = sorted(
        (level for level in counts if level >= fingerprints.WEAK_ENTROPY_THRESHOLD),
        key=ranks.__getitem__,
    )
    assert [counts[level] for level in high_entropy_levels] == sorted(
        counts[level] for level in high_entropy_levels
    )
    assert ranks[entropy(b"x" * 32)] > ranks[high_entropy_levels[-1]]
    actual = collect_sorted_rows(
        fingerprints.with_fingerprints(docs, ranks), "doc_id", "fingerprint"
    )
    assert actual == [
        (doc_id, brute_force_fingerprint(value, ranks)) for doc_id, value in rows
    ]


def test_similarity_is_one_for_identical_texts_and_near_zero_for_unrelated_texts(
    compare,
):
    long_text = text(0, 400_000)
    similarities, containments = compare(
        (None, ""),
        *((value, value) for value in [*EDGE_CASE_TEXTS, text(1, 300), long_text]),
    )
    assert set(similarities) == set(containments) == {1.0}
    unrelated_pairs = [
        (text(seed, 20 * seed), text(1000 + seed, 3000 - 20 * seed))
        for seed in range(1, 150)
    ]
    similarities, _ = compare(
        ("", "a"), ("a", "b"), (long_text, text(1, 400_000)), *unrelated_pairs
    )
    assert (
        similarities[:2] == [0, 0]
        and min(similarities) == 0
        and max(similarities) < 0.06
        and np.mean(similarities) < 0.002
    )


@pytest.mark.parametrize("words", [400, 6000])
def test_similarity_approximates_fraction_of_shared_text(compare, words):
    original = generate_words(1, words)
    fractions = [0.25, 0.5, 0.75, 0.95]
    edited_versions = [
        original[: int(fraction * words)]
        + generate_words(2, words - int(fraction * words))
        for fraction in fractions
    ]
    similarities, _ = compare(
        *((" ".join(original), " ".join(version)) for version in edited_versions)
    )
    assert similarities == pytest.approx(fractions, abs=0.08)


def test_detects_reordered_and_quoted_passages(compare):
    first, second, third = (text(seed, 1500) for seed in range(3))
    full_text = f"{first} {second} {third}"
    (reordered_similarity, quoted_similarity), (_, quoted_containment) = compare(
        (f"{third} {first} {second}", full_text), (second, full_text)
    )
    assert reordered_similarity > 0.85 and quoted_containment > 0.85
    assert quoted_similarity == pytest.approx(0.5, abs=0.1)


def test_containment_in_long_text_is_high_for_excerpts_and_low_for_unrelated_passages(
    ranks,
):
    def mean_containment(passages):
        overlaps = (
            fingerprints._count_overlapping_bits(passage, full_fingerprint)
            for passage in compute_fingerprints(passages)
        )
        return np.mean([shared[0] / sizes[0] for shared, sizes in overlaps])

    def compute_fingerprints(texts):
        features = fingerprints._EntropyWindows(pa.array(texts)).features(
            np.append(ranks, len(ranks))
        )
        return fingerprints._build_bloom_filter_chains(*features).to_pylist()

    words = generate_words(0, 1_000_000)
    (full_fingerprint,) = compute_fingerprints([" ".join(words)])
    assert mean_containment([text(seed, 15) for seed in range(1, 1000)]) < 0.01
    assert (
        mean_containment(
            [
                " ".join(words[start : start + 100])
                for start in range(0, len(words), 5000)
            ]
        )
        > 0.85
    )


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, ranks):
    docs = with_conflicting_columns(
        corpus(spark, [(1, "same"), (1, "same"), (None, "same")]), "fingerprint"
    )
    fingerprints_df = fingerprints.with_fingerprints(docs, ranks)
    assert_conflicting_columns_preserved(fingerprints_df)
    assert collect_sorted_rows(
        fingerprints_df.groupBy("fingerprint").count(), "count"
    ) == [(3,)]
    assert "Exchange" not in get_physical_plan(fingerprints_df)
    null_fingerprint_df = fingerprints_df.selectExpr(
        "fingerprint", "binary(NULL) AS other"
    )
    assert set(
        collect_sorted_rows(
            null_fingerprint_df,
            likeness("fingerprint", "other"),
            containment("other", "other"),
        )
    ) == {(None, None)}

    empty_df = corpus(spark, [])
    entropy_only_ranks = compute_rarity_ranks(compute_entropy_histogram(empty_df))
    assert entropy_only_ranks.tolist() == list(range(fingerprints.MAX_ENTROPY, -1, -1))
    assert fingerprints.with_fingerprints(empty_df, entropy_only_ranks).isEmpty()
