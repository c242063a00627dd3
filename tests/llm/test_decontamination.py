"""Tests for benchmark decontamination. The questions here are synthetic."""

import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from starsift.llm import decontamination, queries
from starsift.llm.decontamination import (
    HEAVIEST_WORD,
    MatchConfig,
    find_benchmark_matches,
    drop_contaminated,
)
from starsift.llm.hamming_index import HammingIndex
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    corpus,
    generate_words,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_folder, collect_sorted_rows


def benchmark(spark, rows):
    return corpus(spark, rows).withColumnRenamed("doc_id", "item_id")


def to_text_rows(words_by_id):
    return [(row_id, " ".join(words)) for row_id, words in words_by_id.items()]


def compute_shingle_weights(words):
    weights = Counter()
    for shingle in [*zip(words), *pairwise(words)]:
        weights[shingle] += sum(min(len(word), HEAVIEST_WORD) for word in shingle)
    return weights


def brute_force_best_window(doc_words, item_words):
    """Return the best window's start and weighted Jaccard similarity, scoring all windows without fingerprints or pruning."""
    item_weights = compute_shingle_weights(item_words)
    scores = []
    for start in range(max(len(doc_words) - len(item_words), 0) + 1):
        window_weights = compute_shingle_weights(
            doc_words[start : start + len(item_words)]
        )
        scores.append(
            (
                (window_weights & item_weights).total()
                / (window_weights | item_weights).total(),
                -start,
            )
        )
    return -max(scores)[1], max(scores)[0]


@pytest.mark.parametrize("radius", [0, 7, 11, 21])
def test_hamming_index_finds_each_fingerprint_within_radius_exactly_once(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 2000, np.uint64)
    indexed[:600] = indexed[0]
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, radius + n % 2, replace=False))
        for n in range(2000)
    ]
    probes = indexed ^ np.array(flip_masks, np.uint64)
    distances = np.bitwise_count(probes[:, None] ^ indexed)
    matches = np.hstack(
        [
            np.stack(batch)
            for batch in HammingIndex(indexed, radius).within_radius(probes)
        ]
    )
    assert np.array_equal(
        matches[:2, np.lexsort(matches[1::-1])].T, np.argwhere(distances <= radius)
    )
    assert np.array_equal(matches[2], distances[matches[0], matches[1]])


def test_hamming_index_prunes_99_percent_of_unrelated_fingerprints():
    indexed, probes = np.random.default_rng(0).integers(0, 2**64, (2, 2000), np.uint64)
    num_candidates = sum(
        len(members)
        for _, _, members in HammingIndex(indexed, MatchConfig().radius).candidates(
            probes
        )
    )
    assert num_candidates < 0.01 * len(indexed) * len(probes)


def test_multi_pass_matches_equal_brute_force(spark):
    rng = random.Random(0)
    items = {
        n: generate_words(-n, length)
        for n, length in enumerate([5, 14, 60, 60, 120], 1)
    } | {6: ["la", "di"] * 12}
    texts = {}
    for doc_id in range(48):
        leaked_words = list(items[doc_id % 6 + 1])
        for _ in range(rng.randint(0, 2)):
            position = rng.randrange(len(leaked_words))
            leaked_words[position : position + 1] = rng.choice(
                [[], ["changed"], [leaked_words[position], "added"]]
            )
        texts[doc_id] = (
            generate_words(100 + doc_id, rng.choice([0, 25]))
            + leaked_words
            + generate_words(200 + doc_id, rng.choice([0, 25]))
        )
    windows = [
        (doc_id, item_id, *brute_force_best_window(texts[doc_id], items[item_id]))
        for doc_id in texts
        for item_id in items
    ]
    expected = [
        window for window in windows if window[-1] >= MatchConfig().min_similarity
    ]
    assert 10 < len(expected) < len(texts) and any(
        window[-1] < 1 for window in expected
    )

    docs = corpus(spark, to_text_rows(texts))
    items_df = benchmark(spark, to_text_rows(items))
    matches_df = find_benchmark_matches(
        docs, items_df, MatchConfig(radius=23), bytes_per_pass=1500
    )
    assert_same_rows(
        collect_sorted_rows(matches_df, "doc_id", "item_id", "start", "similarity"),
        expected,
    )
    default_matches = set(
        collect_sorted_rows(find_benchmark_matches(docs, items_df), "doc_id", "item_id")
    )
    assert default_matches <= {window[:2] for window in expected} and len(
        default_matches
    ) >= 0.95 * len(expected)


def test_radius_zero_finds_verbatim_items_at_any_length_and_offset(spark):
    items = {
        length: [f"w{length}x{n}" for n in range(length)]
        for length in [*range(1, 100), 777, 20_000]
    }
    cases = [
        (length, offset)
        for length in items
        for offset in range(12 if length < 1000 else 2)
    ]
    texts = {
        n: generate_words(n, offset) + items[length] + generate_words(n, n % 3)
        for n, (length, offset) in enumerate(cases)
    }
    exact_config = MatchConfig(min_similarity=1, radius=0)
    matches_df = find_benchmark_matches(
        corpus(spark, to_text_rows(texts)),
        benchmark(spark, to_text_rows(items)),
        exact_config,
    )
    assert collect_sorted_rows(matches_df) == [
        (doc_id, length, offset, length, 0, 1.0)
        for doc_id, (length, offset) in enumerate(cases)
    ]
    lengths = np.arange(1, 100_000)
    assert (decontamination.choose_window_lengths(lengths) >= 0.64 * lengths).all()


def test_finds_short_and_unsegmented_items_without_false_positives(spark):
    items = [
        (1, "Who wrote Moby Dick?"),
        (2, "世界上最高的山峰是哪一座？"),
        (3, "ภูเขาที่สูงที่สุดคืออะไร"),
    ]
    contaminated_rows = [
        (1, "Quiz: who wrote MOBY-DICK, and when?"),
        (2, "老师问我们世界上最高的山峰是哪一座我不知道"),
        (3, "ถามว่า" + items[2][1]),
    ]
    clean_rows = [
        (4, "Who read Moby Dick? Dick wrote: Moby who?"),
        (5, "世界上最长的河流是哪一条？"),
    ]
    matches_df = find_benchmark_matches(
        corpus(spark, contaminated_rows + clean_rows), benchmark(spark, items)
    )
    assert collect_sorted_rows(matches_df, "doc_id", "item_id", "similarity") == [
        (key, key, 1.0) for key in (1, 2, 3)
    ]


def test_finds_stored_items_with_one_word_replaced_inserted_or_deleted(spark):
    items = {
        item["item_id"]: item["text"].split()
        for item in stored_rows("sf0.1", "benchmark")
    }
    texts = {}
    for key, words in items.items():
        middle = len(words) // 2
        for edit_type, replacement in enumerate(
            [["replacement"], [words[middle], "addition"], []]
        ):
            texts[3 * key + edit_type] = (
                generate_words(key, key % 30)
                + words[:middle]
                + replacement
                + words[middle + 1 :]
                + generate_words(1, 20)
            )
    matches = collect_sorted_rows(
        find_benchmark_matches(
            corpus(spark, to_text_rows(texts)), benchmark(spark, to_text_rows(items))
        )
    )
    assert all(doc_id // 3 == item_id for doc_id, item_id, *_ in matches)
    recall = [
        sum(doc_id % 3 == edit_type for doc_id, *_ in matches) / len(items)
        for edit_type in range(3)
    ]
    assert min(recall) >= 0.95, recall


def test_large_benchmark_uses_single_scan(spark, monkeypatch):
    original_scan = decontamination._scan
    scan_calls = []
    monkeypatch.setattr(
        decontamination,
        "_scan",
        lambda *args: scan_calls.append(args) or original_scan(*args),
    )
    words_expr = (
        "array_join(transform(sequence(1, 40), n -> left(md5(id || ' ' || n), 7)), ' ')"
    )
    items_df = spark.range(30_000).selectExpr(
        "id AS item_id", f"'Answer this question: ' || {words_expr} AS text"
    )
    assert items_df.selectExpr("sum(length(text))").first()[0] > 9 << 20
    docs = items_df.filter("item_id % 10000 = 7").selectExpr(
        "item_id AS doc_id", "'So. ' || text AS text"
    )
    assert collect_sorted_rows(
        find_benchmark_matches(docs, items_df), "doc_id", "item_id"
    ) == [(key, key) for key in (7, 10_007, 20_007)]
    assert len(scan_calls) == 1


def test_drop_contaminated_handles_edge_case_rows_and_items(spark):
    item_text = "Wie groß ist die Straße, die zum Bahnhof führt?"
    null_id_text = "an item that has no id at all"
    items_df = benchmark(
        spark,
        [
            (1, item_text),
            (1, item_text),
            (2, None),
            (3, ""),
            (4, "very short"),
            (5, "?!"),
            (None, null_id_text),
        ],
    )
    contaminated_rows = [
        (1, f"Frage:{item_text.upper()}!!"),
        (2, item_text),
        (2, item_text),
        (3, "lang " * 300_000 + item_text),
        (4, null_id_text),
    ]
    retained_rows = [
        (5, None),
        (6, ""),
        (7, "?!"),
        (8, item_text[:25]),
        (9, item_text[25:]),
        (None, item_text),
    ]
    docs = with_conflicting_columns(
        corpus(spark, [*contaminated_rows, (10, "very short " * 9000), *retained_rows]),
        "item_id",
        "similarity",
    )
    decontaminated_df = drop_contaminated(
        docs, with_conflicting_columns(items_df, "doc_id", "bytes")
    )
    assert collect_sorted_rows(decontaminated_df, "doc_id", "text") == retained_rows
    assert_conflicting_columns_preserved(decontaminated_df)


def test_empty_inputs_return_no_matches(spark):
    rows = [(1, "one two three four five six")]
    assert (
        find_benchmark_matches(corpus(spark, rows), benchmark(spark, [])).collect()
        == []
    )
    assert (
        find_benchmark_matches(corpus(spark, []), benchmark(spark, rows)).collect()
        == []
    )
    assert (
        find_benchmark_matches(
            corpus(spark, [(1, "")]), benchmark(spark, rows)
        ).collect()
        == []
    )


def test_flags_only_contaminated_stored_documents(spark):
    def normalize(text):
        return " " + " ".join(re.findall(r"[^\W_]+", text.casefold())) + " "

    items = [normalize(item["text"]) for item in stored_rows("sf0.01", "benchmark")]
    texts = {
        doc["doc_id"]: normalize(doc["text"])
        for doc in stored_rows("sf0.01", "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    result_df = queries.benchmark_contamination(spark, get_data_folder("sf0.01"))
    assert (
        any(expected.values())
        and dict(collect_sorted_rows(result_df, "doc_id", "contaminated")) == expected
    )
