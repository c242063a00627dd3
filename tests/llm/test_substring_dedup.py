import random

import pytest

from starsift.llm import substring_dedup
from starsift.llm.documents import select_keyed_texts
from starsift.llm.substring_dedup import remove_repeated_spans, find_repeated_spans
from starsift.session import settings
from tests.llm.support import (
    LARGE_INPUT_SETTINGS,
    assert_conflicting_columns_preserved,
    corpus,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def find_repeated_positions(texts, window):
    """Return the (doc_id, position) pairs covered by a word window that also occurs in an earlier document."""
    seen_ngrams, covered_positions = set(), set()
    for doc_id, words in sorted(texts.items()):
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        repeated_starts = (
            start for start, ngram in enumerate(ngrams) if ngram in seen_ngrams
        )
        covered_positions |= {
            (doc_id, start + offset)
            for start in repeated_starts
            for offset in range(window)
        }
        seen_ngrams.update(ngrams)
    return covered_positions


def generate_overlapping_texts(vocabulary_size):
    """Splice texts together with edits and periodic runs, so the n-gram graph has branches, merges and cycles."""
    rng = random.Random(vocabulary_size)
    texts = [generate_words(seed, 200, vocabulary_size) for seed in range(4)] + [
        ["la"] * 170,
        ["la", "di", "da"] * 60,
    ]
    for _ in range(120):
        spliced = []
        for source in rng.choices(texts, k=rng.randint(1, 3)):
            start = rng.choice([0, rng.randrange(len(source))])
            spliced += source[start : start + rng.randint(1, 250)] + [
                "edit"
            ] * rng.randint(0, 1)
        texts.append(spliced)
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(("window", "vocabulary"), [(50, 1000), (7, 3), (2, 40)])
def test_spans_match_brute_force_and_source_text(spark, window, vocabulary):
    texts = generate_overlapping_texts(vocabulary)
    docs = corpus(spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()])
    with settings(spark, LARGE_INPUT_SETTINGS):
        spans = find_repeated_spans(docs, window).collect()
    covered_positions = {
        (span.doc_id, span.start + offset)
        for span in spans
        for offset in range(span.n_words)
    }
    assert covered_positions == find_repeated_positions(texts, window)
    for span in spans:
        assert span.source_doc_id < span.doc_id and span.n_words >= window
        source_words = texts[span.source_doc_id][span.source_start :]
        assert (
            texts[span.doc_id][span.start :][: span.n_words]
            == source_words[: span.n_words]
        )


def test_long_shared_passage_compacts_to_one_span(spark):
    passage = generate_words(0, 700)
    rows = [
        (1, " ".join(generate_words(1, 30) + passage + generate_words(2, 80))),
        (2, " ".join(generate_words(3, 5) + passage + generate_words(4, 9))),
    ]
    spans_df = find_repeated_spans(corpus(spark, rows))
    assert collect_sorted_rows(
        spans_df, "doc_id", "start", "n_words", "source_doc_id", "source_start"
    ) == [(2, 5, 700, 1, 30)]


def test_verification_rejects_occurrence_that_differs_from_source(spark):
    texts_df = select_keyed_texts(
        corpus(spark, [(1, "a b c"), (2, "a  b c"), (3, "a b d")])
    )
    source_expr = "struct(1L AS doc_id, hash('a b c') AS version, 0 AS start) AS source"
    occurrences_df = texts_df.selectExpr(
        "doc_id", "version", "0 AS start", "3 AS n_words", source_expr, "3L AS count"
    )
    assert collect_sorted_rows(
        substring_dedup._verify_occurrences(occurrences_df, texts_df), "doc_id"
    ) == [(2,)]


def test_handles_edge_case_rows_and_window_size_boundary(spark):
    words = generate_words(0, 50)
    long_text = " ".join(generate_words(1, 200_000))
    passage = " ".join(words)
    short_passage = " ".join(words[:49])
    self_repeating_text = " ".join(generate_words(2, 60) * 2)
    rows = [
        (1, passage),
        (1, passage),
        (2, " in\n" + "\t\r".join(words) + "  out \n"),
        (3, short_passage),
        (4, None),
        (5, ""),
    ]
    rows += [
        (6, passage.upper()),
        (7, self_repeating_text),
        (7, f"{self_repeating_text} {passage}"),
        (8, long_text),
        (9, f"{long_text} end"),
        (None, passage),
    ]
    deduped_df = remove_repeated_spans(
        with_conflicting_columns(corpus(spark, rows), "n_removed")
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "n_removed") == [
        (1, passage, 0),
        (1, passage, 0),
        (2, " in\nout \n", 50),
        (3, short_passage, 0),
        (4, None, 0),
        (5, "", 0),
        (6, passage.upper(), 0),
        (7, self_repeating_text, 0),
        (7, f"{self_repeating_text} ", 50),
        (8, long_text, 0),
        (9, "end", 200_000),
        (None, passage, 0),
    ]
    assert_conflicting_columns_preserved(deduped_df)


def test_empty_corpus_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            remove_repeated_spans(corpus(spark, [])), "doc_id", "text", "n_removed"
        )
        == []
    )
