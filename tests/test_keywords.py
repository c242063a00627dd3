import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from starsift import defaults
from starsift.operators import cooccurrence, keywords, words
from starsift.operators.tfidf import TfIdf
from starsift.operators.words import WordForms
from starsift.schemas import REVIEW_ANNOTATIONS, WORD_FORMS
from tests.support import collect_in_ingest_order, collect_sorted_rows, table, texts


@pytest.fixture(scope="module")
def word_forms(spark):
    forms = [("the", None, True), ("be", None, True)]
    forms += [("was", "be", False), ("fees", "fee", False), ("fee", "cost", False)]
    return WordForms(table(spark, WORD_FORMS, *forms))


def test_tokenize_keeps_only_whole_ascii_alphabetic_words(spark, word_forms):
    tokenized = words.tokenize_reviews(
        texts(spark, "The 2fa café snake_case APP, app's", None), word_forms
    )
    assert collect_in_ingest_order(tokenized, "tokens") == [["app", "app", "s"], []]


def test_lemmatize_is_not_recursive_and_keeps_stop_word_lemmas(spark, word_forms):
    lemmatized = words.lemmatize_reviews(
        texts(spark, "The fees was a fee 2fa", "the", None), word_forms
    )
    assert collect_in_ingest_order(lemmatized, "lemma_text") == [
        "fee be a cost 2fa",
        "",
        "",
    ]


def test_word_counts_strip_apostrophes_and_keep_non_latin_words(spark):
    reviews = texts(spark, "The app don't работает, APP!", column="review_text")
    counts = words.word_counts(reviews, WordForms(defaults.english_word_forms(spark)))
    assert collect_sorted_rows(counts) == [("app", 2), ("dont", 1), ("работает", 1)]


def test_word_cloud_normalizes_plurals_and_keeps_collocations(spark, word_forms):
    review_texts = (
        ["Home page!"] * 20
        + ["home pages", "home the page", "home 2 page", "class"]
        + ["fees", "fee"] * 30
    )
    reviews = table(
        spark,
        {"bank_name": "string", "review_text": "string"},
        *(("A", text) for text in review_texts),
    )
    assert collect_sorted_rows(
        words.word_cloud_terms(reviews, word_forms), "term_rank", "term", "term_count"
    ) == [
        (1, "fee", 60),
        (2, "home page", 21),
        (3, "home", 2),
        (4, "page", 2),
        (5, "class", 1),
    ]


def test_tfidf_weights_match_hand_computed_values(spark, word_forms):
    weighted = TfIdf(word_forms, ngram_range=(1, 1)).weigh(
        texts(spark, "app slow", "app slow slow", "app fast")
    )
    matrix = {
        (seq, term): weight
        for seq, term, _, weight in collect_sorted_rows(
            keywords.explode_term_weights(weighted, "ingest_seq")
        )
    }
    expected = {
        (0, "app"): 0.613356,
        (0, "slow"): 0.789807,
        (1, "app"): 0.361965,
        (1, "slow"): 0.932192,
        (2, "app"): 1,
    }
    assert matrix == pytest.approx(expected, abs=1e-6)


def test_ngrams_span_dropped_words_and_vocabulary_limit_breaks_ties_alphabetically(
    spark, word_forms
):
    reviews = texts(spark, "slow, the x app was slow", "slow app slow", None)
    vocabulary = TfIdf(word_forms, vocabulary_size=4).fit(reviews)
    assert collect_sorted_rows(vocabulary, "term", "total_count", "doc_count") == [
        ("app", 2, 2),
        ("app slow", 2, 2),
        ("slow", 4, 2),
        ("slow app", 2, 2),
    ]


def test_reviews_without_shared_terms_have_no_keywords(spark, word_forms):
    result = keywords.extract_keywords(
        texts(spark, "only once", None), tfidf=TfIdf(word_forms)
    )
    assert collect_in_ingest_order(result, "keywords") == [[], []]


def test_linguistic_keywords_are_appended_to_tfidf_keywords_without_deduplication(
    spark, word_forms
):
    annotations = table(
        spark,
        REVIEW_ANNOTATIONS,
        (0, "token", 0, "apps", "app", "NOUN", None),
        (0, "token", 1, "zed", "zed", "PROPN", False),
        (0, "token", 2, "be", "be", "VERB", True),
        (0, "entity", 7, " zed\t", None, "ORG", None),
        (0, "entity", 3, "ann", None, "PERSON", None),
        (0, "chunk", 9, "the slow app", None, None, None),
        (0, "chunk", 4, "a very slow app", None, None, None),
        (5, "chunk", 0, "no such review", None, None, None),
    )
    reviews = texts(spark, "app", "app")
    result = keywords.extract_keywords(
        reviews, "both", tfidf=TfIdf(word_forms), annotations=annotations
    )
    assert collect_in_ingest_order(result, "keywords") == [
        ["app", "the slow app", "zed", "app"],
        ["app"],
    ]


def test_unknown_keyword_method_is_rejected(spark):
    with pytest.raises(ValueError, match="unknown keyword method 'magic'"):
        keywords.extract_keywords(texts(spark, "x"), "magic")


def test_approx_frequent_terms_stay_within_error_bounds_when_sketch_overflows(
    spark, word_forms
):
    rng = random.Random(5)
    reviews = [
        [f"w{int(rng.paretovariate(0.4))}" for _ in range(rng.randint(0, 12))]
        for _ in range(4000)
    ]
    exact_counts = Counter(
        " ".join(r[i : i + n])
        for r in reviews
        for n in (1, 2, 3)
        for i in range(len(r) - n + 1)
    )
    assert len(exact_counts) > 20_000

    corpus = texts(spark, None, *map(" ".join, reviews)).repartition(5)
    estimates = keywords.approx_frequent_terms(
        corpus, TfIdf(word_forms), one_in=200
    ).collect()
    threshold = exact_counts.total() / 200
    assert {row.total_terms for row in estimates} == {exact_counts.total()}
    assert {row.term for row in estimates} >= {
        term for term, count in exact_counts.items() if count >= threshold
    }
    assert all(
        0 <= row.estimated_count - exact_counts[row.term] <= threshold / 2
        for row in estimates
    )


def test_approx_frequent_terms_returns_empty_result_without_tokens(spark, word_forms):
    assert (
        keywords.approx_frequent_terms(
            texts(spark, None, "the"), TfIdf(word_forms)
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "buffer",
    [1000, 2500, 10**6],
    ids=["given out early", "summed on the way", "summed once"],
)
def test_cooccurrence_counts_match_brute_force(spark, monkeypatch, buffer):
    rng = random.Random(11)
    rows = [
        (
            rng.choice(["A", "B", None]),
            rng.randint(1, 3),
            sorted(rng.sample(range(40), rng.choice([0, 1, 5, 40]))),
        )
        for _ in range(200)
    ]
    reviews = table(
        spark, {"bank": "string", "copies": "int", "word_ids": "array<int>"}, *rows
    ).repartition(3)
    monkeypatch.setattr(cooccurrence, "_BUFFERED_PRODUCTS", buffer)
    counts = cooccurrence.count_cooccurrences(
        reviews, np.arange(40) + 9, by="bank", weight=reviews.copies
    )
    pairs = (
        (bank, a, b)
        for bank, copies, ids in rows
        for a, b in [*combinations(ids, 2)] * copies
        if b <= a + 9
    )
    assert {row[:3]: row[3] for row in collect_sorted_rows(counts)} == Counter(pairs)


def test_connected_components_resolve_long_chains_across_partitions(spark):
    nodes = random.Random(2).sample(range(1000), 1000)
    chains = [nodes[:700], nodes[700:999]]
    edges = [
        (chain[i], chain[i + 1]) for chain in chains for i in range(len(chain) - 1)
    ]
    components = cooccurrence.connected_components(
        table(spark, {"low": "int", "high": "int"}, *edges).repartition(7), 1000
    )
    assert collect_sorted_rows(components) == sorted(
        (min(chain), node) for chain in chains for node in chain if node != min(chain)
    )


def test_keyword_grouping_min_overlap_is_inclusive(spark, word_forms):
    reviews = texts(
        spark,
        "aa bb",
        "aa",
        "aa",
        "bb",
        "bb cc",
        "cc",
        "dd",
        "dd",
        column="review_text",
    )
    groups = cooccurrence.group_related_keywords(reviews, word_forms)
    assert collect_sorted_rows(groups) == [
        ("aa", 3, "aa", 3),
        ("bb", 3, "aa", 3),
        ("cc", 2, "aa", 3),
        ("dd", 2, "dd", 1),
    ]
    strict_groups = cooccurrence.group_related_keywords(
        reviews, word_forms, min_overlap=Fraction(1, 4)
    )
    assert collect_sorted_rows(strict_groups, "keyword", "group_name") == [
        ("aa", "aa"),
        ("bb", "bb"),
        ("cc", "bb"),
        ("dd", "dd"),
    ]
