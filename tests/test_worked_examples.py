"""Check hand-computed results for six synthetic reviews covering ties, nulls and rows beyond each cutoff."""

import math
from datetime import date

import pytest

from starsift.operators import (
    bank_themes,
    facts,
    keywords,
    profiling,
    reports,
    sentiment_stats,
    theme_stats,
    trends,
)
from starsift.operators.words import (
    WordForms,
    find_drivers_and_pain_points,
    word_frequencies,
)
from starsift.schemas import APP_INFO, BANKS, WORD_FORMS
from tests.support import assert_same_rows, collect_sorted_rows, table

DEC = date(2023, 12, 1)
JAN = date(2024, 1, 1)
FEB = date(2024, 2, 1)
WEIGHTS_TYPE = "array<struct<term: string, weight: double>>"

COLUMNS = {
    ("ingest_seq", "bigint"): [1, 2, 3, 4, 5, 6],
    ("review_id", "string"): ["a", "b", "c", "d", "e", "f"],
    ("bank_id", "bigint"): [1, 1, 1, 1, 2, 9],
    ("bank_code", "string"): ["A", "A", "A", "A", "B", None],
    ("bank_name", "string"): ["A", "A", "A", "A", "B", None],
    ("rating", "double"): [5, 4, 1, None, 1, 2.5],
    ("review_date", "date"): [JAN, JAN, FEB, FEB, FEB, DEC],
    ("review_version", "string"): ["v1", "v1", "v2", "v2", "v1", "v1"],
    ("sentiment_label", "string"): [
        "positive",
        "positive",
        "negative",
        None,
        "negative",
        "neutral",
    ],
    ("sentiment_score", "double"): [1, 0.5, -1, None, -0.5, 0],
    ("model_label", "string"): [
        "positive",
        "positive",
        "negative",
        "negative",
        "negative",
        "negative",
    ],
    ("lexicon_label", "string"): [
        "positive",
        "neutral",
        "negative",
        "negative",
        "neutral",
        "neutral",
    ],
    ("identified_themes", "array<string>"): [
        ["Fee", "App"],
        ["App"],
        ["Fee", "Bug", "App"],
        ["Bug"],
        ["Fee"],
        [],
    ],
    ("review_text", "string"): [
        "Great great app",
        "fast, the app",
        "slow fees",
        None,
        "don't",
        "lost",
    ],
    ("text_length", "bigint"): [10, 14, 12, None, 10, 99],
    ("term_weights", WEIGHTS_TYPE): [
        [{"term": "y", "weight": 0.8}, {"term": "x", "weight": 0.6}],
        [{"term": "x", "weight": 0.2}, {"term": "z", "weight": 0.1}],
        *[[]] * 4,
    ],
}


@pytest.fixture(scope="module")
def reviews(spark):
    return table(spark, dict(COLUMNS.keys()), *zip(*COLUMNS.values(), strict=True))


@pytest.fixture(scope="module")
def banks(spark):
    return table(spark, BANKS, (1, "A", "app"), (2, "B", None), (3, "C", None))


def assert_rows(result, *expected):
    assert_same_rows(collect_sorted_rows(result), list(expected))


def test_sentiment_label_and_score_statistics(reviews):
    labels = [
        ("positive", 2, 100 / 3),
        ("neutral", 1, 100 / 6),
        ("negative", 2, 100 / 3),
    ]
    assert_rows(sentiment_stats.label_distribution(reviews), *labels)
    assert_rows(
        sentiment_stats.score_statistics(reviews),
        (6, 5, 0.0, math.sqrt(2.5 / 4), -1.0, 1.0, 0.75, -0.75),
    )
    assert_rows(
        sentiment_stats.summarize_sentiment_by_rating(reviews),
        (1.0, 2, 0, 0, 2, 0.0, 100.0, -0.75, math.sqrt(0.125)),
        (2.5, 1, 0, 1, 0, 0.0, 0.0, 0.0, None),
        (4.0, 1, 1, 0, 0, 100.0, 0.0, 0.5, None),
        (5.0, 1, 1, 0, 0, 100.0, 0.0, 1.0, None),
    )
    assert_rows(
        sentiment_stats.label_crosstab(reviews),
        ("bank", "A", 3, 2 / 3, 0.0, 1 / 3),
        ("bank", "B", 1, 0.0, 0.0, 1.0),
        ("rating", "1", 2, 0.0, 0.0, 1.0),
        ("rating", "2.5", 1, 0.0, 1.0, 0.0),
        ("rating", "4", 1, 1.0, 0.0, 0.0),
        ("rating", "5", 1, 1.0, 0.0, 0.0),
    )
    assert_rows(
        sentiment_stats.compute_method_agreement(reviews),
        ("positive", "positive", 1, 100 / 6, 0.5, 50.0),
        ("positive", "neutral", 1, 100 / 6, 0.5, 50.0),
        ("negative", "negative", 2, 100 / 3, 0.5, 50.0),
        ("negative", "neutral", 2, 100 / 3, 0.5, 50.0),
    )


def test_theme_matrix_reports_zero_for_themes_outside_bank_top_five(spark):
    rows = [("A", [*"uvwxyz"]), ("A", ["y"]), ("B", ["z"]), (None, ["t"])]
    themed = table(
        spark, {"bank_name": "string", "identified_themes": "array<string>"}, *rows
    )
    matrix = collect_sorted_rows(
        bank_themes.bank_theme_matrix(bank_themes.bank_theme_profiles(themed))
    )
    assert [cell[:2] for cell in matrix] == [
        (bank, theme) for bank in "AB" for theme in "uvwxyz"
    ]
    assert [cell[2] for cell in matrix] == [1, 1, 1, 1, 2, 0, 0, 0, 0, 0, 0, 1]


def test_theme_cooccurrence_and_rating_quartiles(reviews):
    pairs = [("App", "App", 0), ("App", "Fee", 2), ("Fee", "App", 2), ("Fee", "Fee", 0)]
    assert_rows(theme_stats.theme_cooccurrence(reviews, count=2), *pairs)
    app_row = ("App", 3, 3, 1.0, 2.5, 4.0, 4.5, 5.0)
    other_rows = [
        ("Fee", 3, 3, 1.0, 1.0, 1.0, 3.0, 5.0),
        ("Bug", 2, 1, 1.0, 1.0, 1.0, 1.0, 1.0),
    ]
    assert_rows(theme_stats.theme_rating_quartiles(reviews), app_row, *other_rows)
    assert_rows(theme_stats.theme_rating_quartiles(reviews, count=1), app_row)


def test_theme_sentiment_statistics(reviews):
    assert_rows(
        theme_stats.theme_sentiment(reviews, min_mentions=2),
        ("App", 1, 3, 1 / 6),
        ("Fee", 2, 3, -1 / 6),
    )
    assert_rows(
        theme_stats.theme_label_counts(reviews, count=2),
        ("App", 1, 3, 2, 0, 1),
        ("Fee", 2, 3, 1, 0, 2),
    )
    assert_rows(
        theme_stats.top_themes_by_polarity(reviews, count=2),
        ("positive", 1, "App", 2, 200 / 3),
        ("positive", 2, "Fee", 1, 100 / 3),
        ("negative", 1, "Fee", 2, 50.0),
        ("negative", 2, "App", 1, 25.0),
    )
    assert_rows(
        theme_stats.theme_polarity_contrast(reviews, count=1),
        ("App", 2, 0),
        ("Fee", 0, 2),
    )
    assert_rows(theme_stats.theme_polarity_contrast(reviews.filter("rating > 3")))


def test_improvement_priorities(reviews):
    assert_rows(
        theme_stats.rank_improvement_priorities(reviews),
        ("A", "Bug", 1, 3, 1, 1, 1, 1.0, 3.0, False),
        ("A", "Fee", 2, 3, 1, 2, 1, 0.5, 0.75, False),
        ("A", "App", 3, 3, 1, 3, 1, None, None, False),
        ("B", "Fee", 1, 1, 1, 1, 1, None, None, False),
    )


def test_trends_by_month_and_version(reviews):
    assert_rows(
        trends.monthly_theme_trends(reviews),
        ("A", JAN, "App", 2, 0, 100.0, None),
        ("A", JAN, "Fee", 1, 0, 50.0, None),
        ("A", FEB, "App", 1, 1, 50.0, 100.0),
        ("A", FEB, "Bug", 2, 1, 100.0, 0.0),
        ("A", FEB, "Fee", 1, 1, 50.0, 50.0),
        ("B", FEB, "Fee", 1, 1, 100.0, None),
    )
    assert_rows(
        trends.version_sentiment(reviews),
        ("A", "v1", 2, 4.5, 0.75, 1 / 6, 0.0, None),
        ("A", "v2", 2, 1.0, -1.0, 1 / 6, 50.0, "App"),
        ("B", "v1", 1, 1.0, -0.5, -0.5, 100.0, "Fee"),
    )


def test_warehouse_queries(reviews, banks):
    summary = [
        ("C", None, 0, None, 1),
        ("A", "app", 4, 3.33, 2),
        ("B", None, 1, 1.0, 3),
    ]
    assert_rows(facts.bank_rating_summary(reviews, banks), *summary)
    counts = [
        ("A", "positive", 2),
        ("A", "negative", 1),
        ("A", None, 1),
        ("B", "negative", 1),
        ("C", None, 0),
    ]
    assert_rows(facts.bank_sentiment_counts(reviews, banks), *counts)
    assert_rows(
        facts.latest_reviews(reviews, count=2).select("recency_rank", "review_id"),
        (1, "c"),
        (2, "d"),
    )
    assert_rows(facts.reviews_for_bank(reviews, banks, "B").select("review_id"), ("e",))
    assert_rows(facts.reviews_for_bank(reviews, banks, "b"))


def test_attach_bank_name_uses_first_row_per_bank_code(spark, reviews):
    rows = [(2, "A", "Later"), (1, " A", "First "), (3, None, "No code")]
    app_info = table(
        spark,
        APP_INFO,
        *(
            {"line_no": n, "bank_code": code, "bank_name": name}
            for n, code, name in rows
        ),
    )
    actual = collect_sorted_rows(
        facts.attach_bank_name(reviews, app_info), "review_id", "bank_name"
    )
    assert [name for _, name in actual] == [
        "First",
        "First",
        "First",
        "First",
        None,
        None,
    ]


def test_rating_duplicate_and_coverage_statistics(reviews):
    assert_rows(
        profiling.rating_distribution(reviews),
        *(
            ("overall", "ALL", rating, count, 6)
            for rating, count in [(1.0, 2), (2.5, 1), (4.0, 1), (5.0, 1)]
        ),
        *(("by_bank", "A", rating, 1, 4) for rating in (1.0, 4.0, 5.0)),
        ("by_bank", "B", 1.0, 1, 1),
    )
    assert_rows(profiling.avg_rating_by_bank(reviews), ("A", 10 / 3), ("B", 1.0))
    assert_rows(profiling.count_duplicates(reviews, ["bank_name"]), (6, 3, 3, 4))
    coverage = [
        ("A", 4, 3, 10 / 3, 12.0, JAN, FEB),
        ("B", 1, 0, None, None, None, None),
    ]
    assert_rows(
        profiling.compute_collection_coverage(
            reviews, reviews.filter("ingest_seq <= 3")
        ),
        *coverage,
    )


def test_text_length_density_requires_at_least_two_lengths(reviews):
    bandwidth = 2 * 3**-0.2
    near_kernel = math.exp(-2 / bandwidth**2)
    far_kernel = math.exp(-8 / bandwidth**2)
    norm = 3 * bandwidth * math.sqrt(2 * math.pi)
    edge_density = (1 + near_kernel + far_kernel) / norm
    mid_density = (1 + 2 * near_kernel) / norm
    curve = [
        ("A", 0, 10.0, bandwidth, edge_density),
        ("A", 1, 12.0, bandwidth, mid_density),
        ("A", 2, 14.0, bandwidth, edge_density),
    ]
    assert_rows(profiling.estimate_text_length_density(reviews, points=3), *curve)


def test_word_frequencies_and_insights_per_bank(spark, reviews):
    top_words = word_frequencies(
        reviews, WordForms(table(spark, WORD_FORMS, ("the", None, True))), count=3
    )
    assert_rows(
        top_words,
        ("A", 1, "app", 2),
        ("A", 2, "great", 2),
        ("A", 3, "fast", 1),
        ("B", 1, "dont", 1),
    )
    expected = [
        ("A", "driver", 1, "great", 2),
        ("A", "pain_point", 1, "fees", 1),
        ("B", "pain_point", 1, "dont", 1),
    ]
    assert_rows(find_drivers_and_pain_points(reviews, count=1), *expected)
    insights = [
        ("A", 4, 10 / 3, 2, 0, 1, ["great"], ["fees"]),
        ("B", 1, 1.0, 0, 0, 1, [], ["dont"]),
    ]
    assert_rows(
        reports.bank_insights(reviews.filter("bank_name IS NOT NULL"), words=1),
        *insights,
    )


def test_top_keywords_are_ranked_by_total_weight(reviews):
    assert_rows(
        keywords.get_top_keywords(reviews, count=2), (1, "x", 0.8), (2, "y", 0.8)
    )
    assert_rows(
        keywords.get_top_keywords_by_bank_theme(reviews, themes=1, terms=1),
        ("A", "App", 1, "x", 0.8),
    )
