import random
from datetime import date

import pytest

from starsift import defaults
from starsift.operators import bank_themes, reports, theme_stats
from starsift.operators.bank_themes import bank_theme_profiles
from starsift.operators.themes import (
    DEFAULT_THEME,
    Taxonomy,
    assign_themes,
    theme_scores,
)
from starsift.plans.sizing import BROADCAST_BYTES_SETTING, INLINE_ROWS_SETTING
from starsift.schemas import THEME_TAXONOMY, THEMED_REVIEWS
from starsift.session import settings
from tests.support import collect_in_ingest_order, collect_sorted_rows, table, texts

PERFORMANCE_THEME = "Transaction Performance"
INTERFACE_THEME = "User Interface & Experience"


@pytest.fixture(scope="module")
def banking(spark):
    return Taxonomy(defaults.banking_taxonomy(spark))


def themed(spark, *rows):
    base_row = {"bank_name": "A", "review_date": date(2024, 1, 1), "clean_text": "text"}
    return table(
        spark,
        THEMED_REVIEWS,
        *({"ingest_seq": seq, **base_row, **row} for seq, row in enumerate(rows)),
    )


def test_banking_themes_match_substrings_and_break_ties_by_taxonomy_order(
    spark, banking
):
    cases = {
        "quick to build a happy routine": [
            PERFORMANCE_THEME,
            INTERFACE_THEME,
            "Mobile Banking Features",
        ],
        "the service charge and transaction fee are high": [
            "Fees & Charges",
            PERFORMANCE_THEME,
            "Customer Support",
        ],
        "User Friendly": [INTERFACE_THEME, "Customer Support"],
        "login slow menu staff": [
            "Account Access Issues",
            PERFORMANCE_THEME,
            INTERFACE_THEME,
        ],
        "wonderful, thank you": [DEFAULT_THEME],
        None: [DEFAULT_THEME],
    }
    assigned = assign_themes(texts(spark, *cases), banking)
    assert collect_in_ingest_order(assigned, "identified_themes") == [*cases.values()]
    assert collect_in_ingest_order(assigned, "matched_themes") == [3, 3, 2, 4, 0, 0]


def test_keyword_counts_once_per_review_and_never_spans_reviews(spark, banking):
    scores = theme_scores(
        texts(spark, "crash crash crash cra", "sh", "no fee"), banking
    )
    actual = collect_sorted_rows(
        scores, "ingest_seq", "theme_score", "matched_keywords"
    )
    assert actual == [(0, 1, ["crash"]), (2, 3, ["fee", "no fee"])]


def test_theme_lists_are_padded_to_min_and_truncated_to_max(spark, banking):
    assigned = assign_themes(
        texts(spark, "hm", "crash", "login slow menu"),
        banking,
        min_themes=2,
        max_themes=2,
    )
    assert collect_in_ingest_order(assigned, "identified_themes") == [
        [DEFAULT_THEME, DEFAULT_THEME],
        ["App Reliability & Bugs", DEFAULT_THEME],
        ["Account Access Issues", PERFORMANCE_THEME],
    ]
    with pytest.raises(ValueError, match="max_themes"):
        assign_themes(texts(spark, "hm"), banking, min_themes=3, max_themes=2)


def test_empty_taxonomy_assigns_default_theme(spark):
    assigned = assign_themes(
        texts(spark, "crash"), Taxonomy(table(spark, THEME_TAXONOMY))
    )
    assert collect_in_ingest_order(assigned, "identified_themes") == [[DEFAULT_THEME]]


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {INLINE_ROWS_SETTING: 0},
        {INLINE_ROWS_SETTING: 0, BROADCAST_BYTES_SETTING: 0},
    ],
    ids=["few keywords", "broadcast keywords", "joined keywords"],
)
def test_matching_strategies_agree_with_naive_substring_search(spark, limits):
    rng = random.Random(4)

    def random_string(max_length):
        return "".join(
            rng.choices("ab ?é\n\N{GRINNING FACE}", k=rng.randint(0, max_length))
        )

    themes = [
        (f"theme {n}", n, None, [random_string(3) for _ in range(6)]) for n in range(5)
    ]
    reviews = [random_string(15) for _ in range(150)]
    with settings(spark, limits):
        scores = theme_scores(
            texts(spark, *reviews), Taxonomy(table(spark, THEME_TAXONOMY, *themes))
        )
    assert collect_sorted_rows(scores.drop("clean_text")) == [
        (
            seq,
            theme,
            sum(2 if len(keyword.split()) > 1 else 1 for keyword in matches),
            matches,
        )
        for seq, text in enumerate(reviews)
        for theme, _, _, keywords in themes
        if (
            matches := sorted(
                {keyword for keyword in keywords if keyword and keyword in text}
            )
        )
    ]


def test_bank_with_single_theme_is_padded_unless_theme_is_default(spark):
    reviews = themed(
        spark,
        {"identified_themes": ["Fees"]},
        {"identified_themes": [DEFAULT_THEME], "bank_name": "B"},
    )
    profiles = bank_theme_profiles(reviews, examples=3)
    assert collect_sorted_rows(bank_themes.top_themes_by_bank(profiles)) == [
        ("A", 1, "Fees", 1, 1, 1),
        ("A", 2, DEFAULT_THEME, 0, 1, 1),
        ("B", 1, DEFAULT_THEME, 1, 1, 1),
    ]
    assert collect_sorted_rows(
        bank_themes.theme_summary_wide(profiles),
        "bank_name",
        "unique_themes_count",
        "theme_2_example",
    ) == [
        ("A", 1, "No examples available"),
        ("ALL BANKS", 2, None),
        ("B", 1, ""),
    ]
    assert collect_sorted_rows(bank_themes.coverage_checks(profiles)) == [
        (False, False, False)
    ]


def test_examples_are_earliest_reviews_truncated_to_100_characters(spark):
    later_review = {"clean_text": "late", "review_date": date(2024, 2, 1)}
    rows = [later_review, {"clean_text": "x" * 100}, {"clean_text": "y" * 101}]
    reviews = themed(spark, *({**row, "identified_themes": ["T", "T"]} for row in rows))
    profiles = bank_theme_profiles(reviews, examples=2)
    examples = collect_sorted_rows(
        bank_themes.theme_examples(profiles), "example_rank", "example_text"
    )
    assert examples == [(1, "x" * 100), (2, "y" * 100 + "...")]


def test_theme_coverage_can_exceed_100_percent(spark):
    mentions = {"a": 223, "b": 219, "c": 99, "d": 80, "e": 47, "f": 10}
    reviews = themed(
        spark,
        *(
            {"identified_themes": [t for t, n in mentions.items() if i < n]}
            for i in range(529)
        ),
    )
    metrics = bank_themes.theme_metrics(bank_theme_profiles(reviews)).first()
    percentages = (
        metrics.top_theme_percentage,
        metrics.second_theme_percentage,
        metrics.theme_coverage_percentage,
    )
    assert percentages == pytest.approx((42.155009, 41.398866, 126.275992))
    assert collect_sorted_rows(theme_stats.theme_overview(reviews)) == [
        (529, 223, 6, 678 / 529, 100 * 223 / 529)
    ]


def test_polarity_contrast_requires_positive_and_negative_reviews(spark):
    positive_only = themed(
        spark, {"identified_themes": ["Fees"], "sentiment_label": "positive"}
    )
    assert theme_stats.theme_polarity_contrast(positive_only).isEmpty()


def test_sentiment_theme_join_does_not_fan_out_on_duplicate_review_ids(spark):
    rows = (
        {"review_id": "same", "sentiment_score": n, "identified_themes": [str(n)]}
        for n in (0, 1)
    )
    reviews = themed(spark, *rows)
    joined = theme_stats.join_sentiment_themes(
        reviews.drop("identified_themes"), reviews
    )
    assert collect_sorted_rows(joined, "sentiment_score", "identified_themes") == [
        (0.0, ["0"]),
        (1.0, ["1"]),
    ]


def test_reviews_without_ids_are_numbered_in_ingest_order(spark):
    reviews = themed(spark, {"ingest_seq": 50}, {"ingest_seq": 7}).drop(
        "review_id", "keywords"
    )
    output = reports.select_thematic_output(reviews)
    assert collect_sorted_rows(output, "ingest_seq", "review_id", "keywords") == [
        (7, "1", []),
        (50, "2", []),
    ]
