import random
from datetime import date

import pandas as pd
import pytest

from starsift.operators import sentiment_stats, trends
from starsift.session import settings
from tests.support import collect_sorted_rows, table

SCORED_SCHEMA = {
    "bank_name": "string",
    "rating": "double",
    "sentiment_label": "string",
    "sentiment_score": "double",
    "review_date": "date",
}


def test_sentiment_summary_percentages_per_rating(spark):
    counts_by_rating = {
        1: (41, 383),
        2: (12, 60),
        3: (29, 82),
        4: (60, 102),
        5: (847, 988),
    }
    rows = [
        {
            "rating": rating,
            "sentiment_label": "positive" if n < positive else "negative",
        }
        for rating, (positive, total) in counts_by_rating.items()
        for n in range(total)
    ]
    summary = {
        row.category: row
        for row in sentiment_stats.sentiment_summary(
            table(spark, SCORED_SCHEMA, *rows)
        ).collect()
    }
    percentages = [
        summary[category].positive_percentage
        for category in ("all", *(f"rating_{n}" for n in range(1, 6)))
    ]
    assert percentages == pytest.approx(
        [61.238390, 10.704961, 20.0, 35.365854, 58.823529, 85.728745]
    )
    assert (
        summary["all"].neutral_percentage,
        summary["rating_1"].neutral_percentage,
    ) == (0.0, None)


def test_overall_summary_for_single_review(spark):
    overall = sentiment_stats.summarize_overall_sentiment(
        table(spark, SCORED_SCHEMA, ("A", 5, "positive", 0.12345, None))
    ).first()
    assert (
        overall.avg_sentiment_score,
        overall.avg_negative_score,
        overall.sentiment_std,
    ) == (0.1235, 0.0, None)


def test_histogram_bins_are_left_closed_and_last_bin_includes_upper_bound(spark):
    scores = table(
        spark,
        SCORED_SCHEMA,
        *(
            {"sentiment_score": score}
            for score in (-1, -0.8, 0, 1, 1.01, float("nan"), None)
        ),
    )
    non_empty_bins = sentiment_stats.score_histogram(scores).where("review_count > 0")
    assert collect_sorted_rows(non_empty_bins, "bin", "review_count") == [
        (0, 1),
        (3, 1),
        (15, 1),
        (29, 1),
    ]


def test_leaderboard_ranks_by_rounded_score(spark):
    score_by_bank = {"B": 0.5004, "A": 0.4996, "C": None, None: 0.9}
    scored = table(
        spark,
        SCORED_SCHEMA,
        *(
            {"bank_name": bank, "sentiment_score": score}
            for bank, score in score_by_bank.items()
        ),
    )
    assert collect_sorted_rows(
        sentiment_stats.bank_leaderboard(scored), "bank_rank", "bank_name"
    ) == [(1, "A"), (2, "B")]
    best_and_worst = collect_sorted_rows(
        sentiment_stats.get_best_and_worst_banks(scored), "standing", "bank_name"
    )
    assert best_and_worst == [("best_bank", "B"), ("worst_bank", "A")]


def test_correlations_match_pandas_when_group_spans_partitions(spark):
    rng = random.Random(3)
    ratings = [rng.randint(1, 5) for _ in range(600)]
    pandas_df = pd.DataFrame(
        {
            "rating": ratings,
            "sentiment_score": [round(rng.gauss(r / 9, 0.3), 2) for r in ratings],
        }
    )
    scored = table(
        spark,
        SCORED_SCHEMA,
        *({"bank_name": "A", **row} for row in pandas_df.to_dict("records")),
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        results = sentiment_stats.rating_sentiment_correlation(
            scored.repartition(4)
        ).collect()
    expected = tuple(
        pandas_df.corr(method).iloc[0, 1] for method in ("pearson", "spearman")
    )
    assert [(row.pearson, row.spearman) for row in results] == [
        pytest.approx(expected)
    ] * 2


def test_monthly_trend_windows_use_calendar_months_not_row_offsets(spark):
    scores = [
        (date(2023, 12, 31), 1.0),
        (date(2024, 1, 1), 0.0),
        (date(2024, 1, 2), 0.2),
        (date(2024, 3, 1), -0.5),
    ]
    monthly_trends = trends.compute_monthly_bank_trends(
        table(
            spark, SCORED_SCHEMA, *(("A", 3, None, score, day) for day, score in scores)
        )
    )
    history = [
        row[1:]
        for row in collect_sorted_rows(
            monthly_trends, "month_start", "previous_avg_score", "avg_score_3_months"
        )
    ]
    assert history == [
        (None, 1.0),
        (1.0, pytest.approx(0.4)),
        (None, pytest.approx(-0.1)),
    ]
