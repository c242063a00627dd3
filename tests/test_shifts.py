import math
import random
from collections import Counter
from datetime import date
from itertools import accumulate, combinations, groupby, pairwise
from operator import itemgetter

import numpy as np
import pytest

from starsift.jobs import insights
from starsift.operators.shifts import find_change_points, segment_sentiment_periods
from starsift.queries import insights as queries
from starsift.queries.shared_sql import themed
from starsift.schemas import BANKS, REVIEW_FACTS, SCORED_REVIEWS
from starsift.sources.loads import Warehouse
from tests.support import (
    assert_same_rows,
    get_data_folder,
    collect_sorted_rows,
    run_sql,
    table,
)


def cost(reviews, negatives, penalty):
    return penalty - 2 * sum(
        count * math.log(count / reviews)
        for count in (negatives, reviews - negatives)
        if count
    )


def brute_force_change_points(reviews, negatives, penalty):
    num_days, costs = len(reviews), {}
    for num_cuts in range(num_days):
        for inner_cuts in combinations(range(1, num_days), num_cuts):
            periods = [
                slice(*bounds) for bounds in pairwise((0, *inner_cuts, num_days))
            ]
            costs[0, *inner_cuts, num_days] = sum(
                cost(sum(reviews[p]), sum(negatives[p]), penalty) for p in periods
            )
    min_cost = min(costs.values())
    return list(next(cuts for cuts, total in costs.items() if total <= min_cost + 1e-6))


def find_change_points_without_pruning(reviews, negatives, penalty=10):
    num_days, (n, k) = len(reviews), (
        list(accumulate(counts, initial=0)) for counts in (reviews, negatives)
    )
    best = {num_days: (0, [num_days])}
    for a in reversed(range(num_days)):
        candidates = [
            (cost(n[b] - n[a], k[b] - k[a], penalty) + total, cuts)
            for b, (total, cuts) in best.items()
        ]
        min_cost = min(total for total, _ in candidates)
        _, cuts, total = min(
            (len(cuts), cuts, total)
            for total, cuts in candidates
            if total <= min_cost + 1e-6
        )
        best[a] = total, [a, *cuts]
    return best[0][1]


@pytest.mark.parametrize(
    "penalty", [0, 4e-7, 1, 4 * math.log(2), 4 * math.log(2) - 4e-7, 10]
)
def test_change_points_match_brute_force_and_ties_prefer_fewest_then_earliest(penalty):
    rng = random.Random(0)
    for _ in range(300):
        max_reviews = rng.choice([1, 2, 12])
        reviews = [rng.choice([1, max_reviews]) for _ in range(rng.randint(1, 8))]
        negatives = [rng.choice([0, count // 2, count]) for count in reviews]
        actual = find_change_points(np.array(reviews), np.array(negatives), penalty)
        assert actual == brute_force_change_points(reviews, negatives, penalty), (
            reviews,
            negatives,
        )


def test_pruned_search_matches_unpruned_search_on_long_history():
    rng = np.random.default_rng(0)
    reviews = rng.integers(1, 40, 600)
    negatives = rng.binomial(reviews, np.repeat(rng.uniform(0.1, 0.7, 12), 50))
    cuts = find_change_points(reviews, negatives, 10)
    assert (
        cuts == find_change_points_without_pruning(reviews.tolist(), negatives.tolist())
        and len(cuts) > 8
    )


def test_detects_outage_period_and_its_top_negative_theme(spark, tmp_path):
    rows = [(day, "positive", "fine") for day in (1, 2, 3, 20, 21) for _ in range(6)]
    rows += [
        (day, "negative", text)
        for day in (9, 10)
        for text in ["login"] * 3 + ["fee"] * 3
    ]
    rows += [(9, None, "fee"), (25, "Negative", "fee")]
    reviews = [
        (n, 1, text, None, date(2024, 1, day), label, None, "")
        for n, (day, label, text) in enumerate(rows)
    ]
    reviews += [
        (-bank_id, bank_id, None, None, date(2024, 1, 5), "negative", None, "")
        for bank_id in (2, 3)
    ]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.banks.append(
        table(spark, BANKS, (1, "Alpha", None), (2, "Beta", None), (4, "Silent", None))
    )
    warehouse.reviews.append(table(spark, REVIEW_FACTS, *reviews))
    assert collect_sorted_rows(
        insights.detect_sentiment_shifts(
            spark, warehouse.path, str(tmp_path / "shifts.csv")
        )
    ) == [
        ("Alpha", 1, date(2024, 1, 1), date(2024, 1, 3), 18, 0, 0.0, None),
        (
            "Alpha",
            2,
            date(2024, 1, 9),
            date(2024, 1, 10),
            12,
            12,
            100.0,
            "Account Access Issues",
        ),
        ("Alpha", 3, date(2024, 1, 20), date(2024, 1, 21), 12, 0, 0.0, None),
        (
            "Beta",
            1,
            date(2024, 1, 5),
            date(2024, 1, 5),
            1,
            1,
            100.0,
            "General Feedback",
        ),
    ]


def test_empty_input_returns_no_periods_and_negative_penalty_raises(spark):
    assert segment_sentiment_periods(table(spark, SCORED_REVIEWS)).collect() == []
    with pytest.raises(ValueError, match="penalty"):
        segment_sentiment_periods(table(spark, SCORED_REVIEWS), -1)


def test_periods_for_stored_reviews_match_unpruned_search(spark):
    folder, expected = get_data_folder("sf0.01"), []
    sql = f"""
        SELECT bank_name, review_date, count(*) AS reviews, count(*) FILTER (sentiment_label = 'negative') AS negatives,
               flatten(list(identified_themes) FILTER (sentiment_label = 'negative')) AS themes
        FROM {themed("stored_reviews", "review_id", "review_text")} JOIN stored_banks USING (bank_id)
        WHERE sentiment_label IN ('positive', 'neutral', 'negative') GROUP BY ALL ORDER BY 1, 2"""
    for bank, rows in groupby(
        run_sql(folder, sql).to_pylist(), itemgetter("bank_name")
    ):
        _, days, reviews, negatives, themes = zip(
            *(row.values() for row in rows), strict=True
        )
        for period, (start, stop) in enumerate(
            pairwise(find_change_points_without_pruning(reviews, negatives)), 1
        ):
            n = sum(reviews[start:stop])
            k = sum(negatives[start:stop])
            mentions = Counter(
                theme for day_themes in themes[start:stop] for theme in day_themes or []
            )
            top_theme = max(sorted(mentions), key=mentions.get, default=None)
            expected.append(
                (
                    bank,
                    period,
                    days[start],
                    days[stop - 1],
                    n,
                    k,
                    100 * k / n,
                    top_theme,
                )
            )
    assert any(row[1] > 1 for row in expected)
    assert_same_rows(
        collect_sorted_rows(queries.detect_sentiment_shifts(spark, folder)), expected
    )
