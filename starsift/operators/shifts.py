"""Change point detection on each bank's share of negative reviews.

Each bank's time series is segmented into periods of constant negative share by maximum likelihood, with a fixed penalty
per period. The search is exact: optimal partitioning, with the PELT pruning of Killick, Fearnhead and Eckley, "Optimal
detection of changepoints with a linear computational cost" (2012). It runs on daily counts, so the work per bank scales
with the number of days rather than the number of reviews.
"""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.labels import LABELS, NEGATIVE, has_label
from starsift.functions.numbers import percentage
from starsift.operators.theme_stats import count_mentions
from starsift.operators.themes import Taxonomy, assign_themes
from starsift.plans.tasks import register_pickle_by_value
from starsift.schemas import Schema, to_ddl
from starsift.validation import require_columns

register_pickle_by_value(__name__)

CHANGE_POINT_PENALTY = 10.0
# Total costs within this tolerance of the minimum are treated as ties.
COST_TOLERANCE = 1e-6

PERIODS_SCHEMA: Schema = {
    "bank_name": "string",
    "period_no": "int",
    "first_date": "date",
    "last_date": "date",
    "review_count": "bigint",
    "negative_count": "bigint",
}


def sentiment_shifts(
    scored: DataFrame, taxonomy: Taxonomy, penalty: float = CHANGE_POINT_PENALTY
) -> DataFrame:
    """Return the periods from ``segment_sentiment_periods`` with ``negative_percentage`` and ``top_negative_theme``.

    Themes are assigned only to negative reviews. The most frequent theme is chosen, with ties broken by name; it is
    null for a period without themes.
    """
    require_columns(scored, ["review_text"], "the reviews")
    periods = segment_sentiment_periods(scored, penalty)
    negative_reviews = assign_themes(
        scored.filter(has_label(NEGATIVE)), taxonomy, "review_text"
    )
    daily_mentions = count_mentions(
        negative_reviews, [F.col("bank_name").alias("bank"), "review_date"]
    )
    joined = periods.join(
        daily_mentions,
        F.expr("bank_name = bank AND review_date BETWEEN first_date AND last_date"),
        "left",
    )
    theme_totals = joined.groupBy(*PERIODS_SCHEMA, "theme").agg(
        F.sum("mentions").alias("mentions")
    )
    return theme_totals.groupBy(*PERIODS_SCHEMA).agg(
        percentage("negative_count", "review_count").alias("negative_percentage"),
        F.expr("min_by(theme, (-mentions, theme)) AS top_negative_theme"),
    )


def segment_sentiment_periods(
    scored: DataFrame, penalty: float = CHANGE_POINT_PENALTY
) -> DataFrame:
    """Segment each bank's reviews into periods with a stable negative share, returned as ``PERIODS_SCHEMA`` rows.

    A higher ``penalty`` gives fewer periods. Reviews without a bank, a date or one of the three labels are excluded.
    """
    require_columns(
        scored, ("bank_name", "review_date", "sentiment_label"), "the reviews"
    )
    if not 0 <= penalty < np.inf:
        raise ValueError(
            f"the penalty must be a finite number from 0 up, got {penalty}"
        )
    is_valid = (
        F.col("sentiment_label").isin(*LABELS)
        & F.isnotnull("bank_name")
        & F.isnotnull("review_date")
    )
    counts = F.count("*").alias("reviews"), F.count_if(has_label(NEGATIVE)).alias(
        "negatives"
    )
    daily = (
        scored.filter(is_valid)
        .groupBy("bank_name", F.col("review_date").cast("date").alias("day"))
        .agg(*counts)
    )

    def segment_bank(table: pa.Table) -> pa.Table:
        days = table.sort_by("day")
        review_counts = days["reviews"].to_numpy()
        negative_counts = days["negatives"].to_numpy()
        starts, stops = np.array(
            list(pairwise(find_change_points(review_counts, negative_counts, penalty)))
        ).T
        period_numbers = np.arange(1, len(starts) + 1, dtype=np.int32)
        date_bounds = map(days["day"].take, (starts, stops - 1))
        sums = (
            np.add.reduceat(daily_counts, starts)
            for daily_counts in (review_counts, negative_counts)
        )
        return pa.table(
            [days["bank_name"].take(starts), period_numbers, *date_bounds, *sums],
            list(PERIODS_SCHEMA),
        )

    # An explicit partition count stops AQE from coalescing partitions that are small but expensive to compute.
    repartitioned = daily.repartition(
        scored.sparkSession.sparkContext.defaultParallelism, "bank_name"
    )
    return repartitioned.groupBy("bank_name").applyInArrow(
        segment_bank, to_ddl(PERIODS_SCHEMA)
    )


def find_change_points(
    review_counts: np.ndarray, negative_counts: np.ndarray, penalty: float
) -> list[int]:
    """Return the start index of each period in the daily counts, followed by the number of days.

    A period costs ``penalty`` minus twice its log-likelihood. Among segmentations whose total cost is within
    ``COST_TOLERANCE`` of the minimum, ties are broken by fewest periods, then by earliest change points.
    """
    num_days = len(review_counts)
    cum_reviews = np.append(0, np.cumsum(review_counts))
    cum_negatives = np.append(0, np.cumsum(negative_counts))
    # For each suffix of the series, track the minimum total cost, the lowest total per period count among the totals
    # tied with that minimum, and the (stop, cost) of each first period that can lead to such a total.
    min_costs = np.zeros(num_days + 1)
    tied_costs = {num_days: {0: 0.0}}
    first_periods = {}
    stops = np.array([num_days])
    for start in reversed(range(num_days)):
        counts = (
            cum_reviews[stops] - cum_reviews[start],
            cum_negatives[stops] - cum_negatives[start],
        )
        costs = penalty + _binomial_deviance(*counts)
        totals = costs + min_costs[stops]
        min_costs[start] = totals.min()
        limit = min_costs[start] + COST_TOLERANCE
        first_periods[start] = list(
            zip(
                stops[totals <= limit].tolist(),
                costs[totals <= limit].tolist(),
                strict=True,
            )
        )
        candidates = (
            (cost + suffix_cost, count + 1)
            for stop, cost in first_periods[start]
            for count, suffix_cost in tied_costs[stop].items()
        )
        tied_costs[start] = _pareto_frontier(
            candidate for candidate in candidates if candidate[0] <= limit
        )
        # Splitting a period never lowers its likelihood, so prune stops that exceed the limit by more than the penalty.
        stops = np.append(start, stops[totals <= limit + penalty])

    boundaries, budget = [0], min_costs[0] + COST_TOLERANCE
    for count in reversed(range(min(tied_costs[0]))):
        totals = [
            (stop, cost, cost + tied_costs[stop].get(count, np.inf))
            for stop, cost in first_periods[boundaries[-1]]
        ]
        # Floating-point error must not push the budget below the cost of the best remaining segmentation.
        budget = max(budget, tied_costs[boundaries[-1]][count + 1])
        stop, cost = next(
            (stop, cost) for stop, cost, total in totals if total <= budget
        )
        boundaries.append(stop)
        budget -= cost
    return boundaries


def _pareto_frontier(
    totals_and_counts: Iterable[tuple[float, int]],
) -> dict[int, float]:
    """Return the lowest total cost per period count, dropping counts where fewer periods cost the same or less."""
    frontier = {}
    for total, count in sorted(totals_and_counts):
        if count < min(frontier, default=np.inf):
            frontier[count] = total
    return frontier


def _binomial_deviance(
    review_counts: np.ndarray, negative_counts: np.ndarray
) -> np.ndarray:
    """Return minus twice the log-likelihood of the negative counts at their observed rate."""
    return -2 * sum(
        count * np.log(np.maximum(count, 1) / review_counts)
        for count in (negative_counts, review_counts - negative_counts)
    )
