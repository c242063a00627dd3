"""Sentiment and theme trends over time and across app versions.

Window functions here run on pre-aggregated rows, so skew in the number of reviews per bank does not affect their
partition sizes.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starsift.functions.dates import month_index
from starsift.functions.labels import (
    NEGATIVE,
    has_label,
    label_counts,
    label_percentages,
)
from starsift.functions.numbers import nan_to_null, percentage
from starsift.operators.theme_stats import count_mentions


def _month_start() -> Column:
    return F.trunc("review_date", "month").alias("month_start")


def _month_range_window(partition_keys: list[str], start: int, end: int) -> WindowSpec:
    """Return a range window from ``start`` to ``end`` calendar months relative to the current row.

    Months without rows still count towards the range.
    """
    return (
        Window.partitionBy(*partition_keys)
        .orderBy(month_index("month_start"))
        .rangeBetween(start, end)
    )


def negative_mentions() -> Column:
    """Return an aggregate expression that counts theme mentions in negative reviews."""
    return F.count_if(has_label(NEGATIVE)).alias("negative_mentions")


def daily_sentiment(scored: DataFrame, group_column: str = "bank_id") -> DataFrame:
    """Compute label counts, mean score and mean rating per bank and day. Supports streaming DataFrames."""
    return scored.groupBy(group_column, "review_date").agg(
        F.count("*").alias("review_count"),
        *label_counts(),
        F.avg(nan_to_null("sentiment_score")).alias("avg_score"),
        F.avg(nan_to_null("rating")).alias("avg_rating"),
    )


def compute_monthly_bank_trends(scored: DataFrame) -> DataFrame:
    """Compute monthly rating and sentiment per bank, with the previous month's and three-month moving average scores."""
    score = nan_to_null("sentiment_score")
    monthly_stats = scored.groupBy("bank_name", _month_start()).agg(
        F.count("*").alias("review_count"),
        *label_percentages(NEGATIVE),
        F.avg(nan_to_null("rating")).alias("avg_rating"),
        F.avg(score).alias("avg_score"),
        F.sum(score).alias("score_sum"),
        F.count(score).alias("scores"),
    )
    rolling_window = _month_range_window(["bank_name"], -2, 0)
    trend_columns = {
        "previous_avg_score": F.max("avg_score").over(
            _month_range_window(["bank_name"], -1, -1)
        ),
        "avg_score_3_months": F.try_divide(
            F.sum("score_sum").over(rolling_window),
            F.sum("scores").over(rolling_window),
        ),
    }
    return monthly_stats.withColumns(trend_columns).drop("score_sum", "scores")


def monthly_theme_trends(themed: DataFrame) -> DataFrame:
    """Compute each theme's percentage of a bank's reviews per month, along with the previous month's percentage.

    ``previous_percentage`` is 0 if the bank had reviews but none with the theme, and null if it had no reviews.
    """
    counts = count_mentions(themed, ["bank_name", _month_start()], negative_mentions())
    with_totals = counts.withColumns(
        {
            "reviews": F.sum("first_mentions").over(
                _month_range_window(["bank_name"], 0, 0)
            ),
            "previous_reviews": F.sum("first_mentions").over(
                _month_range_window(["bank_name"], -1, -1)
            ),
        }
    )
    previous_mentions = F.coalesce(
        F.sum("mentions").over(_month_range_window(["bank_name", "theme"], -1, -1)),
        F.lit(0),
    )
    return with_totals.filter("theme IS NOT NULL").select(
        "bank_name",
        "month_start",
        "theme",
        "mentions",
        "negative_mentions",
        percentage("mentions", "reviews").alias("review_percentage"),
        percentage(previous_mentions, "previous_reviews").alias("previous_percentage"),
    )


def version_sentiment(themed: DataFrame) -> DataFrame:
    """Compute rating, sentiment and the top negative theme per app version, along with the bank's mean score."""
    version_keys = ["bank_name", "review_version"]
    partial_aggs = []
    for name in ("rating", "sentiment_score"):
        first_mention_value = F.when(F.col("is_first_mention"), nan_to_null(name))
        partial_aggs += [
            F.sum(first_mention_value).alias(f"{name}_sum"),
            F.count(first_mention_value).alias(f"{name}s"),
        ]
    negative_reviews = F.count_if(
        F.col("is_first_mention") & has_label(NEGATIVE)
    ).alias("negative_reviews")
    per_theme = count_mentions(
        themed.filter("bank_name IS NOT NULL"),
        version_keys,
        negative_mentions(),
        negative_reviews,
        *partial_aggs,
    )
    per_version = per_theme.groupBy(*version_keys).agg(
        F.expr("sum(first_mentions) AS review_count"),
        F.expr("try_divide(sum(rating_sum), sum(ratings)) AS avg_rating"),
        F.expr("sum(sentiment_score_sum) AS score_sum"),
        F.expr("sum(sentiment_scores) AS scores"),
        F.expr(
            "100 * sum(negative_reviews) / sum(first_mentions) AS negative_percentage"
        ),
        F.expr(
            "min_by(theme, (-negative_mentions, theme)) FILTER (WHERE negative_mentions > 0 AND theme IS NOT NULL)"
        ).alias("top_negative_theme"),
    )
    bank_window = Window.partitionBy("bank_name")
    return per_version.select(
        *version_keys,
        "review_count",
        "avg_rating",
        F.try_divide("score_sum", "scores").alias("avg_score"),
        F.try_divide(
            F.sum("score_sum").over(bank_window), F.sum("scores").over(bank_window)
        ).alias("bank_avg_score"),
        "negative_percentage",
        "top_negative_theme",
    )
