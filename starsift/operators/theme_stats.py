"""Aggregations over reviews with ``identified_themes``. A mention is one (review, theme) pair.

Every operator first aggregates the reviews to a few rows per theme, then computes rankings and percentages on those.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.labels import (
    LABELS,
    NEGATIVE,
    POSITIVE,
    has_label,
    label_counts,
)
from starsift.functions.numbers import COMPARISON_DECIMALS, nan_to_null
from starsift.operators.themes import theme_mentions
from starsift.plans.joins import join_new_columns
from starsift.plans.ranking import top_n, top_n_per_group
from starsift.schemas import ROW_KEY

# Chi-square critical value for p = 0.05 at one degree of freedom.
CHI_SQUARE_CRITICAL_VALUE = 3.841459


def theme_ranking_order() -> list[Column | str]:
    """Return the sort order for theme rankings: mentions descending, with ties broken alphabetically."""
    return [F.desc("mentions"), "theme"]


def count_mentions(
    themed: DataFrame, keys: list[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Count ``mentions`` grouped by ``keys`` and theme.

    Summing ``first_mentions`` over all themes, including the null theme, gives the review count.
    """
    count_aggs = [
        F.count("theme").alias("mentions"),
        F.count_if("is_first_mention").alias("first_mentions"),
    ]
    return theme_mentions(themed).groupBy(*keys, "theme").agg(*count_aggs, *extra_aggs)


def join_sentiment_themes(
    scored: DataFrame, themed: DataFrame, key: str = ROW_KEY
) -> DataFrame:
    """Inner join the sentiment and theme outputs on ``key``, keeping the columns of both."""
    return join_new_columns(scored, themed, key, "inner")


def theme_distribution(themed: DataFrame, count: int = 15) -> DataFrame:
    """Return the most mentioned themes with their percentage of all reviews and of all mentions."""
    percentages = count_mentions(themed, []).selectExpr(
        "theme",
        "mentions",
        "100 * mentions / sum(first_mentions) OVER () AS review_percentage",
        "try_divide(100 * mentions, sum(mentions) OVER ()) AS mention_percentage",
    )
    ranked = top_n(
        percentages.filter("theme IS NOT NULL"),
        theme_ranking_order(),
        count,
        "theme_rank",
    )
    return ranked.select(
        "theme", "theme_rank", "mentions", "review_percentage", "mention_percentage"
    )


def theme_overview(themed: DataFrame) -> DataFrame:
    """Return a single-row summary of theme coverage, distinct themes and average mentions per review."""
    totals = count_mentions(themed, []).selectExpr(
        "coalesce(sum(first_mentions), 0) AS total_reviews",
        "coalesce(sum(if(theme IS NULL, 0, first_mentions)), 0) AS reviews_with_themes",
        "count(theme) AS unique_themes",
        "coalesce(sum(mentions) / sum(first_mentions), 0) AS average_themes_per_review",
    )
    return totals.selectExpr(
        "*",
        "try_divide(100 * reviews_with_themes, total_reviews) AS coverage_percentage",
    )


def theme_cooccurrence(themed: DataFrame, count: int = 10) -> DataFrame:
    """Return the symmetric co-occurrence matrix of review counts for the top themes of multi-theme reviews."""
    theme_set = F.expr(
        "if(size(identified_themes) > 1, sort_array(array_distinct(identified_themes)), NULL) AS themes"
    )
    combinations = themed.groupBy(theme_set).count()
    cooccurrences = (
        combinations.selectExpr("*", "explode_outer(themes) AS theme")
        .selectExpr("theme", "count", "explode_outer(themes) AS partner")
        .filter("partner IS NOT NULL")
        .groupBy("theme", "partner")
        .agg(F.sum("count").alias("shared"))
        .groupBy("theme")
        .agg(
            F.max("shared").alias("mentions"),
            F.expr("map_from_entries(collect_list((partner, shared))) AS shared"),
        )
    )
    top_themes = top_n(
        cooccurrences, theme_ranking_order(), count, "theme_rank"
    ).selectExpr("*", "collect_list(theme) OVER () AS axis")
    return top_themes.selectExpr(
        "theme AS theme_a", "shared", "explode(axis) AS theme_b"
    ).selectExpr(
        "theme_a",
        "theme_b",
        "if(theme_a = theme_b, 0, coalesce(shared[theme_b], 0)) AS review_count",
    )


def theme_rating_quartiles(themed: DataFrame, count: int = 5) -> DataFrame:
    """Compute the exact min, quartiles and max rating of the most mentioned themes from counts per star rating."""
    per_rating = count_mentions(themed, [nan_to_null("rating").alias("rating")]).filter(
        "theme IS NOT NULL"
    )
    per_theme = per_rating.groupBy("theme").agg(
        F.expr("sum(if(rating IS NULL, 0, mentions)) AS rated_reviews"),
        F.expr(
            "percentile(rating, array(0, 0.25, 0.5, 0.75, 1), mentions) AS quantiles"
        ),
        F.sum("mentions").alias("mentions"),
    )
    names = ("min_rating", "q1", "median_rating", "q3", "max_rating")
    quantile_columns = (
        F.get("quantiles", index).alias(name) for index, name in enumerate(names)
    )
    return (
        per_theme.orderBy(*theme_ranking_order())
        .limit(count)
        .select("theme", "mentions", "rated_reviews", *quantile_columns)
    )


def theme_sentiment(
    themed: DataFrame, count: int = 10, min_mentions: int = 5
) -> DataFrame:
    """Return the top themes by mean sentiment score, among those with at least ``min_mentions`` scored mentions."""
    avg_scores = count_mentions(
        themed.dropna(subset="sentiment_score"),
        [],
        F.avg("sentiment_score").alias("avg_score"),
    )
    sort_order = [F.round("avg_score", COMPARISON_DECIMALS).desc(), "theme"]
    ranked = top_n(
        avg_scores.filter(F.col("mentions") >= max(min_mentions, 1)),
        sort_order,
        count,
        "score_rank",
    )
    return ranked.select("theme", "score_rank", "mentions", "avg_score")


def theme_label_counts(themed: DataFrame, count: int = 5) -> DataFrame:
    """Count positive, neutral and negative reviews for the most mentioned themes."""
    counts = count_mentions(themed, [], *label_counts()).filter("theme IS NOT NULL")
    ranked = top_n(counts, theme_ranking_order(), count, "theme_rank")
    return ranked.select(
        "theme",
        "theme_rank",
        "mentions",
        "positive_count",
        "neutral_count",
        "negative_count",
    )


def top_themes_by_polarity(themed: DataFrame, count: int = 3) -> DataFrame:
    """Return the top themes of positive and of negative reviews, with their percentage of that label's mentions."""
    polar_reviews = themed.filter(F.col("sentiment_label").isin(POSITIVE, NEGATIVE))
    counts = count_mentions(polar_reviews, ["sentiment_label"]).filter(
        "theme IS NOT NULL"
    )
    percentage_sql = "100 * mentions / sum(mentions) OVER (PARTITION BY sentiment_label) AS mention_percentage"
    ranked = top_n_per_group(
        counts.selectExpr("*", percentage_sql),
        ["sentiment_label"],
        theme_ranking_order(),
        count,
        "theme_rank",
    )
    return ranked.select(
        "sentiment_label", "theme_rank", "theme", "mentions", "mention_percentage"
    )


def theme_polarity_contrast(themed: DataFrame, count: int = 5) -> DataFrame:
    """Pivot the top positive and negative themes into one mention count column per label.

    The count is 0 where a theme is not among that label's top themes. The result is empty unless both labels have
    mentions.
    """
    polarity_aggs = (
        F.expr(f"sum(if(sentiment_label = '{label}', mentions, 0)) AS {label}_mentions")
        for label in (POSITIVE, NEGATIVE)
    )
    contrast = (
        top_themes_by_polarity(themed, count).groupBy("theme").agg(*polarity_aggs)
    )
    has_both = F.expr(
        "max(positive_mentions) OVER () > 0 AND max(negative_mentions) OVER () > 0"
    )
    return contrast.withColumn("has_both", has_both).filter("has_both").drop("has_both")


def rank_improvement_priorities(themed: DataFrame) -> DataFrame:
    """Rank each bank's themes by the ``correlation`` (phi coefficient) between theme presence and a negative label.

    Reviews without a bank or a valid sentiment label are excluded. The correlation and its chi-square statistic are
    null when all of a bank's reviews have the theme, or when all or none of them are negative.
    """
    labelled = themed.filter(
        F.col("sentiment_label").isin(*LABELS) & F.isnotnull("bank_name")
    )
    counts = count_mentions(
        labelled.withColumn("identified_themes", F.array_distinct("identified_themes")),
        ["bank_name"],
        F.count_if(has_label(NEGATIVE)).alias("negative_mentions"),
        F.count_if(has_label(NEGATIVE) & F.col("is_first_mention")).alias(
            "first_negatives"
        ),
    )
    bank_window = Window.partitionBy("bank_name")
    totals = {
        "total_reviews": F.sum("first_mentions").over(bank_window),
        "negative_reviews": F.sum("first_negatives").over(bank_window),
    }
    # Cast to decimal to keep the products exact, so independent variables give exactly 0 at any review count.
    numerator_sql = "total_reviews::decimal(18) * negative_mentions - mentions::decimal(18) * negative_reviews"
    marginal_product_sql = "double(mentions) * (total_reviews - mentions) * negative_reviews * (total_reviews - negative_reviews)"
    correlation = F.expr(
        f"try_divide(double({numerator_sql}), sqrt({marginal_product_sql}))"
    )
    with_correlation = (
        counts.withColumns(totals)
        .filter("theme IS NOT NULL")
        .withColumn("correlation", correlation)
    )
    rank = F.row_number().over(
        bank_window.orderBy(
            F.round("correlation", COMPARISON_DECIMALS).desc_nulls_last(), "theme"
        )
    )
    metric_columns = (
        "total_reviews",
        "negative_reviews",
        "mentions",
        "negative_mentions",
        "correlation",
    )
    return (
        with_correlation.select(
            "bank_name", "theme", rank.alias("priority_rank"), *metric_columns
        )
        .withColumn("chi_square", F.expr("total_reviews * correlation * correlation"))
        .withColumn(
            "is_significant",
            F.coalesce(F.col("chi_square") > CHI_SQUARE_CRITICAL_VALUE, F.lit(False)),
        )
    )
