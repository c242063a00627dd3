"""Aggregates over scored reviews. NaN is treated as null throughout."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.labels import (
    LABELS,
    NEGATIVE,
    POSITIVE,
    has_label,
    label_counts,
    label_percentages,
)
from starsift.functions.numbers import (
    COMPARISON_DECIMALS,
    nan_to_null,
    percentage,
    format_rating,
)
from starsift.plans.joins import join_lookup
from starsift.plans.ranking import top_n, with_average_ranks


def _score() -> Column:
    return nan_to_null("sentiment_score")


def _avg_score_for_label(label: str) -> Column:
    return F.coalesce(F.avg(F.when(has_label(label), _score())), F.lit(0.0)).alias(
        f"avg_{label}_score"
    )


def _explode_scopes(
    reviews: DataFrame, categories: dict[str, Column], scope_column: str = "scope"
) -> DataFrame:
    """Emit each row once per scope with a non-null ``category``, so that one aggregation covers all scopes."""
    scopes = F.create_map(
        *(
            arg
            for name, category in categories.items()
            for arg in (F.lit(name), category)
        )
    )
    return reviews.select(
        "*", F.explode(scopes).alias(scope_column, "category")
    ).filter("category IS NOT NULL")


def summarize_overall_sentiment(scored: DataFrame) -> DataFrame:
    """Return one report row: label counts, percentages (2 decimals), and score means and stddev (4 decimals)."""
    unrounded = scored.agg(
        F.count("*").alias("total_reviews"),
        *label_counts("reviews"),
        *label_percentages(*LABELS),
        F.coalesce(F.avg(_score()), F.lit(0.0)).alias("avg_sentiment_score"),
        _avg_score_for_label(POSITIVE),
        _avg_score_for_label(NEGATIVE),
        F.stddev_samp(_score()).alias("sentiment_std"),
    )
    decimals = {
        name: 2 if name.endswith("_percentage") else 4
        for name, dtype in unrounded.dtypes
        if dtype == "double"
    }
    return unrounded.withColumns(
        {name: F.round(name, scale) for name, scale in decimals.items()}
    )


def score_statistics(scored: DataFrame) -> DataFrame:
    """Return one row with the counts and the unrounded means, standard deviation, min and max of the scores."""
    score = _score()
    return scored.agg(
        F.count("*").alias("total_reviews"),
        F.count(score).alias("scored_reviews"),
        F.avg(score).alias("avg_score"),
        F.stddev_samp(score).alias("std_score"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
        _avg_score_for_label(POSITIVE),
        _avg_score_for_label(NEGATIVE),
    )


def _aggregate_sentiment(scored: DataFrame, *keys: str) -> DataFrame:
    return (
        scored.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("total_reviews"),
            *label_counts(),
            *label_percentages(POSITIVE, NEGATIVE),
            F.avg(_score()).alias("avg_sentiment_score"),
            F.stddev_samp(_score()).alias("sentiment_std"),
        )
    )


def summarize_sentiment_by_rating(scored: DataFrame) -> DataFrame:
    """Return label counts and percentages, and the score's mean and standard deviation, for each star rating."""
    return _aggregate_sentiment(scored, "rating")


def summarize_sentiment_by_bank_rating(scored: DataFrame) -> DataFrame:
    """Return label counts and percentages, and the mean score, for each bank and star rating."""
    return _aggregate_sentiment(scored, "bank_name", "rating").drop("sentiment_std")


def _aggregate_by_rating_and_bank(scored: DataFrame) -> DataFrame:
    """Pre-aggregate by rating and bank into sums that roll up to any coarser grain. Missing key columns are skipped."""
    keys = [name for name in ("rating", "bank_name") if name in scored.columns]
    return scored.groupBy(*keys).agg(
        F.count("*").alias("reviews"),
        *label_counts(),
        F.sum(_score()).alias("score_sum"),
        F.count(_score()).alias("scores"),
    )


def sentiment_summary(scored: DataFrame) -> DataFrame:
    """Return label percentages and the mean score overall, per rating and per bank.

    ``neutral_percentage`` is null except on the overall row.
    """
    categories = {"overall": F.lit("all")}
    if "rating" in scored.columns:
        categories["by_rating"] = F.concat(
            F.lit("rating_"), format_rating(nan_to_null("rating"))
        )
    if "bank_name" in scored.columns:
        categories["by_bank"] = F.col("bank_name")
    summary = (
        _explode_scopes(_aggregate_by_rating_and_bank(scored), categories)
        .groupBy("scope", "category")
        .agg(
            F.sum("reviews").alias("total_reviews"),
            *(
                percentage(F.sum(f"{label}_count"), F.sum("reviews")).alias(
                    f"{label}_percentage"
                )
                for label in LABELS
            ),
            F.expr("try_divide(sum(score_sum), sum(scores)) AS avg_sentiment_score"),
        )
    )
    return summary.withColumn(
        "neutral_percentage", F.expr("if(scope = 'overall', neutral_percentage, NULL)")
    )


def label_crosstab(scored: DataFrame) -> DataFrame:
    """Return each label's share, from 0 to 1, of the labelled reviews per bank and per rating."""
    partial_aggs = _aggregate_by_rating_and_bank(
        scored.filter(F.col("sentiment_label").isin(*LABELS))
    )
    categories = {
        "bank": F.col("bank_name"),
        "rating": format_rating(nan_to_null("rating")),
    }
    return (
        _explode_scopes(partial_aggs, categories, "dimension")
        .groupBy("dimension", "category")
        .agg(
            F.sum("reviews").alias("review_count"),
            *(
                F.expr(f"sum({label}_count) / sum(reviews) AS {label}_share")
                for label in LABELS
            ),
        )
    )


def label_distribution(scored: DataFrame) -> DataFrame:
    """Return each label's count and percentage. The denominator includes unlabelled reviews."""
    counts = scored.groupBy("sentiment_label").agg(F.count("*").alias("review_count"))
    distribution = counts.withColumn(
        "percentage", percentage("review_count", F.expr("sum(review_count) OVER ()"))
    )
    return distribution.filter("sentiment_label IS NOT NULL")


def compute_method_agreement(scored_by_both: DataFrame) -> DataFrame:
    """Return the confusion matrix of model and lexicon labels, with the overall agreement rate on every row."""
    pair_counts = scored_by_both.groupBy("model_label", "lexicon_label").agg(
        F.count("*").alias("review_count")
    )
    return pair_counts.selectExpr(
        "*",
        "100 * review_count / sum(review_count) OVER () AS percentage",
        "sum(if(model_label = lexicon_label, review_count, 0)) OVER () / sum(review_count) OVER () AS agreement_rate",
    ).selectExpr("*", "100 * agreement_rate AS agreement_percentage")


def score_histogram(scored: DataFrame, bins: int = 30) -> DataFrame:
    """Count reviews in ``bins`` equal-width bins over [-1, 1], including empty ones. Edges belong to the upper bin."""
    half_bins = f"double({bins} / 2)"
    binned = scored.filter("sentiment_score BETWEEN -1 AND 1").selectExpr(
        f"least(floor(round({half_bins} * (sentiment_score + 1), {COMPARISON_DECIMALS})), {bins - 1}) AS bin",
        "1 AS reviews",
    )
    all_bins = scored.sparkSession.range(bins, numPartitions=1).selectExpr(
        "id AS bin", "0 AS reviews"
    )
    counts = (
        binned.unionByName(all_bins)
        .groupBy("bin")
        .agg(F.sum("reviews").alias("review_count"))
    )
    return counts.selectExpr(
        "int(bin) AS bin",
        f"(bin - {half_bins}) / {half_bins} AS bin_start",
        f"(bin + 1 - {half_bins}) / {half_bins} AS bin_end",
        "review_count",
    )


def bank_scores(scored: DataFrame) -> DataFrame:
    """Return the review count, mean score and positive percentage of each bank with a non-null name and score."""
    metrics = [
        F.count("*").alias("review_count"),
        F.avg(_score()).alias("avg_score"),
        *label_percentages(POSITIVE),
    ]
    return (
        scored.groupBy("bank_name")
        .agg(*metrics)
        .dropna(subset=["bank_name", "avg_score"])
    )


def bank_leaderboard(scored: DataFrame, count: int = 3) -> DataFrame:
    """Return the top ``count`` banks by mean score. Ranking uses the displayed value, rounded to 3 decimals."""
    rounded = bank_scores(scored).withColumns(
        {name: F.round(name, 3) for name in ("avg_score", "positive_percentage")}
    )
    return top_n(
        rounded, [F.desc("avg_score"), "bank_name"], count, "bank_rank"
    ).select("bank_rank", *rounded.columns)


def get_best_and_worst_banks(scored: DataFrame) -> DataFrame:
    """Return two rows: the banks with the highest and the lowest mean score. Ties are broken by ascending name."""
    rounded_score = f"round(avg_score, {COMPARISON_DECIMALS})"
    extremes = bank_scores(scored).selectExpr(
        f"min_by((bank_name, avg_score), (-{rounded_score}, bank_name)) AS best_bank",
        f"min_by((bank_name, avg_score), ({rounded_score}, bank_name)) AS worst_bank",
    )
    return (
        extremes.unpivot([], None, "standing", "bank")
        .filter("bank IS NOT NULL")
        .select("standing", "bank.*")
    )


def rating_sentiment_correlation(scored: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations of rating and score, overall and per bank; null if either is constant."""
    group_keys = ["scope", "category"]
    pairs = scored.select("bank_name", "rating", "sentiment_score").dropna(
        subset=["rating", "sentiment_score"]
    )
    scoped = _explode_scopes(
        pairs, {"overall": F.lit("all"), "by_bank": F.col("bank_name")}
    )

    # A group has few distinct ratings but can have as many scores as reviews, so scores are ranked in buckets.
    pair_counts = scoped.groupBy(*group_keys, "rating", "sentiment_score").count()
    ranked = with_average_ranks(
        pair_counts, group_keys, "sentiment_score", "count", "score_rank"
    )
    group_window = Window.partitionBy(*group_keys)
    cumulative_window = Window.partitionBy(*group_keys).orderBy("rating")
    total_reviews = F.sum("reviews").over(group_window)
    rating_stats = (
        scoped.groupBy(*group_keys, "rating")
        .agg(F.count("*").alias("reviews"), F.sum("sentiment_score").alias("score_sum"))
        .select(
            *group_keys,
            "rating",
            (
                F.sum("reviews").over(cumulative_window) - F.expr("(reviews - 1) / 2")
            ).alias("rating_rank"),
            (F.expr("sum(rating * reviews)").over(group_window) / total_reviews).alias(
                "mean_rating"
            ),
            (F.sum("score_sum").over(group_window) / total_reviews).alias("mean_score"),
            ((total_reviews + 1) / 2).alias("mean_rank"),
        )
    )

    def weighted_correlation(x: str, y: str) -> Column:
        has_variance = (
            "min(rating) < max(rating) AND min(sentiment_score) < max(sentiment_score)"
        )
        coefficient = f"try_divide(sum(count * {x} * {y}), sqrt(sum(count * {x} * {x}) * sum(count * {y} * {y})))"
        return F.expr(
            f"if({has_variance}, round({coefficient}, {COMPARISON_DECIMALS}), NULL)"
        )

    return (
        join_lookup(
            ranked,
            rating_stats,
            [*group_keys, "rating"],
            "inner",
            salt_by=["sentiment_score"],
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("review_count"),
            weighted_correlation(
                "(rating - mean_rating)", "(sentiment_score - mean_score)"
            ).alias("pearson"),
            weighted_correlation(
                "(rating_rank - mean_rank)", "(score_rank - mean_rank)"
            ).alias("spearman"),
        )
    )
