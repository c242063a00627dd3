"""Data profiling for reviews: missing values, duplicates, ratings and text lengths."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.numbers import nan_to_null, percentage
from starsift.plans.reuse import materialize

ALL_BANKS_CODE = "ALL"

_MIN_DENSITY = 1e-12
# A HyperLogLog sketch with 2**14 registers estimates distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def profile_missing_values(
    reviews: DataFrame,
    columns: Sequence[str] = ("reply_content", "review_version", "rating"),
    by: str = "bank_name",
) -> DataFrame:
    """Count null and NaN values per bank and column."""
    dtypes = dict(reviews.dtypes)

    def n_missing(name: str) -> Column:
        return F.count_if(
            F.isnull(nan_to_null(name) if dtypes[name] in ("double", "float") else name)
        ).alias(name)

    counts = (
        reviews.filter(F.isnotnull(by))
        .groupBy(by)
        .agg(F.count("*").alias("total_reviews"), *map(n_missing, columns))
    )
    profile = counts.unpivot(
        [by, "total_reviews"], list(columns), "column_name", "missing_count"
    )
    return profile.withColumn(
        "missing_percentage", percentage("missing_count", "total_reviews")
    )


def count_duplicates(reviews: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with the total, distinct and duplicate row counts by ``keys``, and the largest group size."""
    return (
        reviews.groupBy(*keys)
        .count()
        .selectExpr(
            "coalesce(sum(count), 0) AS total_rows",
            "count(*) AS distinct_rows",
            "coalesce(sum(count - 1), 0) AS duplicate_rows",
            "coalesce(max(count), 0) AS most_copies",
        )
    )


def reviews_per_bank(reviews: DataFrame, by: str = "bank_code") -> DataFrame:
    """Count reviews per bank."""
    return (
        reviews.filter(F.isnotnull(by))
        .groupBy(by)
        .agg(F.count("*").alias("review_count"))
    )


def avg_rating_by_bank(reviews: DataFrame, by: str = "bank_name") -> DataFrame:
    """Return each bank's unrounded mean rating, in descending order."""
    means = (
        reviews.filter(F.isnotnull(by))
        .groupBy(by)
        .agg(F.avg(nan_to_null("rating")).alias("avg_rating"))
    )
    return means.orderBy(F.desc("avg_rating"), by)


def rating_distribution(reviews: DataFrame, by: str = "bank_code") -> DataFrame:
    """Count reviews per star rating, overall and per bank. ``total_reviews`` includes unrated reviews."""
    counts = reviews.groupingSets([["rating"], [by, "rating"]], by, "rating").agg(
        F.expr("if(grouping_id() = 0, 'by_bank', 'overall') AS scope"),
        F.count("*").alias("review_count"),
    )
    bank = (
        F.when(F.col("scope") == "overall", ALL_BANKS_CODE)
        .otherwise(F.col(by))
        .alias(by)
    )
    total = (
        F.sum("review_count")
        .over(Window.partitionBy("scope", by))
        .alias("total_reviews")
    )
    return counts.select("scope", bank, "rating", "review_count", total).dropna(
        subset=[by, "rating"]
    )


def compute_collection_coverage(
    collected: DataFrame, processed: DataFrame, by: str = "bank_code"
) -> DataFrame:
    """Count each bank's reviews before and after cleaning, with rating, length and date statistics for those kept."""
    processed_stats = processed.groupBy(by).agg(
        F.count("*").alias("kept_reviews"),
        F.avg("rating").alias("avg_rating"),
        F.avg("text_length").alias("avg_text_length"),
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
    )
    totals = reviews_per_bank(collected, by).withColumnRenamed(
        "review_count", "collected_reviews"
    )
    return totals.join(processed_stats, by, "left").fillna({"kept_reviews": 0})


def _count_text_lengths(reviews: DataFrame, by: str) -> DataFrame:
    """Count reviews per bank and text length, adding the global minimum (``lo``) and maximum (``hi``) length."""
    counts = materialize(
        reviews.dropna(subset=[by, "text_length"]).groupBy(by, "text_length").count()
    )
    bounds = counts.selectExpr(
        "struct(min(text_length) AS lo, max(text_length) AS hi)"
    ).scalar()
    return counts.withColumn("extremes", bounds).select(
        by, "text_length", "count", "extremes.*"
    )


def text_length_histogram(
    reviews: DataFrame, bins: int = 50, by: str = "bank_code"
) -> DataFrame:
    """Compute each bank's text length histogram, using equal-width bins shared by all banks. Includes empty bins."""
    bin_index = F.expr(
        f"if(hi = lo, 0, int(least((text_length - lo) * {bins} DIV (hi - lo), {bins - 1}))) AS bin"
    )
    bin_counts = (
        _count_text_lengths(reviews, by)
        .groupBy(by, "lo", "hi", bin_index)
        .agg(F.sum("count").alias("count"))
    )
    per_bank = bin_counts.groupBy(by, "lo", "hi").agg(
        F.expr("map_from_entries(collect_list((bin, count))) AS counts")
    )
    return per_bank.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin"
    ).selectExpr(
        by,
        "bin",
        f"lo + bin * (hi - lo) / {bins} AS bin_start",
        f"lo + (bin + 1) * (hi - lo) / {bins} AS bin_end",
        "coalesce(counts[bin], 0) AS review_count",
    )


def estimate_text_length_density(
    reviews: DataFrame, points: int = 200, by: str = "bank_code"
) -> DataFrame:
    """Compute a Gaussian kernel density estimate of each bank's text lengths on a shared grid, using Scott's rule.

    Reviews of equal length share one weighted kernel, so the cost depends on the number of distinct lengths.
    Banks with fewer than two distinct lengths are omitted.
    """
    bank_window = f"OVER (PARTITION BY {by})"
    # The input is small, but each row explodes into a full grid, so repartition to use all cores.
    counts = _count_text_lengths(reviews, by).repartition(
        reviews.sparkSession.sparkContext.defaultParallelism, by
    )
    centred = counts.selectExpr(
        "*",
        f"sum(count) {bank_window} AS n",
        f"count(*) {bank_window} AS lengths",
        f"text_length - sum(count * text_length) {bank_window} / sum(count) {bank_window} AS deviation",
    )
    kernels = centred.filter("lengths > 1").selectExpr(
        "*",
        f"sqrt(sum(count * deviation * deviation) {bank_window} / (n - 1)) * pow(n, -0.2) AS bandwidth",
    )
    grid = kernels.selectExpr(
        "*", f"explode(sequence(0, {points - 1})) AS grid_index"
    ).selectExpr("*", f"lo + grid_index * (hi - lo) / {points - 1} AS grid_length")
    gaussian_pdf = "exp(-0.5 * pow((grid_length - text_length) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))"
    densities = grid.groupBy(by, "grid_index", "grid_length", "bandwidth").agg(
        F.expr(f"sum(count / n * {gaussian_pdf}) AS density")
    )
    return densities.withColumn(
        "density", F.expr(f"if(density < {_MIN_DENSITY}, 0, density)")
    )


def approx_bank_profile(reviews: DataFrame, by: str = "bank_code") -> DataFrame:
    """Estimate distinct reviews, distinct users and length quantiles per bank in one pass with fixed-size sketches."""

    def approx_distinct(name: str) -> Column:
        # Hash the value first, because the sketch ignores empty strings.
        hashed = F.when(F.isnotnull(name), F.xxhash64(name))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _SKETCH_BITS))

    estimates = (
        reviews.filter(F.isnotnull(by))
        .groupBy(by)
        .agg(
            F.count("*").alias("row_count"),
            approx_distinct("review_id").alias("distinct_reviews"),
            approx_distinct("user_name").alias("distinct_users"),
            F.percentile_approx(
                F.length("review_text"), [0.5, 0.95], _QUANTILE_ACCURACY
            ).alias("lengths"),
        )
    )
    quantiles = (
        "bigint(lengths[0]) AS median_length",
        "bigint(lengths[1]) AS p95_length",
    )
    return estimates.selectExpr("* EXCEPT (lengths)", *quantiles)
