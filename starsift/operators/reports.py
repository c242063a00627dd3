"""Reports that combine several aggregates into one document or table.

A nested report is a single-row DataFrame. Its size depends on the number of banks, ratings and themes, never on the
number of reviews.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import collect_in_order, empty_string_array
from starsift.functions.labels import LABELS, label_counts
from starsift.functions.numbers import nan_to_null, format_rating
from starsift.operators import sentiment_stats, theme_stats
from starsift.operators.bank_themes import TOP_THEMES, coverage_flags
from starsift.operators.words import (
    PAIN_POINT_KIND,
    DRIVER_KIND,
    find_drivers_and_pain_points,
)
from starsift.plans.ranking import with_row_number
from starsift.schemas import REVIEW_ORDER, ROW_KEY

SAMPLE_SIZE = 100
MAX_REPORTED_THEMES = 10


def _existing_columns(df: DataFrame, *names: str) -> list[str]:
    return [name for name in names if name in df.columns]


def _collect_ordered_map(
    key: Column | str, value: Column | str, *order_by: Column | str
) -> Column:
    """Aggregate each group into a map that serialises to a JSON object with its keys sorted by ``order_by``."""
    return F.map_from_entries(collect_in_order(F.struct(key, value), *order_by))


def _to_json_by_bank(banks: DataFrame, value: Column | str) -> Column:
    """Collect one row per bank into a JSON object with alphabetically sorted keys. Values may contain maps."""
    entries = banks.agg(F.collect_list(F.struct("bank_name", value)).alias("entries"))
    sort_expr = "array_sort(entries, (a, b) -> int(a.bank_name > b.bank_name) - int(a.bank_name < b.bank_name))"
    return entries.selectExpr(f"map_from_entries({sort_expr})").scalar()


def _collect_rating_map(breakdown: DataFrame) -> Column:
    metrics = F.struct(*breakdown.drop("bank_name", "rating").columns)
    return _collect_ordered_map(format_rating("rating"), metrics, "rating").alias(
        "ratings"
    )


def _build_report_document(source_df: DataFrame, **sections: Column) -> DataFrame:
    one_row = source_df.sparkSession.range(1, numPartitions=1)
    return one_row.select(
        F.current_timestamp().alias("timestamp"),
        *(v.alias(k) for k, v in sections.items()),
    )


def sentiment_report(
    scored: DataFrame,
    method: str,
    threshold: float,
    text_column: str = "clean_text",
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Build the nested sentiment report: metrics overall, by rating and by bank and rating, plus the earliest reviews.

    Sections whose columns are missing from ``scored`` are omitted, as is the sample if ``sample_size`` is 0. Each
    section scans a few columns of ``scored``, which should therefore be a materialised table.
    """
    overall = sentiment_stats.summarize_overall_sentiment(scored).withColumn(
        "confidence_threshold", F.lit(float(threshold))
    )
    summary = [overall.select(F.struct("*")).scalar().alias("overall")]
    if "rating" in scored.columns:
        by_rating = sentiment_stats.summarize_sentiment_by_rating(scored)
        summary.append(
            by_rating.agg(_collect_rating_map(by_rating)).scalar().alias("by_rating")
        )
    if {"rating", "bank_name"} <= set(scored.columns):
        by_bank_rating = sentiment_stats.summarize_sentiment_by_bank_rating(scored)
        by_bank = by_bank_rating.groupBy("bank_name").agg(
            _collect_rating_map(by_bank_rating)
        )
        summary.append(_to_json_by_bank(by_bank, "ratings").alias("by_bank_and_rating"))

    sections = {
        "analysis_method": F.lit(method),
        "confidence_threshold": F.lit(float(threshold)),
    }
    sections["summary"] = F.struct(*summary)
    if method == "both":
        rate = F.avg("sentiment_agreement")
        agreement = F.struct(
            rate.alias("agreement_rate"), (100 * rate).alias("agreement_percentage")
        )
        sections["method_comparison"] = scored.agg(agreement).scalar()
    if sample_size:
        sample_columns = _existing_columns(
            scored,
            "review_id",
            "bank_name",
            "rating",
            text_column,
            "sentiment_label",
            "sentiment_score",
        )
        order_by = _existing_columns(scored, *REVIEW_ORDER)
        earliest = scored.orderBy(*order_by).limit(sample_size)
        sections["sample_reviews"] = earliest.agg(
            collect_in_order(F.struct(*sample_columns), *order_by)
        ).scalar()
    return _build_report_document(scored, **sections)


def theme_report(profiles: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Build the nested theme report (overview, banks, coverage checks) from stored bank profiles with examples."""
    counts = (
        profiles.select(F.inline("themes"))
        .groupBy("theme")
        .agg(F.sum("mentions").alias("mentions"))
    )
    themes = counts.agg(
        collect_in_order(F.struct("theme", "mentions"), F.negative("mentions"), "theme")
    ).scalar()
    totals = profiles.agg(
        F.expr("coalesce(sum(total_reviews), 0) AS reviews"),
        F.struct(*coverage_flags()).alias("compliance_check"),
    )
    description = (
        "description" if "description" in taxonomy.columns else F.expr("string(NULL)")
    )
    bank_analysis = F.expr("""
        struct(
            total_reviews,
            map_from_arrays(top_themes.theme, top_themes.mentions) AS top_themes,
            map_from_entries(
                transform(filter(top_themes, t -> size(t.examples) > 0), t -> (t.theme, t.examples.example_text))
            ) AS theme_examples,
            size(themes) AS theme_coverage
        )
        """)
    summary_expr = f"""
        struct(
            reviews AS total_reviews,
            size(themes) AS unique_themes,
            aggregate(themes.mentions, 0L, (total, n) -> total + n) / greatest(reviews, 1) AS average_themes_per_review,
            map_from_entries(slice(themes, 1, {MAX_REPORTED_THEMES})) AS theme_distribution
        ) AS summary
        """
    return totals.withColumn("themes", themes).select(
        F.current_timestamp().alias("timestamp"),
        F.expr(summary_expr),
        taxonomy.agg(_collect_ordered_map("theme", description, "theme_order", "theme"))
        .scalar()
        .alias("theme_definitions"),
        _to_json_by_bank(profiles.filter("bank_name IS NOT NULL"), bank_analysis).alias(
            "bank_analysis"
        ),
        "compliance_check",
    )


def select_thematic_output(
    themed: DataFrame, text_column: str = "clean_text"
) -> DataFrame:
    """Select the themed table's output columns. If ``review_id`` is absent, number rows from 1 in ingestion order."""
    if "review_id" not in themed.columns:
        themed = with_row_number(themed, [ROW_KEY], "review_id").withColumn(
            "review_id", F.expr("string(review_id)")
        )
    keyword_columns = _existing_columns(
        themed, "keywords", "keywords_tfidf", "keywords_linguistic"
    )
    return themed.select(
        ROW_KEY,
        "review_id",
        text_column,
        (F.col(keyword_columns[0]) if keyword_columns else empty_string_array()).alias(
            "keywords"
        ),
        "identified_themes",
        *_existing_columns(
            themed,
            "bank_name",
            "rating",
            "sentiment_label",
            "sentiment_score",
            "review_date",
        ),
    )


def key_insights(scored: DataFrame | None, themed: DataFrame | None) -> DataFrame:
    """Return a run's key metrics as ``(section, metric, subject, value)``, omitting sections whose input is missing."""

    def unpivot_metrics(
        df: DataFrame, section: str, subject: str, **metrics: str
    ) -> DataFrame:
        stack_args = ", ".join(
            f"'{metric}', double({value})" for metric, value in metrics.items()
        )
        stacked = df.selectExpr(
            f"{subject} AS subject",
            f"stack({len(metrics)}, {stack_args}) AS (metric, value)",
        )
        return stacked.select(
            F.lit(section).alias("section"), "metric", "subject", "value"
        )

    section_dfs = []
    if scored is not None:
        totals = sentiment_stats.score_statistics(scored)
        labels = sentiment_stats.label_distribution(scored).filter(
            F.col("sentiment_label").isin(*LABELS)
        )
        section_dfs += [
            unpivot_metrics(
                totals,
                "sentiment",
                "'all'",
                total_reviews="total_reviews",
                avg_score="avg_score",
            ),
            unpivot_metrics(
                labels,
                "sentiment",
                "sentiment_label",
                label_count="review_count",
                label_percentage="percentage",
            ),
        ]
    if themed is not None:
        overview = theme_stats.theme_overview(themed)
        top_themes = theme_stats.theme_distribution(themed, TOP_THEMES)
        section_dfs += [
            unpivot_metrics(
                overview, "themes", "'all'", reviews_with_themes="reviews_with_themes"
            ),
            unpivot_metrics(
                top_themes,
                "themes",
                "theme",
                theme_mentions="mentions",
                theme_percentage="mention_percentage",
            ),
        ]
    if scored is not None and "bank_name" in scored.columns:
        best_and_worst = sentiment_stats.get_best_and_worst_banks(scored)
        section_dfs.append(
            best_and_worst.select(F.lit("banks"), "standing", "bank_name", "avg_score")
        )
    if not section_dfs:
        raise ValueError("insights need scored reviews, themed reviews or both")
    return reduce(DataFrame.union, section_dfs)


def bank_insights(reviews: DataFrame, words: int = 3) -> DataFrame:
    """Return each bank's mean rating, label counts, and top words in high and low ratings (drivers, pain points)."""
    bank_metrics = reviews.groupBy("bank_name").agg(
        F.count("*").alias("review_count"),
        F.avg(nan_to_null("rating")).alias("avg_rating"),
        *label_counts(),
    )
    kind_by_column = {"drivers": DRIVER_KIND, "pain_points": PAIN_POINT_KIND}
    word_list_aggs = (
        F.array_compact(
            collect_in_order(F.when(F.col("kind") == kind, F.col("word")), "word_rank")
        ).alias(name)
        for name, kind in kind_by_column.items()
    )
    top_words = (
        find_drivers_and_pain_points(reviews, words)
        .groupBy("bank_name")
        .agg(*word_list_aggs)
    )
    insights = bank_metrics.join(top_words, "bank_name", "left")
    return insights.withColumns(
        {name: F.coalesce(name, empty_string_array()) for name in kind_by_column}
    )
