"""Multi-stage analyses: the end-to-end pipeline, summary metrics and trends."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import analysis, dashboard, insights
from starsift.operators import shifts, theme_stats, trends
from starsift.operators.facts import REVIEW_COLUMNS, SENTIMENT_COLUMNS
from starsift.operators.sentiment import score_with_lexicon, score_with_model
from starsift.operators.themes import assign_themes
from starsift.plans.reuse import materialize
from starsift.plans.tasks import run_concurrently
from starsift.queries.tables import RUN_DATE, AnalysisTables
from starsift.schemas import ROW_KEY


def analyze_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline, write its outputs and return the reviews with lexicon sentiment, keywords and themes."""
    tables = AnalysisTables(spark, folder)
    raw_path = tables.path("raw_reviews")
    result = analysis.analyze_reviews(
        spark, raw_path, tables.output_folder, tables.resources(), RUN_DATE
    )
    review_cols = (
        ROW_KEY,
        "review_id",
        "bank_name",
        "rating",
        "review_date",
        "clean_text",
    )
    return result.reviews().select(
        *review_cols, *SENTIMENT_COLUMNS, "keywords", "identified_themes"
    )


def build_dashboard_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run the analysis and dashboard jobs, and return the metrics of the thirteen chart tables in long format."""
    tables = AnalysisTables(spark, folder)
    run_path = f"{tables.output_folder}/analysis"
    analysis.analyze_reviews(
        spark, tables.path("raw_reviews"), run_path, tables.resources(), RUN_DATE
    ).raise_failures()
    outputs = dashboard.build_dashboard_tables(
        spark, run_path, f"{tables.output_folder}/dashboard"
    ).tables
    excluded_tables = ("bank_scores", "rating_score_sample", "theme_overview")
    return reduce(
        DataFrame.union,
        (
            _unpivot_metrics(name, df)
            for name, df in outputs.items()
            if name not in excluded_tables
        ),
    )


def _unpivot_metrics(name: str, df: DataFrame) -> DataFrame:
    """Unpivot numeric columns into one row per value, labeled by the first two string or ``bin`` columns."""
    label_cols = [
        column for column, dtype in df.dtypes if dtype == "string" or column == "bin"
    ]
    subject_col, detail_col = [*label_cols, "''", "''"][:2]
    metric_pairs = [
        f"'{column}', double({column})"
        for column, dtype in df.dtypes
        if dtype != "string"
    ]
    stack_expr = (
        f"stack({len(metric_pairs)}, {', '.join(metric_pairs)}) AS (metric, value)"
    )
    return df.selectExpr(
        f"'{name}' AS table_name",
        f"string({subject_col}) AS subject",
        f"{detail_col} AS detail",
        stack_expr,
    )


def bank_improvement_priorities(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each bank's themes as improvement priorities by their association with negative stored reviews."""
    tables = AnalysisTables(spark, folder)
    return theme_stats.rank_improvement_priorities(
        tables.with_banks(tables.themed_stored_reviews())
    )


def key_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Return label shares, mean score, top themes and the best and worst bank, and write them to a text file."""
    tables = AnalysisTables(spark, folder)
    df = materialize(tables.processed_texts().select("bank_name", "clean_text"))
    scored_path, themed_path = run_concurrently(
        spark,
        lambda: tables.stage(
            "scored",
            score_with_model(df, tables.model).select("bank_name", *SENTIMENT_COLUMNS),
        ),
        lambda: tables.stage(
            "themed", assign_themes(df, tables.taxonomy).select("identified_themes")
        ),
    )
    return insights.export_key_insights(
        spark, f"{tables.output_folder}/key_insights.txt", scored_path, themed_path
    )


def bank_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bank's mean rating, sentiment counts and the keywords associated with high and low ratings."""
    tables = AnalysisTables(spark, folder)
    scored_df = score_with_lexicon(tables.processed_reviews(), tables.lexicon).select(
        *REVIEW_COLUMNS, *SENTIMENT_COLUMNS
    )
    scored_path = tables.stage("scored_reviews", scored_df)
    app_info_path = tables.path("app_info")
    banks_path = tables.path("stored_banks")
    return insights.export_bank_insights(
        spark,
        scored_path,
        app_info_path,
        banks_path,
        tables.output_folder,
        None,
        tables.resources(),
    )


def monthly_bank_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly rating and sentiment trends from each bank's stored reviews."""
    tables = AnalysisTables(spark, folder)
    return trends.compute_monthly_bank_trends(
        tables.with_banks(tables.read("stored_reviews"))
    )


def monthly_theme_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly trends for each theme in each bank's stored reviews."""
    tables = AnalysisTables(spark, folder)
    return trends.monthly_theme_trends(
        tables.with_banks(tables.themed_stored_reviews())
    )


def detect_sentiment_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the periods between change points in each bank's negative review share, each with its top complaint."""
    tables = AnalysisTables(spark, folder)
    return shifts.sentiment_shifts(
        tables.with_banks(tables.read("stored_reviews")), tables.taxonomy
    )


def version_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rating, sentiment and top complaint per bank and app version, to identify poor releases."""
    tables = AnalysisTables(spark, folder)
    themed_df = assign_themes(tables.processed_reviews(), tables.taxonomy)
    return trends.version_sentiment(score_with_model(themed_df, tables.model))
