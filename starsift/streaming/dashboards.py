"""Streaming queries that maintain dashboard aggregates. State is one row per bank and day, or per bank and theme."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.operators.bank_themes import TOP_THEMES
from starsift.operators.facts import with_banks
from starsift.operators.theme_stats import theme_ranking_order, count_mentions
from starsift.operators.themes import Taxonomy, assign_themes
from starsift.operators.trends import daily_sentiment, negative_mentions
from starsift.schemas import Schema
from starsift.sources.loads import AppendOnlyTable, KeyedTable
from starsift.streaming.runner import start, build_state_settings

DAILY_SENTIMENT: Schema = {
    "bank_id": "bigint",
    "review_date": "date",
    "review_count": "bigint",
    "positive_count": "bigint",
    "neutral_count": "bigint",
    "negative_count": "bigint",
    "avg_score": "double",
    "avg_rating": "double",
}

THEME_RANKING: Schema = {
    "bank_name": "string",
    "theme_rank": "int",
    "theme": "string",
    "mentions": "bigint",
    "negative_mentions": "bigint",
    "batch_id": "bigint",
}


def open_daily_sentiment_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of ``stream_daily_sentiment``."""
    return KeyedTable(
        AppendOnlyTable(spark, path, DAILY_SENTIMENT), ["bank_id", "review_date"]
    )


def stream_daily_sentiment(
    scored: DataFrame, checkpoint: str, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the daily sentiment table. Each micro-batch upserts only the days it changes, regardless of age."""
    table = open_daily_sentiment_table(scored.sparkSession, output_path)
    daily_df = daily_sentiment(scored)
    state_conf = build_state_settings(scored.sparkSession)
    return start(
        daily_df,
        lambda batch_df, batch_id: table.upsert(batch_df),
        checkpoint,
        interval,
        "update",
        state_conf,
    )


def _open_theme_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        AppendOnlyTable(spark, path, THEME_RANKING), ["bank_name", "theme"]
    )


def read_current_theme_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest ranking published by ``stream_top_themes``."""
    return (
        _open_theme_counts_table(spark, path)
        .read()
        .filter("theme_rank IS NOT NULL")
        .drop("batch_id")
    )


def stream_top_themes(
    reviews: DataFrame,
    checkpoint: str,
    banks: DataFrame,
    taxonomy: Taxonomy,
    output_path: str,
    count: int = TOP_THEMES,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish each bank's top themes after every micro-batch, upserting only the changed rows.

    The table also stores running counts for the other themes, with a null rank, since any of them may reach the top
    later. Each micro-batch adds to the stored counts, so theme matching runs in a regular batch plan, which supports
    a taxonomy of any size.
    """
    table = _open_theme_counts_table(reviews.sparkSession, output_path)
    key_cols = ["bank_name", "theme"]
    metric_cols = ["mentions", "negative_mentions"]

    def upsert_ranking(batch_df: DataFrame, batch_id: int) -> None:
        # Spark replays at most the last micro-batch after a restart; skip it if it was already published.
        if (
            batch_id
            and not table.log.read_last_load()
            .filter(F.col("batch_id") == batch_id)
            .isEmpty()
        ):
            return
        # The first micro-batch of a checkpoint resets any counts left by a previous checkpoint.
        existing_df = table.read().withColumn("is_touched", F.lit(not batch_id))
        baseline_df = (
            existing_df
            if batch_id
            else existing_df.withColumns(dict.fromkeys(metric_cols, F.lit(0)))
        )
        themed_df = assign_themes(with_banks(batch_df, banks), taxonomy, "review_text")
        delta_df = count_mentions(
            themed_df, ["bank_name"], negative_mentions()
        ).withColumn("is_touched", F.lit(True))
        grouped = delta_df.unionByName(baseline_df, allowMissingColumns=True).groupBy(
            *key_cols
        )
        totals_df = grouped.agg(
            *(F.sum(name).alias(name) for name in metric_cols),
            F.bool_or("is_touched").alias("is_touched"),
            F.max("theme_rank").alias("earlier_rank"),
        )
        rank = F.row_number().over(
            Window.partitionBy("bank_name").orderBy(*theme_ranking_order())
        )
        ranked_df = totals_df.withColumn(
            "theme_rank", F.when((rank <= count) & (F.col("mentions") > 0), rank)
        )
        changed_df = ranked_df.filter("is_touched OR NOT theme_rank <=> earlier_rank")
        table.upsert(changed_df.withColumn("batch_id", F.lit(batch_id)))

    input_df = reviews.select("review_id", "bank_id", "review_text", "sentiment_label")
    return start(input_df, upsert_ranking, checkpoint, interval)
