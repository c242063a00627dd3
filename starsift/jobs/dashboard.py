"""Build the sentiment and theme dashboard tables from the output folder of an analysis run."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import sentiment, themes
from starsift.operators import sentiment_stats, theme_stats
from starsift.operators.bank_themes import bank_theme_matrix, bank_theme_profiles
from starsift.plans.ranking import sample_rows
from starsift.plans.reuse import materialize, scratch_scope
from starsift.plans.tasks import run_concurrently
from starsift.schemas import ROW_KEY, THEMED_REVIEWS
from starsift.sources.files import read_table, require_path, write_and_reopen
from starsift.sources.filesystem import exists

logger = logging.getLogger(__name__)

SAMPLE_SIZE = 1000
SAMPLE_SEED = 42

_LABEL = "sentiment_label"
_SCORE = "sentiment_score"
_THEMES = "identified_themes"
_BANK = "bank_name"


class DashboardTable(NamedTuple):
    """A function that builds a dashboard table from reviews, and the input columns it requires."""

    build: Callable[[DataFrame], DataFrame]
    needs: set[str]


def _build_bank_theme_matrix(themed: DataFrame) -> DataFrame:
    return bank_theme_matrix(materialize(bank_theme_profiles(themed)))


def _sample_rating_scores(scored: DataFrame) -> DataFrame:
    return sample_rows(
        scored.select(ROW_KEY, "rating", _SCORE), ROW_KEY, SAMPLE_SIZE, SAMPLE_SEED
    )


TABLES = {
    "label_distribution": DashboardTable(sentiment_stats.label_distribution, {_LABEL}),
    "score_statistics": DashboardTable(
        sentiment_stats.score_statistics, {_LABEL, _SCORE}
    ),
    "score_histogram": DashboardTable(sentiment_stats.score_histogram, {_SCORE}),
    "label_crosstab": DashboardTable(
        sentiment_stats.label_crosstab, {_LABEL, _SCORE, _BANK, "rating"}
    ),
    "bank_leaderboard": DashboardTable(
        sentiment_stats.bank_leaderboard, {_LABEL, _SCORE, _BANK}
    ),
    "bank_scores": DashboardTable(sentiment_stats.bank_scores, {_LABEL, _SCORE, _BANK}),
    "rating_score_sample": DashboardTable(_sample_rating_scores, {_SCORE, "rating"}),
    "theme_overview": DashboardTable(theme_stats.theme_overview, {_THEMES}),
    "theme_distribution": DashboardTable(theme_stats.theme_distribution, {_THEMES}),
    "bank_theme_matrix": DashboardTable(_build_bank_theme_matrix, {_THEMES, _BANK}),
    "theme_cooccurrence": DashboardTable(theme_stats.theme_cooccurrence, {_THEMES}),
    "theme_rating_quartiles": DashboardTable(
        theme_stats.theme_rating_quartiles, {_THEMES, "rating"}
    ),
    "theme_sentiment": DashboardTable(theme_stats.theme_sentiment, {_THEMES, _SCORE}),
    "theme_label_counts": DashboardTable(
        theme_stats.theme_label_counts, {_THEMES, _LABEL}
    ),
    "theme_polarity_contrast": DashboardTable(
        theme_stats.theme_polarity_contrast, {_THEMES, _LABEL}
    ),
    "top_themes_by_polarity": DashboardTable(
        theme_stats.top_themes_by_polarity, {_THEMES, _LABEL}
    ),
}


@dataclass(frozen=True)
class DashboardResult:
    """The written tables, and the names of those skipped because of a missing input or column."""

    tables: dict[str, DataFrame]
    left_out: list[str]


@scratch_scope()
def build_dashboard_tables(
    spark: SparkSession, analysis_folder: str, output_folder: str
) -> DashboardResult:
    """Write the dashboard tables from the labels, scores and themes produced by ``analyze_reviews``.

    Review text is not read, and sentiment scores and theme matches are not recomputed.
    """
    require_path(spark, analysis_folder)
    sources = _read_reviews(spark, analysis_folder)

    def build_and_write(name: str, reviews: DataFrame) -> DataFrame:
        return write_and_reopen(TABLES[name].build(reviews), f"{output_folder}/{name}")

    write_tasks, skipped_tables = {}, []
    for name, table in TABLES.items():
        if matching_sources := [
            reviews for reviews in sources if table.needs <= set(reviews.columns)
        ]:
            write_tasks[name] = partial(build_and_write, name, matching_sources[0])
        else:
            logger.warning(
                "%s is left out: no input has %s", name, ", ".join(sorted(table.needs))
            )
            skipped_tables.append(name)
    written_tables = (
        run_concurrently(spark, *write_tasks.values()) if write_tasks else []
    )
    return DashboardResult(
        dict(zip(write_tasks, written_tables, strict=True)), skipped_tables
    )


def _read_reviews(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read whichever of the scored and themed reviews exist. If both do, add their join, materialized for reuse."""
    required_columns = {ROW_KEY}.union(*(table.needs for table in TABLES.values()))
    sources = []
    for path in (
        f"{folder}/{sentiment.SCORED_REVIEWS}",
        f"{folder}/{themes.THEMED_REVIEWS}",
    ):
        if exists(spark, path):
            reviews = read_table(spark, path, THEMED_REVIEWS, required=[ROW_KEY])
            sources.append(
                reviews.select(
                    *(name for name in reviews.columns if name in required_columns)
                )
            )
    if len(sources) < 2:
        return sources
    scored = sources[0]
    themed = sources[1].drop(_LABEL, _SCORE)
    return [
        scored,
        themed,
        materialize(theme_stats.join_sentiment_themes(scored, themed)),
    ]
