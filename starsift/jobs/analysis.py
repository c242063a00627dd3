"""End-to-end analysis job: cleaning, followed by sentiment and thematic analysis."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import sentiment, themes
from starsift.jobs.preprocess import preprocess_reviews
from starsift.jobs.resources import Resources
from starsift.operators.theme_stats import join_sentiment_themes
from starsift.plans.tasks import run_concurrently
from starsift.sources.files import is_write_complete

logger = logging.getLogger(__name__)

PROCESSED_REVIEWS = "processed_reviews"


@dataclass(frozen=True)
class AnalysisResult:
    """Result of an analysis run. ``outputs`` maps each expected output to whether this run finished writing it."""

    scored: DataFrame | None
    themed: DataFrame | None
    outputs: dict[str, bool]
    failures: dict[str, Exception]

    def raise_failures(self) -> None:
        """Raise an ``ExceptionGroup`` of the stage errors if any stage failed."""
        if self.failures:
            raise ExceptionGroup(
                f"failed stages: {', '.join(self.failures)}",
                list(self.failures.values()),
            )

    def reviews(self) -> DataFrame:
        """Return all processed reviews with their sentiment, keywords and themes."""
        self.raise_failures()
        return join_sentiment_themes(self.scored, self.themed)


def analyze_reviews(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    resources: Resources = Resources(),
    run_date: date | None = None,
    method: str = "lexicon",
) -> AnalysisResult:
    """Run all stages on the raw reviews and write their outputs to one folder.

    A failure in cleaning aborts the run. The sentiment and theme stages are independent: they run concurrently,
    and a failure in one does not stop the other.
    """
    processed_path = f"{output_folder}/{PROCESSED_REVIEWS}"
    preprocess_reviews(spark, input_path, processed_path, run_date)
    failures = {}

    def try_run_stage(name: str, stage: Callable, **options: str) -> DataFrame | None:
        try:
            return stage(
                spark, processed_path, output_folder, resources, **options
            ).reviews
        except Exception as error:
            logger.exception("The %s stage failed", name)
            failures[name] = error
            return None

    scored, themed = run_concurrently(
        spark,
        lambda: try_run_stage(
            "sentiment", sentiment.run_sentiment_analysis, method=method
        ),
        lambda: try_run_stage("theme", themes.run_thematic_analysis),
    )

    expected_outputs = {
        "cleaning": (PROCESSED_REVIEWS,),
        "sentiment": sentiment.OUTPUTS,
        "theme": themes.OUTPUTS,
    }
    outputs = {
        name: stage not in failures
        and is_write_complete(spark, f"{output_folder}/{name}")
        for stage, names in expected_outputs.items()
        for name in names
    }
    for name, complete in outputs.items():
        logger.log(
            logging.INFO if complete else logging.WARNING,
            "%s: %s",
            name,
            "written" if complete else "missing",
        )
    return AnalysisResult(scored, themed, outputs, failures)
