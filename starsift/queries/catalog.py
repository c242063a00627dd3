"""Registry for listing the built-in analyses and running them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.queries import (
    cleaning,
    collection,
    insights,
    keywords,
    sentiment,
    streams,
    themes,
    warehouse,
)
from starsift.sources.files import write_table
from starsift.validation import require_choice

Analysis = Callable[[SparkSession, str], DataFrame]

ANALYSES: dict[str, Analysis] = {
    name: function
    for module in (
        collection,
        cleaning,
        sentiment,
        keywords,
        themes,
        insights,
        warehouse,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def list_queries() -> None:
    """Print the name and a one-line summary of every built-in analysis."""
    for name, analysis in ANALYSES.items():
        print(f"{name}: {inspect.getdoc(analysis).splitlines()[0]}")


def run_query(
    spark: SparkSession, name: str, tables_folder: str, output_path: str | None = None
) -> None:
    """Run a built-in analysis on a folder of the standard tables, and write its result or show the first rows."""
    require_choice(name, ANALYSES, "analysis")
    result_df = ANALYSES[name](spark, tables_folder)
    if output_path:
        write_table(result_df, output_path)
    else:
        result_df.show(truncate=60)
