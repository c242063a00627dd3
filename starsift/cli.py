"""Command-line interface. Each job is exposed as a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from starsift.jobs import (
    analysis,
    collect,
    dashboard,
    insights,
    language,
    preprocess,
    sentiment,
    streams,
    themes,
    upkeep,
    warehouse,
)
from starsift.jobs.resources import Resources
from starsift.queries.catalog import list_queries, run_query
from starsift.session import build_session
from starsift.validation import InvalidInputError

DESCRIPTION = "App-store review analytics on Apache Spark."

JOBS = (
    collect.collect_app_info,
    collect.collect_reviews,
    collect.collect_and_profile_reviews,
    collect.collect_and_load_reviews,
    preprocess.preprocess_reviews,
    preprocess.import_exported_reviews,
    sentiment.run_sentiment_analysis,
    sentiment.train_sentiment_classifier,
    sentiment.compare_methods,
    themes.run_thematic_analysis,
    language.train_review_tagger,
    language.annotate_reviews,
    language.discover_review_topics,
    analysis.analyze_reviews,
    dashboard.build_dashboard_tables,
    insights.export_key_insights,
    insights.export_bank_insights,
    insights.detect_sentiment_shifts,
    warehouse.load_banks,
    warehouse.load_new_reviews,
    warehouse.refresh_warehouse,
    warehouse.export_warehouse,
    warehouse.report_warehouse,
    upkeep.rescore_warehouse,
    upkeep.reconcile_warehouse,
    upkeep.list_superseded_folders,
    upkeep.list_staging_tables,
    streams.stream_collect_reviews,
    streams.stream_enrich_reviews,
    streams.stream_load_reviews,
    streams.stream_daily_sentiment,
    streams.stream_top_themes,
    list_queries,
    run_query,
)

# Keyword arguments for add_argument, by parameter type. Any other type is parsed as a string.
_ARGUMENT_KWARGS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    date | None: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[str]: {"nargs": "+"},
}


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "resources":
            for resource in fields(Resources):
                subparser.add_argument(
                    f"--{_to_kebab_case(resource.name)}", metavar="PATH"
                )
        elif name != "spark":
            required = parameter.default is parameter.empty
            optional_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
            kwargs = {"required": True} if required else optional_kwargs
            option = _to_kebab_case(name.removesuffix("_path").removesuffix("_folder"))
            subparser.add_argument(
                f"--{option}",
                dest=name,
                **kwargs,
                **_ARGUMENT_KWARGS_BY_TYPE.get(parameter.annotation, {}),
            )


def build_parser(
    jobs: Sequence[Callable] = JOBS,
    prog: str = "starsift",
    description: str = DESCRIPTION,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=prog, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected job. Spark configuration comes from ``spark-submit``."""
    run_command(build_parser().parse_args(argv), spark)


def run_command(args: argparse.Namespace, spark: SparkSession | None = None) -> None:
    """Run a job from arguments parsed by ``build_parser``. Invalid input exits with a message, not a traceback."""
    options = dict(vars(args))
    job = options.pop("job")
    parameters = inspect.signature(job).parameters
    if "spark" in parameters:
        options["spark"] = spark or build_session(f"starsift {job.__name__}")
    if "resources" in parameters:
        options["resources"] = Resources(
            **{field.name: options.pop(field.name) for field in fields(Resources)}
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    try:
        result = job(**options)
    except (FileNotFoundError, FileExistsError, InvalidInputError) as error:
        raise SystemExit(f"starsift: {error}") from error
    if isinstance(result, analysis.AnalysisResult):
        result.raise_failures()
