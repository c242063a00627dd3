"""Auxiliary reports that jobs write alongside their main output."""

import logging
import re

from pyspark.sql import DataFrame

from starsift.sources.files import write_and_reopen


def write_report(
    logger: logging.Logger, report: DataFrame, output_path: str, name: str
) -> DataFrame:
    """Write the full report to ``<output>_<name>`` in the output's format, and return it read back from storage."""
    stem, extension = re.fullmatch(
        r"(?is)(.*?)(\.csv|\.csv\.gz|\.parquet|)/*", output_path
    ).groups()
    path = f"{stem}_{name}{extension}"
    saved_report = write_and_reopen(report, path)
    logger.info("Wrote the report on %s to %s", name.replace("_", " "), path)
    return saved_report
