"""Warehouse maintenance jobs: rescoring, reconciliation against the source, and listing obsolete data."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.text import clean_text
from starsift.jobs.resources import Resources
from starsift.jobs.warehouse import connect, read_app_info, read_warehouse
from starsift.operators import reconciliation
from starsift.operators.facts import (
    REVIEW_COLUMNS,
    SENTIMENT_COLUMNS,
    filter_missing_ids,
)
from starsift.operators.reconciliation import EQUAL, PREVIOUS_SENTIMENT_SCHEMA, STATUSES
from starsift.operators.sentiment import score_with_model
from starsift.plans.reuse import materialize, scratch_scope
from starsift.plans.sizing import repartition_small_scan
from starsift.plans.tasks import run_concurrently
from starsift.schemas import PROCESSED_REVIEWS, REVIEW_FACTS, ROW_KEY
from starsift.sources.files import (
    create_literal_table,
    read_table,
    require_path,
    write_and_reopen,
    write_table,
)
from starsift.sources.loads import AppendOnlyTable, Warehouse

logger = logging.getLogger(__name__)

STATUS_COLUMNS = (
    "review_id",
    "status",
    "differing_columns",
    ROW_KEY,
    "source_bank_id",
    "stored_bank_id",
)


@dataclass(frozen=True)
class RescoreResult:
    """The rescored reviews with their previous sentiment, and review counts per bank, previous label and new label."""

    reviews: DataFrame
    label_changes: DataFrame


@dataclass(frozen=True)
class ReconcileResult:
    """The saved reconciliation tables and the review count per status."""

    statuses: DataFrame
    differences: DataFrame
    reviews_without_id: DataFrame
    status_counts: dict[str, int]


@scratch_scope()
def rescore_warehouse(
    spark: SparkSession, warehouse_path: str, output_folder: str, resources: Resources
) -> RescoreResult:
    """Rescore all stored reviews with the model and atomically replace their sentiment.

    Nothing is written without a working model. Each review's sentiment is first backed up to ``previous_sentiment`` in
    ``output_folder`` and never overwritten, so a restart keeps the values from before the first attempt. Use a new
    folder for each new model. ``label_changes`` in that folder counts reviews per bank, previous label and new label.
    """
    reviews = Warehouse(spark, warehouse_path).reviews
    require_path(spark, reviews.path)
    model = resources.load_working_model(spark)
    backup = AppendOnlyTable(
        spark, f"{output_folder}/previous_sentiment", PREVIOUS_SENTIMENT_SCHEMA
    )

    def back_up_and_rescore(stored: DataFrame) -> DataFrame:
        current = stored.select("review_id", *SENTIMENT_COLUMNS).toDF(
            *PREVIOUS_SENTIMENT_SCHEMA
        )
        backup.append_from(
            lambda existing: current.join(existing, "review_id", "left_anti")
        )
        return score_with_model(
            repartition_small_scan(stored, "review_id").withColumn(
                "clean_text", clean_text("review_text")
            ),
            model,
        )

    reviews.rewrite(back_up_and_rescore)
    comparison = reconciliation.with_previous_sentiment(
        reviews.read().select(*REVIEW_FACTS), backup.read()
    )
    changes = write_and_reopen(
        reconciliation.label_changes(comparison), f"{output_folder}/label_changes"
    )
    changed_count_expr = "sum(if(sentiment_label <=> previous_label, 0, review_count))"
    counts = changes.selectExpr("sum(review_count)", changed_count_expr).first()
    logger.info(
        "Rescored %d reviews, and the label of %d changed",
        *(count or 0 for count in counts),
    )
    return RescoreResult(comparison, changes)


@scratch_scope()
def reconcile_warehouse(
    spark: SparkSession,
    reviews_path: str,
    app_info_path: str,
    warehouse_path: str,
    output_folder: str,
) -> ReconcileResult:
    """Reconcile the warehouse against the processed source reviews, without modifying the warehouse.

    Writes ``statuses`` for every id on either side, ``differences`` with the source and stored values of mismatches,
    ``reviews_without_id``, and ``status_counts.csv``. ``warehouse_path`` is a folder or a JDBC URL.
    """
    reviews = read_table(
        spark, reviews_path, PROCESSED_REVIEWS, REVIEW_COLUMNS, position=ROW_KEY
    )
    app_info = read_app_info(spark, app_info_path, "bank_code")
    comparison = reconciliation.reconcile_reviews(
        reviews, app_info, *read_warehouse(spark, warehouse_path)
    )

    # Most reviews match and their text is not needed downstream, so null it out before materializing.
    is_mismatch = F.col("status") != EQUAL
    text_exprs = {
        name: F.when(is_mismatch, F.col(name))
        for name in ("source_review_text", "stored_review_text")
    }
    comparison = materialize(comparison.withColumns(text_exprs))
    statuses, differences, without_id, count_rows = run_concurrently(
        spark,
        lambda: write_and_reopen(
            comparison.select(*STATUS_COLUMNS), f"{output_folder}/statuses"
        ),
        lambda: write_and_reopen(
            comparison.filter(is_mismatch), f"{output_folder}/differences"
        ),
        lambda: write_and_reopen(
            filter_missing_ids(reviews), f"{output_folder}/reviews_without_id"
        ),
        comparison.groupBy("status").count().collect,
    )
    counts = dict.fromkeys(STATUSES, 0) | dict(count_rows)
    summary = create_literal_table(
        spark, counts.items(), {"status": "string", "review_count": "bigint"}
    )
    write_table(summary, f"{output_folder}/status_counts.csv")
    logger.info(
        "Reviews per status: %s. Processed reviews without an id: %d",
        counts,
        without_id.count(),
    )
    return ReconcileResult(statuses, differences, without_id, counts)


def list_superseded_folders(spark: SparkSession, table_path: str) -> None:
    """Print the folders of a warehouse or streaming output table that readers no longer need, one per line.

    A running job only cleans up folders that it wrote itself. Folders from earlier runs must be deleted manually.
    """
    require_path(spark, table_path)
    for folder in AppendOnlyTable(spark, table_path, {}).superseded_folders():
        print(folder)


def list_staging_tables(
    spark: SparkSession, url: str, older_than_hours: float = 24.0
) -> None:
    """Print the orphaned staging tables left by killed exports in the database at a JDBC URL, one per line.

    Later exports do not need them, so they can be dropped. Set ``older_than_hours`` above your longest export time.
    """
    for name in connect(spark, url).staging_tables(3600 * older_than_hours):
        print(name)
