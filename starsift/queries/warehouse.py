"""Warehouse load and lookup queries. Loads run against a copy, so the stored tables are never modified."""

import re
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.arrays import collect_in_order, empty_string_array
from starsift.functions.labels import LABELS
from starsift.functions.numbers import nan_to_null
from starsift.jobs import collect, upkeep
from starsift.jobs import warehouse as warehouse_jobs
from starsift.operators import facts, profiling
from starsift.operators.facts import REVIEW_COLUMNS, SENTIMENT_COLUMNS
from starsift.operators.sentiment import score_with_lexicon
from starsift.plans.ranking import with_row_number
from starsift.plans.reuse import materialize, create_scratch_folder
from starsift.plans.tasks import run_concurrently
from starsift.queries.tables import RUN_DATE, AnalysisTables
from starsift.schemas import REVIEW_FACTS, ROW_KEY
from starsift.sources.database import BANKS_TABLE, REVIEWS_TABLE, Database
from starsift.sources.loads import LOAD_ID, AppendOnlyTable, Warehouse

DATABASE_URL_SETTING = "spark.starsift.database.url"
EXAMPLE_BANK = "Vorqanth Bank"


class WritableWarehouseCopy(Warehouse):
    """A writable copy of the stored warehouse that distinguishes newly loaded rows from its initial rows."""

    def __init__(self, tables: AnalysisTables, with_reviews: bool = True):
        super().__init__(tables.spark, f"{tables.output_folder}/warehouse")
        self.banks.append(tables.read("stored_banks"))
        if with_reviews:
            self.reviews.append(tables.read("stored_reviews"))
        self._first_new_load = {
            table: table.load_count() for table in (self.banks, self.reviews)
        }

    def flag_new(self, table: AppendOnlyTable) -> DataFrame:
        """Read the banks or reviews table, with ``is_new`` marking rows loaded after the copy was created."""
        return (
            table.read()
            .withColumn("is_new", F.col(LOAD_ID) >= self._first_new_load[table])
            .drop(LOAD_ID)
        )


def _stage_scored_reviews(tables: AnalysisTables) -> str:
    scored_df = score_with_lexicon(tables.processed_reviews(), tables.lexicon)
    return tables.stage("scored", scored_df.select(*REVIEW_COLUMNS, *SENTIMENT_COLUMNS))


def _prepare_load(tables: AnalysisTables) -> tuple[WritableWarehouseCopy, str]:
    """Return the target warehouse and the path of the staged scored reviews."""
    warehouse, scored_path = run_concurrently(
        tables.spark,
        lambda: WritableWarehouseCopy(tables),
        lambda: _stage_scored_reviews(tables),
    )
    return warehouse, scored_path


def load_banks(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new banks from the app info file and return the bank dimension."""
    tables = AnalysisTables(spark, folder)
    warehouse = WritableWarehouseCopy(tables, with_reviews=False)
    warehouse_jobs.load_banks(spark, tables.path("app_info"), warehouse.path)
    return warehouse.flag_new(warehouse.banks).select(
        "bank_name", "bank_id", "app_name", "is_new"
    )


def load_new_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and score the raw reviews, insert those with new ids, and return the fact table."""
    tables = AnalysisTables(spark, folder)
    warehouse, scored_path = _prepare_load(tables)
    warehouse_jobs.load_new_reviews(
        spark, scored_path, tables.path("app_info"), warehouse.path
    )
    return warehouse.flag_new(warehouse.reviews)


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load new banks, then new reviews, and return each bank's review counts before and after the load."""
    tables = AnalysisTables(spark, folder)
    warehouse, scored_path = _prepare_load(tables)
    warehouse_jobs.refresh_warehouse(
        spark, scored_path, tables.path("app_info"), warehouse.path
    )
    count_exprs = {
        "reviews_before": "count_if(NOT is_new)",
        "reviews_added": "count_if(is_new)",
        "reviews_after": "count(*)",
    }
    count_cols = [F.expr(expr).alias(name) for name, expr in count_exprs.items()]
    reviews_df = warehouse.flag_new(warehouse.reviews)
    totals_df = reviews_df.groupBy("bank_id").agg(
        *count_cols, F.avg(nan_to_null("rating")).alias("avg_rating")
    )
    return (
        warehouse.flag_new(warehouse.banks)
        .join(totals_df, "bank_id", "left")
        .fillna(0, list(count_exprs))
        .drop("bank_id")
    )


def collect_and_load_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Collect, clean, score and load reviews from the landed app store responses, and return the fact table."""
    tables = AnalysisTables(spark, folder)
    warehouse = WritableWarehouseCopy(tables)
    input_paths = map(tables.path, ("review_responses", "app_responses", "bank_apps"))
    collect.collect_and_load_reviews(
        spark,
        *input_paths,
        warehouse.path,
        tables.output_folder,
        tables.resources(),
        RUN_DATE,
    )
    reviews_df = facts.with_banks(
        warehouse.flag_new(warehouse.reviews), warehouse.banks.read(), "left"
    )
    return reviews_df.select(*REVIEW_FACTS, "bank_name", "app_name", "is_new")


def report_warehouse(
    spark: SparkSession, folder: str, bank_name: str = EXAMPLE_BANK
) -> DataFrame:
    """Refresh the warehouse and return each bank's ratings, sentiment counts and latest reviews from its report."""
    tables = AnalysisTables(spark, folder)
    warehouse, scored_path = _prepare_load(tables)
    warehouse_jobs.refresh_warehouse(
        spark, scored_path, tables.path("app_info"), warehouse.path
    )
    report = warehouse_jobs.report_warehouse(
        spark, warehouse.path, f"{tables.output_folder}/report", bank_name
    )
    label_counts_df = (
        report["bank_sentiment_counts"]
        .groupBy("bank_name")
        .pivot("sentiment_label", list(LABELS))
        .sum()
    )
    latest_ids_df = (
        report["latest_reviews"]
        .groupBy("bank_id")
        .agg(collect_in_order("review_id", "recency_rank").alias("ids"))
    )
    bank_summary_df = (
        report["bank_rating_summary"]
        .join(report["bank_list"].drop("app_name"), "bank_name")
        .join(label_counts_df, "bank_name")
        .join(latest_ids_df, "bank_id", "left")
        .join(report["reviews_for_bank"].groupBy("bank_id").count(), "bank_id", "left")
        .fillna(0, [*LABELS, "count"])
    )
    return bank_summary_df.select(
        *report["bank_rating_summary"].columns,
        *(F.col(label).alias(f"{label}_count") for label in LABELS),
        F.expr(" - ".join(["total_reviews", *LABELS])).alias("other_count"),
        F.coalesce("ids", empty_string_array()).alias("latest_review_ids"),
        F.col("count").alias("listed_reviews"),
    )


def rescore_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore all stored reviews with the model and return the fact table with new and previous sentiment."""
    tables = AnalysisTables(spark, folder)
    warehouse = Warehouse(spark, f"{tables.output_folder}/warehouse")
    warehouse.reviews.append(tables.read("stored_reviews"))
    return upkeep.rescore_warehouse(
        spark, warehouse.path, f"{tables.output_folder}/report", tables.resources()
    ).reviews


def reconcile_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the warehouse with the processed reviews and return each review id's match status or mismatch reason."""
    tables = AnalysisTables(spark, folder)
    processed_df = tables.processed_reviews().select(*REVIEW_COLUMNS)
    warehouse, reviews_path = run_concurrently(
        spark,
        lambda: WritableWarehouseCopy(tables),
        lambda: tables.stage("reviews", processed_df),
    )
    report_path = f"{tables.output_folder}/report"
    return upkeep.reconcile_warehouse(
        spark, reviews_path, tables.path("app_info"), warehouse.path, report_path
    ).statuses


def attach_bank_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw review's collected bank name alongside the name from the app info file, to spot mismatches."""
    tables = AnalysisTables(spark, folder)
    reviews_df = tables.read("raw_reviews").selectExpr(
        ROW_KEY, "bank_code", "bank_name AS collected_name"
    )
    return facts.attach_bank_name(reviews_df, tables.read("app_info")).select(
        *reviews_df.columns, "bank_name"
    )


def build_review_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build one fact row per review id by joining the processed reviews, their sentiment and the bank lookups."""
    tables = AnalysisTables(spark, folder)
    reviews_df = materialize(
        tables.processed_reviews().select(*REVIEW_COLUMNS, "clean_text")
    )
    sentiment_df = score_with_lexicon(reviews_df, tables.lexicon)
    return facts.build_review_facts(
        reviews_df, sentiment_df, tables.read("app_info"), tables.read("stored_banks")
    )


def warehouse_database_round_trip(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Export the stored tables to a relational database and read the reviews back, joined to their banks.

    If ``database`` is omitted, the session's ``spark.starsift.database.url`` is used. If that is also unset, a
    single-JVM session falls back to an embedded database that other processes cannot access.
    """
    tables = AnalysisTables(spark, folder)
    database = database or _get_session_database(spark)
    warehouse_jobs.export_to_database(
        tables.read("stored_banks"), tables.read("stored_reviews"), database
    )
    return _read_reviews_with_banks(database)


def merge_warehouse_into_database(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Merge a newly built warehouse into a database with conflicting bank ids, and return the database's reviews.

    The database is resolved as in ``warehouse_database_round_trip`` and is first seeded with the stored tables.
    """
    tables = AnalysisTables(spark, folder)
    database = database or _get_session_database(spark)
    source_warehouse = Warehouse(spark, f"{tables.output_folder}/warehouse")
    warehouse_jobs.export_to_database(
        tables.read("stored_banks"), tables.read("stored_reviews"), database
    )
    warehouse_jobs.refresh_warehouse(
        spark,
        _stage_scored_reviews(tables),
        tables.path("app_info"),
        source_warehouse.path,
    )
    warehouse_jobs.export_to_database(
        source_warehouse.banks.read(), source_warehouse.reviews.read(), database
    )
    reviews_df = _read_reviews_with_banks(database)
    existing_ids_df = tables.read("stored_reviews").selectExpr(
        "review_id", "false AS is_new"
    )
    return reviews_df.join(existing_ids_df, "review_id", "left").fillna(True, "is_new")


def _read_reviews_with_banks(database: Database) -> DataFrame:
    reviews_df = facts.with_banks(
        database.read(REVIEWS_TABLE), database.read(BANKS_TABLE), "left"
    )
    return reviews_df.select(*REVIEW_FACTS, "bank_name", "app_name")


def _get_session_database(spark: SparkSession) -> Database:
    """Return the session's configured database, or a new one in Spark's bundled Derby, logging next to its files."""
    if url := spark.conf.get(DATABASE_URL_SETTING, None):
        return Database(spark, url)
    scratch_url = urlsplit(create_scratch_folder(spark, "database"))
    if not re.fullmatch(
        r"local(\[.*])?", spark.sparkContext.master
    ) or scratch_url.scheme not in ("", "file"):
        raise RuntimeError(
            f"set {DATABASE_URL_SETTING} to a database that all executors can reach"
        )
    system_properties = getattr(spark._jvm, "java.lang.System").getProperties()
    system_properties.putIfAbsent(
        "derby.stream.error.file", f"{scratch_url.path}/derby.log"
    )
    return Database(spark, f"jdbc:derby:{scratch_url.path}/warehouse;create=true")


def bank_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the review count and mean rating of every stored bank, highest rating first."""
    tables = AnalysisTables(spark, folder)
    return facts.bank_rating_summary(
        tables.read("stored_reviews"), tables.read("stored_banks")
    )


def avg_rating_by_bank(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unrounded mean rating of each bank that has stored reviews, highest first."""
    tables = AnalysisTables(spark, folder)
    return profiling.avg_rating_by_bank(
        tables.with_banks(tables.read("stored_reviews"))
    )


def bank_sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored reviews by bank and sentiment label, including banks without reviews."""
    tables = AnalysisTables(spark, folder)
    return facts.bank_sentiment_counts(
        tables.read("stored_reviews"), tables.read("stored_banks")
    )


def latest_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most recent stored reviews."""
    return facts.latest_reviews(AnalysisTables(spark, folder).read("stored_reviews"))


def reviews_for_bank(
    spark: SparkSession, folder: str, bank_name: str = EXAMPLE_BANK
) -> DataFrame:
    """Return all stored reviews for the named bank."""
    tables = AnalysisTables(spark, folder)
    return facts.reviews_for_bank(
        tables.read("stored_reviews"), tables.read("stored_banks"), bank_name
    )


def reviews_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return all stored reviews with a 1-based row number, ordered by date and then id."""
    reviews_df = (
        AnalysisTables(spark, folder)
        .read("stored_reviews")
        .select("review_id", "bank_id", "review_date")
    )
    numbered_df = with_row_number(reviews_df, ["review_date", "review_id"], "review_no")
    return numbered_df.select("review_id", "review_no", "bank_id", "review_date")
