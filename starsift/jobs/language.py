"""NLP jobs: review annotation for linguistic keyword extraction, and topic modeling."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.logs import write_report
from starsift.jobs.preprocess import read_processed_reviews
from starsift.jobs.resources import Resources
from starsift.operators import tagging, topics
from starsift.operators.word_blocks import pack_reviews
from starsift.plans.reuse import scratch_scope
from starsift.plans.sizing import repartition_small_scan
from starsift.schemas import REVIEW_ANNOTATIONS, ROW_KEY
from starsift.sources.files import read_table, write_and_reopen, write_table
from starsift.validation import require_columns

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TaggerResult:
    """The saved tagger's path, the predicted annotations, and their agreement with the reference annotations."""

    tagger_path: str
    annotations: DataFrame
    agreement: DataFrame


@scratch_scope()
def train_review_tagger(
    spark: SparkSession,
    input_path: str,
    annotations_path: str,
    output_folder: str,
    text_column: str = "review_text",
    min_context_uses: int = 2,
) -> TaggerResult:
    """Train and save a tagger on the annotated reviews, then tag all reviews and write an agreement report."""
    reference = read_table(
        spark, annotations_path, REVIEW_ANNOTATIONS, required=REVIEW_ANNOTATIONS
    )
    tagger_path = f"{output_folder}/tagger"
    output_path = f"{output_folder}/annotations"
    write_table(tagging.fit_tagger(reference, min_context_uses), tagger_path)
    predicted = annotate_reviews(
        spark, input_path, tagger_path, output_path, text_column
    )
    agreement = write_report(
        logger,
        tagging.evaluate_annotations(predicted, reference),
        output_path,
        "agreement",
    )
    return TaggerResult(tagger_path, predicted, agreement)


@scratch_scope()
def annotate_reviews(
    spark: SparkSession,
    input_path: str,
    tagger_path: str,
    output_path: str,
    text_column: str = "review_text",
) -> DataFrame:
    """Apply a saved tagger and write each review's tokens, noun phrases and entities for linguistic keywords."""
    schema = {ROW_KEY: "bigint", text_column: "string"}
    reviews = repartition_small_scan(
        read_table(spark, input_path, schema, required=[text_column], position=ROW_KEY),
        ROW_KEY,
    )
    tagger = read_table(
        spark, tagger_path, tagging.TAGGER_SCHEMA, required=tagging.TAGGER_SCHEMA
    )
    return write_and_reopen(
        tagging.annotate_reviews(reviews, tagger, text_column), output_path
    )


@scratch_scope()
def discover_review_topics(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    resources: Resources = Resources(),
    text_column: str = "clean_text",
    iterations: int = topics.DEFAULT_ITERATIONS,
) -> DataFrame:
    """Fit three to five topics per bank, and write their top terms and each review's topic assignment."""
    reviews = repartition_small_scan(
        read_processed_reviews(spark, input_path, text_column), ROW_KEY
    )
    require_columns(reviews, ["bank_name"], input_path)
    word_forms = resources.load_word_forms(spark)
    packed = pack_reviews(reviews, word_forms, text_column)
    topic_model = topics.fit_topics(
        reviews, word_forms, text_column, iterations, packed=packed
    )
    write_table(topics.topic_terms(topic_model), f"{output_folder}/topics.csv")
    assignments = topics.assign_topics(
        reviews, topic_model, word_forms, text_column, packed=packed
    )
    return write_and_reopen(assignments, f"{output_folder}/review_topics")
