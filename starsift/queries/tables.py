"""Access to the standard tables, stored in one folder as ``<name>.parquet``, and the datasets derived from them."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starsift import schemas
from starsift.jobs.resources import Resources
from starsift.operators.cleaning import preprocess_reviews
from starsift.operators.facts import with_banks
from starsift.operators.linear_model import LinearModel
from starsift.operators.sentiment import Lexicon
from starsift.operators.themes import Taxonomy, assign_themes
from starsift.operators.words import WordForms
from starsift.plans.reuse import create_scratch_folder
from starsift.plans.sizing import repartition_small_scan
from starsift.sources.files import write_table

# As-of date of the standard tables. Used as the fallback for unparseable dates so that results are reproducible.
RUN_DATE = date(2024, 12, 31)

STANDARD_TABLES = {
    "app_info": schemas.APP_INFO,
    "app_responses": schemas.APP_RESPONSES,
    "bank_apps": schemas.BANK_APPS,
    "model_weights": schemas.MODEL_WEIGHTS,
    "raw_reviews": schemas.RAW_REVIEWS,
    "review_annotations": schemas.REVIEW_ANNOTATIONS,
    "review_responses": schemas.REVIEW_RESPONSES,
    "sentiment_lexicon": schemas.SENTIMENT_LEXICON,
    "stored_banks": schemas.BANKS,
    "stored_reviews": schemas.REVIEW_FACTS,
    "theme_taxonomy": schemas.THEME_TAXONOMY,
    "word_forms": schemas.WORD_FORMS,
}


class AnalysisTables:
    """Provides the input tables and the scratch output folder for one analysis."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        """Return the Parquet path of a standard table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a standard table with its declared schema."""
        return self.spark.read.schema(schemas.to_ddl(STANDARD_TABLES[name])).parquet(
            self.path(name)
        )

    @cached_property
    def output_folder(self) -> str:
        """Scratch folder for outputs, created on first access."""
        return create_scratch_folder(self.spark, "output")

    def stage(self, name: str, df: DataFrame) -> str:
        """Write an intermediate result for a downstream job to read, and return its path."""
        path = f"{self.output_folder}/{name}"
        write_table(df, path)
        return path

    def resources(self) -> Resources:
        """Return the paths of the model and lookup tables as job resources."""
        return Resources(
            model=self.path("model_weights"),
            lexicon=self.path("sentiment_lexicon"),
            word_forms=self.path("word_forms"),
            taxonomy=self.path("theme_taxonomy"),
        )

    @cached_property
    def model(self) -> LinearModel:
        return LinearModel(self.read("model_weights"))

    @cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon(self.read("sentiment_lexicon"))

    @cached_property
    def word_forms(self) -> WordForms:
        return WordForms(self.read("word_forms"))

    @cached_property
    def taxonomy(self) -> Taxonomy:
        return Taxonomy(self.read("theme_taxonomy"))

    def raw_texts(self) -> DataFrame:
        """Read ``raw_reviews``, repartitioned so that text processing uses all cores."""
        return repartition_small_scan(self.read("raw_reviews"), schemas.ROW_KEY)

    def stored_texts(self) -> DataFrame:
        """Read ``stored_reviews``, repartitioned so that text processing uses all cores."""
        return repartition_small_scan(self.read("stored_reviews"), "review_id")

    def processed_reviews(self) -> DataFrame:
        """Read and preprocess ``raw_reviews``."""
        return preprocess_reviews(self.read("raw_reviews"), RUN_DATE)

    def processed_texts(self) -> DataFrame:
        """Return ``processed_reviews`` without ratings, avoiding the extra pass needed to impute missing ones."""
        return preprocess_reviews(
            self.read("raw_reviews"), RUN_DATE, with_ratings=False
        )

    def themed_stored_reviews(self) -> DataFrame:
        """Return ``stored_reviews`` with themes assigned."""
        return assign_themes(self.stored_texts(), self.taxonomy, "review_text")

    def with_banks(self, stored_reviews: DataFrame, how: str = "inner") -> DataFrame:
        """Join stored reviews to ``stored_banks`` to add bank names."""
        return with_banks(stored_reviews, self.read("stored_banks"), how)
