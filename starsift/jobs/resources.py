"""Loaders for the models and dictionaries used by jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift import defaults, schemas
from starsift.operators.inference import BATCH_SIZE, PROBE_TEXT, read_onnx_model
from starsift.operators.linear_model import LinearModel
from starsift.operators.sentiment import Lexicon, SentimentModel
from starsift.operators.themes import Taxonomy
from starsift.operators.words import WordForms
from starsift.sources.files import read_table
from starsift.sources.filesystem import exists
from starsift.validation import InvalidInputError, require_rows


@dataclass(frozen=True)
class Resources:
    """Resource paths, each loaded on demand. Unset dictionaries fall back to the built-in defaults.

    ``model`` is a ``(term, weight)`` table, a folder with an ONNX classifier, or a ``SentimentModel`` instance.
    """

    model: str | SentimentModel | None = None
    lexicon: str | None = None
    word_forms: str | None = None
    taxonomy: str | None = None
    annotations: str | None = None

    def load_model(
        self, spark: SparkSession, batch_size: int = BATCH_SIZE, use_gpu: bool = False
    ) -> SentimentModel:
        """Load the model, raising if it is missing or invalid. ``batch_size`` and ``use_gpu`` apply to ONNX only."""
        if self.model is None:
            raise InvalidInputError("no sentiment model was given")
        if not isinstance(self.model, str):
            return self.model
        if exists(spark, f"{self.model}/model.onnx"):
            return read_onnx_model(
                spark, self.model, batch_size=batch_size, use_gpu=use_gpu
            )
        weights = read_table(spark, self.model, schemas.MODEL_WEIGHTS)
        require_rows(weights, self.model)
        return LinearModel(weights)

    def load_working_model(
        self, spark: SparkSession, batch_size: int = BATCH_SIZE, use_gpu: bool = False
    ) -> SentimentModel:
        """Load the model and smoke-test it by scoring a probe text in a Spark task."""
        model = self.load_model(spark, batch_size, use_gpu)
        model.classify(spark.range(1, numPartitions=1), F.lit(PROBE_TEXT)).collect()
        return model

    def load_lexicon(self, spark: SparkSession) -> Lexicon:
        return Lexicon(
            _read_or_default(
                defaults.starter_lexicon, spark, self.lexicon, schemas.SENTIMENT_LEXICON
            )
        )

    def load_word_forms(self, spark: SparkSession) -> WordForms:
        return WordForms(
            _read_or_default(
                defaults.english_word_forms, spark, self.word_forms, schemas.WORD_FORMS
            )
        )

    def load_taxonomy(self, spark: SparkSession) -> Taxonomy:
        return Taxonomy(
            _read_or_default(
                defaults.banking_taxonomy, spark, self.taxonomy, schemas.THEME_TAXONOMY
            )
        )

    def load_annotations(self, spark: SparkSession) -> DataFrame | None:
        if self.annotations is None:
            return None
        return read_table(
            spark,
            self.annotations,
            schemas.REVIEW_ANNOTATIONS,
            required=schemas.REVIEW_ANNOTATIONS,
        )


def _read_or_default(
    load_default: Callable[[SparkSession], DataFrame],
    spark: SparkSession,
    path: str | None,
    schema: schemas.Schema,
) -> DataFrame:
    return load_default(spark) if path is None else read_table(spark, path, schema)
