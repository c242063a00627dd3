"""Sentiment scoring of reviews from -1 to 1 with a lexicon, a classifier or both."""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import array_sum, let
from starsift.functions.labels import (
    DEFAULT_THRESHOLD,
    label_by_threshold,
    signed_score,
)
from starsift.functions.numbers import nan_to_null
from starsift.functions.text import tokens_with_punctuation
from starsift.plans.lookups import TokenLookup
from starsift.plans.ranking import sample_rows
from starsift.schemas import ROW_KEY, SENTIMENT_LEXICON
from starsift.validation import require_columns

# Pretrained classifiers limit their input length, so reviews are truncated to this many characters.
MODEL_INPUT_LENGTH = 512

# Negation flips and dampens polarity ("not good" is only mildly negative); an exclamation mark boosts it slightly.
NEGATION_FACTOR = -0.5
EXCLAMATION_FACTOR = 1.25


class SentimentModel(Protocol):
    """A text classifier, such as ``LinearModel`` or ``BatchModel``."""

    def classify(self, reviews: DataFrame, text: Column) -> DataFrame:
        """Add ``sentiment_label`` and a ``confidence`` from 0 to 1. Unclassifiable text is neutral, confidence 0."""


class Lexicon:
    """A sentiment lexicon of opinion words with their polarity, intensifiers with their multiplier, and negations."""

    def __init__(self, table: DataFrame):
        require_columns(table, SENTIMENT_LEXICON, "the lexicon")
        entry = F.struct(
            nan_to_null("polarity").alias("polarity"),
            nan_to_null("intensity").alias("intensity"),
            "is_negation",
        )
        self._lookup = TokenLookup(table, "word", entry)

    def attach_opinions(
        self, reviews: DataFrame, text_column: str, output_column: str
    ) -> DataFrame:
        """Add ``output_column`` with each opinion word's polarity, adjusted for the neighbouring tokens."""
        tokenized = reviews.withColumn("_tokens", tokens_with_punctuation(text_column))
        with_entries = self._lookup.attach(tokenized, "_tokens", "_entries")
        polarities = let(
            "_tokens",
            lambda tokens: let("_entries", lambda entries: _opinions(tokens, entries)),
        )
        return with_entries.withColumn(output_column, polarities).drop(
            "_tokens", "_entries"
        )


def _opinions(tokens: Column, entries: Column) -> Column:
    def adjust_polarity(entry: Column, i: Column) -> Column:
        previous = F.get(entries, i - 1)
        polarity = entry["polarity"]
        intensity = previous["intensity"]
        is_negated = previous["is_negation"] | (
            F.isnotnull(intensity) & F.get(entries, i - 2)["is_negation"]
        )
        adjusted = (
            polarity
            * F.coalesce(intensity, F.lit(1.0))
            * F.when(is_negated, NEGATION_FACTOR).otherwise(1.0)
            * F.when(F.get(tokens, i + 1) == "!", EXCLAMATION_FACTOR).otherwise(1.0)
        )
        return F.when(
            F.isnotnull(polarity),
            F.greatest(F.lit(-1.0), F.least(F.lit(1.0), adjusted)),
        )

    return F.array_compact(F.transform(entries, adjust_polarity))


def score_with_lexicon(
    reviews: DataFrame,
    lexicon: Lexicon,
    text_column: str = "clean_text",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add ``matched_words``, their mean polarity as ``sentiment_score`` (0 if none match), and ``sentiment_label``."""
    match_count = F.size("_opinions")
    score = array_sum("_opinions") / F.greatest(match_count, F.lit(1))
    return (
        lexicon.attach_opinions(reviews, text_column, "_opinions")
        .withColumns(
            {"matched_words": match_count.cast("bigint"), "sentiment_score": score}
        )
        .withColumn("sentiment_label", label_by_threshold("sentiment_score", threshold))
        .drop("_opinions")
    )


def score_with_model(
    reviews: DataFrame,
    model: SentimentModel,
    text_column: str = "clean_text",
    input_length: int | None = MODEL_INPUT_LENGTH,
) -> DataFrame:
    """Add the model's ``sentiment_label`` and ``confidence``, and the two combined as ``sentiment_score``.

    The text is truncated to ``input_length`` characters; ``None`` disables truncation.
    """
    text = (
        F.col(text_column)
        if input_length is None
        else F.substring(text_column, 1, input_length)
    )
    classified = model.classify(reviews, text)
    return classified.withColumn(
        "sentiment_score", signed_score(F.col("sentiment_label"), F.col("confidence"))
    )


def score_with_both(
    reviews: DataFrame,
    model: SentimentModel,
    lexicon: Lexicon,
    text_column: str = "clean_text",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add each method's label and score and a 0/1 ``sentiment_agreement``. The model's result is the primary one."""
    lexicon_scored = score_with_lexicon(reviews, lexicon, text_column, threshold).drop(
        "matched_words"
    )
    scored = _copy_sentiment_columns(
        score_with_model(
            _copy_sentiment_columns(lexicon_scored, "lexicon"), model, text_column
        ),
        "model",
    )
    return scored.withColumn(
        "sentiment_agreement", F.expr("int(model_label = lexicon_label)")
    )


def _copy_sentiment_columns(scored: DataFrame, method: str) -> DataFrame:
    return scored.withColumns(
        {
            f"{method}_{suffix}": F.col(f"sentiment_{suffix}")
            for suffix in ("label", "score")
        }
    )


def compare_methods(
    reviews: DataFrame,
    model: SentimentModel,
    lexicon: Lexicon,
    text_column: str = "clean_text",
    sample_size: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Compare the model and the lexicon on a deterministic sample. Only the sample is scored."""
    scored = score_with_both(
        sample_rows(reviews, ROW_KEY, sample_size, seed), model, lexicon, text_column
    )
    result_columns = ("model_label", "model_score", "lexicon_label", "lexicon_score")
    return scored.select(
        ROW_KEY,
        "review_id",
        text_column,
        *result_columns,
        F.expr("sentiment_agreement = 1 AS agreement"),
    )
