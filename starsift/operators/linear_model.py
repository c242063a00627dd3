"""A linear sentiment classifier over unigrams and bigrams, stored as a plain ``(term, weight)`` table."""

import math
import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import let
from starsift.functions.labels import NEGATIVE, NEUTRAL, POSITIVE
from starsift.functions.numbers import (
    COMPARISON_DECIMALS,
    map_rating_polarity,
    nan_to_null,
)
from starsift.functions.text import alphanumeric_tokens
from starsift.plans.lookups import TokenLookup
from starsift.plans.reuse import materialize
from starsift.schemas import MODEL_WEIGHTS
from starsift.validation import require_columns

# Intercept feature, added exactly once to every text. It cannot collide with a real token.
BIAS_TERM = "<bias>"

_MAX_BIGRAM_PREFIXES = 200


def _with_features(
    reviews: DataFrame, text: Column | str, prefixes: Collection[str] | None = None
) -> DataFrame:
    """Add ``_features``: the bias term, unigrams and bigrams (only those starting with ``prefixes``, if given)."""
    keep = (
        "true"
        if prefixes is None
        else "token IN ({})".format(", ".join(f"'{w}'" for w in ["", *prefixes]))
    )
    bigrams = f"array_compact(transform(tokens, (token, i) -> if({keep}, token || ' ' || get(tokens, i + 1), NULL)))"
    features = f"transform(array(_features), tokens -> concat(array('{BIAS_TERM}'), tokens, {bigrams}))[0]"
    return reviews.withColumn("_features", alphanumeric_tokens(text)).withColumn(
        "_features", F.expr(features)
    )


def _pair_starts(terms: list[str] | None) -> set[str] | None:
    """Return the first tokens of the model's bigrams, or ``None`` if there are too many for filtering to pay off.

    Building bigrams dominates the cost of scoring, and bigrams with any other prefix cannot match the model.
    """
    if terms is None:
        return None
    prefixes = {match[1] for term in terms if (match := re.match("([a-z0-9]+) ", term))}
    return prefixes if len(prefixes) <= _MAX_BIGRAM_PREFIXES else None


def _sigmoid(value: Column) -> Column:
    return 1 / (1 + F.exp(-value))


class LinearModel:
    """Scores a text by summing its term weights into log-odds; values above 0 indicate a positive review."""

    def __init__(self, weights: DataFrame):
        require_columns(weights, MODEL_WEIGHTS, "the model")
        self._lookup = TokenLookup(weights, "term", "weight")
        self._pair_starts = _pair_starts(self._lookup.keys_if_few())

    def _with_weights(self, reviews: DataFrame, text: Column | str) -> DataFrame:
        featurized = _with_features(reviews, text, self._pair_starts)
        return self._lookup.attach_total(featurized, "_features", "_weights").drop(
            "_features"
        )

    def classify(self, reviews: DataFrame, text: Column) -> DataFrame:
        """Add ``sentiment_label`` and ``confidence``.

        A text with no tokens, or whose weights sum to NaN, is neutral with confidence 0.
        """
        log_odds = F.col("_log_odds")
        rounded = F.round(log_odds, COMPARISON_DECIMALS)
        label = (
            F.when(F.isnull(log_odds), NEUTRAL)
            .when(rounded >= 0, POSITIVE)
            .otherwise(NEGATIVE)
        )
        total = let(
            "_weights",
            lambda weights: F.when(
                weights["tokens"] > 1, nan_to_null(weights["total"])
            ),
        )
        return (
            self._with_weights(reviews, text)
            .withColumn("_log_odds", total)
            .withColumns(
                {
                    "sentiment_label": label,
                    "confidence": F.coalesce(_sigmoid(F.abs(log_odds)), F.lit(0.0)),
                }
            )
            .drop("_weights", "_log_odds")
        )

    def predict(
        self, reviews: DataFrame, text_column: str = "review_text"
    ) -> DataFrame:
        """Score the full text and add ``positive_probability`` and a binary ``predicted_label`` (never neutral)."""
        weighted = self._with_weights(reviews, text_column)
        predicted = weighted.withColumn(
            "positive_probability", _sigmoid(F.col("_weights.total"))
        ).drop("_weights")
        label = F.when(F.col("positive_probability") >= 0.5, POSITIVE).otherwise(
            NEGATIVE
        )
        return predicted.withColumn("predicted_label", label)


def with_star_label(reviews: DataFrame) -> DataFrame:
    """Add ``star_label``: the sentiment implied by the star rating, or null for neutral or missing ratings."""
    return reviews.withColumn(
        "star_label", map_rating_polarity("rating", POSITIVE, NEGATIVE)
    )


def fit_weights(
    reviews: DataFrame,
    text_column: str = "review_text",
    min_occurrences: int = 2,
    smoothing: float = 1.0,
) -> DataFrame:
    """Fit ``LinearModel`` weights with multinomial naive Bayes, using star ratings as labels.

    Training only needs term counts, so it takes a single pass over the reviews. Terms seen fewer than
    ``min_occurrences`` times are dropped, which keeps typos and names out of the model.
    """
    labelled = with_star_label(reviews).filter("star_label IS NOT NULL")
    occurrences = _with_features(labelled, text_column).select(
        "star_label", F.explode_outer("_features").alias("term")
    )
    is_bias = F.col("term") == BIAS_TERM
    class_counts = [
        F.count_if(F.col("star_label") == label).alias(label)
        for label in (POSITIVE, NEGATIVE)
    ]
    is_frequent = F.col(POSITIVE) + F.col(NEGATIVE) >= min_occurrences
    counts = materialize(
        occurrences.groupBy("term").agg(*class_counts).filter(is_bias | is_frequent)
    )

    positive = F.col(POSITIVE) + smoothing
    negative = F.col(NEGATIVE) + smoothing
    class_total_ratio = (
        counts.filter(~is_bias).agg(F.sum(positive) / F.sum(negative)).first()[0] or 1.0
    )
    weight = F.log(positive / negative) - F.when(is_bias, 0.0).otherwise(
        math.log(class_total_ratio)
    )
    return counts.select("term", weight.alias("weight"))


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of reviews that have a ``star_label`` and the prediction accuracy on them."""
    return predictions.selectExpr(
        "count(star_label) AS labelled_reviews",
        "avg(int(predicted_label = star_label)) AS accuracy",
    )
