"""Part-of-speech (POS) tags, lemmas, noun phrases and named entities for every review.

Pretrained language models are slow, so an external tagger usually annotates only a subset of the reviews.
``fit_tagger`` distils its annotations into a lookup table, which ``annotate_reviews`` uses to tag all reviews in Spark.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import let, runs
from starsift.functions.text import trim_whitespace, unicode_tokens, word_count
from starsift.plans.lookups import TokenLookup
from starsift.plans.reuse import materialize
from starsift.schemas import ROW_KEY, Schema

TAGGER_SCHEMA: Schema = {
    "clue": "string",
    "certainty": "double",
    "tag": "string",
    "entity": "string",
    "lemma": "string",
    "is_stop": "boolean",
}

NOUN_TAGS = ("NOUN", "PROPN")
NOUN_MODIFIER_TAGS = ("DET", "ADJ")

# A feature (the ``clue`` column) is a word, the number placeholder, or a marker followed by the neighbouring word.
# No token contains these characters.
_NUMBER_PLACEHOLDER = "#"
_AFTER_MARKER = ">"
_BEFORE_MARKER = "<"

_UNKNOWN_WORD_EXPR = "struct(0D AS certainty, 'NOUN' AS tag, '' AS entity, string(NULL) AS lemma, false AS is_stop)"


def _word_feature(word: Column) -> Column:
    return F.when(word.rlike(r"\A[0-9]+\z"), _NUMBER_PLACEHOLDER).otherwise(word)


def _extract_tagged_tokens(annotations: DataFrame) -> DataFrame:
    """Return one row per annotated token, with its entity type and its neighbouring tokens.

    Spans are exploded to the positions they affect and grouped by position, to avoid skew from very long reviews.
    """
    spans = annotations.filter("kind IN ('token', 'entity')").withColumn(
        "text", trim_whitespace(F.lower("text"))
    )
    is_token = F.col("kind") == "token"
    offsets = F.when(is_token, F.lit([-1, 0, 1])).otherwise(
        F.sequence(F.lit(0), word_count("text") - 1)
    )
    exploded = spans.filter("text != ''").withColumn("step", F.explode(offsets))
    current_token_filter = "FILTER (WHERE kind = 'token' AND step = 0)"
    tokens = exploded.groupBy(ROW_KEY, F.expr("bigint(pos) + step")).agg(
        F.expr(f"min(text) {current_token_filter} AS word"),
        F.expr(f"min(tag) {current_token_filter} AS word_class"),
        F.expr(f"min(lemma) {current_token_filter} AS base_form"),
        F.expr(f"max(is_stop) {current_token_filter} AS stop_word"),
        F.expr("coalesce(min(tag) FILTER (WHERE kind = 'entity'), '') AS entity"),
        F.expr(
            "coalesce(min(text) FILTER (WHERE kind = 'token' AND step = 1), '') AS previous"
        ),
        F.expr(
            "coalesce(min(text) FILTER (WHERE kind = 'token' AND step = -1), '') AS next"
        ),
    )
    return tokens.filter("word IS NOT NULL AND word_class IS NOT NULL")


def fit_tagger(annotations: DataFrame, min_context_uses: int = 2) -> DataFrame:
    """Fit a lookup table that maps each feature to a predicted ``tag``, ``entity``, ``lemma`` and ``is_stop``.

    Every annotated word gets its most frequent annotation. Words seen only once also act as a proxy for
    out-of-vocabulary words: they yield context features that predict what follows or precedes a neighbouring word,
    such as a place name after "in". A context feature requires at least ``min_context_uses`` words that agree.
    """
    word_stats = materialize(
        _extract_tagged_tokens(annotations)
        .groupBy(_word_feature(F.col("word")).alias("clue"))
        .agg(
            F.count("*").alias("seen"),
            F.mode("word_class", deterministic=True).alias("tag"),
            F.mode("entity", deterministic=True).alias("entity"),
            F.mode(
                F.expr("if(base_form = word, '', base_form)"), deterministic=True
            ).alias("lemma"),
            F.mode("stop_word", deterministic=True).alias("is_stop"),
            F.min("previous").alias("previous"),
            F.min("next").alias("next"),
        )
    )
    word_features = word_stats.selectExpr(
        "clue",
        "1D AS certainty",
        "tag",
        "entity",
        "nullif(lemma, '') AS lemma",
        "is_stop IS TRUE AS is_stop",
    )
    rare_word_contexts = word_stats.filter("seen = 1").selectExpr(
        "tag",
        "entity",
        f"explode(array('{_AFTER_MARKER}' || previous, '{_BEFORE_MARKER}' || next)) AS clue",
    )
    context_features = (
        rare_word_contexts.groupBy("clue", "tag", "entity")
        .count()
        .groupBy("clue")
        .agg(F.expr("max((count, tag, entity)) AS best"), F.sum("count").alias("seen"))
        .filter(F.col("best.count") >= min_context_uses)
        .selectExpr(
            "clue",
            "best.count / (seen + 1) AS certainty",
            "best.tag",
            "best.entity",
            "false AS is_stop",
        )
    )
    return word_features.unionByName(context_features, allowMissingColumns=True)


def annotate_reviews(
    reviews: DataFrame, tagger: DataFrame, text_column: str = "review_text"
) -> DataFrame:
    """Tag reviews with a ``fit_tagger`` table, returning one row per token, noun phrase (``chunk``) and ``entity``."""
    lookup = TokenLookup(
        tagger.fillna("", "entity"), "clue", F.struct(*list(TAGGER_SCHEMA)[1:])
    )
    tokenized = reviews.select(ROW_KEY, unicode_tokens(text_column).alias("tokens"))
    tokenized = lookup.attach(tokenized, F.transform("tokens", _word_feature), "known")
    tokenized = lookup.attach(tokenized, _context_features(_AFTER_MARKER, -1), "after")
    tokenized = lookup.attach(tokenized, _context_features(_BEFORE_MARKER, 1), "before")
    context_predictions = F.zip_with(
        "after", "before", lambda after, before: F.greatest(after, before)
    )
    predictions = F.zip_with(
        "known",
        context_predictions,
        lambda known, fallback: F.coalesce(known, fallback, F.expr(_UNKNOWN_WORD_EXPR)),
    )
    spans = let(
        "tokens",
        lambda tokens: let(predictions, lambda preds: _build_spans(tokens, preds)),
    )
    return tokenized.select(ROW_KEY, F.inline(spans))


def evaluate_annotations(predicted: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Compute ``precision`` and ``recall`` per span ``kind``, over the reviews present in ``ground_truth``.

    Spans match if they have the same review, position and text, and the same tag where the ground truth has one.
    """
    span_keys = [ROW_KEY, "kind", "pos", "text"]
    expected = (
        ground_truth.withColumn("text", trim_whitespace("text"))
        .groupBy(*span_keys)
        .agg(F.min("tag").alias("given_tag"))
    )
    actual = predicted.join(
        ground_truth.select(ROW_KEY).distinct(), ROW_KEY, "left_semi"
    ).withColumn("found", F.lit(1))
    joined = actual.join(expected.withColumn("given", F.lit(1)), span_keys, "full")
    counts = joined.groupBy("kind").agg(
        F.count("given").alias("given_spans"),
        F.count("found").alias("predicted_spans"),
        F.expr(
            "count_if(found = given AND (given_tag IS NULL OR tag = given_tag)) AS agreeing_spans"
        ),
    )
    return counts.selectExpr(
        "*",
        "try_divide(agreeing_spans, predicted_spans) AS precision",
        "try_divide(agreeing_spans, given_spans) AS recall",
    )


def _context_features(marker: str, offset: int) -> Column:
    """Build a context feature for each unknown token from its neighbour at ``offset``; null for ``known`` tokens."""

    def build_features(tokens: Column) -> Column:
        return F.transform(
            "known",
            lambda known, i: F.when(
                F.isnull(known),
                F.concat_ws("", F.lit(marker), F.get(tokens, i + offset)),
            ),
        )

    return let("tokens", build_features)


def _build_spans(tokens: Column, predictions: Column) -> Column:
    def build_span(
        kind: str, pos: Column, text: Column, **attributes: Column
    ) -> Column:
        defaults = {
            "lemma": F.expr("string(NULL)"),
            "tag": F.expr("string(NULL)"),
            "is_stop": F.expr("boolean(NULL)"),
        }
        fields = {
            "kind": F.lit(kind),
            "pos": pos,
            "text": text,
            **defaults,
            **attributes,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def join_tokens(start: Column, length: Column) -> Column:
        return F.array_join(
            F.transform(
                F.sequence(start, start + length - 1), lambda i: F.get(tokens, i)
            ),
            " ",
        )

    def build_token_span(prediction: Column, i: Column) -> Column:
        word = F.get(tokens, i)
        lemma = F.coalesce(prediction["lemma"], word)
        return build_span(
            "token",
            i,
            word,
            lemma=lemma,
            tag=prediction["tag"],
            is_stop=prediction["is_stop"],
        )

    def build_entity_span(run: Column) -> Column:
        return build_span(
            "entity",
            run["start"],
            join_tokens(run["start"], run["length"]),
            tag=run["value"],
        )

    def build_noun_phrase_span(run: Column) -> Column:
        """Build a ``chunk`` span from a run of nouns and their modifiers, ending at its last noun."""
        positions = F.sequence(run["start"], run["start"] + run["length"] - 1)
        last_noun = F.array_max(
            F.filter(positions, lambda i: F.get(predictions, i)["tag"].isin(*NOUN_TAGS))
        )
        return build_span(
            "chunk",
            run["start"],
            join_tokens(run["start"], last_noun - run["start"] + 1),
        )

    is_nominal = F.transform(
        predictions,
        lambda prediction: prediction["tag"].isin(*NOUN_TAGS, *NOUN_MODIFIER_TAGS),
    )
    phrases = F.transform(
        F.filter(runs(is_nominal), lambda run: run["value"]), build_noun_phrase_span
    )
    entities = F.transform(
        F.filter(runs(predictions["entity"]), lambda run: run["value"] != ""),
        build_entity_span,
    )
    return F.concat(
        F.transform(predictions, build_token_span),
        F.filter(phrases, lambda phrase: F.isnotnull(phrase["text"])),
        entities,
    )
