"""Word-based language identification, backing off to shorter and shorter character n-grams for unseen words.

Based on Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language
Identification" (2016). Words are case-insensitive sequences of letters and combining marks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.batches import (
    TokenizedBatch,
    character_table,
    iter_chunks,
    to_code_points,
    concat_ranges,
    rolling_reduce,
    translate,
    window_starts,
)
from starsift.llm.documents import (
    text_or_empty,
    unique_column_name,
    with_result_columns,
)
from starsift.plans.joins import join_lookup, join_skewed
from starsift.plans.reuse import materialize, materialize_steps
from starsift.plans.tasks import register_pickle_by_value
from starsift.validation import require_columns

register_pickle_by_value(__name__)

UNDETERMINED = "und"
# A model with this many rows is a 100 MB broadcast and uses about 300 MB of memory per task.
MAX_BROADCAST_ROWS = 4_000_000

_WORD_FEATURE_LENGTH = 0
# Default score for a feature that was not seen in a language.
_UNSEEN_LOG_FREQUENCY = math.log(1e-7)
# Round scores to this many decimals before comparing them, so that summation order does not affect tie-breaking.
_COMPARISON_DECIMALS = 6


def fit_languages(
    docs: DataFrame, examples_per_language: int = 5000, max_ngram_length: int = 5
) -> DataFrame:
    """Fit a model on ``text`` and ``lang``, returning ``lang``, ``length``, ``feature`` and ``log_frequency``.

    A feature is the hash of a word (length 0) or of a character n-gram. Each language is trained on a deterministic
    sample of about ``examples_per_language`` full texts, or on all of them if it has fewer. Features are not pruned.
    Rows with a null text or language are ignored, and duplicate rows are counted each time.
    """
    require_columns(docs, ("doc_id", "text", "lang"), "the labelled corpus")
    labelled = docs.selectExpr("doc_id", "text", "string(lang) AS lang").where(
        "lang IS NOT NULL"
    )
    group_cols = ["lang", "length"]

    def build_model() -> DataFrame:
        doc_counts = materialize(labelled.groupBy("lang").count())
        is_sampled = F.isnotnull("text") & (
            F.pmod(F.xxhash64("doc_id"), "count") < examples_per_language
        )
        sample = join_lookup(
            labelled, doc_counts, ["lang"], "inner", salt_by=["doc_id"]
        ).where(is_sampled)
        partial_counts = _count_features(
            sample.select("lang", "text"), max_ngram_length
        )
        feature_counts = materialize(
            partial_counts.groupBy(*group_cols, "feature").agg(
                F.sum("uses").alias("uses")
            )
        )
        totals = materialize(
            feature_counts.groupBy(*group_cols).agg(F.sum("uses").alias("total"))
        )
        counts_with_totals = join_lookup(
            feature_counts, totals, group_cols, "inner", salt_by=["feature"]
        )
        return counts_with_totals.selectExpr(
            *group_cols, "feature", "ln(uses / total) AS log_frequency"
        )

    return materialize_steps(docs.sparkSession, build_model)


def identify_languages(
    docs: DataFrame, model: DataFrame, broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and a ``lang_score`` from 0 to 1, using only each row's full text.

    A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word gets
    the mean score of its known n-grams, at the longest length with a match. The language with the highest total is
    predicted, with ties broken alphabetically. Text that is null or has no letters gets ``und`` with score 0, as does
    every text if the model is empty.

    A model with at most ``broadcast_rows`` rows is broadcast, which avoids a shuffle. A larger model is joined to the
    words instead, with the same result.
    """
    require_columns(docs, ["text"], "the corpus")
    num_model_rows = model.count()
    if not num_model_rows:
        return docs.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0)}
        )

    def build_columns(prediction: Column) -> dict[str, Column]:
        has_letter = F.col("text").rlike(r"\p{L}")
        return {
            "lang_pred": F.when(has_letter, prediction["lang"]).otherwise(UNDETERMINED),
            "lang_score": F.when(has_letter, prediction["score"]).otherwise(0.0),
        }

    if num_model_rows <= broadcast_rows:
        return with_result_columns(docs, _predict_with_broadcast(model), build_columns)
    row_id_col = unique_column_name(docs, "row")
    prediction_col = unique_column_name(docs, "best")
    keyed_docs = materialize(
        docs.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    predictions = _predict_with_join(
        keyed_docs.select(
            F.col(row_id_col).alias("row"), text_or_empty().alias("text")
        ),
        model,
    )
    return (
        keyed_docs.join(predictions.toDF(row_id_col, prediction_col), row_id_col)
        .withColumns(build_columns(F.col(prediction_col)))
        .drop(row_id_col, prediction_col)
    )


def _predict_with_broadcast(model: DataFrame) -> Column:
    model_table = model.toArrow()
    languages = np.array(sorted(model_table["lang"].unique().to_pylist()), object)
    encoded_table = model_table.drop_columns("lang").append_column(
        "lang", pc.index_in(model_table["lang"], pa.array(languages))
    )
    sorted_entries = encoded_table.sort_by(
        [(name, "ascending") for name in ("length", "feature", "lang")]
    )
    broadcast_model = model.sparkSession.sparkContext.broadcast(
        sorted_entries.combine_chunks()
    )
    letter_table = character_table("LM")

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths, starts, sizes = np.unique(
            broadcast_model.value["length"], return_index=True, return_counts=True
        )
        tables = dict(
            zip(
                lengths.tolist(),
                map(_FeatureTable, map(broadcast_model.value.slice, starts, sizes)),
                strict=True,
            )
        )
        for chunk in iter_chunks(batches):
            words = _words(chunk, letter_table)
            scores = _sum_language_scores(words, tables, len(languages))
            # Words are strongly correlated, so confidence grows only with the square root of the word count.
            logits = (scores - scores.max(axis=1, keepdims=True)) / np.sqrt(
                np.maximum(np.diff(words.offsets), 1)
            )[:, None]
            predictions = languages[scores.round(_COMPARISON_DECIMALS).argmax(axis=1)]
            yield pa.StructArray.from_arrays(
                [pa.array(predictions), 1 / np.exp(logits).sum(axis=1)],
                ["lang", "score"],
            )

    return predict_language(text_or_empty())


def _predict_with_join(texts: DataFrame, model: DataFrame) -> DataFrame:
    """Return each text's ``row`` id and predicted language, scoring each distinct word in the corpus only once."""
    letter_table = character_table("LM")
    default_lang, num_languages, lengths = model.selectExpr(
        "min(lang)", "count(DISTINCT lang)", "collect_set(length)"
    ).first()

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = _words(chunk["text"], letter_table)
            _, text_indices = window_starts(words.offsets, 1)
            hashes = words.hashes()
            _, first_indices, counts = np.unique(
                hashes + text_indices.astype(np.uint64),
                return_index=True,
                return_counts=True,
            )
            columns = {
                "row": chunk["row"].take(text_indices[first_indices]),
                "word": hashes[first_indices].view(np.int64),
                "uses": counts,
            }
            yield pa.record_batch(
                {
                    **columns,
                    "spelling": pa.array(words.take(first_indices), pa.binary()),
                }
            )

    word_counts = materialize(
        texts.mapInArrow(
            count_words, "row bigint, word bigint, uses bigint, spelling binary"
        )
    )
    log_ratios = _compute_word_log_ratios(
        word_counts.select("spelling").distinct(), model, lengths
    )
    scored_words = join_skewed(
        word_counts.drop("spelling"), log_ratios, ["word"], "inner", salt_by=["row"]
    )
    language_scores = (
        scored_words.groupBy("row", "lang")
        .agg(F.expr("sum(uses * lead) AS total"))
        .where("total > 0")
    )
    text_scores = language_scores.groupBy("row").agg(
        F.expr(f"min_by(lang, (-round(total, {_COMPARISON_DECIMALS}), lang)) AS lang"),
        F.expr("max(total) AS best"),
        F.expr("collect_list(total) AS totals"),
    )
    sqrt_word_counts = word_counts.groupBy("row").agg(F.expr("sqrt(sum(uses)) AS root"))
    # A language that matches none of the text's features has an implicit total of 0.
    matched_odds_sql = (
        "aggregate(totals, 0D, (odds, total) -> odds + exp((total - best) / root))"
    )
    score = F.expr(
        f"coalesce(1 / ({matched_odds_sql} + ({num_languages} - size(totals)) * exp(-best / root)), 1 / {num_languages}) score"
    )
    all_texts = texts.select("row").join(
        text_scores.join(sqrt_word_counts, "row"), "row", "left"
    )
    return all_texts.select(
        "row", F.struct(F.coalesce("lang", F.lit(default_lang)).alias("lang"), score)
    )


def _compute_word_log_ratios(
    words: DataFrame, model: DataFrame, lengths: list[int]
) -> DataFrame:
    """Compute the log ratio of each hashed ``word``'s frequency in each ``lang`` to the unseen-feature baseline."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spellings = batch["spelling"].to_pylist()
            word_hashes = TokenizedBatch(spellings).hashes().view(np.int64)
            padded_words = _PaddedWords(spellings)
            for length in lengths:
                features, word_indices = (
                    (word_hashes, slice(None))
                    if length == _WORD_FEATURE_LENGTH
                    else padded_words.ngrams(length)
                )
                feature_lengths = np.full(len(features), length, np.int32)
                yield pa.record_batch(
                    {
                        "word": word_hashes[word_indices],
                        "length": feature_lengths,
                        "feature": features,
                    }
                )

    word_features = materialize(
        words.mapInArrow(extract_features, "word bigint, length int, feature bigint")
    )
    log_ratio = F.greatest(
        F.col("log_frequency") - _UNSEEN_LOG_FREQUENCY, F.lit(0.0)
    ).alias("lead")
    model_features = model.groupBy("length", "feature").agg(
        F.collect_list(F.struct("lang", log_ratio)).alias("leads")
    )
    matched_features = join_skewed(
        word_features, model_features, ["length", "feature"], "inner", salt_by=["word"]
    )
    by_length = matched_features.select(
        "word", "length", F.posexplode("leads")
    ).groupBy("word", "length", "col.lang")
    totals = by_length.agg(
        F.expr("sum(col.lead) AS total"), F.expr("count_if(pos = 0) AS features")
    )
    backoff_window = Window.partitionBy("word").orderBy(
        F.col("length") != _WORD_FEATURE_LENGTH, F.desc("length")
    )
    mean_log_ratio = F.col("total") / F.sum("features").over(backoff_window)
    ranked = totals.select(
        "word",
        "lang",
        mean_log_ratio.alias("lead"),
        F.rank().over(backoff_window).alias("step"),
    )
    return ranked.where("step = 1").drop("step")


def _words(texts: pa.Array, letter_table: np.ndarray) -> TokenizedBatch:
    return TokenizedBatch(
        [translate(text, letter_table).encode() for text in texts.to_pylist()]
    )


class _PaddedWords:
    """The code points of a batch of words, each padded with a space on both sides so n-grams capture word boundaries."""

    def __init__(self, words: list[bytes]):
        self._codes = to_code_points(
            (b" " + b"  ".join(words) + b" ").decode() if words else ""
        ).astype(np.uint64)
        self._offsets = np.append(
            np.flatnonzero(self._codes == ord(" "))[::2], len(self._codes)
        )

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and word index of every n-gram."""
        starts, word_indices = window_starts(self._offsets, length)
        return rolling_reduce(self._codes, length)[starts].view(np.int64), word_indices


def _count_features(examples: DataFrame, max_ngram_length: int) -> DataFrame:
    """Compute partial feature counts per chunk and language, extracting each distinct word's n-grams once for each."""
    letter_table = character_table("LM")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batch.sort_by("lang") for batch in batches):
            for lang in chunk["lang"].unique():
                words = _words(
                    chunk["text"].filter(pc.equal(chunk["lang"], lang)), letter_table
                )
                hashes, first_indices, word_counts = np.unique(
                    words.hashes().view(np.int64), return_index=True, return_counts=True
                )
                padded_words = _PaddedWords(words.take(first_indices))
                for length in range(max_ngram_length + 1):
                    features, word_indices = (
                        (hashes, slice(None))
                        if length == _WORD_FEATURE_LENGTH
                        else padded_words.ngrams(length)
                    )
                    codes, unique_features = pd.factorize(features)
                    key_columns = {
                        "lang": pa.repeat(lang, len(unique_features)),
                        "length": np.full(len(unique_features), length, np.int32),
                    }
                    feature_counts = np.bincount(
                        codes, word_counts[word_indices]
                    ).astype(np.int64)
                    yield pa.record_batch(
                        {
                            **key_columns,
                            "feature": unique_features,
                            "uses": feature_counts,
                        }
                    )

    return examples.mapInArrow(
        count_partition, "lang string, length int, feature bigint, uses bigint"
    )


class _FeatureTable:
    """A lookup table from features of one length to their per-language log ratios against the unseen baseline."""

    def __init__(self, sorted_entries: pa.Table):
        features = sorted_entries["feature"].to_numpy()
        self._starts = np.flatnonzero(np.append(True, features[1:] != features[:-1]))
        self._counts = np.diff(self._starts, append=len(features))
        self._index = pd.Index(features[self._starts])
        self._languages = sorted_entries["lang"].to_numpy()
        self._leads = np.maximum(
            sorted_entries["log_frequency"].to_numpy() - _UNSEEN_LOG_FREQUENCY, 0
        )

    def score(
        self,
        features: np.ndarray,
        word_indices: np.ndarray,
        text_indices: np.ndarray,
        scores: np.ndarray,
    ) -> np.ndarray:
        """Add each word's mean log ratio over its known features to its text's row of ``scores``, in place.

        Returns a mask of the words with no known features.
        """
        feature_indices = self._index.get_indexer(features)
        word_indices = word_indices[feature_indices >= 0]
        feature_indices = feature_indices[feature_indices >= 0]
        match_counts = np.bincount(word_indices, minlength=len(text_indices))
        entry_indices = concat_ranges(
            self._starts[feature_indices], self._counts[feature_indices]
        )
        word_indices = np.repeat(word_indices, self._counts[feature_indices])
        flat_indices = (
            text_indices[word_indices] * scores.shape[1]
            + self._languages[entry_indices]
        )
        scores += np.bincount(
            flat_indices,
            self._leads[entry_indices] / match_counts[word_indices],
            scores.size,
        ).reshape(scores.shape)
        return match_counts == 0


def _sum_language_scores(
    words: TokenizedBatch, tables: dict[int, _FeatureTable], num_languages: int
) -> np.ndarray:
    scores = np.zeros((len(words.offsets) - 1, num_languages))
    unmatched_indices, text_indices = window_starts(words.offsets, 1)
    for length in sorted(
        tables, key=lambda length: (length != _WORD_FEATURE_LENGTH, -length)
    ):
        if length == _WORD_FEATURE_LENGTH:
            features = words.hashes().view(np.int64)
            word_indices = unmatched_indices
        else:
            features, word_indices = _PaddedWords(words.take(unmatched_indices)).ngrams(
                length
            )
        unmatched_indices = unmatched_indices[
            tables[length].score(
                features, word_indices, text_indices[unmatched_indices], scores
            )
        ]
    return scores
