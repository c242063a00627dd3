"""Classify reviews into themes using a keyword taxonomy.

Keywords are matched as substrings of the lower-cased text, even inside a word, and count at most once per review.
"""

from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import collect_in_order
from starsift.functions.text import lower_case, word_count
from starsift.plans.joins import join_lookup, with_derived_array
from starsift.plans.reuse import materialize
from starsift.plans.sizing import collect_if_small
from starsift.plans.tasks import register_pickle_by_value
from starsift.validation import require_columns

register_pickle_by_value(__name__)

DEFAULT_THEME = "General Feedback"

# A phrase is stronger evidence for a theme than a single word.
WORD_WEIGHT = 1
PHRASE_WEIGHT = 2

_MATCHES_TYPE = (
    "array<struct<theme: string, theme_score: int, matched_keywords: array<string>>>"
)


class Taxonomy:
    """Themes and their keywords, with ties between themes broken by ascending ``theme_order``.

    Spark's built-in ``contains`` scans a text once per keyword. A taxonomy that is small enough to broadcast is
    therefore matched with an Aho-Corasick automaton, which scans each text once and needs no shuffle. A larger one
    is joined to the substrings of each review, with the same result.
    """

    def __init__(self, table: DataFrame):
        require_columns(table, ("theme", "theme_order", "keywords"), "the taxonomy")
        self.table = table
        exploded = table.selectExpr(
            "theme",
            "theme_order",
            "explode(array_distinct(transform(keywords, k -> lower(k)))) AS keyword",
        )
        weight = F.when(word_count("keyword") > 1, PHRASE_WEIGHT).otherwise(WORD_WEIGHT)
        self._keywords = exploded.where("keyword != ''").withColumn("weight", weight)
        self._keyword_rows = collect_if_small(self._keywords)

    def attach_matches(
        self, reviews: DataFrame, text_column: str, output_column: str
    ) -> DataFrame:
        """Add an array with one ``struct<theme, theme_score, matched_keywords>`` per matching theme, highest score first."""
        if self._keyword_rows is None:
            return with_derived_array(
                reviews,
                output_column,
                lambda keyed_reviews: self._match_by_join(keyed_reviews, text_column),
            )
        if not self._keyword_rows:
            return reviews.withColumn(output_column, F.array().cast(_MATCHES_TYPE))
        keywords = pd.DataFrame(self._keyword_rows, columns=self._keywords.columns)

        @F.arrow_udf(_MATCHES_TYPE)
        def match_themes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(_ThemeMatcher(keywords).match, batches)

        return reviews.withColumn(output_column, match_themes(lower_case(text_column)))

    def _match_by_join(self, keyed_reviews: DataFrame, text_column: str) -> DataFrame:
        keywords = materialize(self._keywords)
        keyword_lengths = keywords.agg(F.collect_set(F.length("keyword"))).first()[0]
        texts = keyed_reviews.select("_row", lower_case(text_column).alias("text"))
        # The lookahead yields overlapping substrings; none may start in the middle of a surrogate pair.
        substrings = (
            F.regexp_extract_all("text", F.lit(rf"(?s)(?!\p{{Cs}})(?=(.{{{n}}}))"), 1)
            for n in keyword_lengths
        )
        candidates = texts.select(
            "_row", F.explode(F.array_distinct(F.concat(*substrings))).alias("keyword")
        )
        scores = (
            join_lookup(candidates, keywords, ["keyword"], "inner", salt_by=["_row"])
            .groupBy("_row", "theme", "theme_order")
            .agg(
                F.expr("int(sum(weight)) AS theme_score"),
                F.expr("sort_array(collect_list(keyword)) AS found"),
            )
        )
        match_struct = F.expr("struct(theme, theme_score, found AS matched_keywords)")
        sorted_matches = collect_in_order(
            match_struct, F.negative("theme_score"), "theme_order", "theme"
        )
        return scores.groupBy("_row").agg(sorted_matches)


class _ThemeMatcher:
    """Scores an Arrow batch of lower-cased texts in a single Aho-Corasick scan."""

    def __init__(self, keywords: pd.DataFrame):
        unique_keywords = sorted(set(keywords["keyword"]))
        themes = keywords.sort_values(["theme_order", "theme"])["theme"].unique()
        self._words = pa.array(unique_keywords)
        self._themes = pa.array(themes)
        self._lengths = np.array([len(keyword) for keyword in unique_keywords])
        self._owners = pd.DataFrame(
            {
                "word": pd.Index(unique_keywords).get_indexer(keywords["keyword"]),
                "theme": pd.Index(themes).get_indexer(keywords["theme"]),
                "weight": keywords["weight"],
            }
        )
        self._automaton = ahocorasick.Automaton()
        for index, keyword in enumerate(unique_keywords):
            self._automaton.add_word(keyword, index)
        self._automaton.make_automaton()

    def _hits(self, texts: list[str]) -> pd.DataFrame:
        """Return distinct (row, word) index pairs, discarding matches that cross a boundary between texts."""
        text_offsets = np.cumsum([0, *map(len, texts)])
        raw_hits = np.fromiter(
            chain.from_iterable(self._automaton.iter("".join(texts))), dtype=np.int64
        )
        end_positions, word_indices = raw_hits.reshape(-1, 2).T
        row_indices = np.searchsorted(text_offsets, end_positions, side="right") - 1
        is_within_text = (
            end_positions - self._lengths[word_indices] + 1 >= text_offsets[row_indices]
        )
        return pd.DataFrame(
            {"row": row_indices[is_within_text], "word": word_indices[is_within_text]}
        ).drop_duplicates()

    def match(self, texts: pa.Array) -> pa.ListArray:
        hits = self._hits(texts.to_numpy(zero_copy_only=False).tolist()).merge(
            self._owners, on="word"
        )
        hits["score"] = hits.groupby(["row", "theme"])["weight"].transform("sum")
        hits = hits.sort_values(
            ["row", "score", "theme", "word"], ascending=[True, False, True, True]
        )
        group_offsets = np.flatnonzero(~hits.duplicated(["row", "theme"]))
        matches = hits.iloc[group_offsets]
        fields = {
            "theme": self._themes.take(matches["theme"].to_numpy()),
            "theme_score": pa.array(matches["score"], pa.int32()),
            "matched_keywords": _to_list_array(
                group_offsets, self._words.take(hits["word"].to_numpy())
            ),
        }
        structs = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
        return _to_list_array(
            np.searchsorted(matches["row"], np.arange(len(texts))), structs
        )


def _to_list_array(start_offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.append(start_offsets, len(values)), pa.int32()), values
    )


def theme_scores(
    reviews: DataFrame, taxonomy: Taxonomy, text_column: str = "clean_text"
) -> DataFrame:
    """Return one row per review and matching theme, adding ``theme``, ``theme_score`` and ``matched_keywords``."""
    with_matches = taxonomy.attach_matches(reviews, text_column, "_matches")
    return (
        with_matches.select("*", F.inline_outer("_matches"))
        .where("theme IS NOT NULL")
        .drop("_matches")
    )


def assign_themes(
    reviews: DataFrame,
    taxonomy: Taxonomy,
    text_column: str = "clean_text",
    min_themes: int = 1,
    max_themes: int = 3,
) -> DataFrame:
    """Add ``identified_themes`` (the top-scoring themes) and ``matched_themes`` (the total number that matched).

    Arrays shorter than ``min_themes`` are padded with the default theme and always have at least one element.
    """
    if max_themes < max(min_themes, 1):
        raise ValueError(
            f"max_themes must be at least 1 and at least min_themes, got {min_themes} and {max_themes}"
        )
    match_count = F.size("_matches")
    padding = F.array_repeat(F.lit(DEFAULT_THEME), max(min_themes, 1) - match_count)
    themes = F.concat(F.slice("_matches.theme", 1, max_themes), padding)
    return (
        taxonomy.attach_matches(reviews, text_column, "_matches")
        .withColumns({"identified_themes": themes, "matched_themes": match_count})
        .drop("_matches")
    )


def theme_mentions(themed: DataFrame) -> DataFrame:
    """Explode to one row per review and ``theme``. A review without themes yields one row with a null theme.

    ``is_first_mention`` is true once per review, so that an aggregation by theme can also count reviews.
    """
    mentions = themed.drop("theme").select(
        "*", F.posexplode_outer("identified_themes").alias("_place", "theme")
    )
    return mentions.withColumn(
        "is_first_mention", F.expr("coalesce(_place, 0) = 0")
    ).drop("_place")
