"""Stop word removal, lemmatization and per-bank word counts for reviews."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import map_rating_polarity
from starsift.functions.text import (
    alphanumeric_tokens,
    letter_tokens,
    tokens_without_symbols,
)
from starsift.plans.joins import join_lookup
from starsift.plans.lookups import TokenLookup
from starsift.plans.ranking import top_n_per_group
from starsift.plans.reuse import materialize
from starsift.schemas import WORD_FORMS
from starsift.validation import require_columns

DRIVER_KIND = "driver"
PAIN_POINT_KIND = "pain_point"

# Words up to this length are mostly function words and say little about what customers like.
_SHORT_WORD_LENGTH = 3
# A bigram counts as a collocation above this log-likelihood ratio, which corresponds to a p-value of roughly 1e-7.
_COLLOCATION_THRESHOLD = 30


class WordForms:
    """A stop word list and lemma dictionary. Each operation is a single lookup that maps dropped words to ``''``."""

    def __init__(self, table: DataFrame):
        require_columns(table, WORD_FORMS, "the word forms")
        self._table = table
        self.stop_words = table.filter("is_stop").selectExpr("form AS word")

    @cached_property
    def _stops(self) -> TokenLookup:
        return TokenLookup(self.stop_words, "word", F.lit(""))

    @cached_property
    def _lemmas(self) -> TokenLookup:
        return TokenLookup(self._table, "form", F.expr("if(is_stop, '', lemma)"))

    @cached_property
    def _content_lemmas(self) -> TokenLookup:
        with_stop_lemmas = self._table.join(
            self.stop_words, F.expr("lemma = word"), "left"
        )
        return TokenLookup(
            with_stop_lemmas,
            "form",
            F.expr("if(is_stop OR word IS NOT NULL, '', lemma)"),
        )

    def attach_blanking_stop_words(
        self, reviews: DataFrame, tokens: Column, output_column: str
    ) -> DataFrame:
        """Add ``output_column`` with the tokens, replacing each stop word with an empty string."""
        return self._stops.attach(reviews, tokens, output_column, keep_unlisted=True)

    def attach_lemmas(
        self, reviews: DataFrame, text_column: str, output_column: str
    ) -> DataFrame:
        """Add ``output_column`` with the lemma of each token, excluding stop words."""
        lemmatized = self._lemmas.attach(
            reviews, alphanumeric_tokens(text_column), output_column, keep_unlisted=True
        )
        return lemmatized.withColumn(output_column, F.array_remove(output_column, ""))

    def attach_content_words(
        self, reviews: DataFrame, text_column: str, output_column: str
    ) -> DataFrame:
        """Add ``output_column`` with the candidate keywords: lemmas other than stop words and single characters."""
        lemmatized = self._content_lemmas.attach(
            reviews, alphanumeric_tokens(text_column), output_column, keep_unlisted=True
        )
        return lemmatized.withColumn(
            output_column, F.filter(output_column, lambda word: F.length(word) > 1)
        )


def tokenize_reviews(
    reviews: DataFrame, word_forms: WordForms, text_column: str = "clean_text"
) -> DataFrame:
    """Add ``tokens`` (alphabetic tokens, excluding stop words) and ``token_count``."""
    tokenized = word_forms.attach_blanking_stop_words(
        reviews, letter_tokens(text_column), "tokens"
    )
    return tokenized.withColumn("tokens", F.array_remove("tokens", "")).withColumn(
        "token_count", F.size("tokens")
    )


def lemmatize_reviews(
    reviews: DataFrame, word_forms: WordForms, text_column: str = "clean_text"
) -> DataFrame:
    """Add ``lemma_text`` (space-separated lemmas, excluding stop words) and ``lemma_count``."""
    lemma_columns = {
        "lemma_text": F.array_join("_lemmas", " "),
        "lemma_count": F.size("_lemmas"),
    }
    return (
        word_forms.attach_lemmas(reviews, text_column, "_lemmas")
        .withColumns(lemma_columns)
        .drop("_lemmas")
    )


def _count_words(
    reviews: DataFrame, text_column: str, group_columns: list[str]
) -> DataFrame:
    words = reviews.select(
        *group_columns, F.explode(tokens_without_symbols(text_column)).alias("word")
    )
    return (
        words.groupBy(*group_columns, "word")
        .agg(F.count("*").alias("word_count"))
        .dropna()
    )


def _get_top_words(
    counts: DataFrame, group_columns: list[str], count: int
) -> DataFrame:
    ranked = top_n_per_group(
        counts, group_columns, [F.desc("word_count"), "word"], count, "word_rank"
    )
    return ranked.select(*group_columns, "word_rank", "word", "word_count")


def word_counts(
    reviews: DataFrame, word_forms: WordForms, text_column: str = "review_text"
) -> DataFrame:
    """Count the occurrences of each word across all reviews, excluding stop words."""
    return _count_words(reviews, text_column, []).join(
        word_forms.stop_words, "word", "left_anti"
    )


def word_frequencies(
    reviews: DataFrame,
    word_forms: WordForms,
    count: int = 200,
    text_column: str = "review_text",
) -> DataFrame:
    """Return each bank's most frequent words, excluding stop words, as input for a word cloud."""
    counts = _count_words(reviews, text_column, ["bank_name"])
    filtered_counts = join_lookup(
        counts, word_forms.stop_words, ["word"], "left_anti", salt_by=["bank_name"]
    )
    return _get_top_words(filtered_counts, ["bank_name"], count)


def word_cloud_terms(
    reviews: DataFrame,
    word_forms: WordForms,
    count: int = 200,
    text_column: str = "review_text",
) -> DataFrame:
    """Return each bank's top word cloud terms, merging plurals and keeping collocations such as "home page" intact.

    A collocation's count is subtracted from the counts of its two words. Stop words and numbers are excluded and act
    as phrase boundaries.
    """
    bank_reviews = reviews.filter("bank_name IS NOT NULL")
    tokenized = word_forms.attach_blanking_stop_words(
        bank_reviews, tokens_without_symbols(text_column), "_words"
    )
    exploded = tokenized.selectExpr(
        "bank_name", "_words", "posexplode_outer(_words) AS (place, word)"
    )
    bigrams = exploded.groupBy(
        "bank_name", "word", F.expr("get(_words, place + 1) AS next")
    ).count()
    stemmed_bigrams = bigrams.withColumns(
        {"stem": _singularize(F.col("word")), "next_stem": _singularize(F.col("next"))}
    )
    stemmed_bigrams = materialize(stemmed_bigrams.filter("stem IS NOT NULL"))

    unigrams = stemmed_bigrams.groupBy("bank_name", "stem").agg(
        F.min("word").alias("term"), F.sum("count").alias("uses")
    )
    collocations = materialize(_find_collocations(stemmed_bigrams, unigrams))
    count_adjustments = collocations.selectExpr(
        "bank_name", "explode(array(stem, next_stem))", "string(NULL)", "-uses"
    )
    adjusted_unigrams = (
        unigrams.union(count_adjustments)
        .groupBy("bank_name", "stem")
        .agg(F.min("term"), F.sum("uses"))
        .drop("stem")
    )
    terms = (
        collocations.selectExpr("bank_name", "term", "uses AS term_count")
        .union(adjusted_unigrams)
        .filter("term_count > 0")
    )
    ranked = top_n_per_group(
        terms, ["bank_name"], [F.desc("term_count"), "term"], count, "term_rank"
    )
    return ranked.select("bank_name", "term_rank", "term", "term_count")


def _singularize(word: Column) -> Column:
    """Strip a trailing plural ``s``. Return null for numbers and stop words that were replaced with ``''``."""
    return F.when(word.rlike("[^0-9]"), F.regexp_replace(word, r"(?<=[^s])s\z", ""))


def _find_collocations(stemmed_bigrams: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Return the bigrams that occur significantly more often than chance, using Dunning's log-likelihood ratio."""
    bigram_counts = (
        stemmed_bigrams.filter("next_stem IS NOT NULL")
        .groupBy("bank_name", "stem", "next_stem")
        .agg(F.expr("min(word || ' ' || next) AS term"), F.sum("count").alias("uses"))
    )
    marginals = [
        unigrams.selectExpr("bank_name", "stem", "double(uses) AS first"),
        unigrams.selectExpr("bank_name", "stem AS next_stem", "double(uses) AS second"),
        unigrams.groupBy("bank_name").agg(F.expr("double(sum(uses)) AS total")),
    ]
    for marginal in marginals:
        bigram_counts = join_lookup(
            bigram_counts, marginal, marginal.columns[:-1], "inner", salt_by=["term"]
        )

    def sum_xlogx(*counts: str) -> str:
        return " + ".join(f"if({n} > 0, ({n}) * ln({n}), 0)" for n in counts)

    observed_sql = sum_xlogx(
        "uses",
        "first - uses",
        "second - uses",
        "total - first - second + uses",
        "total",
    )
    expected_sql = sum_xlogx("first", "total - first", "second", "total - second")
    return bigram_counts.filter(
        f"uses * total > first * second AND 2 * ({observed_sql} - ({expected_sql})) > {_COLLOCATION_THRESHOLD}"
    )


def find_drivers_and_pain_points(
    reviews: DataFrame, count: int = 5, text_column: str = "review_text"
) -> DataFrame:
    """Return each bank's top words in high-rated and low-rated reviews, labelled by ``kind``, excluding short words."""
    polar_reviews = reviews.withColumn(
        "kind", map_rating_polarity("rating", DRIVER_KIND, PAIN_POINT_KIND)
    ).filter("kind IS NOT NULL")
    counts = _count_words(polar_reviews, text_column, ["bank_name", "kind"]).filter(
        F.length("word") > _SHORT_WORD_LENGTH
    )
    return _get_top_words(counts, ["bank_name", "kind"], count)
