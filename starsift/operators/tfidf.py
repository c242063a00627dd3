"""Smoothed, L2-normalised TF-IDF over n-grams of content words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import collect_in_order, ngrams
from starsift.functions.numbers import COMPARISON_DECIMALS
from starsift.operators.words import WordForms
from starsift.plans.joins import join_lookup, with_derived_array
from starsift.plans.sizing import collect_if_small
from starsift.plans.tasks import register_pickle_by_value
from starsift.schemas import quoted

register_pickle_by_value(__name__)

# A sentinel term that no text can produce. Appending it to every review counts documents in the same pass as terms.
_DOC_COUNT_SENTINEL = ""


@dataclass(frozen=True)
class TfIdf:
    """A TF-IDF vectoriser, configured with a text column, an n-gram range and vocabulary limits."""

    word_forms: WordForms
    text_column: str = "clean_text"
    ngram_range: tuple[int, int] = (1, 3)
    min_reviews: int = 2
    vocabulary_size: int = 5000

    def attach_terms(self, reviews: DataFrame, output_column: str) -> DataFrame:
        """Add ``output_column`` with every term occurrence. N-grams are built after dropping stop words and punctuation."""
        with_words = self.word_forms.attach_content_words(
            reviews, self.text_column, output_column
        )
        return with_words.withColumn(
            output_column, ngrams(output_column, *self.ngram_range)
        )

    def fit(self, reviews: DataFrame) -> DataFrame:
        """Fit the vocabulary: the most frequent terms in at least ``min_reviews`` reviews, with counts and ``idf``."""
        with_terms = self.attach_terms(reviews.select(self.text_column), "terms")
        sorted_terms = with_terms.select(
            F.sort_array(F.array_append("terms", _DOC_COUNT_SENTINEL)).alias("terms")
        )
        occurrences = sorted_terms.selectExpr(
            "terms", "posexplode_outer(terms) AS (place, term)"
        )
        counts = occurrences.groupBy("term").agg(
            F.count("*").alias("total_count"),
            F.expr("count_if(NOT get(terms, place - 1) <=> term) AS doc_count"),
        )
        is_not_sentinel = F.col("term") != _DOC_COUNT_SENTINEL
        frequent_terms = counts.filter(F.col("doc_count") >= self.min_reviews)
        top_terms = frequent_terms.orderBy(
            is_not_sentinel, F.desc("total_count"), "term"
        ).limit(self.vocabulary_size + 1)
        return top_terms.selectExpr(
            "*", "ln((1 + max(doc_count) OVER ()) / (1 + doc_count)) + 1 AS idf"
        ).filter(is_not_sentinel)

    def weigh(
        self, reviews: DataFrame, vocabulary: DataFrame | None = None
    ) -> DataFrame:
        """Add ``term_weights``: a ``struct<term, term_count, weight>`` per matched term, by descending weight.

        ``vocabulary`` defaults to the one fitted on ``reviews``. If it is small enough to broadcast, each task builds
        its rows of the sparse matrix in a vectorised Arrow UDF. This avoids a shuffle, supports streaming, and takes
        a third of the time of Spark's interpreted higher-order functions. A larger vocabulary falls back to a join.
        """
        vocabulary = (self.fit(reviews) if vocabulary is None else vocabulary).select(
            "term", "idf"
        )
        vocab_rows = collect_if_small(vocabulary)
        if vocab_rows is None:
            return with_derived_array(
                reviews,
                "term_weights",
                lambda keyed: self._weigh_by_join(keyed, vocabulary),
            )
        vocab_rows.sort()
        terms = pa.array([row.term for row in vocab_rows], pa.string())
        idf = np.array([row.idf for row in vocab_rows])
        ngram_sizes = range(self.ngram_range[0], self.ngram_range[1] + 1)

        @F.arrow_udf("array<struct<term: string, term_count: bigint, weight: double>>")
        def compute_term_weights(words: pa.Array) -> pa.Array:
            return _compute_batch_weights(words, ngram_sizes, terms, idf)

        with_words = self.word_forms.attach_content_words(
            reviews, self.text_column, "_words"
        )
        return with_words.withColumn(
            "term_weights", compute_term_weights("_words")
        ).drop("_words")

    def _weigh_by_join(self, keyed: DataFrame, vocabulary: DataFrame) -> DataFrame:
        with_terms = self.attach_terms(
            keyed.selectExpr("_row AS review", quoted(self.text_column)), "terms"
        )
        occurrences = with_terms.select(
            "review", F.explode_outer("terms").alias("term")
        )
        matched = join_lookup(
            occurrences, vocabulary, ["term"], "inner", salt_by=["review"]
        )
        counts = matched.groupBy("review", "term", "idf").agg(
            F.count("*").alias("term_count")
        )
        l2_norm = "sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY review))"
        weights = counts.withColumn("weight", F.expr(f"term_count * idf / {l2_norm}"))
        entry = F.struct("term", "term_count", "weight")
        return weights.groupBy("review").agg(
            collect_in_order(entry, -F.round("weight", COMPARISON_DECIMALS), "term")
        )


def _compute_batch_weights(
    word_lists: pa.Array, ngram_sizes: range, terms: pa.Array, idf: np.ndarray
) -> pa.ListArray:
    """Compute TF-IDF weights for a batch of reviews. ``terms`` must be sorted, so that ties stay alphabetical."""
    words = word_lists.flatten().cast(pa.string())
    word_rows = word_lists.value_parent_indices().to_numpy()
    occurrences = []
    for n in ngram_sizes:
        num_ngrams = max(len(words) - n + 1, 0)
        candidate_terms = pc.binary_join_element_wise(
            *(words[offset : offset + num_ngrams] for offset in range(n)), " "
        )
        term_indices = pc.index_in(candidate_terms, terms).fill_null(-1).to_numpy()
        within_review = word_rows[:num_ngrams] == word_rows[n - 1 :]
        occurrences.append(
            (word_rows[:num_ngrams] * len(terms) + term_indices)[
                within_review & (term_indices >= 0)
            ]
        )

    flat_indices, counts = np.unique(np.concatenate(occurrences), return_counts=True)
    row_indices, term_indices = np.divmod(flat_indices, len(terms))
    weights = counts * idf[term_indices]
    weights /= np.sqrt(np.bincount(row_indices, weights**2))[row_indices]

    order = np.lexsort((-weights.round(COMPARISON_DECIMALS), row_indices))
    fields = [
        terms.take(term_indices[order]),
        pa.array(counts[order]),
        pa.array(weights[order]),
    ]
    offsets = pa.array(
        np.searchsorted(row_indices, np.arange(len(word_lists) + 1)), pa.int32()
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["term", "term_count", "weight"])
    )
