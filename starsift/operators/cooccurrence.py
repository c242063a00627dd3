"""Word co-occurrence counts within reviews, and keyword grouping by connected components.

The counts are the product of the sparse review-by-word matrix with its transpose. Each task pre-aggregates its
partition and emits one partial sum per non-zero cell, either at the end or once it holds over a million cells, so
per-review word pairs are never shuffled.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.operators.tfidf import TfIdf
from starsift.operators.words import WordForms
from starsift.plans.lookups import TokenLookup
from starsift.plans.reuse import materialize
from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# A task aggregates its buffer on reaching this many products, which bounds its memory to about 100 MB.
_BUFFERED_PRODUCTS = 2_000_000

# Parallel arrays of flattened (label, low, high) cell indices and their counts.
_CellCounts = tuple[np.ndarray, np.ndarray]


def _encode_words(
    reviews: DataFrame, word_forms: WordForms, text_column: str, vocabulary_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the most frequent content words as ``(word_id, word, doc_count)``, and the reviews with ``word_ids``.

    Ids start at 0 and are assigned by ascending document frequency. Each review's ids are distinct and sorted.
    """
    tfidf = TfIdf(
        word_forms, text_column, ngram_range=(1, 1), vocabulary_size=vocabulary_size
    )
    vocabulary = materialize(
        tfidf.fit(reviews).selectExpr(
            "row_number() OVER (ORDER BY doc_count, term) - 1 AS word_id",
            "term AS word",
            "doc_count",
        )
    )
    encoded_reviews = TokenLookup(vocabulary, "word", "word_id").attach(
        tfidf.attach_terms(reviews, "word_ids"), "word_ids", "word_ids"
    )
    return vocabulary, encoded_reviews.withColumn(
        "word_ids", F.sort_array(F.array_distinct(F.array_compact("word_ids")))
    )


def count_cooccurrences(
    encoded_reviews: DataFrame,
    last_partner: np.ndarray,
    by: str | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Count the ``reviews`` containing each word pair ``low < high``, per ``label`` (the value of ``by``).

    Word ``i`` is only paired with word ids up to and including ``last_partner[i]``. Each review contributes its
    integer ``weight``, which defaults to 1.
    """
    labelled = encoded_reviews.select(
        by or F.lit(""), F.lit(1) if weight is None else weight, "word_ids"
    )
    partial_counts = labelled.mapInArrow(
        partial(_count_partition_pairs, last_partner),
        "label string, low int, high int, reviews bigint",
    )
    return partial_counts.groupBy("label", "low", "high").agg(
        F.sum("reviews").alias("reviews")
    )


def _count_partition_pairs(
    last_partner: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary_size = len(last_partner)
    label_to_id: dict[str | None, int] = {}

    def iter_cell_counts() -> Iterator[_CellCounts]:
        for batch in batches:
            labels, weights, word_ids = batch.columns
            encoded = labels.dictionary_encode(null_encoding="encode")
            label_ids = [
                label_to_id.setdefault(label, len(label_to_id))
                for label in encoded.dictionary.to_pylist()
            ]
            words = word_ids.flatten().to_numpy().astype(np.int64)
            review_indices = word_ids.value_parent_indices().to_numpy()
            row_offsets = (
                np.take(label_ids, encoded.indices.to_numpy())[review_indices]
                * vocabulary_size
                + words
            ) * vocabulary_size
            word_weights = weights.to_numpy()[review_indices]
            for left, right in _iter_word_pairs(review_indices, words, last_partner):
                yield row_offsets[left] + words[right], word_weights[left]

    for cells, sums in _accumulate_cell_counts(iter_cell_counts()):
        label_indices, low, high = np.unravel_index(
            cells, (len(label_to_id), vocabulary_size, vocabulary_size)
        )
        label_values = pa.array(list(label_to_id), pa.string()).take(label_indices)
        yield pa.record_batch(
            {
                "label": label_values,
                "low": np.int32(low),
                "high": np.int32(high),
                "reviews": sums,
            }
        )


def _accumulate_cell_counts(chunks: Iterator[_CellCounts]) -> Iterator[_CellCounts]:
    """Yield partial sums per cell, flushing at the end of the input or when too many distinct cells are buffered."""

    def sum_by_cell(pending: list[_CellCounts]) -> _CellCounts:
        cells, weights = map(np.concatenate, zip(*pending, strict=True))
        codes, unique_cells = pd.factorize(cells)
        return unique_cells, np.bincount(codes, weights).astype(np.int64)

    buffer, buffered_count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_count += len(chunk[0])
        if buffered_count >= _BUFFERED_PRODUCTS:
            buffer = [sum_by_cell(buffer)]
            buffered_count = len(buffer[0][0])
            if buffered_count > _BUFFERED_PRODUCTS // 2:
                yield buffer.pop()
                buffered_count = 0
    if buffer:
        yield sum_by_cell(buffer)


def _iter_word_pairs(
    review_indices: np.ndarray, words: np.ndarray, last_partner: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the ``(left, right)`` index arrays of word pairs at offsets 1, 2, 3 and so on.

    A left index is pruned once the paired word is in another review or exceeds its ``last_partner`` bound.
    """
    left = np.arange(len(words))
    for offset in range(1, len(words)):
        left = left[left + offset < len(words)]
        left = left[
            (review_indices[left + offset] == review_indices[left])
            & (words[left + offset] <= last_partner[words[left]])
        ]
        if not len(left):
            return
        yield left, left + offset


def group_related_keywords(
    reviews: DataFrame,
    word_forms: WordForms,
    text_column: str = "review_text",
    min_overlap: Fraction = Fraction(1, 5),
    vocabulary_size: int = 5000,
) -> DataFrame:
    """Group keywords into connected components of the co-occurrence graph, as candidates for new themes.

    Two keywords share an edge if the Jaccard similarity of their review sets is at least ``min_overlap``. Each group
    is named after its alphabetically first keyword.
    """
    if not 0 < min_overlap <= 1:
        raise ValueError(
            f"min_overlap must lie above 0 and at most at 1, got {min_overlap}"
        )
    numerator, denominator = (
        Fraction(min_overlap).limit_denominator(10_000).as_integer_ratio()
    )
    vocabulary, encoded_reviews = _encode_words(
        reviews.select(text_column), word_forms, text_column, vocabulary_size
    )
    doc_counts = np.sort(
        vocabulary.select("doc_count").toArrow()["doc_count"].to_numpy()
    )

    # Prune pairs whose document frequencies differ by a factor over 1 / min_overlap; they cannot reach the threshold.
    last_partner = (
        np.searchsorted(doc_counts * numerator, doc_counts * denominator, side="right")
        - 1
    )
    pair_counts = count_cooccurrences(encoded_reviews, last_partner)
    for side in ("low", "high"):
        pair_counts = pair_counts.join(
            vocabulary.selectExpr(f"word_id AS {side}", f"doc_count AS {side}_reviews"),
            side,
        )
    edges = pair_counts.where(
        f"reviews * {denominator} >= (low_reviews + high_reviews - reviews) * {numerator}"
    )

    components = connected_components(
        edges.select("low", "high"), len(doc_counts)
    ).toDF("root", "word_id")
    component_window = Window.partitionBy(F.coalesce("root", "word_id"))
    return vocabulary.join(components, "word_id", "left").select(
        F.col("word").alias("keyword"),
        "doc_count",
        F.min("word").over(component_window).alias("group_name"),
        F.count("*").over(component_window).alias("group_size"),
    )


def connected_components(edges: DataFrame, nodes: int) -> DataFrame:
    """Return ``(low, high)`` rows mapping each non-root node ``high`` to its root, the lowest node in its component.

    Intended for graphs with few nodes, numbered from 0, and any number of ``(low, high)`` edges. Each task reduces
    its edges to a spanning forest of fewer than ``nodes`` rows, and the forests are then merged the same way. These
    two stages suffice regardless of the graph's diameter.
    """
    build_forest = partial(_spanning_forest, nodes)
    return (
        edges.mapInArrow(build_forest, "low int, high int")
        .repartition(1)
        .mapInArrow(build_forest, "low int, high int")
    )


def _spanning_forest(
    nodes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    node_ids = np.arange(nodes, dtype=np.int32)
    root = node_ids.copy()
    for batch in batches:
        endpoints = np.stack([batch["low"].to_numpy(), batch["high"].to_numpy()])
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
    is_non_root = root != node_ids
    yield pa.record_batch(
        [root[is_non_root], node_ids[is_non_root]], names=["low", "high"]
    )
