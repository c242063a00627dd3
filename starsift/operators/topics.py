"""Per-bank topic modelling, used to discover themes that are missing from a taxonomy.

Reviews are short enough to assume one topic each, so the model is a mixture of unigrams (Nigam et al., 2000), fitted
by expectation maximisation (EM) over all reviews and the full vocabulary. Each iteration is one pass over blocks of a
bank's reviews, so a large bank is distributed across all tasks.

Initialisation matters more than the number of iterations. Each word starts with a random embedding, and alternately
averaging the embeddings over reviews and words clusters the reviews by topic (Lin and Cohen, "Power Iteration
Clustering", 2010).
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import collect_in_order, empty_string_array
from starsift.operators.word_blocks import (
    WORD_KEY,
    ReviewBlock,
    matrix_to_list_array,
    explode_block_words,
    map_blocks,
    pack_reviews,
    sum_vectors_by_word,
    elementwise_sum,
)
from starsift.operators.words import WordForms
from starsift.plans.joins import join_lookup
from starsift.plans.ranking import top_n_per_group
from starsift.plans.reuse import materialize, materialize_steps
from starsift.plans.tasks import register_pickle_by_value
from starsift.schemas import ROW_KEY

register_pickle_by_value(__name__)

MIN_TOPICS = 3
MAX_TOPICS = 5
DEFAULT_ITERATIONS = 3

_EMBEDDING_DIM = 16
_POWER_ITERATIONS = 3
# Pseudo-count added to each word's review count, so that a single outlier review does not form its own topic.
_DAMPING = 3
# Only centroid initialisation uses a sample. Assignment and training then use every review.
_INIT_SAMPLE_SIZE = 4000
_SMOOTHING = 0.1
_EPSILON = 1e-12


def fit_topics(
    reviews: DataFrame,
    word_forms: WordForms,
    text_column: str = "clean_text",
    iterations: int = DEFAULT_ITERATIONS,
    *,
    packed: DataFrame | None = None,
) -> DataFrame:
    """Fit three to five topics per bank and return a materialized model with one row per bank and ``word``.

    ``uses`` holds the word's expected review count per topic, and ``vector`` its log probability per topic. A bank
    with fewer than three distinct reviews gets fewer topics. Pass the output of ``pack_reviews`` as ``packed`` to
    avoid tokenizing the reviews again.
    """

    def fit_model() -> DataFrame:
        blocks = (
            pack_reviews(reviews, word_forms, text_column) if packed is None else packed
        )
        blocks = blocks.where("bank_name IS NOT NULL")
        model = _estimate_topic_model(_initialize_topic_counts(blocks))
        for _ in range(iterations):
            model = _estimate_topic_model(
                sum_vectors_by_word(
                    blocks, model, MAX_TOPICS, _compute_topic_probabilities, MAX_TOPICS
                )
            )
        return model

    return materialize_steps(reviews.sparkSession, fit_model)


def topic_terms(topics: DataFrame, count: int = 8) -> DataFrame:
    """Return one row per bank and topic, with its most frequent and distinctive words as ``topic_terms``."""
    topic_counts = topics.selectExpr(
        *WORD_KEY, "count", "posexplode(uses) AS (position, part)"
    ).where("part > count / 100")
    weighted = topic_counts.selectExpr(
        *WORD_KEY, "position + 1 AS topic", "round(part * part / count, 6) AS weight"
    )
    top_terms = top_n_per_group(
        weighted, ["bank_name", "topic"], [F.desc("weight"), "word"], count, "place"
    )
    return top_terms.groupBy("bank_name", "topic").agg(
        collect_in_order("word", "place").alias("topic_terms")
    )


def assign_topics(
    reviews: DataFrame,
    topics: DataFrame,
    word_forms: WordForms,
    text_column: str = "clean_text",
    *,
    packed: DataFrame | None = None,
) -> DataFrame:
    """Return one row per review with its most probable ``topic`` (1-based, per bank) and that topic's terms.

    ``topic_share`` is the topic's probability. ``topic`` and ``topic_share`` are null for a review with no bank or no
    words in the model's vocabulary. See ``fit_topics`` for ``packed``.
    """
    blocks = (
        pack_reviews(reviews, word_forms, text_column) if packed is None else packed
    )
    schema = f"{_row_key_ddl(blocks)}, topic int, topic_share double"
    predictions = map_blocks(
        blocks, topics, MAX_TOPICS, _predict_topics, schema, without="words"
    )
    with_terms = join_lookup(
        predictions,
        topic_terms(topics),
        ["bank_name", "topic"],
        "left",
        salt_by=[ROW_KEY],
    )
    terms = F.coalesce("topic_terms", empty_string_array()).alias("topic_terms")
    return with_terms.select(ROW_KEY, "bank_name", "topic", "topic_share", terms)


def _row_key_ddl(blocks: DataFrame) -> str:
    return f"{ROW_KEY} {blocks.schema['keys'].dataType.elementType.simpleString()}"


def _predict_topics(block: ReviewBlock) -> pa.Table:
    scores = block.review_sums()
    is_out_of_vocabulary = ~block.has_vector()
    topic = pa.array(scores.argmax(axis=0) + 1, pa.int32(), mask=is_out_of_vocabulary)
    probability = pa.array(_softmax(scores).max(axis=0), mask=is_out_of_vocabulary)
    return pa.table(
        {
            ROW_KEY: block.cells["keys"].values,
            "topic": topic,
            "topic_share": probability,
        }
    )


def _compute_topic_probabilities(block: ReviewBlock) -> np.ndarray:
    return _softmax(block.review_sums())


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def _estimate_topic_model(word_topic_counts: DataFrame) -> DataFrame:
    """Estimate smoothed log probabilities from word-topic counts (the M-step). Empty topics stay empty."""
    bank_totals = word_topic_counts.groupBy("bank_name").agg(
        elementwise_sum(MAX_TOPICS).alias("totals"), F.count("*").alias("vocabulary")
    )
    log_probability = f"if(total > {_EPSILON}, ln((part + {_SMOOTHING}D) / (total + {_SMOOTHING}D * vocabulary)), -1e6)"
    return join_lookup(
        word_topic_counts, bank_totals, ["bank_name"], "inner", salt_by=["word"]
    ).selectExpr(
        *WORD_KEY,
        "count",
        "vector AS uses",
        f"zip_with(vector, totals, (part, total) -> {log_probability}) AS vector",
    )


def _initialize_topic_counts(blocks: DataFrame) -> DataFrame:
    """Compute initial word-topic counts by hard-assigning each review to its nearest centroid."""
    random_signs = F.expr(
        f"transform(sequence(1, {_EMBEDDING_DIM}), bit -> 2D * bit_get(xxhash64(word), bit) - 1)"
    )
    embeddings = (
        explode_block_words(blocks)
        .select(*WORD_KEY)
        .distinct()
        .withColumn("vector", random_signs)
    )
    for _ in range(_POWER_ITERATIONS):
        damped_mean = F.expr(f"transform(vector, part -> part / (count + {_DAMPING}))")
        embeddings = sum_vectors_by_word(
            blocks, embeddings, _EMBEDDING_DIM, _mean_review_vectors, _EMBEDDING_DIM
        ).withColumn("vector", damped_mean)

    schema = f"{_row_key_ddl(blocks)}, vector array<double>"
    candidates = map_blocks(
        blocks,
        embeddings,
        _EMBEDDING_DIM,
        _sample_init_candidates,
        schema,
        without="words",
    )
    sample = top_n_per_group(
        candidates, ["bank_name"], [F.xxhash64(ROW_KEY)], _INIT_SAMPLE_SIZE, "place"
    )
    schema = "bank_name string, centres array<array<double>>, offsets array<double>"
    centroids = materialize(
        sample.groupBy("bank_name").applyInPandas(_fit_bank_centroids, schema)
    )
    with_centroids = join_lookup(
        blocks, centroids, ["bank_name"], "inner", salt_by=["block"]
    )
    return sum_vectors_by_word(
        with_centroids, embeddings, _EMBEDDING_DIM, _assign_nearest_topics, MAX_TOPICS
    )


def _mean_review_vectors(block: ReviewBlock) -> np.ndarray:
    return block.review_sums() / np.maximum(block.sizes, 1)


def _sample_init_candidates(block: ReviewBlock) -> pa.Table:
    """Return the keys and mean vectors of the block's first non-empty reviews.

    Blocks are sorted by the same key hash that selects the per-bank sample, so later reviews cannot be sampled.
    """
    indices = np.flatnonzero(block.sizes)[:_INIT_SAMPLE_SIZE]
    keys = block.cells["keys"].values.take(indices)
    vectors = matrix_to_list_array(_mean_review_vectors(block)[:, indices])
    return pa.table({ROW_KEY: keys, "vector": vectors})


def _assign_nearest_topics(block: ReviewBlock) -> np.ndarray:
    """Return one-hot topic assignments, by cosine similarity of each review's centred mean vector to the centroids."""
    centroids, offsets = (
        np.array(block.cells[name].as_py()) for name in ("centres", "offsets")
    )
    similarities = centroids @ _mean_review_vectors(block) - offsets[:, None]
    return np.eye(MAX_TOPICS).take(similarities.argmax(axis=0), axis=1)


def _fit_bank_centroids(sample: pd.DataFrame) -> pd.DataFrame:
    """Fit one bank's topic centroids, keeping the best of several spherical k-means runs.

    The topic count is one plus the number of singular directions whose per-iteration gain during power iteration is
    at least half the largest, clipped to ``[MIN_TOPICS, MAX_TOPICS]``.
    """
    points = np.stack(sample.sort_values("place")["vector"].tolist())
    mean = points.mean(axis=0)
    points = np.round(points - mean, 12)
    gains = np.linalg.svd(points, compute_uv=False) ** (1 / (_POWER_ITERATIONS + 0.5))
    num_topics = np.clip(
        1 + np.count_nonzero(gains >= gains[0] / 2), MIN_TOPICS, MAX_TOPICS
    )
    unit_vectors = _l2_normalize(points)
    runs = (
        _spherical_k_means(unit_vectors, num_topics, np.random.default_rng(seed))
        for seed in range(5)
    )
    centroids = max(
        runs,
        key=lambda candidate: round((unit_vectors @ candidate.T).max(axis=1).sum(), 6),
    )
    centroid_columns = {
        "centres": [centroids.tolist()],
        "offsets": [(centroids @ mean).tolist()],
    }
    return pd.DataFrame({"bank_name": sample["bank_name"].iloc[0], **centroid_columns})


def _spherical_k_means(
    unit_vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run spherical k-means with k-means++ seeding and return the centroids of non-empty clusters, largest first."""
    centroids = unit_vectors[[rng.integers(len(unit_vectors))]]
    for _ in range(num_clusters - 1):
        squared_distances = (
            1 - (unit_vectors @ centroids.T).max(axis=1)
        ) ** 2 + _EPSILON
        centroids = np.vstack(
            [
                centroids,
                rng.choice(unit_vectors, p=squared_distances / squared_distances.sum()),
            ]
        )
    for _ in range(15):
        assignments = np.eye(len(centroids))[
            (unit_vectors @ centroids.T).argmax(axis=1)
        ].T
        cluster_sizes = assignments.sum(axis=1)
        centroids = _l2_normalize(assignments @ unit_vectors)[
            np.argsort(-cluster_sizes, kind="stable")[: np.count_nonzero(cluster_sizes)]
        ]
    return centroids


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / (np.linalg.norm(rows, axis=1, keepdims=True) + _EPSILON)
