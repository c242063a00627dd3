"""Importance resampling: select a subset of a corpus whose word distribution matches a target corpus.

Based on Xie, Santurkar, Ma and Liang, "Data Selection for Language Models via Importance Resampling" (2023). Word
n-grams are hashed into a fixed number of buckets, and one array stores each bucket's log ratio of target probability
to corpus probability. A document's weight is the mean log ratio of its features. Adding Gumbel noise and taking the
top scores then samples without replacement.

Log ratios, weights and scores are integers in thousandths of a nat, and the noise is derived from a hash of the id, so
the sample is deterministic regardless of partitioning or task retries. Only the sampled documents are sorted.
"""

import zlib
from collections.abc import Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import to_utf8_bytes, iter_chunks
from starsift.llm.documents import (
    text_or_empty,
    unique_column_name,
    with_result_columns,
)
from starsift.llm.selection import key_at
from starsift.plans.ranking import with_row_number
from starsift.plans.reuse import materialize
from starsift.plans.tasks import run_concurrently, register_pickle_by_value
from starsift.validation import require_columns

register_pickle_by_value(__name__)

# Every task holds the log ratio array in memory, which takes 32 MB at this size.
MAX_BUCKETS = 1 << 22

_UNITS_PER_NAT = 1000
# Lowercases ASCII letters, preserves digits and non-ASCII bytes, and maps all other bytes to spaces.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


class FeatureConfig(NamedTuple):
    """Feature hashing settings: space-joined n-grams of up to ``longest_run`` words map to CRC-32 modulo ``buckets``."""

    longest_run: int = 1
    buckets: int = 10_000


class SamplingConfig(NamedTuple):
    """Sampling settings: select ``percent`` percent of the documents with at least ``min_words`` words, rounded down."""

    percent: int = 10
    min_words: int = 20
    seed: int = 2024


def resample(
    docs: DataFrame,
    target: DataFrame,
    sampling_config: SamplingConfig = SamplingConfig(),
    feature_config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_words``, ``n_features``, ``weight``, ``score`` and, if sampled, ``rank``.

    The texts are scanned twice and never shuffled. See ``fit_log_ratios``, ``with_importance_weights`` and
    ``sample_documents`` for edge cases, and use ``keep_sampled`` to filter the corpus by the result.
    """
    require_columns(docs, ("doc_id", "text"), "the corpus")
    log_ratios = fit_log_ratios(docs, target, feature_config)
    return sample_documents(
        with_importance_weights(
            docs.select("doc_id", "text"), log_ratios, feature_config.longest_run
        ),
        sampling_config,
    )


def fit_log_ratios(
    docs: DataFrame, target: DataFrame, config: FeatureConfig = FeatureConfig()
) -> np.ndarray:
    """Compute each bucket's log ratio from the full ``text`` of every row in both tables, including duplicate rows.

    Counts use add-one smoothing, so an empty target gives a uniform distribution. Null texts are treated as empty.
    """
    if config.longest_run < 1 or not 1 <= config.buckets <= MAX_BUCKETS:
        raise ValueError(
            f"runs need a word or more, and there can be 1 to {MAX_BUCKETS} buckets, got {config}"
        )
    require_columns(docs, ["text"], "the corpus")
    require_columns(target, ["text"], "the target")
    corpus_counts, target_counts = run_concurrently(
        docs.sparkSession,
        lambda: _count_buckets(docs, config) + 1.0,
        lambda: _count_buckets(target, config) + 1.0,
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return np.floor(_UNITS_PER_NAT * np.log(ratios)).astype(np.int64)


def with_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, max_ngram_size: int = 1
) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` (the floored mean log ratio). All are 0 for text with no words."""
    require_columns(docs, ["text"], "the corpus")
    column_names = ["n_words", "n_features", "weight"]

    @F.arrow_udf(", ".join(f"{name} bigint" for name in column_names))
    def compute_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(batches):
            word_counts, feature_counts, buckets = _hash_features(
                chunk, FeatureConfig(max_ngram_size, len(log_ratios))
            )
            totals = np.diff(
                np.append(0, log_ratios[buckets].cumsum())[feature_counts.cumsum()],
                prepend=0,
            )
            yield pa.StructArray.from_arrays(
                [word_counts, feature_counts, totals // np.maximum(feature_counts, 1)],
                column_names,
            )

    return with_result_columns(
        docs,
        compute_weights(text_or_empty()),
        lambda result: {name: result[name] for name in column_names},
    )


def sample_documents(
    weighted_docs: DataFrame, config: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Add a ``score`` to each document and a 1-based ``rank`` to the sampled ones. Ties go to the smaller id.

    Rows with a null id are dropped. Rows are deduplicated by id, preferring those with at least ``min_words`` words
    and then the highest weight.
    """
    if not 0 <= config.percent <= 100:
        raise ValueError(f"percent must lie between 0 and 100, got {config.percent}")
    is_eligible = F.col("n_words") >= config.min_words
    grouped_by_id = weighted_docs.filter("doc_id IS NOT NULL").groupBy(
        F.col("doc_id").cast("bigint").alias("doc_id")
    )
    best_per_id = grouped_by_id.agg(
        F.max(F.struct(is_eligible, "weight", "n_words", "n_features")).alias("best")
    )
    deduplicated = best_per_id.select(
        "doc_id", "best.n_words", "best.n_features", "best.weight"
    )
    scored = materialize(
        deduplicated.withColumn("score", F.col("weight") + _gumbel_noise(config.seed))
    )

    unranked = scored.withColumn("rank", F.lit(None).cast("bigint"))
    sample_size = config.percent * scored.filter(is_eligible).count() // 100
    if not sample_size:
        return unranked
    negated_cutoff_score, cutoff_id = key_at(
        scored.filter(is_eligible).select(-F.col("score"), "doc_id"), sample_size
    )
    is_sampled = is_eligible & F.expr(
        f"score > {-negated_cutoff_score}L OR (score = {-negated_cutoff_score}L AND doc_id <= {cutoff_id}L)"
    )
    return with_row_number(
        scored.filter(is_sampled), [F.desc("score"), "doc_id"], "rank"
    ).unionByName(unranked.filter(~is_sampled))


def keep_sampled(docs: DataFrame, ranked_docs: DataFrame) -> DataFrame:
    """Filter ``docs`` to rows whose ``doc_id`` has a non-null ``rank`` in ``ranked_docs``, and add that rank."""
    temp_col = unique_column_name(docs, "drawn")
    ranks = ranked_docs.filter("rank IS NOT NULL").select(
        F.struct("doc_id", "rank").alias(temp_col)
    )
    joined = docs.join(ranks, F.col("doc_id") == F.col(temp_col)["doc_id"])
    return joined.withColumn("rank", F.col(temp_col)["rank"]).drop(temp_col)


def _gumbel_noise(seed: int) -> Column:
    hash_prefix = F.substring(
        F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8
    )
    uniform = (F.conv(hash_prefix, 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-_UNITS_PER_NAT * F.ln(-F.ln(uniform)))


def _count_buckets(df: DataFrame, config: FeatureConfig) -> np.ndarray:
    """Count features per bucket. Each task pre-aggregates, so it shuffles at most one row per bucket despite skew."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(config.buckets, np.int64)
        for chunk in iter_chunks(batches):
            local_counts += np.bincount(
                _hash_features(chunk["text"], config)[-1], minlength=config.buckets
            )
        yield pa.record_batch(
            {
                "bucket": np.flatnonzero(local_counts),
                "uses": local_counts[local_counts > 0],
            }
        )

    partial_counts = df.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "bucket bigint, uses bigint"
    )
    buckets, totals = partial_counts.groupBy("bucket").sum("uses").toArrow().columns
    counts = np.zeros(config.buckets, np.int64)
    counts[buckets.to_numpy()] = totals.to_numpy()
    return counts


def _hash_features(
    texts: pa.Array, config: FeatureConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text word counts, per-text feature counts, and all feature buckets concatenated in text order."""
    word_counts, hashes = [], []
    for text in to_utf8_bytes(texts):
        words = text.translate(_WORD_TRANSLATION_TABLE).split()
        ngrams = (_runs(words, n) for n in range(2, config.longest_run + 1))
        word_counts.append(len(words))
        hashes.append(np.fromiter(map(zlib.crc32, chain(words, *ngrams)), np.uint32))
    feature_counts = np.fromiter(map(len, hashes), np.int64)
    return (
        np.array(word_counts, np.int64),
        feature_counts,
        np.concatenate(hashes) % config.buckets,
    )


def _runs(words: list[bytes], n: int) -> Iterator[bytes]:
    return map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(n)), strict=False),
    )
