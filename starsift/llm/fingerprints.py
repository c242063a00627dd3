"""Similarity digests: compact fingerprints that estimate how much content two texts share, regardless of position.

Based on Roussev, "Data Fingerprinting with Similarity Digests" (2010). Each 32-byte window is ranked by how rare its
entropy is in the corpus. A window is selected as a feature if it is the rarest in enough of the sliding neighbourhoods
that contain it, so the same passage yields the same features in any text. Features are inserted into a chain of Bloom
filters, each covering a few kilobytes of text. Two chains are compared by their bit overlap in excess of chance.

Fingerprints are only comparable if they were built with the same ranks, so store the output of
``compute_entropy_histogram`` alongside them.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import (
    to_utf8_bytes,
    chain_hashes,
    iter_chunks,
    concat_ranges,
    rolling_reduce,
)
from starsift.llm.documents import text_or_empty
from starsift.plans.ranking import deduplicate
from starsift.plans.tasks import register_pickle_by_value
from starsift.validation import require_columns

register_pickle_by_value(__name__)

WINDOW = 32
# Window entropy is scaled to an integer from 0 (one repeated byte) to this value (all bytes distinct).
MAX_ENTROPY = 4000
# Windows below this entropy, such as separator lines and padding, may be rare but still occur in unrelated texts.
WEAK_ENTROPY_THRESHOLD = 1000
# Each window belongs to WINDOW neighbourhoods of WINDOW windows. A feature must be the rarest in at least this many.
MIN_POPULARITY = 8

FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# The overlap of two filters only counts if it exceeds the expected random overlap by this many standard deviations.
_SIGNIFICANCE_THRESHOLD = 4
# Longer chains use a higher threshold, so that comparing more filter pairs does not raise the false positive rate.
_SHORT_CHAIN_LENGTH = 32
_FILTER_PAIR_BATCH_SIZE = 1 << 15
# Sentinel entropy for a window that crosses a text boundary.
_INVALID_WINDOW_ENTROPY = MAX_ENTROPY + 1
# This byte never occurs in UTF-8.
_PADDING = b"\xff"
# Windows are processed in chunks that fit in the CPU cache. Positions within a chunk must fit in _POSITION_BITS.
_CHUNK_SIZE = 1 << 16
_POSITION_BITS = 17


def compute_entropy_histogram(docs: DataFrame) -> DataFrame:
    """Count the ``windows`` with each ``entropy`` across the full text of all rows, including duplicate rows.

    Text that is null, empty or shorter than a window is padded to one window.
    """
    require_columns(docs, ["text"], "the corpus")

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(_INVALID_WINDOW_ENTROPY, np.int64)
        for chunk in iter_chunks(batches):
            histogram += np.bincount(
                _EntropyWindows(chunk["text"]).entropies,
                minlength=_INVALID_WINDOW_ENTROPY,
            )[:_INVALID_WINDOW_ENTROPY]
        yield pa.record_batch(
            {"entropy": np.flatnonzero(histogram), "windows": histogram[histogram > 0]}
        )

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_windows, "entropy bigint, windows bigint"
    )
    return partial_counts.groupBy("entropy").agg(F.sum("windows").alias("windows"))


def compute_rarity_ranks(histogram: DataFrame) -> np.ndarray:
    """Return the rank of each entropy value, given the output of ``compute_entropy_histogram``.

    Rarer values rank first, and ties go to the higher entropy. Values below ``WEAK_ENTROPY_THRESHOLD`` rank last.
    """
    require_columns(histogram, ("entropy", "windows"), "the entropy counts")
    valid_rows = histogram.where(
        F.col("entropy").between(0, MAX_ENTROPY) & F.isnotnull("windows")
    )
    window_counts = dict(valid_rows.groupBy("entropy").sum("windows").collect())
    order = sorted(
        range(_INVALID_WINDOW_ENTROPY),
        key=lambda entropy: (
            entropy < WEAK_ENTROPY_THRESHOLD,
            window_counts.get(entropy, 0),
            -entropy,
        ),
    )
    return np.argsort(order)


def with_fingerprints(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """Add a ``fingerprint`` column computed from each row's ``text``. Does not shuffle."""
    require_columns(docs, ["text"], "the corpus")
    return docs.withColumn("fingerprint", fingerprint("text", ranks))


def compare_versions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two fingerprinted tables by ``doc_id``.

    Returns ``likeness``, the similarity of the two versions, and ``kept``, the fraction of the old version contained
    in the new one. Both are null if the document is missing from either table. Rows with a null id are dropped, and
    duplicate ids are deduplicated by keeping the smallest fingerprint. Only fingerprints are shuffled.
    """

    def select_fingerprints(df: DataFrame, alias: str) -> DataFrame:
        require_columns(df, ("doc_id", "fingerprint"), f"the {alias} fingerprints")
        return deduplicate(
            df.select("doc_id", F.col("fingerprint").alias(alias)).dropna(),
            ["doc_id"],
            [alias],
        )

    joined = select_fingerprints(old_df, "old").join(
        select_fingerprints(new_df, "new"), "doc_id", "full"
    )
    return joined.select(
        "doc_id",
        likeness("old", "new").alias("likeness"),
        containment("old", "new").alias("kept"),
    )


def fingerprint(text: Column | str, ranks: np.ndarray) -> Column:
    """Compute the binary digest of the full text, about 256 bytes per 4 KB. Identical texts have identical digests.

    Null is treated as empty. A text shorter than a window has a single feature, so it only matches exact duplicates.
    """
    ranks_with_sentinel = np.append(ranks, _INVALID_WINDOW_ENTROPY).astype(np.uint16)

    @F.arrow_udf("binary")
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(batches):
            yield _build_bloom_filter_chains(
                *_EntropyWindows(chunk).features(ranks_with_sentinel)
            )

    return compute_digests(F.coalesce(text, F.lit("")))


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of features that two fingerprints share: 1 if identical, 0 if unrelated.

    The score is symmetric. Returns null if either input is null.
    """
    return _compare_fingerprints(
        left,
        right,
        lambda shared_bits, total_bits: shared_bits.sum() / total_bits.sum(),
    )


def containment(part: Column | str, whole: Column | str) -> Column:
    """Estimate the fraction of fingerprint ``part`` contained in ``whole``, from 0 to 1. Null if either is null."""
    return _compare_fingerprints(
        part, whole, lambda shared_bits, total_bits: shared_bits[0] / total_bits[0]
    )


def _compare_fingerprints(
    left: Column | str,
    right: Column | str,
    score_fn: Callable[[np.ndarray, np.ndarray], float],
) -> Column:
    @F.arrow_udf("double")
    def score_pairs(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        pairs = zip(left_digests.to_pylist(), right_digests.to_pylist(), strict=True)
        return pa.array(
            [
                score_fn(*_count_overlapping_bits(*pair)) if all(pair) else None
                for pair in pairs
            ],
            pa.float64(),
        )

    return score_pairs(left, right)


def _count_overlapping_bits(left: bytes, right: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each digest, the estimated number of bits set by shared features and the total number of set bits.

    A passage may span two filters of the other chain, so each filter's overlap is summed over that whole chain.
    """
    left_filters, right_filters = (
        np.frombuffer(digest, np.uint64).reshape(-1, FILTER_BITS // 64)
        for digest in (left, right)
    )
    left_bits, right_bits = (
        np.bitwise_count(filters).sum(axis=1, dtype=float)
        for filters in (left_filters, right_filters)
    )
    left_shared = np.zeros(len(left_filters))
    right_shared = np.zeros(len(right_filters))
    z_threshold = np.sqrt(
        _SIGNIFICANCE_THRESHOLD**2
        + 2
        * np.log(
            max(len(left_filters), len(right_filters), _SHORT_CHAIN_LENGTH)
            / _SHORT_CHAIN_LENGTH
        )
    )
    batch_size = _FILTER_PAIR_BATCH_SIZE // len(right_filters) + 1
    for start in range(0, len(left_filters), batch_size):
        batch = slice(start, start + batch_size)
        overlap = np.bitwise_count(left_filters[batch, None] & right_filters).sum(
            axis=2, dtype=float
        )
        max_overlap = np.minimum(left_bits[batch, None], right_bits)
        expected_overlap = left_bits[batch, None] * right_bits / FILTER_BITS
        stddev = np.sqrt(
            expected_overlap
            * (1 - left_bits[batch, None] / FILTER_BITS)
            * (1 - right_bits / FILTER_BITS)
        )
        is_significant = (overlap >= np.minimum(max_overlap, BITS_PER_FEATURE)) & (
            overlap > expected_overlap + z_threshold * stddev
        )
        shared_bits = np.where(
            is_significant,
            max_overlap
            * ((overlap - expected_overlap) / (max_overlap - expected_overlap)),
            0,
        )
        left_shared[batch] = shared_bits.sum(axis=1)
        right_shared += shared_bits.sum(axis=0)
    shared_totals = (
        np.minimum(left_shared, left_bits).sum(),
        np.minimum(right_shared, right_bits).sum(),
    )
    return np.array(shared_totals), np.array([left_bits.sum(), right_bits.sum()])


class _EntropyWindows:
    """A batch of concatenated texts, with the entropy of the window starting at each byte."""

    def __init__(self, texts: pa.Array):
        padded = [text.ljust(WINDOW, _PADDING) for text in to_utf8_bytes(texts)]
        # Pad both ends so that the first and last texts border as many invalid windows as every other text.
        margin = _PADDING * (WINDOW - 1)
        self._data = b"".join([margin, *padded, margin])
        self._ends = np.cumsum([len(margin), *map(len, padded)])
        chunks = _iter_overlapping_chunks(np.frombuffer(self._data, np.uint8), WINDOW)
        self.entropies = np.concatenate([_entropies(chunk) for _, chunk in chunks])
        self.entropies[self._ends[:, None] - np.arange(1, WINDOW)] = (
            _INVALID_WINDOW_ENTROPY
        )

    def features(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's distinct features, in order of occurrence, and their text indices.

        Neighbourhoods never span two texts, so every text has at least one feature: its rarest window, with ties
        going to the earliest.
        """
        starts_by_chunk = []
        for chunk_start, chunk in _iter_overlapping_chunks(
            self.entropies, WINDOW + MIN_POPULARITY - 1
        ):
            sort_keys = ranks.take(chunk).astype(
                np.uint32
            ) << _POSITION_BITS | np.arange(len(chunk), dtype=np.uint32)
            rolling_min = rolling_reduce(sort_keys, WINDOW, np.minimum)
            first_min = rolling_min[: 1 - MIN_POPULARITY]
            last_min = rolling_min[MIN_POPULARITY - 1 :]
            # A window is the minimum of a consecutive run of neighbourhoods. Select it once, at the start of the run.
            is_popular = first_min == last_min
            is_popular[1:] &= ~is_popular[:-1]
            starts_by_chunk.append(
                chunk_start
                + (first_min[is_popular] % (1 << _POSITION_BITS)).astype(np.int64)
            )
        starts = np.concatenate(starts_by_chunk)
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(0, WINDOW, 8):
            hashes = chain_hashes(
                hashes ^ uint64_view[starts + offset], np.uint64(offset)
            )
        text_indices = np.searchsorted(self._ends, starts, side="right") - 1
        is_first = ~pd.Index(
            chain_hashes(hashes, text_indices.astype(np.uint64))
        ).duplicated()
        return hashes[is_first], text_indices[is_first]


def _iter_overlapping_chunks(
    values: np.ndarray, width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(start, chunk)`` pairs that overlap so that each window of ``width`` values is in exactly one chunk."""
    return (
        (start, values[start : start + _CHUNK_SIZE + width - 1])
        for start in range(0, len(values) - width + 1, _CHUNK_SIZE)
    )


def _entropies(byte_values: np.ndarray) -> np.ndarray:
    """Compute the entropy of each sliding window, updating incrementally as one byte enters and another leaves.

    A byte that occurs ``n`` times reduces the entropy in proportion to ``n log n``. These terms are rounded up front,
    so rounding errors do not accumulate and a window's entropy is independent of the preceding bytes.
    """
    occurrences = np.arange(1, WINDOW + 1)
    penalties = np.rint(
        MAX_ENTROPY * occurrences * np.log(occurrences) / (WINDOW * np.log(WINDOW))
    )
    marginal_penalties = np.diff(penalties, prepend=0).astype(np.int16)
    matches_before, matches_after = np.zeros((2, len(byte_values)), np.uint8)
    for distance in range(1, WINDOW):
        is_match = (byte_values[distance:] == byte_values[:-distance]).view(np.uint8)
        matches_before[distance:] += is_match
        matches_after[:-distance] += is_match
    deltas = marginal_penalties.take(matches_before)
    deltas[WINDOW:] -= marginal_penalties.take(matches_after[:-WINDOW])
    return MAX_ENTROPY - deltas.cumsum(dtype=np.int16)[WINDOW - 1 :]


def _build_bloom_filter_chains(
    hashes: np.ndarray, text_indices: np.ndarray
) -> pa.Array:
    """Build one digest per text, starting a new Bloom filter after every ``FEATURES_PER_FILTER`` features."""
    feature_counts = np.bincount(text_indices)
    offsets = np.append(0, np.cumsum(-(-feature_counts // FEATURES_PER_FILTER)))
    filter_indices = (
        offsets[text_indices]
        + concat_ranges(np.zeros_like(feature_counts), feature_counts)
        // FEATURES_PER_FILTER
    )
    bits = np.zeros((offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, np.uint64(FILTER_BITS))
        bits[filter_indices, bit_indices] = True
    return pa.array(
        [
            digest.tobytes()
            for digest in np.split(np.packbits(bits, axis=1), offsets[1:-1])
        ],
        pa.binary(),
    )
