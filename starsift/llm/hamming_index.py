"""Hamming radius search over 64-bit fingerprints using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

If two fingerprints differ in at most ``r`` bits, one of their four 16-bit blocks differs in at most ``r // 4``. Looking
up those few variants of each block therefore gives no false negatives. Under 1% of unrelated fingerprints become
candidates at radius 11, and about 0.1% at radius 7.
"""

from collections.abc import Iterator

import numpy as np

from starsift.llm.batches import concat_ranges, slice_by_size
from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_NUM_BLOCKS = 4
_VALUES_PER_BLOCK = 1 << 16
_BATCH_SIZE = 1 << 17


class HammingIndex:
    """An index of fingerprints with one lookup table per block. Results are yielded in batches of bounded size."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._flips = np.flatnonzero(
            np.bitwise_count(np.arange(_VALUES_PER_BLOCK, dtype=np.uint16))
            <= radius // _NUM_BLOCKS
        )
        self._tables = []
        for block_values in _split_into_blocks(fingerprints).T.copy():
            bucket_sizes = np.bincount(block_values, minlength=_VALUES_PER_BLOCK)
            self._tables.append(
                (
                    np.argsort(block_values, kind="stable"),
                    np.cumsum(bucket_sizes) - bucket_sizes,
                    bucket_sizes,
                )
            )

    def within_radius(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the query index, fingerprint index and distance of every pair within the radius, without duplicates."""
        for block, query_indices, candidate_indices in self.candidates(queries):
            diff_bits = queries[query_indices] ^ self._fingerprints[candidate_indices]
            matches = np.flatnonzero(np.bitwise_count(diff_bits) <= self._radius)
            first_matching_block = (
                np.bitwise_count(_split_into_blocks(diff_bits[matches]))
                <= self._radius // _NUM_BLOCKS
            ).argmax(axis=1)
            if len(matches := matches[first_matching_block == block]):
                yield query_indices[matches], candidate_indices[
                    matches
                ], np.bitwise_count(diff_bits[matches])

    def candidates(
        self, queries: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the block, query indices and fingerprint indices of pairs within the per-block radius."""
        queries_per_batch = _BATCH_SIZE // len(self._flips)
        for block, (sorted_indices, bucket_starts, bucket_sizes) in enumerate(
            self._tables
        ):
            for start in range(0, len(queries), queries_per_batch):
                keys = (
                    _split_into_blocks(queries)[
                        start : start + queries_per_batch, block, None
                    ]
                    ^ self._flips
                ).ravel()
                hits = np.flatnonzero(bucket_sizes[keys])
                query_indices = start + hits // len(self._flips)
                keys = keys[hits]
                for batch in slice_by_size(bucket_sizes[keys], _BATCH_SIZE):
                    counts = bucket_sizes[keys[batch]]
                    yield block, np.repeat(
                        query_indices[batch], counts
                    ), sorted_indices[concat_ranges(bucket_starts[keys[batch]], counts)]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS)
