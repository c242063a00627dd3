"""Distributed selection of the k-th smallest key in a table, without a global sort.

Uses the weighted median-of-medians algorithm (Saukas and Song, 1998). Each block of keys reports its median and size,
and the size-weighted median of those medians becomes the pivot. At least a quarter of all keys lie on either side of
it, so each iteration discards at least that many, regardless of partitioning. No shuffle is needed, and each iteration
collects at most three keys per block to the driver.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starsift.plans.reuse import materialize, scratch_scope
from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

Key = tuple[int, int]

BLOCK_ROWS = 1 << 20
# At or below this count, the keys are collected and sorted on the driver.
_FEW_KEYS = 64
# Materialize the remaining keys again once they fall below this fraction of the rows scanned.
_REWRITE_SHARE = 1 / 16


class Block(NamedTuple):
    """Summary of a block of keys that are all below, equal to or above the pivot (``side`` is -1, 0 or 1)."""

    median: Key
    size: int
    side: int


@scratch_scope()
def key_at(keys: DataFrame, place: int, block_rows: int = BLOCK_ROWS) -> Key:
    """Return the ``place``-th smallest row (1-based), counting duplicates.

    ``keys`` must be a materialized DataFrame with two non-null integer columns.
    """
    keys = keys.toDF("major", "minor")
    blocks = compute_block_medians(keys, None, block_rows)
    n_remaining = n_materialized = sum(block.size for block in blocks)
    if not 1 <= place <= n_remaining:
        raise ValueError(f"there is no place {place} among {n_remaining} keys")
    while n_remaining > _FEW_KEYS:
        if (
            n_materialized > block_rows
            and n_remaining < _REWRITE_SHARE * n_materialized
        ):
            keys = materialize(keys)
            n_materialized = n_remaining
        major, minor = pivot = weighted_median(blocks)
        # A single scan computes counts and medians for both sides; the next iteration reuses one side's medians.
        split_blocks = compute_block_medians(keys, pivot, block_rows)
        below, equal, above = (
            sum(block.size for block in split_blocks if block.side == side)
            for side in (-1, 0, 1)
        )
        if place <= below:
            side, operator, n_remaining = -1, "<", below
        elif place > below + equal:
            side, operator, n_remaining, place = 1, ">", above, place - below - equal
        else:
            return pivot
        keys = keys.filter(
            f"major {operator} {major}L OR (major = {major}L AND minor {operator} {minor}L)"
        )
        blocks = [block for block in split_blocks if block.side == side]
    return tuple(sorted(keys.collect())[place - 1])


def weighted_median(blocks: Iterable[Block]) -> Key:
    """Return the smallest block median at which the cumulative block size reaches half of all keys."""
    sorted_blocks = sorted(blocks)
    totals = list(accumulate(block.size for block in sorted_blocks))
    return next(
        block.median
        for block, total in zip(sorted_blocks, totals, strict=True)
        if 2 * total >= totals[-1]
    )


def compute_block_medians(
    keys: DataFrame, pivot: Key | None, block_rows: int = BLOCK_ROWS
) -> list[Block]:
    """Compute the median and count of each partition's keys on each side of the pivot.

    Partitions with more than ``block_rows`` keys are processed as multiple blocks.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _coalesce_batches(batches, block_rows):
            majors, minors = (
                column.to_numpy().astype(np.int64) for column in block.columns
            )
            sides = np.zeros(len(block), np.int8)
            if pivot:
                sides = np.where(
                    majors == pivot[0],
                    _compare_to_pivot(minors, pivot[1]),
                    _compare_to_pivot(majors, pivot[0]),
                )
            for side in np.unique(sides).tolist():
                major, minor = _lower_median(
                    majors[sides == side], minors[sides == side]
                )
                size = int(np.count_nonzero(sides == side))
                yield pa.record_batch(
                    {"major": [major], "minor": [minor], "size": [size], "side": [side]}
                )

    summaries = keys.mapInArrow(
        summarize_partition, "major bigint, minor bigint, size bigint, side bigint"
    )
    return [
        Block((major, minor), size, side)
        for major, minor, size, side in summaries.collect()
    ]


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def _compare_to_pivot(values: np.ndarray, pivot: int) -> np.ndarray:
    return (values > pivot).astype(np.int8) - (values < pivot)


def _lower_median(majors: np.ndarray, minors: np.ndarray) -> Key:
    """Return the lower median of the (major, minor) pairs in linear time."""
    middle = (len(majors) - 1) // 2
    major = np.partition(majors, middle)[middle]
    middle -= np.count_nonzero(majors < major)
    return int(major), int(np.partition(minors[majors == major], middle)[middle])
