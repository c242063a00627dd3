"""Detect benchmark contamination in a corpus, covering both exact and near-duplicate copies of benchmark items.

Each document is scanned with sliding windows of roughly an item's length, and each window is fingerprinted with the
64-bit SimHash of its words. Candidates come solely from multi-index hashing, which finds every window-item pair
within a Hamming radius. Each candidate is then verified using the exact weighted Jaccard similarity between the
shingles of the full item and those of the aligned passage.

Items of similar length share a window length, typically three quarters of the item length, and the stride is a
quarter of the window length. No alignment is missed, because each item is fingerprinted at every shift within the
stride. This takes fewer than two windows per corpus word for items of 14 to 60 words, and about ten if items have
every possible length.
"""

import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.llm.batches import (
    TokenizedBatch,
    chain_hashes,
    character_table,
    iter_chunks,
    concat_ranges,
    rolling_reduce,
    slice_by_size,
    translate,
    window_starts,
)
from starsift.llm.documents import select_keyed_texts, exclude_documents
from starsift.llm.hamming_index import HammingIndex
from starsift.plans.ranking import with_exclusive_cumsum
from starsift.plans.reuse import materialize
from starsift.plans.tasks import register_pickle_by_value
from starsift.validation import require_columns

register_pickle_by_value(__name__)

# Words are weighted by byte length, since short words are common. This cap stops one long word from dominating.
HEAVIEST_WORD = 6

# Thai, Lao, Myanmar, Khmer, kana and Han, which are written without spaces.
_UNSPACED = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]"
)
_WORDS_AT_ONCE = 2048
_VERIFIED_WORDS_AT_ONCE = 1 << 17
_ITEMS = pa.schema(
    {
        "item_id": pa.int64(),
        "hashes": pa.list_(pa.int64()),
        "weights": pa.list_(pa.int8()),
        "fingerprints": pa.list_(pa.int64()),
    }
)
_MATCHES = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "start": pa.int32(),
        "n_words": pa.int32(),
        "distance": pa.int32(),
        "similarity": pa.float64(),
    }
)


class MatchConfig(NamedTuple):
    """Matching thresholds. Shingles are all n-grams of up to ``shingle_words`` words, so even a one-word item has one.

    Exact copies are always detected. Changing one word in 20 gives a similarity of about 0.85 and a Hamming distance
    of 6 or 7 bits; one in 10 gives 0.7 and 9 bits. A larger ``radius`` improves recall for such near-duplicates, but
    every 4 additional bits require about five times as many lookups.
    """

    shingle_words: int = 2
    min_similarity: float = 0.7
    radius: int = 11


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents matched by ``find_benchmark_matches`` and return the remaining rows unchanged."""
    return exclude_documents(docs, find_benchmark_matches(docs, benchmark, matching))


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    bytes_per_pass: int = 128 << 20,
) -> DataFrame:
    """Return the most similar passage per ``doc_id`` and matched ``item_id``, breaking ties by earliest position.

    Each passage spans ``n_words`` words from the zero-based ``start`` and is reported with its ``distance`` and
    ``similarity``. Words are case-insensitive alphanumeric sequences, or single characters in scripts without spaces.
    Items can be as short as one word, and a document shorter than the item is compared in full. Null texts and texts
    with no words never match, and duplicate rows count once. Documents with a null id are skipped, while items with
    a null id are reported as null.

    ``benchmark`` must have an integer ``item_id`` and ``text``. Its index takes about 11 bytes per word and is
    broadcast in shards of ``bytes_per_pass`` plus at most one item. The corpus is scanned once per shard and never
    shuffled.
    """
    require_columns(benchmark, ("item_id", "text"), "the benchmark")
    if (
        matching.shingle_words < 1
        or matching.radius < 0
        or not 0 < matching.min_similarity <= 1
    ):
        raise ValueError(f"cannot match with {matching}")
    texts = select_keyed_texts(docs).drop("version")
    items = materialize(_index_benchmark_items(benchmark))
    shard_matches = [
        _scan(texts, shard.toArrow(), matching)
        for shard in _parts(items, bytes_per_pass)
    ]
    return (
        shard_matches[0]
        if len(shard_matches) == 1
        else _best_match_per_item(reduce(DataFrame.union, shard_matches))
    )


def choose_window_lengths(item_lengths: np.ndarray) -> np.ndarray:
    """Choose the longest window that fits in each item at every shift within its stride.

    Candidate lengths follow a geometric scale with four lengths per doubling.
    """
    candidate_lengths = [1]
    while candidate_lengths[-1] < item_lengths.max(initial=0):
        candidate_lengths.append(
            candidate_lengths[-1]
            + (1 << max(candidate_lengths[-1].bit_length() - 3, 0))
        )
    min_item_lengths = [length + _stride(length) - 1 for length in candidate_lengths]
    return np.array(candidate_lengths)[
        np.maximum(np.searchsorted(min_item_lengths, item_lengths, side="right") - 1, 0)
    ]


def _stride(window_length: int | np.ndarray) -> np.ndarray:
    return np.maximum(window_length // 4, 1)


def _item_windows(
    item_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each item's window length, first indexed shift and shift count, with the windows centred on the item."""
    window_lengths = choose_window_lengths(item_lengths)
    return (
        window_lengths,
        (item_lengths - window_lengths - _stride(window_lengths) + 1) // 2,
        _stride(window_lengths) * (item_lengths > 0),
    )


def _index_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Compute each item's word hashes and weights, and its window fingerprint at each indexed shift."""
    char_table = character_table("LMN")

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            items = _tokenize_and_hash(chunk["text"], char_table)
            window_lengths, first_shifts, shift_counts = _item_windows(items.lengths)
            starts = concat_ranges(items.offsets[:-1] + first_shifts, shift_counts)
            fingerprints = items.simhashes(
                starts, starts + np.repeat(window_lengths, shift_counts)
            )
            columns = [
                chunk["item_id"],
                pa.ListArray.from_arrays(items.offsets, items.hashes.view(np.int64)),
                pa.ListArray.from_arrays(items.offsets, items.weights),
                pa.ListArray.from_arrays(
                    np.append(0, shift_counts.cumsum()), fingerprints.view(np.int64)
                ),
            ]
            yield pa.record_batch(columns, _ITEMS).filter(items.lengths > 0)

    items = (
        benchmark.selectExpr("bigint(item_id) AS item_id", "text")
        .where("text IS NOT NULL")
        .distinct()
    )
    return items.mapInArrow(index_partition, from_arrow_schema(_ITEMS))


def _parts(items: DataFrame, bytes_per_pass: int) -> list[DataFrame]:
    items_with_size = items.withColumn(
        "bytes", F.expr("9L * size(hashes) + 8L * size(fingerprints) + 20")
    )
    if (items_with_size.agg(F.sum("bytes")).first()[0] or 0) <= bytes_per_pass:
        return [items]
    # Sort by size so that each shard holds items of similar length and needs few distinct window lengths.
    items_with_offset = with_exclusive_cumsum(
        items_with_size, ["bytes", "item_id"], "bytes", "before"
    )
    sharded_items = materialize(
        items_with_offset.selectExpr(
            *items.columns, f"before div {bytes_per_pass} AS part"
        )
    )
    (shard_ids,) = sharded_items.agg(F.collect_set("part")).first()
    return [
        sharded_items.where(F.col("part") == shard_id).drop("part")
        for shard_id in shard_ids
    ]


def _scan(texts: DataFrame, items: pa.Table, matching: MatchConfig) -> DataFrame:
    broadcast_items = texts.sparkSession.sparkContext.broadcast(items.combine_chunks())
    char_table = character_table("LMN")

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark_index = _BenchmarkIndex(broadcast_items.value, matching)
        for chunk in iter_chunks(batches):
            for text_indices, item_indices, *match_columns in benchmark_index.search(
                _tokenize_and_hash(chunk["text"], char_table)
            ):
                id_columns = (
                    chunk["doc_id"].take(text_indices),
                    broadcast_items.value["item_id"]
                    .take(item_indices)
                    .combine_chunks(),
                )
                yield pa.record_batch(
                    [*id_columns, *match_columns], _MATCHES.names
                ).cast(_MATCHES)

    matches = materialize(
        _best_match_per_item(
            texts.mapInArrow(scan_partition, from_arrow_schema(_MATCHES))
        )
    )
    broadcast_items.unpersist()
    return matches


def _best_match_per_item(matches: DataFrame) -> DataFrame:
    best_match = F.expr(
        "min_by(struct(start, n_words, distance, similarity), (-similarity, start, n_words, distance))"
    )
    return (
        matches.groupBy("doc_id", "item_id")
        .agg(best_match.alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


class _HashedTexts(NamedTuple):
    """Flattened word hashes and weights for a batch of texts. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and stop of each sliding window. A text's last window may be truncated."""
        stride = _stride(length)
        counts = (np.maximum(self.lengths - length + stride - 1, 0) // stride + 1) * (
            self.lengths > 0
        )
        text_indices = np.repeat(np.arange(len(counts)), counts)
        starts = self.offsets[text_indices] + stride * concat_ranges(
            np.zeros_like(counts), counts
        )
        return (
            text_indices,
            starts,
            np.minimum(starts + length, self.offsets[text_indices + 1]),
        )

    def simhashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Compute the SimHash of each word span, setting each bit by weighted majority vote of the word hashes.

        Votes are differences of prefix sums, computed in blocks of a few thousand words to stay in the CPU cache.
        Several counters are packed into each machine word; borrows between them cancel out in the difference.
        """
        counter_dtype = (
            np.int16
            if HEAVIEST_WORD * (stops - starts).max(initial=0) < 2**15
            else np.int32
        )
        # Lookup table of the increments to a hash byte's eight counters, for each byte value and weight.
        bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
            counter_dtype
        )
        signs = bits.view(np.uint64) - (1 - bits).view(np.uint64)
        vote_table = np.concatenate(
            [weight * signs for weight in range(HEAVIEST_WORD + 1)]
        )
        # Bias each counter by its maximum value, so that any positive vote total overflows into the sign bit.
        overflow_bias = np.full(4, np.iinfo(counter_dtype).max, counter_dtype).view(
            np.uint64
        )[0]

        block_ids = starts // _WORDS_AT_ONCE
        fingerprints = np.empty(len(starts), np.uint64)
        for span_indices in filter(
            len,
            np.split(
                np.argsort(block_ids, kind="stable"), np.bincount(block_ids).cumsum()
            ),
        ):
            span_starts = starts[span_indices]
            span_stops = stops[span_indices]
            word_slice = slice(span_starts.min(), span_stops.max())
            vote_indices = self.hashes[word_slice].view(np.uint8) + np.repeat(
                256 * self.weights[word_slice].astype(np.intp), 8
            )
            prefix_sums = vote_table.take(
                np.append([0] * 8, vote_indices), axis=0
            ).reshape(-1, 8 * vote_table.shape[1])
            np.cumsum(prefix_sums, axis=0, out=prefix_sums)
            span_votes = prefix_sums.take(span_stops - word_slice.start, axis=0)
            span_votes -= prefix_sums.take(span_starts - word_slice.start, axis=0)
            span_votes += overflow_bias
            fingerprints[span_indices] = np.packbits(
                span_votes.view(counter_dtype) < 0
            ).view(np.uint64)
        return fingerprints

    def shingles(
        self, starts: np.ndarray, lengths: np.ndarray, max_width: int
    ) -> list[np.ndarray]:
        """Return the passage index, hash and weight of each shingle. The hash covers the words and passage index."""
        word_indices = concat_ranges(starts, lengths)
        offsets = np.append(0, lengths.cumsum())
        shingles_by_width = []
        cumulative_weights = np.append(0, self.weights[word_indices].cumsum())
        for width in range(1, max_width + 1):
            shingle_starts, passage_indices = window_starts(offsets, width)
            hashes = chain_hashes(
                rolling_reduce(self.hashes[word_indices], width)[shingle_starts],
                passage_indices.astype(np.uint64),
            )
            shingles_by_width.append(
                (
                    passage_indices,
                    hashes,
                    cumulative_weights[shingle_starts + width]
                    - cumulative_weights[shingle_starts],
                )
            )
        return [
            np.concatenate(column) for column in zip(*shingles_by_width, strict=True)
        ]


def _tokenize_and_hash(texts: pa.Array, char_table: np.ndarray) -> _HashedTexts:
    def pad_unspaced_chars(text: str) -> bytes:
        encoded = text.encode()
        # Fast path: scripts without spaces take at least three UTF-8 bytes per character, and most texts have none.
        has_only_short_chars = np.frombuffer(encoded, np.uint8).max(initial=0) < 0xE0
        return (
            encoded
            if has_only_short_chars
            else _UNSPACED.sub(r" \g<0> ", text).encode()
        )

    words = TokenizedBatch(
        [pad_unspaced_chars(translate(text, char_table)) for text in texts.to_pylist()]
    )
    weights = np.minimum(words.sizes, HEAVIEST_WORD).astype(np.int8)
    return _HashedTexts(words.hashes(), weights, words.offsets, np.diff(words.offsets))


class _BenchmarkIndex:
    """In-memory index of benchmark items, with fingerprints grouped by window length."""

    def __init__(self, indexed_items: pa.Table, matching: MatchConfig):
        def flatten_column(name: str) -> tuple[np.ndarray, np.ndarray]:
            list_array = indexed_items[name].combine_chunks()
            return (
                list_array.flatten().to_numpy(),
                list_array.value_lengths().to_numpy().astype(np.int64),
            )

        (hashes, lengths), (weights, _), (fingerprints, _) = map(
            flatten_column, ("hashes", "weights", "fingerprints")
        )
        window_lengths, first_shifts, shift_counts = _item_windows(lengths)
        self._matching = matching
        self._items = _HashedTexts(
            hashes.view(np.uint64), weights, np.append(0, lengths.cumsum()), lengths
        )
        self._fingerprints = fingerprints.view(np.uint64)
        self._owners = np.repeat(np.arange(len(shift_counts)), shift_counts)
        self._shifts = concat_ranges(first_shifts, shift_counts)
        window_lengths = np.repeat(window_lengths, shift_counts)
        self._by_window = {
            length: np.flatnonzero(window_lengths == length)
            for length in np.unique(window_lengths).tolist()
        }

    def search(self, texts: _HashedTexts) -> Iterator[list[np.ndarray]]:
        """Yield verified matches as arrays of text index, item index, start, length, distance and similarity."""
        if not self._by_window:
            return
        text_indices, starts, stops = zip(
            *map(texts.windows, self._by_window), strict=True
        )
        group_ends = np.cumsum([len(group_starts) for group_starts in starts])
        fingerprints = np.split(
            texts.simhashes(np.concatenate(starts), np.concatenate(stops)),
            group_ends[:-1],
        )
        for group, entries in enumerate(self._by_window.values()):
            # Index the windows and probe with the items, to avoid storing variants of the items' fingerprint blocks.
            index = HammingIndex(fingerprints[group], self._matching.radius)
            for probe_indices, window_indices, distances in index.within_radius(
                self._fingerprints[entries]
            ):
                item_indices = self._owners[entries[probe_indices]]
                shifts = self._shifts[entries[probe_indices]]
                candidates = (
                    text_indices[group][window_indices],
                    item_indices,
                    starts[group][window_indices] - shifts,
                    distances,
                )
                for batch_slice in slice_by_size(
                    self._items.lengths[item_indices], _VERIFIED_WORDS_AT_ONCE
                ):
                    yield self._confirmed(
                        texts, *(column[batch_slice] for column in candidates)
                    )

    def _confirmed(
        self,
        texts: _HashedTexts,
        text_indices: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        distances: np.ndarray,
    ) -> list[np.ndarray]:
        """Filter a batch of candidates by weighted Jaccard similarity, treating shingles as multisets."""
        max_width = self._matching.shingle_words
        lengths = np.minimum(self._items.lengths[items], texts.lengths[text_indices])
        starts = np.clip(
            starts,
            texts.offsets[text_indices],
            texts.offsets[text_indices + 1] - lengths,
        )
        passage_shingles = texts.shingles(starts, lengths, max_width)
        *item_shingles, item_weights = self._items.shingles(
            self._items.offsets[items], self._items.lengths[items], max_width
        )
        pair_indices, hashes, weights = map(
            np.concatenate,
            zip(passage_shingles, [*item_shingles, -item_weights], strict=True),
        )
        codes, unique_hashes = pd.factorize(hashes)
        pair_by_code = np.empty(len(unique_hashes), np.int64)
        pair_by_code[codes] = pair_indices
        total_weight = np.bincount(pair_indices, abs(weights))
        unmatched_weight = np.bincount(pair_by_code, abs(np.bincount(codes, weights)))
        similarities = (total_weight - unmatched_weight) / (
            total_weight + unmatched_weight
        )
        columns = (
            text_indices,
            items,
            starts - texts.offsets[text_indices],
            lengths,
            distances,
            similarities,
        )
        return [
            column[similarities >= self._matching.min_similarity] for column in columns
        ]
