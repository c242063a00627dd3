"""Array helpers for the text work inside a task, on a megabyte or so at a time."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

SPACE = ord(" ")

_CHUNK_BYTES = 1 << 20
# No letter, mark or number that spells anything lies beyond the first four Unicode planes.
_NUM_CODE_POINTS = 0x40000
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a row of items into slices whose ``sizes`` sum to at most ``limit`` plus their last item."""
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return (slice(*ends) for ends in pairwise([*starts.tolist(), len(sizes)]))


def iter_chunks(
    batches: Iterable[pa.RecordBatch | pa.Array],
) -> Iterator[pa.RecordBatch | pa.Array]:
    """Batches of non-null texts, or with such a column ``text``, in pieces small enough to work on in the cache."""
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        for stretch in slice_by_size(pc.binary_length(texts).to_numpy(), _CHUNK_BYTES):
            yield batch[stretch]
    release_memory()


def release_memory() -> None:
    """A worker outlives its task, and its allocators would hold on to the most that any task has ever needed."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The texts in UTF-8, without decoding them first."""
    return texts.cast(pa.large_binary()).to_pylist()


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of ``range(start, start + length)`` for each start and length, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def chain_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair of hashes. The constants are those of the SplitMix64 generator."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    return mixed


def rolling_reduce(
    values: np.ndarray, width: int, combine: Callable = chain_hashes
) -> np.ndarray:
    """Reduce every ``width`` consecutive values, by default to their hash, in a logarithmic number of passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each window of ``width`` starts that lies within one of the sequences cut by ``offsets``, and in which."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), np.repeat(
        np.arange(len(counts)), counts
    )


class TokenizedBatch:
    """The words of several texts in one row. Those of text ``i`` lie between ``offsets[i]`` and ``offsets[i + 1]``."""

    def __init__(self, texts: Sequence[bytes]):
        self._data = b" ".join([*texts, b" " * 16])
        codes = np.frombuffer(self._data, np.uint8)
        blank = (codes == SPACE) | ((codes >= ord("\t")) & (codes <= ord("\r")))
        self._starts, self._ends = (
            np.flatnonzero(np.diff(blank, prepend=True)).reshape(-1, 2).T.copy()
        )
        self.sizes = self._ends - self._starts
        self.offsets = np.searchsorted(
            self._starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )

    def take(self, positions: np.ndarray) -> list[bytes]:
        """The words at ``positions``."""
        bounds = zip(
            self._starts[positions].tolist(),
            self._ends[positions].tolist(),
            strict=True,
        )
        return [self._data[start:end] for start, end in bounds]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word. Nearly all fit into two machine words, and are hashed without a loop."""
        eight_bytes_at = np.ndarray(
            len(self._data) - 7, "<u8", self._data, strides=(1,)
        )
        hashes = self.sizes.astype(np.uint64)
        for skipped in (0, 8):
            part = eight_bytes_at[self._starts + skipped] & _BYTE_PREFIX_MASKS.take(
                self.sizes - skipped, mode="clip"
            )
            hashes = chain_hashes(hashes, part)
        longer = np.flatnonzero(self.sizes > 16)
        hashes[longer] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.take(longer)), np.uint64
        )
        return hashes


@cache
def character_table(categories: str) -> np.ndarray:
    """A table for ``translate`` that keeps the given major Unicode categories and turns all else into spaces."""
    kept = np.fromiter(
        (
            unicodedata.category(chr(code))[0] in categories
            for code in range(_NUM_CODE_POINTS)
        ),
        bool,
    )
    return np.where(kept, np.arange(_NUM_CODE_POINTS), SPACE).astype("<u4")


def to_code_points(text: str) -> np.ndarray:
    """The characters of the text as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def translate(text: str, table: np.ndarray) -> str:
    """The text in compatibility form and without letter case, with each character replaced by its table entry."""
    codes = to_code_points(unicodedata.normalize("NFKC", text).casefold())
    return table.take(codes, mode="clip").tobytes().decode("utf-32-le")
