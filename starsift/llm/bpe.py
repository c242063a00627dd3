"""Byte-pair encoding and decoding of texts of any length, matching the output of the ``tokenizers`` library.

A long text is recursively split in half, regardless of token boundaries, and the leaves of the resulting tree are
encoded in separate tasks. The leaves are then merged bottom-up. Each merge re-encodes a window around the split
point, doubling the window until its tokens match both halves.

Token ids are stored as one binary value per document, as unsigned 32-bit little-endian integers. Training data
loaders memory-map this layout, and ``numpy.frombuffer(token_ids, "<u4")`` reads it.
"""

import hashlib
import os
import unicodedata
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starsift.llm.batches import iter_chunks, release_memory
from starsift.llm.documents import text_or_empty
from starsift.plans.tasks import register_pickle_by_value
from starsift.validation import require_columns

register_pickle_by_value(__name__)

_TOKEN_ID_DTYPE = np.dtype("<u4")
_CACHE_BYTES = 24 << 20
_CACHE_ENTRY_BYTES = 130
_WORDS_PER_CALL = 256
# Sentinel word that is unlikely to occur in real text.
_SEPARATOR = b" \x01 "
# Initial window size in characters on each side of a split point, on top of the longest special token's length.
_INITIAL_MERGE_RADIUS = 32
# Number of tokens adjacent to the re-encoded span that must match between the window and each half.
_MIN_MATCHING_TOKENS = 4


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    leaf_length: int = 32_768,
    with_decoded: bool = False,
    with_digest: bool = False,
) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``token_ids`` and ``n_tokens`` per input row, including duplicates.

    ``tokenizer_path`` points to a ``tokenizer.json`` on the driver. No special tokens, truncation or padding are
    applied. Null or empty texts produce no tokens, null ids stay null, and other columns are dropped. Only texts
    longer than ``leaf_length`` characters are split and shuffled. ``with_decoded`` adds the same ``decoded`` column
    as ``decode_documents`` without sending the ids to Python a second time. ``with_digest`` adds only its hash,
    ``decoded_sha256``, so an audit can avoid transferring the decoded texts back to the JVM.
    """
    require_columns(docs, ("doc_id", "text"), "the corpus")
    if leaf_length < 1:
        raise ValueError(f"leaf_length must be positive, got {leaf_length}")
    codec = _Codec(tokenizer_path)
    optional_columns = {
        "decoded": (with_decoded, str),
        "decoded_sha256": (with_digest, _sha256),
    }
    decoded_columns = {
        name: transform
        for name, (enabled, transform) in optional_columns.items()
        if enabled
    }
    schema = "doc_id bigint, token_ids binary" + "".join(
        f", {name} string" for name in decoded_columns
    )

    def build_output_batch(
        chunk: pa.RecordBatch, encoded: list[bytes]
    ) -> pa.RecordBatch:
        columns = {
            "doc_id": chunk["doc_id"],
            "token_ids": pa.array(encoded, pa.binary()),
        }
        for name, transform in decoded_columns.items():
            columns[name] = pa.array(
                [transform(codec.decode(ids)) for ids in encoded], pa.string()
            )
        return pa.record_batch(columns)

    def encode_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(codec.kept_for(batches)):
            yield build_output_batch(
                chunk, [codec.encode(text) for text in chunk["text"].to_pylist()]
            )

    def merge_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in codec.kept_for(batches):
            for row_idx, leaves in enumerate(batch["leaves"]):
                chunks = [
                    _EncodedChunk(
                        leaf["text"], np.frombuffer(leaf["token_ids"], _TOKEN_ID_DTYPE)
                    )
                    for leaf in leaves.as_py()
                ]
                merged = build_output_batch(
                    batch[row_idx : row_idx + 1],
                    [codec.concatenate(chunks).ids.tobytes()],
                )
                yield from (merged for _ in range(batch["copies"][row_idx].as_py()))

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    # Check the cheap byte length first so that most texts skip the character count.
    is_long = (F.octet_length("text") > leaf_length) & (F.length("text") > leaf_length)
    short_df = texts.filter(~is_long).mapInArrow(encode_short_texts, schema)
    long_df = _encode_leaves(texts.filter(is_long), codec, leaf_length).mapInArrow(
        merge_leaves, schema
    )
    return short_df.unionByName(long_df).withColumn(
        "n_tokens", F.expr(f"octet_length(token_ids) div {_TOKEN_ID_DTYPE.itemsize}")
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, including special tokens. Null ids decode to an empty string.

    The result equals the original text only if the tokenizer is lossless, e.g. preserves case and whitespace.
    """
    require_columns(encoded_df, ["token_ids"], "the encoded corpus")
    codec = _Codec(tokenizer_path)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(codec.kept_for(batches)):
            yield pa.array(map(codec.decode, chunk.to_pylist()), pa.string())

    return encoded_df.withColumn("decoded", decode(F.coalesce("token_ids", F.lit(b""))))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _encode_leaves(texts: DataFrame, codec: "_Codec", leaf_length: int) -> DataFrame:
    """Return one row per distinct input row, with its ordered, encoded ``leaves`` and its row count in ``copies``."""

    @F.arrow_udf("array<string>")
    def split_into_leaves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(batches):
            yield pa.array(
                [_split_recursively(text, leaf_length) for text in chunk.to_pylist()],
                pa.list_(pa.string()),
            )

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(codec.kept_for(batches)):
            yield pa.array(map(codec.encode, chunk.to_pylist()), pa.binary())

    digest = F.sha2("text", 256).alias("digest")
    leaves = texts.select("doc_id", digest, "text").select(
        "*", F.posexplode(split_into_leaves("text")).alias("place", "leaf")
    )
    # This shuffle distributes each text's leaves across tasks and also deduplicates repeated rows.
    encoded_leaves = (
        leaves.groupBy("doc_id", "digest", "place", "leaf")
        .count()
        .withColumn("token_ids", encode("leaf"))
    )
    return encoded_leaves.groupBy("doc_id", "digest").agg(
        F.expr(
            "sort_array(collect_list(struct(place, leaf AS text, token_ids))) AS leaves"
        ),
        F.max("count").alias("copies"),
    )


def _split_recursively(text: str, leaf_length: int) -> list[str]:
    """Halve text recursively, never before a combining mark, which can modify a base character any distance back."""
    if len(text) <= leaf_length:
        return [text]
    positions = range(len(text) // 2, len(text))
    middle = next(
        (pos for pos in positions if unicodedata.category(text[pos])[0] != "M"), None
    )
    return (
        [text]
        if middle is None
        else _split_recursively(text[:middle], leaf_length)
        + _split_recursively(text[middle:], leaf_length)
    )


class _EncodedChunk(NamedTuple):
    text: str
    ids: np.ndarray


class _WordCache:
    """Cache of packed token ids by word, cleared entirely when it exceeds its memory limit."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._separator = _encode(tokenizer, _SEPARATOR.decode())
        self._ids: dict[bytes, bytes] = {}
        self._bytes = 0

    def encode(self, text: str) -> bytes:
        if self._bytes > _CACHE_BYTES:
            self._ids, self._bytes = {}, 0
        words = text.encode().split()
        uncached_words = list(set(words).difference(self._ids))
        for start in range(0, len(uncached_words), _WORDS_PER_CALL):
            self._learn(uncached_words[start : start + _WORDS_PER_CALL])
        return b"".join(map(self._ids.__getitem__, words))

    def _learn(self, words: list[bytes]) -> None:
        """Encode and cache words in one tokenizer call, which halves the cost.

        Falls back to one call per word if the separator's ids also appear elsewhere in the output.
        """
        text = _SEPARATOR.join(words)
        packed_ids = _encode(self._tokenizer, text.decode())
        parts = packed_ids.split(self._separator) if self._separator else []
        if len(parts) != len(words) or any(
            len(part) % _TOKEN_ID_DTYPE.itemsize for part in parts
        ):
            parts = [_encode(self._tokenizer, word.decode()) for word in words]
        self._ids.update(zip(words, parts, strict=True))
        self._bytes += _CACHE_ENTRY_BYTES * len(words) + len(text) + len(packed_ids)


class _Codec:
    """Tokenizer wrapper that is serialized as its JSON definition and initialized lazily on the executors."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so the library's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _special_tokens(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _word_cache(self) -> _WordCache | None:
        """Return a word cache if the tokenizer encodes words independently of context, otherwise None.

        This holds for tokenizers that use an end-of-word suffix and discard whitespace.
        """
        probe = " a b\tc\nd\ve\ff\rg "
        is_context_independent = (
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
            and not any(
                character.isspace() for character in "".join(self._special_tokens)
            )
            and _encode(self._tokenizer, probe)
            == b"".join(_encode(self._tokenizer, word) for word in probe.split())
        )
        return _WordCache(self._tokenizer) if is_context_independent else None

    @cached_property
    def _tokens(self) -> np.ndarray:
        ids = range(max(self._tokenizer.get_vocab().values()) + 1)
        return np.array(
            [self._tokenizer.id_to_token(token_id) for token_id in ids], object
        )

    def kept_for(self, batches: Iterator) -> Iterator:
        """Yield a task's batches, then release all cached state so that idle workers do not each retain a copy."""
        yield from batches
        for cached_attr in vars(self).keys() - {"_definition"}:
            delattr(self, cached_attr)
        release_memory()

    def encode(self, text: str) -> bytes:
        return (
            self._word_cache.encode(text)
            if self._word_cache
            else _encode(self._tokenizer, text)
        )

    def decode(self, packed_ids: bytes) -> str:
        ids = np.frombuffer(packed_ids, _TOKEN_ID_DTYPE)
        if self._tokenizer.decoder is None:
            return " ".join(self._tokens[ids].tolist())
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def concatenate(self, chunks: list[_EncodedChunk]) -> _EncodedChunk:
        """Merge consecutive encoded chunks into the encoding of their concatenated text."""
        if len(chunks) == 1:
            return chunks[0]
        middle = len(chunks) // 2
        return self._join(
            self.concatenate(chunks[:middle]), self.concatenate(chunks[middle:])
        )

    def _join(self, left: _EncodedChunk, right: _EncodedChunk) -> _EncodedChunk:
        """Merge two adjacent chunks, re-encoding the tokens affected by the split between them.

        Encoding a window both whole and in two parts identifies the affected tokens. They are replaced once each
        part also matches its chunk for several tokens beyond the affected span, which proves that the window's own
        edges did not influence that span. In the worst case, the window grows to cover both chunks.
        """
        radius = _INITIAL_MERGE_RADIUS + max(map(len, self._special_tokens), default=0)
        while True:
            tail, head = left.text[-radius:], right.text[:radius]
            tail_ids, head_ids, window_ids = (
                np.frombuffer(self.encode(text), _TOKEN_ID_DTYPE)
                for text in (tail, head, tail + head)
            )
            prefix_len = _common_prefix_length(tail_ids, window_ids)
            suffix_len = _common_prefix_length(
                head_ids[::-1], window_ids[prefix_len:][::-1]
            )
            stale_left = len(tail_ids) - prefix_len
            stale_right = len(head_ids) - suffix_len
            left_matches = (
                tail == left.text
                or _common_prefix_length(tail_ids[::-1], left.ids[::-1])
                >= stale_left + _MIN_MATCHING_TOKENS
            )
            right_matches = (
                head == right.text
                or _common_prefix_length(head_ids, right.ids)
                >= stale_right + _MIN_MATCHING_TOKENS
            )
            if left_matches and right_matches:
                replacement_ids = window_ids[prefix_len : len(window_ids) - suffix_len]
                ids = np.concatenate(
                    [
                        left.ids[: len(left.ids) - stale_left],
                        replacement_ids,
                        right.ids[stale_right:],
                    ]
                )
                return _EncodedChunk(left.text + right.text, ids)
            radius *= 2


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        _TOKEN_ID_DTYPE,
    ).tobytes()


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    return int(np.append(first[:length] != second[:length], True).argmax())
