"""Block-wise vector aggregation between reviews and words, without shuffling a vector per word occurrence.

Each bank's reviews are hash-partitioned into bounded-size blocks, each storing a sparse review-word index. A pass
joins the vectors to each block's distinct words, aggregates within the block, and merges the partial sums. The
vocabulary need not fit in a single process, and even a word that occurs in every review yields only one row per block.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.words import WordForms
from starsift.plans.joins import join_lookup
from starsift.plans.reuse import materialize, materialize_steps
from starsift.plans.tasks import register_pickle_by_value
from starsift.schemas import ROW_KEY

register_pickle_by_value(__name__)

WORD_KEY = ["bank_name", "word"]

_BLOCK_KEY = ["bank_name", "block"]
# The target block size is the bytes per shuffle partition, clamped to these bounds. Each review adds a fixed overhead.
_MIN_BLOCK_BYTES = 16 * 1024
_MAX_BLOCK_BYTES = 8 * 1024 * 1024
_BYTES_PER_REVIEW = 32


class ReviewBlock:
    """An in-memory block: its column values (``cells``), word count per review (``sizes``) and word vectors.

    Vectors are stored as matrix columns, so that each dimension is contiguous in memory.
    """

    def __init__(self, packed: pa.Table, words: pa.Table, dim: int):
        self.cells = {name: packed[name][0] for name in packed.column_names}
        self.sizes = np.frombuffer(self.cells["sizes"].as_py(), "<i4")
        self._word_of_use = np.frombuffer(self.cells["places"].as_py(), "<i4").astype(
            np.intp
        )
        self._review_of_use = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.word_counts = np.bincount(self._word_of_use)
        self._known = words["place"].to_numpy()
        self._vectors = np.zeros((dim, len(self.word_counts)))
        self._vectors[:, self._known] = (
            words["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dim).T
        )

    def review_sums(self) -> np.ndarray:
        """Sum the word vectors of each review. Words without a vector contribute zero."""
        return np.array(
            [self._per_review(component) for component in self._vectors], float
        )

    def has_vector(self) -> np.ndarray:
        """Return a boolean mask of the reviews that contain at least one word with a vector."""
        return (
            self._per_review(np.bincount(self._known, minlength=len(self.word_counts)))
            > 0
        )

    def word_sums(self, review_vectors: np.ndarray) -> np.ndarray:
        """For each word, sum the vectors of the reviews that contain it."""
        return np.array(
            [
                np.bincount(self._word_of_use, component[self._review_of_use])
                for component in review_vectors
            ],
            float,
        )

    def _per_review(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._review_of_use, word_values[self._word_of_use], len(self.sizes)
        )


def pack_reviews(
    reviews: DataFrame, word_forms: WordForms, text_column: str
) -> DataFrame:
    """Return a materialized table with one row per block: its review ``keys``, sorted by hash, and content ``words``.

    Words are deduplicated within each input row. Rows with the same key and bank are merged into one review.
    """
    spark = reviews.sparkSession
    key_type = reviews.select(ROW_KEY).dtypes[0][1]
    schema = f"bank_name string, block long, keys array<{key_type}>, words array<string>, sizes binary, places binary"

    def build_blocks() -> DataFrame:
        # Use the hash as the join key because it is never null, so reviews without a bank are also assigned a block.
        bank_hash = F.xxhash64("bank_name").alias("bank")
        texts = reviews.select(
            ROW_KEY, "bank_name", bank_hash, F.col(text_column).alias("text")
        )
        size_agg = F.expr(
            f"sum(coalesce(octet_length(text), 0L) + {_BYTES_PER_REVIEW}) AS bytes"
        )
        bank_sizes = materialize(texts.groupBy("bank").agg(size_agg))
        total_bytes = bank_sizes.agg(F.sum("bytes")).first()[0] or 0
        bytes_per_partition = total_bytes // int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        num_blocks = F.ceil(
            F.col("bytes")
            / min(max(bytes_per_partition, _MIN_BLOCK_BYTES), _MAX_BLOCK_BYTES)
        )

        with_sizes = join_lookup(
            texts, bank_sizes, ["bank"], "inner", salt_by=[ROW_KEY]
        ).withColumn("draw", F.xxhash64(ROW_KEY))
        tokenized = word_forms.attach_content_words(
            with_sizes.withColumn("block", F.pmod("draw", num_blocks)), "text", "words"
        )
        rows = tokenized.select(
            *_BLOCK_KEY,
            "draw",
            F.col(ROW_KEY).alias("key"),
            F.array_distinct("words").alias("words"),
        )
        # Parquet is read in batches of thousands of rows, so each file must hold only a few blocks.
        num_files = max(
            spark.sparkContext.defaultParallelism, total_bytes // _MAX_BLOCK_BYTES
        )
        return (
            rows.repartition(num_files, *_BLOCK_KEY)
            .groupBy(*_BLOCK_KEY)
            .applyInArrow(_pack_block, schema)
        )

    return materialize_steps(spark, build_blocks)


def _pack_block(rows: pa.Table) -> pa.Table:
    """Encode a block as one row. ``places`` holds each review's words, concatenated, as indices into ``words``."""
    rows = rows.sort_by([("draw", "ascending"), ("key", "ascending")])
    encoded_keys = (
        rows["key"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    word_lists = rows["words"].combine_chunks()
    encoded_words = word_lists.flatten().dictionary_encode()
    sizes = np.bincount(
        encoded_keys.indices.to_numpy(), word_lists.value_lengths().to_numpy()
    )
    columns = {
        "keys": pa.ListArray.from_arrays(
            [0, len(encoded_keys.dictionary)], encoded_keys.dictionary
        ),
        "words": pa.ListArray.from_arrays(
            [0, len(encoded_words.dictionary)], encoded_words.dictionary
        ),
        "sizes": [sizes.astype("<i4").tobytes()],
        "places": [encoded_words.indices.to_numpy().astype("<i4").tobytes()],
    }
    return pa.table({name: rows[name][:1] for name in _BLOCK_KEY} | columns)


def explode_block_words(blocks: DataFrame) -> DataFrame:
    """Return one row per block and ``word``, with the word's index in the block as ``place``."""
    return blocks.select(*_BLOCK_KEY, F.posexplode("words").alias("place", "word"))


def map_blocks(
    blocks: DataFrame,
    words: DataFrame,
    dim: int,
    func: Callable[[ReviewBlock], pa.Table],
    schema: str,
    *,
    without: str,
) -> DataFrame:
    """Join each block to its word vectors from ``words``, apply ``func`` and prepend ``bank_name`` to the result.

    ``without`` names a block column that ``func`` does not need, which is dropped before the shuffle.
    """

    def process_block(packed: pa.Table, word_vectors: pa.Table) -> pa.Table:
        result = func(ReviewBlock(packed, word_vectors, dim))
        return result.add_column(
            0, "bank_name", pa.repeat(packed["bank_name"][0], len(result))
        )

    joined = explode_block_words(blocks).join(
        words.select(*WORD_KEY, "vector"), WORD_KEY
    )
    # Both sides of the cogroup derive from the blocks, so alias the keys to avoid ambiguous column references.
    vectors = joined.select(
        *(F.col(name).alias(name) for name in _BLOCK_KEY), "place", "vector"
    )
    cogrouped = (
        blocks.drop(without).groupBy(*_BLOCK_KEY).cogroup(vectors.groupBy(*_BLOCK_KEY))
    )
    return cogrouped.applyInArrow(process_block, f"bank_name string, {schema}")


def sum_vectors_by_word(
    blocks: DataFrame,
    words: DataFrame,
    dim: int,
    review_vector_func: Callable[[ReviewBlock], np.ndarray],
    review_dim: int,
) -> DataFrame:
    """Return a materialized table with each word's review ``count`` and the sum of those reviews' vectors."""

    def compute_partial_sums(block: ReviewBlock) -> pa.Table:
        vectors = matrix_to_list_array(block.word_sums(review_vector_func(block)))
        return pa.table(
            {
                "word": block.cells["words"].values,
                "vector": vectors,
                "count": block.word_counts,
            }
        )

    schema = "word string, vector array<double>, count long"
    partial_sums = map_blocks(
        blocks, words, dim, compute_partial_sums, schema, without="keys"
    )
    return materialize(
        partial_sums.groupBy(*WORD_KEY).agg(
            elementwise_sum(review_dim), F.sum("count").alias("count")
        )
    )


def elementwise_sum(dim: int) -> Column:
    """Return an aggregate expression for the element-wise sum of ``vector``."""
    return F.expr(
        f"array({', '.join(f'sum(vector[{index}])' for index in range(dim))})"
    ).alias("vector")


def matrix_to_list_array(vectors: np.ndarray) -> pa.Array:
    """The columns of a matrix as an ``array<double>`` each."""
    offsets = pa.array(np.arange(0, vectors.size + 1, len(vectors)), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(vectors.T.ravel()))
