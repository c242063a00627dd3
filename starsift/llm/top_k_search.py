"""Exact top-k inner product search using score-at-a-time evaluation over an impact-ordered index.

Based on Anh and Moffat, "Pruned query evaluation using pre-computed impacts" (2006). Each dimension's postings are
grouped into segments by quantized value. A query processes the segments of all dimensions in descending impact order
and terminates early only once score bounds rule out all but a few candidates, which are then rescored exactly.

Vectors are hash-partitioned into shards by id, so duplicate vectors are spread evenly. Each task indexes its shard
once and streams the queries through it; nothing is broadcast. Shards are searched in waves of increasing size. The
k-th best score so far is a lower bound for the next wave, which therefore terminates earlier and returns few rows.
"""

import math
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import concat_ranges, slice_by_size
from starsift.plans.ranking import deduplicate, top_n_per_group
from starsift.plans.reuse import materialize
from starsift.plans.tasks import register_pickle_by_value
from starsift.schemas import to_ddl
from starsift.validation import require_columns

register_pickle_by_value(__name__)

_IMPACT_LEVELS = 32
# Number of times a query prunes its candidates during a full scan of the postings.
_MAX_PRUNING_CHECKS = 10
# A query terminates early once at most this fraction of the shard remains to be rescored.
_RESCORE_FRACTION = 1 / 16
# Each wave multiplies the cumulative number of searched shards by this factor.
_WAVE_GROWTH_FACTOR = 8

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
# The inner product of two vectors with at most this L2 norm fits in 64 bits.
_MAX_SAFE_NORM = 2.0**31
_RESULT_COLUMNS = ["query_id", "vec_id", "score", "overflow"]


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    scale: int = 1024,
    exclude_own_id: bool = False,
    shard_rows: int = 16_384,
    block_rows: int = 1024,
) -> DataFrame:
    """Return each query's top ``k`` vectors (all, if fewer) as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component ``x`` is quantized to
    ``floor(scale * x)``, shorter vectors are zero-padded, and the score is the exact integer inner product. Ties are
    broken by smallest id. Rows with a null id, a null vector, or a null or non-finite component are skipped. Rows are
    deduplicated by id, keeping the vector that sorts first. Vectors may be of any size; an error is raised only if a
    returned score overflows 64 bits.

    When there are fewer shards than cores, the queries are also split into blocks of at least ``block_rows`` rows.
    """
    if min(k, shard_rows, block_rows) < 1:
        raise ValueError("k, shard_rows and block_rows must be positive")
    valid_queries = materialize(_select_valid_vectors(queries))
    valid_vectors = materialize(_select_valid_vectors(vectors))
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    max_blocks = valid_queries.count() // block_rows
    n_shards = math.ceil(valid_vectors.count() / shard_rows) or 1
    sharded = valid_vectors.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards))
    )

    def search_shards(bounded_queries: DataFrame, start: int, stop: int) -> DataFrame:
        n_blocks = max(min(max_blocks, n_cores // (stop - start)), 1)
        shard_cells = F.explode(
            F.sequence(F.col("shard") * n_blocks, (F.col("shard") + 1) * n_blocks - 1)
        )
        vector_replicas = (
            sharded.filter(F.col("shard").between(start, stop - 1))
            .withColumn("cell", shard_cells)
            .drop("shard")
        )
        first_cell = start * n_blocks + F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))
        query_replicas = bounded_queries.withColumn(
            "cell",
            F.explode(
                F.sequence(first_cell, F.lit(stop * n_blocks - 1), F.lit(n_blocks))
            ),
        )
        combined = vector_replicas.unionByName(
            query_replicas, allowMissingColumns=True
        ).withColumn("is_query", F.isnotnull("floor"))
        # Cells (shard x query block) are small but CPU-heavy: assign them round-robin to partitions Spark won't coalesce.
        n_partitions = min((stop - start) * n_blocks, 32 * n_cores)
        partitioned = combined.repartitionById(
            n_partitions, (F.col("cell") % n_partitions).cast("int")
        )
        return partitioned.sortWithinPartitions("cell", "is_query").mapInArrow(
            lambda batches: _search_cells(batches, k, scale, exclude_own_id),
            to_ddl(dict.fromkeys(_RESULT_COLUMNS, "bigint")),
        )

    def select_top_k(candidates: DataFrame) -> DataFrame:
        return top_n_per_group(
            candidates,
            ["query_id"],
            [F.desc("overflow"), F.desc("score"), "vec_id"],
            k,
            "rank",
        )

    n_searched = min(n_shards, n_cores)
    top_k = select_top_k(
        search_shards(valid_queries.withColumn("floor", F.lit(_LOWEST)), 0, n_searched)
    )
    while n_searched < n_shards:
        top_k, start, n_searched = (
            materialize(top_k),
            n_searched,
            min(n_shards, _WAVE_GROWTH_FACTOR * n_searched),
        )
        min_scores = top_k.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        bounded_queries = valid_queries.join(min_scores, "vec_id", "left").withColumn(
            "floor", F.coalesce("floor", F.lit(_LOWEST))
        )
        top_k = select_top_k(
            top_k.select(*_RESULT_COLUMNS).union(
                search_shards(bounded_queries, start, n_searched)
            )
        )
    overflow_error = F.raise_error(
        F.format_string(
            "the score of %d for the query %d exceeds 64 bits", "vec_id", "query_id"
        )
    )
    score = F.when(F.col("overflow") == 0, F.col("score")).otherwise(overflow_error)
    return top_k.select("query_id", "rank", "vec_id", score.alias("score"))


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    require_columns(rows, ("vec_id", "embedding"), "the vectors")
    element_type = (
        "float" if rows.select("embedding").dtypes[0][1] == "array<float>" else "double"
    )
    typed_rows = rows.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"cast(embedding AS array<{element_type}>) AS vector",
    )
    # Null, NaN and infinity all fail this comparison.
    valid_rows = typed_rows.filter(
        F.isnotnull("vec_id") & F.forall("vector", lambda x: F.abs(x) < math.inf)
    )
    return deduplicate(valid_rows, ["vec_id"], ["vector"])


def _search_cells(
    batches: Iterator[pa.RecordBatch], k: int, scale: int, exclude_own_id: bool
) -> Iterator[pa.RecordBatch]:
    """Run each cell's queries against its shard. Rows must be grouped by cell, with shard vectors before queries."""

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        group_keys = 2 * batch["cell"].to_numpy() + batch["is_query"].to_numpy(
            zero_copy_only=False
        )
        starts = np.flatnonzero(np.diff(group_keys, prepend=-1)).tolist()
        return (batch[start:stop] for start, stop in pairwise([*starts, len(batch)]))

    for _, cell_chunks in groupby(
        (chunk for batch in batches for chunk in split_batch(batch)),
        lambda chunk: chunk["cell"][0],
    ):
        shard = None
        for is_query, chunks in groupby(
            cell_chunks, lambda chunk: chunk["is_query"][0].as_py()
        ):
            if not is_query:
                shard = _Shard(pa.concat_batches(list(chunks)), scale)
            elif shard:
                yield from (shard.answer(chunk, k, exclude_own_id) for chunk in chunks)


class _Shard:
    """A searchable shard. The rare vectors that could overflow bypass the index and use arbitrary-precision integers."""

    def __init__(self, rows: pa.RecordBatch, scale: int):
        self._scale = scale
        self._width = max(rows["vector"].value_lengths().to_numpy().max(), 1)
        ids, (quantized, oversized) = rows["vec_id"].to_numpy(), self._scaled(
            rows["vector"]
        )
        is_indexable = ~np.isin(np.arange(len(ids)), list(oversized))
        self._ids = ids[is_indexable]
        self._vectors = quantized[is_indexable]
        self._index = ImpactIndex(self._ids, self._vectors)
        self._huge = {int(ids[row]): vector for row, vector in oversized.items()}

    def answer(
        self, queries: pa.RecordBatch, k: int, exclude_own_id: bool
    ) -> pa.RecordBatch:
        """Return each query's top ``k`` matches that score at least its ``floor``.

        Scores outside the int64 range are clamped, and ``overflow`` holds their sign.
        """
        (quantized, oversized), results = self._scaled(queries["vector"]), []
        for row, (query_id, min_score) in enumerate(
            zip(*queries.select(["vec_id", "floor"]).to_pydict().values())
        ):
            excluded_id, query = query_id if exclude_own_id else None, oversized.get(
                row, quantized[row]
            )
            if row in oversized:
                ids, scores = self._ids, self._vectors @ query
            else:
                ids, scores = self._index.search(query, k, excluded_id, min_score)
            candidates = [
                *zip(ids.tolist(), scores.tolist()),
                *((key, vector @ query) for key, vector in self._huge.items()),
            ]
            for neg_score, vec_id in sorted(
                (-score, vec_id)
                for vec_id, score in candidates
                if vec_id != excluded_id
            )[:k]:
                score = min(max(-neg_score, _LOWEST), _HIGHEST)
                if score >= min_score:
                    results.append(
                        (
                            query_id,
                            vec_id,
                            score,
                            (-neg_score > score) - (-neg_score < score),
                        )
                    )
        return pa.record_batch(
            list(np.array(results, np.int64).reshape(-1, len(_RESULT_COLUMNS)).T),
            _RESULT_COLUMNS,
        )

    def _scaled(
        self, vectors: pa.ListArray
    ) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Quantize vectors into an int64 matrix, padded or truncated to the shard's width.

        Vectors that could overflow are zeroed in the matrix and returned separately, keyed by row index.
        """
        vectors = pc.list_slice(vectors, 0, self._width)
        padded = np.zeros((len(vectors), self._width))
        padded.flat[
            concat_ranges(
                np.arange(len(vectors)) * self._width,
                vectors.value_lengths().to_numpy(),
            )
        ] = vectors.flatten()
        with np.errstate(over="ignore"):
            quantized = np.floor(padded * self._scale)
            is_oversized = np.linalg.norm(quantized, axis=1) > _MAX_SAFE_NORM

        def quantize_exact(x: float) -> int:
            return (
                math.floor(x * self._scale)
                if math.isfinite(x * self._scale)
                else int(x) * self._scale
            )

        oversized = {
            row: np.array([*map(quantize_exact, padded[row].tolist())], object)
            for row in np.flatnonzero(is_oversized).tolist()
        }
        return np.where(is_oversized[:, None], 0, quantized).astype(np.int64), oversized


class ImpactIndex:
    """Inverted index for one shard. Each segment is a posting list for a narrow value range in one dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        bin_width = np.abs(vectors).max(initial=0) // _IMPACT_LEVELS + 1
        self._postings, segments = [], []
        for dimension, values in enumerate(vectors.T):
            rows = np.argsort(values)
            rows = rows[values[rows] != 0]
            for postings in filter(
                len,
                np.split(rows, np.flatnonzero(np.diff(values[rows] // bin_width)) + 1),
            ):
                self._postings.append(postings.astype(np.int32))
                segments.append(
                    (
                        dimension,
                        values[postings[0]],
                        values[postings[-1]],
                        len(postings),
                    )
                )
        self._dimensions, self._lowest, self._highest, self._sizes = (
            np.array(segments, np.int64).reshape(-1, 4).T
        )

    def search(
        self,
        query: np.ndarray,
        k: int,
        excluded_id: int | None = None,
        min_score: int = _LOWEST,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top ``k`` rows, best first. Rows below ``min_score`` may be omitted."""
        rows, _ = self.possible_members(
            query, k, np.flatnonzero(self._ids != excluded_id), min_score
        )
        scores = self._vectors[rows] @ query
        top_k = np.lexsort((self._ids[rows], -scores))[:k]
        return self._ids[rows[top_k]], scores[top_k]

    def possible_members(
        self, query: np.ndarray, k: int, rows: np.ndarray, min_score: int = _LOWEST
    ) -> tuple[np.ndarray, int]:
        """Return the ``rows`` that could still be in the top ``k``, including ties, and the number of postings read.

        A row's accumulator is an upper bound on the contribution of its postings read so far. The minimum of any k
        exact scores is a lower bound on the k-th best score, so a row is pruned if it cannot reach that bound even
        with the best unread segment of every dimension.
        """
        score_bounds = query[self._dimensions] * np.stack(
            [self._lowest, self._highest]
        ).astype(float)
        upper_bounds = score_bounds.max(axis=0)
        impacts = np.abs(score_bounds).max(axis=0)
        order = np.argsort(-impacts)[: np.count_nonzero(impacts)]
        tolerance = impacts.sum() * 2.0**-40
        accumulators = np.zeros(len(self._ids))
        postings_read = 0
        for segment_slice in slice_by_size(
            self._sizes[order], self._sizes[order].sum() // _MAX_PRUNING_CHECKS + 1
        ):
            if len(rows) <= max(k, _RESCORE_FRACTION * len(self._ids)):
                break
            segments, unread = order[segment_slice], order[segment_slice.stop :]
            postings = np.concatenate(
                [self._postings[segment] for segment in segments.tolist()],
                dtype=np.intp,
            )
            accumulators += np.bincount(
                postings,
                np.repeat(upper_bounds[segments], self._sizes[segments]),
                len(accumulators),
            )
            postings_read += len(postings)
            unread_bounds = np.zeros(len(query))
            np.maximum.at(unread_bounds, self._dimensions[unread], upper_bounds[unread])
            top_rows = rows[np.argpartition(accumulators[rows], -k)[-k:]]
            min_score = max(min_score, (self._vectors[top_rows] @ query).min())
            rows = rows[
                accumulators[rows] + unread_bounds.sum() + tolerance >= min_score
            ]
        return rows, postings_read
