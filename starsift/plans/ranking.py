"""Top-N, deduplication, sampling and ranking helpers that avoid shuffling a large group into one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.plans.joins import join_lookup
from starsift.plans.reuse import materialize
from starsift.schemas import quoted

SortOrder = Sequence[Column | str]

_NUM_SALT_BUCKETS = 256
_HASH_RANGE = 2**53


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle (``WindowGroupLimit``), so each task shuffles at most
    ``n`` rows per group. If ``n`` exceeds the threshold for that optimization, a salted first pass is used instead.
    """
    in_top_n = F.col(rank_col) <= n
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = F.pmod(F.hash(*map(quoted, df.columns)), F.lit(_NUM_SALT_BUCKETS))
        salted_window = Window.partitionBy(*group_cols, salt).orderBy(*order_by)
        df = df.withColumn(rank_col, F.row_number().over(salted_window)).filter(
            in_top_n
        )
    return df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    ).filter(in_top_n)


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Keep the first row by ``order_by`` for each combination of ``keys``. Null keys are treated as equal."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def deduplicate_with_count(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], count_col: str
) -> DataFrame:
    """Like ``deduplicate``, but add each group's row count. Shuffles all columns, even those unused downstream."""
    payload = F.struct(*(quoted(name) for name in df.columns if name not in keys))
    agg_df = df.groupBy(*keys).agg(
        F.min_by(payload, F.struct(*order_by)).alias("_first"),
        F.count("*").alias(count_col),
    )
    return agg_df.select(*keys, "_first.*", count_col).select(
        *map(quoted, df.columns), count_col
    )


def top_n(df: DataFrame, order_by: SortOrder, n: int, rank_col: str) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, numbered from 1 in ``rank_col``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def sample_rows(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Return a uniform sample of exactly ``n`` rows, or all rows if there are fewer.

    Selects the rows with the lowest seeded hash of their unique ``key``, so the result does not depend on input order
    or partitioning. A pre-filter limits the shuffle to about twice the required rows; the probability that it keeps
    too few is below 1e-40.
    """
    uniform_hash = (
        F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_HASH_RANGE)) / _HASH_RANGE
    )
    oversample_fraction = F.try_divide(
        F.lit(2 * n + 200), df.agg(F.count("*")).scalar()
    )
    return (
        df.filter(uniform_hash <= oversample_fraction)
        .orderBy(uniform_hash, key)
        .limit(n)
    )


def _range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort globally and add each row's partition ID (``_slice``) and a consecutive ID within it (``_slot``).

    Range partition boundaries are sampled and differ between runs, so the result is materialized before use.
    """
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_slot": F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(position_cols))


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, *, known_small: bool = False
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order_by`` must define a total order.

    Each partition of the sorted table is numbered separately and offset by the row count of the preceding partitions.
    If the table is known to be small, set ``known_small`` to use a single-partition window and skip materialization.
    """
    if known_small:
        return df.withColumn(
            output_col, F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
        )
    sorted_df = _range_partition_and_sort(df, order_by)
    # Safe to collect: one row per partition, regardless of table size.
    partition_stats = (
        sorted_df.groupBy("_slice").agg(F.min("_slot"), F.count("*")).collect()
    )
    offsets = [0] * (max(partition_stats, default=[0])[0] + 1)
    next_row_number = 1
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_row_id
        next_row_number += row_count
    offset_sql = f"from_json('{offsets}', 'array<bigint>')[_slice]"
    return sorted_df.withColumn(output_col, F.expr(f"_slot + {offset_sql}")).drop(
        "_slice", "_slot"
    )


def with_exclusive_cumsum(
    df: DataFrame, order_by: SortOrder, weight_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``weight_col`` over all preceding rows by ``order_by``. Weights must be non-null integers."""
    sorted_df = _range_partition_and_sort(df, order_by)
    # Safe to collect: one row per partition, regardless of table size.
    partition_sums = dict(sorted_df.groupBy("_slice").agg(F.sum(weight_col)).collect())
    offsets = list(
        accumulate(
            (partition_sums.get(i, 0) for i in range(max(partition_sums, default=0))),
            initial=0,
        )
    )
    local_cumsum = F.sum(weight_col).over(
        Window.partitionBy("_slice").orderBy("_slot")
    ) - F.col(weight_col)
    offset = F.expr(f"from_json('{offsets}', 'array<bigint>')[_slice]")
    return sorted_df.withColumn(output_col, offset + local_cumsum).drop(
        "_slice", "_slot"
    )


def with_average_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    rank_col: str,
) -> DataFrame:
    """Rank ``value_col`` within each group, using ``weight_col`` as a frequency weight and averaging tied ranks.

    A group may span many partitions of the sorted table, so no task has to rank a large group on its own.
    """
    sorted_df = _range_partition_and_sort(df, [*group_cols, value_col])
    partition_weights_df = sorted_df.groupBy(*group_cols, "_slice").agg(
        F.sum(weight_col).alias("_size")
    )
    offset = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    ) - F.col("_size")
    offsets_df = partition_weights_df.select(
        *group_cols, "_slice", offset.alias("_before")
    )

    value_window = Window.partitionBy(*group_cols, "_slice").orderBy(value_col)
    tie_count = F.sum(weight_col).over(
        value_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    average_rank = (
        F.col("_before") + F.sum(weight_col).over(value_window) - (tie_count - 1) / 2
    )
    joined_df = join_lookup(
        sorted_df, offsets_df, [*group_cols, "_slice"], "inner", salt_by=["_slot"]
    )
    return joined_df.withColumn(rank_col, average_rank).drop(
        "_slice", "_slot", "_before"
    )
