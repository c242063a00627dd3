"""Size checks that must pass before data is broadcast or inlined in a query plan."""

from pyspark import Broadcast
from pyspark.sql import DataFrame, Row

from starsift.plans.reuse import materialize

BROADCAST_BYTES_SETTING = "spark.starsift.broadcastBytes"
INLINE_ROWS_SETTING = "spark.starsift.inlineRows"

_DEFAULT_BROADCAST_BYTES = 16 * 1024 * 1024
_DEFAULT_INLINE_ROWS = 50_000
_INLINE_ROW_BYTES = 1024

# Above the first size, Spark already partitions the input well; below the second, task overhead dominates.
_SPLIT_BYTES_PER_CORE = 8 * 1024 * 1024
_MIN_BYTES_PER_CORE = 64 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's ``spark.starsift.broadcastBytes``."""
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def broadcast_if_small(df: DataFrame) -> Broadcast | None:
    """Broadcast a materialized DataFrame as an Arrow table.

    Returns ``None`` if it exceeds ``spark.starsift.broadcastBytes``.
    """
    return (
        df.sparkSession.sparkContext.broadcast(df.toArrow())
        if _is_broadcastable_uncompressed(df)
        else None
    )


def _is_broadcastable_uncompressed(df: DataFrame) -> bool:
    """Check the JSON-serialized size as well as the estimate, since the estimate reflects compressed files."""
    json_size_df = df.selectExpr("coalesce(sum(octet_length(to_json(struct(*)))), 0)")
    return is_broadcastable(df) and json_size_df.first()[0] <= _get_broadcast_threshold(
        df
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


def collect_if_inlinable(df: DataFrame) -> list[Row] | None:
    """Collect all rows, or return ``None`` if the row count or size in KiB exceeds ``spark.starsift.inlineRows``.

    To bound driver memory, the first pass fetches only the size of any oversized row.
    """
    max_rows = int(
        df.sparkSession.conf.get(INLINE_ROWS_SETTING, str(_DEFAULT_INLINE_ROWS))
    )
    sized_df = df.selectExpr("struct(*) AS row").selectExpr(
        "octet_length(to_json(row)) AS bytes", "row"
    )
    sized_rows = sized_df.selectExpr(
        "bytes", f"if(bytes <= {_INLINE_ROW_BYTES}, row, NULL)"
    ).take(max_rows + 1)
    if (
        len(sized_rows) > max_rows
        or sum(size for size, _ in sized_rows) > max_rows * _INLINE_ROW_BYTES
    ):
        return None
    rows = [row for _, row in sized_rows]
    return df.take(max_rows) if None in rows else rows


def collect_if_small(df: DataFrame) -> list[Row] | None:
    """Collect all rows if they are inlinable or within ``spark.starsift.broadcastBytes``, otherwise return ``None``.

    Intended for tables captured in a Python function's closure, since Spark broadcasts large closures automatically.
    """
    rows = collect_if_inlinable(df)
    if rows is None and _is_broadcastable_uncompressed(
        materialized_df := materialize(df)
    ):
        return materialized_df.collect()
    return rows


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan that is too small for Spark to split by its unique ``key``, to use the available cores.

    A few megabytes of compressed text can take seconds to process on one core. Inputs that are larger, or
    consist of many files, already have enough partitions and are returned unchanged.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_CORE)
    if size_bytes > num_cores * _SPLIT_BYTES_PER_CORE or num_partitions < 2 * max(
        len(df.inputFiles()), 1
    ):
        return df
    return df.repartition(num_partitions, key)
