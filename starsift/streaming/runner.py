"""Helpers for running streaming queries on a landing folder or a stored table."""

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.plans.reuse import create_scratch_folder, scratch_scope
from starsift.schemas import Schema, to_ddl
from starsift.session import settings

REPLAY_BATCHES = 3

# For per-review state: keep it on disk instead of the heap, and checkpoint only each micro-batch's changes.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_MIN_STATE_PARTITIONS = 16
_QUERY_START_LOCK = Lock()


def read_landing_folder(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream with an explicit schema."""
    return spark.readStream.schema(to_ddl(schema)).parquet(path)


def start(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    checkpoint: str,
    interval: str | None,
    output_mode: str = "append",
    state_conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``batch_handler`` with each micro-batch and its ID.

    The query triggers every ``interval``, such as ``"1 minute"``. Without one, it processes all available input and
    stops.

    For a stateful query, pass the result of ``build_state_settings`` as ``state_conf``. A query keeps the settings it
    starts with, so the session's original settings are restored immediately.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    with _QUERY_START_LOCK, settings(stream_df.sparkSession, state_conf or {}):
        return writer.foreachBatch(write_batch).start()


def build_state_settings(spark: SparkSession, on_disk: bool = False) -> dict[str, str]:
    """Build the Spark settings for a stateful query.

    Shuffle partitions are capped at about one per core, since each writes state files in every micro-batch.
    """
    max_partitions = max(spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS)
    num_partitions = min(int(spark.conf.get(_SHUFFLE_PARTITIONS)), max_partitions)
    return {
        _SHUFFLE_PARTITIONS: str(num_partitions),
        **(_ROCKSDB_STATE_STORE_CONF if on_disk else {}),
    }


def replay(
    df: DataFrame,
    batch_filters: Sequence[Column],
    start_query: Callable[[DataFrame, str], StreamingQuery],
) -> None:
    """Backfill a streaming query's output from a stored table, with one batch per condition in ``batch_filters``.

    ``start_query(stream_df, checkpoint)`` is called after each batch lands and resumes from its checkpoint, as a
    scheduled run would.
    """
    folder = create_scratch_folder(df.sparkSession, "replay")
    for batch_filter in batch_filters:
        df.filter(batch_filter).write.mode("append").parquet(f"{folder}/landing")
        stream_df = read_landing_folder(
            df.sparkSession, f"{folder}/landing", dict(df.dtypes)
        )
        start_query(stream_df, f"{folder}/checkpoint").awaitTermination()


def build_hash_batch_filters(
    key: str, num_batches: int = REPLAY_BATCHES
) -> list[Column]:
    """Build filters that hash-partition rows on ``key`` into ``num_batches`` batches, in no particular order."""
    return [
        F.pmod(F.xxhash64(key), F.lit(num_batches)) == batch_index
        for batch_index in range(num_batches)
    ]


def build_range_batch_filters(
    df: DataFrame, key: str, num_batches: int = REPLAY_BATCHES
) -> list[Column]:
    """Build filters that range-partition rows into ``num_batches`` similar-sized batches by ascending ``key``.

    ``key`` must not contain nulls.
    """
    quantiles = [batch_index / num_batches for batch_index in range(num_batches)]
    bounds = (df.agg(F.percentile_approx(key, quantiles, 100)).first()[0] or [])[1:]
    bound_filters = [
        F.lit(True),
        *(F.col(key) > bound for bound in bounds),
        F.lit(False),
    ]
    return [
        above_lower & ~above_upper
        for above_lower, above_upper in pairwise(bound_filters)
    ]
