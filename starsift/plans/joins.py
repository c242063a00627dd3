"""Skew-aware join helpers for reviews and their lookup tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.plans.reuse import materialize
from starsift.plans.sizing import is_broadcastable
from starsift.schemas import quoted

HOT_KEY_ROWS_SETTING = "spark.starsift.hotKeyRows"

_DEFAULT_HOT_KEY_ROWS = 1000
# With this many keys salted, any remaining key holds less than a quarter of the average rows per task.
_HOT_KEYS_PER_TASK = 4
_MIN_HOT_KEYS = 1000
# Salt buckets are hash-partitioned, so several are needed per task to balance the load.
_SALT_BUCKETS_PER_TASK = 16


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    salt_by: Sequence[str],
) -> DataFrame:
    """Join ``df``, whose join key may be heavily skewed, to a ``lookup_df`` with few rows per key.

    A lookup table within the broadcast threshold is broadcast to avoid shuffling ``df``. If its estimated size is too
    large, as is always the case for an aggregate of a large table, it is materialized and its actual size is checked.
    If it still exceeds the threshold, the join falls back to ``join_skewed``.
    """
    if is_broadcastable(lookup_df) or is_broadcastable(
        lookup_df := materialize(lookup_df)
    ):
        return df.join(F.broadcast(lookup_df), list(on), how)
    return join_skewed(df, lookup_df, on, how, salt_by=salt_by)


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    salt_by: Sequence[str],
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts only the hot keys of ``df``, spreading each across several tasks.

    A key is hot if it has more than ``spark.starsift.hotKeyRows`` rows. The salt is a hash of the ``salt_by`` columns,
    which should vary within a key. Only the lookup rows of hot keys are replicated. Pass precomputed ``counts`` (the
    join keys and a ``count`` column) to avoid an extra scan of ``df``. ``how`` must not preserve unmatched lookup
    rows: use inner, left, left_semi or left_anti. A streaming DataFrame cannot be counted, so it is joined without
    salting unless ``counts`` is given.
    """
    spark, join_keys = df.sparkSession, list(on)
    if df.isStreaming and counts is None:
        return df.join(lookup_df, join_keys, how)
    threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))
    counts = df.groupBy(*join_keys).count() if counts is None else counts
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = (
        F.least(F.ceil(F.col("count") / threshold), F.lit(num_partitions))
        * _SALT_BUCKETS_PER_TASK
    )
    max_hot_keys = max(_HOT_KEYS_PER_TASK * num_partitions, _MIN_HOT_KEYS)
    hot_keys_df = (
        counts.filter(F.col("count") > threshold)
        .orderBy(F.desc("count"))
        .limit(max_hot_keys)
    )
    hot_keys = hot_keys_df.select(
        F.struct(*join_keys).alias("_hot"), num_buckets.cast("int").alias("_parts")
    ).toArrow()
    if not hot_keys.num_rows:
        return df.join(lookup_df, join_keys, how)

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        join_condition = [
            F.col(key).eqNullSafe(F.col("_hot")[key]) for key in join_keys
        ]
        flagged_df = side_df.join(
            F.broadcast(spark.createDataFrame(hot_keys)), join_condition, "left"
        )
        return flagged_df.withColumn("_salt", salt).drop("_hot", "_parts")

    buckets_per_key = F.coalesce("_parts", F.lit(1))
    salted_df = with_salt(df, F.pmod(F.xxhash64(*salt_by), buckets_per_key).cast("int"))
    replicated_df = with_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), buckets_per_key - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def join_new_columns(
    df: DataFrame, other_df: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Add the columns of ``other_df`` that are missing from ``df``. ``join_key`` must be unique in ``other_df``."""
    new_cols = [quoted(name) for name in other_df.columns if name not in df.columns]
    return df.join(other_df.select(join_key, *new_cols), join_key, how)


def with_derived_array(
    df: DataFrame, output_col: str, derive: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add an array column computed by exploding, joining and re-aggregating each row.

    ``derive`` receives ``df`` with a unique ``_row`` ID and returns ``(_row, array)``; rows missing from its result
    get an empty array. The IDs are materialized first, because a recomputed task might assign different ones.
    """
    keyed_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    joined_df = keyed_df.join(derive(keyed_df).toDF("_row", "_list"), "_row", "left")
    return joined_df.withColumn(output_col, F.coalesce("_list", F.array())).drop(
        "_row", "_list"
    )


def get_anti_join_keys(
    batch_df: DataFrame, existing_df: DataFrame, join_key: str
) -> DataFrame:
    """Return the existing keys to anti join against in order to keep only the new rows of ``batch_df``.

    An anti join cannot broadcast its left side, so a small batch would shuffle all keys of a large table. In that
    case the existing keys are pre-filtered, without a shuffle, by a broadcast semi join with the batch's keys.
    """
    existing_keys_df = existing_df.select(join_key)
    if is_broadcastable(batch_df) and not is_broadcastable(existing_keys_df):
        return existing_keys_df.join(
            F.broadcast(batch_df.select(join_key).distinct()), join_key, "left_semi"
        )
    return existing_keys_df
