"""Spark session setup for the CLI and the tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # 1 MB of compressed review text takes seconds to process, so it is too large as a minimum partition size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A job's stages overflow the default codegen cache of 100 classes, which causes repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keep per-bank sketches in the hash table instead of falling back to sort-based aggregation after 128 banks.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Capturing the Python call site makes every column operation several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "starsift",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a session tuned for review analytics. The library gives the same results in any other session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs all of its tasks on this machine."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config values, restoring the originals on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
