"""Materialization and scratch storage helpers that avoid recomputing intermediate results."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.session import is_local, settings
from starsift.sources.filesystem import OwnedFolder

_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir``, which every executor can reach.

    It is removed at the end of the enclosing ``scratch_scope`` or, outside of one, when the application ends.
    """
    folder = OwnedFolder(spark, _get_scratch_root(spark), prefix=f"starsift-{purpose}")
    scoped_folders = _scoped_folders.get()
    if scoped_folders is None:
        folder.remove_at_exit()
    else:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch folders created in the block, so they do not accumulate in a long session."""
    folders = []
    reset_token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(reset_token)
        for folder in folders:
            folder.remove()


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if is_local(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def materialize(frame: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back.

    Unlike a cache, the table survives executor loss, supports column pruning in downstream reads,
    and gives the optimizer accurate size statistics.
    """
    return _store(frame, create_scratch_folder(frame.sparkSession, "table"))


def materialize_steps(spark: SparkSession, steps: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``steps`` and free the disk space used by its intermediate data.

    Shuffle files are deleted as soon as each step finishes, and scratch tables once the result is written.
    """
    folder = create_scratch_folder(spark, "table")
    with scratch_scope(), settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        return _store(steps(), folder)


def _store(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.parquet(f"{folder}/rows")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/rows")


def with_pushdown_barrier(
    frame: DataFrame, name: str, value: Column | str
) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown so an expensive expression is evaluated once.

    Pushing a filter below a projection copies the expression into the filter, which doubles the work.
    Spark cannot push a filter below the generator that produces its column.
    """
    return frame.withColumn(name, F.explode(F.array(value)))
