"""Directory operations not covered by DataFrame readers and writers, for any Hadoop-compatible file system."""

import posixpath
import uuid
from contextlib import closing
from typing import ClassVar
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str | JavaObject
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path or glob pattern matches any file or folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) or bool(fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List a folder's entry names. A file yields its own name, and a missing path yields an empty list."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    return [path.rsplit("/", 1)[-1] for path in _java_array_to_strings(spark, paths)]


def _java_array_to_strings(spark: SparkSession, array: JavaObject) -> list[str]:
    """Convert a Java array to strings, fetching it as one joined string to avoid a JVM call per element."""
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(array)
        .mkString("\n")
        .splitlines()
    )


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_modification_time(spark: SparkSession, path: str) -> float:
    """Return the modification time of a file or folder, in seconds since the Unix epoch."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime() / 1000


def get_modification_times(
    spark: SparkSession, folder: str, pattern: str
) -> dict[str, float]:
    """Return the modification time in epoch seconds of each folder entry matching a glob pattern, keyed by name.

    Uses a single listing because entries may be deleted concurrently.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(
        hadoop_path, getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )
    return {
        status.getPath().getName(): status.getModificationTime() / 1000
        for status in statuses
    }


def read_first_bytes(spark: SparkSession, url: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` from the start of a file, decompressing it if its extension matches a codec.

    ``url`` must be in the URL-encoded form that Spark reports.
    """
    fs, hadoop_path = _resolve_hadoop_path(
        spark, getattr(spark._jvm, "java.net.URI")(url)
    )
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    codec = codec_factory.getCodec(hadoop_path)
    raw_stream = fs.open(hadoop_path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        return bytes(stream.readNBytes(num_bytes))


def read_folder_metadata(spark: SparkSession, folder: str, name: str) -> str | None:
    """Read a metadata file written by ``OwnedFolder.add_note``, or return ``None`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and folders that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def reads_from_folder(df: DataFrame, folder: str) -> bool:
    """Return whether any input file of ``df`` is under ``folder``."""
    spark = df.sparkSession
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    prefix = urlsplit(fs.makeQualified(hadoop_path).toUri().toString())
    input_files = _java_array_to_strings(spark, df._jdf.inputFiles())
    parents = map(urlsplit, {url[: url.rfind("/") + 1] for url in input_files})
    return any(
        parent.netloc == prefix.netloc and parent.path.startswith(f"{prefix.path}/")
        for parent in parents
    )


class OwnedFolder:
    """A uniquely named folder created by this instance, which never moves or deletes other writers' data."""

    # Parent folders that this process created while publishing.
    _made_parents: ClassVar[set[str]] = set()

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self._name = f"{prefix}-{uuid.uuid4().hex}"
        self._mark = f"_made-as-{self._name}"
        self._published_as = None
        self.path = f"{parent.rstrip('/')}/{self._name}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)

    def add_note(self, name: str, text: str) -> None:
        """Create a small metadata file in the folder. Spark's readers ignore it if its name starts with ``_``."""
        _, hadoop_path = _resolve_hadoop_path(self._spark, f"{self.path}/{name}")
        with closing(self._system.create(hadoop_path, False)) as stream:
            stream.write(text.encode())

    def publish_as(self, target: str) -> None:
        """Atomically rename the folder to ``target``, or raise ``FileExistsError`` if it already exists."""
        _, target_path = _resolve_hadoop_path(self._spark, target)
        if self._system.exists(target_path):
            raise FileExistsError(f"another writer has created {target}")
        self._system.createNewFile(
            _resolve_hadoop_path(self._spark, f"{self.path}/{self._mark}")[1]
        )
        if not self._system.exists(target_path.getParent()):
            self._system.mkdirs(target_path.getParent())
            self._made_parents.add(posixpath.dirname(target))
        if not self._system.rename(self._location, target_path):
            raise OSError(f"could not rename {self.path} to {target}")
        # If a concurrent writer created the target first, the rename moved this folder inside it.
        _, nested_path = _resolve_hadoop_path(self._spark, f"{target}/{self._name}")
        if self._system.exists(nested_path):
            self._location = nested_path
            raise FileExistsError(f"another writer has created {target}")
        self._published_as = target

    def withdraw(self) -> None:
        """Delete the published folder, unless a missing ownership marker shows that another folder has replaced it."""
        if not self._published_as or not is_file(
            self._spark, f"{self._published_as}/{self._mark}"
        ):
            return
        _, published_path = _resolve_hadoop_path(self._spark, self._published_as)
        self._system.delete(published_path, True)
        parent = posixpath.dirname(self._published_as)
        if parent in self._made_parents and not list_names(self._spark, parent):
            self._system.delete(published_path.getParent(), False)
            self._made_parents.discard(parent)

    def remove(self) -> None:
        """Delete the folder, unless it has been published."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Register the folder for deletion when the application exits."""
        self._system.deleteOnExit(self._location)
