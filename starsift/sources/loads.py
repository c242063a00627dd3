"""Append-only Parquet tables with atomic loads."""

import json
import math
import time
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starsift.plans.ranking import SortOrder, deduplicate
from starsift.schemas import BANKS, REVIEW_FACTS, Schema, to_ddl
from starsift.sources.files import create_literal_table, require_path
from starsift.sources.filesystem import (
    OwnedFolder,
    exists,
    list_names,
    get_modification_times,
    get_modification_time,
    read_folder_metadata,
    total_bytes,
)

LOAD_ID = "load_id"
MERGE_FROM = 8
BUCKET_BYTES = 64 << 20
READER_SECONDS_SETTING = "spark.starsift.readerSeconds"

_DEFAULT_READER_SECONDS = 3600
_BUCKET = "key_bucket"
_STAGING = "_staging"
_LAYOUT = "_layout.json"


class LoadRange(NamedTuple):
    """The inclusive range of load IDs stored in one folder."""

    first: int
    last: int


class _CompactedLayout(NamedTuple):
    """Size and bucket metadata of a compacted folder, stored so that small loads need not list its files."""

    bytes: int
    buckets: int = 1
    empty_buckets: Sequence[int] = ()


@dataclass
class _PublishedState:
    folder: OwnedFolder
    superseded_at: float = math.inf


# Folders that this process has published and not yet deleted, keyed by table path.
_published_ranges: dict[str, dict[LoadRange, _PublishedState]] = defaultdict(dict)


class AppendOnlyTable:
    """A Parquet table with one folder per load, ``load_id=<n>``, numbered from 0.

    Each load is written to a staging folder that readers ignore and is then committed by a rename. This requires a
    file system with atomic directory renames, such as HDFS, NFS or a cloud store with a hierarchical namespace.

    ``compact`` copies ranges of small loads into ``merged/<first>/<last>``. A read starts at load 0 and repeatedly
    takes the longest range that follows the previous one, so it never lists the table's full history. If the table
    has a ``key`` column, large compacted ranges are hash-bucketed on it. A key lookup then reads one bucket per key
    and range without listing the others, regardless of the length of the history.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, key: str | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key

    def load_count(self) -> int:
        """Return the number of committed loads, which is also the next load ID."""
        return _count_loads(self._runs())

    def read(self, from_load: int = 0) -> DataFrame:
        """Read all committed loads starting at ``from_load``, including the ``load_id`` column."""
        df = self._read_runs(
            [load_range for load_range in self._runs() if load_range.last >= from_load]
        )
        return df.filter(F.col(LOAD_ID) >= from_load) if from_load else df

    def read_last_load(self) -> DataFrame:
        """Read the latest load, or return an empty DataFrame if there is none."""
        return self._read_runs(
            [
                LoadRange(load_range.last, load_range.last)
                for load_range in self._runs()[-1:]
            ]
        )

    def append(self, rows: DataFrame) -> int:
        """Append ``rows`` as one load and return the row count."""
        return self.append_from(lambda existing_df: rows)

    def append_from(
        self,
        build_rows: Callable[[DataFrame], DataFrame],
        keys: DataFrame | None = None,
    ) -> int:
        """Append ``build_rows(existing_df)`` as one load and return the row count. An empty result creates no load.

        If ``keys`` is given, buckets that cannot contain those keys are pruned from ``existing_df``. It still
        includes every matching row.

        If another writer commits a load concurrently, the rows were derived from a stale snapshot: nothing is
        appended, and ``FileExistsError`` tells the caller to retry.
        """
        ranges, observation = self._runs(), Observation()
        new_df = self._typed(build_rows(self._read_runs(ranges, keys)))
        with self._staging() as staging:
            new_df.observe(observation, F.count("*").alias("rows")).write.mode(
                "append"
            ).parquet(staging.path)
            if row_count := observation.get["rows"]:
                self._publish_load(staging, ranges)
            return row_count

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        bucket_bytes: int = BUCKET_BYTES,
    ) -> None:
        """Atomically replace all rows with ``transform(existing_df)``, which must preserve ``load_id``.

        A rewrite commits an empty load, so like any load it fails if another writer commits first.
        """
        ranges = self._runs()
        rewritten_df = self._typed(transform(self._read_runs(ranges)), LOAD_ID)
        if not ranges:
            return
        with self._staging() as staging, self._staging() as empty_load:
            self._write_merged(
                rewritten_df,
                math.ceil(sum(map(self._bytes, ranges)) / bucket_bytes),
                staging,
            )
            self._publish_load(empty_load, ranges)
            self._publish_merged(staging, LoadRange(0, _count_loads(ranges)))
        self.expire()

    def compact(
        self,
        transform: Callable[[DataFrame], DataFrame] | None = None,
        merge_from: int = MERGE_FROM,
        bucket_bytes: int = BUCKET_BYTES,
    ) -> None:
        """Compact the latest folders once there are ``merge_from`` of similar size, applying ``transform`` if given.

        ``first_to_merge`` selects the folders. If another writer compacts some of them first, that compaction is kept
        and this one is discarded. Superseded folders past their retention period are then expired.
        """
        ranges = self._runs()
        sizes = list(map(self._bytes, ranges)) if len(ranges) >= merge_from else []
        if (
            start := first_to_merge(
                ranges, sizes, merge_from, bucket_bytes if self.key else math.inf
            )
        ) is not None:
            df = self._read_runs(ranges[start:])
            buckets = math.ceil(sum(sizes[start:]) / bucket_bytes)
            with self._staging() as staging:
                self._write_merged(transform(df) if transform else df, buckets, staging)
                with suppress(FileExistsError):
                    self._publish_merged(
                        staging, LoadRange(ranges[start].first, ranges[-1].last)
                    )
        self.expire()

    def expire(self) -> None:
        """Delete this process's own folders once they have been superseded for ``spark.starsift.readerSeconds``.

        Reads that finish within this retention period keep all their files. New reads never use superseded folders,
        so an interrupted cleanup loses no data. The latest load is always retained, as are folders written by other
        processes: see ``superseded_folders``.
        """
        active = self._runs()
        owned = _published_ranges[self.path]
        now = time.monotonic()
        for load_range in [
            r for r in owned if r not in active and r.first < _count_loads(active) - 1
        ]:
            owned[load_range].superseded_at = min(owned[load_range].superseded_at, now)
            if now - owned[load_range].superseded_at >= self._reader_seconds():
                owned.pop(load_range).folder.withdraw()

    def superseded_folders(self) -> list[str]:
        """List superseded folders, from any writer, that are past the retention period and safe to delete.

        This includes staging folders orphaned by a killed writer, once a later load has been committed.
        """
        loads = [
            LoadRange(load_id, load_id)
            for load_id in self._numbered(self.path, f"{LOAD_ID}=")
        ]
        compacted = [
            r
            for first in self._numbered(f"{self.path}/merged")
            for r in self._merged_from(first)
        ]
        active = self._runs()
        folders = []
        last_covered_id = -1
        cutoff = time.time() - self._reader_seconds()
        latest_id = _count_loads(active) - 1
        for load_range in sorted(loads + compacted, key=lambda r: (r.first, -r.last)):
            if (
                load_range.last <= last_covered_id
                and load_range.first < latest_id
                and load_range not in active
            ):
                folders.append(self._folder(load_range))
            elif (
                load_range.first < load_range.last
                and get_modification_time(self.spark, self._folder(load_range))
                <= cutoff
            ):
                last_covered_id = load_range.last
        if latest_id >= 0:
            staging_cutoff = min(
                cutoff,
                get_modification_time(
                    self.spark, self._folder(LoadRange(latest_id, latest_id))
                ),
            )
            folders += self._staged_before(staging_cutoff)
        return folders

    def _staged_before(self, cutoff: float) -> list[str]:
        mtimes = get_modification_times(self.spark, self.path, f"{_STAGING}-*")
        return [
            f"{self.path}/{name}"
            for name, mtime in sorted(mtimes.items())
            if mtime < cutoff
        ]

    def _reader_seconds(self) -> float:
        return float(
            self.spark.conf.get(READER_SECONDS_SETTING, str(_DEFAULT_READER_SECONDS))
        )

    @contextmanager
    def _staging(self) -> Iterator[OwnedFolder]:
        folder = OwnedFolder(self.spark, self.path, prefix=_STAGING)
        try:
            yield folder
        finally:
            folder.remove()

    def _publish_load(
        self, staging: OwnedFolder, snapshot_ranges: list[LoadRange]
    ) -> None:
        load_id = _count_loads(snapshot_ranges)
        # Checking the folder name is not enough: a conflicting load may already have been compacted and deleted.
        if self.load_count() != load_id:
            raise FileExistsError(f"another writer has added a load to {self.path}")
        self._publish(staging, LoadRange(load_id, load_id))

    def _publish_merged(self, staging: OwnedFolder, load_range: LoadRange) -> None:
        """Publish a compacted range if its boundaries align with the active ranges.

        A range ending inside an active one would direct readers to loads that may have expired.
        """
        active = self._runs()
        if load_range.first not in {
            first for first, _ in active
        } or load_range.last not in {last for _, last in active}:
            raise FileExistsError(f"another writer has merged loads of {self.path}")
        self._publish(staging, load_range)

    def _publish(self, staging: OwnedFolder, load_range: LoadRange) -> None:
        staging.publish_as(self._folder(load_range))
        _published_ranges[self.path][load_range] = _PublishedState(staging)

    def _typed(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        return rows.selectExpr(
            *(
                f"cast({name} as {dtype}) AS {name}"
                for name, dtype in self.schema.items()
            ),
            *extra_cols,
        )

    def _write_merged(
        self, rows: DataFrame, buckets: int, staging: OwnedFolder
    ) -> None:
        if self.key and buckets > 1:
            bucketed_df = rows.withColumn(
                _BUCKET, F.concat(self._bucket(buckets), F.lit(f"-of-{buckets}"))
            )
            bucketed_df.hint("rebalance", _BUCKET).write.parquet(
                staging.path, "append", partitionBy=_BUCKET
            )
            written = set(list_names(self.spark, staging.path))
            bucketing = buckets, [
                bucket
                for bucket in range(buckets)
                if _format_bucket_name(bucket, buckets) not in written
            ]
        else:
            rows.hint("rebalance").write.parquet(staging.path, "append")
            bucketing = ()
        staging.add_note(
            _LAYOUT,
            json.dumps(
                _CompactedLayout(
                    total_bytes(self.spark, staging.path), *bucketing
                )._asdict()
            ),
        )

    def _runs(self) -> list[LoadRange]:
        """Return the active ranges: the fewest that cover every load exactly once, oldest first."""
        ranges = []
        while True:
            next_load = LoadRange(_count_loads(ranges), _count_loads(ranges))
            longest_range = max(self._merged_from(next_load.first), default=next_load)
            if longest_range != next_load or exists(
                self.spark, self._folder(next_load)
            ):
                ranges.append(longest_range)
            elif not self._goes_on_after(next_load.last):
                return ranges
            elif not exists(
                self.spark, self._folder(next_load)
            ) and not self._merged_from(next_load.first):
                raise FileNotFoundError(
                    f"{self._folder(next_load)} is missing; an empty folder would stand in for it"
                )

    def _goes_on_after(self, load_id: int) -> bool:
        later_folders = (
            self._folder(LoadRange(load_id + 1, load_id + 1)),
            f"{self.path}/merged/{load_id}",
        )
        return any(exists(self.spark, folder) for folder in later_folders)

    def _merged_from(self, first: int) -> list[LoadRange]:
        return [
            LoadRange(first, last)
            for last in self._numbered(f"{self.path}/merged/{first}")
        ]

    def _numbered(self, folder: str, prefix: str = "") -> list[int]:
        names = (
            name.removeprefix(prefix)
            for name in list_names(self.spark, folder)
            if name.startswith(prefix)
        )
        return [int(name) for name in names if name.isdecimal()]

    def _read_runs(
        self, ranges: list[LoadRange], keys: DataFrame | None = None
    ) -> DataFrame:
        read_schema = {**self.schema, LOAD_ID: "bigint"}
        dfs = []
        if load_folders := [self._folder(r) for r in ranges if r.first == r.last]:
            dfs.append(
                self.spark.read.schema(to_ddl(read_schema))
                .option("basePath", self.path)
                .parquet(*load_folders)
            )
        compacted = [r for r in ranges if r.first < r.last]
        if folders := list(
            map(self._folder, compacted)
            if keys is None
            else self._buckets_holding(keys, compacted)
        ):
            dfs.append(
                self.spark.read.schema(to_ddl(read_schema)).parquet(
                    *folders, recursiveFileLookup=True
                )
            )
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else create_literal_table(self.spark, [], read_schema)
        )

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self.key).cast(self.schema[self.key])), F.lit(buckets)
        )

    def _buckets_holding(
        self, keys: DataFrame, compacted: list[LoadRange]
    ) -> Iterator[str]:
        """Yield all unbucketed compacted folders, then the non-empty buckets that any of ``keys`` hashes to."""
        layouts = {
            self._folder(load_range): self._layout(load_range)
            for load_range in compacted
        }
        bucketed = [folder for folder, layout in layouts.items() if layout.buckets > 1]
        yield from (folder for folder in layouts if folder not in bucketed)
        if not bucketed:
            return
        buckets_df = keys.select(
            F.posexplode(
                F.array(*(self._bucket(layouts[folder].buckets) for folder in bucketed))
            )
        )
        for folder_index, bucket in buckets_df.distinct().collect():
            folder, layout = bucketed[folder_index], layouts[bucketed[folder_index]]
            if bucket not in layout.empty_buckets:
                yield f"{folder}/{_format_bucket_name(bucket, layout.buckets)}"

    def _layout(self, load_range: LoadRange) -> _CompactedLayout:
        metadata = read_folder_metadata(self.spark, self._folder(load_range), _LAYOUT)
        return (
            _CompactedLayout(**json.loads(metadata))
            if metadata
            else _CompactedLayout(total_bytes(self.spark, self._folder(load_range)))
        )

    def _bytes(self, load_range: LoadRange) -> int:
        return self._layout(load_range).bytes

    def _folder(self, load_range: LoadRange) -> str:
        first, last = load_range
        return (
            f"{self.path}/{LOAD_ID}={first}"
            if first == last
            else f"{self.path}/merged/{first}/{last}"
        )


def first_to_merge(
    ranges: Sequence[LoadRange],
    sizes: Sequence[int],
    merge_from: int = MERGE_FROM,
    max_load_bytes: float = math.inf,
) -> int | None:
    """Return the index from which to compact all remaining ranges, or ``None`` if compaction is not yet worthwhile.

    A compaction covers at least ``merge_from`` ranges. Its result must be at least twice the size of the largest and
    span at least an eighth more loads than the first. A large history is therefore never rewritten for a few small
    loads, and write amplification, folders per read and entries listed per read all grow only logarithmically, even
    if nothing is ever deleted.

    The exception is a single load larger than ``max_load_bytes``, such as a backfill. Only compaction buckets it, so
    it is compacted once, however small the later loads are. Otherwise each of those loads would scan all its keys.
    """
    for start in range(len(ranges) - merge_from + 1):
        first, last = ranges[start]
        if first == last and sizes[start] > max_load_bytes:
            return start
        if 2 * max(sizes[start:]) <= sum(sizes[start:]) and last - first < 8 * (
            ranges[-1].last - last
        ):
            return start
    return None


def _format_bucket_name(bucket: int, buckets: int) -> str:
    return f"{_BUCKET}={bucket}-of-{buckets}"


def _count_loads(ranges: list[LoadRange]) -> int:
    return ranges[-1].last + 1 if ranges else 0


class KeyedTable:
    """A merge-on-read table with one current row per key, for results that a stream keeps updating.

    An upsert appends only the changed rows. Reads deduplicate by key, keeping the latest row unless ``prefer``
    specifies another sort order. Superseded rows are dropped during compaction.
    """

    def __init__(
        self,
        log: AppendOnlyTable,
        keys: Sequence[str],
        prefer: SortOrder | None = None,
        merge_from: int = MERGE_FROM,
    ):
        self.log = log
        self._keys = keys
        self._prefer = prefer or [F.desc(LOAD_ID)]
        self._merge_from = merge_from

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._best(self.log.read()).drop(LOAD_ID)

    def upsert(self, rows: DataFrame) -> None:
        """Idempotently upsert ``rows``, which must contain at most one row per key."""
        self.log.append(rows)
        self.log.compact(self._best, self._merge_from)

    def _best(self, rows: DataFrame) -> DataFrame:
        return deduplicate(rows, self._keys, self._prefer)


class Warehouse:
    """The review warehouse at a path: the ``banks`` dimension table and the ``reviews`` fact table."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.banks = AppendOnlyTable(spark, f"{path}/banks", BANKS)
        self.reviews = AppendOnlyTable(
            spark, f"{path}/reviews", REVIEW_FACTS, key="review_id"
        )


def open_existing_warehouse(spark: SparkSession, path: str) -> Warehouse:
    """Open the warehouse at ``path``, or raise ``FileNotFoundError`` if either table is missing."""
    warehouse = Warehouse(spark, path)
    for table in (warehouse.banks, warehouse.reviews):
        require_path(spark, table.path)
    return warehouse
