"""Tests for append-only tables: storage and listing overhead, compaction, expiry and rewrites."""

import os
import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starsift.jobs import streams, upkeep
from starsift.plans.reuse import materialize
from starsift.schemas import BANKS, REVIEW_FACTS
from starsift.session import settings
from starsift.sources import loads
from starsift.sources.filesystem import OwnedFolder
from starsift.sources.loads import READER_SECONDS_SETTING, AppendOnlyTable, LoadRange
from starsift.streaming import dashboards
from tests.support import collect_sorted_rows, stored, table

NUMBERS_SCHEMA = {"number": "bigint"}
NO_READER_GRACE_SETTINGS = {READER_SECONDS_SETTING: 0}


@pytest.fixture
def log(spark, tmp_path):
    return AppendOnlyTable(spark, str(tmp_path / "table"), NUMBERS_SCHEMA, key="number")


def load(log, *numbers, merge_from=3):
    for number in numbers:
        log.append(log.spark.range(number, number + 1, numPartitions=1).toDF("number"))
        log.compact(merge_from=merge_from)


def list_leaf_folders(log):
    """Return the relative paths of the table's leaf folders, including empty ones."""
    return {
        os.path.relpath(folder, log.path)
        for folder, subfolders, _ in os.walk(log.path)
        if not subfolders
    }


def collect_numbers(df):
    return [number for (number,) in collect_sorted_rows(df, "number")]


def stop(*arguments):
    raise RuntimeError("stopped")


def test_only_live_folders_remain_after_many_loads(spark, log):
    with settings(spark, NO_READER_GRACE_SETTINGS):
        load(log, *range(100), merge_from=loads.MERGE_FROM)
    assert collect_sorted_rows(log.read()) == [
        (number, number) for number in range(100)
    ]
    live_folders = {
        os.path.relpath(path.removeprefix("file://") + "/..", log.path)
        for path in log.read().inputFiles()
    }
    assert (
        list_leaf_folders(log) == live_folders | {"load_id=99"}
        and len(live_folders) < 2 * loads.MERGE_FROM
    )
    assert collect_numbers(log.read_last_load()) == [99] and collect_numbers(
        log.read(from_load=60)
    ) == list(range(60, 100))


@pytest.mark.parametrize(
    "merged_size", [sum, max], ids=["growing table", "revised table"]
)
def test_compaction_bounds_folder_count_and_listing_size_without_expiry(merged_size):
    ranges, sizes, listing_sizes = [], [], Counter()
    for load_id in range(200_000):
        ranges, sizes = [*ranges, LoadRange(load_id, load_id)], [*sizes, 1]
        if (start := loads.first_to_merge(ranges, sizes)) is not None:
            ranges[start:], sizes[start:] = [LoadRange(ranges[start].first, load_id)], [
                merged_size(sizes[start:])
            ]
            listing_sizes[ranges[-1].first] += 1
        assert (
            len(ranges) < 25
            and sum(listing_sizes[load_range.first] for load_range in ranges) < 250
        )


def test_backfill_is_bucketed_once_and_small_loads_avoid_full_scan_and_listing(
    spark, log, monkeypatch
):
    def append_new_numbers(*numbers):
        batch = table(spark, NUMBERS_SCHEMA, *zip(numbers))
        added_count = log.append_from(
            lambda existing: existing_dfs.append(existing)
            or batch.join(existing, "number", "left_anti"),
            batch,
        )
        log.compact(merge_from=3, bucket_bytes=10_000)
        return added_count

    def spy_on(func):
        return lambda spark, path: visited_paths.append(path) or func(spark, path)

    existing_dfs, visited_paths = [], []
    log.append(spark.range(50_000, numPartitions=2).toDF("number"))
    assert [append_new_numbers(-1), append_new_numbers(-2)] == [
        1,
        1,
    ] and log._runs() == [LoadRange(0, 2)]
    for name in ("list_names", "total_bytes"):
        monkeypatch.setattr(loads, name, spy_on(getattr(loads, name)))
    assert [
        append_new_numbers(-3, 7),
        append_new_numbers(-4, -1),
        append_new_numbers(-5, 49_999),
    ] == [1, 1, 1]
    assert existing_dfs[-1].count() < 10_000 and not any(
        "merged/0/2" in path for path in visited_paths
    )
    assert log._runs() == [LoadRange(0, 2), LoadRange(3, 5)] and collect_numbers(
        log.read()
    ) == list(range(-5, 50_000))


@pytest.mark.parametrize(
    "has_layout", [True, False], ids=["noted layout", "lost layout"]
)
def test_existing_keys_are_found_when_most_buckets_are_empty(spark, log, has_layout):
    load(log, 0, 1)
    log.compact(merge_from=2, bucket_bytes=50)
    if not has_layout:
        Path(log.path, "merged/0/1/_layout.json").unlink()
    batch = spark.range(30).toDF("number")
    assert (
        log.append_from(
            lambda existing: batch.join(existing, "number", "left_anti"), keys=batch
        )
        == 28
    )


def test_missing_load_folder_raises_instead_of_hiding_later_loads(log):
    load(log, 0, 1, 2, merge_from=9)
    shutil.rmtree(f"{log.path}/load_id=1")
    with pytest.raises(FileNotFoundError, match="load_id=1 is missing"):
        log.read()
    os.mkdir(f"{log.path}/load_id=1")
    assert collect_numbers(log.read()) == [0, 2]


def test_missing_compacted_folder_is_not_treated_as_end_of_table(spark, log):
    with settings(spark, NO_READER_GRACE_SETTINGS):
        load(log, 0, 1, 2, 3)
    shutil.rmtree(f"{log.path}/merged/0/2")
    with pytest.raises(FileNotFoundError, match="load_id=0 is missing"):
        load(log, 3)


def test_superseded_files_are_retained_during_reader_grace_period(spark, log):
    load(log, 0, 1)
    snapshot = log.read()
    load(log, 2, 3)
    assert collect_numbers(snapshot) == [0, 1] and log.superseded_folders() == []
    with settings(spark, NO_READER_GRACE_SETTINGS):
        log.expire()
    assert list_leaf_folders(log) == {"merged/0/2", "load_id=3"}


def test_folders_from_previous_run_are_reported_but_not_scanned_or_deleted(
    spark, log, monkeypatch, capsys
):
    load(log, *range(6))
    previous_folders = list_leaf_folders(log)
    listed_paths = []
    list_names = loads.list_names
    del loads._published_ranges[log.path]
    with settings(spark, NO_READER_GRACE_SETTINGS):
        with monkeypatch.context() as patch:
            patch.setattr(
                loads,
                "list_names",
                lambda spark, path: listed_paths.append(path)
                or list_names(spark, path),
            )
            load(log, 6, 7, 8)
        assert previous_folders < list_leaf_folders(
            log
        ) and "load_id=6" not in list_leaf_folders(log)
        assert all(
            Path(path).parent == Path(log.path, "merged") for path in listed_paths
        )
        upkeep.list_superseded_folders(spark, log.path)
    reported_folders = capsys.readouterr().out.split()
    assert {f"{log.path}/load_id={number}" for number in range(6)} < set(
        reported_folders
    )
    for folder in reported_folders:
        shutil.rmtree(folder)
    assert collect_numbers(log.read()) == list(range(9)) and collect_numbers(
        log.read_last_load()
    ) == [8]


def test_orphaned_staging_folder_is_reported_after_grace_period_and_later_load(
    spark, log
):
    def write_staging_folder():
        folder = OwnedFolder(spark, log.path, prefix="_staging")
        table(spark, NUMBERS_SCHEMA, (9,)).write.mode("append").parquet(folder.path)
        return folder.path

    orphaned_path = write_staging_folder()
    with settings(spark, NO_READER_GRACE_SETTINGS):
        assert log.superseded_folders() == []
    load(log, 0)
    in_progress_path = write_staging_folder()
    assert log.superseded_folders() == []
    with settings(spark, NO_READER_GRACE_SETTINGS):
        log.expire()
        assert log.superseded_folders() == [orphaned_path]
    assert (
        os.path.isdir(orphaned_path)
        and os.path.isdir(in_progress_path)
        and collect_numbers(log.read()) == [0]
    )


def test_expire_skips_folder_without_ownership_marker(spark, log):
    load(log, 0, 1, 2)
    next(Path(log.path).glob("load_id=0/_made-as-*")).unlink()
    with settings(spark, NO_READER_GRACE_SETTINGS):
        log.expire()
    assert list_leaf_folders(log) == {"load_id=0", "load_id=2", "merged/0/2"}


def test_crash_during_expiry_loses_no_data(spark, log, monkeypatch):
    def fail_after_partial_delete(folder):
        next(Path(folder._published_as).glob("part-*")).unlink()
        stop()

    with settings(spark, NO_READER_GRACE_SETTINGS):
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="stopped"
        ):
            patch.setattr(OwnedFolder, "withdraw", fail_after_partial_delete)
            load(log, 0, 1, 2)
        assert collect_numbers(log.read()) == [0, 1, 2]
        load(log, 3)
        assert collect_numbers(log.read()) == [
            0,
            1,
            2,
            3,
        ] and log.superseded_folders() == [f"{log.path}/load_id=0"]


def test_stale_writer_is_rejected_even_after_its_load_id_expires(spark, log):
    def build_batch_with_concurrent_loads(existing):
        load(log, 0, 1, 2)
        return table(spark, NUMBERS_SCHEMA, (9,))

    with settings(spark, NO_READER_GRACE_SETTINGS), pytest.raises(FileExistsError):
        log.append_from(build_batch_with_concurrent_loads)
    assert collect_numbers(log.read()) == [0, 1, 2]


def compact_from_load(log, monkeypatch, first_load_id, transform=None):
    def force_start_index_once(ranges, *args):
        monkeypatch.undo()
        return [load_range.first for load_range in ranges].index(first_load_id)

    monkeypatch.setattr(loads, "first_to_merge", force_start_index_once)
    log.compact(transform)


@pytest.mark.parametrize(
    ("later", "first"),
    [((3, 4, 5), 1), ((3,), 0), ((), 0)],
    ids=["in part", "wider", "equal"],
)
def test_compaction_is_discarded_when_overlapping_compaction_commits_first(
    spark, log, monkeypatch, later, first
):
    def run_concurrent_compaction(df):
        snapshot = materialize(df)
        load(log, *later, merge_from=9)
        compact_from_load(log, monkeypatch, first)
        return snapshot

    load(log, 0, 1, 2, merge_from=9)
    with settings(spark, NO_READER_GRACE_SETTINGS):
        compact_from_load(log, monkeypatch, 0, run_concurrent_compaction)
    assert collect_numbers(log.read()) == [0, 1, 2, *later]
    assert {
        name for name in list_leaf_folders(log) if not name.startswith("load_id")
    } == {f"merged/{first}/{2 + len(later)}"}


def test_live_load_covered_by_unused_compaction_is_not_superseded(spark, log):
    load(log, 0, 1, 2)
    load(log, 3, 4, merge_from=9)
    os.makedirs(f"{log.path}/merged/1/3")
    with settings(spark, NO_READER_GRACE_SETTINGS):
        assert log.superseded_folders() == [
            f"{log.path}/load_id={number}" for number in range(3)
        ]


def test_rewrite_shadowed_by_concurrent_compaction_is_rejected(log, monkeypatch):
    def publish_with_concurrent_compaction(self, staging, snapshot):
        monkeypatch.undo()
        self._publish_load(staging, snapshot)
        load(log, 3, merge_from=9)
        compact_from_load(log, monkeypatch, 0)

    load(log, 1, 2)
    monkeypatch.setattr(
        AppendOnlyTable, "_publish_load", publish_with_concurrent_compaction
    )
    with pytest.raises(FileExistsError, match="has merged"):
        log.rewrite(lambda df: df.withColumn("number", -F.col("number")))
    assert collect_numbers(log.read()) == [1, 2, 3]


def test_rewrite_is_atomic_and_allows_later_appends(spark, log, monkeypatch):
    def negate(df):
        return df.withColumn("number", -F.col("number"))

    def negate_with_concurrent_load(df):
        load(log, 3, merge_from=9)
        return negate(df)

    publish = AppendOnlyTable._publish
    log.rewrite(negate)
    load(log, 1, 2)
    with pytest.raises(FileExistsError):
        log.rewrite(negate_with_concurrent_load)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(
            AppendOnlyTable,
            "_publish",
            lambda *args: (publish if args[-1].first else stop)(*args),
        )
        log.rewrite(negate)
    assert collect_numbers(log.read()) == [1, 2, 3]

    log.rewrite(negate, bucket_bytes=300)
    batch = table(spark, NUMBERS_SCHEMA, (-2,), (4,))
    assert (
        log.append_from(
            lambda existing: batch.join(existing, "number", "left_anti"), keys=batch
        )
        == 1
    )
    assert collect_sorted_rows(log.read()) == [(-3, 2), (-2, 1), (-1, 0), (4, 5)]


def test_theme_stream_writes_only_changed_rows_and_new_checkpoint_resets_counts(
    spark, tmp_path
):
    banks = stored(
        table(spark, BANKS, (1, "A", None), (2, "B", None)), tmp_path / "banks"
    )
    output = f"{tmp_path}/out"

    def ingest_batch(run, *reviews):
        rows = (
            (text, bank_id, text, None, date(2024, 1, 1), None, None, "Store")
            for bank_id, text in reviews
        )
        table(spark, REVIEW_FACTS, *rows).write.mode("append").parquet(
            f"{tmp_path}/{run}/landing"
        )
        streams.stream_top_themes(
            spark,
            f"{tmp_path}/{run}/landing",
            f"{tmp_path}/{run}/checkpoint",
            banks,
            output,
        )
        return collect_sorted_rows(
            dashboards.read_current_theme_ranking(spark, output),
            "bank_name",
            "theme",
            "mentions",
        )

    ingest_batch("first", (1, "fee"), (2, "fee"))
    assert ingest_batch("first", (2, "a fee")) == [
        ("A", "Fees & Charges", 1),
        ("B", "Fees & Charges", 2),
    ]
    assert collect_sorted_rows(
        AppendOnlyTable(spark, output, dashboards.THEME_RANKING).read_last_load(),
        "bank_name",
    ) == [("B",)]
    assert ingest_batch("second", (2, "fee")) == [("B", "Fees & Charges", 1)]
