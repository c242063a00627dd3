"""Helpers for building small test corpora. All text here is synthetic."""

import os
import random
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.plans.joins import HOT_KEY_ROWS_SETTING
from starsift.plans.sizing import BROADCAST_BYTES_SETTING
from starsift.schemas import quoted
from tests.support import get_data_folder

# Force the query plans of a large cluster: no broadcast joins, no partition coalescing, and a low hot-key threshold.
LARGE_INPUT_SETTINGS = {
    BROADCAST_BYTES_SETTING: 0,
    HOT_KEY_ROWS_SETTING: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 4,
}

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = [
    "value",
    "_value",
    "Found",
    "finding",
    "version",
    "row",
    "number",
    "count",
    "unwanted",
    "_salt",
    "a.b",
]


def corpus(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )


def with_conflicting_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and the given output columns, all filled with a placeholder value."""
    return docs.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, *output_columns]}
    )


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    """Assert that column names are unique and the values in ``CONFLICTING_COLUMNS`` are unchanged."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert {
        tuple(row)
        for row in result_df.select(*map(quoted, CONFLICTING_COLUMNS)).collect()
    } == {("mine",) * len(CONFLICTING_COLUMNS)}


def generate_words(seed: int, num_words: int, vocab_size: int = 50_000) -> list[str]:
    """Generate random words that contain only letters."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "bakomidenu")
    return [
        str(rng.randrange(vocab_size)).translate(digits_to_letters)
        for _ in range(num_words)
    ]


@cache
def stored_rows(scale: str, name: str) -> list[dict]:
    """Read all rows of a standard table at the given scale."""
    return pq.read_table(
        os.path.join(get_data_folder(scale), f"{name}.parquet")
    ).to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
