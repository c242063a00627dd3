"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Mapping

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starsift.queries.tables import STANDARD_TABLES
from starsift.schemas import Schema
from starsift.sources.files import create_literal_table, write_table


def get_data_folder(scale: str) -> str:
    """Return the folder containing the standard tables for a scale factor such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def table(spark: SparkSession, schema: Schema, *rows: Mapping | tuple) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Missing dictionary keys become nulls."""
    row_tuples = [
        tuple(map(row.get, schema)) if isinstance(row, Mapping) else row for row in rows
    ]
    return create_literal_table(spark, row_tuples, schema)


def texts(
    spark: SparkSession, *values: str | None, column: str = "clean_text"
) -> DataFrame:
    """Create a reviews DataFrame with only a text column and a zero-based ``ingest_seq``."""
    return table(spark, {"ingest_seq": "bigint", column: "string"}, *enumerate(values))


def stored(df: DataFrame, path: os.PathLike) -> str:
    """Write the DataFrame and return its path."""
    write_table(df, str(path))
    return str(path)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in df.select(*columns or ["*"]).collect()), key=_sort_key
    )


def collect_in_ingest_order(df: DataFrame, column: str) -> list:
    """Collect one column's values, ordered by ``ingest_seq``."""
    return [value for _, value in collect_sorted_rows(df, "ingest_seq", column)]


def get_shuffle_row_counts(collected_df: DataFrame) -> list[int]:
    """Return each shuffle's row count, ascending. The DataFrame must have been collected with AQE disabled."""
    stack = [collected_df._jdf.queryExecution().executedPlan()]
    counts = []
    while stack:
        node = stack.pop()
        stack.extend(node.children().apply(i) for i in range(node.children().size()))
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return sorted(counts)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the standard tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in STANDARD_TABLES:
            path = f"{folder}/{name}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> pa.Table:
    """Assert that the result matches the query's schema and rows, ignoring row order. Return it as an Arrow table."""
    actual = result.toArrow()
    expected = run_sql(folder, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
    return actual


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that both lists contain the same rows in any order, with a float tolerance of about 1e-9."""
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=False
    ):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _get_column_types(result: pa.Table) -> list[tuple[str, str]]:
    type_names = (
        f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)
        for dtype in result.schema.types
    )
    return list(zip(result.column_names, type_names, strict=True))


def _to_tuples(result: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in result.columns), strict=True))


def _sort_key(row: tuple) -> list:
    non_float_values = [value for value in row if not isinstance(value, float)]
    float_keys = [
        math.inf if math.isnan(value) else round(value, 6)
        for value in row
        if isinstance(value, float)
    ]
    non_float_keys = [
        (0, value, "") if isinstance(value, int) else (1, 0, str(value))
        for value in non_float_values
    ]
    return [non_float_keys, [value is None for value in row], float_keys]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1.1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
