"""Read and write stage tables as Parquet or CSV with a header row, and reports as JSON or text.

Paths ending in ``.csv`` are treated as CSV, and all others as Parquet. Prefer Parquet between stages: CSV cannot
distinguish an empty string from null, and reading a large CSV file in parallel requires an extra pass.
"""

import json
import math
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.functions.arrays import empty_string_array
from starsift.functions.numbers import nan_to_null
from starsift.plans.ranking import with_row_number
from starsift.plans.reuse import materialize_steps
from starsift.schemas import Schema, to_ddl, quoted
from starsift.sources import csv_files, filesystem
from starsift.sources.csv_files import LF, column_name
from starsift.validation import require_columns

LIST_SEPARATOR = ", "

_LIST_TYPE = "array<string>"

# Types that are read as strings and parsed here. Spark's parser would round malformed numbers or regroup their digits.
_CSV_CELL_TYPES = {
    _LIST_TYPE: "string",
    "int": "string",
    "bigint": "string",
    "double": "string",
}
# Some tools write integers as "3.0" when a column contains nulls.
_INTEGER_PATTERN = r"\A *([+-]?[0-9]+)(?:\.0*)? *\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_NON_FINITE_PATTERN = r"(?i)\A *+(?:nan|[+-]?inf(?:inity)?) *+\z"


def is_csv(path: str) -> bool:
    """Return whether the path has a CSV extension. It may refer to a file or a folder of files."""
    return path.rstrip("/").lower().endswith((".csv", ".csv.gz"))


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` unless the path exists."""
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the path contains the ``_SUCCESS`` marker of a completed write."""
    return filesystem.exists(spark, f"{path}/_SUCCESS")


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from a plan literal, so the optimizer knows its size and no Python worker is needed."""
    records_json = json.dumps(
        [dict(zip(schema, row, strict=True)) for row in rows], default=str
    )
    parsed_records = F.from_json(
        F.lit(records_json), f"array<struct<{to_ddl(schema)}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed_records))


def read_table(
    spark: SparkSession,
    path: str,
    schema: Schema,
    required: Iterable[str] = (),
    position: str | None = None,
    as_csv: bool = False,
) -> DataFrame:
    """Read a Parquet or CSV table, based on its extension or ``as_csv``, and validate the ``required`` columns.

    Headers may be in any order and case. Columns in ``schema`` are cast to their declared type; others pass through.
    If the column named by ``position`` is missing, it is added as a row number in file order.
    """
    require_path(spark, path)
    required = [name for name in required if name != position]
    if not as_csv and not is_csv(path):
        raw_df = spark.read.parquet(path)
    elif csv_files.can_scan_whole_files(spark, path):
        raw_df = csv_files.scan_whole_files(
            spark, path, partial(_resolve_cell_types, schema)
        )
    else:
        return materialize_steps(
            spark, lambda: _read_in_splits(spark, path, schema, required, position)
        )
    typed_df = _conform_to_schema(raw_df, schema)
    require_columns(typed_df, required, path)
    if position is None or position in typed_df.columns:
        return typed_df
    sort_key = F.struct(
        csv_files.decode_file_path(),
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return with_row_number(
        _conform_to_schema(raw_df.withColumn("_place", sort_key), schema),
        ["_place"],
        position,
    ).drop("_place")


def _read_in_splits(
    spark: SparkSession,
    path: str,
    schema: Schema,
    required: Iterable[str],
    position: str | None,
) -> DataFrame:
    records_df = csv_files.scan_in_splits(
        spark, path, partial(_resolve_cell_types, schema)
    )
    typed_df = _conform_to_schema(records_df.select("cells.*"), schema)
    require_columns(typed_df, required, path)
    if position is None or position in typed_df.columns:
        return typed_df
    return _conform_to_schema(
        records_df.select("cells.*", F.col("record_no").alias(position)), schema
    )


def _resolve_cell_types(schema: Schema, headers: Sequence[str]) -> Schema:
    declared_types = (schema.get(column_name(header), "string") for header in headers)
    return {
        header: _CSV_CELL_TYPES.get(data_type, data_type)
        for header, data_type in zip(headers, declared_types, strict=True)
    }


def _conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    return df.select(
        *(
            _cast_to_declared_type(header, source_type, schema)
            for header, source_type in df.dtypes
        )
    )


def _cast_to_declared_type(
    header: str, source_type: str, schema: Schema
) -> Column | str:
    name = column_name(header)
    source_col = F.col(quoted(header))
    declared_type = schema.get(name, source_type)
    if declared_type == source_type:
        return quoted(header) if name == header else source_col.alias(name)
    if declared_type == _LIST_TYPE:
        return F.coalesce(
            F.split(source_col, LIST_SEPARATOR), empty_string_array()
        ).alias(name)
    if source_type != "string" or declared_type not in _CSV_CELL_TYPES:
        return source_col.cast(declared_type).alias(name)
    if declared_type == "double":
        cast_value = source_col.try_cast(declared_type)
        type_label = "decimal"
        parsed_number = F.when(
            source_col.rlike(_DECIMAL_PATTERN) & (F.abs(cast_value) < math.inf)
            | source_col.rlike(_NON_FINITE_PATTERN),
            cast_value,
        )
    else:
        parsed_number = F.regexp_extract(source_col, _INTEGER_PATTERN, 1).try_cast(
            declared_type
        )
        type_label = "whole"
    parse_error = F.raise_error(
        F.concat(F.lit(f"{name} is not a {type_label} number: "), source_col)
    )
    return F.when(
        F.isnotnull(source_col), F.coalesce(parsed_number, parse_error)
    ).alias(name)


def write_table(df: DataFrame, path: str) -> None:
    """Overwrite a Parquet or CSV output."""
    if is_csv(path):
        write_csv(df, path)
    else:
        _create_safe_overwrite_writer(df, path).parquet(path)


def write_and_reopen(df: DataFrame, path: str) -> DataFrame:
    """Overwrite an output and read it back, so that downstream steps do not recompute ``df``."""
    write_table(df, path)
    spark, schema = df.sparkSession, dict(df.dtypes)
    if is_csv(path):
        return _conform_to_schema(
            csv_files.scan_whole_files(
                spark, path, partial(_resolve_cell_types, schema)
            ),
            schema,
        )
    return spark.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a folder of UTF-8 CSV files with headers. Arrays are joined by ``", "`` and NaN is written as null."""

    def to_csv_column(name: str, data_type: str) -> Column | str:
        if data_type.startswith("array"):
            return F.array_join(quoted(name), LIST_SEPARATOR).alias(name)
        return (
            nan_to_null(quoted(name)).alias(name)
            if data_type in ("double", "float")
            else quoted(name)
        )

    output_df = df.select(
        *(to_csv_column(name, data_type) for name, data_type in df.dtypes)
    )
    _create_safe_overwrite_writer(output_df, path).options(
        **csv_files.CSV_OPTIONS, header="true", lineSep=LF
    ).csv(path)


def write_json_report(report_df: DataFrame, path: str) -> None:
    """Overwrite a folder with one JSON document, built from a DataFrame with a single nested row."""
    _create_safe_overwrite_writer(report_df.coalesce(1), path).json(
        path, ignoreNullFields=False
    )


def read_json_report(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a compact or pretty-printed JSON report as a single nested row."""
    require_path(spark, path)
    return spark.read.json(path, schema, multiLine=True, mode="FAILFAST")


def write_text(spark: SparkSession, lines: Sequence[str], path: str) -> None:
    """Overwrite a folder with one short text file."""
    _create_safe_overwrite_writer(
        spark.range(1, numPartitions=1).select(F.lit("\n".join(lines))), path
    ).text(path)


def _create_safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that only overwrites previous Spark output, so that a mistyped path cannot destroy data."""
    spark = df.sparkSession
    if not filesystem.exists(spark, path):
        return df.write
    spark_file_count = filesystem.count_glob_matches(
        spark, f"{path}/{{part-*,_SUCCESS,_temporary,.*.crc}}"
    )
    if (
        filesystem.is_file(spark, path)
        or filesystem.count_glob_matches(spark, f"{path}/*") > spark_file_count
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier output and is not overwritten"
        )
    if filesystem.reads_from_folder(df, path):
        raise FileExistsError(f"{path} is also an input and is not overwritten")
    return df.write.mode("overwrite")
