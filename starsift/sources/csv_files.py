"""Read multiline CSV files with a header row, regardless of individual file size.

Spark's reader assigns each multiline file to one task, because a task starting mid-file cannot tell whether it is
inside a quoted value. That works well for a folder of many files. For a large file, or any line ending other than LF,
each task instead parses its split speculatively for both initial quote states. One summary row per split is then used
to resolve the actual state and the number of preceding records. Only multiline records are shuffled, for reassembly,
and all records are numbered without a sort.
"""

import csv
import io
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starsift.functions.arrays import collect_in_order
from starsift.plans.joins import join_lookup
from starsift.plans.reuse import materialize, with_pushdown_barrier
from starsift.plans.tasks import register_pickle_by_value
from starsift.schemas import Schema, to_ddl
from starsift.sources.filesystem import read_first_bytes
from starsift.validation import InvalidInputError

register_pickle_by_value(__name__)

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

LF, CR = "\n", "\r"

CellTypeResolver = Callable[[Sequence[str]], Schema]

# Spark would not split a smaller file either.
_MIN_SPLIT_BYTES = 4 << 20
_MAX_HEADER_BYTES = 100_000
_MAX_PROBED_FILES = 32
_QUOTED_TEXT = '(?:[^"]++|"")*+'
# A quote opens a quoted value only at the start of a field; anywhere else it is a literal character.
_ENDS_INSIDE_QUOTES = rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'
_CR_BETWEEN_RECORDS = r'(?s)\A(?:[^"\r]++|"[^"]*+")*+\r++.'
_INITIAL_QUOTE_STATES = ("if_closed", "if_open")
_PARSE_STATE_TYPE = "struct<starts_open: boolean, ends_open: boolean, records: bigint>"


def column_name(header: str) -> str:
    """Normalize a header to a column name: strip the byte order mark and surrounding whitespace, then lowercase it."""
    return header.lstrip("\ufeff").strip().lower()


def can_scan_whole_files(spark: SparkSession, path: str) -> bool:
    """Return whether all files use LF line endings and each is small enough for a single task.

    With other line endings, Spark's reader would alter the line breaks inside values.
    """
    file_count, max_file_bytes, total_bytes = (
        _list_files(spark, path)
        .selectExpr("count(*)", "max(length)", "sum(length)")
        .first()
    )
    bytes_per_task = max(
        (total_bytes or 0) / spark.sparkContext.defaultParallelism, _MIN_SPLIT_BYTES
    )
    if file_count and max_file_bytes > min(bytes_per_task, _get_max_split_bytes(spark)):
        return False
    lines_df = (
        _read_lf_delimited_lines(spark, path)
        .filter("start = 0")
        .withColumn("has_return", F.col("line").contains(CR))
    )
    first_lines_df = lines_df.groupBy("file").agg(
        F.min_by("has_return", "place").alias("has_return")
    )
    (has_cr,) = (
        (lines_df.limit(1) if file_count == 1 else first_lines_df)
        .agg(F.bool_or("has_return"))
        .first()
    )
    if has_cr is None:
        raise InvalidInputError(f"{path} is empty")
    return not has_cr


def scan_whole_files(
    spark: SparkSession, path: str, resolve_types: CellTypeResolver
) -> DataFrame:
    """Read each file in a single task. ``resolve_types`` maps headers to types; they are never inferred from data."""
    # Set lineSep explicitly: with auto-detection, the parser also rewrites carriage returns inside values.
    options = {**CSV_OPTIONS, "lineSep": LF, "header": "true", "multiLine": "true"}
    cell_schema = resolve_types(spark.read.options(**options).csv(path).columns)
    file_schema = dict(cell_schema)
    # An exported row index has an empty header. Spark names it _c0, which then fails its own header validation.
    if (
        "_c0" in cell_schema
        and spark.read.options(**options).csv(path, header=False).first()[0] is None
    ):
        file_schema = {"": file_schema.pop("_c0"), **file_schema}
    return (
        spark.read.options(**options, mode="FAILFAST", enforceSchema="false")
        .csv(path, to_ddl(file_schema))
        .toDF(*cell_schema)
    )


def scan_in_splits(
    spark: SparkSession, path: str, resolve_types: CellTypeResolver
) -> DataFrame:
    """Read files in parallel splits, returning each record's ``cells`` and 1-based ``record_no`` in file order.

    Files are ordered by name. Any line may end in LF or CRLF. A lone CR terminates a line only if the file's header
    also ends in one; such files are split on CR instead of LF.
    """
    cr_files = set(_find_large_cr_delimited_files(spark, path))
    lines_df, end_states = _track_split_states(
        _read_lf_delimited_lines(spark, path, skipped=cr_files)
    )
    cr_files |= {state.file for state in end_states if state.has_returns}
    if cr_files:
        cr_lines_df, cr_end_states = _track_split_states(
            _read_cr_delimited_lines(spark, path, cr_files)
        )
        lines_df = lines_df.filter(~F.col("file").isin(*cr_files)).unionByName(
            cr_lines_df
        )
        end_states = [
            state for state in end_states if state.file not in cr_files
        ] + cr_end_states
    start_states = list(
        _resolve_split_start_states(sorted(end_states, key=itemgetter("name", "start")))
    )
    if not start_states:
        raise InvalidInputError(f"{path} is empty")
    start_states_df = spark.createDataFrame(pa.Table.from_pylist(start_states)).drop(
        "start"
    )
    resolved_lines_df = join_lookup(
        lines_df, start_states_df, ["split"], "inner", salt_by=["place"]
    )

    max_header_split_offset = max(
        state["start"] for state in start_states if state["in_file"] <= state["is_open"]
    )
    headers_df = _assemble_records(
        resolved_lines_df.filter(F.col("start") <= max_header_split_offset)
    ).filter("is_header")
    cell_schema = resolve_types(
        _parse_common_header(
            headers_df.select(F.left("record", F.lit(_MAX_HEADER_BYTES))).distinct(),
            path,
        )
    )
    parsed_cells = F.from_csv(
        "record",
        to_ddl(cell_schema),
        {**CSV_OPTIONS, "lineSep": LF, "mode": "FAILFAST"},
    )
    return with_pushdown_barrier(
        _assemble_records(resolved_lines_df).filter("NOT is_header"),
        "cells",
        parsed_cells,
    ).select("record_no", "cells")


def decode_file_path(url_col: str = "_metadata.file_path") -> Column:
    """URL-decode the path of a row's source file so that it matches the path on disk."""
    return F.expr(f"url_decode(replace({url_col}, '+', '%2B'))")


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("_metadata.file_path", "length")
    )


def _get_max_split_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def _find_large_cr_delimited_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield large files whose header ends in a lone CR, which an LF-delimited scan would load as one huge line.

    Files are probed largest first, stopping once ``_MAX_PROBED_FILES`` of them have had a different line ending.
    The scan itself detects any remaining CR-delimited files.
    """
    large_files_df = _list_files(spark, path).filter(
        F.col("length") > min(_MIN_SPLIT_BYTES, _get_max_split_bytes(spark))
    )
    non_cr_count = 0
    for url, _ in sorted(
        large_files_df.collect(), key=itemgetter("length"), reverse=True
    ):
        first_line = (
            read_first_bytes(spark, url, _MAX_HEADER_BYTES)
            .decode(errors="replace")
            .partition(LF)[0]
        )
        if re.match(_CR_BETWEEN_RECORDS, first_line):
            yield url
        elif (non_cr_count := non_cr_count + 1) == _MAX_PROBED_FILES:
            return


def _read_lf_delimited_lines(
    spark: SparkSession, path: str, skipped: Iterable[str] = ()
) -> DataFrame:
    text_df = spark.read.text(path, lineSep=LF).filter(
        ~F.col("_metadata.file_path").isin(*skipped)
    )
    return _select_lines_with_position(text_df, F.col("value"), F.lit(LF))


def _read_cr_delimited_lines(
    spark: SparkSession, path: str, urls: Iterable[str]
) -> DataFrame:
    text_df = spark.read.text(path, lineSep=CR).filter(
        F.col("_metadata.file_path").isin(*urls)
    )
    line_arrays_df = text_df.select("_metadata", F.split("value", LF).alias("lines"))
    lines_df = line_arrays_df.select(
        "_metadata", F.size("lines").alias("count"), F.posexplode("lines")
    )
    return _select_lines_with_position(
        lines_df, F.col("col"), F.when(F.expr("pos + 1 = count"), CR).otherwise(LF)
    )


def _select_lines_with_position(
    df: DataFrame, line: Column, line_ending: Column
) -> DataFrame:
    return df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"),
        line.alias("line"),
        line_ending.alias("ending"),
    )


def _is_blank_line() -> Column:
    return F.col("line").rlike(r"\A\r*+\z")


def _track_split_states(lines_df: DataFrame) -> tuple[DataFrame, list[Row]]:
    """Return the lines with their parse state, and each split's end state as one row, regardless of split size.

    The lines are materialized because Spark may choose different split boundaries when it rereads a file.
    """
    line = F.col("line")
    has_cr_delimiter = (
        F.expr("start = 0") & line.contains(CR) & line.rlike(_CR_BETWEEN_RECORDS)
    )
    materialized_df = materialize(
        _with_parse_state(lines_df.withColumn("has_returns", has_cr_delimiter))
    )
    end_state_aggs = (
        F.max_by(f"{initial_state}.{field}", "place").alias(f"{field}_{initial_state}")
        for initial_state in _INITIAL_QUOTE_STATES
        for field in ("ends_open", "records")
    )
    end_states_df = materialized_df.groupBy("file", "start", "split").agg(
        F.min_by("has_returns", "place").alias("has_returns"), *end_state_aggs
    )
    return (
        materialized_df,
        end_states_df.withColumn("name", decode_file_path("file")).collect(),
    )


def _with_parse_state(lines_df: DataFrame) -> DataFrame:
    """Add each line's parse state for both initial quote states of its split, as ``if_closed`` and ``if_open``.

    The line text is never sent to Python workers.
    """

    @F.arrow_udf(to_ddl(dict.fromkeys(_INITIAL_QUOTE_STATES, _PARSE_STATE_TYPE)))
    def track_parse_state(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_split_id = last_states = None
        for batch in batches:
            split_ids, *flags = (
                column.to_numpy(zero_copy_only=False) for column in batch
            )
            for start, stop in pairwise(
                [
                    0,
                    *np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1,
                    len(split_ids),
                ]
            ):
                if split_ids[start] != current_split_id:
                    current_split_id, last_states = split_ids[start], [
                        (False, 0),
                        (True, 0),
                    ]
                state_arrays = [
                    _compute_parse_state(*(flag[start:stop] for flag in flags), *state)
                    for state in last_states
                ]
                last_states = [
                    itemgetter("ends_open", "records")(states[-1].as_py())
                    for states in state_arrays
                ]
                yield pa.StructArray.from_arrays(state_arrays, _INITIAL_QUOTE_STATES)

    line = F.col("line")
    opens_quote = line.contains('"') & line.rlike(_ENDS_INSIDE_QUOTES)
    stays_open = ~line.contains('"') | F.concat(F.lit('"'), line).rlike(
        _ENDS_INSIDE_QUOTES
    )
    keyed_df = lines_df.withColumn("split", F.xxhash64("file", "start"))
    parse_states = track_parse_state.asNondeterministic()(
        "split", opens_quote, stays_open, _is_blank_line()
    )
    return keyed_df.withColumn("progress", parse_states).select(
        *keyed_df.columns, "progress.*"
    )


def _compute_parse_state(
    opens_quote: np.ndarray,
    stays_open: np.ndarray,
    is_blank: np.ndarray,
    was_open: bool,
    prior_record_count: int,
) -> pa.Array:
    """Compute whether each line starts and ends inside quotes, and the running count of records started.

    Each line either preserves the quote state, toggles it, or resets it to a fixed value. The current state is
    therefore the value at the last reset, XORed with the parity of the toggles since then.
    """
    toggle_parity = np.logical_xor.accumulate(opens_quote & ~stays_open)
    last_reset_index = np.maximum.accumulate(
        np.where(opens_quote == stays_open, np.arange(len(opens_quote)), -1)
    )
    ends_open = (
        np.where(
            last_reset_index < 0,
            was_open,
            (opens_quote ^ toggle_parity)[last_reset_index],
        )
        ^ toggle_parity
    )
    starts_open = np.append(was_open, ends_open[:-1])
    record_counts = prior_record_count + np.cumsum(~starts_open & ~is_blank)
    return pa.StructArray.from_arrays(
        [starts_open, ends_open, record_counts], ["starts_open", "ends_open", "records"]
    )


def _resolve_split_start_states(sorted_end_states: list[Row]) -> Iterator[dict]:
    """Yield each split's initial quote state (``is_open``) and record offsets (``in_file``, ``earlier_files``)."""
    global_record_offset = 0
    for file_path, file_end_states in groupby(sorted_end_states, itemgetter("name")):
        is_open, file_record_count = False, 0
        for end_state in file_end_states:
            start_state = {
                "is_open": is_open,
                "in_file": file_record_count,
                "earlier_files": global_record_offset,
            }
            yield {"split": end_state.split, "start": end_state.start, **start_state}
            quote_state = _INITIAL_QUOTE_STATES[is_open]
            is_open = end_state[f"ends_open_{quote_state}"]
            file_record_count = file_record_count + end_state[f"records_{quote_state}"]
        if is_open:
            raise InvalidInputError(f"{file_path} ends inside a quoted value")
        global_record_offset += max(file_record_count - 1, 0)


def _assemble_records(resolved_lines_df: DataFrame) -> DataFrame:
    """Reassemble lines into records without trailing line endings. ``record_no`` is valid unless ``is_header``."""
    numbered_df = resolved_lines_df.selectExpr(
        "*", "if(is_open, if_open, if_closed) AS progress"
    ).selectExpr(
        "earlier_files + in_file + progress.records - 1 AS record_no",
        "in_file + progress.records = 1 AS is_header",
        "progress.starts_open OR progress.ends_open AS is_part",
        "start",
        "place",
        "line",
        "ending",
    )
    single_line_df = numbered_df.filter(~F.col("is_part") & ~_is_blank_line()).select(
        "record_no", "is_header", "line"
    )
    multiline_groups = numbered_df.filter("is_part").groupBy("record_no", "is_header")
    records_df = single_line_df.union(
        multiline_groups.agg(
            F.array_join(
                collect_in_order(F.concat("line", "ending"), "start", "place"), ""
            )
        )
    )
    return records_df.select(
        "record_no", "is_header", F.rtrim("line", F.lit(CR + LF)).alias("record")
    )


def _parse_common_header(distinct_headers_df: DataFrame, path: str) -> list[str]:
    """Parse the header that all files must share. As in Spark's reader, empty or duplicate names get an index."""
    try:
        header_rows = sorted(
            next(csv.reader(io.StringIO(record)))
            for (record,) in distinct_headers_df.collect()
        )
    except csv.Error as error:
        raise InvalidInputError(f"{path} has a malformed header line") from error
    if len({tuple(map(column_name, headers)) for headers in header_rows}) != 1:
        raise InvalidInputError(
            f"the files of {path} have different headers"
            if header_rows
            else f"{path} is empty"
        )
    lowercase_headers = [header.lower() for header in header_rows[0]]
    return [
        (
            header
            if header and lowercase_headers.count(header.lower()) == 1
            else f"{header or '_c'}{index}"
        )
        for index, header in enumerate(header_rows[0])
    ]
