"""Helpers for reading a corpus's ``doc_id`` and ``text`` and adding result columns while preserving the others."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.validation import require_columns

ASCII_WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Positions are relative to a single text, so the key includes a text hash to distinguish rows with the same id.
TEXT_KEY = ["doc_id", "version"]

# Arrow batch size for sessions that process a corpus. Spark's default batch holds tens of megabytes of text, and every
# task keeps several copies of it in off-heap memory, which cannot spill to disk.
BATCH_BYTES = 2 << 20
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}

ResultColumnsFn = Callable[[Column], dict[str, Column]]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace, without normalizing them."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``TEXT_KEY`` and ``text`` from rows with a non-null id. Null text becomes the empty string."""
    require_columns(docs, ("doc_id", "text"), "the corpus")
    docs_with_id = docs.filter(F.isnotnull("doc_id"))
    return docs_with_id.select(
        F.col("doc_id").cast("bigint"),
        F.hash("text").alias("version"),
        text_or_empty().alias("text"),
    )


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Return a column name that does not collide with any column of ``docs``, ignoring case."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_result_columns(
    docs: DataFrame, value: Column, build_columns: ResultColumnsFn
) -> DataFrame:
    """Add or replace the columns returned by ``build_columns(value)``, evaluating ``value`` once per row."""
    temp_col = unique_column_name(docs, "value")
    return (
        docs.withColumn(temp_col, value)
        .withColumns(build_columns(F.col(temp_col)))
        .drop(temp_col)
    )


def join_result_columns(
    docs: DataFrame, findings: DataFrame, build_columns: ResultColumnsFn
) -> DataFrame:
    """Left join ``findings`` on ``TEXT_KEY`` and add or replace the columns returned by ``build_columns(finding)``.

    ``findings`` must have at most one ``finding`` per key. Unmatched rows get a null finding. The table is never
    broadcast: it grows with the corpus, and its position arrays take twenty times more memory than the file size that
    Spark uses as its estimate.
    """
    temp_col = unique_column_name(docs, "found")
    match = F.col(temp_col)
    join_condition = (F.col("doc_id") == match["doc_id"]) & (
        F.hash("text") == match["version"]
    )
    joined = docs.join(
        findings.select(F.struct(*TEXT_KEY, "finding").alias(temp_col)).hint("merge"),
        join_condition,
        "left",
    )
    return joined.withColumns(build_columns(match["finding"])).drop(temp_col)


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is null or not in ``excluded_docs``."""
    excluded_id_col = unique_column_name(docs, "unwanted")
    # Partition rows with a null id by their text hash to avoid skew if the join shuffles.
    is_excluded = (
        F.coalesce("doc_id", F.xxhash64("text")) == F.col(excluded_id_col)
    ) & F.isnotnull("doc_id")
    return docs.join(
        excluded_docs.select(F.col("doc_id").alias(excluded_id_col)),
        is_excluded,
        "left_anti",
    )


def remove_at_positions(values: Column, positions: Column) -> Column:
    """Remove the elements at the zero-based ``positions`` from the non-empty array ``values``, in linear time."""
    remaining_positions = F.array_except(
        F.sequence(F.lit(0), F.size(values) - 1), positions
    )
    return F.transform(remaining_positions, lambda position: F.get(values, position))
