"""Line-level deduplication to remove boilerplate shared across documents, such as menus, signatures and cookie notices."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import let
from starsift.llm.documents import (
    TEXT_KEY,
    ASCII_WHITESPACE,
    select_keyed_texts,
    text_or_empty,
    join_result_columns,
    remove_at_positions,
)
from starsift.plans.joins import join_skewed
from starsift.plans.reuse import materialize, materialize_steps


def drop_frequent_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Rewrite ``text`` without its frequent lines, and add ``n_lines``, counted beforehand, and ``n_dropped``.

    Texts are split at line feeds. Lines are compared without outer ASCII white space and with A-Z in lower case. A
    line of at least ``min_length`` characters that at least ``min_documents`` documents hold stays only in the one
    with the largest ``doc_id``, there as often as it occurs. Kept lines are unchanged.

    A null or empty text is one empty line and stays as it is; a text that loses all lines becomes empty. Repeated
    rows count as one document and are rewritten alike. Rows without an id neither count nor change.
    """
    positions_to_drop = materialize_steps(
        docs.sparkSession,
        lambda: _find_positions_to_drop(docs, min_documents, min_length),
    )

    def build_result_columns(positions: Column) -> dict[str, Column]:
        lines = F.split(text_or_empty(), "\n")
        cleaned_text = let(
            lines,
            lambda bound_lines: F.array_join(
                remove_at_positions(bound_lines, positions), "\n"
            ),
        )
        return {
            "text": F.when(F.isnull(positions), F.col("text")).otherwise(cleaned_text),
            "n_lines": F.size(lines).cast("bigint"),
            "n_dropped": F.coalesce(F.array_size(positions), F.lit(0)).cast("bigint"),
        }

    return join_result_columns(docs, positions_to_drop, build_result_columns)


def _find_positions_to_drop(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the line positions to drop from each document.

    Only hashes and positions are aggregated and joined here, so the texts are shuffled just once, to join the result.
    """
    lines = materialize(_hash_lines(docs, min_length))
    # Two-stage aggregation avoids skew: even a line found in a third of all documents is spread across all tasks.
    counts_per_doc = lines.groupBy("line_hash", "doc_id").count()
    line_counts = counts_per_doc.groupBy("line_hash").agg(
        F.count("*").alias("documents"),
        F.sum("count").alias("count"),
        F.max("doc_id").alias("keeper"),
    )
    frequent_lines = materialize(
        line_counts.filter(F.col("documents") >= min_documents)
    )
    canonical_docs = frequent_lines.select("line_hash", "keeper")
    matched = join_skewed(
        lines,
        canonical_docs,
        ["line_hash"],
        "inner",
        salt_by=["doc_id", "position"],
        counts=frequent_lines,
    )
    return (
        matched.filter("doc_id != keeper")
        .groupBy(*TEXT_KEY)
        .agg(F.collect_set("position").alias("finding"))
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    lines = select_keyed_texts(docs).select(
        *TEXT_KEY, F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    trimmed_line = F.btrim("line", F.lit(ASCII_WHITESPACE))
    dedup_key = F.translate(
        trimmed_line, string.ascii_uppercase, string.ascii_lowercase
    )
    # A 128-bit hash makes collisions negligible, even with a trillion distinct lines.
    line_hash = F.unhex(F.substring(F.sha2(dedup_key, 256), 1, 32))
    return lines.filter(F.length(trimmed_line) >= min_length).select(
        *TEXT_KEY, "position", line_hash.alias("line_hash")
    )
