"""Exact substring deduplication across documents, using a compacted word-level De Bruijn graph.

Each k-mer (``window`` consecutive words) is an edge from its (k-1)-word prefix to its (k-1)-word suffix, so a passage
shared by multiple documents is a path of repeated edges. Joins compact each nonbranching path to its endpoints, and
their positions in the first occurrence give the path's length. Each later occurrence is verified against the words
of the first before anything is removed.

Shuffling one edge per word would move many times the size of the corpus. Instead, as in genome assemblers (Chikhi,
Limasset and Medvedev, "Compacting de Bruijn graphs from sequencing data quickly and in low memory", 2016),
consecutive k-mers with the same minimizer are shuffled as one *run* (a super-k-mer). Equal k-mers have equal
minimizers, so a run whose minimizer occurs in no other document has no repeated edge, and identical runs already form
a nonbranching path. Only when different runs share a minimizer is the first copy of each split into individual k-mers.
None of these optimizations introduces false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.arrays import let
from starsift.llm.batches import (
    TokenizedBatch,
    to_utf8_bytes,
    chain_hashes,
    iter_chunks,
    concat_ranges,
    rolling_reduce,
    window_starts,
)
from starsift.llm.documents import (
    TEXT_KEY,
    WORD_PATTERN,
    select_keyed_texts,
    join_result_columns,
    remove_at_positions,
    split_words,
)
from starsift.plans.joins import join_skewed
from starsift.plans.reuse import materialize, materialize_steps
from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# An edge represents ``kmers`` consecutive k-mers, a count capped so that its two nodes together cover all their words.
_EDGE_KEY = ["from_node", "to_node", "kmers"]
_OCCURRENCE_KEY = [*TEXT_KEY, "start"]
_RUN_SCHEMA = "doc_id bigint, version int, start int, kmers int"


def remove_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from ``text`` and add the removed word count as ``n_removed``.

    Each word is removed with its trailing whitespace; all other whitespace is preserved. Null, empty and short texts,
    and rows with a null id, are unchanged. A fully duplicated text keeps only its leading whitespace.
    """
    spans = find_repeated_spans(docs, window)
    preceding_spans = (
        Window.partitionBy(*TEXT_KEY)
        .orderBy("start", "n_words")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    end = F.col("start") + F.col("n_words")
    disjoint_spans = spans.select(
        *TEXT_KEY,
        F.greatest("start", F.max(end).over(preceding_spans)).alias("low"),
        end.alias("high"),
    )
    removed_positions = F.expr(
        "flatten(collect_list(sequence(low, high - 1))) AS finding"
    )

    def build_result_columns(positions: Column) -> dict[str, Column]:
        leading_whitespace = F.regexp_extract("text", r"\A[\x20\x09-\x0D]*", 0)
        words_with_whitespace = F.regexp_extract_all(
            "text", F.lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), 0
        )
        deduped_text = F.concat(
            leading_whitespace,
            let(
                words_with_whitespace,
                lambda words: F.array_join(remove_at_positions(words, positions), ""),
            ),
        )
        return {
            "text": F.when(F.isnull(positions), F.col("text")).otherwise(deduped_text),
            "n_removed": F.coalesce(F.array_size(positions), F.lit(0)).cast("bigint"),
        }

    return join_result_columns(
        docs,
        disjoint_spans.filter("low < high").groupBy(*TEXT_KEY).agg(removed_positions),
        build_result_columns,
    )


def find_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Find spans of at least ``window`` words that also occur in a document with a smaller ``doc_id``.

    Words are delimited by ASCII whitespace and compared exactly. A span covers ``n_words`` words from the 0-based
    offset ``start`` and matches the words at ``source_start`` in ``source_doc_id``. Spans may overlap; their union is
    exactly the windows that occur in an earlier document. Repeats within a document or between rows with the same id
    are ignored; ``version`` distinguishes the texts of such rows.
    """
    if window < 2:
        raise ValueError(f"a window needs at least 2 words, got {window}")
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)

    def compute_spans() -> DataFrame:
        runs = materialize_steps(spark, lambda: _find_shared_runs(texts, window))
        candidates = materialize(texts.dropDuplicates(TEXT_KEY).join(runs, TEXT_KEY))
        occurrences = materialize(_find_edge_occurrences(candidates, window))
        paths = materialize_steps(
            spark,
            lambda: _compact_paths(
                materialize(_find_repeated_edges(occurrences)), window
            ),
        )
        return _verify_occurrences(
            _join_occurrences(occurrences, paths, _EDGE_KEY), candidates
        )

    return materialize_steps(spark, compute_spans)


def _join_occurrences(
    occurrences: DataFrame, key_counts: DataFrame, join_key: list[str]
) -> DataFrame:
    """Join occurrences to a materialized table, using its ``count`` of occurrences per key to handle skew."""
    return join_skewed(
        occurrences,
        key_counts,
        join_key,
        "inner",
        salt_by=_OCCURRENCE_KEY,
        counts=key_counts,
    )


def _find_shared_runs(texts: DataFrame, window: int) -> DataFrame:
    """Collect each text's ``runs`` whose minimizer occurs in another document, flagging those to ``split`` into k-mers."""
    runs = materialize(_compute_minimizer_runs(texts, window))
    minimizer_stats = runs.groupBy("minimizer").agg(
        F.expr("min(doc_id) < max(doc_id) AS is_shared"),
        F.expr("min(spelling) < max(spelling) AS varies"),
        F.count("*").alias("count"),
    )
    shared_runs = _join_occurrences(
        runs, materialize(minimizer_stats.filter("is_shared")), ["minimizer"]
    )
    shared_runs = materialize(
        shared_runs.select(*_OCCURRENCE_KEY, "kmers", "spelling", "varies")
    )

    variant_runs = shared_runs.filter("varies")
    variant_stats = variant_runs.groupBy("spelling").agg(
        F.min("doc_id").alias("first_doc"), F.count("*").alias("count")
    )
    with_first_doc = _join_occurrences(
        variant_runs, materialize(variant_stats), ["spelling"]
    )
    runs_agg = F.expr(
        "collect_set(struct(start, kmers, doc_id <=> first_doc AS split)) AS runs"
    )
    return (
        with_first_doc.unionByName(
            shared_runs.filter("NOT varies"), allowMissingColumns=True
        )
        .groupBy(*TEXT_KEY)
        .agg(runs_agg)
    )


def _compute_minimizer_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return one row per run of consecutive k-mers with the same minimizer, with its content hash as ``spelling``.

    A k-mer's minimizer is the smallest hash among its subwindows of ``window // 2 + 1`` words.
    """
    minimizer_length = window // 2 + 1
    max_run_length = window - minimizer_length + 1

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = TokenizedBatch(to_utf8_bytes(chunk["text"]))
            hashes = words.hashes()
            kmer_starts, kmer_rows = window_starts(words.offsets, window)
            minimizers = rolling_reduce(
                rolling_reduce(hashes, minimizer_length), max_run_length, np.minimum
            )[kmer_starts]
            is_run_start = np.diff(kmer_rows, prepend=-1) != 0
            is_run_start[1:] |= minimizers[1:] != minimizers[:-1]
            # Periodic text can keep the same minimizer indefinitely, so split such runs at max_run_length.
            kmer_idx = np.arange(len(kmer_starts))
            run_starts = np.flatnonzero(
                (kmer_idx - np.maximum.accumulate(kmer_idx * is_run_start))
                % max_run_length
                == 0
            )
            start = kmer_starts[run_starts]
            row_idx = kmer_rows[run_starts]
            kmers = np.diff(run_starts, append=len(kmer_starts))
            node_hashes = rolling_reduce(hashes, window - 1)
            content_hash = chain_hashes(
                chain_hashes(node_hashes[start], node_hashes[start + kmers]),
                kmers.astype(np.uint64),
            )
            yield _build_record_batch(
                chunk,
                row_idx,
                start - words.offsets[row_idx],
                kmers,
                minimizer=minimizers[run_starts],
                spelling=content_hash,
            )

    return texts.mapInArrow(
        extract_runs, f"{_RUN_SCHEMA}, minimizer bigint, spelling bigint"
    )


def _find_edge_occurrences(candidates: DataFrame, window: int) -> DataFrame:
    """Return one row per edge occurrence: each shared run, plus each k-mer of the runs flagged ``split``."""

    def extract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            start, kmers, split = map(np.asarray, chunk["runs"].flatten().flatten())
            row_idx = np.repeat(np.arange(len(chunk)), chunk["runs"].value_lengths())
            split_counts = np.where(split & (kmers > 1), kmers, 0)
            row_idx = np.append(row_idx, np.repeat(row_idx, split_counts))
            start = np.append(start, concat_ranges(start, split_counts))
            kmers = np.append(kmers, np.ones(split_counts.sum(), int))
            words = TokenizedBatch(to_utf8_bytes(chunk["text"]))
            node_hashes = rolling_reduce(words.hashes(), window - 1)
            word_idx = words.offsets[row_idx] + start
            yield _build_record_batch(
                chunk,
                row_idx,
                start,
                kmers,
                from_node=node_hashes[word_idx],
                to_node=node_hashes[word_idx + kmers],
            )

    return candidates.mapInArrow(
        extract_edges, f"{_RUN_SCHEMA}, from_node bigint, to_node bigint"
    )


def _build_record_batch(
    texts: pa.RecordBatch,
    row_idx: np.ndarray,
    start: np.ndarray,
    kmers: np.ndarray,
    **hashes: np.ndarray,
) -> pa.RecordBatch:
    columns = {name: texts[name].take(row_idx) for name in TEXT_KEY}
    columns |= {"start": start.astype(np.int32), "kmers": kmers.astype(np.int32)}
    return pa.record_batch(
        columns | {name: values.view(np.int64) for name, values in hashes.items()}
    )


def _find_repeated_edges(occurrences: DataFrame) -> DataFrame:
    """Return the edges that occur in multiple documents, with checksums of their start and end positions."""
    edges = occurrences.groupBy(*_EDGE_KEY).agg(
        F.min(F.struct(*_OCCURRENCE_KEY)).alias("source"),
        F.max(F.struct(*_OCCURRENCE_KEY)).alias("latest"),
        F.expr("bit_xor(xxhash64(doc_id, version, start)) AS entries"),
        F.expr("bit_xor(xxhash64(doc_id, version, start + kmers)) AS exits"),
        F.count("*").alias("count"),
    )
    return edges.filter("source.doc_id < latest.doc_id")


def _compact_paths(edges: DataFrame, window: int) -> DataFrame:
    """Return one row per maximal nonbranching path, with its first edge, ``source`` and length in ``n_words``.

    A node is internal to a path if the occurrences of an incoming edge are exactly those that continue on an outgoing
    edge. Each path is therefore contiguous in every text that contains it, and its endpoints can be paired without
    iteration: ordered by source position, the n-th first edge matches the n-th last edge.
    """
    join_condition = (
        "arriving.to_node = leaving.from_node AND arriving.exits = leaving.entries"
    )
    incoming, outgoing = (
        edges.select(F.struct("*").alias(name)) for name in ("arriving", "leaving")
    )
    endpoints = (
        incoming.join(outgoing, F.expr(join_condition), "full")
        .filter("arriving IS NULL OR leaving IS NULL")
        .selectExpr(
            "arriving IS NULL AS is_first", "coalesce(arriving, leaving) AS edge"
        )
        .select("is_first", "edge.*")
    )
    # A path of runs and a path of single k-mers can overlap in the source, but their latest occurrences differ.
    path_window = Window.partitionBy(
        "source.doc_id",
        "source.version",
        "latest.doc_id",
        "latest.version",
        F.expr("latest.start - source.start"),
    ).orderBy("source.start", F.desc("is_first"))
    n_words = (
        F.lead(F.expr("source.start + kmers")).over(path_window)
        - F.col("source.start")
        + window
        - 1
    )
    return (
        endpoints.withColumn("n_words", n_words)
        .filter("is_first")
        .select(*_EDGE_KEY, "source", "n_words", "count")
    )


def _verify_occurrences(occurrences: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep the path occurrences in later documents whose words have the same SHA-256 digest as the path's source."""
    occurrences_by_text = occurrences.groupBy(*TEXT_KEY).agg(
        F.expr("collect_list(struct(start, n_words, source, count)) AS visits")
    )

    def with_digest(words: Column, span: Column) -> Column:
        span_text = F.array_join(
            F.slice(words, span["start"] + 1, span["n_words"]), " "
        )
        return span.withField("digest", F.unhex(F.sha2(span_text, 256)))

    hashed_spans = let(
        split_words("text"),
        lambda words: F.transform("visits", lambda span: with_digest(words, span)),
    )
    spans = materialize(
        candidates.join(occurrences_by_text, TEXT_KEY).select(
            *TEXT_KEY, F.inline(hashed_spans)
        )
    )
    sources = spans.filter(F.struct(*_OCCURRENCE_KEY) == F.col("source")).select(
        "source", "digest", "count"
    )
    verified = _join_occurrences(
        spans.filter("doc_id > source.doc_id").drop("count"),
        sources,
        ["source", "digest"],
    )
    return verified.selectExpr(
        *_OCCURRENCE_KEY,
        "n_words",
        "source.doc_id AS source_doc_id",
        "source.start AS source_start",
    )
