"""Jobs that run the corpus operators on Parquet data, and their command-line interface.

Jobs that remove documents also write a report to ``<output>_<report>`` so that every removal can be audited. See each
job's underlying operator for how it handles edge cases such as null or duplicate rows.
"""

import logging
from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.cli import build_parser, run_command
from starsift.jobs.logs import write_report
from starsift.llm import (
    bpe,
    conversations,
    decontamination,
    fingerprints,
    language_id,
    licenses,
    line_dedup,
    resampling,
    sharding,
    simhash,
    toxicity,
)
from starsift.llm.documents import exclude_documents
from starsift.llm.substring_dedup import remove_repeated_spans
from starsift.llm.top_k_search import top_k_search
from starsift.plans.reuse import materialize, scratch_scope
from starsift.plans.sizing import repartition_small_scan
from starsift.schemas import Schema, to_ddl
from starsift.sources import files, filesystem
from starsift.validation import InvalidInputError, require_columns

logger = logging.getLogger(__name__)

LEXICON_SCHEMA: Schema = {
    "weights": "map<string, double>",
    "exceptions": "array<string>",
    "intercept": "double",
    "slope": "double",
}


@scratch_scope()
def learn_toxicity_lexicon(
    spark: SparkSession,
    input_path: str,
    labels_path: str,
    output_path: str,
    max_examples: int = 40_000,
) -> None:
    """Learn a toxicity lexicon from labelled documents, and write it as JSON that can be reviewed and edited."""
    lexicon = toxicity.learn_lexicon(
        _read_corpus(spark, input_path),
        _read_with_required_columns(spark, labels_path),
        max_examples=max_examples,
    )
    files.write_json_report(
        files.create_literal_table(spark, [astuple(lexicon)], LEXICON_SCHEMA),
        output_path,
    )


def read_lexicon(spark: SparkSession, path: str) -> toxicity.ToxicityLexicon:
    """Read a learned or hand-written lexicon. Only ``weights`` is required; the other fields have defaults."""
    row = files.read_json_report(spark, path, to_ddl(LEXICON_SCHEMA)).first()
    if row is None or row["weights"] is None:
        raise InvalidInputError(f"the lexicon {path} has no weights")
    return toxicity.ToxicityLexicon(
        **{name: value for name, value in row.asDict().items() if value is not None}
    )


def drop_toxic_documents(
    spark: SparkSession,
    input_path: str,
    lexicon_path: str,
    output_path: str,
    threshold: float = toxicity.THRESHOLD,
) -> None:
    """Filter out toxic documents using a lexicon, and report the scores of the rejected documents.

    The corpus is scanned once per output, which avoids a shuffle or a second copy on disk.
    """
    docs = _read_corpus(spark, input_path)
    lexicon = read_lexicon(spark, lexicon_path)
    files.write_table(toxicity.drop_toxic(docs, lexicon, threshold), output_path)
    rejected = toxicity.score_toxicity(docs, lexicon).filter(
        F.col("toxicity") >= threshold
    )
    write_report(logger, rejected.select("doc_id", "toxicity"), output_path, "rejected")


@scratch_scope()
def learn_languages(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    examples_per_language: int = 5000,
) -> None:
    """Train a language identification model on documents labelled with ``lang``, and write it as a table."""
    files.write_table(
        language_id.fit_languages(
            _read_corpus(spark, input_path), examples_per_language
        ),
        output_path,
    )


def identify_languages(
    spark: SparkSession, input_path: str, model_path: str, output_path: str
) -> None:
    """Write the documents with their predicted language and confidence score."""
    files.write_table(
        language_id.identify_languages(
            _read_corpus(spark, input_path),
            _read_with_required_columns(spark, model_path),
        ),
        output_path,
    )


def scan_licenses(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write the documents with the licences detected in their text."""
    files.write_table(
        licenses.scan_licenses(_read_corpus(spark, input_path)), output_path
    )


@scratch_scope()
def drop_frequent_lines(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    min_documents: int = 3,
    min_length: int = 20,
) -> None:
    """Remove lines that occur in many documents, and record how many were removed from each document."""
    deduplicated = line_dedup.drop_frequent_lines(
        _read_corpus(spark, input_path), min_documents, min_length
    )
    files.write_table(deduplicated, output_path)


@scratch_scope()
def drop_repeated_passages(
    spark: SparkSession, input_path: str, output_path: str, window: int = 50
) -> None:
    """Remove passages that occur in an earlier document, and record how many words were removed from each document."""
    files.write_table(
        remove_repeated_spans(_read_corpus(spark, input_path), window), output_path
    )


@scratch_scope()
def drop_near_duplicates(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    shingle_words: int = 3,
    max_distance: int = 2,
) -> None:
    """Keep one document per group of near-duplicates, and report the retained document for each removed one."""
    docs = _read_corpus(spark, input_path)
    duplicates = simhash.find_near_duplicate_groups(
        docs, shingle_words, max_distance
    ).filter("doc_id > component_id")
    files.write_table(exclude_documents(docs, duplicates), output_path)
    write_report(
        logger,
        duplicates.selectExpr("doc_id", "component_id AS kept_doc_id"),
        output_path,
        "copies",
    )


@scratch_scope()
def drop_benchmark_leaks(
    spark: SparkSession, input_path: str, benchmark_path: str, output_path: str
) -> None:
    """Remove documents that contain a benchmark item, and report each matched item and its location."""
    docs = _read_corpus(spark, input_path)
    matches = decontamination.find_benchmark_matches(
        docs, _read_with_required_columns(spark, benchmark_path)
    )
    files.write_table(exclude_documents(docs, matches), output_path)
    write_report(logger, matches, output_path, "leaks")


def encode_corpus(
    spark: SparkSession, input_path: str, tokenizer_path: str, output_path: str
) -> None:
    """Write each document's token ids. The tokenizer is a ``tokenizer.json`` on the submitting machine."""
    files.write_table(
        bpe.encode_documents(_read_corpus(spark, input_path), tokenizer_path),
        output_path,
    )


def decode_corpus(
    spark: SparkSession, input_path: str, tokenizer_path: str, output_path: str
) -> None:
    """Decode token ids into a corpus with ``doc_id`` and ``text`` columns."""
    decoded = bpe.decode_documents(
        _read_with_required_columns(spark, input_path, "doc_id"), tokenizer_path
    )
    files.write_table(decoded.selectExpr("doc_id", "decoded AS text"), output_path)


@scratch_scope()
def shard_corpus(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    dimensions: Sequence[str],
    shards: int,
) -> None:
    """Write balanced shards, clustered by several columns, to a new directory, and report each shard's bounds."""
    if filesystem.exists(spark, output_path):
        raise FileExistsError(
            f"{output_path} exists, and shards are only written to a new folder"
        )
    sharded = sharding.assign_shards(
        _read_with_required_columns(spark, input_path), dimensions, shards
    )
    sharding.write_shards(sharded, output_path)
    write_report(
        logger, sharding.shard_bounds(sharded, dimensions), output_path, "bounds"
    )


@scratch_scope()
def search_embeddings(
    spark: SparkSession,
    queries_path: str,
    input_path: str,
    output_path: str,
    k: int = 10,
    exclude_own_id: bool = False,
) -> None:
    """Write the top-k embeddings by inner product for each query vector."""
    neighbours = top_k_search(
        _read_with_required_columns(spark, queries_path),
        _read_with_required_columns(spark, input_path),
        k,
        exclude_own_id=exclude_own_id,
    )
    files.write_table(neighbours, output_path)


@scratch_scope()
def resample_corpus(
    spark: SparkSession,
    input_path: str,
    target_path: str,
    output_path: str,
    percent: int = 10,
    min_words: int = 20,
    longest_run: int = 1,
    seed: int = 2024,
) -> None:
    """Write a sample of documents that matches the target's word distribution, and report all scores."""
    docs = _read_corpus(spark, input_path)
    sampling_config = resampling.SamplingConfig(percent, min_words, seed)
    scores = resampling.resample(
        docs,
        _read_with_required_columns(spark, target_path, "text"),
        sampling_config,
        resampling.FeatureConfig(longest_run),
    )
    files.write_table(resampling.keep_sampled(docs, scores), output_path)
    write_report(logger, scores, output_path, "scores")


def fingerprint_corpus(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    entropies_path: str | None = None,
) -> None:
    """Write each document's fingerprint.

    Without ``entropies_path``, the job also writes the corpus's entropy histogram as the ``entropies`` report. Pass
    that report to later runs to make their fingerprints comparable.
    """
    docs = _read_corpus(spark, input_path)
    if entropies_path is None:
        histogram = write_report(
            logger,
            fingerprints.compute_entropy_histogram(docs),
            output_path,
            "entropies",
        )
    else:
        histogram = _read_with_required_columns(spark, entropies_path)
    fingerprinted = fingerprints.with_fingerprints(
        docs, fingerprints.compute_rarity_ranks(histogram)
    )
    files.write_table(fingerprinted.select("doc_id", "fingerprint"), output_path)


def compare_fingerprints(
    spark: SparkSession, earlier_path: str, later_path: str, output_path: str
) -> None:
    """Write each document's similarity scores between two fingerprinted versions of a corpus."""
    files.write_table(
        fingerprints.compare_versions(
            _read_with_required_columns(spark, earlier_path),
            _read_with_required_columns(spark, later_path),
        ),
        output_path,
    )


@scratch_scope()
def repair_conversations(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Repair conversations so that their turns alternate, and report fault counts per conversation and all edits."""
    plan = materialize(
        conversations.plan_repairs(_read_with_required_columns(spark, input_path))
    )
    files.write_table(conversations.repaired_turns(plan), output_path)
    write_report(logger, conversations.count_faults(plan), output_path, "faults")
    write_report(
        logger,
        conversations.list_edits(plan).filter("edit != 'K'"),
        output_path,
        "edits",
    )


JOBS = (
    learn_toxicity_lexicon,
    drop_toxic_documents,
    learn_languages,
    identify_languages,
    scan_licenses,
    drop_frequent_lines,
    drop_repeated_passages,
    drop_near_duplicates,
    drop_benchmark_leaks,
    encode_corpus,
    decode_corpus,
    shard_corpus,
    search_embeddings,
    resample_corpus,
    fingerprint_corpus,
    compare_fingerprints,
    repair_conversations,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job specified on the command line. Spark configuration comes from ``spark-submit``."""
    parser = build_parser(
        JOBS, "starsift.llm", "Preparing a text corpus for training language models."
    )
    run_command(parser.parse_args(argv), spark)


def _read_with_required_columns(
    spark: SparkSession, path: str, *required_columns: str
) -> DataFrame:
    files.require_path(spark, path)
    df = spark.read.parquet(path)
    require_columns(df, required_columns, path)
    return df


def _read_corpus(spark: SparkSession, path: str) -> DataFrame:
    return repartition_small_scan(
        _read_with_required_columns(spark, path, "doc_id", "text"), "doc_id"
    )
