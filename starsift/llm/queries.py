"""Queries that run each corpus operator with its production settings on a folder of the standard tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``. Results contain digests
instead of texts, so that runs are cheap to store and compare; call the operators directly to get the texts.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.bpe import encode_documents
from starsift.llm.decontamination import find_benchmark_matches
from starsift.llm.documents import text_or_empty, split_words
from starsift.llm.language_id import fit_languages, identify_languages
from starsift.llm.licenses import scan_licenses
from starsift.llm.line_dedup import drop_frequent_lines
from starsift.llm.resampling import SamplingConfig, FeatureConfig, resample
from starsift.llm.sharding import assign_shards
from starsift.llm.simhash import find_near_duplicate_groups
from starsift.llm.substring_dedup import remove_repeated_spans
from starsift.llm.top_k_search import top_k_search
from starsift.llm.toxicity import (
    THRESHOLD,
    ToxicityLexicon,
    learn_lexicon,
    score_toxicity,
)
from starsift.plans.reuse import materialize
from starsift.plans.sizing import repartition_small_scan

NUM_SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "size")
TOKENIZER_FILE = "word_bpe_49k.json"

_ID_BYTES = 8


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the standard tables from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether the document is in the 25% holdout split, which is excluded from all model training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def learn_lexicon_from_labels(docs: DataFrame, folder: str) -> ToxicityLexicon:
    """Learn a toxicity lexicon from ``docs`` and the folder's labels, excluding the holdout split."""
    return learn_lexicon(
        docs, read(docs.sparkSession, folder, "labels").filter(~is_held_out())
    )


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode documents with the word-level tokenizer in ``tokenizer_dir`` or ``$TOKENIZER_DIR``, adding audit digests."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return encode_documents(docs, path, with_digest=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "decoded_sha256",
        "token_ids",
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_scan(read(spark, folder, "documents"), "doc_id")


def hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 shards of equal row count, clustered by language, source and size."""
    metadata = read(spark, folder, "documents").select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length(text_or_empty()).cast("bigint") + _ID_BYTES).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    sharded = assign_shards(materialize(metadata), SHARD_DIMENSIONS, NUM_SHARDS)
    layout_exprs = [
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    ]
    return sharded.selectExpr(
        "doc_id", "size", "text_crc32", *layout_exprs, "lang", "source"
    )


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word spans that appear in an earlier document, and return word counts and a digest per document."""
    deduplicated = remove_repeated_spans(_read_documents(spark, folder), window=50)
    return deduplicated.select(
        "doc_id", "n_removed", split_words(text_or_empty()).alias("kept")
    ).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


def frequent_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, and return line counts and a digest per document."""
    deduplicated = drop_frequent_lines(
        _read_documents(spark, folder), min_documents=3, min_length=20
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_with_digests(_read_documents(spark, folder)).drop("token_ids")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected licenses and their most restrictive category."""
    scanned = scan_licenses(_read_documents(spark, folder))
    return scanned.select("doc_id", "licenses", "license_category", "license_sentences")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and predicted label, using a lexicon learned from the labels."""
    docs = _read_documents(spark, folder)
    scored = score_toxicity(docs, learn_lexicon_from_labels(docs, folder))
    predicted = (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        predicted,
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = _read_documents(spark, folder)
    predictions = identify_languages(docs, fit_languages(docs.filter(~is_held_out())))
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 other embeddings by inner product for each embedding whose id is divisible by 100."""
    vectors = read(spark, folder, "embeddings")
    return top_k_search(
        vectors.filter("vec_id % 100 = 0"),
        vectors,
        k=10,
        scale=1024,
        exclude_own_id=True,
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, folder), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return a contamination flag for each document, with the matching benchmark items and their positions."""
    matches = find_benchmark_matches(
        _read_documents(spark, folder), read(spark, folder, "benchmark")
    )
    matches_per_doc = matches.groupBy("doc_id").agg(
        F.expr(
            "sort_array(collect_list(struct(item_id, start, n_words, distance, similarity))) AS matches"
        )
    )
    all_docs = (
        read(spark, folder, "documents")
        .select("doc_id")
        .join(matches_per_doc, "doc_id", "left")
    )
    return all_docs.selectExpr(
        "doc_id",
        "matches IS NOT NULL AS contaminated",
        "coalesce(array_size(matches), 0) AS n_matches",
        "coalesce(array_max(matches.similarity), 0D) AS similarity",
        "coalesce(matches, array()) AS matches",
    )


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight and score against the benchmark, with ranks for the sampled 10%."""
    sampling_config = SamplingConfig(percent=10, min_words=20, seed=2024)
    feature_config = FeatureConfig(longest_run=1, buckets=10_000)
    ranked_docs = resample(
        _read_documents(spark, folder),
        read(spark, folder, "benchmark"),
        sampling_config,
        feature_config,
    )
    return ranked_docs.select("doc_id", "n_features", "weight", "score", "rank")
