"""Convert raw documents to token IDs for training in five stages.

    spark-submit --conf spark.checkpoint.dir=hdfs:///tmp/starsift corpus_pipeline.py TABLES OUTPUT

``TABLES`` is a directory containing ``documents``, ``labels`` and ``benchmark``; see ``starsift.llm.queries``.
Each stage receives the full output of the previous one. All stages except the last preserve their input columns, even
those whose names collide with an operator's output columns, and modify only ``text`` and ``n_chars``. See
``starsift.llm`` for the handling of null, empty and very long texts, duplicate rows and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import decontamination, line_dedup, queries, simhash, toxicity
from starsift.llm.documents import SMALL_BATCH_CONF
from starsift.plans.reuse import materialize_steps, scratch_scope
from starsift.plans.sizing import repartition_small_scan
from starsift.schemas import quoted
from starsift.session import build_session, settings
from starsift.sources.files import write_table


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labelled ones. Without labels, nothing is dropped."""
    docs = repartition_small_scan(docs, "doc_id")
    return toxicity.drop_toxic(docs, queries.learn_lexicon_from_labels(docs, sf_dir))


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in three or more documents and update ``n_chars``. No documents are dropped."""
    passthrough = F.struct(
        *(quoted(name) for name in docs.columns if name != "text")
    ).alias("others")
    deduped = line_dedup.drop_frequent_lines(
        docs.select("doc_id", "text", passthrough), min_documents=3, min_length=20
    )
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_dropped") > 0, length).otherwise(
            columns["n_chars"]
        )
    return deduped.select(*(value.alias(name) for name, value in columns.items()))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID per group of exact or near duplicates. Texts with no words form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. If the benchmark is empty, nothing is dropped."""
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document: packed ``token_ids``, token count, and digests of the IDs and the decoded text."""
    return queries.encode_with_digests(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet under ``spark.checkpoint.dir`` and read back by the next stage. It
    is deleted once that stage has written its own output, so at most two versions of the corpus are stored at a time.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return queries.read(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_steps(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    with settings(spark, SMALL_BATCH_CONF):
        return run_stages(len(STAGES))


def main() -> None:
    """Run the pipeline and write its result."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables")
    parser.add_argument("output")
    args = parser.parse_args()
    with scratch_scope():
        write_table(run(build_session("corpus pipeline"), args.tables), args.output)


if __name__ == "__main__":
    main()
