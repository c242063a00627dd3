import pyarrow as pa
from pyspark.sql import functions as F

from starsift.llm.documents import BATCH_BYTES, SMALL_BATCH_CONF, exclude_documents
from starsift.session import settings
from tests.llm.support import LARGE_INPUT_SETTINGS, corpus


def test_arrow_batches_respect_byte_limit_without_splitting_oversized_text(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {
                    "rows": [len(batch)],
                    "bytes": [sum(map(len, batch["text"].to_pylist()))],
                }
            )

    session = spark.newSession()
    oversized_bytes = 3 * BATCH_BYTES
    texts_df = session.range(5001, numPartitions=1).selectExpr(
        f"repeat('x', if(id = 0, {oversized_bytes}, 2000)) AS text"
    )
    with settings(session, SMALL_BATCH_CONF):
        first_batch, *other_batches = texts_df.mapInArrow(
            measure_batches, "rows bigint, bytes bigint"
        ).collect()
    assert tuple(first_batch) == (1, oversized_bytes)
    assert sum(batch.rows for batch in other_batches) == 5000
    assert max(batch.bytes for batch in other_batches) <= BATCH_BYTES + 2000


def test_null_id_rows_are_kept_without_partition_skew(spark):
    docs = corpus(spark, [(1, "gone"), *((None, f"text {n}") for n in range(400))])
    excluded_ids_df = docs.selectExpr("coalesce(doc_id, xxhash64(text)) AS doc_id")
    with settings(spark, LARGE_INPUT_SETTINGS):
        partition_sizes = dict(
            exclude_documents(docs, excluded_ids_df)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        ).values()
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 150
