import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F
from starsift.operators import facts
from starsift.schemas import APP_INFO, BANKS, REVIEW_FACTS, SCORED_REVIEWS
from starsift.sources.loads import MERGE_FROM, AppendOnlyTable, KeyedTable
from starsift.validation import InvalidInputError
from tests.support import collect_sorted_rows, stored, table

REVIEW_DATE = date(2024, 1, 2)
KEY_VALUE_SCHEMA = {"key": "string", "value": "int"}


def scored_reviews(spark, *rows):
    base_row = {
        "review_text": " text ",
        "review_date": REVIEW_DATE,
        "bank_code": "A",
        "sentiment_label": "neutral",
    }
    records = (
        {"ingest_seq": seq, "sentiment_score": seq / 10, **base_row, **row}
        for seq, row in enumerate(rows)
    )
    return table(spark, SCORED_REVIEWS, *records)


def app_info(spark):
    apps = [("A", " Alpha "), ("B", "Beta"), ("A", "Wrong")]
    return table(
        spark,
        APP_INFO,
        *(
            {"line_no": n, "bank_code": c, "bank_name": b}
            for n, (c, b) in enumerate(apps)
        )
    )


def create_fact_table(spark, *ids, bank_id=1):
    return table(
        spark,
        REVIEW_FACTS,
        *(
            (review_id, bank_id, "stored", None, REVIEW_DATE, None, None, "Store")
            for review_id in ids
        )
    )


def test_facts_keep_earliest_review_version_with_matching_sentiment(spark):
    reviews = scored_reviews(
        spark,
        {"review_id": "x"},
        {"review_id": " x", "review_date": date(2024, 1, 1), "bank_code": "A\t"},
        {"review_id": "y", "bank_code": "B"},
        {"review_id": "y"},
        {"review_id": " "},
    )
    sentiment = reviews.orderBy(F.desc("ingest_seq"))
    banks = table(spark, BANKS, (7, "Alpha", None))
    result = facts.build_review_facts(
        reviews.drop("sentiment_score"), sentiment, app_info(spark), banks
    )
    assert collect_sorted_rows(result) == [
        ("x", 7, "text", None, date(2024, 1, 1), "neutral", 0.1, "Google Play", "Alpha")
    ]
    with pytest.raises(
        InvalidInputError, match="sentiment lacks required columns: sentiment_score"
    ):
        facts.build_review_facts(
            reviews, reviews.drop("sentiment_score"), app_info(spark), banks
        )


def test_failed_append_leaves_no_partial_data(spark, tmp_path):
    target = AppendOnlyTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    target.append(table(spark, KEY_VALUE_SCHEMA, ("a", 1)))
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "string(id) AS key", "if(id = 7, raise_error('lost'), id) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        target.append(failing_df)
    assert (
        collect_sorted_rows(target.read())
        == collect_sorted_rows(spark.read.parquet(str(tmp_path)))
        == [("a", 1, 0)]
    )


def test_append_fails_on_concurrent_write_conflict(spark, tmp_path):
    target = AppendOnlyTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)

    def simulate_concurrent_write(existing_df):
        target.append(table(spark, KEY_VALUE_SCHEMA, ("a", 1)))
        return table(spark, KEY_VALUE_SCHEMA, ("a", 2)).join(
            existing_df, "key", "left_anti"
        )

    with pytest.raises(FileExistsError):
        target.append_from(simulate_concurrent_write)
    assert collect_sorted_rows(target.read()) == [("a", 1, 0)]


def test_small_loads_are_compacted_without_rewriting_large_load(spark, tmp_path):
    target = KeyedTable(
        AppendOnlyTable(spark, str(tmp_path), KEY_VALUE_SCHEMA), ["key"], merge_from=3
    )
    target.upsert(spark.range(5000).selectExpr("string(id) AS key", "-1 AS value"))
    for value in range(8):
        target.upsert(table(spark, KEY_VALUE_SCHEMA, (str(value % 2), value)))
    assert collect_sorted_rows(target.read().filter("value >= 0")) == [
        ("0", 6),
        ("1", 7),
    ]
    assert target.read().count() == 5000
    folders = {path.split("/")[-2] for path in target.read().inputFiles()}
    assert "load_id=0" in folders and len(folders) <= 3


def test_append_with_few_keys_prunes_unrelated_buckets(spark, tmp_path):
    target = AppendOnlyTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, key="key")
    file_counts = []
    for start in (0, 1000, 2000):
        target.append(
            spark.range(start, start + 1000, numPartitions=1).selectExpr(
                "id AS key", "id AS value"
            )
        )
    target.compact(merge_from=3, bucket_bytes=2000)

    def append_new_keys(*keys):
        batch_df = table(spark, KEY_VALUE_SCHEMA, *((key, 0) for key in keys))

        def filter_new_rows(existing_df):
            file_counts.append(len(existing_df.inputFiles()))
            return batch_df.join(existing_df, "key", "left_anti")

        return target.append_from(filter_new_rows, keys=batch_df)

    assert len(target.read().inputFiles()) > 10
    assert [
        append_new_keys(),
        append_new_keys("7"),
        append_new_keys("new"),
        append_new_keys("new"),
    ] == [0, 0, 1, 0]
    assert file_counts == [0, 1, 1, 2]
    assert append_new_keys(*map(str, range(3001)), None) == 2
    assert collect_sorted_rows(target.read().groupBy("load_id").count()) == [
        (0, 1000),
        (1, 1000),
        (2, 1000),
        (3, 1),
        (4, 2),
    ]
