import json
from datetime import datetime

import pytest

from starsift.jobs import collect
from starsift.operators import collection
from starsift.schemas import (
    APP_INFO,
    APP_RESPONSES,
    BANK_APPS,
    RAW_REVIEWS,
    REVIEW_RESPONSES,
)
from starsift.sources.files import read_table
from tests.support import collect_in_ingest_order, collect_sorted_rows, stored, table

FETCHED_AT = datetime(2024, 5, 6, 7, 8, 9)


@pytest.fixture
def bank_apps(spark):
    return table(spark, BANK_APPS, ("A", "app.a", None), ("B", "app.b", "Bank B"))


def responses(spark, *rows):
    request = {
        "run_id": 1,
        "app_id": "app.a",
        "attempt": 1,
        "country": "et",
        "ok": True,
    }
    defaults = {"fetched_at": FETCHED_AT.isoformat(), **request}
    return table(
        spark,
        REVIEW_RESPONSES,
        *({"response_id": n, **defaults, **row} for n, row in enumerate(rows)),
    )


def payload(*ids_and_days):
    return json.dumps(
        [
            {"reviewId": review_id, "at": f"2024-01-0{day}T00:00:00"}
            for review_id, day in ids_and_days
        ]
    )


def test_flatten_defaults_missing_keys_and_preserves_explicit_nulls(spark, bank_apps):
    records = '[{}, {"score": null, "userName": null, "at": null}, {"score": "five", "userName": 7, "at": 3}]'
    flattened_df = collection.flatten_review_payloads(
        responses(spark, {"payload": records}), bank_apps
    )
    assert collect_sorted_rows(
        flattened_df, "record_index", "rating", "user_name", "reviewed_at", "bank_name"
    ) == [
        (0, 0.0, "Anonymous", FETCHED_AT, "Unknown"),
        (1, None, None, FETCHED_AT, "Unknown"),
        (2, None, "7", FETCHED_AT, "Unknown"),
    ]


def test_flatten_skips_failed_responses_and_malformed_payloads(spark, bank_apps):
    # Synthetic malformed payloads: none is a valid JSON array of objects.
    malformed_payloads = [
        None,
        "",
        "{}",
        "[{}",
        "[{}]]",
        "[{}] x",
        "[{}],[{}]",
        "[{}, 1]",
        "[{}, null]",
        "[{'at': 1}]",
        "<html>",
    ]
    responses_df = responses(
        spark,
        {"payload": "[{}]", "ok": False},
        *({"payload": text} for text in malformed_payloads),
    )
    assert collection.flatten_review_payloads(responses_df, bank_apps).isEmpty()


def test_latest_reviews_come_from_first_usable_response(spark, bank_apps):
    responses_df = responses(
        spark,
        {"payload": "[]"},
        {"payload": payload(("retry", 9)), "attempt": 2},
        {"payload": payload(("british", 9)), "country": "gb"},
        {
            "payload": payload(("old", 1), ("tie1", 2), ("new", 3), ("tie2", 2)),
            "country": "us",
        },
    )
    assert collect_sorted_rows(
        collection.get_latest_reviews_per_app(responses_df, bank_apps, 2), "review_id"
    ) == [("new",), ("tie1",)]
    gb_reviews = collection.get_latest_reviews_per_app(
        responses_df, bank_apps, countries=["gb", "us"]
    )
    assert collect_sorted_rows(gb_reviews, "review_id") == [("british",)]
    assert collection.get_latest_reviews_per_app(
        responses_df, bank_apps, countries=["et"], attempts=1
    ).isEmpty()


def test_collect_reviews_reports_banks_without_reviews_and_preserves_output_on_outage(
    spark, bank_apps, tmp_path
):
    apps_path = stored(bank_apps, tmp_path / "apps")
    output_path = str(tmp_path / "raw.csv")
    success_path = stored(
        responses(spark, {"payload": payload(("x", 1), ("y", 2))}), tmp_path / "good"
    )
    outage_path = stored(responses(spark, {"ok": False}), tmp_path / "outage")

    assert collect_sorted_rows(
        collect.collect_reviews(
            spark, success_path, apps_path, output_path
        ).reviews_per_bank
    ) == [("A", 2), ("B", 0)]
    assert not collect.collect_reviews(
        spark, outage_path, apps_path, output_path
    ).written
    assert collect_in_ingest_order(
        read_table(spark, output_path, RAW_REVIEWS, required=RAW_REVIEWS), "review_id"
    ) == ["x", "y"]


def test_collect_app_info_reports_apps_not_found(spark, bank_apps, tmp_path):
    responses_df = table(
        spark,
        APP_RESPONSES,
        (1, "app.a", "us", True, '{"title": "A"}'),
        (2, "app.b", "et", True, "[]"),
    )
    output_path = str(tmp_path / "app_info.csv")
    input_paths = (
        stored(responses_df, tmp_path / "in"),
        stored(bank_apps, tmp_path / "apps"),
    )
    result = collect.collect_app_info(spark, *input_paths, output_path)
    assert collect_sorted_rows(result.apps_not_found) == [("B", "app.b")]
    assert collect_sorted_rows(read_table(spark, output_path, APP_INFO)) == [
        ("A", "Unknown", "app.a", "A", 0.0, 0, 0, "N/A", "us")
    ]
