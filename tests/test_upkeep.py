"""Test loading landed responses, rescoring and reconciliation on synthetic reviews with hand-computed results."""

import json
import math
import uuid
from pathlib import Path

import pytest
from starsift.jobs import collect, upkeep
from starsift.jobs.resources import Resources
from starsift.operators.inference import BatchModel
from starsift.schemas import (
    APP_RESPONSES,
    BANK_APPS,
    BANKS,
    MODEL_WEIGHTS,
    REVIEW_FACTS,
    REVIEW_RESPONSES,
)
from starsift.sources.loads import AppendOnlyTable, Warehouse
from tests.support import assert_same_rows, collect_sorted_rows, stored, table
from tests.test_warehouse import REVIEW_DATE, app_info

CONFIDENCE = 1 / (1 + math.exp(-2))


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    weights = table(spark, MODEL_WEIGHTS, ("great", 2.0), ("awful", -2.0))
    return Resources(stored(weights, tmp_path_factory.mktemp("model") / "weights"))


@pytest.fixture
def warehouse(spark, tmp_path):
    reviews = [
        (
            "a",
            1,
            "GREAT www.awful.example",
            5.0,
            REVIEW_DATE,
            "negative",
            -0.5,
            "Store",
        ),
        ("b", 1, "awful", None, REVIEW_DATE, "negative", -0.9, "Store"),
        ("c", 9, None, None, REVIEW_DATE, None, None, "Store"),
    ]
    seeded_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    seeded_warehouse.banks.append(table(spark, BANKS, (1, "Alpha", None)))
    seeded_warehouse.reviews.append(table(spark, REVIEW_FACTS, *reviews))
    return seeded_warehouse


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Write landing data with six review records and return the input paths.

    One is a duplicate, one is too short, one has an existing ID and one has no ID. The other two should be
    loaded, one of them for a new bank.
    """
    folder = tmp_path_factory.mktemp("landed")
    records = {
        "app.a": [
            ("new", "great app"),
            ("new", "GREAT app"),
            ("short", "ok"),
            ("b", "great now"),
            ("", "no id here"),
        ],
        "app.b": [("beta", "awful app")],
    }
    payloads = {
        app: json.dumps(
            [{"reviewId": key, "content": text} for key, text in records[app]]
        )
        for app in records
    }
    responses = [
        (n, 1, app, 1, "et", True, "2024-05-06T07:08:09", payloads[app])
        for n, app in enumerate(payloads)
    ]
    listings = [
        (n, app, "et", True, json.dumps({"title": app}))
        for n, app in enumerate(payloads)
    ]
    return (
        stored(
            table(spark, REVIEW_RESPONSES, *responses, *responses), folder / "responses"
        ),
        stored(table(spark, APP_RESPONSES, *listings), folder / "listings"),
        stored(
            table(spark, BANK_APPS, ("A", "app.a", "Alpha"), ("B", "app.b", "Beta")),
            folder / "apps",
        ),
    )


def list_warehouse_files(warehouse):
    return sorted(Path(warehouse.path).rglob("*"))


def stop(*arguments):
    raise RuntimeError("stopped")


@pytest.mark.parametrize(
    "fault", ["no sentiment model", "input not found", "division by zero"]
)
def test_missing_or_failing_model_writes_nothing(
    spark, warehouse, landed, tmp_path, fault
):
    models = {
        "input not found": str(tmp_path / "absent"),
        "division by zero": BatchModel(lambda: 1 / 0),
    }
    files_before = list_warehouse_files(warehouse)
    job_args = (warehouse.path, str(tmp_path / "out"), Resources(models.get(fault)))
    with pytest.raises(Exception, match=fault):
        collect.collect_and_load_reviews(spark, *landed, *job_args)
    with pytest.raises(Exception, match=fault):
        upkeep.rescore_warehouse(spark, *job_args)
    assert (
        list_warehouse_files(warehouse) == files_before
        and not (tmp_path / "out").exists()
    )


@pytest.mark.parametrize(
    ("owner", "step"),
    [(AppendOnlyTable, "_write_merged"), (upkeep, "write_and_reopen")],
    ids=["before", "after"],
)
def test_rescore_retry_is_idempotent_after_failure_before_or_after_rewrite(
    spark, warehouse, model, tmp_path, monkeypatch, owner, step
):
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(owner, step, stop)
        upkeep.rescore_warehouse(spark, warehouse.path, str(tmp_path / "out"), model)
    result = upkeep.rescore_warehouse(
        spark, warehouse.path, str(tmp_path / "out"), model
    )
    assert_same_rows(
        collect_sorted_rows(result.reviews),
        [
            (
                "a",
                1,
                "GREAT www.awful.example",
                5.0,
                REVIEW_DATE,
                "positive",
                CONFIDENCE,
                "Store",
                "negative",
                -0.5,
                True,
            ),
            (
                "b",
                1,
                "awful",
                None,
                REVIEW_DATE,
                "negative",
                -CONFIDENCE,
                "Store",
                "negative",
                -0.9,
                False,
            ),
            (
                "c",
                9,
                None,
                None,
                REVIEW_DATE,
                "neutral",
                0.0,
                "Store",
                None,
                None,
                True,
            ),
        ],
    )
    expected_changes = [
        (1, "negative", "negative", 1),
        (1, "negative", "positive", 1),
        (9, None, "neutral", 1),
    ]
    assert collect_sorted_rows(result.label_changes) == expected_changes
