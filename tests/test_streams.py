"""Test streaming correctness across restarts. Final outputs on full datasets are compared with SQL elsewhere."""

import json
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from starsift.jobs import streams
from starsift.jobs.resources import Resources
from starsift.schemas import (
    APP_INFO,
    BANK_APPS,
    BANKS,
    RAW_REVIEWS,
    REVIEW_FACTS,
    REVIEW_RESPONSES,
)
from starsift.sources.loads import AppendOnlyTable, Warehouse
from starsift.streaming import dashboards, ingest
from starsift.streaming.runner import build_range_batch_filters, read_landing_folder
from tests.support import collect_sorted_rows, stored, table


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Append rows to the landing folder and run a streaming job twice.

    The first run fails after writing its micro-batch but before Spark commits it, so the second run replays it.
    """
    original_append_from = AppendOnlyTable.append_from

    def append_then_fail(self, new_rows, keys=None):
        original_append_from(self, new_rows, keys)
        raise RuntimeError("stopped after the write")

    def run_with_restart(job, schema, rows, **paths):
        folders = (str(tmp_path / "landing"), str(tmp_path / "checkpoint"))
        table(spark, schema, *rows).write.mode("append").parquet(folders[0])
        with monkeypatch.context() as patch:
            patch.setattr(AppendOnlyTable, "append_from", append_then_fail)
            with pytest.raises(
                StreamingQueryException, match="stopped after the write"
            ):
                job(spark, *folders, **paths)
        job(spark, *folders, **paths)

    return run_with_restart


def raw(seq, review_id, text, **overrides):
    return {
        "ingest_seq": seq,
        "review_id": review_id,
        "review_text": text,
        "review_date": "2024-01-01",
        **overrides,
    }


def make_fact_row(review_id, text="", day=1, label="negative", score=None):
    return (review_id, 1, text, None, date(2024, 1, day), label, score, "Store")


def test_late_arriving_response_with_earlier_fetch_time_replaces_review(
    spark, deliver, tmp_path
):
    apps = stored(table(spark, BANK_APPS, ("A", "app", "Alpha")), tmp_path / "apps")
    output = str(tmp_path / "out")

    def run_batch(response_id, day, **texts_by_id):
        payload = json.dumps(
            [
                {"reviewId": review_id, "content": text}
                for review_id, text in texts_by_id.items()
            ]
        )
        response = (
            response_id,
            1,
            "app",
            1,
            "et",
            True,
            f"2024-01-0{day}T00:00:00",
            payload,
        )
        paths = {"bank_apps_path": apps, "output_path": output}
        deliver(
            streams.stream_collect_reviews, REVIEW_RESPONSES, [response] * 2, **paths
        )
        return collect_sorted_rows(
            ingest.collected_reviews(spark, output).read(), "review_id", "review_text"
        )

    assert run_batch(1, day=5, a="edited") == [("a", "edited")]
    assert run_batch(2, day=1, a="original") == [("a", "original")]
    assert run_batch(3, day=9, a="edited again", b="new") == [
        ("a", "original"),
        ("b", "new"),
    ]


def test_enrichment_deduplicates_within_and_across_batches(spark, deliver, tmp_path):
    output = str(tmp_path / "out")
    first_batch = [raw(2, None, "great app"), raw(1, None, "GREAT app")]
    for rows in (
        first_batch,
        [raw(3, None, "great  app"), raw(4, "x", "great app"), raw(5, "y", "ok")],
    ):
        deliver(streams.stream_enrich_reviews, RAW_REVIEWS, rows, output_path=output)
    columns = ("ingest_seq", "sentiment_label", "identified_themes")
    enriched = collect_sorted_rows(
        ingest.enriched_reviews(spark, output).read(), *columns
    )
    assert enriched == [
        (seq, "positive", ["Mobile Banking Features"]) for seq in (1, 4)
    ]


def test_running_stream_preserves_state_across_batch_without_new_reviews(
    spark, tmp_path
):
    landing = tmp_path / "landing"
    output = str(tmp_path / "out")
    landing.mkdir()
    lookups = (Resources().load_lexicon(spark), Resources().load_taxonomy(spark))
    stream = read_landing_folder(spark, str(landing), RAW_REVIEWS)
    query = ingest.stream_enrich_reviews(
        stream, str(tmp_path / "state"), *lookups, output, interval="0.1 seconds"
    )
    try:
        for seq, text in enumerate(["ok", "great app", "ok", "great app", "slow app"]):
            table(spark, RAW_REVIEWS, raw(seq, "a", text)).write.mode("append").parquet(
                str(landing)
            )
            query.processAllAvailable()
        assert [state.operatorName for state in query.lastProgress.stateOperators] == [
            "stateStoreSave"
        ]
    finally:
        query.stop()
    assert collect_sorted_rows(
        ingest.enriched_reviews(spark, output).read(), "ingest_seq"
    ) == [(1,), (4,)]


def test_load_skips_existing_ids_and_picks_up_banks_added_between_batches(
    spark, deliver, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.banks.append(table(spark, BANKS, (1, "A", None)))
    warehouse.reviews.append(
        table(spark, REVIEW_FACTS, make_fact_row("old", "stored text"))
    )
    apps = table(
        spark,
        APP_INFO,
        *(
            {"line_no": ord(name), "bank_code": name, "bank_name": name}
            for name in "AB"
        ),
    )
    paths = {
        "app_info_path": stored(apps, tmp_path / "apps"),
        "warehouse_path": warehouse.path,
    }

    first_batch = [
        raw(1, "old", "other text", bank_code="A"),
        raw(2, "b", "too early", bank_code="B"),
    ]
    deliver(streams.stream_load_reviews, RAW_REVIEWS, first_batch, **paths)
    warehouse.banks.append(table(spark, BANKS, (2, "B", None)))
    deliver(
        streams.stream_load_reviews,
        RAW_REVIEWS,
        [raw(3, " b", "in time now", bank_code="B")],
        **paths,
    )

    loaded = collect_sorted_rows(
        warehouse.reviews.read(), "review_id", "bank_id", "review_text"
    )
    assert loaded == [("b", 2, "in time now"), ("old", 1, "stored text")]


def test_late_review_updates_its_daily_aggregate_exactly_once(spark, deliver, tmp_path):
    output = str(tmp_path / "out")

    def run_batch(*rows):
        deliver(streams.stream_daily_sentiment, REVIEW_FACTS, rows, output_path=output)
        daily_df = dashboards.open_daily_sentiment_table(spark, output).read()
        return collect_sorted_rows(daily_df, "review_date", "review_count", "avg_score")

    jan_1 = date(2024, 1, 1)
    jan_31 = date(2024, 1, 31)
    assert run_batch(make_fact_row("a", score=1.0), make_fact_row("b", day=31)) == [
        (jan_1, 1, 1.0),
        (jan_31, 1, None),
    ]
    assert run_batch(make_fact_row("c", score=0.0)) == [
        (jan_1, 2, 0.5),
        (jan_31, 1, None),
    ]


def test_theme_outside_top_five_is_removed_from_ranking(spark, deliver, tmp_path):
    banks = stored(table(spark, BANKS, (1, "A", None)), tmp_path / "banks")
    output = str(tmp_path / "out")

    def run_batch(*texts):
        rows = [make_fact_row(text, text) for text in texts]
        deliver(
            streams.stream_top_themes,
            REVIEW_FACTS,
            rows,
            banks_path=banks,
            output_path=output,
        )
        return dict(
            collect_sorted_rows(
                dashboards.read_current_theme_ranking(spark, output),
                "theme",
                "mentions",
            )
        )

    assert run_batch("fee") == {"Fees & Charges": 1}
    updated_ranking = run_batch(
        "login slow menu", "login slow menu!", "staff crash", "staff crash!"
    )
    assert "Fees & Charges" not in updated_ranking
    assert list(updated_ranking.values()) == [2] * 5


@pytest.mark.parametrize(
    "keys", [[], [5], [2**62 + n for n in range(10)]], ids=["none", "one", "huge"]
)
def test_range_batches_cover_every_row_exactly_once_in_order(spark, keys):
    df = table(spark, {"key": "bigint"}, *zip(keys, strict=True))
    assert [
        key
        for predicate in build_range_batch_filters(df, "key")
        for (key,) in collect_sorted_rows(df.filter(predicate))
    ] == keys
