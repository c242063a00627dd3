import re
from datetime import date

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starsift.functions.text import WHITESPACE
from starsift.operators import cleaning, profiling
from starsift.schemas import RAW_REVIEWS
from starsift.validation import InvalidInputError
from tests.support import collect_in_ingest_order, collect_sorted_rows, table, texts

RUN_DATE = date(2030, 1, 1)
NAN = float("nan")


def raw_reviews(spark, *rows):
    defaults = {"review_id": "a", "review_text": "long enough", "bank_name": "A"}
    return table(
        spark,
        RAW_REVIEWS,
        *({"ingest_seq": seq, **defaults, **row} for seq, row in enumerate(rows)),
    )


def test_cleaning_removes_urls_and_emoji_and_replaces_other_symbols_with_spaces(spark):
    cases = {
        "Doesn't WORK!!": "doesn t work!!",
        "good\N{GRINNING FACE}app": "goodapp",
        "good\N{HEAVY BLACK HEART}app": "good app",
        "awww.nice app": "a app",
        "see http://x.test/z\N{NO-BREAK SPACE}now": "see now",
        "ht\N{GRINNING FACE}tps is no link, nor is http alone": "https is no link, nor is http alone",
        "በጣም ጥሩ": "",
        "İyi app": "i yi app",
        None: "",
    }
    cleaned_df = cleaning.with_clean_text(texts(spark, *cases, column="review_text"))
    assert collect_in_ingest_order(cleaned_df, "clean_text") == [*cases.values()]


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.text(), min_size=40, max_size=60))
def test_clean_text_contains_only_allowed_characters_and_single_spaces(spark, values):
    for clean_text in collect_in_ingest_order(
        cleaning.with_clean_text(texts(spark, *values, column="review_text")),
        "clean_text",
    ):
        assert re.fullmatch(r"([a-z0-9.,!?]+( [a-z0-9.,!?]+)*)?", clean_text)


def test_drops_reviews_with_five_or_fewer_clean_characters(spark):
    filtered_df = cleaning.filter_short_reviews(
        texts(spark, "nice!", "nice!!", "  nice! ***", column="review_text")
    )
    assert collect_in_ingest_order(filtered_df, "clean_text") == ["nice!!"]


def test_normalize_dates_keeps_local_date_or_falls_back_to_run_date(spark):
    expected_date = date(2024, 3, 5)
    cases = {
        "2024-03-05": expected_date,
        "3/5/2024": expected_date,
        "\t2024-03-05T23:30:00-05:00 ": expected_date,
        "05.03.2024": expected_date,
        "2024-02-30": RUN_DATE,
        "2024-3-5": RUN_DATE,
        "1677-12-31": RUN_DATE,
        "yesterday": RUN_DATE,
        None: RUN_DATE,
    }
    normalized_df = cleaning.normalize_dates(
        texts(spark, *cases, column="review_date"), RUN_DATE, ["dd.MM.yyyy"]
    )
    assert collect_in_ingest_order(normalized_df, "review_date") == [*cases.values()]
    assert collect_in_ingest_order(normalized_df, "date_defaulted") == [
        day == RUN_DATE for day in cases.values()
    ]


def test_missing_ratings_are_imputed_with_per_bank_median(spark):
    ratings = [
        ("A", 4.0),
        ("A", 5.0),
        ("A", None),
        ("A", NAN),
        ("a", None),
        (None, 1.0),
        (None, NAN),
    ]
    imputed_df = cleaning.impute_ratings(
        raw_reviews(spark, *({"bank_name": b, "rating": r} for b, r in ratings))
    )
    assert collect_in_ingest_order(imputed_df, "rating") == [
        4.0,
        5.0,
        4.5,
        4.5,
        None,
        1.0,
        None,
    ]
    assert collect_in_ingest_order(imputed_df, "rating_imputed") == [
        False,
        False,
        True,
        True,
        False,
        False,
        False,
    ]


def test_medians_are_computed_before_rows_are_dropped(spark):
    raw_df = raw_reviews(
        spark, {"rating": None}, {"rating": 1.0}, {"rating": 2.0, "review_text": "ok"}
    )
    assert collect_sorted_rows(
        cleaning.preprocess_reviews(raw_df, RUN_DATE), "ingest_seq", "rating"
    ) == [(0, 1.5)]


@pytest.mark.parametrize("copies", [None, "copies"])
def test_deduplication_keeps_first_occurrence_and_edited_reviews(spark, copies):
    raw_df = raw_reviews(
        spark,
        {},
        {"review_text": "LONG   enough", "bank_name": "B"},
        {"review_text": "long enough, edited"},
        {"review_id": "a "},
        {"review_id": None},
        {"review_id": None},
    ).selectExpr("*", "ingest_seq * 10 AS `extra.column`")
    processed_df = cleaning.preprocess_reviews(
        raw_df.repartition(3), RUN_DATE, copies=copies
    )
    assert collect_in_ingest_order(processed_df, "`extra.column`") == [0, 20, 30, 40]
    if copies:
        assert collect_in_ingest_order(processed_df, copies) == [2, 1, 1, 2]


def test_audit_counts_duplicate_under_its_own_bank(spark):
    raw_df = raw_reviews(
        spark,
        {"rating": 2.0},
        {"bank_name": "B"},
        {"review_id": "b"},
        {"review_text": "ok"},
    )
    assert collect_sorted_rows(cleaning.build_cleaning_audit(raw_df)) == [
        ("A", 3, 1, 0, 2, 1, 2, 2),
        ("B", 1, 0, 1, 0, 0, 0, 0),
    ]


def test_standardize_table_trims_values_and_is_idempotent(spark):
    schema = {"ID": "string", "Text": "int", "Rating": "double"}
    padded = WHITESPACE + "\N{ZERO WIDTH SPACE}A  b" + WHITESPACE
    standardized_df = cleaning.standardize_table(
        table(spark, schema, (padded, 12, NAN)), ["id"], text_column="text"
    )
    assert standardized_df.columns == ["id", "text", "rating"]
    assert (
        collect_sorted_rows(standardized_df)
        == collect_sorted_rows(cleaning.standardize_table(standardized_df, ["id"]))
        == [("\N{ZERO WIDTH SPACE}A  b", "12", None)]
    )


def test_standardize_table_rejects_missing_columns_and_empty_tables(spark):
    with pytest.raises(InvalidInputError, match="rating, source"):
        cleaning.standardize_table(
            texts(spark, "x"), ["clean_text", "rating", "source"]
        )
    with pytest.raises(InvalidInputError, match="empty"):
        cleaning.standardize_table(texts(spark), ["clean_text"])


def test_equal_text_lengths_fall_into_first_bin_and_have_no_density_estimate(spark):
    reviews = table(
        spark,
        {"bank_code": "string", "text_length": "bigint"},
        ("A", 9),
        ("A", 9),
        (None, 50),
    )
    assert collect_sorted_rows(profiling.text_length_histogram(reviews, bins=2)) == [
        ("A", 0, 9.0, 9.0, 2),
        ("A", 1, 9.0, 9.0, 0),
    ]
    assert profiling.estimate_text_length_density(reviews).isEmpty()


def test_approx_bank_profile_is_within_tolerance(spark):
    large_df = spark.range(60_000).selectExpr(
        "'big' AS bank_code",
        "string(id % 40000) AS review_id",
        "string(id % 500) AS user_name",
        "repeat('é', int(id % 1000)) AS review_text",
    )
    edge_case_df = table(
        spark,
        dict(large_df.dtypes),
        ("odd", "", None, None),
        ("odd", " ", None, None),
        (None, "x", "x", "x"),
    )
    large_profile, edge_case_profile = collect_sorted_rows(
        profiling.approx_bank_profile(large_df.union(edge_case_df))
    )
    assert large_profile[:2] == ("big", 60_000)
    assert large_profile[2:4] == pytest.approx((40_000, 500), rel=0.03)
    assert large_profile[4:] == pytest.approx((500, 950), abs=5)
    assert edge_case_profile == ("odd", 2, 2, 0, None, None)
