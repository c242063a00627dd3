"""Check each deterministic analysis against its reference SQL, on both regular and edge-case tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from starsift.plans.sizing import BROADCAST_BYTES_SETTING, INLINE_ROWS_SETTING
from starsift.queries.catalog import ANALYSES
from tests.awkward_tables import write_edge_case_tables
from tests.support import assert_matches_sql, get_data_folder

SQL_STATEMENTS = {
    name: statement
    for name, analysis in ANALYSES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{analysis.__module__}_sql"), name.upper(), None
        )
    )
}

# Together, these cover every join and dictionary lookup with a fallback plan for inputs too large to broadcast.
QUERIES_WITH_LARGE_INPUT_PLANS = (
    "flatten_review_payloads",
    "fill_missing_values",
    "score_with_both",
    "tokenize_reviews",
    "lemmatize_reviews",
    "tfidf_weights",
    "word_frequencies",
    "word_cloud_terms",
    "theme_scores",
    "assign_themes",
    "rating_sentiment_correlation",
    "load_banks",
    "attach_bank_name",
    "rescore_warehouse",
    "reconcile_warehouse",
    "bank_rating_summary",
    "reviews_for_bank",
    "stream_load_reviews",
    "stream_top_themes",
)

# Together, these cover string, numeric and struct lookups in dictionaries too large to inline as literals.
QUERIES_WITH_BROADCAST_DICTIONARIES = (
    "score_with_both",
    "lemmatize_reviews",
    "tfidf_weights",
    "stream_enrich_reviews",
)

CASES = [
    *(("ordinary", name) for name in SQL_STATEMENTS),
    *(("awkward", name) for name in SQL_STATEMENTS),
    *(("nothing_is_small", name) for name in QUERIES_WITH_LARGE_INPUT_PLANS),
    *(("long_dictionaries", name) for name in QUERIES_WITH_BROADCAST_DICTIONARIES),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    """Yield a future per selected case. Cases run concurrently because each is mostly single-threaded query planning."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(edge_case_dir)
    non_utc_session = spark.newSession()
    no_broadcast_session = spark.newSession()
    no_inline_session = spark.newSession()
    no_inline_session.conf.set(INLINE_ROWS_SETTING, "0")
    non_utc_session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    for setting in (
        BROADCAST_BYTES_SETTING,
        INLINE_ROWS_SETTING,
        "spark.sql.autoBroadcastJoinThreshold",
    ):
        no_broadcast_session.conf.set(setting, "0")
    variants = {
        "ordinary": (spark, get_data_folder("sf0.001")),
        "awkward": (non_utc_session, str(edge_case_dir)),
        "nothing_is_small": (no_broadcast_session, str(edge_case_dir)),
        "long_dictionaries": (no_inline_session, str(edge_case_dir)),
    }

    def compare(variant, name):
        session, folder = variants[variant]
        assert_matches_sql(
            ANALYSES[name](session, folder), folder, SQL_STATEMENTS[name]
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_analysis_matches_reference_sql(comparisons, case):
    comparisons[case].result()


def test_only_sampling_approximate_search_and_ml_analyses_lack_reference_sql():
    assert ANALYSES.keys() - SQL_STATEMENTS.keys() == {
        "approx_bank_profile",
        "approx_frequent_terms",
        "compare_methods",
        "detect_sentiment_shifts",
        "discover_review_topics",
        "sample_reviews",
        "train_review_tagger",
        "train_sentiment_classifier",
    }
