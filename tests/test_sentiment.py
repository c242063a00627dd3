import math
from collections import Counter

import pytest
from pyspark.errors import PythonException

from starsift import defaults
from starsift.operators import sentiment
from starsift.operators.inference import BatchModel
from starsift.operators.linear_model import LinearModel, fit_weights
from starsift.operators.sentiment import Lexicon
from starsift.queries import sentiment as queries
from starsift.queries.sentiment_sql import SCORE_WITH_BOTH
from starsift.schemas import MODEL_WEIGHTS, SENTIMENT_LEXICON
from tests.support import (
    assert_same_rows,
    get_data_folder,
    collect_in_ingest_order,
    collect_sorted_rows,
    run_sql,
    table,
    texts,
)


@pytest.fixture(scope="module")
def lexicon(spark):
    words = [
        ("good", 0.6, None, False),
        ("ok", 0.5, None, False),
        ("bad", -0.5, None, False),
    ]
    return Lexicon(
        table(
            spark,
            SENTIMENT_LEXICON,
            *words,
            ("very", None, 1.5, False),
            ("not", None, None, True),
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    return LinearModel(
        table(
            spark,
            MODEL_WEIGHTS,
            ("<bias>", 0.5),
            ("good", 1.0),
            ("bad", -0.5),
            ("not good", -4.0),
        )
    )


def sigmoid(value):
    return 1 / (1 + math.exp(-value))


def test_lexicon_applies_intensifiers_negations_and_exclamations(spark, lexicon):
    cases = {
        "GOOD": 0.6,
        "very good": 0.9,
        "very good!": 1.0,
        "not good": -0.3,
        "not very good": -0.45,
        "not, good": 0.6,
        "not that good !": 0.75,
        "good good bad": 0.7 / 3,
        "very": 0.0,
        None: 0.0,
    }
    scored = sentiment.score_with_lexicon(texts(spark, *cases), lexicon)
    assert collect_in_ingest_order(scored, "sentiment_score") == pytest.approx(
        [*cases.values()]
    )


def test_score_equal_to_threshold_is_neutral(spark, lexicon):
    reviews = texts(spark, "ok", "bad", "good", "bad!")
    labels = collect_in_ingest_order(
        sentiment.score_with_lexicon(reviews, lexicon), "sentiment_label"
    )
    assert labels == ["neutral", "neutral", "positive", "negative"]
    assert (
        collect_in_ingest_order(
            sentiment.score_with_lexicon(reviews, lexicon, threshold=0.1),
            "sentiment_label",
        )[0]
        == "positive"
    )


def test_starter_lexicon_handles_contractions(spark):
    scored = sentiment.score_with_lexicon(
        texts(spark, "it isn't great"), Lexicon(defaults.starter_lexicon(spark))
    )
    assert collect_in_ingest_order(scored, "sentiment_score") == [-0.35]


def test_linear_model_sums_bias_unigram_and_bigram_weights(spark, model):
    scored = sentiment.score_with_model(
        texts(spark, "good", "not... GOOD", "bad", "?!", None), model
    )
    assert collect_in_ingest_order(scored, "sentiment_label") == [
        "positive",
        "negative",
        "positive",
        "neutral",
        "neutral",
    ]
    assert collect_in_ingest_order(scored, "sentiment_score") == pytest.approx(
        [sigmoid(1.5), -sigmoid(2.5), 0.5, 0, 0]
    )


def test_linear_model_matches_bigrams_in_large_vocabulary(spark):
    bigram_model = LinearModel(
        table(spark, MODEL_WEIGHTS, *((f"w{n} app", -n / 100) for n in range(500)))
    )
    scored = sentiment.score_with_model(
        texts(spark, "w100 app, w499 app w7"), bigram_model
    )
    assert collect_in_ingest_order(scored, "sentiment_score") == pytest.approx(
        [-sigmoid(5.99)]
    )


def test_model_input_is_truncated_by_code_points_unless_input_length_is_none(
    spark, model
):
    reviews = texts(spark, "\N{GRINNING FACE}" * 508 + "good" + " bad" * 9)
    assert collect_in_ingest_order(
        sentiment.score_with_model(reviews, model), "sentiment_score"
    ) == pytest.approx([sigmoid(1.5)])
    assert collect_in_ingest_order(
        sentiment.score_with_model(reviews, model, input_length=None), "sentiment_label"
    ) == ["negative"]


def test_score_with_both_uses_model_label_as_primary(spark, model, lexicon):
    scored = sentiment.score_with_both(
        texts(spark, "good", "not good", " "), model, lexicon
    )
    assert collect_sorted_rows(
        scored, "ingest_seq", "sentiment_label", "lexicon_label", "sentiment_agreement"
    ) == [
        (0, "positive", "positive", 1),
        (1, "negative", "neutral", 0),
        (2, "neutral", "neutral", 1),
    ]


def test_batch_model_respects_batch_size_and_tolerates_bad_record(spark):
    def load_model():
        def predict(batch):
            if len(batch) > 3 or "poison" in batch:
                raise RuntimeError("cannot classify this batch")
            return [
                ({"up": "POSITIVE", "down": "Negative"}.get(text, "mixed"), 0.75)
                for text in batch
            ]

        return predict

    reviews = texts(spark, "up", "poison", "down", " ", None, "up", "sideways")
    scored = sentiment.score_with_model(reviews, BatchModel(load_model, batch_size=3))
    assert collect_in_ingest_order(scored, "sentiment_score") == [
        0.75,
        0,
        -0.75,
        0,
        0,
        0.75,
        0,
    ]
    assert collect_in_ingest_order(scored, "confidence") == [
        0.75,
        0,
        0.75,
        0,
        0,
        0.75,
        0.75,
    ]


def test_batch_model_fails_job_when_every_prediction_raises(spark):
    def load_model():
        return lambda batch: 1 / 0

    with pytest.raises(PythonException, match="ZeroDivisionError"):
        sentiment.score_with_model(
            texts(spark, "good"), BatchModel(load_model)
        ).collect()


def test_fit_weights_matches_hand_computed_naive_bayes(spark):
    rows = [
        ("good good app", 5.0),
        ("Good!", 4.0),
        (None, 5.0),
        ("bad app", 1.0),
        ("good", 3.0),
        ("bad", float("nan")),
    ]
    weights = fit_weights(
        table(spark, {"review_text": "string", "rating": "double"}, *rows),
        min_occurrences=1,
    )
    positive_counts = Counter(["good", "good", "app", "good good", "good app", "good"])
    negative_counts = Counter(["bad", "app", "bad app"])
    terms = positive_counts.keys() | negative_counts.keys()
    expected = {
        term: math.log(
            (positive_counts[term] + 1) / 12 / ((negative_counts[term] + 1) / 9)
        )
        for term in terms
    }
    assert dict(weights.collect()) == pytest.approx(
        {**expected, "<bias>": math.log(4 / 2)}
    )


def test_model_trained_without_labels_predicts_half_probability(spark):
    unrated = table(
        spark, {"review_text": "string", "rating": "double"}, ("good", None)
    )
    predictions = LinearModel(fit_weights(unrated)).predict(unrated)
    assert collect_sorted_rows(
        predictions, "positive_probability", "predicted_label"
    ) == [(0.5, "positive")]


def test_trained_model_is_accurate_on_holdout_reviews(spark):
    folder = get_data_folder("sf0.01")
    predictions = queries.train_sentiment_classifier(spark, folder).collect()
    holdout = run_sql(
        folder, "SELECT review_id FROM stored_reviews WHERE review_date >= '2024-07-01'"
    )
    assert sorted(row.review_id for row in predictions) == sorted(
        holdout["review_id"].to_pylist()
    )
    is_correct = [
        row.predicted_label == row.star_label for row in predictions if row.star_label
    ]
    assert sum(is_correct) / len(is_correct) >= 0.88


def test_compare_methods_sample_matches_full_run_scores(spark):
    folder = get_data_folder("sf0.01")
    columns = [
        "ingest_seq",
        "model_label",
        "model_score",
        "lexicon_label",
        "lexicon_score",
        "agreement",
    ]
    sample = collect_sorted_rows(queries.compare_methods(spark, folder), *columns)
    all_scores = run_sql(
        folder,
        f"SELECT *, sentiment_agreement = 1 AS agreement FROM ({SCORE_WITH_BOTH})",
    )
    expected_by_seq = {
        row["ingest_seq"]: tuple(row.values())
        for row in all_scores.select(columns).to_pylist()
    }
    assert len({row[0] for row in sample}) == 1000
    assert_same_rows(sample, [expected_by_seq[row[0]] for row in sample])
