import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starsift.llm import queries
from starsift.llm.language_id import (
    MAX_BROADCAST_ROWS,
    fit_languages,
    identify_languages,
)
from starsift.plans.joins import HOT_KEY_ROWS_SETTING
from starsift.session import settings
from tests.llm.support import (
    LARGE_INPUT_SETTINGS,
    assert_conflicting_columns_preserved,
    corpus,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_folder, collect_sorted_rows, table

LABELLED_SCHEMA = {"doc_id": "bigint", "text": "string", "lang": "string"}
EXAMPLES = {
    "de": "die katze schläft und die kinder spielen im schönen garten also",
    "en": "the cat is sleeping and the children are playing in the garden also",
    "ru": "кошка спит а дети играют в саду",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, text, lang) for n, (lang, text) in enumerate(EXAMPLES.items())]
    return fit_languages(
        table(
            spark,
            LABELLED_SCHEMA,
            *rows,
            (7, "ignored words", None),
            (8, None, "en"),
            (None, "", "de"),
        )
    )


@pytest.fixture(params=[MAX_BROADCAST_ROWS, 0], ids=["broadcast", "joined"])
def identify(request):
    return lambda docs, model: identify_languages(
        docs, model, broadcast_rows=request.param
    )


def features(word, length):
    return (
        [word]
        if length == 0
        else [
            f" {word} "[start : start + length]
            for start in range(len(word) + 3 - length)
        ]
    )


def brute_force_predict_language(text):
    counts = {
        (lang, length): Counter(
            feature for word in example.split() for feature in features(word, length)
        )
        for lang, example in EXAMPLES.items()
        for length in range(6)
    }
    log_scores = dict.fromkeys(EXAMPLES, 0.0)
    for word in text.split():
        for length in (0, 5, 4, 3, 2, 1):
            if known_features := [
                feature
                for feature in features(word, length)
                if any(counts[lang, length][feature] for lang in log_scores)
            ]:
                for lang in log_scores:
                    lang_counts = counts[lang, length]
                    log_scores[lang] += sum(
                        math.log(lang_counts[feature] / lang_counts.total() or 1e-7)
                        for feature in known_features
                    ) / len(known_features)
                break
    best_lang = max(log_scores, key=log_scores.get)
    return best_lang, 1 / sum(
        math.exp((log_score - log_scores[best_lang]) / math.sqrt(len(text.split())))
        for log_score in log_scores.values()
    )


def test_unseen_words_back_off_to_shorter_ngrams(spark, model, identify):
    texts = [
        "the",
        "also",
        "singing",
        "schönheit",
        "играть",
        "zz",
        "qqq",
        "die cat garten",
        "x" * 40 + "ing also",
    ]
    docs = corpus(spark, list(enumerate(texts)))
    actual = collect_sorted_rows(
        identify(docs, model), "doc_id", "lang_pred", "lang_score"
    )
    expected = [brute_force_predict_language(text) for text in texts]
    assert [lang for _, lang, _ in actual] == [lang for lang, _ in expected]
    assert [score for _, _, score in actual] == pytest.approx(
        [score for _, score in expected]
    )
    assert [lang for _, lang, _ in actual[2:5]] == ["en", "de", "ru"]


def test_handles_edge_case_rows_and_empty_tables(spark, model, identify):
    long_text = "die katze " * 50_000 + "the children " * 100_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !? \u0301"),
        (4, "THE, cat!"),
        (4, "THE, cat!"),
        (5, long_text),
        (None, "Кошка"),
    ]
    docs = with_conflicting_columns(corpus(spark, rows), "lang", "lang_pred")
    predictions_df = identify(docs, model)
    assert [
        lang for _, lang in collect_sorted_rows(predictions_df, "doc_id", "lang_pred")
    ] == ["und", "und", "und", "en", "en", "en", "ru"]
    assert_conflicting_columns_preserved(predictions_df)
    assert identify(corpus(spark, []), model).collect() == []
    untrained_predictions_df = identify_languages(
        docs, fit_languages(table(spark, LABELLED_SCHEMA))
    )
    assert set(
        collect_sorted_rows(untrained_predictions_df, "lang_pred", "lang_score")
    ) == {("und", 0.0)}


def test_fit_keeps_all_features_and_counts_duplicate_rows(spark, model):
    assert collect_sorted_rows(model.groupBy("lang", "length").count()) == [
        (
            lang,
            length,
            len(
                {
                    feature
                    for word in example.split()
                    for feature in features(word, length)
                }
            ),
        )
        for lang, example in EXAMPLES.items()
        for length in range(6)
    ]
    model_with_duplicates = fit_languages(
        table(
            spark, LABELLED_SCHEMA, (1, "ja", "de"), (1, "ja", "de"), (2, "nein", "de")
        )
    )
    frequencies = collect_sorted_rows(
        model_with_duplicates.filter("length = 0"), F.exp("log_frequency")
    )
    assert_same_rows(frequencies, [(1 / 3,), (2 / 3,)])


def test_sampling_keeps_rare_language_and_shuffle_join_matches_broadcast(spark):
    docs = queries.read(spark, get_data_folder("sf0.001"), "documents")
    relabelled_df = docs.withColumn(
        "lang", F.when(F.col("doc_id") == 3, "rare").otherwise(F.col("lang"))
    )
    sampled_model = fit_languages(relabelled_df, examples_per_language=10)
    result_columns = ("doc_id", "lang_pred", "lang_score")
    broadcast_result = collect_sorted_rows(
        identify_languages(docs, sampled_model), *result_columns
    )
    assert broadcast_result[3][1] == "rare"
    with settings(spark, {**LARGE_INPUT_SETTINGS, HOT_KEY_ROWS_SETTING: 50}):
        assert_same_rows(
            collect_sorted_rows(
                identify_languages(docs, sampled_model, broadcast_rows=0),
                *result_columns,
            ),
            broadcast_result,
        )


def test_held_out_accuracy_meets_threshold(spark):
    labels = {doc["doc_id"]: doc["lang"] for doc in stored_rows("sf0.01", "documents")}
    predictions = queries.document_languages(spark, get_data_folder("sf0.01")).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert sum(is_correct) / len(is_correct) >= 0.97
