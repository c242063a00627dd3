import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starsift.jobs import language
from starsift.operators import tagging, topics
from starsift.operators.keywords import extract_linguistic_keywords
from starsift.operators.words import WordForms
from starsift.plans import reuse
from starsift.plans.sizing import BROADCAST_BYTES_SETTING
from starsift.queries import keywords as queries
from starsift.queries.cleaning_sql import PREPROCESS_REVIEWS
from starsift.queries.shared_sql import content_words
from starsift.queries.tables import AnalysisTables
from starsift.schemas import REVIEW_ANNOTATIONS, WORD_FORMS
from starsift.session import settings
from tests.support import (
    assert_same_rows,
    get_data_folder,
    collect_sorted_rows,
    run_sql,
    get_shuffle_row_counts,
    table,
    texts,
)


def test_recovers_synthetic_topics_for_each_bank(spark):
    rng = random.Random(1)
    topics_by_bank = {
        "three": ["login", "fee", "crash"],
        "five": ["login", "card", "loan", "menu", "staff"],
    }
    ground_truth = {}
    rows = [(-1, None, "login0 login1"), (-2, "three", None), (-3, "tiny", "login0")]
    for seq in range(1500):
        bank = rng.choice(list(topics_by_bank))
        ground_truth[seq] = rng.choice(topics_by_bank[bank])
        topic_words = [f"{ground_truth[seq]}{n}" for n in rng.sample(range(8), 4)]
        rows.append(
            (seq, bank, " ".join([*topic_words, "app", f"noise{rng.randrange(30)}"]))
        )
    schema = {"ingest_seq": "bigint", "bank_name": "string", "clean_text": "string"}
    reviews = table(spark, schema, *rows).repartition(4)
    word_forms = WordForms(table(spark, WORD_FORMS))

    assigned = topics.assign_topics(
        reviews, topics.fit_topics(reviews, word_forms), word_forms
    ).collect()

    assert len(assigned) == len(rows)
    edge_cases = {
        row.ingest_seq: (row.topic, row.topic_terms)
        for row in assigned
        if row.ingest_seq < 0
    }
    assert edge_cases == {-1: (None, []), -2: (None, []), -3: (1, ["login0"])}
    labels_by_topic = defaultdict(set)
    for row in (row for row in assigned if row.ingest_seq >= 0):
        labels_by_topic[row.bank_name, row.topic].add(ground_truth[row.ingest_seq])
        assert all(
            term.startswith(ground_truth[row.ingest_seq]) for term in row.topic_terms
        )
    assert sorted(labels_by_topic) == [
        *(("five", n) for n in range(1, 6)),
        *(("three", n) for n in range(1, 4)),
    ]
    assert all(len(labels) == 1 for labels in labels_by_topic.values())


def test_recovers_topic_with_only_rare_words(spark):
    rng, rows = random.Random(2), []
    for subject, vocab_size, reviews in [
        ("login", 110, 600),
        ("fee", 110, 600),
        ("crash", 110, 600),
        ("rare", 60, 80),
    ]:
        rows += [
            [f"{subject}{n}" for n in rng.sample(range(vocab_size), 6)] + ["app"]
            for _ in range(reviews)
        ]
    assert not any(
        word.startswith("rare")
        for word, _ in Counter(w for row in rows for w in row).most_common(300)
    )
    reviews = texts(spark, *map(" ".join, rows)).withColumn("bank_name", F.lit("Alpha"))
    word_forms = WordForms(table(spark, WORD_FORMS))

    assigned = topics.assign_topics(
        reviews, topics.fit_topics(reviews, word_forms), word_forms
    ).collect()

    rare_topic_seqs = {
        row.ingest_seq
        for row in assigned
        if all(term.startswith("rare") for term in row.topic_terms)
    }
    assert rare_topic_seqs == set(range(1800, 1880))


def test_vocabulary_too_large_to_broadcast_does_not_shuffle_every_word_occurrence(
    spark, monkeypatch
):
    rng = random.Random(3)
    shuffle_row_counts = []
    original_store = reuse._store
    rows = [
        [f"{subject}{n}" for n in rng.sample(range(16), 12)]
        for subject in ["login", "fee", "crash"] * 1000
    ]
    reviews = texts(spark, *map(" ".join, rows)).withColumn("bank_name", F.lit("Alpha"))

    def record_shuffles_and_store(df, folder):
        df.collect()
        shuffle_row_counts.extend(get_shuffle_row_counts(df))
        return original_store(df, folder)

    monkeypatch.setattr(reuse, "_store", record_shuffles_and_store)
    no_broadcast_conf = {
        BROADCAST_BYTES_SETTING: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, {**no_broadcast_conf, "spark.sql.adaptive.enabled": "false"}):
        model = topics.fit_topics(reviews, WordForms(table(spark, WORD_FORMS)))

    word_counts = Counter(word for row in rows for word in row)
    assert dict(collect_sorted_rows(model, "word", "count")) == word_counts
    assert len(rows) <= sum(shuffle_row_counts) < word_counts.total()


def test_topics_are_independent_of_shuffle_partition_count(spark):
    rng = random.Random(4)
    schema = {"ingest_seq": "bigint", "bank_name": "string", "clean_text": "string"}
    rows = [
        (None, "Alpha", "fee0 fee1"),
        (None, "Alpha", "fee1"),
        (7, "Alpha", "fee2"),
        (7, "Mute", ""),
    ]
    for seq, subject in enumerate(["login", "fee", "crash"] * 600):
        words = [f"{subject}{n}" for n in rng.sample(range(9), 3)]
        rows.append((seq, "Alpha", " ".join([*words, f"noise{rng.randrange(40)}"])))
    reviews = table(spark, schema, *rows)
    word_forms = WordForms(table(spark, WORD_FORMS))
    unseen = [
        (-1, "Alpha", "novel"),
        (-2, "Beta", "fee0"),
        (-3, "Alpha", "novel fee0"),
        (-4, "Alpha", "fee0"),
    ]

    def fit_and_assign(num_partitions):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            model = topics.fit_topics(reviews, word_forms, iterations=1)
            return collect_sorted_rows(
                topics.assign_topics(
                    reviews.union(table(spark, schema, *unseen)), model, word_forms
                )
            )

    assigned = fit_and_assign(6)

    assert_same_rows(assigned, fit_and_assign(1))
    by_key = {row[:2]: row[2:] for row in assigned}
    assert len(by_key) == len(assigned) and set(by_key) == {
        row[:2] for row in rows + unseen
    }
    assert (
        by_key[7, "Mute"]
        == by_key[-1, "Alpha"]
        == by_key[-2, "Beta"]
        == (None, None, [])
    )
    assert by_key[-3, "Alpha"] == by_key[-4, "Alpha"]
    assert (
        by_key[None, "Alpha"][0]
        == by_key[7, "Alpha"][0]
        == by_key[-4, "Alpha"][0]
        is not None
    )


def test_returns_one_row_per_processed_review_and_three_to_five_topics_per_large_bank(
    spark,
):
    folder = get_data_folder("sf0.01")
    assigned = queries.discover_review_topics(spark, folder).toPandas()
    assert sorted(assigned.ingest_seq) == sorted(
        run_sql(folder, PREPROCESS_REVIEWS)["ingest_seq"].to_pylist()
    )
    large_banks = (
        assigned.groupby("bank_name").topic.agg(["size", "nunique"]).query("size >= 50")
    )
    assert large_banks["nunique"].between(3, 5).all()
    words = content_words("processed", "ingest_seq", "clean_text")
    sql = f"WITH processed AS ({PREPROCESS_REVIEWS} WHERE bank_name NOTNULL) SELECT DISTINCT ingest_seq FROM {words}"
    assert set(assigned.dropna(subset="topic").ingest_seq) == set(
        run_sql(folder, sql)["ingest_seq"].to_pylist()
    )


def test_tagger_tags_known_words_and_infers_unseen_words_from_context(spark):
    rows = []
    for seq, place in enumerate(["aton", "beton", "ceton"]):
        sentence = [
            ("the", "the", "DET"),
            ("fees", "fee", "NOUN"),
            ("in", "in", "ADP"),
            (place, place, "PROPN"),
        ]
        sentence += [("rose", "rise", "VERB"), (str(seq), str(seq), "NUM")]
        rows += [
            (seq, "token", pos, word, lemma, tag, tag == "DET")
            for pos, (word, lemma, tag) in enumerate(sentence)
        ]
        rows += [
            (seq, "entity", 3, f"{place} ", None, "GPE", None),
            (seq, "token", 9, "untagged", None, None, None),
        ]
    tagger = tagging.fit_tagger(table(spark, REVIEW_ANNOTATIONS, *rows, *rows[:3]))

    reviews = texts(
        spark, "The FEES in Newtown rose 77 the", None, column="review_text"
    )
    annotated = tagging.annotate_reviews(reviews, tagger)

    assert annotated.dtypes == list(REVIEW_ANNOTATIONS.items())
    assert [row[1:] for row in collect_sorted_rows(annotated)] == [
        ("chunk", 0, "the fees", None, None, None),
        ("chunk", 3, "newtown", None, None, None),
        ("entity", 3, "newtown", None, "GPE", None),
        ("token", 0, "the", "the", "DET", True),
        ("token", 1, "fees", "fee", "NOUN", False),
        ("token", 2, "in", "in", "ADP", False),
        ("token", 3, "newtown", "newtown", "PROPN", False),
        ("token", 4, "rose", "rise", "VERB", False),
        ("token", 5, "77", "77", "NUM", False),
        ("token", 6, "the", "the", "DET", True),
    ]
    assert collect_sorted_rows(extract_linguistic_keywords(annotated)) == [
        (0, ["the fees", "newtown", "fee", "rise"])
    ]


def test_tokenizes_every_review_containing_letters_in_any_script(spark, tmp_path):
    tables = AnalysisTables(spark, get_data_folder("sf0.01"))
    inputs = (tables.path("raw_reviews"), tables.path("review_annotations"))
    result = language.train_review_tagger(spark, *inputs, str(tmp_path))
    with_letters = tables.read("raw_reviews").where(
        F.col("review_text").rlike(r"\p{L}")
    )
    assert with_letters.join(
        result.annotations.where("kind = 'token'"), "ingest_seq", "left_anti"
    ).isEmpty()
    agreement = collect_sorted_rows(result.agreement, "kind", "precision", "recall")
    assert len(agreement) == 3 and all(
        min(metrics) >= 0.8 for _, *metrics in agreement
    ), agreement

    reviews = texts(spark, "Cafe\u0301 ጥሩ_2FA!", column="review_text")
    tokens = tagging.annotate_reviews(
        reviews, spark.read.parquet(result.tagger_path)
    ).where("kind = 'token'")
    assert collect_sorted_rows(tokens, "pos", "text") == list(
        enumerate(["cafe\u0301", "ጥሩ", "2fa", "!"])
    )


@pytest.fixture(scope="module")
def held_out_spans(spark):
    """Return the external tagger's spans for a 20% holdout, joined to predictions from a tagger fit on the rest."""
    tables = AnalysisTables(spark, get_data_folder("sf0.1"))
    annotations = tables.read("review_annotations")
    is_held_out = F.pmod(F.hash("ingest_seq"), F.lit(5)) == 0
    expected = (
        annotations.where(is_held_out).withColumn("text", F.trim("text")).distinct()
    )
    reviews = tables.read("raw_reviews").join(expected, "ingest_seq", "left_semi")
    actual = tagging.annotate_reviews(
        reviews, tagging.fit_tagger(annotations.where(~is_held_out))
    )
    return expected.toPandas().merge(
        actual.toPandas(),
        "left",
        ["ingest_seq", "kind", "pos"],
        suffixes=("", "_found"),
    )


@pytest.mark.parametrize(
    ("kind", "field", "least"),
    [
        ("token", "tag", 0.97),
        ("token", "lemma", 0.97),
        ("chunk", "text", 0.9),
        ("entity", "tag", 0.9),
    ],
)
def test_tagger_agrees_with_held_out_annotations(held_out_spans, kind, field, least):
    spans = held_out_spans[held_out_spans.kind == kind].dropna(subset=field)
    assert (spans[field] == spans[f"{field}_found"]).mean() >= least
