"""All toxic terms and their obfuscated variants are synthetic test data."""

import math
import random
from fnmatch import fnmatchcase
from itertools import product

import pytest
from pyspark.sql import functions as F

from starsift.llm import queries, toxicity
from starsift.llm.toxicity import (
    THRESHOLD,
    ToxicityLexicon,
    drop_toxic,
    learn_lexicon,
    score_toxicity,
)
from starsift.validation import InvalidInputError
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    corpus,
    generate_words,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import get_data_folder, collect_sorted_rows, table

LEXICON = ToxicityLexicon(
    {"idiot": 1, "loser": 2, "trash": 4, "Shut up": 8},
    ["trash can", "take out the trash"],
)
LABELS_SCHEMA = {"doc_id": "bigint", "toxic": "int"}

# Maps each text to (total matched weight, word count).
EXPECTED_MATCHES = {
    "You IDIOT!": (1, 2),
    "idiot idiot,idiot": (3, 3),
    "idiotic trashy": (0, 2),
    "1d10t and 1o$er": (3, 3),
    "tr@sh$$$ @loser 1337": (6, 3),
    "іdіοt ｔrash id\u200biot": (6, 3),
    "idíot ıdıot TRAS\N{GREEK CAPITAL LETTER ETA} TRASH CA\N{GREEK CAPITAL LETTER NU}": (
        6,
        5,
    ),
    "shut \n - up": (8, 2),
    "the trash can is trash": (4, 5),
    "Take out the trash, loser": (2, 5),
    "fine " * 300_000 + "idiot": (1, 300_001),
    "": (0, 0),
    None: (0, 0),
}


def test_score_uses_normalized_matches_outside_exceptions_and_word_count(spark):
    scores = collect_sorted_rows(
        score_toxicity(corpus(spark, list(enumerate(EXPECTED_MATCHES))), LEXICON),
        "doc_id",
        "toxicity",
    )
    expected = [
        1 / (1 + math.exp(6 - 75 * math.sqrt(weight / (word_count + 100))))
        for weight, word_count in EXPECTED_MATCHES.values()
    ]
    assert [score for _, score in scores] == pytest.approx(expected, rel=1e-12)


def test_obfuscated_text_scores_match_plain_text_reference(spark):
    weights = {
        "moron": 1,
        "trash": 2,
        "shut up": 4,
        "up yours": 8,
        "dolt*": 16,
        "ανόητος": 32,
    }
    exceptions = ["trash can", "can trash talk"]
    vocabulary = "moron morons trash can talk shut up yours dolt doltish adolt fine ανόητος".split()
    substitutions = {
        "o": "oO0оΟóø",
        "a": "aA4аΑä",
        "n": "nNΝñ",
        "h": "hHΗн",
        "s": "sS5ѕｓ",
        "t": "tT7Т",
    }
    substitutions["r"] = ["r", "r\N{ZERO WIDTH SPACE}"]
    rng = random.Random(0)
    plain_docs = [rng.choices(vocabulary, k=rng.randint(0, 30)) for _ in range(500)]

    def obfuscate(word):
        if not word.isascii():
            return rng.choice([word, word.upper(), word.title()])
        return "".join(rng.choice(substitutions.get(letter, letter)) for letter in word)

    def find_spans(words, phrase):
        size = len(phrase.split())
        ngrams = (
            (start, " ".join(words[start : start + size]))
            for start in range(len(words))
        )
        return [
            {*range(start, start + size)}
            for start, ngram in ngrams
            if fnmatchcase(ngram, phrase)
        ]

    def compute_reference_score(words):
        exception_spans = [
            span for phrase in exceptions for span in find_spans(words, phrase)
        ]
        matches = (
            (span, weight)
            for term, weight in weights.items()
            for span in find_spans(words, term)
        )
        total = sum(
            weight
            for span, weight in matches
            if not any(span <= exception_span for exception_span in exception_spans)
        )
        return 1 / (1 + math.exp(-math.sqrt(total / (len(words) + 100))))

    texts = [
        "".join(obfuscate(word) + rng.choice([" ", ", ", "\n"]) for word in words)
        for words in plain_docs
    ]
    scored_df = score_toxicity(
        corpus(spark, list(enumerate(texts))),
        ToxicityLexicon(weights, exceptions, 0, 1),
    )
    assert [
        score for _, score in collect_sorted_rows(scored_df, "doc_id", "toxicity")
    ] == pytest.approx(list(map(compute_reference_score, plain_docs)))


def test_learn_lexicon_keeps_all_terms_from_long_documents_and_enforces_size_limit(
    spark, monkeypatch
):
    toxic_terms = [
        "".join(letters)
        for letters in product("cfghjpqrstvwxzбгджзлпфцчшщюя", repeat=3)
    ]
    shuffled = [
        random.Random(seed).sample(toxic_terms, len(toxic_terms)) for seed in range(5)
    ]
    rows = list(
        enumerate(
            map(
                " ".join,
                [*shuffled, *(generate_words(seed, 50_000) for seed in range(12))],
            )
        )
    )
    labels = table(spark, LABELS_SCHEMA, *((n, int(n < 5)) for n, _ in rows))
    inputs = with_conflicting_columns(
        corpus(spark, rows), "toxic", "word"
    ), with_conflicting_columns(labels, "text")
    assert (
        learn_lexicon(*inputs).weights.keys() == set(toxic_terms)
        and len(toxic_terms) > 20_000
    )
    monkeypatch.setattr(toxicity, "MAX_LEXICON_BYTES", -1)
    with pytest.raises(InvalidInputError, match="fewer examples"):
        learn_lexicon(corpus(spark, [(0, "bad"), (9, "good")]), labels)


def test_stem_matches_word_prefixes_outside_exceptions(spark):
    lexicon = ToxicityLexicon({"dolt*": 1, "*": 1}, ["dolton"])
    texts = [
        "dolt",
        "D0LTISH people",
        "two dolts.",
        "a soldolt",
        "dol",
        "Dolton is a village",
        "",
        None,
    ]
    assert collect_sorted_rows(
        drop_toxic(corpus(spark, list(enumerate(texts))), lexicon), "doc_id"
    ) == [(n,) for n in range(3, 8)]


def test_learn_lexicon_groups_variants_by_stem_unless_benign_words_share_it(spark):
    def generate_text(seed):
        toxic_terms = [
            f"nitwit{generate_words(seed, 1)[0]}",
            "doltish" if seed % 2 else "dolts",
        ]
        return " ".join(
            generate_words(seed, 60, 300)
            + (toxic_terms if seed % 5 == 0 else ["dolton"] * (seed % 10 == 1))
        )

    labels = table(spark, LABELS_SCHEMA, *((n, int(n % 5 == 0)) for n in range(200)))
    lexicon = learn_lexicon(
        corpus(spark, [(n, generate_text(n)) for n in range(200)]), labels
    )
    assert {term for term, weight in lexicon.weights.items() if weight > 0.9} == {
        "nitwit*",
        "doltish",
        "dolts",
    }
    unseen_df = corpus(spark, [(1, "nitwitted nitwittery"), (2, "dolton dolton")])
    assert collect_sorted_rows(drop_toxic(unseen_df, lexicon), "doc_id") == [(2,)]


def test_handles_duplicates_nulls_conflicting_columns_and_empty_corpus(spark):
    rows = [
        (1, "idiot"),
        (1, "idiot"),
        (2, "kind"),
        (2, "kind"),
        (3, None),
        (None, "loser"),
        (None, ""),
    ]
    docs = with_conflicting_columns(corpus(spark, rows), "toxicity")
    filtered_df = drop_toxic(docs, LEXICON)
    assert collect_sorted_rows(filtered_df, "doc_id", "toxicity") == [
        (2, "mine"),
        (2, "mine"),
        (3, "mine"),
        (None, "mine"),
    ]
    assert_conflicting_columns_preserved(score_toxicity(docs, LEXICON))
    assert score_toxicity(corpus(spark, []), LEXICON).collect() == []


def test_learn_lexicon_finds_toxic_terms_without_bias_from_duplicates(spark):
    def generate_text(seed, extra_words):
        return " ".join(generate_words(seed, 60, 300) + extra_words)

    rows = [
        (n, generate_text(n, ["nitwit", "dolt"] if n % 5 == 0 else []))
        for n in range(200)
    ]
    rows += [
        (n, generate_text(0, ["nitwit", "dolt", "teapot"])) for n in range(200, 700, 5)
    ] + [(1001, None)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (5, 0),
        (6, None),
        (None, 1),
        (5000, 1),
    ]
    lexicon = learn_lexicon(corpus(spark, rows), table(spark, LABELS_SCHEMA, *labels))
    assert {term for term, weight in lexicon.weights.items() if weight > 0.9} == {
        "nitwit",
        "dolt",
    }
    unseen_df = corpus(
        spark,
        [
            (1, generate_text(-1001, ["N1TWIT", "d0lt"])),
            (2, generate_text(-1002, ["teapot"] * 3)),
            (3, ""),
        ],
    )
    assert collect_sorted_rows(drop_toxic(unseen_df, lexicon), "doc_id") == [(2,), (3,)]


@pytest.mark.parametrize(
    "labels", [[], [(1, 1)]], ids=["no labels", "one kind of label"]
)
def test_no_documents_are_dropped_when_a_label_class_is_missing(spark, labels):
    docs = corpus(spark, [(1, "some words"), (2, "some more")])
    assert (
        drop_toxic(
            docs,
            learn_lexicon(docs, table(spark, LABELS_SCHEMA, *labels), exceptions=[]),
        ).count()
        == 2
    )


def test_held_out_labels_do_not_affect_the_lexicon(spark, tmp_path):
    folder = get_data_folder("sf0.001")
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    queries.read(spark, folder, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(str(tmp_path / "labels.parquet"))
    docs = queries.read(spark, folder, "documents")
    assert queries.learn_lexicon_from_labels(
        docs, str(tmp_path)
    ) == queries.learn_lexicon_from_labels(docs, folder)


def test_held_out_recall_and_precision_meet_thresholds(spark):
    true_labels = {
        label["doc_id"]: label["toxic"] for label in stored_rows("sf0.1", "labels")
    }
    scored_rows = queries.toxicity_scores(spark, get_data_folder("sf0.1")).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= THRESHOLD)
        for row in scored_rows
    )
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in true_labels
    ]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_negatives) >= 0.9
        and true_positives / (true_positives + false_positives) >= 0.9
    )
