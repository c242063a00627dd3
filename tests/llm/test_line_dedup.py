import random
from collections import defaultdict

from starsift.llm.line_dedup import drop_frequent_lines
from starsift.session import settings
from tests.llm.support import (
    LARGE_INPUT_SETTINGS,
    assert_conflicting_columns_preserved,
    corpus,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

COOKIE_NOTICE = "We use cookies here."
RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def test_keeps_frequent_line_only_in_last_document(spark):
    short_line = COOKIE_NOTICE[:-1]
    rare_line = "only two documents hold this"
    accented_line = "école, école, école, école"
    rows = [
        (
            1,
            f"one\n{COOKIE_NOTICE}\n{short_line}\n{rare_line}\n{rare_line}\n{accented_line}",
        ),
        (
            2,
            f"\t{COOKIE_NOTICE.upper()}\v\r\n{short_line}\n{rare_line}\n{accented_line}\n",
        ),
        (3, COOKIE_NOTICE),
        (4, f"{COOKIE_NOTICE}\n{short_line}\n{accented_line.upper()}\n{COOKIE_NOTICE}"),
    ]
    assert collect_sorted_rows(
        drop_frequent_lines(corpus(spark, rows)), *RESULT_COLUMNS
    ) == [
        (1, f"one\n{short_line}\n{rare_line}\n{rare_line}\n{accented_line}", 6, 1),
        (2, f"{short_line}\n{rare_line}\n{accented_line}\n", 5, 1),
        (3, "", 1, 1),
        (4, rows[3][1], 4, 0),
    ]


def test_matches_brute_force_on_random_texts(spark):
    rng = random.Random(0)
    doc_ids_by_line = defaultdict(set)

    def generate_line():
        content = "é" * rng.choice([0, 14, 15]) + f"ab {rng.randrange(90)}"
        padded = (
            rng.choice(["", "", " ", "\t\r", "\xa0"])
            + content
            + rng.choice(["", "\f "])
        )
        return rng.choice([padded, padded.replace("a", "A"), padded.upper()])

    def should_keep(doc_id, line):
        key = line.encode().strip().lower()
        return (
            len(key.decode()) < 20
            or len(doc_ids_by_line[key]) < 3
            or doc_id == max(doc_ids_by_line[key])
        )

    lines_by_doc = {
        doc_id: [generate_line() for _ in range(rng.randint(1, 12))]
        for doc_id in range(300)
    }
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line[line.encode().strip().lower()].add(doc_id)
    retained_lines = {
        doc_id: [line for line in lines if should_keep(doc_id, line)]
        for doc_id, lines in lines_by_doc.items()
    }
    expected = [
        (
            doc_id,
            "\n".join(retained_lines[doc_id]),
            len(lines),
            len(lines) - len(retained_lines[doc_id]),
        )
        for doc_id, lines in lines_by_doc.items()
    ]
    docs = corpus(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in lines_by_doc.items()]
    )
    assert (
        collect_sorted_rows(drop_frequent_lines(docs), *RESULT_COLUMNS) == expected
        and retained_lines != lines_by_doc
    )


def test_handles_edge_case_rows_and_hot_key(spark):
    duplicate_text = "a line of a row that is there twice"
    rows = [
        (1, f"{COOKIE_NOTICE}\nkept\n" * 50_000),
        (2, None),
        (3, ""),
        (None, COOKIE_NOTICE),
        (4, duplicate_text),
        (4, duplicate_text),
        (5, duplicate_text),
    ]
    rows += [
        (6, f"{COOKIE_NOTICE}\nfirst text"),
        (6, f"second text\n{COOKIE_NOTICE}"),
        (9, COOKIE_NOTICE),
    ]
    with settings(spark, LARGE_INPUT_SETTINGS):
        deduped_df = drop_frequent_lines(
            with_conflicting_columns(corpus(spark, rows), "n_lines")
        )
        assert collect_sorted_rows(deduped_df, *RESULT_COLUMNS) == [
            (1, "kept\n" * 50_000, 100_001, 50_000),
            (2, None, 1, 0),
            (3, "", 1, 0),
            (4, duplicate_text, 1, 0),
            (4, duplicate_text, 1, 0),
            (5, duplicate_text, 1, 0),
            (6, "first text", 2, 1),
            (6, "second text", 2, 1),
            (9, COOKIE_NOTICE, 1, 0),
            (None, COOKIE_NOTICE, 1, 0),
        ]
    assert_conflicting_columns_preserved(deduped_df)


def test_empty_corpus_returns_no_rows(spark):
    assert (
        collect_sorted_rows(drop_frequent_lines(corpus(spark, [])), *RESULT_COLUMNS)
        == []
    )
