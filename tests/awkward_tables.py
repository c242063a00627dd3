"""A small set of the standard tables, made up for the tests, with every kind of dirt that the schemas allow.

One bank holds a third of the reviews, and one review is repeated in a fifth of the rows.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starsift.queries.tables import STANDARD_TABLES

NAN = float("nan")

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

_WORDS = (
    "good bad not very slightly never so app apps the a is was I x 2fa login LOG in slow fee fees hidden cost crash "
    "crashed Menu support card ok don't café snake_case 100% ! ! , . ? 4 loved"
).split()

_EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "nice!",
    "nice!!",
    "......",
    "N/A",
    "null",
    '"quoted", with\\ a backslash\\',
    "line one\r\nline two\rthree\nfour ",
    "# not a comment",
    "good\N{GRINNING FACE}app and bad\N{HEAVY BLACK HEART}fee",
    "see http://example.test/a?b=1\N{NO-BREAK SPACE}now awww.nice app http www.",
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}yi app \N{KELVIN SIGN}iosk",
    "cafe\N{COMBINING ACUTE ACCENT} is\N{ZERO WIDTH SPACE}good\N{IDEOGRAPHIC SPACE}very\N{LINE SEPARATOR}bad",
    "ОЧЕНЬ хорошо 很好用的应用",
    "hidden  cost and hidden cost, log\tin",
    "good " * 102 + "not good " + "bad app, slow login! " * 300,
]
_BANKS = [("A", "Vorqanth Bank")] * 5 + [
    ("B", 'Bank, "B"'),
    (" B\t", "BANK B "),
    ("C", "Épargne"),
    ("D", "Unknown"),
    ("E", None),
    (None, "Zeta"),
    ("", ""),
    ("ALL", "all"),
    ("N", "New Bank"),
    ("S", "\N{MATHEMATICAL BOLD CAPITAL A} Bank"),
]
_DATES = [
    None,
    "",
    "last week",
    "2024-02-30",
    "2024-02-29",
    "2024-3-5",
    "3/5/2024",
    "13/5/2024",
    "03/05/24",
    "\N{NO-BREAK SPACE}2023-12-31 \n",
    "2024-03-05T23:30:00-05:00",
    "2024-03-05 soon\nafter",
    "2024-03-05x",
    "1677-12-31",
    "1678-01-01",
    "12/31/2261",
    "2262-01-01",
    "0000-01-01",
    "２０２４-03-05",
]
_RATINGS = [1.0, 1.0, 2.0, 3.0, 4.0, 4.5, 5.0, 5.0, 0.0, 7.0, None, NAN]


def _generate_text(rng: random.Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(_EDGE_CASE_TEXTS)
    return " ".join(rng.choices(_WORDS, k=rng.randint(1, 12)))


def _raw_reviews(rng: random.Random) -> list[tuple]:
    rows = []
    for seq in range(-5, 1500, 3):
        review_id = (
            rng.choice([None, "", " ", " r1 ", "r1", "R1"])
            if rng.random() < 0.1
            else f"r{rng.randrange(300)}"
        )
        text = _generate_text(rng)
        if rng.random() < 0.2:
            review_id = "hot"
            text = rng.choice(["Slow login, not good", "SLOW  login, not good "])
        day = (
            rng.choice(_DATES)
            if rng.random() < 0.3
            else f"2024-0{rng.randint(1, 3)}-0{rng.randint(1, 9)}"
        )
        user, reply, version = (
            rng.choice([None, "", " padded ", "N/A", "1.0", "2.0"]) for _ in range(3)
        )
        bank = rng.choice(_BANKS)
        source = rng.choice(["Store", None])
        rating = rng.choice(_RATINGS)
        thumbs_up = seq % 4 or None
        rows.append(
            (
                seq,
                review_id,
                text,
                rating,
                day,
                user,
                thumbs_up,
                reply,
                *bank,
                source,
                version,
            )
        )
    lonely = [
        ("Fees only", "hidden fees", None),
        ("No theme", "wonderful thanks", NAN),
        ("Too short", "ok", 3.0),
    ]
    for seq, (bank, text, rating) in enumerate(lonely, 2**40):
        rows.append(
            (
                seq,
                f"r{seq}",
                text,
                rating,
                "2024-01-01",
                "u",
                0,
                None,
                bank,
                bank,
                "Store",
                None,
            )
        )
    return rows


def _stored_reviews(rng: random.Random) -> list[tuple]:
    ids = ["", "r1 ", "it's", *(f"r{number}" for number in range(1, 700, 2))]
    return [
        (
            review_id,
            rng.choice([1, 1, 1, 2, 3, 5, 6, 8, 12]),
            _generate_text(rng),
            rng.choice(_RATINGS),
            date(
                rng.choice([2023, 2024]),
                rng.choice([1, 2, 3, 6, 7, 12]),
                rng.choice([1, 28]),
            ),
            rng.choice(
                [
                    "positive",
                    "positive",
                    "negative",
                    "negative",
                    "neutral",
                    "Positive ",
                    "",
                    None,
                ]
            ),
            rng.choice(
                [
                    -1.0,
                    1.0,
                    0.0,
                    -0.0,
                    0.2,
                    -0.6,
                    1.5,
                    None,
                    NAN,
                    rng.uniform(-1, 1),
                    rng.uniform(-1, 1),
                ]
            ),
            "Store",
        )
        for review_id in ids
    ] + [
        (f"flat{n}", 7, "menu", 3.0, date(2024, 5, 1), "neutral", n / 10, "Store")
        for n in range(3)
    ]


def _generate_review_record(rng: random.Random) -> dict:
    record = {
        "reviewId": rng.choice(["", *(f"r{number}" for number in range(40))]),
        "content": _generate_text(rng),
        "score": rng.randint(1, 5),
        "at": rng.choice(
            [
                "2024-01-01T10:00:00",
                "2024-01-02T23:59:59",
                "2024-02-30T00:00:00",
                "2024-01-03",
                "soon",
            ]
        ),
        "userName": "someone",
        "thumbsUpCount": 2**33,
        "replyContent": " thanks ",
        "reviewCreatedVersion": "1.0",
        "extra": {"score": [1]},
    }
    return {
        key: None if rng.random() < 0.1 else value
        for key, value in record.items()
        if rng.random() < 0.9
    }


def _review_responses(rng: random.Random) -> list[tuple]:
    broken = [
        None,
        "",
        "[]",
        "null",
        "<html>",
        '{"error": "busy"}',
        '[{"score": 1}, {"sco',
        "[{}] junk",
        "[{}, 1]",
    ]
    start = datetime(2024, 3, 31, 2, 30)
    rows = [
        (
            0,
            9,
            "app.a",
            1,
            "et",
            True,
            start,
            json.dumps([_generate_review_record(rng) for _ in range(620)]),
        )
    ]
    for response_id in range(1, 120):
        records = json.dumps(
            [_generate_review_record(rng) for _ in range(rng.randint(1, 5))],
            ensure_ascii=rng.random() < 0.5,
        )
        payload = (
            rng.choice([*broken, "[{}, null]", " [{}]\n"])
            if rng.random() < 0.4
            else records
        )
        request = (
            rng.randint(1, 4),
            rng.choice(["app.a", "app.a", "app.b", "app.x"]),
            rng.randint(0, 4),
        )
        fetched_at = start + timedelta(hours=rng.randint(0, 3))
        country = rng.choice(["et", "us", "gb", "US"])
        ok = rng.random() < 0.85
        rows.append((response_id, *request, country, ok, fetched_at, payload))
    return rows + rows[:30]


def _app_responses(rng: random.Random) -> list[tuple]:
    full = '{"title": " App ", "score": 4, "ratings": 10, "reviews": 5, "installs": "1,000+", "genre": "x"}'
    return [
        (1, "app.a", "et", False, full),
        (2, "app.a", "et", True, full[:-5]),
        (3, "app.a", "et", True, f"[{full}]"),
        (4, "app.a", "gb", True, full),
        (6, "app.a", "us", True, full),
        (
            5,
            "app.a",
            "us",
            True,
            '{"title": null, "score": 4.123456789012345, "ratings": null}',
        ),
        (7, "app.b", "gb", True, "{}"),
        (8, "app.c", "de", True, full),
        (9, "app.c", "et", True, "null"),
        (10, "app.x", "et", True, full),
    ]


def _review_annotations(rng: random.Random) -> list[tuple]:
    rows = [
        (
            rng.choice([1, 1, 1, 4, 7, 10, 13, 16, 5]),
            rng.choice(["token", "token", "chunk", "entity", "Token"]),
            rng.randint(-1, 12),
            rng.choice(
                [
                    "",
                    " ",
                    "\tthe app ",
                    "a very slow app",
                    "my  new\N{NO-BREAK SPACE}card",
                    *_WORDS[:9],
                ]
            ),
            rng.choice([None, "", " fee", *_WORDS]),
            rng.choice([None, "NOUN", "VERB", "DET", "ORG", "PERSON", "org"]),
            rng.choice([None, True, False]),
        )
        for _ in range(150)
    ]
    return [*rows, *rows[:20], (19, "token", 0, "the", "the", "DET", True)]


_STATIC_TABLES = {
    "bank_apps": [
        ("A", "app.a", "Vorqanth Bank"),
        ("A2", "app.a", None),
        ("B", "app.b", " B "),
        ("C", "app.c", "C"),
    ],
    "stored_banks": [
        (1, "Vorqanth Bank", "A app"),
        (2, 'Bank, "B"', None),
        (3, "Épargne", ""),
        (4, "No reviews", "Idle"),
        (5, "", "Nameless"),
        (6, "\N{MATHEMATICAL BOLD CAPITAL A} Bank", None),
        (7, "\N{FULLWIDTH LATIN CAPITAL LETTER A} Bank", None),
    ],
    "app_info": [
        (line, "app", title, NAN, None, None, None, None, code, name)
        for line, code, name, title in [
            (9, "A", "Other name", "late"),
            (2, " A", "\tVorqanth Bank\N{NO-BREAK SPACE}", "first"),
            (3, "B", 'Bank, "B"', None),
            (4, "C", None, "no name"),
            (5, "C", "Épargne", "second line for its code"),
            (6, "D", " ", "blank name"),
            (7, "", "Épargne", "empty code"),
            (8, None, "vorqanth bank", " other case "),
            (10, "N", "New Bank", None),
            (11, "E", " New Bank", "second line for its name"),
        ]
    ],
    "theme_taxonomy": [
        ("Access", 3, "Signing in", ["login", "LOG IN", "log in", "2fa", None, ""]),
        ("Fees, costs", 1, None, ["fee", "hidden cost", "cost", "100%", " ok"]),
        ("Faults", 2, "", ["crash", "slow", "(", "\N{GRINNING FACE}"]),
        ("Speed", 2, "Shares an order and a keyword", ["slow"]),
        ("Lóok's", -1, "Accents", ["menu", "CAFÉ", "очень"]),
        ("Help", 5, "Help", ["support"]),
        ("Cards", 6, "Cards", ["card", "kiosk"]),
        ("Unused", 7, "No keywords", []),
    ],
    "sentiment_lexicon": [
        ("good", 0.7, None, False),
        ("bad", -0.9, None, False),
        ("ok", 0.5, None, False),
        ("slow", -0.5, None, False),
        ("app", 0.0, None, False),
        ("so", 0.1, 1.1, False),
        ("very", None, 1.3, False),
        ("slightly", None, 0.0, False),
        ("never", -0.2, 2.0, True),
        ("not", None, None, True),
        ("t", None, None, True),
        ("?", -0.1, None, False),
        ("Menu", 1.0, None, False),
        ("fee", None, None, False),
    ],
    "word_forms": [
        ("the", None, True),
        ("a", None, True),
        ("be", None, True),
        ("is", "be", True),
        ("was", "be", False),
        ("dont", None, True),
        ("apps", "app", False),
        ("fees", "fee", False),
        ("fee", "charge", False),
        ("crashed", "crash", False),
        ("x", "times", False),
        ("loved", "l", False),
        ("good", None, False),
    ],
    "model_weights": [
        ("<bias>", 0.1),
        ("good", 0.2),
        ("bad", -0.3),
        ("slow", -0.1),
        ("not good", -2.5),
        ("don t", -0.7),
        ("4", 0.05),
        ("Menu", 9.0),
    ],
}


def write_edge_case_tables(folder: Path) -> None:
    """Write all the standard tables into ``folder``, rows shuffled. Every call writes the same."""
    rng = random.Random(7)
    makers = (
        _raw_reviews,
        _stored_reviews,
        _review_responses,
        _app_responses,
        _review_annotations,
    )
    tables = {
        **_STATIC_TABLES,
        **{make.__name__.lstrip("_"): make(rng) for make in makers},
    }
    for name, columns in STANDARD_TABLES.items():
        rows = [
            dict(zip(columns, row, strict=True))
            for row in rng.sample(tables[name], len(tables[name]))
        ]
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in columns.items()]
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
