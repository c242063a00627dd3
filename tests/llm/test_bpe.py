import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from starsift.llm import queries
from starsift.llm.bpe import decode_documents, encode_documents
from tests.llm.support import (
    corpus,
    generate_words,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import get_data_folder, collect_sorted_rows

# Synthetic fragments that tokenize differently when split at the wrong position.
FRAGMENTS = [
    *[
        "the",
        "There",
        "internationalisation",
        "it's",
        "'ll",
        "'",
        "''s",
        "!?",
        "2024",
        "<|endoftext|>",
        "<|end",
    ],
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\t\r",
        "\xa0",
        "\x1c",
        "\x85",
        "\x01",
        " " * 130,
        "a" * 150,
        "ab" * 90,
        "-" * 101,
    ],
    *[
        "ΟΔΟΣ",
        "İ",
        "Straße",
        "中文没有空格",
        "🙂",
        "e\u0301",
        "\u1112\u1161\u11ab",
        "a" + "\u0316" * 120 + "\u0301",
    ],
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_with_reference_tokenizer(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return (
        np.array(ids, "<u4").tobytes(),
        len(ids),
        tokenizer.decode(ids, skip_special_tokens=False),
    )


def generate_edge_case_texts():
    rng = random.Random(0)
    return [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40)))) for n in range(120)
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("leaf_length", [9, 200])
def test_chunked_encoding_matches_full_text_encoding(spark, name, leaf_length):
    rows = [
        *generate_edge_case_texts(),
        (-1, "a" * 5001),
        (-2, "".join(generate_words(0, 1500))),
        (-3, "x" + " " * 3000 + "y"),
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoded_df = encode_documents(
        corpus(spark, rows), get_tokenizer_path(name), leaf_length, with_decoded=True
    )
    expected = sorted(
        (doc_id, *encode_with_reference_tokenizer(tokenizer, text))
        for doc_id, text in rows
    )
    assert (
        collect_sorted_rows(encoded_df, "doc_id", "token_ids", "n_tokens", "decoded")
        == expected
    )


def test_lossless_tokenizer_round_trips(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    rows = generate_edge_case_texts()
    decoded_df = decode_documents(
        encode_documents(corpus(spark, rows), path, leaf_length=300), path
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "decoded") == rows
    assert collect_sorted_rows(
        decode_documents(spark.sql("SELECT binary(NULL) AS token_ids"), path), "decoded"
    ) == [("",)]


def test_encodes_edge_case_rows_and_ignores_truncation_and_padding_config(
    spark, tmp_path
):
    tokenizer, truncating_tokenizer = (
        Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json")) for _ in range(2)
    )
    truncating_tokenizer.enable_truncation(2)
    truncating_tokenizer.enable_padding(length=9)
    truncating_tokenizer.save(str(tmp_path / "limited.json"))
    long_text = " ".join(generate_words(0, 60_000, 500))
    other_text = " ".join(generate_words(1, 20_000, 500))
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, long_text),
        (4, long_text),
        (4, other_text),
        (None, other_text),
    ]
    docs = with_conflicting_columns(corpus(spark, rows), "token_ids", "digest")
    encoded_rows = encode_documents(docs, str(tmp_path / "limited.json")).collect()
    expected = [
        (doc_id, *encode_with_reference_tokenizer(tokenizer, text)[:2])
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, encoded_rows), key=hash) == sorted(expected, key=hash)


def test_empty_corpus_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            encode_documents(
                corpus(spark, []), get_tokenizer_path("word_bpe_49k.json")
            ),
            "token_ids",
            "n_tokens",
        )
        == []
    )


def test_token_digests_match_reference_tokenizer(spark):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER_FILE))
    expected = []
    for doc in stored_rows("sf0.001", "documents"):
        ids, n_tokens, text = encode_with_reference_tokenizer(tokenizer, doc["text"])
        expected.append(
            (
                doc["doc_id"],
                n_tokens,
                *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
            )
        )
    assert collect_sorted_rows(
        queries.token_digests(spark, get_data_folder("sf0.001"))
    ) == sorted(expected)
