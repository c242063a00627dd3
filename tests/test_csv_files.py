"""Large CSV files, files with different line endings, and malformed numbers. All records are made up for the tests."""

import csv
import gzip
import io
import math
import random

import pytest

from starsift.queries import cleaning, cleaning_sql
from starsift.schemas import RAW_REVIEWS
from starsift.session import settings
from starsift.sources import csv_files
from starsift.sources.files import read_table
from starsift.validation import InvalidInputError
from tests.support import (
    assert_matches_sql,
    get_data_folder,
    collect_in_ingest_order,
    collect_sorted_rows,
)
from tests.test_files import EDGE_CASE_TEXTS

CSV_FRAGMENTS = [
    "word",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\n\n",
    "\r\n",
    "\r",
    "é中",
    '",',
    ',"',
    "review_id,review_text",
]


def build_split_settings(split_bytes):
    return {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": 1,
    }


def export(records, ending="\n"):
    def escape_field(value):
        return (
            '"' + value.replace('"', '""') + '"'
            if set(value) & set(',"\r\n')
            else value
        )

    return "".join(
        ",".join(map(escape_field, record)) + ending
        for record in [("review_id", "review_text"), *records]
    )


def generate_records(seed, count):
    rng = random.Random(seed)
    return [
        tuple("".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(1, 9))) for _ in "ab")
        for _ in range(count)
    ]


def read_numbered_rows(spark, path):
    df = read_table(spark, str(path), RAW_REVIEWS, position="ingest_seq", as_csv=True)
    return collect_sorted_rows(df, "ingest_seq", "review_id", "review_text")


@pytest.mark.parametrize(
    "ending", ["\n", "\r\n", "\r"], ids=["unix", "windows", "old mac"]
)
def test_split_read_preserves_record_numbers(spark, tmp_path, ending):
    multiline_records = [
        ("lines", "line\n" * 4000),
        ("quoted lines", '"a","b"\n' * 2000),
    ]
    records = [
        *generate_records(1, 1500),
        *multiline_records,
        *((text[:9000], text[:9000]) for text in EDGE_CASE_TEXTS),
    ]
    (tmp_path / "export").write_bytes(export(records, ending).encode("utf-8-sig"))
    with settings(
        spark,
        {
            **build_split_settings(3001),
            "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
        },
    ):
        assert (
            csv_files._read_lf_delimited_lines(spark, str(tmp_path / "export"))
            .select("start")
            .distinct()
            .count()
            > 30
        )
        assert read_numbered_rows(spark, tmp_path / "export") == [
            (seq, *record) for seq, record in enumerate(records, 1)
        ]


@pytest.mark.parametrize(
    "split_bytes", [400, 1 << 20], ids=["large files", "small files"]
)
def test_records_are_numbered_in_file_name_order_across_mixed_line_endings(
    spark, tmp_path, split_bytes
):
    parts = [generate_records(seed, 40) for seed in range(7)]
    (tmp_path / "B.csv").write_bytes(export(parts[0], "\r\n").encode("utf-8-sig"))
    (tmp_path / "a b.csv").write_bytes(export(parts[1]).removesuffix("\n").encode())
    (tmp_path / "a+header only.csv").write_bytes(export([]).upper().encode())
    (tmp_path / "a-empty.csv").write_bytes(b"")
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(export(parts[2], "\r\n\r\n").encode())
    )
    (tmp_path / "d.csv").write_bytes(("\n" + export(parts[3], "\n\n")).encode())
    (tmp_path / "e [100%].csv").write_bytes(export(parts[4], "\r").encode("utf-8-sig"))
    (tmp_path / "f.csv.gz").write_bytes(
        gzip.compress(export(parts[5], "\r").removesuffix("\r").encode())
    )
    (tmp_path / "g.csv").write_bytes(export(parts[6], "\r\r\n").encode())
    with settings(spark, build_split_settings(split_bytes)):
        assert read_numbered_rows(spark, tmp_path) == [
            (seq, *record) for seq, record in enumerate(sum(parts, []), 1)
        ]


def test_reads_lf_and_crlf_records_appended_to_cr_delimited_file(spark, tmp_path):
    (tmp_path / "export").write_bytes(
        export([("a", "1")], "\r").encode() + b'b,"2\n\r"\nc,3\r\nd,4\n'
    )
    assert read_numbered_rows(spark, tmp_path / "export") == [
        (1, "a", "1"),
        (2, "b", "2\n\r"),
        (3, "c", "3"),
        (4, "d", "4"),
    ]


@pytest.mark.parametrize(
    "ending", ["\r\n", "\r", "\r\r\n"], ids=["windows", "old mac", "converted twice"]
)
def test_small_file_with_non_lf_line_endings_preserves_embedded_newlines(
    spark, tmp_path, ending
):
    text = "three\r\nshort\nlines\r"
    (tmp_path / "export").write_bytes(
        export([("a", text), ("b", "last")], ending).encode()
    )
    assert read_numbered_rows(spark, tmp_path / "export") == [
        (1, "a", text),
        (2, "b", "last"),
    ]


def test_split_and_whole_file_reads_match_on_unescaped_quotes_and_irregular_headers(
    spark, tmp_path
):
    text = (
        ',Review_Text,"two\nlines",rating\n'
        + '0,a 5" screen,,4.5\n1,"x\ny",say "hi,\n' * 60
    )
    (tmp_path / "raw.csv").write_text(text)
    whole_file_df = read_table(
        spark, str(tmp_path / "raw.csv"), RAW_REVIEWS, position="ingest_seq"
    )
    with settings(spark, build_split_settings(500)):
        split_df = read_table(
            spark, str(tmp_path / "raw.csv"), RAW_REVIEWS, position="ingest_seq"
        )
    assert split_df.dtypes == whole_file_df.dtypes and collect_sorted_rows(
        split_df
    ) == collect_sorted_rows(whole_file_df)
    assert (
        collect_in_ingest_order(split_df, "review_text")
        == [record[1] for record in csv.reader(io.StringIO(text))][1:]
    )


@pytest.mark.parametrize(
    ("second_file", "error", "message"),
    [
        (
            'review_id,rating\r\n"a,1\r\nb,2\r\n',
            InvalidInputError,
            "2.csv ends inside a quoted value",
        ),
        ("rating,review_id\r\n1,a\r\n", InvalidInputError, "different headers"),
        (
            "review_id,rating\r\na,4d\r\n",
            Exception,
            "rating is not a decimal number: 4d",
        ),
        ("review_id,rating\r\na,1,more\r\n", Exception, "(?i)malformed"),
    ],
    ids=["open quote", "other header", "malformed number", "extra value"],
)
def test_rejects_malformed_file(spark, tmp_path, second_file, error, message):
    (tmp_path / "1.csv").write_bytes(b"review_id,rating\na,1\n")
    (tmp_path / "2.csv").write_bytes(second_file.encode())
    with pytest.raises(error, match=message):
        read_table(spark, str(tmp_path), RAW_REVIEWS, as_csv=True)


@pytest.mark.parametrize("cell", ["4d", "4f", "0x1p2", '"4,5"', "1e999", "four"])
def test_rejects_malformed_double(spark, tmp_path, cell):
    (tmp_path / "raw.csv").write_text(f"ingest_seq,rating\n1,{cell}\n")
    with pytest.raises(Exception, match="rating is not a decimal number"):
        read_table(spark, str(tmp_path / "raw.csv"), RAW_REVIEWS).collect()


def test_parses_doubles_in_common_formats(spark, tmp_path):
    cases = {
        "4": 4,
        " 4.5 ": 4.5,
        "+.5": 0.5,
        "5.": 5,
        "-1.0E-3": -0.001,
        "": None,
        "-Infinity": -math.inf,
    }
    lines = [f"{seq},{cell}\n" for seq, cell in enumerate([*cases, "NaN"])]
    (tmp_path / "raw.csv").write_text("".join(["ingest_seq,rating\n", *lines]))
    *ratings, nan_rating = collect_in_ingest_order(
        read_table(spark, str(tmp_path / "raw.csv"), RAW_REVIEWS), "rating"
    )
    assert ratings == list(cases.values()) and math.isnan(nan_rating)


def test_split_import_matches_reference_sql(spark):
    folder = get_data_folder("sf0.001")
    with settings(spark, build_split_settings(20_000)):
        imported_df = cleaning.import_exported_reviews(spark, folder)
    assert_matches_sql(imported_df, folder, cleaning_sql.IMPORT_EXPORTED_REVIEWS)
