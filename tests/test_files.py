import json

import pytest

from starsift.schemas import APP_INFO, RAW_REVIEWS, THEMED_REVIEWS
from starsift.sources import files
from starsift.validation import InvalidInputError
from tests.support import (
    collect_in_ingest_order,
    collect_sorted_rows,
    stored,
    table,
    texts,
)

EDGE_CASE_TEXTS = [
    'say "hi", twice ""',
    '"',
    "back\\slash\\",
    '\\"',
    "a\nb\r\nc\rd\n",
    "\r",
    " padded\t",
    " ",
    "#hash",
    "N/A",
    "null",
    "nul\0byte",
    "\N{ZERO WIDTH NO-BREAK SPACE}mark \N{GRINNING FACE}",
    "ingest_seq,clean_text\nclean_text",
    "long " * 40_000,
]


@pytest.mark.parametrize(
    "columns",
    [("ingest_seq", "clean_text"), ("clean_text", "ingest_seq")],
    ids="-".join,
)
def test_csv_round_trip_preserves_non_empty_text(spark, tmp_path, columns):
    path = stored(
        texts(spark, *EDGE_CASE_TEXTS, "", None).select(*columns).repartition(3),
        tmp_path / "texts.csv",
    )
    assert collect_in_ingest_order(
        files.read_table(spark, path, THEMED_REVIEWS), "clean_text"
    ) == [*EDGE_CASE_TEXTS, None, None]


def test_csv_round_trips_arrays_as_delimited_strings(spark, tmp_path):
    keywords_df = table(
        spark,
        {"ingest_seq": "bigint", "keywords": "array<string>"},
        (0, ["slow app", "fee"]),
        (1, []),
    )
    path = stored(keywords_df, tmp_path / "lists.csv")
    assert (
        '0,"slow app, fee"' in next((tmp_path / "lists.csv").glob("part-*")).read_text()
    )
    assert collect_sorted_rows(
        files.read_table(spark, path, THEMED_REVIEWS)
    ) == collect_sorted_rows(keywords_df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["unix", "windows"])
@pytest.mark.parametrize("last_header", ["Score", '"Score"'], ids=["plain", "quoted"])
def test_spreadsheet_export_is_read_by_header_and_numbered_in_file_order(
    spark, tmp_path, line_end, last_header
):
    lines = [
        f"BANK_NAME, Notes ,{last_header}",
        '"Zeta ""Z""\nBank",007,4.5',
        "Alpha,,",
        "",
    ]
    (tmp_path / "apps.csv").write_bytes(line_end.join(lines).encode("utf-8-sig"))
    apps = files.read_table(
        spark, str(tmp_path / "apps.csv"), APP_INFO, ["bank_name"], position="line_no"
    )
    assert collect_sorted_rows(apps, "line_no", "bank_name", "notes", "score") == [
        (1, 'Zeta "Z"\nBank', "007", 4.5),
        (2, "Alpha", None, None),
    ]


def test_parses_integers_written_with_a_decimal_point(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(
        f"ingest_seq,thumbs_up\n{2**63 - 1},3.0\n{-(2**63)},\n"
    )
    raw_df = files.read_table(spark, str(tmp_path / "raw.csv"), RAW_REVIEWS)
    assert raw_df.dtypes == [("ingest_seq", "bigint"), ("thumbs_up", "bigint")]
    assert set(collect_sorted_rows(raw_df)) == {(2**63 - 1, 3), (-(2**63), None)}


@pytest.mark.parametrize("cell", ["3.7", '"1,5"', "1e3", str(2**63)])
def test_rejects_malformed_integer(spark, tmp_path, cell):
    (tmp_path / "raw.csv").write_text(f"ingest_seq,thumbs_up\n1,{cell}\n")
    with pytest.raises(Exception, match="thumbs_up is not a whole number"):
        files.read_table(spark, str(tmp_path / "raw.csv"), RAW_REVIEWS).collect()


def test_rows_from_multiple_files_are_numbered_in_file_order(spark, tmp_path):
    (tmp_path / "raw.csv").mkdir()
    (tmp_path / "raw.csv/1.csv").write_text("review_id\nz\n")
    (tmp_path / "raw.csv/2.csv").write_text("review_id\ny\nx\nw\n")
    numbered_df = files.read_table(
        spark, str(tmp_path / "raw.csv"), RAW_REVIEWS, position="ingest_seq"
    )
    assert collect_in_ingest_order(numbered_df, "review_id") == ["z", "y", "x", "w"]


@pytest.mark.parametrize("name", ["table", "table.csv"])
def test_error_message_names_missing_path_or_column(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError, match=name):
        files.read_table(spark, str(tmp_path / name), RAW_REVIEWS)
    with pytest.raises(InvalidInputError, match="lacks required columns: rating"):
        files.read_table(
            spark,
            stored(texts(spark, "x"), tmp_path / name),
            RAW_REVIEWS,
            ["ingest_seq", "rating"],
        )


def test_json_report_round_trips_as_single_utf8_document(spark, tmp_path):
    report = spark.sql(
        "SELECT map('Épargne', struct(2L AS n, double(NULL) AS std)) AS banks, array('b', NULL) AS ids"
    )
    files.write_json_report(report, str(tmp_path / "report.json"))
    (part_file,) = (tmp_path / "report.json").glob("part-*")
    assert json.loads(part_file.read_text("utf-8")) == {
        "banks": {"Épargne": {"n": 2, "std": None}},
        "ids": ["b", None],
    }
    assert (
        files.read_json_report(
            spark, str(tmp_path / "report.json"), report.schema
        ).collect()
        == report.collect()
    )


def test_write_overwrites_only_previous_output(spark, tmp_path):
    output_path = stored(texts(spark, "old"), tmp_path / "output")
    assert collect_in_ingest_order(
        files.write_and_reopen(texts(spark, "new"), output_path), "clean_text"
    ) == ["new"]

    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="other than an earlier output"):
            files.write_table(texts(spark, "x"), str(path))
    with pytest.raises(FileExistsError, match="also an input"):
        files.write_table(spark.read.parquet(output_path), output_path)
    assert (tmp_path / "notes.txt").read_text() == "keep me"
