import csv
import json
from datetime import date

import pytest

from starsift import cli
from starsift.jobs import (
    analysis,
    collect,
    dashboard,
    insights,
    language,
    preprocess,
    sentiment,
    themes,
)
from starsift.jobs.resources import Resources
from starsift.operators.inference import BatchModel
from starsift.schemas import (
    APP_RESPONSES,
    BANK_APPS,
    MODEL_WEIGHTS,
    RAW_REVIEWS,
    REVIEW_FACTS,
    REVIEW_RESPONSES,
)
from starsift.validation import InvalidInputError
from tests.support import (
    get_data_folder,
    collect_in_ingest_order,
    collect_sorted_rows,
    stored,
    table,
    texts,
)

# Synthetic reviews in a legacy export format: no ingest_seq, plus one extra column.
RAW_CSV = """\
review_id,review_text,rating,review_date,bank_code,bank_name,source,reply_content,review_version,channel
a,"Great app, easy transfer!",5,2024-03-02,A,Alpha,Store,,1.0,web
b,Terrible: the transfer failed,,3/1/2024,A,Alpha,Store,Sorry,,phone
a,"GREAT app,  easy transfer!",4,2024-03-09,A,Alpha,Store,,1.0,web
c,ok,3,2024-03-04,B,Beta,Store,,1.0,web
d,Wonderful! Thank you,5,someday,B,Beta,Store,,1.0,web
"""


@pytest.fixture(scope="module")
def raw_path(tmp_path_factory):
    path = tmp_path_factory.mktemp("raw") / "raw.csv"
    path.write_text(RAW_CSV)
    return str(path)


@pytest.fixture(scope="module")
def analysed(spark, raw_path, tmp_path_factory):
    """Run the full pipeline through the CLI with the default dictionaries and return its output folder."""
    folder = tmp_path_factory.mktemp("analysis")
    cli.main(
        [
            "analyze-reviews",
            "--input",
            raw_path,
            "--output",
            str(folder),
            "--run-date",
            "2024-12-31",
        ],
        spark,
    )
    return folder


def content(folder):
    return "".join(part.read_text() for part in sorted(folder.glob("part-*")))


def read_csv_rows(folder):
    return [
        row
        for part in sorted(folder.glob("part-*"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]


def test_preprocessing_sorts_output_by_date_and_reports_quality_metrics(
    spark, raw_path, tmp_path
):
    result = preprocess.preprocess_reviews(
        spark, raw_path, str(tmp_path / "out.csv"), date(2024, 12, 31)
    )
    output_rows = [
        (r["review_id"], r["review_date"], r["rating"], r["channel"])
        for r in read_csv_rows(tmp_path / "out.csv")
    ]
    assert output_rows == [
        ("b", "2024-03-01", "4.5", "phone"),
        ("a", "2024-03-02", "5.0", "web"),
        ("d", "2024-12-31", "5.0", "web"),
    ]
    assert (result.kept_reviews, result.duplicates_removed) == (3, 1)
    missing_ratings = result.missing_values.filter("column_name = 'rating'")
    assert collect_sorted_rows(missing_ratings, "bank_name", "missing_count") == [
        ("Alpha", 1),
        ("Beta", 0),
    ]


def test_preprocessing_writes_empty_table_when_all_reviews_are_too_short(
    spark, tmp_path
):
    lines = RAW_CSV.splitlines()
    (tmp_path / "short.csv").write_text(f"{lines[0]}\n{lines[4]}\n")
    result = preprocess.preprocess_reviews(
        spark, str(tmp_path / "short.csv"), str(tmp_path / "out")
    )
    assert (result.kept_reviews, result.duplicates_removed, result.reviews.count()) == (
        0,
        0,
        0,
    )


@pytest.mark.parametrize(
    ("text", "error", "message"),
    [
        (None, FileNotFoundError, "input not found"),
        ("", InvalidInputError, "is empty"),
        (RAW_CSV.splitlines()[0], InvalidInputError, "is empty"),
        (RAW_CSV.replace("bank_code", "code"), InvalidInputError, "bank_code"),
    ],
    ids=["absent", "blank", "header only", "column missing"],
)
def test_pipeline_fails_fast_on_invalid_raw_input(
    spark, tmp_path, text, error, message
):
    if text is not None:
        (tmp_path / "raw.csv").write_text(text)
    with pytest.raises(error, match=message):
        analysis.analyze_reviews(
            spark, str(tmp_path / "raw.csv"), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_sentiment_report_is_single_nested_json_document(analysed):
    report = json.loads(content(analysed / sentiment.REPORT_FILE))
    assert (report["analysis_method"], report["confidence_threshold"]) == (
        "lexicon",
        0.5,
    )
    assert report["timestamp"]
    assert report["summary"]["overall"]["positive_percentage"] == 66.67
    assert list(report["summary"]["by_rating"]) == ["4.5", "5"]
    assert (
        report["summary"]["by_bank_and_rating"]["Alpha"]["4.5"]["negative_count"] == 1
    )
    assert [review["review_id"] for review in report["sample_reviews"]] == [
        "b",
        "a",
        "d",
    ]


def test_theme_outputs_are_consistent(analysed):
    report = json.loads(content(analysed / themes.REPORT))
    alpha_analysis = report["bank_analysis"]["Alpha"]
    assert next(iter(alpha_analysis["top_themes"].items())) == (
        "Transaction Performance",
        2,
    )
    examples = alpha_analysis["theme_examples"]["Transaction Performance"]
    assert examples == ["terrible the transfer failed", "great app, easy transfer!"]
    assert len(report["theme_definitions"]) == 8
    assert not any(report["compliance_check"].values())
    assert sorted(
        row["bank_name"] for row in read_csv_rows(analysed / themes.SUMMARY)
    ) == ["ALL BANKS", "Alpha", "Beta"]
    top_themes = {
        row["top_theme"] for row in read_csv_rows(analysed / themes.METRICS_FILE)
    }
    assert top_themes == {"Transaction Performance", "General Feedback"}
    review = next(
        row
        for row in read_csv_rows(analysed / themes.THEMED_REVIEWS_CSV)
        if row["review_id"] == "a"
    )
    assert review["keywords"] == "transfer"
    assert (
        review["identified_themes"]
        == "Transaction Performance, User Interface & Experience, Mobile Banking Features"
    )


def test_insights_skip_sections_with_missing_input(spark, analysed, tmp_path):
    scored_path = str(analysed / sentiment.SCORED_REVIEWS)
    themed_path = str(analysed / themes.THEMED_REVIEWS_CSV)
    insights.export_key_insights(
        spark, str(tmp_path / "all.txt"), scored_path, themed_path
    )
    assert "Reviews analysed: 3\n" in content(tmp_path / "all.txt")
    assert "Mentions of Transaction Performance: 2\n" in content(tmp_path / "all.txt")
    partial_insights = insights.export_key_insights(
        spark, str(tmp_path / "part.txt"), str(tmp_path / "absent"), themed_path
    )
    assert set(collect_sorted_rows(partial_insights, "section")) == {("themes",)}


def test_themes_are_written_when_sentiment_fails_and_rerun_completes_all_outputs(
    spark, raw_path, tmp_path
):
    failed_run = analysis.analyze_reviews(
        spark, raw_path, str(tmp_path), Resources(lexicon=str(tmp_path / "absent"))
    )
    assert {
        name for name, complete in failed_run.outputs.items() if not complete
    } == set(sentiment.OUTPUTS)
    with pytest.raises(ExceptionGroup, match="sentiment"):
        failed_run.reviews()

    rerun = analysis.analyze_reviews(spark, raw_path, str(tmp_path))
    assert all(rerun.outputs.values())
    assert collect_in_ingest_order(rerun.reviews(), "review_id") == ["a", "b", "d"]


@pytest.mark.parametrize("method", ["model", "both"])
@pytest.mark.parametrize("fault", ["missing path", "failing loader"])
def test_sentiment_falls_back_to_lexicon_when_model_fails_to_load(
    spark, tmp_path, method, fault
):
    invalid_resources = Resources(
        str(tmp_path / "absent")
        if fault == "missing path"
        else BatchModel(lambda: 1 / 0)
    )
    reviews_path = stored(texts(spark, "great"), tmp_path / "in")
    output_path = tmp_path / "out"
    result = sentiment.run_sentiment_analysis(
        spark,
        reviews_path,
        str(output_path),
        invalid_resources,
        method=method,
        write_report=False,
    )
    assert collect_sorted_rows(
        result.reviews, "sentiment_score", "analysis_method"
    ) == [(0.7, "lexicon")]
    assert [path.name for path in output_path.iterdir()] == [sentiment.SCORED_REVIEWS]


def test_reports_are_not_truncated_for_many_banks(spark, tmp_path):
    codes = [f"B{n}" for n in range(600)]
    apps_path = stored(
        table(spark, BANK_APPS, *zip(codes, codes, codes, strict=True)),
        tmp_path / "apps",
    )
    response = (1, 1, "B0", 1, "et", True, "2024-01-01T00:00:00", '[{"reviewId": "a"}]')
    responses_path = stored(
        table(spark, REVIEW_RESPONSES, response), tmp_path / "answers"
    )
    raw_df = table(
        spark,
        RAW_REVIEWS,
        *({"ingest_seq": seq, "bank_name": code} for seq, code in enumerate(codes)),
    )
    collect.collect_app_info(
        spark,
        stored(table(spark, APP_RESPONSES), tmp_path / "none"),
        apps_path,
        f"{tmp_path}/a.csv",
    )
    collect.collect_reviews(spark, responses_path, apps_path, f"{tmp_path}/b.csv")
    preprocess.preprocess_reviews(
        spark, stored(raw_df, tmp_path / "raw"), f"{tmp_path}/c.csv"
    )
    reports = ("a_apps_not_found.csv", "b_reviews_per_bank.csv", "c_missing_values.csv")
    assert [len(read_csv_rows(tmp_path / name)) for name in reports] == [600, 600, 1800]


def test_multi_file_export_is_numbered_in_file_name_order(spark, tmp_path):
    header, *lines = RAW_CSV.splitlines()
    (tmp_path / "export").mkdir()
    for name, part in (("é.txt", lines[2:]), ("z.txt", lines[:2])):
        (tmp_path / "export" / name).write_text("\n".join([header, *part]), "utf-8-sig")
    result = preprocess.import_exported_reviews(
        spark, str(tmp_path / "export"), str(tmp_path / "out")
    )
    imported_rows = collect_sorted_rows(
        result.reviews, "ingest_seq", "review_id", "channel"
    )
    assert (imported_rows, result.duplicates_removed) == (
        [(1, "a", "web"), (2, "b", "phone"), (5, "d", "web")],
        1,
    )


def test_dashboard_uses_stored_themes_and_skips_tables_with_missing_input(
    spark, tmp_path
):
    themed_df = table(
        spark,
        {"ingest_seq": "bigint", "identified_themes": "array<string>"},
        (1, ["X", "Y"]),
        (2, ["X"]),
    )
    stored(themed_df, tmp_path / themes.THEMED_REVIEWS)
    result = dashboard.build_dashboard_tables(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert set(result.tables) == {
        "theme_overview",
        "theme_distribution",
        "theme_cooccurrence",
    }
    assert {*result.tables, *result.left_out} == set(dashboard.TABLES)
    assert collect_sorted_rows(
        result.tables["theme_distribution"], "theme", "mentions"
    ) == [("X", 2), ("Y", 1)]


def test_stages_reject_unknown_methods_and_missing_text_column(spark, tmp_path):
    reviews_path = stored(texts(spark, "great"), tmp_path / "in")
    output_path = str(tmp_path / "out")
    with pytest.raises(ValueError, match="unknown sentiment method"):
        sentiment.run_sentiment_analysis(
            spark, reviews_path, output_path, method="guess"
        )
    with pytest.raises(ValueError, match="unknown keyword method"):
        themes.run_thematic_analysis(
            spark, reviews_path, output_path, keyword_method="guess"
        )
    with pytest.raises(InvalidInputError, match="body"):
        sentiment.run_sentiment_analysis(
            spark, reviews_path, output_path, text_column="body"
        )


def test_stages_accept_text_only_input(spark, tmp_path):
    (tmp_path / "in.csv").write_text("body\nslow login\ngreat\n")
    resources = Resources(
        model=stored(table(spark, MODEL_WEIGHTS, ("slow", -1.0)), tmp_path / "model")
    )
    sentiment_result = sentiment.run_sentiment_analysis(
        spark, str(tmp_path / "in.csv"), str(tmp_path), resources, "body", "both"
    )
    assert [
        row["scope"] for row in read_csv_rows(tmp_path / sentiment.SUMMARY_FILE)
    ] == ["overall"]
    assert sentiment_result.report.select("summary.*").columns == ["overall"]
    assert collect_sorted_rows(
        sentiment_result.report, "method_comparison.agreement_percentage"
    ) == [(50.0,)]

    theme_result = themes.run_thematic_analysis(
        spark, str(tmp_path / "in.csv"), str(tmp_path), text_column="body"
    )
    assert collect_sorted_rows(theme_result.reviews, "review_id", "body") == [
        ("1", "slow login"),
        ("2", "great"),
    ]
    assert collect_sorted_rows(
        theme_result.report, "summary.total_reviews", "bank_analysis"
    ) == [(2, {})]


def test_linguistic_keyword_method_uses_stored_annotations(spark, analysed, tmp_path):
    processed_path = str(analysed / analysis.PROCESSED_REVIEWS)
    annotations_path = str(tmp_path / "annotations")
    examples_path = f"{get_data_folder('sf0.01')}/review_annotations.parquet"
    language.train_review_tagger(
        spark, processed_path, examples_path, str(tmp_path), "clean_text"
    )
    result = themes.run_thematic_analysis(
        spark,
        processed_path,
        str(tmp_path),
        Resources(annotations=annotations_path),
        keyword_method="linguistic",
    )
    assert collect_in_ingest_order(result.reviews, "keywords")[0][:2] == [
        "great app",
        "easy transfer",
    ]


def test_trained_model_can_be_loaded_for_scoring(spark, tmp_path):
    history = [
        {
            "review_id": f"{n}{text}",
            "review_text": text,
            "rating": rating,
            "review_date": date(2020 + n, 1, 1),
        }
        for n in range(3)
        for text, rating in (("zippy", 5), ("clunky", 1))
    ]
    reviews_path = stored(table(spark, REVIEW_FACTS, *history), tmp_path / "history")
    model_path = str(tmp_path / "model")
    assert (
        sentiment.train_sentiment_classifier(
            spark, reviews_path, model_path, date(2022, 1, 1)
        ).accuracy
        == 1.0
    )

    unscored_path = stored(texts(spark, "so clunky", "so zippy"), tmp_path / "in")
    result = sentiment.run_sentiment_analysis(
        spark, unscored_path, str(tmp_path), Resources(model_path), write_report=False
    )
    assert (
        result.method,
        collect_in_ingest_order(result.reviews, "sentiment_label"),
    ) == ("model", ["negative", "positive"])


def test_cli_runs_named_query(spark, tmp_path):
    output_path = tmp_path / "latest.csv"
    tables_path = get_data_folder("sf0.001")
    cli.main(
        [
            "run-query",
            "--name",
            "latest_reviews",
            "--tables",
            tables_path,
            "--output",
            str(output_path),
        ],
        spark,
    )
    assert len(read_csv_rows(output_path)) == 20


def test_cli_reports_missing_input_without_traceback(spark, tmp_path):
    with pytest.raises(SystemExit, match="input not found"):
        cli.main(
            [
                "preprocess-reviews",
                "--input",
                str(tmp_path / "absent"),
                "--output",
                str(tmp_path / "out"),
            ],
            spark,
        )


def test_cli_parses_typed_options():
    arguments = "collect-reviews --responses r --bank-apps b --output o --countries gb us --attempts 2".split()
    options = cli.build_parser().parse_args(arguments)
    assert (options.responses_path, options.countries, options.attempts) == (
        "r",
        ["gb", "us"],
        2,
    )
    assert options.reviews_per_bank == 600
    arguments = "run-sentiment-analysis --input i --output o --no-write-report".split()
    assert not cli.build_parser().parse_args(arguments).write_report
