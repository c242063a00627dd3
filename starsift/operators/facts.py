"""Build and query the warehouse's bank dimension and review fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import nan_to_null
from starsift.functions.text import trim_whitespace
from starsift.plans.joins import join_lookup, join_new_columns
from starsift.plans.ranking import deduplicate, with_row_number, top_n
from starsift.plans.sizing import is_broadcastable, collect_if_inlinable
from starsift.schemas import (
    BANKS,
    REVIEW_FACTS,
    REVIEW_ORDER,
    REVIEW_SOURCE,
    ROW_KEY,
    quoted,
)
from starsift.validation import require_columns

REVIEW_COLUMNS = (
    ROW_KEY,
    "review_id",
    "review_text",
    "rating",
    "review_date",
    "bank_code",
)
SENTIMENT_COLUMNS = ("sentiment_label", "sentiment_score")


def _trim_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: trim_whitespace(name) for name in columns})


def find_new_banks(app_info: DataFrame, stored_banks: DataFrame) -> DataFrame:
    """Return each ``bank_name`` not yet stored, with the ``line`` and ``app_name`` of its first ``app_info`` row."""
    require_columns(app_info, ("line_no", "bank_name", "title"), "app info")
    valid_apps = _trim_columns(app_info, "bank_name", "title").filter("bank_name != ''")
    source_banks = valid_apps.groupBy("bank_name").agg(
        F.min_by("title", "line_no").alias("app_name"), F.min("line_no").alias("line")
    )
    return source_banks.join(stored_banks, "bank_name", "left_anti")


def build_new_bank_rows(
    app_info: DataFrame, stored_banks: DataFrame, ids_in_use: DataFrame | None = None
) -> DataFrame:
    """Build dimension rows for the banks returned by ``find_new_banks``.

    New ids are greater than every ``bank_id`` in ``stored_banks`` and ``ids_in_use``, so an orphaned review (one
    whose bank is missing from the dimension) is never attributed to a new bank.
    """
    new_banks = find_new_banks(app_info, stored_banks)
    used_ids = stored_banks.select("bank_id")
    if ids_in_use is not None:
        used_ids = used_ids.union(ids_in_use.select("bank_id"))
    max_id = used_ids.selectExpr("coalesce(max(bank_id), 0)").scalar()
    numbered = with_row_number(
        new_banks,
        ["line", "bank_name"],
        "number",
        known_small=is_broadcastable(app_info),
    )
    return numbered.withColumn("bank_id", F.col("number") + max_id).select(*BANKS)


def match_banks(
    banks: DataFrame, stored_banks: DataFrame, ids_in_use: DataFrame
) -> DataFrame:
    """Match banks by name against a target warehouse, adding their ``stored_id`` there and an ``is_new`` flag.

    A new bank keeps its id unless it collides with ``stored_banks`` or ``ids_in_use``, in which case it is assigned
    one greater than all existing ids.
    """
    used_ids = (
        stored_banks.select("bank_id").union(ids_in_use.select("bank_id")).distinct()
    )
    joined = banks.select(*BANKS).join(
        stored_banks.selectExpr("bank_name", "bank_id AS known_id"), "bank_name", "left"
    )
    flagged = joined.join(
        used_ids.selectExpr("bank_id", "true AS is_taken"), "bank_id", "left"
    )
    max_id = used_ids.union(banks.select("bank_id")).agg(F.max("bank_id")).scalar()
    min_conflict_id = (
        flagged.filter("known_id IS NULL AND is_taken").agg(F.min("bank_id")).scalar()
    )
    remapped_id = F.when(
        F.col("is_taken"), F.col("bank_id") - min_conflict_id + max_id + 1
    )
    stored_id = F.coalesce("known_id", remapped_id, "bank_id").alias("stored_id")
    return flagged.select(*BANKS, stored_id, F.isnull("known_id").alias("is_new"))


def attach_sentiment(reviews: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Left join ``sentiment`` on ``ingest_seq``, adding only the columns that ``reviews`` does not already have."""
    return join_new_columns(reviews, sentiment, ROW_KEY, "left")


def _get_bank_names_by_code(app_info: DataFrame) -> DataFrame:
    require_columns(app_info, ("line_no", "bank_code", "bank_name"), "app info")
    valid_apps = _trim_columns(app_info, "bank_code", "bank_name").filter(
        "bank_code != ''"
    )
    return valid_apps.groupBy("bank_code").agg(
        F.min_by("bank_name", "line_no").alias("bank_name")
    )


def attach_bank_name(reviews: DataFrame, app_info: DataFrame) -> DataFrame:
    """Set ``bank_name`` from the first ``app_info`` row matching the trimmed ``bank_code``, or null if unmatched."""
    trimmed = _trim_columns(reviews.drop("bank_name"), "bank_code")
    return join_lookup(
        trimmed,
        _get_bank_names_by_code(app_info),
        ["bank_code"],
        "left",
        salt_by=[ROW_KEY],
    )


def build_bank_lookup(app_info: DataFrame, banks: DataFrame) -> DataFrame:
    """Build a lookup table from ``bank_code`` to ``bank_name`` and ``bank_id`` for the stored banks."""
    require_columns(banks, ("bank_id", "bank_name"), "the bank table")
    bank_ids = (
        banks.filter("bank_name != ''")
        .groupBy("bank_name")
        .agg(F.min("bank_id").alias("bank_id"))
    )
    return _get_bank_names_by_code(app_info).join(bank_ids, "bank_name")


def filter_valid_ids(reviews: DataFrame) -> DataFrame:
    """Trim ``review_id`` and keep the reviews where it is neither null nor blank."""
    return _trim_columns(reviews, "review_id").filter("review_id != ''")


def filter_missing_ids(reviews: DataFrame) -> DataFrame:
    """Return the reviews that cannot be loaded because their id is null or blank."""
    return reviews.filter(F.coalesce(trim_whitespace("review_id"), F.lit("")) == "")


def to_fact_rows(
    reviews: DataFrame, bank_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Trim the text, set the source and join the lookup table from ``build_bank_lookup``.

    Reviews with no matching bank are dropped unless ``how`` specifies a left join.
    """
    trimmed = _trim_columns(
        reviews.drop("bank_name", "bank_id"), "review_text", "bank_code"
    )
    joined = join_lookup(trimmed, bank_lookup, ["bank_code"], how, salt_by=[ROW_KEY])
    return joined.withColumn("source", F.lit(REVIEW_SOURCE))


def build_review_facts(
    reviews: DataFrame,
    sentiment: DataFrame | None,
    app_info: DataFrame,
    banks: DataFrame,
) -> DataFrame:
    """Build one fact row per ``review_id`` from its earliest version, including ``bank_name``.

    Pass ``sentiment=None`` to skip a join when ``reviews`` already has the label and score columns.
    """
    required_columns = REVIEW_COLUMNS + (SENTIMENT_COLUMNS if sentiment is None else ())
    require_columns(reviews, required_columns, "processed reviews")
    deduplicated = deduplicate(
        filter_valid_ids(reviews.select(*required_columns)), ["review_id"], REVIEW_ORDER
    )
    facts = to_fact_rows(deduplicated, build_bank_lookup(app_info, banks))
    if sentiment is not None:
        require_columns(sentiment, (ROW_KEY, *SENTIMENT_COLUMNS), "sentiment")
        facts = attach_sentiment(facts, sentiment.select(ROW_KEY, *SENTIMENT_COLUMNS))
    return facts.select(*REVIEW_FACTS, "bank_name")


def with_banks(facts: DataFrame, banks: DataFrame, how: str = "inner") -> DataFrame:
    """Add the dimension's ``bank_name`` and ``app_name`` to stored reviews."""
    return join_lookup(
        facts, banks.select(*BANKS), ["bank_id"], how, salt_by=["review_id"]
    )


def reviews_for_bank(facts: DataFrame, banks: DataFrame, bank_name: str) -> DataFrame:
    """Return the stored reviews for an exact bank name, resolving its id first to enable predicate pushdown."""
    bank_ids = banks.filter(F.col("bank_name") == bank_name).select("bank_id")
    if (id_rows := collect_if_inlinable(bank_ids)) is not None:
        return facts.filter(F.col("bank_id").isin([row.bank_id for row in id_rows]))
    matched = join_lookup(
        facts, bank_ids, ["bank_id"], "left_semi", salt_by=["review_id"]
    )
    return matched.select(*map(quoted, facts.columns))


def latest_reviews(facts: DataFrame, count: int = 20) -> DataFrame:
    """Return the most recent stored reviews, breaking ties by id."""
    latest = top_n(facts, [F.desc("review_date"), "review_id"], count, "recency_rank")
    return latest.select("recency_rank", *map(quoted, facts.columns))


def bank_rating_summary(facts: DataFrame, banks: DataFrame) -> DataFrame:
    """Return each bank's review count and mean rating (2 decimals), ranked by descending rating with nulls first."""
    totals = facts.groupBy("bank_id").agg(
        F.count("*").alias("total_reviews"),
        F.round(F.avg(nan_to_null("rating")), 2).alias("avg_rating"),
    )
    summary = banks.join(totals, "bank_id", "left").fillna({"total_reviews": 0})
    order = [F.desc_nulls_first("avg_rating"), "bank_name", "bank_id"]
    ranked = with_row_number(
        summary, order, "place", known_small=is_broadcastable(banks)
    )
    return ranked.selectExpr(
        "bank_name",
        "app_name",
        "total_reviews",
        "avg_rating",
        "int(place) AS list_position",
    )


def bank_sentiment_counts(facts: DataFrame, banks: DataFrame) -> DataFrame:
    """Count reviews per bank and label. A bank without reviews gets one row with a null label and a count of 0."""
    counts = facts.groupBy("bank_id", "sentiment_label").count()
    grouped = banks.join(counts, "bank_id", "left").groupBy(
        "bank_name", "sentiment_label"
    )
    return grouped.agg(F.expr("coalesce(sum(count), 0) AS review_count"))
