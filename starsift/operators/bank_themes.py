"""Per-bank aggregations of review themes.

``bank_theme_profiles`` aggregates themed reviews into one nested row per bank. Every other table in this module is
derived from those profiles, so a job that needs several of them scans the reviews only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import collect_in_order
from starsift.functions.text import truncate_text
from starsift.operators.theme_stats import count_mentions
from starsift.operators.themes import DEFAULT_THEME
from starsift.plans.ranking import top_n_per_group
from starsift.schemas import REVIEW_ORDER, ROW_KEY

TOP_THEMES = 5
EXAMPLES_PER_THEME = 3
EXAMPLE_LENGTH = 100

# Coverage thresholds for a reliable analysis: total reviews, and themes with examples for each bank.
MIN_REVIEWS = 400
MIN_THEMES_PER_BANK = 2

_EMPTY_EXAMPLES_EXPR = (
    f"cast(array() as array<struct<{ROW_KEY}: bigint, example_text: string>>)"
)
_TOP_THEME_SHARE_EXPR = (
    "100 * aggregate(top_themes.mentions, 0L, (total, n) -> total + n) / total_reviews"
)


def bank_theme_profiles(
    themed_reviews: DataFrame, examples: int = 0, text_column: str = "clean_text"
) -> DataFrame:
    """Return one row per ``bank_name``, including null, with ``total_reviews``, ``themes`` and ``top_themes``.

    ``themes`` is an array of ``struct<theme, mentions, examples>`` for every observed theme, sorted by mentions
    descending. ``top_themes`` holds the first five; a bank with a single non-default theme is padded with the default
    theme, with zero mentions. Requesting ``examples`` scans ``themed_reviews`` a second time.
    """
    counts = count_mentions(themed_reviews, ["bank_name"])
    if examples:
        counts = counts.join(
            _collect_earliest_reviews(themed_reviews, examples, text_column),
            ["bank_name", "theme"],
            "left",
        )
    examples_expr = (
        f"coalesce(examples, {_EMPTY_EXAMPLES_EXPR})"
        if examples
        else _EMPTY_EXAMPLES_EXPR
    )
    entry = F.expr(
        f"if(theme IS NULL, NULL, struct(theme, mentions, {examples_expr} AS examples))"
    )
    profiles = counts.groupBy("bank_name").agg(
        F.sum("first_mentions").alias("total_reviews"),
        F.array_compact(collect_in_order(entry, F.negative("mentions"), "theme")).alias(
            "themes"
        ),
    )
    padding = f"struct('{DEFAULT_THEME}' AS theme, 0L AS mentions, {_EMPTY_EXAMPLES_EXPR} AS examples)"
    needs_padding = f"size(themes) = 1 AND themes[0].theme != '{DEFAULT_THEME}'"
    return profiles.selectExpr(
        "*",
        f"if({needs_padding}, concat(themes, array({padding})), slice(themes, 1, {TOP_THEMES})) AS top_themes",
    )


def _collect_earliest_reviews(
    themed_reviews: DataFrame, limit: int, text_column: str
) -> DataFrame:
    order_by = [name for name in REVIEW_ORDER if name in themed_reviews.columns]
    candidates = themed_reviews.select(
        "bank_name",
        *order_by,
        truncate_text(F.col(text_column), EXAMPLE_LENGTH).alias("example_text"),
        F.explode(F.array_distinct("identified_themes")).alias("theme"),
    )
    earliest = top_n_per_group(
        candidates, ["bank_name", "theme"], order_by, limit, "place"
    )
    example = F.struct(ROW_KEY, "example_text")
    return earliest.groupBy("bank_name", "theme").agg(
        collect_in_order(example, "place").alias("examples")
    )


def _drop_null_banks(profiles: DataFrame) -> DataFrame:
    return profiles.filter("bank_name IS NOT NULL")


def top_themes_by_bank(profiles: DataFrame) -> DataFrame:
    """Return one row per bank and top theme, with the bank's review count and distinct theme count."""
    return (
        _drop_null_banks(profiles)
        .selectExpr("*", "posexplode(top_themes) AS (place, entry)")
        .selectExpr(
            "bank_name",
            "place + 1 AS theme_rank",
            "entry.theme",
            "entry.mentions",
            "total_reviews",
            "bigint(size(themes)) AS unique_themes",
        )
    )


def theme_examples(profiles: DataFrame) -> DataFrame:
    """Return one row per example of each bank's top themes. ``profiles`` must have been built with examples."""
    themes = _drop_null_banks(profiles).selectExpr("bank_name", "inline(top_themes)")
    examples = themes.selectExpr(
        "bank_name", "theme", "posexplode(examples) AS (place, example)"
    )
    return examples.selectExpr(
        "bank_name", "theme", "place + 1 AS example_rank", "example.*"
    )


def _slot(index: int, name: str) -> list[str]:
    entry = f"get(top_themes, {index})"
    return [
        f"coalesce({entry}.theme, '') AS {name}",
        f"coalesce({entry}.mentions, 0) AS {name}_count",
    ]


def theme_metrics(profiles: DataFrame) -> DataFrame:
    """Return each bank's top two themes with their counts and percentages of reviews.

    Coverage is the top themes' mentions per 100 reviews. It can exceed 100 because a review can have several themes.
    """
    theme_exprs = []
    for index, name in enumerate(("top_theme", "second_theme")):
        percentage_expr = f"100 * coalesce(get(top_themes, {index}).mentions, 0) / total_reviews AS {name}_percentage"
        theme_exprs += [*_slot(index, name), percentage_expr]
    return _drop_null_banks(profiles).selectExpr(
        "bank_name",
        "total_reviews",
        *theme_exprs,
        "bigint(size(themes)) AS unique_themes",
        f"{_TOP_THEME_SHARE_EXPR} AS theme_coverage_percentage",
    )


def theme_summary_wide(profiles: DataFrame) -> DataFrame:
    """Return one wide row per bank with each top theme's name, count and example, plus an ``ALL BANKS`` total row."""
    theme_exprs = []
    for index in range(TOP_THEMES):
        entry = f"get(top_themes, {index})"
        name = f"theme_{index + 1}"
        example = (
            f"coalesce(get({entry}.examples, 0).example_text, 'No examples available')"
        )
        theme_exprs += [
            *_slot(index, name),
            f"if({entry} IS NULL, '', {example}) AS {name}_example",
        ]
    banks = _drop_null_banks(profiles).selectExpr(
        "bank_name",
        "total_reviews",
        "bigint(size(themes)) AS unique_themes_count",
        f"{_TOP_THEME_SHARE_EXPR} AS review_with_themes_percentage",
        *theme_exprs,
    )
    totals = (
        _drop_null_banks(profiles)
        .selectExpr(
            "total_reviews", "posexplode_outer(top_themes.theme) AS (place, theme)"
        )
        .selectExpr(
            "sum(if(place > 0, 0, total_reviews)) AS reviews",
            "size(collect_set(theme)) AS themes",
        )
    )
    all_banks = totals.filter("reviews > 0").selectExpr(
        "'ALL BANKS' AS bank_name",
        "reviews AS total_reviews",
        "bigint(themes) AS unique_themes_count",
        "100D AS review_with_themes_percentage",
        "'Overall Summary' AS theme_1",
        "reviews AS theme_1_count",
        "'Aggregated across all banks' AS theme_1_example",
    )
    return banks.unionByName(all_banks, allowMissingColumns=True)


def bank_theme_matrix(profiles: DataFrame) -> DataFrame:
    """Return a heatmap cell for every bank and every theme in any bank's top five.

    ``mentions`` is 0 for themes outside the bank's own top five.
    """
    top_themes = _drop_null_banks(profiles).selectExpr(
        "bank_name", f"slice(themes, 1, {TOP_THEMES}) AS leading"
    )
    theme_axis = (
        top_themes.select(F.explode("leading.theme").alias("theme"))
        .agg(F.collect_set("theme"))
        .scalar()
    )
    cells = top_themes.withColumn("axis", theme_axis).select(
        "bank_name", "leading", F.explode("axis").alias("theme")
    )
    return cells.selectExpr(
        "bank_name",
        "theme",
        "coalesce(map_from_arrays(leading.theme, leading.mentions)[theme], 0) AS mentions",
    )


def coverage_flags() -> list[Column]:
    """Return boolean aggregates over profiles that check the total review count and each bank's themes and examples."""

    def all_banks_have_min_themes(themes_column: str) -> Column:
        return F.expr(
            f"coalesce(bool_and(size({themes_column}) >= {MIN_THEMES_PER_BANK}) FILTER (WHERE bank_name IS NOT NULL), false)"
        )

    return [
        F.expr(f"coalesce(sum(total_reviews), 0) >= {MIN_REVIEWS}").alias(
            f"min_{MIN_REVIEWS}_reviews"
        ),
        all_banks_have_min_themes("top_themes").alias(
            f"min_{MIN_THEMES_PER_BANK}_themes_per_bank"
        ),
        all_banks_have_min_themes("themes").alias("theme_examples_provided"),
    ]


def coverage_checks(profiles: DataFrame) -> DataFrame:
    """Evaluate ``coverage_flags`` as a single row. Every observed theme has an example; a padding theme does not."""
    return profiles.agg(*coverage_flags())
