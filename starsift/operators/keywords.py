"""Keyword extraction from reviews, using TF-IDF over words and phrases or a tagger's annotations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import collect_in_order, empty_string_array
from starsift.functions.text import trim_whitespace, word_count
from starsift.operators.tfidf import TfIdf
from starsift.operators.theme_stats import theme_ranking_order
from starsift.operators.themes import theme_mentions
from starsift.plans.joins import join_lookup
from starsift.plans.ranking import top_n, top_n_per_group
from starsift.plans.reuse import materialize
from starsift.schemas import ROW_KEY
from starsift.validation import require_choice

KEYWORD_METHODS = ("tfidf", "linguistic", "both")
KEYWORDS_PER_REVIEW = 10

# Entity types and part-of-speech tags that make useful keywords, and the maximum noun phrase length in words.
KEYWORD_ENTITIES = ("ORG", "PRODUCT", "EVENT", "WORK_OF_ART")
KEYWORD_POS_TAGS = ("NOUN", "PROPN", "VERB", "ADJ")
MAX_PHRASE_WORDS = 3

# Sums over many reviews accumulate more floating-point error than single weights, so compare them at lower precision.
_SUM_DECIMAL_PLACES = 6
_SKETCH_MERGE_PARTITIONS = 256


def explode_term_weights(weighted: DataFrame, *keys: str) -> DataFrame:
    """Explode ``term_weights`` into a sparse matrix with ``keys``: one row per review and vocabulary term in it."""
    return weighted.select(*keys, F.inline_outer("term_weights")).filter(
        "term IS NOT NULL"
    )


def _total_weight_order() -> list[Column | str]:
    return [F.round("total_weight", _SUM_DECIMAL_PLACES).desc(), "term"]


def get_top_keywords(weighted: DataFrame, count: int = 50) -> DataFrame:
    """Return the terms with the highest total weight across all reviews."""
    totals = (
        explode_term_weights(weighted)
        .groupBy("term")
        .agg(F.sum("weight").alias("total_weight"))
    )
    return top_n(totals, _total_weight_order(), count, "term_rank").select(
        "term_rank", "term", "total_weight"
    )


def get_top_keywords_by_bank_theme(
    weighted: DataFrame, themes: int = 5, terms: int = 10
) -> DataFrame:
    """Return the highest-weighted terms for each bank's top themes.

    The input needs ``term_weights`` and ``identified_themes``. It is scanned once: each theme mention gets a null
    sentinel term of weight 1, whose total is the mention count used to rank the themes.
    """
    keys = ["bank_name", "theme"]
    with_null_term = "inline(arrays_zip(array_prepend(terms, NULL), array_prepend(weights, 1D))) AS (term, weight)"
    arrays = (
        "coalesce(term_weights.term, array()) AS terms",
        "coalesce(term_weights.weight, array()) AS weights",
    )
    exploded = (
        theme_mentions(weighted)
        .selectExpr(*keys, *arrays)
        .selectExpr(*keys, with_null_term)
    )
    totals = materialize(
        exploded.groupBy(*keys, "term").agg(F.sum("weight").alias("total_weight"))
    )
    counts = totals.filter("term IS NULL AND theme IS NOT NULL").withColumnRenamed(
        "total_weight", "mentions"
    )
    top_themes = top_n_per_group(
        counts, ["bank_name"], theme_ranking_order(), themes, "theme_rank"
    ).select(*keys)
    candidates = join_lookup(
        totals.filter("term IS NOT NULL"),
        top_themes,
        keys,
        "left_semi",
        salt_by=["term"],
    )
    ranked = top_n_per_group(
        candidates, keys, _total_weight_order(), terms, "term_rank"
    )
    return ranked.select(*keys, "term_rank", "term", "total_weight")


def approx_frequent_terms(
    reviews: DataFrame, tfidf: TfIdf, one_in: int = 1000
) -> DataFrame:
    """Find the terms with a relative frequency of at least ``1 / one_in``, without shuffling individual terms.

    Each task keeps a fixed-size frequent-items sketch. It never underestimates a count and overestimates by less than
    half the threshold, so a few terms just below the threshold may be reported as well.
    """
    max_tracked = 10 * one_in
    tokenized = tfidf.attach_terms(reviews.select(tfidf.text_column), "terms")
    merge_key = f"spark_partition_id() % {_SKETCH_MERGE_PARTITIONS} AS merger"
    occurrences = tokenized.selectExpr(merge_key, "explode_outer(terms) AS term")
    partial_sketches = (
        occurrences.filter("term IS NOT NULL")
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(term, {max_tracked}) AS sketch"),
            F.count("*").alias("terms"),
        )
    )
    # Group by a constant so empty input yields no rows; a global aggregate would fail trying to combine zero sketches.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        F.sum("terms").alias("total_terms"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {2 * one_in}))", "total_terms"
    )
    frequent = estimates.filter(f"count * {one_in} >= total_terms")
    return frequent.selectExpr(
        "item AS term", "count AS estimated_count", "total_terms"
    )


def extract_linguistic_keywords(
    annotations: DataFrame, count: int = KEYWORDS_PER_REVIEW
) -> DataFrame:
    """Return each annotated review's first distinct ``keywords``: short noun phrases, entities, then content lemmas."""
    kind = F.col("kind")
    tag = F.col("tag")
    text = trim_whitespace("text")
    candidate = (
        F.when((kind == "chunk") & (word_count("text") <= MAX_PHRASE_WORDS), text)
        .when((kind == "entity") & tag.isin(*KEYWORD_ENTITIES), text)
        .when(
            (kind == "token")
            & tag.isin(*KEYWORD_POS_TAGS)
            & F.expr("is_stop IS NOT TRUE"),
            F.col("lemma"),
        )
    )
    # Pack kind and position into one numeric sort key so Spark can use a hash aggregate instead of a sort aggregate.
    sort_key = F.expr(
        "shiftleft(array_position(array('chunk', 'entity', 'token'), kind), 32) + pos"
    )
    keyword = F.nullif(candidate, F.lit("")).alias("keyword")
    deduplicated = annotations.groupBy(ROW_KEY, keyword).agg(
        F.min(sort_key).alias("place")
    )
    ranked = top_n_per_group(
        deduplicated,
        [ROW_KEY],
        [F.isnull("keyword"), "place", "keyword"],
        count,
        "rank",
    )
    return ranked.groupBy(ROW_KEY).agg(
        F.array_compact(collect_in_order("keyword", "rank")).alias("keywords")
    )


def extract_keywords(
    reviews: DataFrame,
    method: str = "tfidf",
    *,
    tfidf: TfIdf | None = None,
    annotations: DataFrame | None = None,
    count: int = KEYWORDS_PER_REVIEW,
) -> DataFrame:
    """Add ``keywords_tfidf``, ``keywords_linguistic`` or both, plus their concatenation as ``keywords``.

    A keyword that both methods find appears twice. A review without annotations has no linguistic keywords.
    """
    require_choice(method, KEYWORD_METHODS, "keyword method")
    keyword_columns = []
    if method in ("tfidf", "both"):
        if tfidf is None:
            raise ValueError(f"keyword method {method!r} needs TF-IDF settings")
        weighted = tfidf.weigh(reviews)
        reviews = weighted.withColumn(
            "keywords_tfidf", F.slice("term_weights.term", 1, count)
        ).drop("term_weights")
        keyword_columns.append("keywords_tfidf")
    if method in ("linguistic", "both"):
        if annotations is None:
            raise ValueError(f"keyword method {method!r} needs annotations")
        joined = reviews.join(
            extract_linguistic_keywords(annotations, count).toDF(ROW_KEY, "_found"),
            ROW_KEY,
            "left",
        )
        reviews = joined.withColumn(
            "keywords_linguistic", F.coalesce("_found", empty_string_array())
        ).drop("_found")
        keyword_columns.append("keywords_linguistic")
    return reviews.withColumn("keywords", F.concat(*keyword_columns))
