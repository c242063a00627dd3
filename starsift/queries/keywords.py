"""Tokenization, keyword extraction and topic modeling queries."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import language
from starsift.operators import cooccurrence, keywords, words
from starsift.operators.tfidf import TfIdf
from starsift.operators.themes import assign_themes
from starsift.queries.tables import AnalysisTables
from starsift.schemas import ROW_KEY


def _build_tfidf(tables: AnalysisTables) -> TfIdf:
    return TfIdf(tables.word_forms, "review_text")


def tokenize_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Split each raw review into alphabetic tokens and remove stop words."""
    tables = AnalysisTables(spark, folder)
    tokenized_df = words.tokenize_reviews(
        tables.raw_texts(), tables.word_forms, "review_text"
    )
    return tokenized_df.select(ROW_KEY, "tokens", "token_count")


def lemmatize_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Lemmatize each raw review and remove stop words."""
    tables = AnalysisTables(spark, folder)
    lemmatized_df = words.lemmatize_reviews(
        tables.raw_texts(), tables.word_forms, "review_text"
    )
    return lemmatized_df.select(ROW_KEY, "lemma_text", "lemma_count")


def tfidf_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 5,000 most frequent n-grams (one to three words) with their inverse document frequencies."""
    tables = AnalysisTables(spark, folder)
    return _build_tfidf(tables).fit(tables.raw_texts())


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sparse TF-IDF matrix, with one row per raw review and vocabulary term it contains."""
    tables = AnalysisTables(spark, folder)
    return keywords.explode_term_weights(
        _build_tfidf(tables).weigh(tables.raw_texts()), ROW_KEY
    )


def keywords_per_review(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 terms by TF-IDF weight for each raw review."""
    tables = AnalysisTables(spark, folder)
    return keywords.extract_keywords(
        tables.raw_texts(), tfidf=_build_tfidf(tables)
    ).select(ROW_KEY, "keywords")


def keywords_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 terms by total TF-IDF weight across all raw reviews."""
    tables = AnalysisTables(spark, folder)
    return keywords.get_top_keywords(_build_tfidf(tables).weigh(tables.raw_texts()))


def keywords_linguistic(spark: SparkSession, folder: str) -> DataFrame:
    """Extract keywords from each annotated review: short noun phrases, then named entities, then content lemmas."""
    return keywords.extract_linguistic_keywords(
        AnalysisTables(spark, folder).read("review_annotations")
    )


def keywords_combined(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate the TF-IDF and linguistic keywords of each raw review, in that order."""
    tables = AnalysisTables(spark, folder)
    annotations_df = tables.read("review_annotations")
    keywords_df = keywords.extract_keywords(
        tables.raw_texts(),
        "both",
        tfidf=_build_tfidf(tables),
        annotations=annotations_df,
    )
    count_exprs = (
        "size(keywords_tfidf) AS tfidf_count",
        "size(keywords_linguistic) AS linguistic_count",
    )
    return keywords_df.selectExpr(ROW_KEY, "keywords", *count_exprs)


def keywords_by_bank_theme(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 terms by TF-IDF weight for each of a bank's five most frequent themes."""
    tables = AnalysisTables(spark, folder)
    tfidf = _build_tfidf(tables)
    reviews_df = tables.raw_texts()
    themed_df = assign_themes(reviews_df, tables.taxonomy, "review_text")
    return keywords.get_top_keywords_by_bank_theme(
        tfidf.weigh(themed_df, tfidf.fit(reviews_df))
    )


def approx_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate counts for the n-grams that make up at least 0.1% of all term occurrences."""
    tables = AnalysisTables(spark, folder)
    return keywords.approx_frequent_terms(tables.raw_texts(), _build_tfidf(tables))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each word in the stored reviews, excluding stop words."""
    tables = AnalysisTables(spark, folder)
    return words.word_counts(tables.stored_texts(), tables.word_forms)


def word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 200 most frequent words in each bank's stored reviews, for a word cloud."""
    tables = AnalysisTables(spark, folder)
    return words.word_frequencies(
        tables.with_banks(tables.stored_texts()), tables.word_forms
    )


def word_cloud_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 200 word cloud terms per bank, normalizing plurals and treating collocations as single terms."""
    tables = AnalysisTables(spark, folder)
    return words.word_cloud_terms(
        tables.with_banks(tables.stored_texts()), tables.word_forms
    )


def drivers_and_pain_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequent words in each bank's high-rated and low-rated stored reviews."""
    tables = AnalysisTables(spark, folder)
    return words.find_drivers_and_pain_points(tables.with_banks(tables.stored_texts()))


def group_related_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster keywords by co-occurrence in the stored reviews to suggest new themes."""
    tables = AnalysisTables(spark, folder)
    return cooccurrence.group_related_keywords(tables.stored_texts(), tables.word_forms)


def train_review_tagger(spark: SparkSession, folder: str) -> DataFrame:
    """Train a tagger on the annotated reviews and return the tokens, noun phrases and entities of every raw review."""
    tables = AnalysisTables(spark, folder)
    reviews_path = tables.path("raw_reviews")
    annotations_path = tables.path("review_annotations")
    return language.train_review_tagger(
        spark, reviews_path, annotations_path, tables.output_folder
    ).annotations


def discover_review_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit three to five topics per bank and return each processed review's topic with its top terms."""
    tables = AnalysisTables(spark, folder)
    processed_path = tables.stage(
        "processed_reviews",
        tables.processed_texts().select(ROW_KEY, "bank_name", "clean_text"),
    )
    return language.discover_review_topics(
        spark, processed_path, tables.output_folder, tables.resources()
    )
