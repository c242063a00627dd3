"""Toxicity scoring with a weighted lexicon, either hand-written or learned from labelled documents.

Text is first normalized to undo obfuscation with homoglyphs, leetspeak and invisible characters. A single
Aho-Corasick scan then finds all terms and exception phrases, and the total weight of the terms outside those phrases
is divided by the text length. A term is a word, a phrase, or a stem that matches all of its inflected forms.
"""

import math
import re
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starsift.functions.arrays import ngrams
from starsift.llm.batches import SPACE, character_table, iter_chunks, to_code_points
from starsift.llm.documents import select_keyed_texts, text_or_empty, unique_column_name
from starsift.plans.ranking import deduplicate, sample_rows
from starsift.plans.reuse import materialize, scratch_scope
from starsift.plans.tasks import register_pickle_by_value
from starsift.validation import InvalidInputError, require_columns

register_pickle_by_value(__name__)

THRESHOLD = 0.3
ANY_ENDING = "*"
# Every task builds its own automaton from the lexicon, which uses about 40x the terms' size in memory.
MAX_LEXICON_BYTES = 16 << 20

# Default allowlist of common phrases in which an otherwise toxic word is harmless.
INNOCENT_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "pathetic fallacy",
    "soap scum",
    "trash bag",
    "trash can",
    "trash folder",
)

# Cyrillic, Greek and uncommon Latin letters, each paired with the ASCII letter that it or its uppercase form resembles.
_HOMOGLYPHS = (
    "аa вb еe кk мm нh оo рp сc тt уy хx ѕs іi јj ԁd ԛq ԝw "
    "αa βb εe ζz ηn ιi κk μm νv οo ρp τt υu χx ωw "
    "ɑa đd ɡg ıi łl øo"
)
# Greek uppercase letters that resemble a different ASCII letter than their lowercase forms do.
_CAPITAL_HOMOGLYPHS = "Ηh Νn Υy"
# Translation table from leetspeak digits and symbols to letters.
_STAND_INS = str.maketrans("01345789@$", "oieastbgas")
# The soft hyphen, the zero-width space and joiners, and the byte order mark.
_INVISIBLE = [0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF]
# Combining diacritical marks, which NFKD normalization separates from their base letters.
_ACCENTS = slice(0x300, 0x370)

# Smoothing constant added to the word count, so that a single word does not dominate the score of a very short text.
_LENGTH_PRIOR = 100
# Prior probability that a word is toxic.
_TERM_PRIOR = 1 / 300
# Candidate prefix lengths. At most one prefix of a word is its stem, so the prior is split between them.
_STEM_LENGTHS = range(4, 13)
_STEM_PRIOR = _TERM_PRIOR / len(_STEM_LENGTHS)
# Assumed likelihood ratio of a toxic term appearing in toxic versus non-toxic text.
_TERM_ENRICHMENT = 20
_LEAST_WEIGHT = 0.05


@dataclass(frozen=True)
class ToxicityLexicon:
    """Non-negative weights for words, phrases or stems such as ``idiot*``, and exception phrases that suppress matches.

    The score is the logistic function of ``intercept + slope * sqrt(weight per word)``. With the defaults, one term
    of weight 1 is enough to reject a text of up to about 100 words.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = INNOCENT_PHRASES
    intercept: float = -6.0
    slope: float = 75.0


def score_toxicity(docs: DataFrame, lexicon: ToxicityLexicon) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, computed from each row's full text alone, without a shuffle.

    Terms match whole words and stems match word prefixes. Every occurrence counts. Null or empty text gets the
    lowest score.
    """
    require_columns(docs, ["text"], "the corpus")
    return docs.withColumn("toxicity", _toxicity_score(lexicon))


def drop_toxic(
    docs: DataFrame, lexicon: ToxicityLexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity is below ``threshold``, with their columns unchanged."""
    require_columns(docs, ["text"], "the corpus")
    score_column = unique_column_name(docs, "toxicity")
    return (
        docs.withColumn(score_column, _toxicity_score(lexicon))
        .filter(F.col(score_column) < threshold)
        .drop(score_column)
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = INNOCENT_PHRASES,
    max_examples: int = 40_000,
) -> ToxicityLexicon:
    """Learn toxic words and stems from up to ``max_examples`` full documents, and calibrate the score.

    ``labels`` must have ``doc_id`` and ``toxic`` (0 or 1). Extra columns in either table, null labels and unknown ids
    are ignored, and conflicting labels resolve to toxic. Exact duplicates and most near-duplicates with the same label
    count once. If either class has no examples, the lexicon is empty and rejects nothing. The lexicon is never
    truncated: exceeding ``MAX_LEXICON_BYTES`` raises ``InvalidInputError``.
    """
    require_columns(labels, ("doc_id", "toxic"), "the labels")
    empty_lexicon = ToxicityLexicon({}, exceptions)
    with scratch_scope():
        examples = materialize(_prepare_training_examples(docs, labels, max_examples))
        doc_words = examples.selectExpr(
            "toxic", "explode(array_distinct(split(text, ' '))) AS word"
        ).filter("word != ''")
        counts = materialize(
            doc_words.groupBy("word").agg(
                F.expr("sum(toxic) AS toxic"), F.expr("sum(1 - toxic) AS clean")
            )
        )
        toxic_total, clean_total = counts.agg(F.sum("toxic"), F.sum("clean")).first()
        if not toxic_total or not clean_total:
            return empty_lexicon
        candidates = materialize(
            _compute_term_weights(counts, toxic_total / clean_total)
        )
        if (
            size := candidates.agg(F.sum(F.octet_length("word"))).first()[0] or 0
        ) > MAX_LEXICON_BYTES:
            raise InvalidInputError(
                f"the terms take {size} bytes, too many for a task; learn from fewer examples"
            )
        terms = _drop_overlapping_terms(candidates.collect())

        def build_lexicon(weight_column: str) -> ToxicityLexicon:
            return replace(
                empty_lexicon,
                weights={term["word"]: term[weight_column] for term in terms},
            )

        # Score each example with leave-one-out weights; otherwise its own rare words would leak its label.
        toxic_scores = examples.filter("toxic = 1").select(
            "toxic", _raw_score(build_lexicon("without_toxic")).alias("evidence")
        )
        clean_scores = examples.filter("toxic = 0").select(
            "toxic", _raw_score(build_lexicon("without_clean")).alias("evidence")
        )
        histogram = (
            toxic_scores.union(clean_scores)
            .groupBy("toxic", F.round("evidence", 3))
            .count()
            .collect()
        )
    intercept, slope = _fit_logistic(*np.array(sorted(histogram), float).T)
    return replace(build_lexicon("weight"), intercept=intercept, slope=slope)


def _prepare_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a deduplicated sample of normalized texts with their labels.

    Exact duplicates and most near-duplicates count once; otherwise every word in a repeated toxic text would look toxic.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.expr("int(max(int(toxic) != 0)) AS toxic")
    )
    sample = F.broadcast(sample_rows(doc_labels, "doc_id", max_examples, seed=0))
    table = _build_normalization_table()

    @F.arrow_udf("string")
    def normalize_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(batches):
            yield pa.array(
                [_normalize_text(text, table) for text in chunk.to_pylist()],
                pa.string(),
            )

    labelled = (
        select_keyed_texts(docs)
        .join(sample, "doc_id")
        .select("toxic", normalize_udf("text").alias("text"))
    )
    min_hash = F.array_min(
        F.transform(
            ngrams(F.split("text", " "), 5, 5), lambda shingle: F.xxhash64(shingle)
        )
    )
    with_signature = labelled.withColumn(
        "signature", F.coalesce(min_hash, F.xxhash64("text"))
    )
    return deduplicate(with_signature, ["signature", "toxic"], ["text"]).drop(
        "signature"
    )


def _compute_term_weights(counts: DataFrame, toxic_odds: float) -> DataFrame:
    """Compute each term's ``weight``: the posterior probability that it is toxic, given its examples' labels.

    A stem pools the evidence of all words with that prefix. It is kept only if it explains the labels better than
    selecting the toxic words individually would, which excludes stems shared with non-toxic words.
    """
    clean_log_ratio = math.log((1 + toxic_odds) / (1 + _TERM_ENRICHMENT * toxic_odds))
    toxic_log_ratio = math.log(_TERM_ENRICHMENT) + clean_log_ratio
    evidence = F.col("toxic") * toxic_log_ratio + F.col("clean") * clean_log_ratio
    words = counts.select(
        "word",
        evidence.alias("evidence"),
        (math.log(_TERM_PRIOR) + evidence).alias("log_odds"),
    )
    prefixes = words.withColumn(
        "letters", F.explode(F.lit(list(_STEM_LENGTHS)))
    ).filter("letters <= length(word)")
    stems = prefixes.groupBy(
        F.concat(F.left("word", "letters"), F.lit(ANY_ENDING)).alias("stem")
    ).agg(
        (math.log(_STEM_PRIOR) + F.sum("evidence")).alias("pooled"),
        F.expr("sum(greatest(log_odds, 0)) AS one_by_one"),
    )
    terms = words.select("word", "log_odds").union(
        stems.filter("pooled > one_by_one").select("stem", "pooled")
    )
    weighted = terms.select(
        "*",
        _sigmoid(F.col("log_odds")).alias("weight"),
        _sigmoid(F.col("log_odds") - toxic_log_ratio).alias("without_toxic"),
        _sigmoid(F.col("log_odds") - clean_log_ratio).alias("without_clean"),
    )
    return weighted.filter(F.col("weight") >= _LEAST_WEIGHT)


def _drop_overlapping_terms(terms: list[Row]) -> list[Row]:
    """Where a stem is a prefix of another term, keep the one with higher log-odds so that no word is counted twice."""
    selected, blocked_stems = {}, set()
    for term in sorted(
        terms, key=lambda term: (-term["log_odds"], -len(term["word"]), term["word"])
    ):
        bare_term = term["word"].removesuffix(ANY_ENDING)
        stems = {bare_term[:length] + ANY_ENDING for length in _STEM_LENGTHS}
        if term["word"] not in blocked_stems and selected.keys().isdisjoint(stems):
            selected[term["word"]] = term
            blocked_stems |= stems
    return list(selected.values())


def _fit_logistic(
    toxic: np.ndarray, raw_scores: np.ndarray, count: np.ndarray
) -> tuple[float, float]:
    """Fit the intercept and slope by Platt scaling, using damped Newton steps.

    Targets are smoothed so that the slope stays finite on separable data.
    """
    positives = count @ toxic
    negatives = count @ (1 - toxic)
    target = np.where(
        toxic == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    features = np.column_stack([np.ones_like(raw_scores), raw_scores])
    coefficients = np.zeros(2)
    for _ in range(200):
        probability = (1 + np.tanh(features @ coefficients / 2)) / 2
        hessian = (
            features.T * count * (probability * (1 - probability) + 1e-6)
        ) @ features
        coefficients += (
            np.linalg.lstsq(
                hessian, features.T @ (count * (target - probability)), rcond=None
            )[0]
            / 2
        )
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _toxicity_score(lexicon: ToxicityLexicon) -> Column:
    return _sigmoid(lexicon.intercept + lexicon.slope * _raw_score(lexicon))


def _raw_score(lexicon: ToxicityLexicon) -> Column:
    """Return the square root of the matched weight per word of the row's text."""
    table = _build_normalization_table()
    # Some Greek letters normalize differently depending on case, so add a pattern for each case variant.
    cases = (str, str.lower, str.title, str.upper)
    patterns = {
        _normalize_term(case(term), table): weight
        for term, weight in lexicon.weights.items()
        for case in cases
    }
    patterns |= {
        _normalize_text(case(phrase), table): None
        for phrase in lexicon.exceptions
        for case in cases
    }
    # The digit 1 normalizes to "i" but replaces "l" just as often, so add variants with "i" for "l".
    # Skip short words, whose variants would collide with other words.
    patterns = {
        pattern.replace("l", "i"): weight
        for pattern, weight in patterns.items()
        if len(pattern.strip()) > 4
    } | patterns

    @F.arrow_udf("double")
    def weight_per_word_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for pattern, weight in patterns.items():
            if pattern.strip():
                automaton.add_word(pattern, (len(pattern), weight))
        automaton.make_automaton()
        for chunk in iter_chunks(batches):
            yield pa.array(
                [
                    _weight_per_word(_normalize_text(text, table), automaton)
                    for text in chunk.to_pylist()
                ]
            )

    return F.sqrt(weight_per_word_udf(text_or_empty()))


def _weight_per_word(normalized_text: str, automaton: ahocorasick.Automaton) -> float:
    """Sum the weights of the matches outside exception phrases and divide by the smoothed word count.

    Matches are processed left to right, longest first, so an exception phrase precedes the terms it contains.
    """
    matches = automaton.iter(normalized_text) if len(automaton) else ()
    total, exception_end = 0.0, -1
    for end, (_, weight) in sorted(
        matches, key=lambda match: (match[0] - match[1][0], -match[0])
    ):
        if weight is None:
            exception_end = max(exception_end, end)
        elif end > exception_end:
            total += weight
    return total / (normalized_text.count(" ") - 1 + _LENGTH_PRIOR)


def _build_normalization_table() -> np.ndarray:
    table = character_table("LMN").copy()
    for (
        homoglyph,
        letter,
    ) in f"{_HOMOGLYPHS} {_HOMOGLYPHS.upper()} {_CAPITAL_HOMOGLYPHS} @@ $$".split():
        table[ord(homoglyph)] = ord(letter)
    table[_INVISIBLE] = table[_ACCENTS] = 0
    return table


def _normalize_text(text: str, table: np.ndarray) -> str:
    """Normalize text to plain lowercase words separated by single spaces, with a leading and a trailing space."""
    # Homoglyph mappings are case-sensitive, so apply them before case folding.
    replaced = table.take(
        to_code_points(unicodedata.normalize("NFKD", f" {text} ")), mode="clip"
    )
    casefolded = replaced[replaced > 0].tobytes().decode("utf-32-le").casefold()
    codes = to_code_points(re.sub("[0-9@$][0-9@$]*", _decode_leetspeak, casefolded))
    return " " + codes[1:][
        (codes[1:] != SPACE) | (codes[:-1] != SPACE)
    ].tobytes().decode("utf-32-le")


def _normalize_term(term: str, table: np.ndarray) -> str:
    """Normalize a lexicon term, stripping the trailing space from stems so that they match as prefixes."""
    normalized = _normalize_text(term, table)
    return normalized.rstrip(" ") if term.endswith(ANY_ENDING) else normalized


def _decode_leetspeak(match: re.Match) -> str:
    """Translate a run of digits and symbols to letters, but only if it is adjacent to a letter.

    Symbols at the end of a word are dropped, as is a leading "@", which marks a mention.
    """
    starts_word = match.string[match.start() - 1] == " "
    ends_word = match.string[match.end()] == " "
    run = match[0].rstrip("@$") if ends_word else match[0]
    if starts_word and ends_word:
        return run
    return (run.lstrip("@") if starts_word else run).translate(_STAND_INS)
