"""Text cleaning and tokenization for reviews.

There are several tokenizers because their consumers have different requirements: models and keyword matching need
digits (``2fa``), lexicon scoring needs punctuation, language statistics need alphabetic words only, and word clouds
and the tagger need all Unicode scripts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}+"
_URL_PATTERN = r"(?:http|www\.)" + _NON_WHITESPACE_PATTERN
_EMOJI_PATTERN = r"[\x{1F300}-\x{1F64F}\x{1F680}-\x{1FAFF}]+"
_ALLOWED_CHARS_PATTERN = r"[a-z0-9.,!?]+"
_SYMBOL_PATTERN = r"[^\p{L}\p{N}_\p{IsWhite_Space}]+"


def _runs(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def lower_case(text: Column | str) -> Column:
    """Lowercase the text using Unicode rules, replacing null with an empty string."""
    return F.coalesce(F.lower(text), F.lit(""))


def trim_whitespace(text: Column | str) -> Column:
    """Strip all leading and trailing Unicode whitespace. Spark's ``trim`` only removes plain spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def clean_text(text: Column | str) -> Column:
    """Lowercase the text, remove URLs and emoji, and collapse characters outside ``a-z0-9.,!?`` to single spaces."""
    stripped = F.regexp_replace(
        lower_case(text), f"{_URL_PATTERN}|{_EMOJI_PATTERN}", ""
    )
    # Extracting and joining the allowed substrings is several times faster than replacing everything else.
    return F.array_join(_runs(stripped, _ALLOWED_CHARS_PATTERN), " ")


def alphanumeric_tokens(text: Column | str) -> Column:
    """Tokenize the lowercased text into sequences of ``a-z`` and ``0-9``."""
    return _runs(lower_case(text), "[a-z0-9]+")


def tokens_with_punctuation(text: Column | str) -> Column:
    """Return the alphanumeric tokens, plus a separate token for each ``.,!?`` character."""
    return _runs(lower_case(text), "[a-z0-9]+|[.,!?]")


def unicode_tokens(text: Column | str) -> Column:
    """Return lowercased tokens of Unicode letters, numbers and combining marks, plus one token per ``.,!?``."""
    return _runs(lower_case(text), r"[\p{L}\p{N}][\p{L}\p{N}\p{M}]*|[.,!?]")


def letter_tokens(text: Column | str) -> Column:
    """Return the words that contain only ``a-z``. Words with digits (``2fa``) or accents are dropped entirely."""
    return F.filter(
        _runs(lower_case(text), r"[\p{L}\p{N}_]+"),
        lambda word: word.rlike(r"\A[a-z]+\z"),
    )


def tokens_without_symbols(text: Column | str) -> Column:
    """Remove symbols and tokenize text in any script, so ``don't`` becomes ``dont``."""
    return _runs(
        F.regexp_replace(lower_case(text), _SYMBOL_PATTERN, ""), _NON_WHITESPACE_PATTERN
    )


def word_count(text: Column | str) -> Column:
    """Count the whitespace-separated words in the text."""
    return F.regexp_count(text, F.lit(_NON_WHITESPACE_PATTERN))


def truncate_text(text: Column, max_length: int) -> Column:
    """Truncate the text to ``max_length`` characters for display, appending ``...`` if it was longer."""
    return F.when(
        F.length(text) > max_length,
        F.concat(F.substring(text, 1, max_length), F.lit("...")),
    ).otherwise(text)
