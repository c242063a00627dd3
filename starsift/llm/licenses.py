"""License detection by sentence matching, using native Spark expressions and no shuffle.

Follows German, Manabe and Inoue, "A sentence-matching method for automatic license identification of source code
files" (2010). Each sentence is normalised and matched in full against the known license sentences, and a license is
defined as a sequence of sentence identifiers. Sentences that only mention or negate a license do not match. Matching
ignores line wrapping, comment markers, punctuation and case.
"""

import json
import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import empty_string_array, let
from starsift.llm.documents import text_or_empty, with_result_columns
from starsift.llm.license_catalog import (
    CATEGORIES,
    UNKNOWN,
    LicenseCatalog,
    LicenseRule,
    build_default_catalog,
)
from starsift.validation import require_columns

NO_NOTICE = "none"

# A tag line such as "License: MIT" is treated as a separate sentence.
TAG_LINE_PATTERN = r"(?im)^([^\w\n]{0,12}(?:spdx-)?licen[sc]e(?:-identifier)?:.*)"
# Notices often follow a line with no full stop, so also split before their typical opening words. The most
# distinctive phrases trigger a split even mid-line, because extracted text may have lost its line breaks.
SENTENCE_END_PATTERN = (
    r"[.!?](?<!\b[vV]\.)\s|\n[^\w\n]*+\n"
    r"|\n(?=[^\w\n]*+(?:All [Rr]ights|Copyright|Distributed|Licen[sc]ed|Neither|Permission|Redistrib|Released|This))"
    r"| (?=Copyright (?:\([cC]\)|©|[0-9])|Licen[sc]ed under|Permission (?:is hereby|to use)|The above copyright"
    r"|Redistribution(?: and use|s of source|s in binary)|Neither the name|TERMS AND CONDITIONS FOR USE)"
)
# (pattern, replacement) pairs that reduce a lowercase sentence to words and colons separated by single spaces.
NORMALISATION_RULES = (
    (r"https?://\S+", " "),
    ("©", " copyright "),
    ("licenc", "licens"),
    (r"(?<=[0-9])\+", " or later "),
    (":", " : "),
    (r"[^\p{L}\p{N}:]+", " "),
    (r"\A[ :]*+(?:(?:[0-9]{1,2}|[a-z]) (?!clause))?|(?: :)? \z", ""),
)


def scan_licenses(docs: DataFrame, catalog: LicenseCatalog | None = None) -> DataFrame:
    """Detect licenses and add the ``licenses`` (in rule order), ``license_category`` and ``license_sentences`` columns.

    The category is that of the most restrictive license, even when the licenses are offered as alternatives. It is
    ``unknown`` if the text declares a license missing from the catalog or its license sentences match no rule, and
    ``none`` if there are no license sentences, as with null or empty text. Each row is scanned independently and in full.
    """
    require_columns(docs, ["text"], "the corpus")
    catalog = catalog or build_default_catalog()

    def build_scan_result(identifiers: Column) -> Column:
        matched_rules = F.when(
            F.size(identifiers) > 0, _match_rules(identifiers, catalog.rules)
        )
        return F.struct(identifiers.alias("identifiers"), matched_rules.alias("rules"))

    def build_result_columns(scan: Column) -> dict[str, Column]:
        strictest = F.get(
            F.lit(list(CATEGORIES)), F.array_max(scan["rules"]["strictness"])
        )
        return {
            "licenses": F.coalesce(
                F.array_distinct(F.array_compact(scan["rules"]["license"])),
                empty_string_array(),
            ),
            "license_category": F.coalesce(
                strictest, F.when(F.isnull(scan["rules"]), NO_NOTICE).otherwise(UNKNOWN)
            ),
            "license_sentences": scan["identifiers"],
        }

    return with_result_columns(
        docs,
        let(_extract_sentence_identifiers(text_or_empty(), catalog), build_scan_result),
        build_result_columns,
    )


def _extract_sentence_identifiers(text: Column, catalog: LicenseCatalog) -> Column:
    """Return the identifiers of known sentences in text order. A keyword prefilter avoids splitting most texts."""

    def contains_keyword(lowercase_text: Column) -> Column:
        return reduce(or_, map(lowercase_text.contains, catalog.cues))

    def apply_replacements(
        sentence: Column, replacements: Sequence[tuple[str, str]]
    ) -> Column:
        return reduce(
            lambda acc, replacement: F.regexp_replace(acc, *replacement),
            replacements,
            sentence,
        )

    def tag_license_names(sentence: Column) -> Column:
        return apply_replacements(
            sentence,
            [
                (rf"\b(?:{pattern})\b", f"<{name}>")
                for name, pattern in catalog.names.items()
            ],
        )

    def classify_sentence(sentence: Column) -> Column:
        def match_pattern(identifier: str, pattern: str) -> Column:
            anchored_pattern = rf"\A(?:{pattern})\z"
            identifiers = F.array(F.lit(identifier))
            if re.search(r"(?<!\\)\((?!\?)", pattern):
                names = F.regexp_extract_all(
                    F.regexp_extract(sentence, anchored_pattern, 1), F.lit("<([^>]+)>")
                )
                identifiers = F.transform(
                    names, lambda name: F.concat(F.lit(f"{identifier}:"), name)
                )
            return F.when(sentence.rlike(anchored_pattern), identifiers)

        return F.coalesce(
            *(match_pattern(*entry) for entry in catalog.sentences.items()),
            empty_string_array(),
        )

    sentences = F.split(
        F.regexp_replace(text, TAG_LINE_PATTERN, "\n\n$1\n\n"), SENTENCE_END_PATTERN
    )
    candidates = F.filter(
        F.transform(sentences, lambda sentence: F.lower(sentence)), contains_keyword
    )
    normalised = F.transform(
        candidates,
        lambda sentence: tag_license_names(
            apply_replacements(sentence, NORMALISATION_RULES)
        ),
    )
    return F.when(
        let(F.lower(text), contains_keyword),
        F.flatten(F.transform(normalised, classify_sentence)),
    ).otherwise(empty_string_array())


def _match_rules(identifiers: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply the rules in order, consuming matched identifiers, and return the matching rules that have a category."""
    rules_schema = "array<struct<license: string, strictness: int, needs: string, sequence: string, fallback: boolean>>"
    rule_records = [
        {
            "license": rule.license,
            "strictness": rule.category and CATEGORIES.index(rule.category),
            "needs": "<"
            + next(name for name in rule.sentences.split() if not name.endswith("?")),
            "sequence": "".join(map(_identifier_pattern, rule.sentences.split())),
            "fallback": rule.fallback,
        }
        for rule in rules
    ]

    def build_state(remaining: Column, matched: Column) -> Column:
        return F.struct(remaining.alias("rest"), matched.alias("matched"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining, matched = acc["rest"], acc["matched"]
        # The substring check short-circuits, which avoids compiling the regex for most rules.
        is_match = remaining.contains(rule["needs"]) & F.regexp(
            remaining, rule["sequence"]
        )
        next_matched = F.when(F.isnull(rule["strictness"]), matched).otherwise(
            F.concat(matched, F.array(rule))
        )
        next_state = build_state(
            F.regexp_replace(remaining, rule["sequence"], F.lit("<>")), next_matched
        )
        return F.when(
            is_match & ~(rule["fallback"] & (F.size(matched) > 0)), next_state
        ).otherwise(acc)

    sequence = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    initial_state = build_state(sequence, F.array().cast(rules_schema))
    return F.aggregate(
        F.from_json(F.lit(json.dumps(rule_records)), rules_schema),
        initial_state,
        apply_rule,
        lambda acc: acc["matched"],
    )


def _identifier_pattern(identifier: str) -> str:
    return f"(?:<{re.escape(identifier.rstrip('?'))}(?::[^>]*)?>){'?' * identifier.endswith('?')}"
