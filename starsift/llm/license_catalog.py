"""The license detection catalog: license name patterns, sentence patterns and matching rules."""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

# Ordered from least to most restrictive. Unknown comes last because such a license could impose any restriction.
CATEGORIES = PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, PROPRIETARY, UNKNOWN = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
    "proprietary",
    "unknown",
)


class LicenseRule(NamedTuple):
    """Maps a sequence of consecutive sentence identifiers to a license and one of ``CATEGORIES``.

    ``grant`` matches ``grant:MIT`` and all its other variants, and an identifier followed by ``?`` is optional. A rule
    without a category only consumes its sentences. A ``fallback`` rule applies only if no earlier rule has matched.
    """

    license: str | None
    category: str | None
    sentences: str
    fallback: bool = False


class LicenseCatalog(NamedTuple):
    """The keywords, patterns and rules used to detect licenses.

    Patterns match normalised text: lowercase words and colons separated by single spaces, so "2.0" becomes "2 0".

    Only sentences containing one of the lowercase ``cues`` are checked. The ``names`` patterns are applied in order,
    replacing each match with ``<name>``. The first ``sentences`` pattern to match the whole sentence then yields its
    identifier, or ``identifier:name`` for each name in its capture group if it has one. The ``rules`` are applied in
    order and consume the sentences they match, so more specific rules must come first.
    """

    cues: Sequence[str]
    sentences: Mapping[str, str]
    rules: Sequence[LicenseRule]
    names: Mapping[str, str] = {}


_VERSION = "(?: license)?(?: as published by the free software foundation)?(?: either)?(?: version | ?v ?| )"
_OR_LATER = (
    "(?: of the license)? or (?:at your option )?(?:any )?(?:later|newer)(?: version)?"
)

# GNU license families, mapped to their name pattern and versions.
_GNU_LICENSES = {
    "AGPL": ("affero general public license|agpl", ("3.0",)),
    "LGPL": ("(?:lesser|library) general public license|lgpl", ("3.0", "2.1", "2.0")),
    "GPL": ("general public license|gpl", ("3.0", "2.0", "1.0")),
    "GFDL": ("free documentation license|gfdl", ("1.3", "1.2", "1.1")),
}
# Modifiers of the Creative Commons Attribution license, mapped to patterns for their full names.
_CC_MODIFIERS = {
    "nc": "non ?commercial",
    "nd": "no ?deriv(?:ative)?s",
    "sa": "share ?alike",
}

# Regex fragments used to build the sentence patterns.
_WORD = "[^ ]+ "
_WORK_NOUN = (
    "(?:article|book|code|content|data|dataset|document|documentation|file|form|image|library|material|module|package"
    "|page|photo|picture|post|program|project|repository|script|site|software|source|text|work)s?"
)
_NOTICE_PREFIX = (
    "(?:(?:except where|unless) (?:otherwise [^ ]+|[^ ]+ otherwise) "
    "|copyright .{0,80}? (?<!not )(?<!never )(?<!longer ))?"
)
_THIS_WORK = (
    f"(?:it|this|(?:this|these|our|my) (?:{_WORD})?[^ ]+"
    f"|(?:(?:the|this|all|use of this) )?(?:{_WORK_NOUN} )?(?:{_WORK_NOUN} )?{_WORK_NOUN}(?: (?:of|on|in) this [^ ]+)?)"
)
_OTHER_WORK = f"(?!(?:no|nothing|if|what|which|who) )(?:{_WORD}){{1,3}}"
_IS = "(?:is|are) (?:(?:hereby|now|also|freely|free software|open source|and) ){0,3}"
_LICENSED_UNDER = "(?:(?:dual )?licensed|released|distributed|published|provided|(?:made )?available) under"
_GOVERNED_BY = f"(?:{_LICENSED_UNDER}|subject to|(?:covered|governed) by)"
_MAY_USE = (
    "(?:(?:.{1,60} is free software (?:: )?)?you (?:can|may) |permission is granted to )?"
    f"(?:use|copy|(?:re)?distribute) (?:(?:use|copy|(?:re)?distribute|modify|and|or|it|this|{_WORK_NOUN}) ){{0,12}}under"
)
_TERMS_OF = "(?:the terms (?:and conditions )?of )?(?:either )?(?:of )?(?:the |an? )?"
_VERSION_SUFFIX = "(?: (?:license|version|v?[0-9]{1,2}|international|unported|generic|universal)){0,6}"
_LICENSE_NAMES = f"(<[^>]+>{_VERSION_SUFFIX}(?: (?:or|and|and or) (?:at your option )?(?:the )?<[^>]+>{_VERSION_SUFFIX}){{0,20}})"
_TRAILING_CLAUSE = "(?: (?:and|as|at|but|except|published|see|that|the license|unless|which|with|without|you|<[^>]+>)(?: .*)?)?"
_ANY_PURPOSE_GRANT = (
    "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"
    " is hereby granted"
)
_DATE = "(?: [a-z]+ [0-9]{4})?"
_NOT_AMBIGUOUS_NAME = "(?!<(?:MIT|ISC|CC-BY)>$)"

# Full-sentence patterns for notices and license texts. "grant" refers to the current work, "report" to any named work.
_SENTENCE_PATTERNS = {
    "grant": f"{_NOTICE_PREFIX}(?:{_LICENSED_UNDER}|{_THIS_WORK} {_IS}{_GOVERNED_BY}|{_MAY_USE}) {_TERMS_OF}{_LICENSE_NAMES}{_TRAILING_CLAUSE}",
    "tag": f"(?:(?:spdx |{_WORK_NOUN} )?license(?: identifier)? : |{_WORK_NOUN} : {_NOT_AMBIGUOUS_NAME}){_LICENSE_NAMES}(?: (?:with|see) .*)?",
    "title": f"(?:the )?{_NOT_AMBIGUOUS_NAME}(<[^>]+>){_VERSION_SUFFIX}(?: <[^>]+>)?{_DATE}",
    "report": f"{_OTHER_WORK}{_IS}{_LICENSED_UNDER} {_TERMS_OF}{_LICENSE_NAMES}{_TRAILING_CLAUSE}",
    "unlisted": (
        f"{_NOTICE_PREFIX}(?:{_THIS_WORK} {_IS})?(?:(?:dual )?licensed under (?!this license).+|{_LICENSED_UNDER} .{{1,80}} license.*)"
        "|spdx license identifier : .+"
    ),
    "sample": "(?:.{0,80}? )?to (?:do so|apply|use this license) .{0,150}?the following (?:[^ ]+ ){0,3}notices? .*",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy .*",
    "mit_notice": "the above copyright notice and this permission notice .{0,40}?shall be included in all copies.*",
    "isc_grant": f"{_ANY_PURPOSE_GRANT} provided that .*",
    "free_grant": _ANY_PURPOSE_GRANT,
    "bsd_grant": "redistribution and use in source and binary forms .{0,40}?(?:are|is) permitted.*",
    "bsd_source": "redistributions of source code must retain .*",
    "bsd_binary": "redistributions in binary form must reproduce .*",
    "bsd_advertising": "all advertising materials mentioning features or use of this software .*",
    "bsd_endorsement": "(?:neither |nor? |the )+names? .{0,200}?be used to endorse or promote products derived from .*",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "dedication": (
        f"(?:{_THIS_WORK} {_IS}in|(?:{_THIS_WORK} (?:{_IS}|has been ))?"
        "(?:dedicated to|placed in|(?:placed|released) into)) the public domain(?: .*)?"
    ),
    "reserved": (
        f".{{0,200}}?copyright .{{0,200}}?all rights reserved.*|(?:{_WORD}){{0,6}}all rights reserved"
        "|all rights reserved (?!is |was |means ).*"
    ),
    "copyright": "(?:copyright )+(?:c )?[0-9]{4}(?: .*)?",
    "terms": (
        ".{0,300}?(?:hereby grants?|(?:terms|conditions) of this license|license is granted|provided as is) .*"
        f"|(?:{_WORD}){{1,6}}license(?: agreement)? version [0-9].{{0,40}}"
    ),
}

# Every license sentence contains at least one of these keywords.
_PREFILTER_KEYWORDS = (
    *(
        "licen",
        "copyright",
        "©",
        "reserved",
        "permission",
        "redistribut",
        "software",
        "domain",
        "provided",
        "hereby",
    ),
    *(
        "following notice",
        "gpl",
        "gfdl",
        "commons",
        "cc by",
        "cc-by",
        "cc0",
        "under mit",
        "apache",
        "bsd",
    ),
)


def build_default_catalog() -> LicenseCatalog:
    """Build a catalog of common open-source and open-content licenses, using SPDX identifiers where unambiguous."""
    licenses = list(_iter_license_patterns())
    bsd_clauses = "bsd_grant bsd_source bsd_binary"
    strictest_first = sorted(licenses, key=lambda entry: -CATEGORIES.index(entry[1]))
    rules = [
        # Ignore the sample notice that appears at the end of a full license text.
        LicenseRule(None, None, "sample copyright? grant"),
        LicenseRule(
            "BSD-4-Clause", PERMISSIVE, f"{bsd_clauses} bsd_advertising bsd_endorsement"
        ),
        LicenseRule("BSD-3-Clause", PERMISSIVE, f"{bsd_clauses} bsd_endorsement"),
        LicenseRule("BSD-2-Clause", PERMISSIVE, bsd_clauses),
        LicenseRule("MIT", PERMISSIVE, "mit_grant mit_notice"),
        LicenseRule("MIT-0", PERMISSIVE, "mit_grant"),
        LicenseRule("ISC", PERMISSIVE, "isc_grant"),
        LicenseRule("0BSD", PERMISSIVE, "free_grant"),
        LicenseRule("Unlicense", PUBLIC_DOMAIN, "unlicense"),
        *(
            LicenseRule(name, category, f"{form}:{name}")
            for name, category, _ in licenses
            for form in ("grant", "tag", "title")
        ),
        LicenseRule(None, UNKNOWN, "unlisted"),
        LicenseRule("Public-Domain", PUBLIC_DOMAIN, "dedication", fallback=True),
        LicenseRule(None, UNKNOWN, "terms", fallback=True),
        # Only a fallback, because "all rights reserved" also commonly accompanies open licenses.
        LicenseRule("All-Rights-Reserved", PROPRIETARY, "reserved", fallback=True),
        *(
            LicenseRule(name, category, f"report:{name}", fallback=True)
            for name, category, _ in strictest_first
        ),
    ]
    return LicenseCatalog(
        _PREFILTER_KEYWORDS,
        _SENTENCE_PATTERNS,
        rules,
        {name: pattern for name, _, pattern in licenses},
    )


def _iter_license_patterns() -> Iterator[tuple[str, str, str]]:
    """Yield ``(name, category, pattern)`` for each license. Longer patterns come before their prefixes."""
    yield "MIT", PERMISSIVE, "mit"
    yield "ISC", PERMISSIVE, "isc"
    yield "BSD-2-Clause", PERMISSIVE, "bsd 2 clause|2 clause bsd|simplified bsd"
    yield "BSD-3-Clause", PERMISSIVE, "bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd"
    yield "Apache-2.0", PERMISSIVE, f"apache(?: software)?{_VERSION}{_version_pattern('2.0')}"
    for version in ("2.0", "1.1"):
        yield f"MPL-{version}", COPYLEFT, f"(?:mozilla public license|mpl){_VERSION}{_version_pattern(version)}"
    for family, (pattern, versions) in _GNU_LICENSES.items():
        name_pattern = f"(?:gnu )?(?:{pattern})"
        for version in versions:
            versioned_pattern = f"(?:{name_pattern}{_VERSION}{_version_pattern(version)}|version {_version_pattern(version)} of the {name_pattern})"
            yield f"{family}-{version}-or-later", COPYLEFT, versioned_pattern + _OR_LATER
            yield f"{family}-{version}-only", COPYLEFT, f"{versioned_pattern}(?: only| of the license)?"
        yield family, COPYLEFT, name_pattern
    for modifiers in (["nc", "nd"], ["nc", "sa"], ["nc"], ["nd"], ["sa"], []):
        pattern = "".join(
            f" (?:{modifier}|{_CC_MODIFIERS[modifier]})" for modifier in modifiers
        )
        category = (
            RESTRICTED
            if {"nc", "nd"} & {*modifiers}
            else COPYLEFT if modifiers else PERMISSIVE
        )
        yield "-".join(
            ["cc", "by", *modifiers]
        ).upper(), category, f"(?:cc by|creative commons attribution){pattern}"
    yield "CC0-1.0", PUBLIC_DOMAIN, "cc0|creative commons zero"
    yield "Unlicense", PUBLIC_DOMAIN, "unlicense"


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return rf"{major}(?: 0|(?! [1-9]\b))" if minor == "0" else f"{major} {minor}"
