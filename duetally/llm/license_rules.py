"""Patterns for known licence sentences, and rules that map sentence sequences to licences.

Patterns match normalised sentences: lowercase, with the American spelling 'license' and a single
space between alphanumeric tokens. For example, "CC BY-NC 4.0" becomes "cc by nc 4 0".

A licence name counts only when it is declared: after a grant phrase, with a version, in a URL or
on a standalone notice line. Any other occurrence is treated as a mention.
"""

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)

# Keywords that mark a sentence as legal text even if it matches no known pattern.
CUES = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "public domain",
    "creative commons",
    "creativecommons",
    "gpl",
    "cc0",
    "cc by",
)

# Every known sentence that can match without a cue contains one of these phrases instead.
CUELESS_PHRASES = (
    "cc attribution",
    "software is provided",
    "work is provided",
    "advertising materials",
    "software developed by",
    "endorse or promote",
    "be misrepresented",
    "released under",
    "distributed under",
    "available under",
    *(
        f"{negation} {verb}"
        for negation in ("not", "never", "no longer")
        for verb in ("released", "distributed", "available", "covered", "placed")
    ),
)

_GNU_VERSIONS = {
    "AGPL": ("3.0",),
    "LGPL": ("3.0", "2.1", "2.0"),
    "GPL": ("3.0", "2.0", "1.0"),
}
_GNU_NAMES = {
    "AGPL": "(?:gnu )?affero (?:gnu )?general public license|agpl",
    "LGPL": "(?:gnu )?(?:lesser|library) general public license|lgpl",
    "GPL": "(?:gnu )?general public license|gnu public license|gpl",
}

# Creative Commons licences keyed by their conditions (longest first), and a pattern per condition.
_CC_LICENSES = {
    "BY-NC-SA": "non_commercial",
    "BY-NC-ND": "non_commercial",
    "BY-NC": "non_commercial",
    "BY-SA": "copyleft",
    "BY-ND": "no_derivatives",
    "BY": "permissive",
}
_CC_CONDITIONS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:s|atives|ative works))",
}
_CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0")


def _creative_commons_pattern(conditions: str) -> str:
    conditions_pattern = " ".join(
        _CC_CONDITIONS[condition] for condition in conditions.split("-")
    )
    return f"(?:cc|creative ?commons(?: org licenses)?) {conditions_pattern}"


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    major_only = rf"|(?:version |v ?){major}(?! [0-9]\b)"
    return f"(?:version |v ?)?{major} {minor}" + (major_only if minor == "0" else "")


def _regex_union(*patterns: str) -> str:
    return f"(?:{'|'.join(patterns)})"


# Short names are ambiguous outside a licensing context; full names are not.
_SHORT_NAMES = {
    "MIT": "mit",
    "ISC": "isc",
    "BSD_3": "bsd 3 clause|3 clause bsd|new bsd|modified bsd",
    "BSD_2": "bsd 2 clause|2 clause bsd|simplified bsd",
    "BSD": "bsd(?: style)?",
    "APACHE": "apache",
    "MPL": "mpl|mozilla public",
    "GFDL": "gfdl|gnu free documentation",
}
_FULL_NAMES = {
    **_GNU_NAMES,
    "CC0": "cc0|creative commons zero|creativecommons org publicdomain zero",
    **{
        f"CC-{conditions}": _creative_commons_pattern(conditions)
        for conditions in _CC_LICENSES
    },
}
_VERSION_PATTERNS = {
    f"V{version}": _version_pattern(version)
    for version in "1.0 2.0 2.1 2.5 3.0 4.0".split()
}

_VERSION = _regex_union(*_VERSION_PATTERNS.values())
_SHORT_NAME = _regex_union(*_SHORT_NAMES.values())
_LICENSE_WORD_PATTERN = " (?:software )?licenses?"
NAME_PATTERN = _regex_union(*_FULL_NAMES.values(), _SHORT_NAME)
UNAMBIGUOUS_NAME_PATTERN = _regex_union(
    *_FULL_NAMES.values(), f"{_SHORT_NAME}(?: {_VERSION})?{_LICENSE_WORD_PATTERN}"
)

# Marker token appended to a licence name found on a notice line.
NOTICE_MARKER = "noticeline"

_QUALIFIED_NAME_PATTERN = rf"{NAME_PATTERN}\b(?:(?:{_LICENSE_WORD_PATTERN}| {_VERSION}| only| or later| {NOTICE_MARKER})\b)*+"
_NAME_LIST_PATTERN = f"{_QUALIFIED_NAME_PATTERN}(?:(?: (?:or|and|nor|the|gnu)){{0,4}} {_QUALIFIED_NAME_PATTERN})*+"
_TERMS_OF_PATTERN = (
    rf"(?: (?:the|an?|terms|and|conditions|of|either|gnu|{_VERSION})\b){{0,9}} "
)
_EXPLICIT_GRANT_PATTERN = (
    "(?:licensed|released|distributed|available) under|licenses?(?: identifier| is)?"
)
_LOOSE_GRANT_PATTERN = (
    "under|subject to|(?:covered|governed) by|(?:licensed|distributed) as|has|carries"
)

DECLARATION_PATTERN = (
    _regex_union(
        f"(?:{_EXPLICIT_GRANT_PATTERN}){_TERMS_OF_PATTERN}",
        rf"(?:{_LOOSE_GRANT_PATTERN}){_TERMS_OF_PATTERN}(?={UNAMBIGUOUS_NAME_PATTERN}\b)",
        rf"(?={UNAMBIGUOUS_NAME_PATTERN}(?:{_LICENSE_WORD_PATTERN})? (?:{_VERSION}|{NOTICE_MARKER})\b)",
        f"(?={NAME_PATTERN}(?: {_VERSION})? licensed|creativecommons org)",
    )
    + _NAME_LIST_PATTERN
)

# Pattern for each known sentence or clause, keyed by identifier. The first match takes precedence.
SENTENCE_PATTERNS = {
    "DENIAL": "(?:not|never|no longer) (?:licensed|released|distributed|available|covered|placed)"
    f" (?:under|by|in)(?:{_TERMS_OF_PATTERN}{_NAME_LIST_PATTERN}| the public domain)?|not in the public domain",
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy of",
    "MIT_NOTICE": "the above copyright notice and this permission notice .{0,40}shall be included",
    "ISC_GRANT": "permission to use copy modify and (?:or )?distribute this software for any"
    " purpose with or without fee is hereby granted",
    "BSD_GRANT": "redistribution and use in source and binary forms with or without modification"
    " are permitted",
    "BSD_SOURCE": "redistributions of source code must retain the (?:above )?copyright notice",
    "BSD_BINARY": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "BSD_ADVERTISING": "all advertising materials mentioning features or use of this software",
    "BSD_CREDIT": "this product includes software developed by",
    "BSD_ENDORSEMENT": "be used to endorse or promote products derived from this software",
    "ZLIB_GRANT": "permission is granted to anyone to use this software for any purpose",
    "ZLIB_ORIGIN": "the origin of this software must not be misrepresented",
    "UNLICENSE": "this is free and unencumbered software released into the public domain"
    "|(?:the|identifier) unlicense",
    "NO_WARRANTY": "(?:software|work) is provided .{0,80}?as is|without any warranty",
    **_SHORT_NAMES,
    **_FULL_NAMES,
    **_VERSION_PATTERNS,
    "OR_LATER": "any later version|or later",
    "PUBLIC_DOMAIN": "(?:is|are|placed|released|dedicated) (?:in|into|to) the public domain",
    "RIGHTS_RESERVED": "all rights reserved",
    "COPYRIGHT": "copyright (?:c )?[0-9]{4}",
}

# Identifiers that are only meaningful after a licence name in the same sentence.
QUALIFIERS = (*_VERSION_PATTERNS, "OR_LATER")


@dataclass(frozen=True)
class LicenseRule:
    """A rule mapping a sequence of identifiers to a licence, named by SPDX ID where one exists.

    A trailing ? marks an identifier as optional. Fallback rules apply only if no other matches.
    """

    license: str
    category: str
    sequence: str
    fallback: bool = False


# Rules consume the sentences they match, so longer sequences must precede their prefixes.
RULES = (
    LicenseRule("MIT", "permissive", "MIT? MIT_GRANT MIT_NOTICE? NO_WARRANTY?"),
    LicenseRule("MIT", "permissive", "MIT"),
    LicenseRule("ISC", "permissive", "ISC_GRANT"),
    LicenseRule("ISC", "permissive", "ISC"),
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_CREDIT? BSD_ENDORSEMENT?",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY"),
    LicenseRule("BSD-3-Clause", "permissive", "BSD_3"),
    LicenseRule("BSD-2-Clause", "permissive", "BSD_2"),
    LicenseRule("BSD", "permissive", "BSD"),
    LicenseRule("Zlib", "permissive", "ZLIB_GRANT ZLIB_ORIGIN"),
    LicenseRule("Apache-2.0", "permissive", "APACHE V2.0"),
    LicenseRule("Apache", "permissive", "APACHE"),
    LicenseRule("MPL-2.0", "copyleft", "MPL V2.0"),
    LicenseRule("MPL", "copyleft", "MPL"),
    LicenseRule("GFDL", "copyleft", "GFDL"),
    *(
        LicenseRule(
            f"{name}-{version}{suffix}",
            "copyleft",
            f"{name} {name}? V{version} {qualifier}",
        )
        for name, versions in _GNU_VERSIONS.items()
        for version in versions
        for suffix, qualifier in (("-or-later", "OR_LATER"), ("-only", ""))
    ),
    *(LicenseRule(name, "copyleft", name) for name in _GNU_VERSIONS),
    *(
        LicenseRule(
            f"CC-{conditions}-{version}", category, f"CC-{conditions} V{version}"
        )
        for conditions, category in _CC_LICENSES.items()
        for version in _CC_VERSIONS
    ),
    *(
        LicenseRule(f"CC-{name}", category, f"CC-{name}")
        for name, category in _CC_LICENSES.items()
    ),
    LicenseRule("CC0-1.0", "public_domain", "CC0"),
    LicenseRule("Unlicense", "public_domain", "UNLICENSE"),
    LicenseRule("public-domain", "public_domain", "PUBLIC_DOMAIN", fallback=True),
    LicenseRule("all-rights-reserved", "proprietary", "RIGHTS_RESERVED", fallback=True),
)
