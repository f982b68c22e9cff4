"""Sentence patterns for common licences and notices, and the matching rules used by the licence scanner.

Patterns follow the wording of the published licence texts. Licence names are SPDX identifiers where available.
"""

from typing import NamedTuple

# Licence use categories, from least to most restrictive.
USE_CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "restricted",
    "proprietary",
)
_PUBLIC, _PERMISSIVE, _COPYLEFT, _RESTRICTED, _PROPRIETARY = USE_CATEGORIES

# These keywords mark a sentence as legal text even if no pattern matches. The first-letter lookahead is a big speedup.
LEGAL_KEYWORD_PATTERN = (
    r"(?i)(?=[aceplrw©])(?:licen[cs]|copyright|©|rights reserved|public domain|permission|redistribut|warrant"
    r"|endorse or promote|creative ?commons|cc(?:0|[ -]by)|provided .{0,60}as is|advertising materials)"
)

# Prefilter: any sentence that matches a pattern has one of these or a legal keyword, whatever its punctuation or
# wrapping. These also have everyday meanings, so they only count within a pattern. German "mit" + word is skipped.
_SEPARATOR = r"[^a-z0-9]++"
SENTENCE_KEYWORD_PATTERN = (
    r"(?i)(?<![a-z0-9])(?=[abcdegilmr])(?:apache|[al]?gpl|(?:[em]pl|bs[dl]|isc)(?![a-z])|cc|creative"
    rf"|mit(?![a-z]| (?!style)[a-z])|reserved|domain|endorse|advertising|as{_SEPARATOR}is(?![a-z])|copy{_SEPARATOR}of)"
)

# Maps variant wordings to the canonical form used in the sentence patterns. Applied after punctuation is stripped.
SPELLING_REPLACEMENTS = {
    r"\blicence": "license",
    r"\b(?:version|ver|v) ?(?=\d)": "",
    r"(?<=gpl)v(?=\d)": " ",
    r"\b(?:gnu )?affero general public license": "agpl",
    r"\b(?:gnu )?(?:lesser|library) general public license": "lgpl",
    r"\b(?:gnu )?general public license": "gpl",
    r"\bcreative ?commons(?: org licenses)?(?: cc)?": "cc",
    r"\battribution\b": "by",
    r"\bnon ?commercial\b": "nc",
    r"\bno ?deriv\w+(?: works)?": "nd",
    r"\bshare ?alike\b": "sa",
}


class LicenceRule(NamedTuple):
    """A licence and its ordered sentence ids. ``A|B`` matches either id, and a trailing ``?`` makes a step optional."""

    licence: str
    use: str
    sentences: str


# Grant phrasing that precedes a licence name. Merely mentioning a licence does not count as a grant.
_UNDER = "(?:under|subject to|governed by|covered by)"
_GRANT = (
    r"^(?!.*\b(?:not|never|no longer) (?:be )?\w+ under\b)"
    rf"(?:.*\b{_UNDER}|(?:spdx )?license(?: identifier)?)\b.*\b"
)
_CC_TERMS = {
    "by nc nd": _RESTRICTED,
    "by nc sa": _RESTRICTED,
    "by nc": _RESTRICTED,
    "by nd": _RESTRICTED,
}
_CC_TERMS |= {"by sa": _COPYLEFT, "by": _PERMISSIVE}
_GNU_VERSIONS = {"agpl": ["3.0"], "lgpl": ["3.0", "2.1", "2.0"], "gpl": ["3.0", "2.0"]}


def _expand_versions(
    name: str, pattern: str, use: str, versions: list[str]
) -> list[tuple[str, str, str]]:
    """Return an (identifier, use, pattern) entry for each licence version, followed by an unversioned fallback."""
    version_patterns = {
        version: version.removesuffix(".0").replace(".", " ") for version in versions
    }
    versioned = [
        (
            f"{name}-{version}",
            use,
            rf"{pattern}\b\D{{0,70}}\b{version_patterns[version]}\b",
        )
        for version in versions
    ]
    return [*versioned, (name, use, rf"{pattern}\b")]


# Licences that a single sentence can grant by name, as (identifier, use, name pattern), most specific first.
_NAMED_LICENCES = [
    *_expand_versions("Apache", "apache", _PERMISSIVE, ["2.0"]),
    *_expand_versions(
        "MPL", "(?:mozilla public license|mpl)", _COPYLEFT, ["2.0", "1.1"]
    ),
    *_expand_versions(
        "EPL", "(?:eclipse public license|epl)", _COPYLEFT, ["2.0", "1.0"]
    ),
    *[
        row
        for name, versions in _GNU_VERSIONS.items()
        for row in _expand_versions(name.upper(), name, _COPYLEFT, versions)
    ],
    *[
        row
        for terms, use in _CC_TERMS.items()
        for row in _expand_versions(
            f"CC-{terms.upper().replace(' ', '-')}", f"cc {terms}", use, ["4.0", "3.0"]
        )
    ],
    ("CC0-1.0", _PUBLIC, r"cc ?(?:0|zero)\b"),
    ("Unlicense", _PUBLIC, r"unlicense\b"),
    ("MIT", _PERMISSIVE, r"mit(?: style)?(?: license|$)"),
    ("ISC", _PERMISSIVE, r"isc\b"),
    ("BSL-1.0", _PERMISSIVE, r"(?:boost software license|bsl 1)\b"),
    ("BSD-3-Clause", _PERMISSIVE, r"(?:bsd 3 clause|(?:3 clause|new|modified) bsd)\b"),
    ("BSD-2-Clause", _PERMISSIVE, r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)\b"),
    ("BSD", _PERMISSIVE, r"bsd\b"),
]
# Licence names that have other meanings, as in "studied under Minsky at MIT".
_AMBIGUOUS_NAMES = ("Apache", "MPL", "EPL", "MIT", "ISC")
_LICENSING_CONTEXT = rf"{LEGAL_KEYWORD_PATTERN}|releas|distribut|publish|available|provided|offered|terms|software|code"


def _grant_pattern(licence: str, name_pattern: str) -> str:
    """Build a licence's grant regex. Ambiguous names must directly follow a grant phrase or have licensing context."""
    context = (
        rf"^(?=.*(?:\b{_UNDER} (?:the )?{name_pattern}|{_LICENSING_CONTEXT}))"
        if licence in _AMBIGUOUS_NAMES
        else ""
    )
    return context + _GRANT + name_pattern


def _grant_id(licence: str) -> str:
    return "Under" + licence.replace("-", "").replace(".", "")


# Maps sentence ids to regexes over normalised sentences. The first match wins.
SENTENCE_PATTERNS = {
    "MitPermission": r"^permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": r"^the above copyright notice and this permission notice .*shall be included",
    "IscPermission": r"^permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "BsdPermission": r"^redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": r"redistributions of source code must retain the above copyright notice",
    "BsdBinary": r"redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": r"all advertising materials mentioning features or use of this software must display",
    "BsdEndorsement": r"be used to endorse or promote products",
    "ZlibPermission": r"^permission is granted to anyone to use this software for any purpose including commercial",
    "Unencumbered": r"^this is free and unencumbered software released into the public domain",
    **{
        _grant_id(licence): _grant_pattern(licence, pattern)
        for licence, _, pattern in _NAMED_LICENCES
    },
    "PublicDomain": r"(?:\bis|\bare|released|placed|dedicated)(?: hereby)? (?:in|into|to) the public domain",
    "AllRightsReserved": r"\ball rights reserved",
    "NoReproduction": r"(?:may not|no part .*may) be (?:copied|reproduced|redistributed).* without .*permission",
    "AsIs": r"\b(?:provided|distributed) .*\bas is\b|without any warranty",
    "CopyOfLicence": r"you (?:may obtain|should have received) a copy of the",
    "Copyright": r"^(?:copyright|©) (?:c |© )?\d",
}

# Rules in precedence order. Open licences consume a preceding "all rights reserved", so it isn't flagged as proprietary.
_PREAMBLE = "Copyright? AllRightsReserved?"
_BSD = f"{_PREAMBLE} BsdPermission BsdSource BsdBinary"
RULES = (
    LicenceRule(
        "BSD-4-Clause", _PERMISSIVE, f"{_BSD} BsdAdvertising BsdEndorsement AsIs?"
    ),
    LicenceRule("BSD-3-Clause", _PERMISSIVE, f"{_BSD} BsdEndorsement AsIs?"),
    LicenceRule("BSD-2-Clause", _PERMISSIVE, f"{_BSD} AsIs?"),
    LicenceRule("MIT", _PERMISSIVE, f"{_PREAMBLE} MitPermission MitNotice AsIs?"),
    LicenceRule("MIT-0", _PERMISSIVE, f"{_PREAMBLE} MitPermission AsIs"),
    LicenceRule("ISC", _PERMISSIVE, f"{_PREAMBLE} IscPermission AsIs?"),
    LicenceRule("Zlib", _PERMISSIVE, f"{_PREAMBLE} AsIs ZlibPermission"),
    LicenceRule("Unlicense", _PUBLIC, "Unencumbered"),
    *[
        LicenceRule(licence, use, f"{_PREAMBLE} {_grant_id(licence)}")
        for licence, use, _ in _NAMED_LICENCES
    ],
    LicenceRule("Public-Domain", _PUBLIC, "PublicDomain"),
    LicenceRule(
        "All-Rights-Reserved",
        _PROPRIETARY,
        "Copyright? AllRightsReserved|NoReproduction",
    ),
)
