"""Sentence patterns from public license notices, and the detection rules built from them."""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A license's SPDX identifier, kind and ordered sentence IDs; ``?`` marks an optional one."""

    license: str
    kind: str
    sentences: str


# License kinds, ordered from most to least restrictive.
LICENSE_KINDS = (
    "proprietary",
    "non_commercial",
    "no_derivatives",
    "unknown",
    "copyleft",
    "weak_copyleft",
    "permissive",
    "public_domain",
)

# A sentence is treated as license text only if its lowercased form contains one of these keywords.
LICENSE_KEYWORDS = (
    "licen",
    "right",
    "permission",
    "distribut",
    "released",
    "warrant",
    "public domain",
    "commons",
    "commercial",
    "advertising",
    "shall",
    "apache",
    "bsd",
    "gpl",
    "cc by",
    "cc-by",
    "cc0",
)

# Regex replacements that normalize spelling variants, after lowercasing and stripping punctuation.
TERM_NORMALIZATIONS = {
    r"licenc": "licens",
    r"\b(gnu )?(lesser|library) (general public license|gpl)": "lgpl",
    r"\b(gnu )?affero (general public license|gpl)": "agpl",
    r"\b(gnu )?general public license|\bgnu gpl": "gpl",
    r"\bmozilla public license": "mpl",
    r"\beclipse public license": "epl",
    r"\bapache (software )?license": "apache",
    r"\bcreative ?commons( org licenses)?": "cc",
    r"\battribution\b": "by",
    r"\bnon ?commercial\b": "nc",
    r"\bshare ?alike\b": "sa",
    r"\bno ?deriv(ative work|ative)?s\b": "nd",
    r" as published by the free software foundation( either)?": "",
    r"( version | v ?|(?<=gpl)v?)(?=\d)": " ",
}

_GRANT_PATTERN = (
    r"(?<!not |never |no longer )((licensed|released|distributed|published|available|provided|"
    r"modify it) under|spdx license identifier|^license|subject to|governed by|covered by)"
)

# Licenses granted by name in a single sentence, as (identifier, kind, normalized name pattern).
_NAMED_LICENSES = (
    ("AGPL-3.0", "copyleft", "agpl 3"),
    ("AGPL", "copyleft", "agpl(?! 3)"),
    ("LGPL-3.0", "weak_copyleft", "lgpl 3"),
    ("LGPL-2.1", "weak_copyleft", "lgpl 2 1"),
    ("LGPL", "weak_copyleft", "lgpl(?! 3| 2 1)"),
    ("GPL-3.0", "copyleft", "gpl 3"),
    ("GPL-2.0", "copyleft", "gpl 2"),
    ("GPL", "copyleft", "gpl(?! [23])"),
    ("MPL-2.0", "weak_copyleft", "mpl 2"),
    ("EPL-2.0", "weak_copyleft", "epl 2"),
    ("EPL-1.0", "weak_copyleft", "epl 1"),
    ("Apache-2.0", "permissive", "apache 2"),
    ("MIT", "permissive", "mit(?= licenses?| or| and|$)"),
    ("ISC", "permissive", "isc"),
    ("BSD-3-Clause", "permissive", "(bsd 3 clause|(3 clause|new|modified) bsd)"),
    ("BSD-2-Clause", "permissive", "(bsd 2 clause|(2 clause|simplified) bsd)"),
    ("BSD", "permissive", "(a|the) bsd (style )?license"),
    ("Unlicense", "public_domain", "unlicense"),
    ("CC0-1.0", "public_domain", "(cc0|cc zero)"),
    *(
        (
            f"CC-{terms}{version}",
            kind,
            f"cc {terms.lower().replace('-', ' ')}{version_pattern}",
        )
        for terms, kind in (
            ("BY-NC-ND", "non_commercial"),
            ("BY-NC-SA", "non_commercial"),
            ("BY-NC", "non_commercial"),
            ("BY-ND", "no_derivatives"),
            ("BY-SA", "copyleft"),
            ("BY", "permissive"),
        )
        for version, version_pattern in (
            ("-4.0", " 4"),
            ("-3.0", " 3"),
            ("", r"(?! (nc|nd|sa|[34])\b)"),
        )
    ),
)

# Maps each sentence ID to the regex that is searched for in the normalized sentence.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (c )?\d{4}",
    "reserved": "all rights reserved",
    **{
        f"grants-{name}": rf"{_GRANT_PATTERN}( \w+){{0,6}} {pattern}"
        for name, _, pattern in _NAMED_LICENSES
    },
    "or-later": r"any later version|gpl( \d)+ or later",
    "dedication": r"(released|dedicated|placed|is)( \w+){0,2} (in|into|to) the public domain",
    "unencumbered": "this is free and unencumbered software",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "this permission notice shall be included in all copies or substantial portions",
    "isc-permission": "permission to use copy modify and (or )?distribute this software for any "
    "purpose with or without fee is hereby granted provided that",
    "bsd-permission": "redistribution and use in source and binary forms with or without",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-advertising": "all advertising materials mentioning features",
    "bsd-endorsement": "be used to endorse or promote products derived",
    "zlib-permission": "permission is granted to anyone to use this software for any purpose",
    "no-warranty": r"provided( \w+){0,8} as is|on an as is basis|without any warranty",
    "pointer": "obtain a copy of the license|should have received a copy of the|see the",
}

# Unrecognized license text is labelled "other-grant" if it matches this, and "other" otherwise.
UNKNOWN_GRANT_PATTERN = rf"{_GRANT_PATTERN}( \w+){{0,8}} license|(?<!not )licensed under|permission is \w* ?granted"

UNKNOWN_LICENSE = "LicenseRef-Unknown"
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_BSD_BASE_CLAUSES = "reserved? bsd-permission bsd-source bsd-binary"

# Rules are applied in order. A match consumes its sentences, so later rules cannot reuse them.
LICENSE_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_BASE_CLAUSES} bsd-advertising bsd-endorsement",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", f"{_BSD_BASE_CLAUSES} bsd-endorsement no-warranty"
    ),
    LicenseRule("BSD-2-Clause", "permissive", f"{_BSD_BASE_CLAUSES} no-warranty"),
    LicenseRule("MIT", "permissive", "reserved? mit-permission mit-notice no-warranty"),
    LicenseRule("MIT-0", "permissive", "reserved? mit-permission no-warranty"),
    LicenseRule("ISC", "permissive", "reserved? isc-permission no-warranty"),
    LicenseRule("Zlib", "permissive", "no-warranty zlib-permission"),
    LicenseRule("Unlicense", "public_domain", "unencumbered dedication"),
    *(
        LicenseRule(f"{name}-or-later", kind, f"reserved? grants-{name} or-later")
        for name, kind, _ in _NAMED_LICENSES
        if "GPL-" in name
    ),
    *(
        LicenseRule(name, kind, f"reserved? grants-{name}")
        for name, kind, _ in _NAMED_LICENSES
    ),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", "dedication"),
    *(
        LicenseRule(UNKNOWN_LICENSE, "unknown", f"reserved? {grant_id}")
        for grant_id in (
            *(name for name in SENTENCE_PATTERNS if name.endswith("permission")),
            "other-grant",
        )
    ),
    LicenseRule(ALL_RIGHTS_RESERVED, "proprietary", "reserved"),
)
