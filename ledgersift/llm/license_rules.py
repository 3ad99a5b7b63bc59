"""Sentence patterns for common licenses and notices, and the rules that map their identifiers to licenses.

Patterns are Java regular expressions over a normalized sentence: lowercase words and version numbers separated by
single spaces, the US spelling ``license``, and ``version 3`` for ``v3`` or ``v. 3``. A pattern has at most one capture
group, for a detail such as the version. Captured details are normalized by ``DETAIL_REPLACEMENTS``.
"""

from __future__ import annotations

# Prefilter: every known sentence contains one of these substrings, so texts and sentences without any are skipped.
CUE_SUBSTRINGS = (
    "licen",
    "right",
    "permi",
    "distribut",
    "warrant",
    "liab",
    "gpl",
    "public",
    "creative",
    "software",
    "acknowledg",
    "endorse",
    "released",
    "available",
    "published",
)

# Sentences that contain these words but match no known pattern are reported for manual review.
LEGAL_WORDS = r"\b(?:licensed?|copyright|copyleft|public domain)\b"

_GRANT = (
    r"(?<!not )(?<!not be )(?<!never )(?<!no longer )(?<!n t )"
    r"(?:(?:licensed|released|distributed|published|available|provided|modify it) under|governed by|subject to)"
    r"(?: the terms (?:and conditions )?of)?(?: (?:the|an?|either))?"
)
_OR = r"(?:license|[0-9]) (?:or|and)(?: under)?(?: the)?"
_NAMED = rf"(?:{_GRANT}|{_OR}|^license) "
_GNU_VERSION = r"(?: [al]?gpl)?(?: license)?(?: as published by the free software foundation)?(?: either)?(?: version)?"
_CC_TERMS = r"(?: (?:nc|nd|sa|non ?commercial|no ?deriv[a-z]*|share ?alike)\b){0,2}"
# With a possessive quantifier this is matched iteratively, without backtracking, so tags can be any length.
_TAG_WORD = r"(?!endoftag\b|spdx license identifier\b)[a-z0-9.]++"

SENTENCE_PATTERNS = {
    "spdx": rf"spdx license identifier ({_TAG_WORD}(?: {_TAG_WORD})*+)(?= endoftag)",
    "copyright": r"copyright (?:c |copyright )?[0-9]{4}",
    "reserved": r"all rights reserved",
    "mit": rf"{_NAMED}(?:mit|expat)|^(?:the )?mit license(?: mit)?(?=$| copyright)",
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": r"the above copyright notice and this permission notice (?:[a-z]+ ){0,4}shall be included in all",
    "isc": rf"{_NAMED}isc",
    "isc_permission": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or",
    "isc_notice": r"provided that the above copyright notice and this permission notice appear in all copies",
    "bsd": rf"{_NAMED}(?=bsd|[234] clause bsd)(?:bsd )?([234]) clause",
    "bsd_permission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the (?:above )?copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "zlib_permission": r"permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": r"the origin of this software must not be misrepresented",
    "zlib_altered": r"altered source versions must be plainly marked as such and must not be misrepresented as being "
    r"the original software",
    "apache": rf"(?:{_NAMED}|^)apache(?: software)?(?: license)?(?: version)? ([12](?:\.[01])?)",
    "apache_compliance": r"you may not use this file except in compliance with the license",
    "license_copy": r"you (?:may obtain|should have received) a copy of the (?:[a-z]+ ){0,4}license",
    "license_details": r"see the (?:[a-z]+ ){0,4}license for (?:the specific language|more details)",
    "boost": rf"{_NAMED}boost software license",
    "mpl": rf"{_NAMED}(?:mozilla public license|mpl)(?: version)? ([12](?:\.[01])?)",
    "epl": rf"{_NAMED}(?:eclipse public license|epl)(?: version)? ([12](?:\.0)?)",
    "gpl": rf"{_NAMED}(?:gnu )?(?:general public license|gpl)(?:{_GNU_VERSION} ([123](?:\.0)?))?",
    "lgpl": rf"{_NAMED}(?:gnu )?(?:(?:lesser|library) general public license|lgpl)"
    rf"(?:{_GNU_VERSION} ([23](?:\.[01])?))?",
    "agpl": rf"{_NAMED}(?:gnu )?(?:affero general public license|agpl)(?:{_GNU_VERSION} ([13](?:\.0)?))?",
    "gfdl": rf"(?:{_NAMED}|this document under the terms of the )(?:gnu free documentation license|gfdl)"
    rf"(?:{_GNU_VERSION} (1\.[123]))?",
    "or_later": r"or (?:at your option )?any later version|(?<=[0-9] )or later",
    "cc": rf"(?:{_NAMED}|^)(?:cc|creative commons) ((?:by|attribution){_CC_TERMS}(?: version)?(?: [1-4]\.[05])?)",
    "cc_zero": rf"(?:{_NAMED}|^)(?:cc0|creative commons (?:zero|cc0))",
    "unlicense": rf"this is free and unencumbered software|{_NAMED}unlicense",
    "public_domain": r"(?<!not )(?:(?:released|placed) (?:in|into)|dedicated to|(?:work|file|code) is in) the "
    r"public domain",
    "as_is": r"(?:is provided|is distributed on an)(?: by(?: [a-z]+){1,8})? as is|without any warranty",
}

# Ordered replacements that convert an uppercased captured detail to its component of an SPDX identifier.
DETAIL_REPLACEMENTS = (
    ("ATTRIBUTION", "BY"),
    ("NON ?COMMERCIAL", "NC"),
    ("NO ?DERIV[A-Z]*", "ND"),
    ("SHARE ?ALIKE", "SA"),
    (" VERSION", ""),
    ("APACHE", "Apache"),
    ("CLAUSE", "Clause"),
    ("UNLICENSE", "Unlicense"),
    ("ZLIB", "Zlib"),
    ("OR LATER", "or later"),
    ("ONLY", "only"),
    ("(?<!bsd)=([0-9]);", "=$1.0;"),
    (" WITH .*?(?= OR | AND |;)", ""),
    (" (?:OR|AND) ", ";spdx="),
    (" ", "-"),
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Each rule rewrites a sequence of ``name=detail;`` identifiers to a license. The first matching rule consumes the
# sequence, so a rule must come before any rule that matches only part of its sequence.
RULES = (
    ("spdx=([^;]+);", "$1"),
    (
        "bsd_permission=;bsd_source=;bsd_binary=;bsd_advertising=;bsd_endorsement=;",
        "BSD-4-Clause",
    ),
    ("bsd_permission=;bsd_source=;bsd_binary=;bsd_endorsement=;", "BSD-3-Clause"),
    ("bsd_permission=;bsd_source=;bsd_binary=;", "BSD-2-Clause"),
    ("bsd=([234]);", "BSD-$1-Clause"),
    ("mit_permission=;mit_notice=;", "MIT"),
    ("mit_permission=;as_is=;", "MIT-0"),
    ("mit=;", "MIT"),
    ("isc_permission=;isc_notice=;", "ISC"),
    ("isc_permission=;as_is=;", "0BSD"),
    ("isc=;", "ISC"),
    ("zlib_permission=;zlib_origin=;zlib_altered=;", "Zlib"),
    ("apache=([^;]+);", "Apache-$1"),
    ("boost=;", "BSL-1.0"),
    ("mpl=([^;]+);", "MPL-$1"),
    ("epl=([^;]+);", "EPL-$1"),
    *(
        rule
        for family, min_version in (
            ("GPL", "1.0"),
            ("LGPL", "2.0"),
            ("AGPL", "1.0"),
            ("GFDL", "1.1"),
        )
        for rule in (
            (f"{family.lower()}=([^;]+);or_later=;", f"{family}-$1-or-later"),
            (f"{family.lower()}=([^;]+);", f"{family}-$1-only"),
            (f"{family.lower()}=;", f"{family}-{min_version}-or-later"),
        )
    ),
    ("cc=([^;]+);", "CC-$1"),
    ("cc_zero=;(?:public_domain=;)?", "CC0-1.0"),
    ("unlicense=;(?:public_domain=;)?", "Unlicense"),
    ("public_domain=;", "LicenseRef-Public-Domain"),
    # Between a copyright line and a grant, "all rights reserved" is boilerplate and does not restrict the grant.
    ("(?<!copyright=;)reserved=;|reserved=;(?!.*<)", ALL_RIGHTS_RESERVED),
)

# License categories from most to least restrictive, each with a pattern for its SPDX identifiers.
CATEGORIES = (
    ("proprietary", f"^{ALL_RIGHTS_RESERVED}$"),
    ("non_commercial", "^CC-BY-NC"),
    ("no_derivatives", "^CC-BY-ND"),
    ("copyleft", "^(?:A?GPL|GFDL|CC-BY-SA)"),
    ("weak_copyleft", "^(?:LGPL|MPL|EPL)"),
    ("permissive", "^(?:MIT|ISC|0?BSD|Apache|Zlib|BSL|CC-BY)"),
    ("public_domain", "^(?:CC0|Unlicense$|LicenseRef-Public-Domain)"),
)
