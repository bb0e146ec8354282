"""Known licence sentence patterns, and rules that map sentence sequences to licences.

Patterns are Java regular expressions over normalised sentences, which contain only lower-case
letters and digits separated by single spaces: "Licence, v2.0" becomes "license version 2 0".
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseRules:
    """Keywords, sentence patterns and matching rules for a licence scan.

    A sentence is treated as legal text if it contains one of the ``keywords``. ``sentences`` maps
    sentence ids to the patterns searched for in legal text. Each entry in ``rules`` pairs a licence
    with a sequence of consecutive sentence ids, where ``?`` marks an optional id. If several rules
    match at the same sentence, the first takes precedence, so list a rule before any it extends.
    """

    keywords: Sequence[str]
    sentences: Mapping[str, str]
    rules: Sequence[tuple[str, str]]


_KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "distribut",
    "warrant",
    "liable",
    "public domain",
    "released",
    "available under",
    "published under",
    "misrepresented",
    "advertising materials",
)

# Matches a licensing phrase such as "licensed under", up to the licence name.
_LICENSED_UNDER_PATTERN = (
    r"(?<!not )(?<!not be )(?<!never )(?<!no longer )"
    r"(?:(?:licensed|released|distributed|available|published|provided|modify it) under"
    r"|subject to the terms of|governed by|spdx license identifier|^license)"
    r" (?:(?!not )\w+ ){0,8}?"
)
_VERSION_PATTERN = r"(?:license )?(?:version )?"

_LICENSE_NAME_PATTERNS = {
    "MIT": "mit",
    "ISC": "isc",
    "Zlib": "zlib",
    "Unlicense": "unlicense",
    "Apache-2.0": f"apache (?:software )?{_VERSION_PATTERN}2",
    "BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "BSL-1.0": f"(?:boost software|bsl) {_VERSION_PATTERN}1 0",
    "MPL-1.1": f"(?:mozilla public|mpl) {_VERSION_PATTERN}1 1",
    "MPL-2.0": f"(?:mozilla public|mpl) {_VERSION_PATTERN}2",
    "EPL-1.0": f"(?:eclipse public|epl) {_VERSION_PATTERN}1",
    "EPL-2.0": f"(?:eclipse public|epl) {_VERSION_PATTERN}2",
    "CC0-1.0": "(?:cc0|creative commons zero)",
}

_CREATIVE_COMMONS_TERMS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": r"(?:nd|no ?deriv\w+(?: works)?)",
    "SA": "(?:sa|share ?alike)",
}
_LICENSE_NAME_PATTERNS |= {
    f"CC-{terms}-{version}.0": " ".join(
        ["(?:cc|creative commons)", *map(_CREATIVE_COMMONS_TERMS.get, terms.split("-"))]
    )
    + f" {_VERSION_PATTERN}{version}"
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    for version in (3, 4)
}

_GNU_NAME_PATTERNS = {
    f"{family}-{version}": rf"{name_pattern} (?:[a-z]+ ){{0,10}}?{version_pattern}"
    for family, name_pattern, versions in (
        (
            "GPL",
            "(?:(?<!lesser |library |affero )general public license|gpl)",
            ("2.0", "3.0"),
        ),
        (
            "LGPL",
            "(?:(?:lesser|library) general public license|lgpl)",
            ("2.0", "2.1", "3.0"),
        ),
        ("AGPL", "(?:affero general public license|agpl)", ("3.0",)),
    )
    for version, version_pattern in (("2.0", "2(?! 1)"), ("2.1", "2 1"), ("3.0", "3"))
    if version in versions
}

# Distinctive phrases from each sentence of the licence texts and standard headers.
_CLAUSE_PATTERNS = {
    "copyright": r"copyright (?:c )?\d{4}",
    "all_rights_reserved": "all rights reserved",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": r"this permission notice (?:\w+ ){0,5}?shall be included in all copies",
    "isc_grant": r"permission to use copy modify and (?:or )?distribute this software for any "
    "purpose with or without fee is hereby granted",
    "isc_condition": "this permission notice appear in all copies",
    "bsd_grant": "redistribution and use in source and binary forms",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features",
    "bsd_endorsement": "be used to endorse or promote products",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "zlib_altered": "altered source versions must be plainly marked",
    "zlib_notice": "this notice may not be removed or altered from any source distribution",
    "unlicense_grant": "free and unencumbered software released into the public domain",
    "public_domain": "(?:is|placed|dedicated) (?:in|into|to) the public domain",
    "or_later": "(?:any later version|or later)",
    "apache_compliance": "you may not use this file except in compliance with the license",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_see": "see the license for the specific language governing permissions",
    "gnu_hope": "is distributed in the hope that it will be useful",
    "gnu_see": r"see the gnu (?:\w+ )?general public license for more details",
    "gnu_copy": "you should have received a copy of the gnu",
    "mpl_copy": "if a copy of the mpl was not distributed with this file",
    "as_is": r"(?:is provided (?:\w+ ){0,8}?as is|is distributed on an as is basis)",
    "not_liable": r"in no event (?:shall|will) (?:\w+ ){1,10}?be (?:held )?liable",
}

_COPYRIGHT_RULE_PREFIX = "copyright? all_rights_reserved?"
_BSD_RULE_PREFIX = f"{_COPYRIGHT_RULE_PREFIX} bsd_grant bsd_source bsd_binary"

STANDARD_RULES = LicenseRules(
    keywords=_KEYWORDS,
    sentences={
        f"under_{name}": _LICENSED_UNDER_PATTERN + pattern
        for name, pattern in (_LICENSE_NAME_PATTERNS | _GNU_NAME_PATTERNS).items()
    }
    | _CLAUSE_PATTERNS,
    rules=(
        ("MIT", f"{_COPYRIGHT_RULE_PREFIX} mit_grant mit_condition as_is"),
        ("ISC", f"{_COPYRIGHT_RULE_PREFIX} isc_grant isc_condition as_is"),
        ("0BSD", f"{_COPYRIGHT_RULE_PREFIX} isc_grant as_is"),
        ("BSD-4-Clause", f"{_BSD_RULE_PREFIX} bsd_advertising bsd_endorsement as_is"),
        ("BSD-3-Clause", f"{_BSD_RULE_PREFIX} bsd_endorsement as_is"),
        ("BSD-2-Clause", f"{_BSD_RULE_PREFIX} as_is"),
        (
            "Zlib",
            f"{_COPYRIGHT_RULE_PREFIX} as_is? not_liable? zlib_grant zlib_origin zlib_altered zlib_notice",
        ),
        ("Unlicense", "unlicense_grant"),
        *(
            (f"{name}-or-later", f"{_COPYRIGHT_RULE_PREFIX} under_{name} or_later")
            for name in _GNU_NAME_PATTERNS
        ),
        *(
            (f"{name}-only", f"{_COPYRIGHT_RULE_PREFIX} under_{name}")
            for name in _GNU_NAME_PATTERNS
        ),
        *(
            (name, f"{_COPYRIGHT_RULE_PREFIX} under_{name}")
            for name in _LICENSE_NAME_PATTERNS
        ),
        ("LicenseRef-Public-Domain", "public_domain"),
        ("LicenseRef-All-Rights-Reserved", "all_rights_reserved"),
    ),
)
