"""Sentence patterns for licence notices, and rules that map sentence sequences to licences."""

# Prefilter: a sentence is matched against the patterns only if it contains one of these keywords.
KEYWORDS = (
    "licenc",
    "licens",
    "copyright",
    "rights reserved",
    "redistribut",
    "permission",
    "warrant",
    "public domain",
    "creative commons",
    "released under",
    "distributed under",
    "available under",
    "published under",
)

_LICENSED_UNDER_PATTERN = (
    "(?<!not )(?<!never )(?:licensed|released|distributed|available|published|it) under "
    "(?:the terms of )?(?:the |an? )?"
)
_VERSION_PREFIX_PATTERN = (
    " (?:license )?(?:as published by the free software foundation )?(?:either )?"
)
_VERSION_PREFIX_PATTERN += "(?:version |v ?)?"
_CC_PATTERN = _LICENSED_UNDER_PATTERN + "(?:cc by|creative commons attribution)"
_CC_TERMS = {
    "NC": "nc|non ?commercial",
    "ND": "nd|no ?deriv[a-z]*",
    "SA": "sa|share ?alike",
}
# Maps each Creative Commons sentence ID to its licence and the pattern that follows "attribution".
_CREATIVE_COMMONS = {
    "_".join(["cc_by", *terms, version]).lower(): (
        "-".join(["CC-BY", *terms, f"{version}.0"]),
        "".join(f" (?:{_CC_TERMS[term]})" for term in terms)
        + f"{_VERSION_PREFIX_PATTERN}{version} 0",
    )
    for terms in ((), ("SA",), ("ND",), ("NC",), ("NC", "SA"), ("NC", "ND"))
    for version in "34"
}


def _gnu_pattern(name: str, abbreviation: str, version: str) -> str:
    return f"{_LICENSED_UNDER_PATTERN}(?:gnu )?(?:(?:{name}|{abbreviation}){_VERSION_PREFIX_PATTERN}|{abbreviation}v?){version}"


# Whole-word regexes for normalised sentences (lowercase, punctuation collapsed to single spaces).
SENTENCE_PATTERNS = {
    "all_rights": "all rights reserved",
    "copyright": "copyright (?:c )?[0-9]{4}",
    "as_is": "provided (?:by .{1,100} )?as is|as is basis|without any warranty",
    "mit_name": _LICENSED_UNDER_PATTERN + "mit|spdx license identifier mit",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "this permission notice shall be included in all copies",
    "isc_name": _LICENSED_UNDER_PATTERN + "isc|spdx license identifier isc",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any",
    "bsd2_name": _LICENSED_UNDER_PATTERN
    + "(?:bsd 2|2) clause|spdx license identifier bsd 2 clause",
    "bsd3_name": _LICENSED_UNDER_PATTERN
    + "(?:bsd 3|3) clause|spdx license identifier bsd 3 clause",
    "bsd_grant": "redistribution and use in source and binary forms",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_endorse": "used to endorse or promote products derived from this software",
    "apache2_name": f"{_LICENSED_UNDER_PATTERN}apache{_VERSION_PREFIX_PATTERN}2|spdx license identifier apache 2",
    "mpl2_name": f"(?:{_LICENSED_UNDER_PATTERN}|subject to the terms of the )(?:mozilla public|mpl){_VERSION_PREFIX_PATTERN}2",
    "agpl3_name": _gnu_pattern("affero general public", "agpl", "3"),
    "lgpl2_name": _gnu_pattern("lesser general public", "lgpl", "2 1"),
    "lgpl3_name": _gnu_pattern("lesser general public", "lgpl", "3"),
    "gpl2_name": _gnu_pattern("general public", "gpl", "2")
    + "|spdx license identifier gpl 2",
    "gpl3_name": _gnu_pattern("general public", "gpl", "3")
    + "|spdx license identifier gpl 3",
    "or_later": "or (?:at your option )?(?:any )?later",
    **{name: _CC_PATTERN + pattern for name, (_, pattern) in _CREATIVE_COMMONS.items()},
    "cc0_name": _LICENSED_UNDER_PATTERN + "(?:creative commons )?(?:cc0|zero)",
    "unlicense": "free and unencumbered software",
    "public_domain": "(?:released into|dedicated to|placed in) the public domain",
}

# (licence, sequence of sentence IDs) pairs; "?" marks an optional sentence. The first matching rule
# consumes its sentences, so longer sequences must come before the sequences they contain.
RULES = (
    ("BSD-3-Clause", "all_rights? bsd_grant bsd_source bsd_binary bsd_endorse"),
    ("BSD-2-Clause", "all_rights? bsd_grant bsd_source bsd_binary"),
    ("BSD-3-Clause", "all_rights? bsd3_name"),
    ("BSD-2-Clause", "all_rights? bsd2_name"),
    ("MIT", "all_rights? mit_grant mit_notice"),
    ("MIT", "all_rights? mit_name"),
    ("ISC", "isc_grant as_is"),
    ("ISC", "isc_name"),
    ("Apache-2.0", "all_rights? apache2_name"),
    ("MPL-2.0", "mpl2_name"),
    ("AGPL-3.0-or-later", "agpl3_name or_later"),
    ("AGPL-3.0-only", "agpl3_name"),
    ("LGPL-2.1-or-later", "lgpl2_name or_later"),
    ("LGPL-2.1-only", "lgpl2_name"),
    ("LGPL-3.0-or-later", "lgpl3_name or_later"),
    ("LGPL-3.0-only", "lgpl3_name"),
    ("GPL-2.0-or-later", "gpl2_name or_later"),
    ("GPL-2.0-only", "gpl2_name"),
    ("GPL-3.0-or-later", "gpl3_name or_later"),
    ("GPL-3.0-only", "gpl3_name"),
    *((licence, name) for name, (licence, _) in _CREATIVE_COMMONS.items()),
    ("CC0-1.0", "cc0_name"),
    ("Unlicense", "unlicense public_domain"),
    ("LicenseRef-Public-Domain", "public_domain"),
    ("LicenseRef-Proprietary", "all_rights"),
)

# Maps each category to a regex for licence names, ordered from most to least restrictive.
CATEGORIES = {
    "proprietary": "Proprietary",
    "restricted": "-N[CD]-",
    "copyleft": "GPL|MPL|-SA-",
    "permissive": ".",
}
