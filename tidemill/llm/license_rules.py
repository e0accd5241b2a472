"""Sentence patterns for license notices, and the rules that map their sequences to licenses.

Patterns are regular expressions over a normalized sentence: lower-case words separated by single
spaces, with no punctuation except the dots in version numbers. See ``licenses.normalize``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Rulebook:
    """Sentence patterns keyed by identifier, and license rules that are applied in order.

    A rule pairs a license with a sequence of identifiers that must appear consecutively. ``A|B``
    matches either, and a trailing ``?`` makes a step optional. A rule consumes the sentences that
    it matches, so put longer and more specific rules first.

    A sentence that matches no pattern is reported as unknown if it has one of the ``keywords``.
    Otherwise it is ignored and does not interrupt a sequence.

    Every sentence is looked up, unless ``stems`` are given as a prefilter to save time. In that
    case, any sentence that matches a pattern must contain a stem or a keyword before normalization.
    Only single words can guarantee that, since a phrase may wrap across lines.
    """

    sentences: Mapping[str, str]
    rules: Sequence[tuple[str, str]]
    keywords: Sequence[str] = (
        *(
            "licen",
            "copyright",
            "©",
            "reserved",
            "permission",
            "liable",
            "warrant",
            "endorse",
        ),
        *(
            "distribut",
            "advertising",
            "released under",
            "public domain",
            "later version",
            "gpl",
        ),
        *("creative commons", "cc by", "cc-by", "cc0", 'as is"', "as is'", "as is”"),
    )
    stems: Sequence[str] | None = None


# Symbols with a legal meaning, which are spelled out before other punctuation is stripped.
SYMBOLS = (("©", " copyright "), (r"(?<=\d)\+", " or later "))

# Spelling variants and their canonical forms, replaced in this order.
SYNONYMS = (
    (r"\blicence", "license"),
    (r"\b(?:gnu )?affero general public license\b", "agpl"),
    (r"\b(?:gnu )?(?:lesser|library) general public license\b", "lgpl"),
    (r"\b(?:gnu )?general public license\b", "gpl"),
    (r"\bgnu (?=[al]?gpl)", ""),
    (r"(?<=gpl)v?(?=\d)", " "),
    (r"\b(?:version|ver|v) ?(?=\d)", ""),
    (r"(?<=\d)\.0\b", ""),
    (r"\bmozilla public license\b", "mpl"),
    (r"\beclipse public license\b", "epl"),
    (r"\bcreative commons\b", "cc"),
    (r"\bcc attribution\b", "cc by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:ative)?s\b", "nd"),
)

# Sentences from common permissive licenses and standard source file headers.
_NOTICE_SENTENCES = {
    "Copyright": r"copyright (?:c )?(?:19|20)\d\d",
    "AllRights": "all rights reserved",
    "AsIs": r"software is provided (?:by (?:\w+ ){1,12})?as is",
    "NotLiable": r"in no event (?:shall|will) (?:\w+ ){1,12}be (?:held )?liable",
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitKeepNotice": "this permission notice (?:\\w+ ){0,5}shall be included in all copies",
    "IscGrant": "permission to use copy modify and (?:or )?distribute this software for any "
    "purpose with or without fee is hereby granted provided",
    "ZeroBsdGrant": "for any purpose with or without fee is hereby granted(?! provided)",
    "BoostGrant": "permission is hereby granted free of charge to any person or organization",
    "BoostKeepNotice": "the copyright notices in the software and this entire statement",
    "ZlibGrant": "permission is granted to anyone to use this software for any purpose",
    "ZlibKeepNotice": "this notice may not be removed or altered from any source distribution",
    "Unencumbered": "this is free and unencumbered software",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification",
    "BsdSource": "redistributions of source code must retain",
    "BsdBinary": "redistributions in binary form must reproduce",
    "BsdAdvertising": "all advertising materials mentioning features",
    "BsdEndorsement": "be used to endorse or promote products",
    "ApacheCompliance": "you may not use this file except in compliance with the license",
    "ApacheCopy": "you may obtain a copy of the license at",
    "ApacheAsIs": "distributed on an as is basis",
    "ApacheSeeLicense": "see the license for the specific language governing",
    "MplCopy": "if a copy of the mpl was not distributed with this file",
    "GnuNoWarranty": "distributed in the hope that it will be useful",
    "GnuDetails": "see the [al]?gpl for more details",
    "GnuCopy": "you should have received a copy of the [al]?gpl",
    "OrLater": "or (?:at your option )?any later version",
    "PublicDomain": "(?<!not )(?:released|dedicated|placed) (?:in|into|to) the public domain",
}

# License names as they appear in grant sentences, keyed by SPDX identifier.
_GNU_VERSIONS = {
    "GPL-2.0": ("gpl", "2"),
    "GPL-3.0": ("gpl", "3"),
    "LGPL-2.0": ("lgpl", "2"),
    "LGPL-2.1": ("lgpl", r"2\.1"),
    "LGPL-3.0": ("lgpl", "3"),
    "AGPL-3.0": ("agpl", "3"),
}
_CC_TERMS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_FSF_PUBLISHED_PATTERN = (
    "(?:as published by the free software foundation )?(?:either )?"
)
_LICENSE_NAME_PATTERNS = {
    "MIT": "mit(?! 0| no attribution)",
    "MIT-0": "mit (?:0|no attribution)",
    "ISC": "isc",
    "0BSD": "(?:0bsd|zero clause bsd)",
    "BSL-1.0": "(?:bsl|boost software license) 1",
    "Zlib": "zlib",
    "Apache-2.0": "apache (?:software )?(?:license )?2",
    "BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|(?:new|modified) bsd)",
    "MPL-2.0": "mpl 2",
    "EPL-2.0": "epl 2",
    "Unlicense": "unlicense",
    "CC0-1.0": "(?:cc )?(?:cc0|cc zero)",
    **{
        name: f"{family} {_FSF_PUBLISHED_PATTERN}{version}"
        for name, (family, version) in _GNU_VERSIONS.items()
    },
    **{
        f"CC-{terms}-{version}.0": f"cc {terms.lower().replace('-', ' ')} (?:license )?{version}"
        for terms in _CC_TERMS
        for version in (3, 4)
    },
}
_GRANT_VERB_PATTERN = (
    "(?:(?<!not |never |longer |n t )(?:licensed|released|distributed|available|modify it) under"
    "|subject to|spdx license identifier|^license)"
)
# One grant may list several licenses, as in "MIT OR Apache-2.0".
_GRANT_CONTINUATION_PATTERN = (
    f"(?:or|and)(?<={_GRANT_VERB_PATTERN} .{{1,160}})(?: at your option)?(?: under)?"
)
_GRANT_PATTERN = (
    f"(?:{_GRANT_VERB_PATTERN}|{_GRANT_CONTINUATION_PATTERN}) (?:the terms (?:and conditions )?of )?"
    "(?:either (?:of )?|both )?(?:the |an? )?"
)
_GRANT_SENTENCES = {
    **{
        f"Under:{name}": _GRANT_PATTERN + pattern
        for name, pattern in _LICENSE_NAME_PATTERNS.items()
    },
    **{
        f"Later:{name}": f"{family} {version} or later"
        for name, (family, version) in _GNU_VERSIONS.items()
    },
}

_HOLDER = "Copyright? AllRights?"
_DISCLAIMER = "AsIs? NotLiable?"
_BSD = f"{_HOLDER} BsdGrant BsdSource BsdBinary"
_APACHE_HEADER = "ApacheCompliance? ApacheCopy? ApacheAsIs? ApacheSeeLicense?"
_GNU_HEADER = "GnuNoWarranty? GnuDetails? GnuCopy?"

STANDARD_RULES = Rulebook(
    sentences=_NOTICE_SENTENCES | _GRANT_SENTENCES,
    rules=(
        ("BSD-4-Clause", f"{_BSD} BsdAdvertising BsdEndorsement {_DISCLAIMER}"),
        ("BSD-3-Clause", f"{_BSD} BsdEndorsement {_DISCLAIMER}"),
        ("BSD-2-Clause", f"{_BSD} {_DISCLAIMER}"),
        ("MIT", f"{_HOLDER} MitGrant MitKeepNotice {_DISCLAIMER}"),
        ("MIT-0", f"{_HOLDER} MitGrant AsIs NotLiable?"),
        ("ISC", f"{_HOLDER} IscGrant {_DISCLAIMER}"),
        ("0BSD", f"{_HOLDER} ZeroBsdGrant {_DISCLAIMER}"),
        ("BSL-1.0", f"{_HOLDER} BoostGrant BoostKeepNotice {_DISCLAIMER}"),
        ("Zlib", f"{_HOLDER} {_DISCLAIMER} ZlibGrant ZlibKeepNotice"),
        ("Unlicense", "Unencumbered PublicDomain"),
        ("MPL-2.0", f"{_HOLDER} Under:MPL-2.0 MplCopy"),
        ("Apache-2.0", f"{_HOLDER} Under:Apache-2.0 {_APACHE_HEADER}"),
        *(
            (f"{name}-{scope}", f"{_HOLDER} Under:{name} {step} {_GNU_HEADER}")
            for name in _GNU_VERSIONS
            for scope, step in (("or-later", f"OrLater|Later:{name}"), ("only", ""))
        ),
        *(
            (name, f"{_HOLDER} Under:{name}")
            for name in _LICENSE_NAME_PATTERNS
            if name not in _GNU_VERSIONS
        ),
        ("LicenseRef-Public-Domain", "PublicDomain"),
        ("LicenseRef-All-Rights-Reserved", "Copyright? AllRights"),
    ),
    stems=(
        *("available", "released", "modify", "subject", "domain", "provided", "hereby"),
        *("unencumbered", "later", "commons", "cc"),
    ),
)
