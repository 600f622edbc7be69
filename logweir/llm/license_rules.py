"""Sentence patterns and the rules that map sequences of sentences to licences.

Patterns follow the wording of the public licences and expect normalised text: lower case,
"license" for "licence", "version 2" for "v2", and a single space for each run of characters other
than ASCII letters and digits. Licences are named by their SPDX identifiers where they have one.
"""

from typing import NamedTuple

# Prefilter: sentences that contain none of these keywords are skipped.
LEGAL_KEYWORDS_PATTERN = (
    r"licen[cs]|copyright|©|rights\s+reserved|warrant|liab|permission|redistribut|software"
    r"|endorse|public\s+domain|creative\s*commons|cc[ -]?(?:by|0)\b|gpl"
)

_LICENSE_NAME_PREFIX = (
    r"(?:under|identifier|license|or|and) (?:the terms of )?(?:the |an? )?"
)
_CREATIVE_COMMONS = r"(?:cc ?by|creative ?commons (?:attribution|by|org licenses by))"
_NON_COMMERCIAL = r"(?:nc|non ?commercial)"
_SHARE_ALIKE = r"(?:sa|share ?alike)"
_NO_DERIVATIVES = r"(?:nd|no ?deriv(?:s|atives|ative works))"
_GPL = r"(?:gpl|(?<!lesser |library |affero )general public license(?: gpl)?)"
_LGPL = r"(?:lgpl|(?:lesser|library) general public license(?: lgpl)?)"
_VERSION_PREFIX = (
    r"(?: as published by the free software foundation)?(?: either)?(?: version)? "
)

SENTENCE_PATTERNS = {
    "Copyright": r"copyright (?:c |copyright )?(?:19|20)\d\d",
    "AllRights": r"all rights reserved",
    "MitName": rf"mit license|{_LICENSE_NAME_PREFIX}mit",
    "MitGrant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MitKeepNotice": r"this permission notice (?:\w+ ){0,4}shall be included in all copies",
    "IscGrant": r"permission to use copy modify and (?:or )?distribute this software for any",
    "IscKeepNotice": r"this permission notice appear in all copies",
    "BsdGrant": r"redistribution and use in source and binary forms with or without modification",
    "BsdSource": r"redistributions of source code must retain",
    "BsdBinary": r"redistributions in binary form must reproduce",
    "BsdAdvertising": r"all advertising materials mentioning features or use of this software",
    "BsdEndorse": r"be used to endorse or promote products derived from this software",
    "Bsd2Name": r"bsd 2 clause|(?:2 clause|simplified) bsd",
    "Bsd3Name": r"bsd 3 clause|(?:3 clause|new|modified) bsd",
    "ApacheName": r"apache (?:software )?(?:license )?(?:version )?2",
    "ApacheComply": r"you may not use this file except in compliance with the license",
    "MplName": r"(?:mozilla public license|mpl) (?:version )?2",
    "EplName": r"(?:eclipse public license|epl) (?:version )?2",
    "FreeSoftware": r"is free software you can redistribute it",
    "AgplName": r"agpl|affero general public license",
    "Lgpl2Name": rf"{_LGPL}{_VERSION_PREFIX}2",
    "Lgpl3Name": rf"{_LGPL}{_VERSION_PREFIX}3",
    "Gpl2Name": rf"{_GPL}{_VERSION_PREFIX}2|version 2 of the gnu {_GPL}",
    "Gpl3Name": rf"{_GPL}{_VERSION_PREFIX}3|version 3 of the gnu {_GPL}",
    "GplName": rf"under (?:the terms of )?(?:the )?(?:gnu )?(?>{_GPL})(?!{_VERSION_PREFIX}\d)",
    "OrLater": r"or (?:at your option )?(?:any )?later",
    "CcByNcSa": rf"{_CREATIVE_COMMONS} {_NON_COMMERCIAL} {_SHARE_ALIKE}",
    "CcByNcNd": rf"{_CREATIVE_COMMONS} {_NON_COMMERCIAL} {_NO_DERIVATIVES}",
    "CcByNc": rf"{_CREATIVE_COMMONS} {_NON_COMMERCIAL}(?! (?:{_SHARE_ALIKE}|{_NO_DERIVATIVES})\b)",
    "CcBySa": rf"{_CREATIVE_COMMONS} {_SHARE_ALIKE}",
    "CcByNd": rf"{_CREATIVE_COMMONS} {_NO_DERIVATIVES}",
    "CcBy": rf"{_CREATIVE_COMMONS} (?:version )?(?:[1-4] [05]|license)|under (?:the |a )?{_CREATIVE_COMMONS}$",
    "Cc0": r"cc ?0|creative commons zero",
    "Unlicense": r"free and unencumbered software released into the public domain|the unlicense",
    "PublicDomain": r"(?:is|are|placed|dedicated|released) (?:in|into|to) the public domain",
    "NoWarranty": r"(?:provided|distributed) (?:\w+ ){0,8}as is|without any warranty",
    "NoLiability": r"in no event shall",
}

# Matches sentences stating that a licence does not apply, which must not count as a grant.
NEGATION_PATTERN = (
    r"\b(?:not|never|no longer|isn t|aren t) (?:\w+ ){0,2}"
    r"(?:(?:licensed|released|distributed|available|covered) (?:under|by)|in the public domain)\b"
)

# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")


class Rule(NamedTuple):
    """A licence and the consecutive sentence ids that identify it; ``?`` marks an optional id."""

    license: str
    category: str
    sentences: str


# Rules apply in order and consume the sentences they match, so a longer rule must precede any
# rule that matches part of it.
RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        "AllRights? BsdGrant BsdSource BsdBinary BsdAdvertising",
    ),
    Rule(
        "BSD-3-Clause",
        "permissive",
        "AllRights? BsdGrant BsdSource BsdBinary BsdEndorse",
    ),
    Rule(
        "BSD-2-Clause",
        "permissive",
        "AllRights? BsdGrant BsdSource BsdBinary NoWarranty",
    ),
    Rule("MIT", "permissive", "AllRights? MitGrant MitKeepNotice NoWarranty"),
    Rule("ISC", "permissive", "AllRights? IscGrant IscKeepNotice NoWarranty"),
    Rule("0BSD", "permissive", "AllRights? IscGrant NoWarranty"),
    Rule("MIT", "permissive", "AllRights? MitName"),
    Rule("BSD-3-Clause", "permissive", "AllRights? Bsd3Name"),
    Rule("BSD-2-Clause", "permissive", "AllRights? Bsd2Name"),
    Rule("Apache-2.0", "permissive", "AllRights? ApacheName ApacheComply?"),
    Rule("MPL-2.0", "copyleft", "AllRights? MplName"),
    Rule("EPL-2.0", "copyleft", "AllRights? EplName"),
    Rule("AGPL-3.0-or-later", "copyleft", "AllRights? FreeSoftware? AgplName OrLater"),
    Rule("AGPL-3.0-only", "copyleft", "AllRights? FreeSoftware? AgplName"),
    Rule("LGPL-3.0-or-later", "copyleft", "AllRights? FreeSoftware? Lgpl3Name OrLater"),
    Rule("LGPL-3.0-only", "copyleft", "AllRights? FreeSoftware? Lgpl3Name"),
    Rule("LGPL-2.1-or-later", "copyleft", "AllRights? FreeSoftware? Lgpl2Name OrLater"),
    Rule("LGPL-2.1-only", "copyleft", "AllRights? FreeSoftware? Lgpl2Name"),
    Rule("GPL-3.0-or-later", "copyleft", "AllRights? FreeSoftware? Gpl3Name OrLater"),
    Rule("GPL-3.0-only", "copyleft", "AllRights? FreeSoftware? Gpl3Name"),
    Rule("GPL-2.0-or-later", "copyleft", "AllRights? FreeSoftware? Gpl2Name OrLater"),
    Rule("GPL-2.0-only", "copyleft", "AllRights? FreeSoftware? Gpl2Name"),
    Rule("GPL-1.0-or-later", "copyleft", "AllRights? FreeSoftware? GplName"),
    Rule("CC-BY-NC-SA", "restricted", "CcByNcSa"),
    Rule("CC-BY-NC-ND", "restricted", "CcByNcNd"),
    Rule("CC-BY-NC", "restricted", "CcByNc"),
    Rule("CC-BY-ND", "restricted", "CcByNd"),
    Rule("CC-BY-SA", "copyleft", "CcBySa"),
    Rule("CC-BY", "permissive", "CcBy"),
    Rule("CC0-1.0", "public-domain", "PublicDomain? Cc0 PublicDomain?"),
    Rule("Unlicense", "public-domain", "Unlicense PublicDomain?"),
    Rule("Public-Domain", "public-domain", "PublicDomain"),
    Rule("All-Rights-Reserved", "proprietary", "AllRights"),
)
