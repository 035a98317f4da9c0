"""Sentence patterns for licence notices, and rules that map sequences of them to licences.

Sentence patterns match normalised text: lower case, "license" spelled with an s, and no punctuation except
periods inside numbers.
"""

from __future__ import annotations

# Prefilter: only sentences containing a keyword are treated as legal text, so texts with none can be skipped.
# Every wording matched by SENTENCE_PATTERNS must contain at least one keyword.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "permitted",
    "warrant",
    "liab",
    "endorse",
    "domain",
    "commons",
    "released",
    "distributed",
    "available",
    "published",
    "terms",
    "provided",
    "gpl",
)

_LICENSED_UNDER = r"(?<!not )(?:licensed|released|distributed|available|published) under (?:the terms of )?(?:the |an? )?"
_GRANT = rf"(?:{_LICENSED_UNDER}|(?:modify it under|subject to) the terms of the |spdx license identifier |^license )"
_PUBLISHER = (
    r"(?: license)?(?: as published by the free software foundation)?(?: either)?"
)
_VERSION = r" ?(?:version |v ?)?"
_CREATIVE_COMMONS = rf"{_GRANT}(?:cc by|creative commons attribution)"
_NON_COMMERCIAL = r" (?:nc|non ?commercial)"
_SHARE_ALIKE = r" (?:sa|share ?alike)"
_NO_DERIVATIVES = r" (?:nd|no ?deriv\w*)"
_GPL = rf"{_GRANT}(?:gnu )?(?:general public license|gpl)"

# Maps each sentence id to a regex for the wording used in licence texts and standard notices.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:c )?\d{4}",
    "rights_reserved": r"all rights reserved",
    "as_is": r"(?:provided|distributed on an)(?: by(?: \w+){1,8})? as is",
    "no_warranty": r"without any warranty",
    "no_liability": r"in no event shall(?: \w+){1,8} be liable",
    "mit_name": rf"{_GRANT}mit",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": r"copyright notice and this permission notice shall be included",
    "isc_name": rf"{_GRANT}isc",
    "isc_grant": r"permission to use copy modify and(?: or)? distribute this software for any purpose",
    "bsd_2_name": rf"{_GRANT}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd_3_name": rf"{_GRANT}(?:bsd 3 clause|3 clause bsd|new bsd)",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_endorsement": r"endorse or promote products derived from this software without specific prior",
    "apache_name": rf"{_GRANT}apache(?: software)?(?: license)?{_VERSION}2",
    "apache_compliance": r"you may not use this file except in compliance with the license",
    "apache_copy": r"you may obtain a copy of the license at",
    "apache_see": r"see the license for the specific language governing permissions",
    "mpl_name": rf"{_GRANT}(?:mozilla public license|mpl){_VERSION}2",
    "agpl_name": rf"{_GRANT}(?:gnu )?(?:affero general public license|agpl(?:v\d)?)",
    "lgpl_name": rf"{_GRANT}(?:gnu )?(?:(?:lesser|library) general public license|lgpl(?:v\d)?)",
    "gpl_2_name": rf"{_GPL}{_PUBLISHER}{_VERSION}2",
    "gpl_3_name": rf"{_GPL}{_PUBLISHER}{_VERSION}3",
    "gpl_name": rf"{_GPL}(?!{_PUBLISHER}{_VERSION}[23])",
    "or_later": r"license or at your option any later version|gpl ?v?[23](?:\.0)? or later",
    "gpl_see": r"see the gnu(?: \w+)? general public license for more details",
    "gpl_copy": r"you should have received a copy of the gnu(?: \w+)? general public license",
    "cc_by": rf"{_CREATIVE_COMMONS}(?!(?:{_NON_COMMERCIAL}|{_SHARE_ALIKE}|{_NO_DERIVATIVES})\b)",
    "cc_by_sa": rf"{_CREATIVE_COMMONS}{_SHARE_ALIKE}",
    "cc_by_nd": rf"{_CREATIVE_COMMONS}{_NO_DERIVATIVES}",
    "cc_by_nc": rf"{_CREATIVE_COMMONS}{_NON_COMMERCIAL}(?!(?:{_SHARE_ALIKE}|{_NO_DERIVATIVES})\b)",
    "cc_by_nc_sa": rf"{_CREATIVE_COMMONS}{_NON_COMMERCIAL}{_SHARE_ALIKE}",
    "cc_by_nc_nd": rf"{_CREATIVE_COMMONS}{_NON_COMMERCIAL}{_NO_DERIVATIVES}",
    "cc_zero": rf"{_GRANT}(?:cc0|creative commons (?:cc0|zero))",
    "public_domain": r"(?<!not )(?:released into|dedicated to|placed in) the public domain",
}

# Each rule is (licence, category, regex over sentence ids), with a space after every id.
# If several rules match at the same position, the first takes precedence.
RULES = (
    (
        "BSD-3-Clause",
        "permissive",
        "bsd_3_name |bsd_grant bsd_source bsd_binary bsd_endorsement ",
    ),
    ("BSD-2-Clause", "permissive", "bsd_2_name |bsd_grant bsd_source bsd_binary "),
    ("MIT", "permissive", "mit_name |mit_grant mit_condition "),
    ("ISC", "permissive", "isc_name |isc_grant as_is "),
    ("Apache-2.0", "permissive", "apache_name |apache_compliance apache_copy "),
    ("MPL-2.0", "copyleft", "mpl_name "),
    ("AGPL", "copyleft", "agpl_name "),
    ("LGPL", "copyleft", "lgpl_name "),
    ("GPL-3.0-or-later", "copyleft", "gpl_3_name or_later "),
    ("GPL-3.0", "copyleft", "gpl_3_name "),
    ("GPL-2.0-or-later", "copyleft", "gpl_2_name or_later "),
    ("GPL-2.0", "copyleft", "gpl_2_name "),
    ("GPL", "copyleft", "gpl_name "),
    ("CC-BY", "permissive", "cc_by "),
    ("CC-BY-SA", "copyleft", "cc_by_sa "),
    ("CC-BY-ND", "restricted", "cc_by_nd "),
    ("CC-BY-NC", "restricted", "cc_by_nc "),
    ("CC-BY-NC-SA", "restricted", "cc_by_nc_sa "),
    ("CC-BY-NC-ND", "restricted", "cc_by_nc_nd "),
    ("CC0", "permissive", "cc_zero "),
    ("Public-Domain", "permissive", "public_domain "),
    # Do not match if a grant follows, since the full BSD and MIT texts also open with this sentence.
    (
        "All-Rights-Reserved",
        "restricted",
        "rights_reserved (?!bsd_grant |mit_grant |isc_grant )",
    ),
)

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = ("none", "permissive", "copyleft", "restricted")
