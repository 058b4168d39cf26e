"""Standard notices for common licenses, as published by the license stewards."""

import re
from dataclasses import dataclass

from asklake.llm.expressions import regex_char_class

SEPARATORS = [char for char in map(chr, range(128)) if not char.isalnum()]
LICENSE_WORD_PATTERN = regex_char_class(SEPARATORS, negated=True) + "+"


@dataclass(frozen=True)
class LicenseTemplate:
    """A license notice to match, with its required key phrases in square brackets."""

    label: str
    text: str

    @property
    def words(self) -> list[str]:
        return _tokenize(self.text)

    @property
    def key_phrases(self) -> list[str]:
        return [
            " ".join(_tokenize(phrase))
            for phrase in re.findall(r"\[(.*?)\]", self.text)
        ]


def _tokenize(text: str) -> list[str]:
    return re.findall(LICENSE_WORD_PATTERN, text.encode().lower().decode())


# Phrases that identify a license family in any context, mapped to the family's label.
FAMILY_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label, name and version of the GNU licenses.
GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)

# Short and long names of the Creative Commons licenses.
CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

TEMPLATES = (
    *(
        LicenseTemplate(label, text)
        for label, name, version in GNU_LICENSES
        for text in (
            f"licensed under the [{name}, version {version}]",
            f"you can redistribute it and/or modify it under the terms of the [{name}] as "
            f"published by the Free Software Foundation, either [version {version}] of the License",
        )
    ),
    *(
        LicenseTemplate(f"cc-{short.lower()}-4.0", text)
        for short, name in CREATIVE_COMMONS
        for text in (
            f"licensed under [CC {short} 4.0]",
            f"licensed under a [Creative Commons {name} 4.0] International License",
        )
    ),
    LicenseTemplate("cc0-1.0", "[CC0 1.0] Universal Public Domain Dedication"),
    LicenseTemplate("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    LicenseTemplate("mit", "Released under the [MIT License]"),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to [deal in the Software '
        "without restriction]",
    ),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are "
        "permitted] provided that the following conditions are met",
    ),
    LicenseTemplate(
        "bsd-3-clause",
        "nor the names of its contributors may be used to [endorse or promote products] derived "
        "from this software without specific [prior written permission]",
    ),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with "
        "or without fee is hereby granted]",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    LicenseTemplate(
        "epl-2.0",
        "made available under the terms of the [Eclipse Public License] [2.0]",
    ),
    LicenseTemplate(
        "bsl-1.0", "Distributed under the [Boost Software License], Version [1.0]"
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    LicenseTemplate("all-rights-reserved", "[All rights reserved]"),
)
