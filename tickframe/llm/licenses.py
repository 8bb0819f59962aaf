"""Recognises licence notices by their sentences.

Sentences are put in lower case with single blanks for all other signs, and
lose openings that vary, such as the name of the program or its holder. A
sentence that puts something under a licence is cut down to that licence's name.
Known notices are read in the same way as texts. A known sentence has an
identifier; a licence's rule is an ordered list of identifiers, and a text carries
the licence when its own identifiers hold the list without a gap. SPDX expressions,
with the tag or with OR or AND in brackets, name their licences directly. A bare
"MIT" or "ISC" does not count. Everything is built-in column functions on one row,
so nothing is shuffled.

Texts are read twice: with a sentence ending at every line end, and with
lines joined as in wrapped notices. Missing, empty and other texts carry no
licence; a licence named many times counts once.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

def _versions(full: str, short: str, version: int) -> list[str]:
    """Names of one version of a GNU licence: 'gnu gpl v3', 'gplv3', 'general public license version 3' and so on."""
    names = [f"gnu {full}", full, f"gnu {short}", short]
    return [f"{name}{mark}{version}{zero}" for name in names for mark in (" version ", " v", " ", "v") for zero in (" 0", "")]


# What short notices call each licence, by SPDX identifier.
NAMES = {
    "Apache-2.0": ["apache license version 2 0", "apache license version 2 0 the license", "apache license v2 0", "apache license 2 0",
                   "apache 2 0 license", "apache license version 2", "apache 2 0"],
    "MIT": ["mit license", "mit licence"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license", "bsd 2 clause"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license", "bsd 3 clause"],
    "ISC": ["isc license"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license v 2 0", "mozilla public license 2 0", "mpl 2 0", "mpl v2 0"],
    "GPL-2.0": _versions("general public license", "gpl", 2),
    "GPL-3.0": _versions("general public license", "gpl", 3),
    "LGPL-3.0": _versions("lesser general public license", "lgpl", 3),
    "AGPL-3.0": _versions("affero general public license", "agpl", 3),
    "CC-BY-4.0": ["cc by 4 0", "creative commons attribution 4 0 international license"],
    "CC-BY-SA-4.0": ["cc by sa 4 0", "creative commons attribution sharealike 4 0 international license"],
    "CC-BY-NC-4.0": ["cc by nc 4 0", "creative commons attribution noncommercial 4 0 international license"],
}
_LONGEST_FIRST = "|".join(sorted((n for names in NAMES.values() for n in names), key=len, reverse=True))
_UNDER = f"^.*?\\bunder (?:the |an? )?(?:terms (?:and conditions )?of (?:the |an? )?)?({_LONGEST_FIRST})(?: .*)?$"
_ID = r"[A-Za-z][A-Za-z0-9.+-]*"
_TAGGED = rf"SPDX-License-Identifier:\s*([(\s]*{_ID}(?:[)\s]+(?:OR|AND|WITH)[(\s]+{_ID})*)"
_LISTED = rf"\(({_ID}(?:\s+(?:OR|AND)\s+{_ID})+)\)"
_OPENING = ("^([0-9] )?(.* is free software (?=you can )|neither the name of .* nor the names of its contributors "
            "|this software is provided by .* as is and any "
            "|((this|the) (work|project|software|program|code|file) is )?"
            "((licensed|released|distributed|available) under )?(the |a )?)")
# Sentences end at these signs, before lists, and at line ends or at lines without words.
_END = r"(?<=[.!?;])\s++(?!nor )|:\s+(?=[*#/-]|\(?[0-9][.)]\s)|"
_ENDS = [_END + r"\s*\n\s*", _END + r"\n[\s*#/;-]*\n"]
_NUMBER = "^[0-9]?$"              # what is left of a list's numbers

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the \
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following \
disclaimer in the documentation and/or other materials provided with the distribution.

"""
_ISC = ("Permission to use, copy, modify, {} distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.")
_APACHE = ("you may not use this file except in compliance with the License. You may obtain a copy of the License at{}"
           "http://www.apache.org/licenses/LICENSE-2.0")


def _gnu(name: str, version: int) -> list[str]:
    """The header of GNU licences, in its usual wordings."""
    start = f"you can redistribute it and/or modify it under the terms of the GNU {name}"
    by = "as published by the Free Software Foundation"
    ends = [f"either version {version} of the License, or (at your option) any later version.",
            f"version {version} of the License.", f"version {version}."]
    return [f"{start} {by}{sign} {end}" for sign in ",;" for end in ends] + [f"{start} version {version} {by}."]


def _gnu_title(name: str, version: int, date: str) -> str:
    return f"GNU {name}\n\nVersion {version}, {date}"


def _creative_commons(kind: str) -> list[str]:
    """Where the licence can be read, as its notice tells it."""
    return [f"To view a copy of this license, visit {web}://creativecommons.org/licenses/{kind}/4.0/{end}"
            for web in ("http", "https")
            for end in ("", " or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA.")]


# The licences' standard notices; each of the texts is enough.
NOTICES = {
    "Apache-2.0": [_APACHE.format(" "), _APACHE.format("\n\n")],
    "MIT": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING "
        "BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    ],
    "BSD-2-Clause": [
        _BSD + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
        "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
        "PURPOSE ARE DISCLAIMED.",
    ],
    "BSD-3-Clause": [
        _BSD + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ],
    "ISC": [_ISC.format("and/or"), _ISC.format("and")],
    "MPL-2.0": [
        "Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "GPL-2.0": [*_gnu("General Public License", 2), _gnu_title("GENERAL PUBLIC LICENSE", 2, "June 1991")],
    "GPL-3.0": [*_gnu("General Public License", 3), _gnu_title("GENERAL PUBLIC LICENSE", 3, "29 June 2007")],
    "LGPL-3.0": [*_gnu("Lesser General Public License", 3), _gnu_title("LESSER GENERAL PUBLIC LICENSE", 3, "29 June 2007")],
    "AGPL-3.0": [*_gnu("Affero General Public License", 3), _gnu_title("AFFERO GENERAL PUBLIC LICENSE", 3, "19 November 2007")],
    "CC-BY-4.0": _creative_commons("by"),
    "CC-BY-SA-4.0": _creative_commons("by-sa"),
    "CC-BY-NC-4.0": _creative_commons("by-nc"),
}


def _sentences(notice: str) -> list[str]:
    """A known notice's sentences, read as ``licenses`` reads texts."""
    plain = [re.sub(_OPENING, "", re.sub("[^a-z0-9]+", " ", s.lower()).strip()) for s in re.split(_ENDS[1], notice)]
    return [s for s in plain if not re.search(_NUMBER, s)]


def rules() -> tuple[list[str], list[tuple[str, list[int]]]]:
    """The known sentences, numbered from 1, and the licences' lists of these numbers."""
    known: dict[str, int] = {}
    found = []
    for licence, names in NAMES.items():
        for name in names:
            found.append((licence, [known.setdefault(name, len(known) + 1)]))
    for licence in "MIT", "ISC":
        found.append((licence, [known.setdefault(f"under {licence.lower()}", len(known) + 1)]))
    for licence, notices in NOTICES.items():
        for notice in notices:
            found.append((licence, [known.setdefault(s, len(known) + 1) for s in _sentences(notice)]))
    return list(known), found


def licenses(text: Column) -> Column:
    """The SPDX identifiers of the licences that a text carries, in alphabetical order."""
    known, lists = rules()
    numbers = F.create_map(*[F.lit(x) for k, s in enumerate(known, 1) for x in (s, str(k))])
    wanted = F.array(*[F.struct(F.lit(licence).alias("licence"), F.lit(f" {' '.join(map(str, ids))} ").alias("ids"))
                       for licence, ids in lists])

    def reduced(sentence: Column) -> Column:
        plain = F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))
        name = F.when(plain.contains("under "), F.regexp_extract(plain, _UNDER, 1))
        bare = F.when(plain.rlike(" under (the )?(mit|isc)$"), F.concat(F.lit("under "), F.right(plain, F.lit(3))))
        return F.coalesce(F.when(name != "", name), bare, F.regexp_replace(plain, _OPENING, ""))

    def identifiers(sentence_end: str) -> Column:
        plain = F.transform(F.split(text, sentence_end), reduced)
        own = F.array_join(F.transform(F.filter(plain, lambda s: ~s.rlike(_NUMBER)), lambda s: F.try_element_at(numbers, s)), " ", "0")
        return F.concat(F.lit(" "), own, F.lit(" "))

    read = F.array(*[identifiers(end) for end in _ENDS])
    carried = F.flatten(F.transform(read, lambda r: F.filter(wanted, lambda w: r.contains(w["ids"]))))
    ids = F.create_map(*[F.lit(x) for licence in NAMES for x in (licence.lower(), licence)])
    tagged = F.concat(*[F.when(there, F.regexp_extract_all(text, F.lit(form), F.lit(1))).otherwise(F.array().cast("array<string>"))
                        for there, form in [(text.contains("SPDX"), _TAGGED), (text.rlike(r" (OR|AND) [A-Za-z0-9.+-]+\)"), _LISTED)]])
    listed = F.flatten(F.transform(tagged, lambda e: F.split(F.lower(e), r"\s+(?:or|and|with)\s+|[()\s]+")))
    direct = F.transform(listed, lambda i: F.try_element_at(ids, F.regexp_replace(i, r"(-only|-or-later|\+)?\.?$", "")))
    names = F.concat(F.transform(carried, lambda w: w["licence"]), F.filter(direct, lambda n: n.isNotNull()))
    names = F.array_sort(F.array_distinct(names))
    return F.coalesce(names, F.array().cast("array<string>"))
