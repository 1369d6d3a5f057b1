"""Licence recognition by sentences.

A text's sentences are normalised and looked up among known licence sentences,
which turns the text into a short sequence of sentence identifiers. A licence rule is
an ordered list of identifiers; it matches where they occur in that order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What follows "licensed under" and the like, without filler words, and the SPDX identifier it names.
NAMES = {
    "mit": "MIT", "expat": "MIT", "isc": "ISC", "apache 2 0": "Apache-2.0", "apache 2": "Apache-2.0",
    "bsd 2 clause": "BSD-2-Clause", "2 clause bsd": "BSD-2-Clause", "simplified bsd": "BSD-2-Clause",
    "bsd 3 clause": "BSD-3-Clause", "3 clause bsd": "BSD-3-Clause", "new bsd": "BSD-3-Clause", "modified bsd": "BSD-3-Clause",
    "mpl 2 0": "MPL-2.0", "mozilla 2 0": "MPL-2.0",
    "cc0": "CC0-1.0", "cc0 1 0": "CC0-1.0", "creative commons zero 1 0": "CC0-1.0", "creative commons cc0 1 0": "CC0-1.0",
}
for _code, _words in {
    "BY": "attribution", "BY-SA": "attribution sharealike", "BY-ND": "attribution noderivatives", "BY-NC": "attribution noncommercial",
    "BY-NC-SA": "attribution noncommercial sharealike", "BY-NC-ND": "attribution noncommercial noderivatives",
}.items():
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        for _start in ("cc " + _code.lower().replace("-", " "), "creative commons " + _words):
            NAMES[f"{_start} {_version.replace('.', ' ')}"] = f"CC-{_code}-{_version}"
for _code, _words in {"GPL": "general", "LGPL": "lesser general", "AGPL": "affero general"}.items():
    for _version in {"GPL": ("2.0", "3.0"), "LGPL": ("2.1", "3.0"), "AGPL": ("3.0",)}[_code]:
        for _number in {_version, _version.removesuffix(".0")}:
            for _start in (_code.lower(), _words):
                _name = f"{_start} {_number.replace('.', ' ')}"
                NAMES |= {_name: f"{_code}-{_version}-only", f"{_name} later": f"{_code}-{_version}-or-later"}

#: Known licence sentences, lower case, with one space for everything but letters and digits.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "all-rights-reserved": "all rights reserved",
    "mit-title": "mit license",
    "mit-full-title": "the mit license",
    "mit-named-title": "the mit license mit",
    "isc-title": "isc license",
    "bsd-2-title": "bsd 2 clause license",
    "bsd-3-title": "bsd 3 clause license",
    "mpl-2-title": "mozilla public license version 2 0",
    "cc0-title": "cc0 1 0 universal",
    "cc-by-4-title": "attribution 4 0 international",
    "cc-by-sa-4-title": "attribution sharealike 4 0 international",
    "apache-title": "apache license",
    "apache-2-date": "version 2 0 january 2004",
    "gpl-title": "gnu general public license",
    "lgpl-title": "gnu lesser general public license",
    "agpl-title": "gnu affero general public license",
    "gpl-2-date": "version 2 june 1991",
    "lgpl-2.1-date": "version 2 1 february 1999",
    "gpl-3-date": "version 3 29 june 2007",
    "agpl-3-date": "version 3 19 november 2007",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
}

#: SPDX identifier and the sentences, in order, that establish the licence.
RULES = [
    ("MIT", ["mit-title"]),
    ("MIT", ["mit-full-title"]),
    ("MIT", ["mit-named-title"]),
    ("ISC", ["isc-title"]),
    ("BSD-2-Clause", ["bsd-2-title"]),
    ("BSD-3-Clause", ["bsd-3-title"]),
    ("MPL-2.0", ["mpl-2-title"]),
    ("CC0-1.0", ["cc0-title"]),
    ("CC-BY-4.0", ["cc-by-4-title"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-title"]),
    ("Apache-2.0", ["apache-title", "apache-2-date"]),
    ("GPL-2.0-only", ["gpl-title", "gpl-2-date"]),
    ("GPL-3.0-only", ["gpl-title", "gpl-3-date"]),
    ("LGPL-2.1-only", ["lgpl-title", "lgpl-2.1-date"]),
    ("LGPL-3.0-only", ["lgpl-title", "gpl-3-date"]),
    ("AGPL-3.0-only", ["agpl-title", "agpl-3-date"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
]

#: The licence of texts that reserve all rights and state no other.
PROPRIETARY = "LicenseRef-proprietary"

_STATEMENT = r"\b(?:(?:released|licensed|distributed|available|published|provided|modify it|licenses this \w+ to you) under|code form is subject to) (.*)"
#: Rewrites that leave only what names the licence; what explains it is cut off first.
_PLAIN = [
    (r" as published by the free software foundation(?: either)?", ""),
    (r" (?:see|the license you may|found in|which|a copy of) .*", ""),
    (r"\bor (?:at your option )?(?:any )?(?:later|newer)\b", "later"),
    (r"(?:\b|(?<=gpl))v(?=\d)", " "),
    (r"\b(?:a|an|the|terms|conditions|of|either|license|licence|version|v|gnu|public|software|international|unported|generic|universal|only)\b", " "),
    (r"\b(share|non|no) (?=alike|commercial|derivatives)", "$1"),
    (r" +", " "),
]
_TAG = r"SPDX-License-Identifier:[ \t]*((?:\(*[A-Za-z0-9][\w.+-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+(?=[(\w]))?)++)"
#: A field such as "License: MIT" or license = "Apache-2.0".
_FIELD = r"""(?im)^[ \t"']*licen[cs]e["']?[ \t]*[:=][ \t]*["']?([^"'\n;,]{2,80})"""

#: Comment marks before a line's text.
_COMMENT = r"(?m)^[ \t]*(?:(?:/\*+|\*+/?|//+|#+|--+|;+|%+|<!--)[ \t]*)++"
#: A line break before a small letter, or a later word of a licence's name, only wraps a sentence.
_WRAP = r"[ \t]*\n[ \t]*(?=[a-z(\"]|(?:License|Public|General|Foundation|Software)\b(?!:))"
#: A sentence ends at a mark before a blank, or at the end of a line. "v. 2.0", "; you may" and "; either" go on within a licence header.
_END = r"(?<!\bv)[.:!?]+[\"')]*\s+|;\s++(?!you may|either )|\n"


def _normalised(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def _named(words: Column) -> Column:
    """Identifiers "names:..." of the licences that normalised words name."""
    plain = words
    for pattern, new in _PLAIN:
        plain = F.regexp_replace(plain, pattern, new)
    names = F.create_map(*[F.lit(x) for name, code in NAMES.items() for x in (name, f"names:{code}")])
    return F.transform(F.split(plain, r"\b(?:and|or)\b"), lambda name: F.try_element_at(names, F.trim(name)))


def _tagged(text: Column) -> Column:
    """Identifiers "names:..." of the licences in a text's SPDX tags."""
    tags = F.array_join(F.regexp_extract_all(text, F.lit(_TAG), F.lit(1)), " ")
    codes = F.regexp_extract_all(F.regexp_replace(tags, r"\bWITH\s+\S+", ""), F.lit(r"[A-Za-z0-9](?:[\w.-]*\w)?\+?"), F.lit(0))
    codes = F.transform(codes, lambda c: F.regexp_replace(c, r"^([AL]?GPL-[\d.]+)\+$", "$1-or-later"))
    codes = F.transform(codes, lambda c: F.regexp_replace(c, r"^([AL]?GPL-[\d.]+)$", "$1-only"))
    return F.transform(F.filter(codes, lambda c: ~c.isin("AND", "OR")), lambda c: F.concat(F.lit("names:"), c))


def sentence_identifiers(text: Column, sentences: Mapping[str, str]) -> Column:
    """Identifiers of the known sentences and named licences in a text, in order, then those of its tags and fields."""
    known = F.create_map(*[F.lit(x) for name, words in sentences.items() for x in (words, name)])
    text = F.coalesce(text, F.lit(""))
    # List marks such as "3." or "(b)" may stand before a sentence.
    pieces = F.split(F.regexp_replace(F.regexp_replace(text, _COMMENT, ""), _WRAP, " "), _END)
    likely = F.filter(pieces, lambda s: F.length(s) >= min(16, *map(len, sentences.values())))
    found = F.transform(
        F.transform(likely, _normalised),
        lambda s: F.when(s.rlike(_STATEMENT), _named(F.regexp_extract(s, _STATEMENT, 1))).otherwise(F.array(F.try_element_at(known, s))),
    )
    fields = F.transform(F.regexp_extract_all(text, F.lit(_FIELD), F.lit(1)), lambda value: _named(_normalised(value)))
    return F.concat(F.array_compact(F.flatten(found)), _tagged(text), F.array_compact(F.flatten(fields)))


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCES,
    rules: Sequence[tuple[str, Sequence[str]]] = RULES,
) -> DataFrame:
    """Name the licences that each document's text states.

    Returns one row per input row: doc_id, licenses (SPDX identifiers, sorted,
    empty without any), license_sentences (identifiers found, in order). A licence
    whose sentences all belong to a longer matching one gives way to it. "All
    rights reserved" counts only where no licence is stated. NULL text states none. An empty table gives an empty result; other columns are ignored.
    """
    found = docs.select("doc_id", sentence_identifiers(F.col("text"), sentences).alias("license_sentences"))
    trail = F.concat(F.lit("|"), F.array_join("license_sentences", "|"), F.lit("|"))

    def matches(wanted: Sequence[str]) -> Column:
        return trail.rlike(r"\|" + r"\|(?:.*\|)?".join(wanted) + r"\|")

    stated = []
    for name, wanted in rules:
        longer = [other for _, other in rules if len(other) > len(wanted) and set(wanted) < set(other)]
        hidden = F.lit(False)
        for other in longer:
            hidden = hidden | matches(other)
        stated.append(F.when(matches(wanted) & ~hidden, F.lit(name)))
    named = F.filter("license_sentences", lambda s: s.startswith("names:"))
    named = F.transform(named, lambda s: F.substring(s, len("names:") + 1, 1000))
    names = F.array_sort(F.array_distinct(F.concat(named, F.array_compact(F.array(*stated)))))
    reserved = (F.size(names) == 0) & F.array_contains("license_sentences", "all-rights-reserved")
    names = F.when(reserved, F.array(F.lit(PROPRIETARY))).otherwise(names)
    return found.select("doc_id", names.alias("licenses"), "license_sentences")
