"""Licences recognised from their sentences.

A text is cut into sentences, and each is compared in a normal form with the
known sentences of licences and licence notices. The identifiers found, in text
order, are then matched against rules: a rule names sentences that must appear in
this order. All of it happens within the row, so documents are never shuffled.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of licence texts by identifier.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                 "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
                 "subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                  "portions of the Software.",
    "mit-warranty": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT "
                    "NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
                    "NONINFRINGEMENT.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and "
                  "the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                 "promote products derived from this software without specific prior written permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                 "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
                 "copies.",
    "apache-2-use": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                    "in compliance with the License.",
    "gpl-2-terms": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                   "General Public License as published by the Free Software Foundation; either version 2 of the "
                   "License, or (at your option) any later version.",
    "gpl-3-terms": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                   "General Public License as published by the Free Software Foundation, either version 3 of the "
                   "License, or (at your option) any later version.",
    **{f"{name}-terms": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                        f"{kind} General Public License as published by the Free Software Foundation, either version "
                        f"{version} of the License, or (at your option) any later version."
       for name, kind, version in (("lgpl-2.1", "Lesser", "2.1"), ("lgpl-3", "Lesser", "3"), ("agpl-3", "Affero", "3"))},
    "cc0-waiver": "To the extent possible under law, the author has waived all copyright and related or neighboring "
                  "rights to this work.",
    "cc0-dedication": "To the extent possible under law, the author(s) have dedicated all copyright and related and "
                      "neighboring rights to this software to the public domain worldwide.",
    "epl-1-terms": "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                   "License v1.0",
    "epl-2-terms": "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                   "License v2.0",
    "bsl-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                 "software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, "
                 "display, distribute, execute, and transmit the Software, and to prepare derivative works of the "
                 "Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the "
                 "following:",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial "
                  "applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "mpl-2-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}

#: Names by which notices refer to a licence, and its SPDX identifier.
NAMES = {
    "MIT License": "MIT",
    "ISC License": "ISC",
    "BSD 2-Clause License": "BSD-2-Clause",
    "BSD 3-Clause License": "BSD-3-Clause",
    "Apache License 2.0": "Apache-2.0",
    "Apache License, Version 2.0": "Apache-2.0",
    "GNU General Public License, version 2": "GPL-2.0",
    "GNU General Public License, version 3": "GPL-3.0",
    "GNU Lesser General Public License, version 3": "LGPL-3.0",
    "GNU Affero General Public License, version 3": "AGPL-3.0",
    "Mozilla Public License, version 2.0": "MPL-2.0",
    "GNU Lesser General Public License, version 2.1": "LGPL-2.1",
    "CC0 1.0": "CC0-1.0",
    "CC0 1.0 Universal": "CC0-1.0",
    "Eclipse Public License v1.0": "EPL-1.0",
    "Eclipse Public License v2.0": "EPL-2.0",
    "Boost Software License, Version 1.0": "BSL-1.0",
    "zlib License": "Zlib",
    **{f"CC {kind} {version}": f"CC-{kind}-{version}" for version in ("3.0", "4.0")
       for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")},
}

#: How a notice begins; a licence's name follows, with or without "the".
NOTICES = ("Licensed under", "Released under", "Distributed under", "This work is licensed under",
           "This project is licensed under", "This software is released under")


@dataclass(frozen=True)
class Rule:
    """A licence, the sentences that show it in this order, and one that shows another instead."""

    license: str
    sentences: tuple[str, ...]
    unless: str = ""


RULES = (
    Rule("MIT", ("mit-grant", "mit-notice", "mit-warranty")),
    Rule("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary"), "bsd-names"),
    Rule("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    Rule("ISC", ("isc-grant",)),
    Rule("Apache-2.0", ("apache-2-use",)),
    Rule("GPL-2.0", ("gpl-2-terms",)),
    Rule("GPL-3.0", ("gpl-3-terms",)),
    Rule("MPL-2.0", ("mpl-2-terms",)),
    Rule("Unlicense", ("unlicense",)),
    Rule("LGPL-2.1", ("lgpl-2.1-terms",)),
    Rule("LGPL-3.0", ("lgpl-3-terms",)),
    Rule("AGPL-3.0", ("agpl-3-terms",)),
    Rule("CC0-1.0", ("cc0-waiver",)),
    Rule("CC0-1.0", ("cc0-dedication",)),
    Rule("EPL-1.0", ("epl-1-terms",)),
    Rule("EPL-2.0", ("epl-2-terms",)),
    Rule("BSL-1.0", ("bsl-grant",)),
    Rule("Zlib", ("zlib-grant",)),
    *(Rule(license, (f"notice-{license}",)) for license in dict.fromkeys(NAMES.values())),
)

#: Every known sentence has one of these.
ANCHORS = ("license", "permission", "redistribution", "software", "cc by", "cc0", "neighboring")

_APART = r"[^a-z0-9.+-]+"


def _spaced(pattern: str) -> str:
    """``pattern`` with any punctuation and line breaks between its words, whatever their case."""
    return "(?is)" + pattern.replace(" ", r"[^a-z0-9]+")


#: Sentences that name an owner, a program or a place, and how they read without it. Names may contain full stops.
NAMED = (
    (_spaced(r"\bneither the names? of .{1,300}? nor the names of (?:its |their |the |any )?contributors\b"),
     "Neither the name of the copyright holder nor the names of its contributors"),
    (_spaced(r"\bthe names? of .{1,300}? may not be used to endorse or promote products derived from this software "
             r"without specific prior written permission\b"), SENTENCES["bsd-names"]),
    (_spaced(r"\bis free software you can redistribute it\b"), ". This program is free software: you can redistribute it"),
    (_spaced(r"\bto the extent possible under law .{1,300}? waived all copyright and related or neighboring rights to "
             r"[^\n.]{1,300}"), SENTENCES["cc0-waiver"]),
    (_spaced(r"\beclipse public license (?:v|version )?([12])\.0\b"), "Eclipse Public License v$1.0. "),
)
_END = r"(?<=[.!?])\s+|\n\s*\n"


def normal_form(sentence: str) -> str:
    """Lower case, single spaces, no other punctuation than that inside of numbers and names."""
    return re.sub(_APART, " ", sentence.lower()).strip(" .-")


def known_sentences() -> dict[str, str]:
    """Identifier by normal form, notices included."""
    known = {normal_form(text): name for name, text in SENTENCES.items()}
    for name, license in NAMES.items():
        for notice in NOTICES:
            for the in (" ", " the "):
                known[normal_form(notice + the + name)] = f"notice-{license}"
        known[normal_form(f"SPDX-License-Identifier: {license}")] = f"notice-{license}"
    return known


def _identifiers(text: Column) -> Column:
    """Identifiers of the known sentences in ``text``, in order."""
    table = F.create_map(*(F.lit(x) for pair in known_sentences().items() for x in pair))
    form = lambda s: F.trim(F.regexp_replace(F.lower(s), _APART, " "), F.lit(" .-"))
    return F.filter(F.transform(F.split(text, _END), lambda s: table[form(s)]), lambda x: x.isNotNull())


def scan(docs: DataFrame, keys: list[str], text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``keys``, the licences of each document and the sentences that show them.

    Sentences are sought across line breaks, as in a wrapped licence text, and
    also within single lines, as for a notice below other text. Null, empty and
    unlicensed texts have empty arrays.
    """
    lower = F.lower(F.col("_text"))
    plain = F.col("_text")
    for pattern, general in NAMED:
        plain = F.regexp_replace(plain, F.lit(pattern), F.lit(general))
    likely = F.coalesce(F.greatest(*(lower.contains(a) for a in ANCHORS)), F.lit(False))
    lines = F.flatten(F.transform(F.split("_text", "\n"), _identifiers))
    found = (docs.select(*keys, F.col(text).alias("_text"))
             .withColumn("_likely", likely)
             .withColumn("_text", F.when(F.col("_likely"), plain))
             .withColumn("sentences", F.when(F.col("_likely"), F.array(_identifiers(F.col("_text")), lines))
                         .otherwise(F.array(F.array().cast("array<string>")))))
    shown = lambda ids: F.concat(F.lit(";"), F.array_join(ids, ";;"), F.lit(";"))

    def licenses(ids: Column) -> Column:
        hits = []
        for rule in rules:
            hit = shown(ids).like("%" + "%".join(f";{s};" for s in rule.sentences) + "%")
            if rule.unless:
                hit &= ~F.array_contains(ids, rule.unless)
            hits.append(F.when(hit, F.lit(rule.license)))
        return F.filter(F.array(*hits), lambda x: x.isNotNull())

    return found.select(*keys, F.array_distinct(F.flatten(F.transform("sentences", licenses))).alias("licenses"),
                        F.array_distinct(F.flatten("sentences")).alias("sentences"))
