"""Licence recognition from known sentences.

Texts are normalised (lower case, letters and digits only) and searched for
known licence sentences.  A known sentence starts where a line or sentence
starts, ends where one ends, and may be wrapped anywhere between.  A notice that
names a licence ("released under the MIT License", an SPDX line) may stand anywhere
in a sentence.  The identifiers found, in text order, are matched against rules.  A
rule names the sentences that a licence needs, in order; others may stand between
them.  A rule yields to an earlier one that needs all its sentences and more.
Reserved rights alone make a text proprietary; beside a licence they don't.

Null and empty texts have no licence; repeated rows are scanned one by one; an empty
table gives an empty result.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import text as T

#: Known sentences by identifier.  A star stands for a name of any length, wrapped
#: over three lines at most.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-header": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-comply": "you may not use this file except in compliance with the License",
    "mit-notice": "Released under the MIT License",
    "mit-notice-2": "Licensed under the MIT License",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"
    ),
    "mit-keep": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software"
    ),
    "mit-keep-next": (
        "The above copyright notice and this permission notice (including the next paragraph) shall be included in all "
        "copies or substantial portions of the Software"
    ),
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution"
    ),
    "bsd-name": (
        "Neither the name of * nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission"
    ),
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0",
    "cc-by-notice": "Licensed under CC BY 4.0",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0",
    "cc0-notice": "Released under CC0 1.0",
    "cc0-title": "CC0 1.0 Universal",
    "apache-title": "Apache License Version 2.0, January 2004",
    "apache-title-url": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "mpl2-title": "Mozilla Public License Version 2.0",
    "mpl2-title-comma": "Mozilla Public License, version 2.0",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "isc-grant-and": (
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "0bsd-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted"
    ),
    "unlicense": "This is free and unencumbered software released into the public domain",
    "boost-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "boost-notice": "Distributed under the Boost Software License, Version 1.0",
    "epl2-title": "Eclipse Public License - v 2.0",
    "epl2-notice": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at *"
    ),
    "all-rights": "All rights reserved",
}

#: Licences and the sentences that prove them, in order.  The more specific
#: rule of a licence family stands first.
RULES = [
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-header", "apache-comply"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-notice-2"]),
    ("MIT", ["mit-grant", "mit-keep"]),
    ("MIT", ["mit-grant", "mit-keep-next"]),
    ("GPL-3.0", ["gpl3-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-binary", "bsd-name"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-name"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-binary"]),
    ("BSD", ["bsd-grant"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("CC0-1.0", ["cc0-title"]),
    ("Apache-2.0", ["apache-title"]),
    ("Apache-2.0", ["apache-title-url"]),
    ("MPL-2.0", ["mpl2-title"]),
    ("MPL-2.0", ["mpl2-title-comma"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("0BSD", ["0bsd-grant"]),
    ("Unlicense", ["unlicense"]),
    ("BSL-1.0", ["boost-title"]),
    ("BSL-1.0", ["boost-notice"]),
    ("EPL-2.0", ["epl2-title"]),
    ("EPL-2.0", ["epl2-notice"]),
]

#: The GNU licences: short name, full name, version, and date of the text.
GNU = [
    ("GPL", "GNU General Public License", "2", "June 1991"),
    ("GPL", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL", "GNU Affero General Public License", "3", "19 November 2007"),
]
for short, full, version, date in GNU:
    name = f"{short}-{version if '.' in version else version + '.0'}"
    terms, published = "you can redistribute it and/or modify it under the terms of the", "as published by the Free Software Foundation"
    later = f"either version {version} of the License, or (at your option) any later version"
    notices = {
        "title": (name, f"{full} Version {version}, {date}"),
        "only": (name, f"{terms} {full} version {version} {published}"),
        "only-comma": (name, f"{terms} {full}, version {version}, {published}"),
        "only-after": (name, f"{terms} {full} {published}, version {version} of the License"),
        "later": (f"{name}-or-later", f"{terms} {full} {published}, {later}"),
    }
    for notice, (licence, sentence) in notices.items():
        SENTENCES[f"{name.lower()}-{notice}"] = sentence
        RULES.append((licence, [f"{name.lower()}-{notice}"]))



def _version(number: str) -> str:
    return r"\s?(?:version|v)?\s?" + number.replace(".0", r"(?:\s0)?").replace(".", r"\s")


#: How notices name licences, as regular expressions for normalised texts.
NAMES = {
    "MIT": "mit|expat",
    "Apache-2.0": r"apache(?:\ssoftware)?(?:\slicense)?" + _version("2.0"),
    "BSD-3-Clause": r"3\sclause\sbsd|bsd\s3\sclause|new\sbsd|modified\sbsd|revised\sbsd",
    "BSD-2-Clause": r"2\sclause\sbsd|bsd\s2\sclause|simplified\sbsd|freebsd",
    "MPL-2.0": r"(?:mozilla\spublic\slicense|mpl)" + _version("2.0"),
    "EPL-2.0": r"(?:eclipse\spublic\slicense|epl)" + _version("2.0"),
    "BSL-1.0": r"boost\ssoftware\slicense",
    "ISC": r"isc\slicense",
    "CC0-1.0": r"cc0|creative\scommons\szero",
}
for short, full, version, _ in GNU:
    name = f"{short}-{version if '.' in version else version + '.0'}"
    named = f"(?:{full.lower().replace(' ', chr(92) + 's')}|(?:gnu\\s)?{short.lower()})" + _version(name.partition("-")[2])
    NAMES = {f"{name}-or-later": named + r"\sor\s(?:any\s)?later", name: named} | NAMES
for terms in ("BY-NC", "BY-SA", "BY"):
    NAMES[f"CC-{terms}-4.0"] = r"cc\s" + terms.lower().replace("-", r"\s") + r"\s4\s0"
UNDER = (
    r"(?:(?:licensed|released|distributed|published|provided|available)\sunder|covered\sby)\s(?:the\s)?"
    r"(?:terms\s(?:and\sconditions\s)?of\s(?:the\s)?)?"
)
SPDX = {name: re.sub("[^a-z0-9]+", r"\\s", name.lower()) + ("" if name.endswith("later") else r"(?:\sonly)?") for name in NAMES}
NOTICES = {
    f"notice:{name}": rf"(?:{UNDER}(?:{words})|spdx\slicense\sidentifier\s{SPDX[name]})(?![a-z0-9])" for name, words in NAMES.items()
}
RULES += [(name, [f"notice:{name}"]) for name in NAMES]

#: Every known sentence and notice holds one of these.
ANCHORS = r"(?i)licen[sc]e|permi|copyright|redistribut|cc0|rights reserved|unencumbered|\b(?:under|covered by)\s"


def _pattern(sentence: str) -> str:
    """A regular expression for a known sentence in a normalised text."""
    words = re.findall(r"[a-z0-9]+|\*", sentence.lower())
    return r"\s".join(r"[^\n]+?(?:\n[^\n]+?){0,2}?" if w == "*" else w for w in words)


def _normalised(text: Column) -> Column:
    """Words separated by one character: a line break where a line or sentence
    ends, else a blank."""
    lines = F.regexp_replace(F.lower(text), r"(?<=[.;:?])\s+", "\n")
    return F.trim(F.regexp_replace(F.regexp_replace(lines, r"[^a-z0-9\n]+", " "), r" ?\n[ \n]*", "\n"))


def _identifier(found: Column) -> Column:
    """The identifier of a known sentence as it stands in a normalised text."""
    patterns = {name: _pattern(known) for name, known in SENTENCES.items()} | NOTICES
    return F.coalesce(*[F.when(found.rlike(f"^(?:{pattern})$"), F.lit(name)) for name, pattern in patterns.items()])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``licenses`` (sorted names) and ``sentences`` (identifiers
    in text order) for every row."""
    # Longer sentences first, as some begin with others.
    known = "|".join(sorted(map(_pattern, SENTENCES.values()), key=len, reverse=True))
    notices = "|".join(NOTICES.values())
    ids = F.transform(T.matches(_normalised(F.col("text")), f"(?m)^(?:{known})$|(?<![a-z0-9])(?:{notices})"), _identifier)
    none = F.array().cast("array<string>")
    found = T.texts(docs, "doc_id").select("doc_id", F.when(F.col("text").rlike(ANCHORS), ids).otherwise(none).alias("sentences"))
    line = F.concat(F.lit(","), F.array_join("sentences", ","), F.lit(","))
    holds = [line.rlike("," + ",(?:.*,)?".join(rule) + ",") for _, rule in RULES]
    matched = []
    for i, (name, rule) in enumerate(RULES):
        stronger = [holds[k] for k in range(i) if set(rule) < set(RULES[k][1])]
        matched.append(F.when(reduce(lambda a, b: a & ~b, stronger, holds[i]), F.lit(name)))
    names = F.array_sort(F.array_distinct(F.filter(F.array(*matched), lambda n: n.isNotNull())))
    named = found.select("doc_id", F.when(F.size("sentences") > 0, names).otherwise(none).alias("licenses"), "sentences")
    reserved = (F.size("licenses") == 0) & F.array_contains("sentences", "all-rights")
    return named.withColumn("licenses", F.when(reserved, F.array(F.lit("proprietary"))).otherwise(F.col("licenses")))
