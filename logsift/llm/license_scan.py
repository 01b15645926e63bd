"""Recognises licences from the sequence of their sentences.

A text is cut into sentences, each normalised to lower-case words.  Known licence
sentences become identifiers, everything else ends a sequence.  Ordered rules over the
identifiers then name the licence, so a grant that is re-wrapped, re-cased or
punctuated otherwise is still found, and single stock phrases are not enough where a
licence needs several.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Licence sentences and their identifiers, as published with the licences.
SENTENCES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions": "mit-grant",
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software": "mit-notice-clause",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "you may not use this file except in compliance with the License": "apache-2-compliance",
    "You may obtain a copy of the License at": "apache-2-copy",
    "This program is free software": "gpl-opening",
    "This library is free software": "gpl-opening",
    "This file is free software": "gpl-opening",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd-grant",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer": "bsd-source-clause",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution": "bsd-binary-clause",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-endorsement-clause",
    "The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission": "bsd-endorsement-clause",
    "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions": "zlib-grant",
    "This is free and unencumbered software released into the public domain": "unlicense-grant",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2-notice",
    "Licensed under CC BY 4.0": "cc-by-notice",
    "Licensed under CC BY-SA 4.0": "cc-by-sa-notice",
    "Licensed under CC BY-NC 4.0": "cc-by-nc-notice",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by-notice",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa-notice",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc-notice",
}

#: How a short notice opens, and the licence names that end it.
NOTICE_OPENINGS = [
    "Released under the",
    "Licensed under the",
    "Distributed under the",
    "This project is licensed under the",
    "This software is licensed under the",
    "This software is released under the",
    "This work is licensed under the",
]
NOTICES = {
    "MIT License": "mit-notice",
    "ISC License": "isc-notice",
    "BSD 2-Clause License": "bsd-2-notice",
    "BSD 3-Clause License": "bsd-3-notice",
    "Apache License, Version 2.0": "apache-2-notice",
    "Apache License, Version 2.0 (the \"License\")": "apache-2-notice",
    "Boost Software License, Version 1.0": "boost-notice",
    "Mozilla Public License 2.0": "mpl-2-notice",
    "GNU General Public License, version 3": "gpl-3-notice",
}
SENTENCES |= {f"{opening} {name}": found for opening in NOTICE_OPENINGS for name, found in NOTICES.items()}

#: The GNU licences and their versions, which share the wording of their headers.
GNU = {
    "gpl": ("GNU General Public License", ["2", "3"]),
    "lgpl": ("GNU Lesser General Public License", ["2.1", "3"]),
    "agpl": ("GNU Affero General Public License", ["3"]),
}


def gnu_headers() -> tuple[dict[str, str], list[tuple[tuple[str, ...], str]]]:
    """Sentences of the GNU licences' headers, and rules for them.

    The version stands in the sentence with the terms or in one of its own, and many
    headers open with the program's name instead of "This program".
    """
    known, rules = {}, []
    for key, (name, versions) in GNU.items():
        terms, publisher = f"you can redistribute it and/or modify it under the terms of the {name}", "as published by the Free Software Foundation"
        known[f"{terms} {publisher}"] = f"{key}-terms"
        for version in versions:
            later = f"either version {version} of the License, or (at your option) any later version"
            known |= {
                later: f"gpl-version-{version}-or-later",
                f"version {version} of the License": f"gpl-version-{version}-only",
                f"{terms} {publisher}, {later}": f"{key}-{version}-or-later-terms",
                f"{terms} version {version} {publisher}": f"{key}-{version}-only-terms",
            }
            full = version if "." in version else f"{version}.0"
            for kind in ("or-later", "only"):
                for opening in (("gpl-opening",), ()):
                    rules.append(((*opening, f"{key}-terms", f"gpl-version-{version}-{kind}"), f"{key.upper()}-{full}-{kind}"))
                    rules.append(((*opening, f"{key}-{version}-{kind}-terms"), f"{key.upper()}-{full}-{kind}"))
    return known, rules


GNU_SENTENCES, GNU_RULES = gnu_headers()
SENTENCES |= GNU_SENTENCES

#: Rules in order of preference: the sentences that must follow each other, and the licence.
RULES = [
    (("bsd-grant", "bsd-source-clause", "bsd-binary-clause", "bsd-endorsement-clause"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source-clause", "bsd-binary-clause"), "BSD-2-Clause"),
    *GNU_RULES,
    (("apache-2-notice", "apache-2-compliance", "apache-2-copy"), "Apache-2.0"),
    (("mit-grant", "mit-notice-clause"), "MIT"),
    (("isc-grant",), "ISC"),
    (("zlib-grant",), "Zlib"),
    (("unlicense-grant",), "Unlicense"),
    (("apache-2-notice",), "Apache-2.0"),
    (("mit-notice",), "MIT"),
    (("isc-notice",), "ISC"),
    (("bsd-2-notice",), "BSD-2-Clause"),
    (("bsd-3-notice",), "BSD-3-Clause"),
    (("boost-notice",), "BSL-1.0"),
    (("gpl-3-notice",), "GPL-3.0-only"),
    (("mpl-2-notice",), "MPL-2.0"),
    (("cc-by-notice",), "CC-BY-4.0"),
    (("cc-by-sa-notice",), "CC-BY-SA-4.0"),
    (("cc-by-nc-notice",), "CC-BY-NC-4.0"),
]

#: Where sentences end: at a stop before white space, a colon or semicolon, or an empty line.
#: A stop before "nor" belongs to a name, as in "the name of Example Inc. nor the names".
STOP = re.compile(r"(?<!\bv)[.!?]+(?=\s|$)(?!\s+nor\b)|[:;]|\n\s*\n")
#: Marks that begin the lines of comments.
COMMENT = re.compile(r"^[ \t]*(?:[#*/;%!|<>\"'-]+|(?:dnl|rem)\b)", re.IGNORECASE | re.MULTILINE)
WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
#: The start of a sentence that names the copyright holder.
HOLDER = re.compile(r"^neither the names? of .+? nor the names? of (?:its|their|any) contributors\b")
#: A tag with a licence expression.
TAG = re.compile(
    r"SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9](?:[.+-]?\w)*\+?(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9](?:[.+-]?\w)*\+?\)*)*)"
)


def normalised(sentence: str) -> str:
    """Lower-case words with single blanks; any copyright holder's name becomes "the copyright holder"."""
    words = " ".join(WORD.findall(sentence.lower()))
    return HOLDER.sub("neither the name of the copyright holder nor the names of its contributors", words)


#: Identifiers by normalised sentence.
KNOWN = {normalised(text): name for text, name in SENTENCES.items()}
#: Every known sentence's first words, of any number.
OPENINGS = {" ".join(words[:n]) for words in map(str.split, KNOWN) for n in range(1, len(words) + 1)}
#: A text without any of these words holds no known sentence.
CUE = re.compile(r"licen[sc]e|redistribut|permission|free software|public domain", re.IGNORECASE)


def line_runs(lines: list[str]) -> Iterator[tuple[int, str]]:
    """(number of lines, identifier or empty) of the longest known sentences among whole
    lines, and of each line that is in none."""
    words, at = [normalised(line) for line in lines], 0
    while at < len(lines):
        taken, name, run = 1, "", ""
        for to in range(at, len(lines)):
            run = f"{run} {words[to]}".strip()
            if run not in OPENINGS:
                break
            if run in KNOWN:
                taken, name = to + 1 - at, KNOWN[run]
        yield taken, name
        at += taken


def sentences(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, identifier or empty) of the sentences in order, without bare list marks.

    A sentence may run over line ends or stop at one, so where the whole is
    unknown its lines and runs of them are tried.  A line that holds only a comment's
    mark is an empty one.
    """
    start = 0
    plain = COMMENT.sub(lambda m: " " * len(m[0]), text)
    for cut, stop in [*(m.span() for m in STOP.finditer(plain)), (len(text), len(text))]:
        name = KNOWN.get(normalised(plain[start:cut]), "")
        lines = plain[start:cut].split("\n")
        at = 0
        for taken, known in [(len(lines), name)] if name else line_runs(lines):
            size = len("\n".join(lines[at : at + taken]))
            part = text[start : start + size]
            if len(normalised(plain[start : start + size])) > 2:
                end = start + len(part.rstrip())
                yield start + len(part) - len(part.lstrip()), stop if end == cut else end, known
            start += size + 1
            at += taken
        start = stop


def find_licenses(text: str) -> list[tuple[int, int, str, list[str]]]:
    """(start, end, licence, sentence identifiers) by place.

    Of the rules that match at a sentence the first in order counts, and its
    sentences are used up.  A licence tag gives the expression that it holds.
    """
    if not CUE.search(text):
        return []
    run, found = list(sentences(text)), []
    at = 0
    while at < len(run):
        for wanted, license_name in RULES:
            names = tuple(name for _, _, name in run[at : at + len(wanted)])
            if names == wanted:
                found.append((run[at][0], run[at + len(wanted) - 1][1], license_name, list(wanted)))
                at += len(wanted)
                break
        else:
            at += 1
    return sorted([*found, *((m.start(), m.end(), m[1], ["license-tag"]) for m in TAG.finditer(text))])


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, licenses) of every row; licenses is an array of (start, end, license, sentences).

    Places are in characters, ends exclusive.  Null and empty texts have an empty
    array.  Other columns are ignored.
    """
    item = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("license", pa.string()), ("sentences", pa.list_(pa.string()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(item.names, f)) for f in find_licenses(t.as_py() or "")] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(item))], names=["doc_id", "licenses"])

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, licenses array<struct<start: long, end: long, license: string, sentences: array<string>>>"
    return docs.select(doc_id, text).mapInArrow(scan, schema)
