"""Licence notices in texts, found by conditional compression.

A passage that repeats a notice compresses to almost nothing once the
compressor has the notice as its dictionary.  Passages with a word that every
notice uses are compressed alone and with each notice whose words they have;
the notices are then compared word by word, those that save most first, and the
best within a few words is confirmed, unless one of these words tells licences or their versions apart.
SPDX lines and one-line wordings such as "distributed under the MIT License" are
too short for that and are read by their grammar.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlens.llm.words import slices

APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:"""
GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
later version."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

LGPL = GPL.replace("General", "Lesser General")
EPL = """This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0
which is available at https://www.eclipse.org/legal/epl-2.0/"""
BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and
transmit the Software, and to prepare derivative works of the Software"""
UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""
ONLY_2 = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
Public License version 2 as published by the Free Software Foundation."""
ZLIB = """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
alter it and redistribute it freely, subject to the following restrictions:"""

# Licences and the wordings that name them.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", APACHE),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", MIT),
    ("ISC", ISC),
    ("BSD", "Licensed under the BSD License."),
    ("BSD", BSD),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", GPL),
    ("GPL-1.0", GPL.replace("version 3", "version 1")),
    ("GPL-2.0", GPL.replace("version 3", "version 2")),
    ("GPL-2.0", ONLY_2),
    ("GPL-3.0", ONLY_2.replace("version 2", "version 3")),
    ("LGPL-2.0", GPL.replace("General", "Library General").replace("version 3", "version 2")),
    ("LGPL-2.1", LGPL.replace("version 3", "version 2.1")),
    ("LGPL-3.0", LGPL),
    ("AGPL-3.0", GPL.replace("General", "Affero General")),
    ("MPL-2.0", MPL),
    ("EPL-2.0", EPL),
    ("BSL-1.0", BOOST),
    ("Unlicense", UNLICENSE),
    ("Zlib", ZLIB),
    # Titles of the licences' own texts.
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)
# Every notice has one of these.
CUE = r"(?i)licen[sc]e|permission|redistribut|unencumbered"
# A passage is confirmed if at most this share of the notice's words differs.
MAX_DIFFERENT = 0.1
# Differences that make another licence or version of a notice, or deny it.
TELLING = re.compile(r"[+](?:not|never)|[+-](?:v?\d{1,2}(?:\.\d+)*|.*-\d{1,2}\.\d+|affero|lesser|sharealike|noncommercial|noderiv\w*|by-.*)")
# One-line wordings: what leads to a licence's name, and the names.
LEAD = r"(?<!not )(?<!never )(?:licen[sc]ed|released|distributed|published|available|covered)\s+under\s+"
_TERMS = r"(?:the\s+)?(?:terms\s+(?:and\s+conditions\s+)?of\s+)?(?:the\s+)?"
_VERSION = r"(?:[\s,(-]*(?:version\s+|v\.?\s*)?(?P<version>\d(?:\.\d)?)(?![\w-]))?"
NAMES = {
    "Apache": r"apache(?:\s+software)?(?:\s+public)?(?:\s+licen[sc]e)?" + _VERSION,
    "GPL": r"(?:gnu\s+)?(?:(?P<family>affero|lesser|library)\s+)?general\s+public\s+licen[sc]e(?:\s+\(?[al]?gpl\)?)?" + _VERSION,
    "GPL_": r"(?:gnu\s+)?(?P<letter>[al]?)gpl" + _VERSION,
    "MPL": r"(?:mozilla\s+public\s+licen[sc]e|mpl)" + _VERSION,
    "EPL": r"(?:eclipse\s+public\s+licen[sc]e|epl)" + _VERSION,
    "BSL": r"boost\s+software\s+licen[sc]e" + _VERSION,
    "CC-": r"(?:a\s+)?(?:creative\s+commons\s+|cc[\s-]+)(?P<terms>by(?:-(?:nc|nd|sa))*)" + _VERSION,
    "CC0": r"(?:creative\s+commons\s+)?cc0" + _VERSION,
    # These names mean other things too.
    **{name: name.lower() + r"\s+licen[sc]e" for name in ("MIT", "ISC", "Zlib")}, "Unlicense": r"unlicense\b",
    "BSD": r"(?:(?:new|simplified|modified|revised|[234][\s-]clause)\s+)?bsd(?:[\s-]+[234][\s-]clause)?\s+licen[sc]e",
}
_SHORT = re.compile("(?i)" + r"\b" + LEAD + _TERMS + "(?:" + "|".join(
    f"(?P<n{i}>{re.sub('[(][?]P<([^>]*)>', lambda m, i=i: f'(?P<{m[1]}{i}>', name)})" for i, name in enumerate(NAMES.values())
) + ")")
_SPDX = re.compile(r"(?i)SPDX-License-Identifier:[ \t]*([\w.+-]+(?:[ \t]+(?:OR|AND|WITH)[ \t]+[\w.+-]+)*|\([^\n]*\))")
_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
_SENTENCE = re.compile(r"[^\s](?:[^\n.]|\.(?!\s|$))*\.?", re.MULTILINE)


class Notice(NamedTuple):
    license: str
    words: list[str]
    compressor: zstandard.ZstdCompressor


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _compressor(dictionary: bytes | None = None) -> zstandard.ZstdCompressor:
    raw = dictionary and zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=raw or None, write_content_size=False, write_dict_id=False)


@lru_cache(maxsize=1)
def _notices() -> tuple[Notice, ...]:
    joined = [(name, " ".join(text.split())) for name, text in NOTICES]
    return tuple(
        Notice(name, _words(text), _compressor(text.lower().encode())) for name, text in joined
    )


def _differences(notice: list[str], passage: list[str]) -> list[str]:
    """Words missing from the notice (-) or put into it (+); of words around it, only a "not" before it counts."""
    blocks = [b for b in SequenceMatcher(None, notice, passage, autojunk=False).get_matching_blocks() if b.size]
    if not blocks:
        return [f"-{w}" for w in notice]
    kept = {i for b in blocks for i in range(b.a, b.a + b.size)}
    used = {i for b in blocks for i in range(b.b, b.b + b.size)}
    first = blocks[0].b - (passage[max(blocks[0].b - 1, 0)] in ("not", "never"))
    return [f"-{w}" for i, w in enumerate(notice) if i not in kept] + [
        f"+{passage[i]}" for i in range(max(first, 0), blocks[-1].b + blocks[-1].size) if i not in used
    ]


def _short_notices(text: str) -> Iterator[tuple[str, int, int]]:
    """Licences of SPDX lines, one by one, and of one-line wordings, with their start and end."""
    for m in _SPDX.finditer(text):
        # An exception after WITH is no licence.
        for name in re.findall(r"[\w.+-]+", re.sub(r"(?i)\bWITH\s+[\w.+-]+", "", m[1])):
            if name.upper() not in ("OR", "AND"):
                yield re.sub(r"(?:-only|-or-later|\+)$", "", name), m.start(), m.end()
    for m in _SHORT.finditer(text):
        i, name = next((i, name) for i, name in enumerate(NAMES) if m[f"n{i}"])
        part = {k[:-len(str(i))]: v for k, v in m.groupdict().items() if v and k.endswith(str(i)) and not k[-len(str(i)) - 1].isdigit()}
        letter = {"affero": "A", "lesser": "L", "library": "L"}.get(part.get("family", "").lower(), part.get("letter", "").upper())
        version = part.get("version", "")
        version = f"-{version}{'' if '.' in version else '.0'}" if version else ""
        yield letter + name.rstrip("_") + part.get("terms", "").upper() + version, m.start(), m.end()


def find_notices(text: str) -> list[tuple[str, int, int, float | None, list[str]]]:
    """Confirmed notices: licence, start and end in the text, share of size saved, wording differences.

    A passage is a run of sentences or lines with about as many words as the
    notice, one of them with a cue.  Where passages overlap, the one with fewer differences counts.
    SPDX lines and one-line wordings are compared with no notice, so nothing is saved or differs.
    """
    parts = [m.span() for m in _SENTENCE.finditer(text)]
    cues = [i for i, (a, b) in enumerate(parts) if re.search(CUE, text[a:b])]
    spoken = [_words(text[a:b]) for a, b in parts] if cues else []
    total, flat = [0, *accumulate(map(len, spoken))], [w for words in spoken for w in words]
    passages: dict[tuple[int, int], set[int]] = {}
    for i, notice in enumerate(_notices()):
        n, needed = len(notice.words), set(notice.words)
        for cue in cues:
            # Around the cue must be nearly all words of the notice.
            if len(needed.difference(flat[max(total[cue] - n, 0):total[cue + 1] + n])) > MAX_DIFFERENT * n:
                continue
            first = cue
            while first >= 0 and total[cue] - total[first] < n:
                last = first + 1
                while last < len(parts) and total[last] - total[first] < (1 - MAX_DIFFERENT) * n:
                    last += 1
                if last > cue:
                    passages.setdefault((first, last), set()).add(i)
                first -= 1
    found, plain = [], _compressor()
    for (first, last), own in passages.items():
        start, end = parts[first][0], parts[last - 1][1]
        passage = " ".join(text[start:end].lower().split()).encode()
        alone = len(plain.compress(passage))
        saved = sorted(((1 - len(_notices()[i].compressor.compress(passage)) / alone, i) for i in own), reverse=True)
        for share, i in saved:
            notice = _notices()[i]
            changes = _differences(notice.words, _words(text[start:end]))
            if len(changes) <= MAX_DIFFERENT * len(notice.words) and not any(map(TELLING.fullmatch, changes)):
                found.append((len(changes), -len(notice.words), notice.license, start, end, share, changes))
    chosen: list[tuple[str, int, int, float | None, list[str]]] = []
    for _, _, name, start, end, share, changes in sorted(found):
        if all(end <= c[1] or start >= c[2] for c in chosen):
            chosen.append((name, start, end, share, changes))
    short = [(*s, None, []) for s in _short_notices(text) if all(s[2] <= c[1] or s[1] >= c[2] for c in chosen)]
    return sorted(chosen + short, key=lambda c: c[1])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices in ``docs`` (``doc_id``, ``text``), one row for each.

    Returns ``doc_id``, ``license``, ``start`` and ``end`` (code points),
    ``saved`` (share of the compressed size that the notice saves, null for one-line wordings) and
    ``differences`` (words missing or added).  Null and empty texts have none,
    and repeated rows give repeated findings.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = [
                    (doc, *notice)
                    for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist())
                    for notice in find_notices(text)
                ]
                names = ["doc_id", "license", "start", "end", "saved", "differences"]
                kinds = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.float64(), pa.list_(pa.string())]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    candidates = docs.select(F.col("doc_id").cast("bigint"), "text").where(F.col("text").rlike(f"{CUE}|{LEAD}"))
    return candidates.mapInArrow(
        scan, "doc_id bigint, license string, start int, end int, saved double, differences array<string>"
    )
