"""License texts inside documents, by patience alignment.

Text and template are aligned on the words that occur exactly once in both: the
longest run of them that is in the same order on both sides anchors the
alignment, and the gaps between anchors are aligned in the same way. The share
of template words that find their place is the coverage.

A document is aligned where it can match at all: in stretches of twice the
template's length that hold enough of its words.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from combofold.llm.common import map_texts

MIN_COVERAGE = 0.8
_STRETCH = 2  # length of the text aligned, in template lengths
_WORD = re.compile(rb"[a-z0-9\x80-\xff]+(?:[.-][a-z0-9]+)*")


@dataclass(frozen=True)
class Template:
    """A wording to look for. The phrases in ``telling`` must be there word for word."""

    license: str
    text: str
    telling: tuple[str, ...] = ()


# License names as documents write them.
NAMES = {
    "MIT": ("MIT License", "Expat License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"),
    "BSD": ("BSD License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-clause BSD License", "Simplified BSD License", "BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-clause BSD License", "New BSD License", "BSD-3-Clause"),
    "ISC": ("ISC License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0", "MPL-2.0"),
    "EPL-1.0": ("Eclipse Public License, version 1.0", "Eclipse Public License 1.0", "Eclipse Public License v1.0", "EPL-1.0"),
    "EPL-2.0": ("Eclipse Public License, version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0", "EPL-2.0"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0", "BSL-1.0"),
    "Artistic-2.0": ("Artistic License 2.0", "Artistic License, version 2.0"),
    "Zlib": ("zlib License",),
    "Unlicense": ("The Unlicense",),
    "CC0-1.0": ("CC0 1.0", "CC0-1.0", "CC0"),
    "ODbL-1.0": ("Open Database License", "ODbL 1.0", "ODbL"),
    "OFL-1.1": ("SIL Open Font License, Version 1.1", "SIL Open Font License 1.1", "OFL 1.1"),
}

GNU_LICENSES = {"GPL": ("GNU General Public License", ("2", "3")),
                "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
                "AGPL": ("GNU Affero General Public License", ("3",))}
CC_TERMS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
CC_LICENSES = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# License texts and notices as their publishers word them.
TEXTS = {
    "MIT-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    "ISC-text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "BSD-2-Clause-text": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution."),
    "Zlib-text": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software. Permission is granted to anyone to use this software "
        "for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the "
        "following restrictions"),
    "Unlicense-text": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means."),
    "Apache-2.0-notice": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    "MPL-2.0-notice": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
}
BSD_NAME_CLAUSE = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.")
GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
    "the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")


def standard_templates() -> list[Template]:
    """Names, notices and texts of common licenses; a name counts after the word "under"."""
    names = {license: list(written) for license, written in NAMES.items()}
    texts = [Template(name, text) for name, text in TEXTS.items()]
    texts.append(Template("BSD-3-Clause-text", TEXTS["BSD-2-Clause-text"] + BSD_NAME_CLAUSE, ("Neither the name",)))
    for short, (name, versions) in GNU_LICENSES.items():
        names[short] = [name, f"GNU {short}", short]
        for version in versions:
            full = version if "." in version else f"{version}.0"
            names[f"{short}-{full}"] = [f"{start}{link}{v}" for start in (name, f"GNU {short}", short) for v in dict.fromkeys((version, full))
                                        for link in (" version ", " v", " ")] + [f"{short}v{version}", f"{short}-{full}"]
            texts.append(Template(f"{short}-{full}-notice", GNU_NOTICE.format(name=name, version=version),
                                  (name, f"version {version} of the License")))
    for terms in CC_LICENSES:
        title = "-".join(CC_TERMS[t] for t in terms.split("-"))
        for version in CC_VERSIONS:
            names[f"CC-{terms}-{version}"] = [f"CC {terms} {version}", f"CC-{terms}-{version}", f"CC-{terms} {version}",
                                              f"Creative Commons {title} {version}"]
    return texts + [Template(license, f"under {name}", (name,)) for license, written in names.items() for name in written]


def words_of(text: bytes | None) -> list[bytes]:
    return _WORD.findall((text or b"").lower())


def _in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, given by rising first place, whose second places rise too."""
    tops, piles, before = [], [], []
    for i, (_, place) in enumerate(pairs):
        pile = bisect_left(tops, place)
        tops[pile:pile + 1] = [place]
        piles[pile:pile + 1] = [i]
        before.append(piles[pile - 1] if pile else -1)
    run, i = [], piles[-1] if piles else -1
    while i >= 0:
        run.append(pairs[i])
        i = before[i]
    return run[::-1]


def align(template: list[bytes], text: list[bytes]) -> list[tuple[int, int]]:
    """Places (in the template, in the text) of the words aligned, in order."""
    matched, gaps = [], [(0, len(template), 0, len(text))]
    while gaps:
        a, b, c, d = gaps.pop()
        once = [{w for w, n in Counter(part).items() if n == 1} for part in (template[a:b], text[c:d])]
        shared = once[0] & once[1]
        if not shared:
            continue
        place = {w: i for i, w in enumerate(text[c:d], c) if w in shared}
        anchors = _in_order([(i, place[w]) for i, w in enumerate(template[a:b], a) if w in shared])
        matched += anchors
        edges = [(a - 1, c - 1), *anchors, (b, d)]
        gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if k > i + 1 and m > j + 1]
    return sorted(matched)


def _phrase_places(template: list[bytes], phrases: tuple[str, ...]) -> list[range]:
    """Where the phrases stand in the template."""
    wanted = [words_of(p.encode()) for p in phrases]
    return [next(range(i, i + len(p)) for i in range(len(template)) if template[i:i + len(p)] == p) for p in wanted]


def _tells(pairs: list[tuple[int, int]], phrases: list[range]) -> bool:
    """Whether every phrase is aligned word for word, with nothing in between."""
    place = dict(pairs)
    return all(p[0] in place and all(place.get(i) == place[p[0]] + i - p[0] for i in p) for p in phrases)


def find_template(template: list[bytes], text: list[bytes], min_coverage: float,
                  phrases: list[range] = ()) -> tuple[float, int, int] | None:
    """The best match of a template: coverage, first word and last word + 1; the first of equal ones.

    Only matches that hold the template's ``phrases`` word for word count.
    """
    known = set(template)
    places = np.flatnonzero([w in known for w in text])
    needed, length = int(np.ceil(min_coverage * len(template))), _STRETCH * len(template)
    if not needed or len(places) < needed:
        return None
    best = (0.0, 0, 0)
    for start in places[np.flatnonzero(places[needed - 1:] - places[:len(places) - needed + 1] < length)].tolist():
        for end in (start + len(template), start + length):  # the shorter one may leave out a second copy
            pairs = align(template, text[start:end])
            if len(pairs) / len(template) > best[0] and _tells(pairs, phrases):
                best = (len(pairs) / len(template), start + pairs[0][1], start + pairs[-1][1] + 1)
        if best[0] == 1:
            break
    return best if best[0] >= min_coverage else None


def _outermost(found: list[tuple[float, str, int, int]]) -> list[tuple[float, str, int, int]]:
    """The best match of each license, best first, without those that lie inside a longer match of another."""
    best = {}
    for match in sorted(found, key=lambda m: (-m[0], m[2] - m[3])):
        best.setdefault(match[1], match)
    return sorted((m for m in best.values()
                   if not any(o[2] <= m[2] and m[3] <= o[3] and o[3] - o[2] > m[3] - m[2] for o in found)),
                  key=lambda m: (-m[0], m[1]))


def find_licenses(docs: DataFrame, templates: list[Template] | None = None, text_col: str = "text",
                  min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Add the licenses that a document names or contains.

    ``licenses`` lists those with a template covered to ``min_coverage`` or
    more whose telling phrases, such as the license's name and version, are
    there word for word; best first and then by name. A match inside a longer
    one is part of it and not listed. ``coverage``, ``first_word`` and
    ``end_word`` say how well and where. Null and wordless texts have none.
    Columns of these names are replaced, all others and repeated rows stay.
    """
    wanted = []
    for template in templates or standard_templates():
        words = words_of(template.text.encode())
        # Distinct words that must be there: those missing cannot be more than the words left uncovered.
        least = len(set(words)) - int((1 - min_coverage) * len(words) + 1e-9)
        phrases = _phrase_places(words, template.telling)
        wanted.append((template.license, words, least, phrases, {words[i] for p in phrases for i in p}))

    def compute(texts):
        out = {"licenses": [], "coverage": [], "first_word": [], "end_word": []}
        for text in texts:
            words = words_of(text)
            present = set(words)
            found = [(match[0], license, *match[1:]) for license, template, least, phrases, telling in wanted
                     if telling <= present and len(present.intersection(template)) >= least
                     and (match := find_template(template, words, min_coverage, phrases))]
            columns = list(zip(*_outermost(found))) or [()] * 4
            for name, values in zip(("coverage", "licenses", "first_word", "end_word"), columns):
                out[name].append(values)
        return out

    return map_texts(docs, text_col, {"licenses": "array<string>", "coverage": "array<double>",
                                      "first_word": "array<bigint>", "end_word": "array<bigint>"}, lambda: compute)
