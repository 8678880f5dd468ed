"""Licence notices and texts found in documents.

A passage is a run of neighbouring lines that aren't blank. A passage and a
licence template are both normalised to lower-case words, and compared by the
Dice coefficient of their sets of word pairs: twice the shared pairs over the
sum of both sizes. All runs count, so line ends and blank lines don't matter.

Three rules leave out only what can't be the best passage:

- A match shares a certain part of the template's pairs. Some words stand in so
  many pairs of a template that every match has one of them; documents without
  any are dropped first, then those that share too few pairs.
- Runs start with a line that has a pair of the template, but not just after a
  line that has no other pairs, as that line never lowers the coefficient.
- From a start, lines are added until the run has too many distinct pairs.

Sister licences have much text in common, so a passage only counts for the
licence that it is closest to. Null and empty texts have no matches. Ties between
templates of one passage keep them all, and repeated rows are matched alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NO_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
_BSD_NO_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF
USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
THE POSSIBILITY OF SUCH DAMAGE."""


def _gnu_notice(name: str, version: str) -> str:
    return f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
    published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
    This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
    warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You should have
    received a copy of the GNU {name} along with this program. If not, see https://www.gnu.org/licenses/."""


#: Texts and notices with their own wording, by SPDX identifier.
_WORDED: Mapping[str, tuple[str, ...]] = {
    "MIT": (
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software."""
        + _NO_WARRANTY,
        "Released under the MIT License.",
        "Licensed under the MIT License.",
    ),
    "ISC": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
        IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
        WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
        INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
        IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
        PERFORMANCE OF THIS SOFTWARE.""",
        "Released under the ISC License.",
    ),
    "Apache-2.0": (
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
        "Licensed under the Apache License, Version 2.0.",
    ),
    "GPL-3.0": (
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
        without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General
        Public License for more details. You should have received a copy of the GNU General Public License along with
        this program. If not, see https://www.gnu.org/licenses/.""",
        "This work is licensed under the GNU General Public License, version 3.",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "BSD-2-Clause": (_BSD + _BSD_NO_WARRANTY,),
    "BSD-3-Clause": (_BSD + _BSD_NAMES + _BSD_NO_WARRANTY,),
    "GPL-2.0": (_gnu_notice("General Public License", "2"),),
    "LGPL-2.1": (_gnu_notice("Lesser General Public License", "2.1"),),
    "LGPL-3.0": (_gnu_notice("Lesser General Public License", "3"),),
    "AGPL-3.0": (_gnu_notice("Affero General Public License", "3"),),
    "MPL-2.0": (
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    "CC0-1.0": (
        """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to
        this software to the public domain worldwide. This software is distributed without any warranty.""",
    ),
    "LicenseRef-All-Rights-Reserved": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        """No part of this publication may be reproduced, distributed, or transmitted in any form or by any means, including
        photocopying, recording, or other electronic or mechanical methods, without the prior written permission of the
        publisher.""",
    ),
}

#: Names that notices give to a licence.
_NAMES: Mapping[str, tuple[str, ...]] = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the Simplified BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the New BSD License"),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0"),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GNU General Public License v2.0", "the GNU GPL v2", "the GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GNU General Public License v3.0", "the GNU GPL v3", "the GPLv3"),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1", "the GNU LGPL v2.1", "the LGPLv2.1"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the GNU LGPL v3", "the LGPLv3"),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the GNU AGPL v3", "the AGPLv3"),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "the MPL 2.0"),
    "Unlicense": ("the Unlicense",),
    "CC0-1.0": ("CC0 1.0", "the Creative Commons CC0 1.0 Universal License"),
} | {
    f"CC-{short}-4.0": (f"CC {short} 4.0", f"a Creative Commons {name} 4.0 International License")
    for short, name in {
        "BY": "Attribution",
        "BY-SA": "Attribution-ShareAlike",
        "BY-ND": "Attribution-NoDerivatives",
        "BY-NC": "Attribution-NonCommercial",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }.items()
}
_NOTICES = ("Licensed under {}.", "Released under {}.", "Distributed under {}.", "This work is licensed under {}.", "This project is licensed under {}.")


def _templates() -> dict[str, tuple[str, ...]]:
    full = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in (files(__package__) / "license_texts").iterdir() if f.name.endswith(".txt")}
    found = {}
    for name in sorted({*_WORDED, *_NAMES, *full}):
        notices = [n.format(x) for x in _NAMES.get(name, ()) for n in _NOTICES]
        notices += [f"SPDX-License-Identifier: {name}"] if name in _NAMES else []
        found[name] = tuple(dict.fromkeys([*_WORDED.get(name, ()), *notices, *([full[name]] if name in full else [])]))
    return found


#: Texts and usual notices of common licences, by SPDX identifier.
TEMPLATES: Mapping[str, tuple[str, ...]] = _templates()


def _normalised(text: Column) -> Column:
    """Lower-case words with single spaces between them; line ends stay."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def _words(lines: Column) -> Column:
    return F.split(F.array_join(lines, " "), " ")


def _lines(text: Column) -> Column:
    return F.filter(F.transform(F.split(_normalised(text), "\n"), lambda line: F.trim(line)), lambda line: line != "")


def _but_last(items: Column) -> Column:
    return F.slice(items, 1, F.greatest(F.size(items) - 1, F.lit(0)))


def _but_first(items: Column) -> Column:
    return F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0)))


def _pairs(words: Column) -> Column:
    """Hashes of the pairs of neighbouring words."""
    return F.zip_with(_but_last(words), _but_first(words), lambda a, b: F.xxhash64(a, b))


_EVERYDAY = frozenset("a all any are as at be by for from if in is it may not of on or project that the this to under with work you".split())


def _signs(texts: Iterable[str], part: float) -> list[str]:
    """Words of which every passage has one that shares at least ``part`` of the word pairs of a text.

    Long words come first and everyday words last, to have few other texts with them.
    """
    signs: set[str] = set()
    for text in texts:
        words = re.sub(r"[\W_]+", " ", text.lower()).split()
        pairs = set(zip(words, words[1:], strict=False))
        left = {p for p in pairs if signs.isdisjoint(p)}
        for word in sorted(set(words) - signs, key=lambda w: (w in _EVERYDAY, -len(w), w)):
            if len(left) < part * len(pairs) - 1e-9:
                break
            signs.add(word)
            left = {p for p in left if word not in p}
    return sorted(signs)


#: Adds a pair to a run; where the pair reaches a new line, the run up to there is compared first.
_ADD = """(run, pair) -> named_struct(
    'n', run.n + 1, 'shared', run.shared + int(pair.shared), 'line', pair.ends,
    'best', if(pair.ends > run.line, greatest(run.best, named_struct('dice', 2D * run.shared / (run.n + size(known)), 'line', -run.line)), run.best))"""
_BEST_RUN = f"""aggregate(pairs, named_struct('n', 0, 'shared', 0, 'line', first, 'best', named_struct('dice', 0D, 'line', -first)), {_ADD},
    run -> greatest(run.best, named_struct('dice', 2D * run.shared / (run.n + size(known)), 'line', -run.line)))"""


def _placed(docs: DataFrame) -> DataFrame:
    """Adds ``placed``: for each word pair the lines where it starts and ends, and where the same pair started last before."""
    owners = F.flatten(F.transform("lines", lambda line, i: F.array_repeat(i, F.size(F.split(line, " ")))))
    ordered = F.array_sort(F.transform("pairs", lambda pair, i: F.struct(pair.alias("pair"), i.alias("place"))))

    def with_last(x: Column, i: Column) -> Column:
        last = F.get("ordered", i - 1)
        return F.struct(x["place"].alias("place"), F.when(last["pair"] == x["pair"], F.get("owners", last["place"])).alias("last"))

    def place(x: Column, i: Column) -> Column:
        starts, ends = F.get("owners", i), F.get("owners", i + 1)
        shared = F.array_contains("known", F.get("pairs", i))
        return F.struct(starts.alias("starts"), ends.alias("ends"), F.coalesce(x["last"], F.lit(-1)).alias("last"), shared.alias("shared"))

    docs = docs.withColumns({"owners": owners, "ordered": ordered})
    docs = docs.withColumn("ordered", F.array_sort(F.transform("ordered", with_last)))
    return docs.withColumn("placed", F.transform("ordered", place)).drop("owners", "ordered", "pairs")


def _runs(docs: DataFrame, ratio: float) -> DataFrame:
    """The best run of lines from each line that can start one, as ``first``, ``last`` and ``dice``."""

    def lines_with(shared: bool) -> Column:
        return F.array_distinct(F.transform(F.filter("placed", lambda x: x["shared"] == shared), lambda x: x["starts"]))

    only_shared = F.array_except(lines_with(True), lines_with(False))
    starts = F.array_except(lines_with(True), F.transform(only_shared, lambda i: i + 1))
    new = F.filter("placed", lambda x: (x["starts"] >= F.col("first")) & (x["last"] < F.col("first")))
    most = F.floor(F.size("known") / ratio + 1e-9).cast("int")
    runs = docs.select("*", F.explode(starts).alias("first")).withColumn("pairs", F.slice(new, 1, most + 1))
    return runs.withColumn("best", F.expr(_BEST_RUN)).select("*", (-F.col("best.line")).alias("last"), "best.dice").drop("placed", "pairs", "best")


def _closest(found: DataFrame, key: str) -> DataFrame:
    """Leaves out matches of which most lines belong to a closer match of another licence, such as a sister version."""
    match = F.struct("license", "first", "last", "dice")
    listed = found.groupBy(key, "lines").agg(F.collect_set(match).alias("matches"))

    def is_closest(m: Column) -> Column:
        def closer(o: Column) -> Column:
            common = F.least(m["last"], o["last"]) - F.greatest(m["first"], o["first"]) + 1
            return (o["license"] != m["license"]) & (o["dice"] > m["dice"]) & (2 * common > m["last"] - m["first"] + 1)

        return ~F.exists("matches", closer)

    return listed.select(key, "lines", F.explode(F.filter("matches", is_closest)).alias("match")).select(key, "lines", "match.*")


def scan(docs: DataFrame, key: str = "doc_id", templates: Mapping[str, tuple[str, ...]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """``key``, ``license``, ``dice`` and ``passage`` (normalised) of the best passage for each licence found in a document."""
    # Dice is at most 2 * shared / (shared + size of the template).
    ratio = least / (2 - least)
    texts = [F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, texts in templates.items() for text in texts]
    known = docs.sparkSession.range(1).select(F.explode(F.array(*texts)).alias("template"))
    known = known.select("template.license", F.array_distinct(_pairs(_words(_lines(F.col("template.text"))))).alias("known")).where(F.size("known") > 0)

    signs = F.split(F.lit(" ".join(_signs((t for texts in templates.values() for t in texts), ratio))), " ")
    text = F.col("text")
    found = (
        docs.where(F.arrays_overlap(F.split(F.translate(_normalised(text), "\n", " "), " "), signs))
        .select(key, _lines(text).alias("lines"))
        .withColumn("pairs", _pairs(_words(F.col("lines"))))
        .join(F.broadcast(known), F.size(F.array_intersect("pairs", "known")) >= F.size("known") * ratio - 1e-9)
    )
    found = _runs(_placed(found), ratio).where(F.col("dice") >= least)
    found = _closest(found, key)
    passage = F.array_join(F.slice("lines", F.col("first") + 1, F.col("last") - F.col("first") + 1), " ")
    best = F.max(F.struct("dice", passage.alias("passage")))
    return found.groupBy(key, "license").agg(best.alias("best")).select(key, "license", "best.dice", "best.passage")
