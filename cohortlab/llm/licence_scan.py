"""Find licence texts and notices in documents by their word bigrams.

A document is read as one run of words, so line ends and comment signs don't
matter.  A passage, any stretch of these words, matches a template when the Dice
coefficient of their sets of word bigrams is high enough.  Documents that hold
too few of a template's bigrams are dropped before any passage is looked at.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Names and wording of common licences: the published texts, then the notices and parts that stand for them.
TEMPLATES = {path.stem: path.read_text(encoding="utf-8") for path in sorted((Path(__file__).parent / "licences").glob("*.txt"))} | {
    "MIT notice": "Released under the MIT License.",
    "MIT grant": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software.""",
    "ISC grant": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause conditions": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: 1. Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
        and/or other materials provided with the distribution.""",
    "BSD notice": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header opening": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    "Apache-2.0 header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions and limitations under
        the License.""",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0 header opening": """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
    "GPL-3.0 header": """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT
        ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
        GNU General Public License for more details. You should have received a copy of the GNU General Public License
        along with this program. If not, see <https://www.gnu.org/licenses/>.""",
    "GPL-2.0 header": """This program is free software; you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or
        (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT
        ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
        GNU General Public License for more details. You should have received a copy of the GNU General Public License
        along with this program; if not, write to the Free Software
        Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.""",
    "CC-BY-4.0 notice": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "All rights reserved": "All rights reserved.",
}
#: A template list is sent to every task, so it may hold at most this many.
MAX_TEMPLATES = 2000


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _bigrams(words: str) -> Column:
    """The bigrams in order; ``words`` names a column, as an expression would be worked out again for every word."""
    later = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.transform(later, lambda w, i: F.concat_ws(" ", F.get(words, i), w))


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _passages(hits: Column, size: Column, threshold: float) -> Column:
    """Best score and number of the separate passages that reach ``threshold``.

    ``hits`` are the places ``at`` of a template's bigrams in order, each with the
    place ``before`` where the same bigram stood last.  A passage reaches the
    threshold t if (2 - t) x its distinct template bigrams - t x its other bigrams
    is at least t x ``size``; so the best one starts anew wherever that sum has
    fallen to zero.  Once found, it grows while its score rises, and ``later``
    looks for the next passage behind it.
    """
    def run(start: Column, distinct: Column, hits: Column) -> Column:
        return F.struct(start.cast("int").alias("start"), distinct.cast("int").alias("distinct"), hits.cast("int").alias("hits"))

    none = run(F.lit(0), F.lit(0), F.lit(0))

    def grown(r: Column, hit: Column, found: Column) -> Column:
        worth = (2 - threshold) * r["distinct"] - threshold * (hit["at"] - r["start"] - r["hits"])
        return F.when((r["distinct"] == 0) | ~found & (worth <= 0), run(hit["at"], F.lit(1), F.lit(1))).otherwise(
            run(r["start"], r["distinct"] + (hit["before"] < r["start"]).cast("int"), r["hits"] + 1))

    def score(r: Column, hit: Column) -> Column:
        return 2 * r["distinct"] / (r["distinct"] + hit["at"] - r["start"] + 1 - r["hits"] + size)

    def state(now: Column, later: Column, best: Column, top: Column, n: Column) -> Column:
        return F.struct(now.alias("now"), later.alias("later"), best.alias("best"), top.alias("top"), n.alias("n"))

    def step(s: Column, hit: Column) -> Column:
        found = s["best"] >= threshold

        def choose(runs: Column) -> Column:
            now, later = runs["now"], runs["later"]
            return F.when(~found | (score(now, hit) > s["best"]), state(now, none, score(now, hit), s["top"], s["n"])).when(
                score(later, hit) >= threshold,
                state(later, none, score(later, hit), F.greatest(s["top"], s["best"]), s["n"] + 1)).otherwise(
                state(now, later, s["best"], s["top"], s["n"]))

        return _let(F.struct(grown(s["now"], hit, found).alias("now"), grown(s["later"], hit, F.lit(False)).alias("later")), choose)

    def finish(s: Column) -> Column:
        found = s["best"] >= threshold
        return F.struct(F.when(found, F.greatest(s["top"], s["best"])).otherwise(s["top"]).alias("score"),
                        (s["n"] + found.cast("int")).alias("n"))

    return F.aggregate(hits, state(none, none, F.lit(0.0), F.lit(0.0), F.lit(0)), step, finish)


def scan_licences(docs: DataFrame, templates: dict[str, str] | None = None, threshold: float = 0.8,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences found in each document: ``doc_id, licence, score, n_passages``.

    ``score`` is the best Dice coefficient of a passage with the template, and
    ``n_passages`` the number of separate passages that reach ``threshold``.
    Licences that share most of their wording can all be found in one passage; the
    score tells which is closest.  Documents without a match, null and blank texts
    have no row; other columns are ignored.  Rows that share an id count as one
    document, and equal texts among them count once.
    """
    templates = TEMPLATES if templates is None else templates
    if len(templates) > MAX_TEMPLATES:
        raise ValueError(f"at most {MAX_TEMPLATES} templates can be compared at once")
    spark = docs.sparkSession
    wording = F.create_map(*[F.lit(x) for pair in (templates or {"": ""}).items() for x in pair])
    known = spark.range(1).select(F.explode(wording).alias("licence", "t")).select(
        "licence", _words(F.col("t")).alias("w")).select(
        "licence", F.array_distinct(_bigrams("w")).alias("b")).select(
        "licence", F.size("b").alias("m"), F.posexplode_outer("b").alias("part", "bigram"))

    # A plain posexplode() would add a filter below the making of the bigrams that makes them again.
    places = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("text is not null").select(
        "doc_id", F.xxhash64("text").alias("body"), _words(F.col("text")).alias("w")).select(
        "doc_id", "body", F.posexplode_outer(_bigrams("w")).alias("at", "bigram"))
    group = ["doc_id", "body", "licence", "m"]
    held = places.join(F.broadcast(known), "bigram").groupBy(*group).agg(F.collect_list(F.struct("at", "part")).alias("hits"))
    # A passage that reaches the threshold shares at least this many distinct bigrams with the template.
    enough = F.size(F.array_distinct("hits.part")) * (2 - threshold) >= F.col("m") * threshold - 1e-9
    before = F.lag("at", 1, -1).over(Window.partitionBy(*group, "part").orderBy("at"))
    ordered = held.where(enough).select(*group, F.explode(F.array_distinct("hits")).alias("hit")).select(
        *group, "hit.at", "hit.part").select(*group, F.struct("at", before.alias("before")).alias("hit")).groupBy(*group).agg(
        F.sort_array(F.collect_list("hit")).alias("hits"))
    found = ordered.select("doc_id", "licence", _passages(F.col("hits"), F.col("m"), threshold).alias("p"))
    # Filtered last: below the sums, the filter would look for all passages a second time.
    return found.groupBy("doc_id", "licence").agg(F.max("p.score").alias("score"), F.sum("p.n").alias("n_passages")).where(
        "n_passages > 0")
