"""Find licence notices by comparing normalised text with templates.

Every line, each text as a whole, and every window of a template's number of words is
compared with the templates by the Dice coefficient of their word pairs, so a notice may
be wrapped over lines or stand within a longer one.  Two texts can only be similar if
they share most pairs, which rules out most lines by their number of words alone, and
most texts because they hold none of a few pairs of each template.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.llm.frames import row_key

_GPL = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
    "by the Free Software Foundation; either version {} of the License, or (at your option) any later version")
#: Notices by which texts state their licence; the licences' own texts are in the folder ``licenses``.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
        "in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
        "either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2", _GPL.format(2)],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", _GPL.format(3)],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "CC0-1.0": ["Released into the public domain under CC0 1.0"],
    "Proprietary": ["All rights reserved", "Copyright. All rights reserved"],
}


def _normal(text: Column) -> Column:
    """Lower-cased words of letters and digits, with one space between them."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _pairs(normal: Column) -> Column:
    """All pairs of neighbouring words; a single word makes none."""
    # A one-element array binds the words, so that no text is split twice.
    return F.transform(F.array(F.split(normal, " ")), lambda words: F.zip_with(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b)))[0]


def license_texts() -> dict[str, list[str]]:
    """The full texts of licences, by name."""
    return {f.name.removesuffix(".txt"): [f.read_text("utf-8")] for f in files("filmlake.llm").joinpath("licenses").iterdir()}


def _windows(texts: DataFrame, templates: DataFrame, threshold: float) -> DataFrame:
    """The most similar windows of ``texts(doc_id, text_key, lines)``: ``doc_id, text_key, line, license, dice``.

    Of overlapping windows for one template the best counts, and the first among equals.
    """
    # A window shares at least t/(2-t) of a template's pairs, so it holds one of any larger rest; long words are rare.
    known = templates.withColumn("need", F.ceil(F.size("template") * (threshold / (2 - threshold)) - 1e-9).cast("int"))
    rare: set[str] = set()
    for r in known.select("template", "need").collect():
        rare |= set(sorted(r.template, key=lambda pair: (-len(pair), pair))[: len(r.template) - max(r.need, 1) + 1])
    whole = lambda lines: F.array_join(F.filter(lines, lambda x: x != ""), " ")
    paired = F.transform(F.array("lines"), lambda lines: F.struct(lines.alias("lines"), _pairs(whole(lines)).alias("pairs")))
    some = F.filter(paired, lambda x: F.exists(x["pairs"], lambda pair: pair.isin(list(rare))))
    texts = texts.select("doc_id", "text_key", F.inline(some))
    likely = (F.size("pairs") >= F.col("need")) & (F.size(F.array_intersect("pairs", "template")) >= F.col("need"))
    length = F.col("length")
    # A window that would pass the end of the text is no better than the last full one.
    last = F.greatest(F.size("pairs") - length, F.lit(0))
    words = lambda x: F.when(x == "", 0).otherwise(F.size(F.split(x, " ")))
    line_of = F.flatten(F.transform("lines", lambda x, i: F.array_repeat(i, words(x))))
    numbered = lambda lines: F.sort_array(F.transform("pairs", lambda x, i: F.struct(
        F.xxhash64(x).alias("pair"), i.alias("at"), (F.get(lines, i) - F.coalesce(F.get(lines, i - 1), F.lit(0))).alias("lines_on"))))
    # Sorted by pair, each one stands behind the same pair's last place before it.
    linked = lambda places: F.zip_with(places, F.concat(F.array(F.lit(None)), F.slice(places, 1, F.size(places) - 1)), lambda x, before: F.struct(
        x["pair"].alias("pair"), x["at"].alias("at"), x["lines_on"].alias("lines_on"), F.when(x["pair"] == before["pair"], before["at"]).otherwise(-1).alias("before")))
    places = F.transform(F.transform(F.array(line_of), numbered), linked)[0]
    all_of_it = (F.size("lines") > 1) & (F.size("pairs") <= length)
    # The arrays are left behind before places become rows.
    some = texts.join(F.broadcast(known), likely).select(
        "doc_id", "text_key", "number", "length", last.alias("last"), all_of_it.alias("all_of_it"), places.alias("places")).select(
        "doc_id", "text_key", "number", "length", "last", "all_of_it", F.inline("places"))
    shared = known.select("number", F.explode("template").alias("pair")).select("number", F.xxhash64("pair").alias("pair"), F.lit(1).alias("hit"))
    some = some.join(F.broadcast(shared), ["number", "pair"], "left")

    # Running sums over what changes from one window to the next give each window's pairs, whatever its length.
    def change(start: Column, pairs=0, hits=0, line=0, copies=0) -> Column:
        values = {"pairs": pairs, "hits": hits, "line": line, "copies": copies}
        return F.struct(start.cast("int").alias("start"), *[(v if isinstance(v, Column) else F.lit(v)).cast("int").alias(k) for k, v in values.items()])

    at, first = F.col("at"), F.col("at") == 0
    changes = F.array(
        change(F.greatest("before", at - length) + 1, pairs=1, hits=F.coalesce("hit", F.lit(0)), copies=first),
        F.when(F.col("hit") == 1, change(at + 1, hits=-1)),
        F.when(~F.col("all_of_it") & (F.col("lines_on") > 0), change(at, line=F.col("lines_on"))),
        F.when(F.col("all_of_it") & first, change(at, line=-1)),
        F.when(first, change(F.col("last") + 1)))
    changes = F.filter(changes, lambda x: x["start"] <= F.col("last") + 1)
    in_order = Window.partitionBy("doc_id", "text_key", "number").orderBy("start")
    so_far = in_order.rangeBetween(Window.unboundedPreceding, 0)
    # Repeated rows add to the same sums, so these are divided by the number of copies.
    sums = [F.sum(name).over(so_far).alias(name) for name in ("pairs", "hits", "line", "copies")]
    runs = some.select("doc_id", "text_key", "number", F.inline(changes)).select(
        "doc_id", "text_key", "number", "start", F.lead("start").over(in_order).alias("next"), *sums).where("next > start")
    runs = runs.join(F.broadcast(known.select("number", "license", "length", "need", F.size("template").alias("size"))), "number").where("hits >= need * copies")
    found = runs.withColumn("start", F.explode(F.sequence("start", F.col("next") - 1))).select(
        "doc_id", "text_key", "license", "number", "length", "start", (F.col("line") / F.col("copies")).cast("int").alias("line"),
        (2 * F.col("hits") / F.col("copies") / (F.col("pairs") / F.col("copies") - F.col("start") + F.col("size"))).alias("dice")).where(F.col("dice") >= threshold)
    found = found.withColumn("place", F.expr("start * 1000000L div length"))  # in millionths of a window
    near = Window.partitionBy("doc_id", "text_key", "number").orderBy("place").rangeBetween(-1_000_000, 1_000_000)
    best = F.min(F.struct(-F.col("dice"), F.col("start"))).over(near)
    return found.withColumn("best", best).where("best.start = start").select("doc_id", "text_key", "line", "license", "dice")


def license_notices(
    docs: DataFrame, templates: dict[str, list[str]] | None = None, *,
    id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
) -> DataFrame:
    """Licence notices in texts: ``doc_id, text_key, line, license, dice``.

    ``line`` is the number from 0 of the line where the notice starts, or -1 where the text as a whole is the notice.
    Without ``templates`` the notices and the full texts of common licences are looked for.
    Each gets the best template of at least ``threshold``, the first by name among
    equals.  A pair counts as shared once.  Templates are a short list given in code.  Null and empty texts, and lines
    of one word, have no notice.  Repeated rows give one row for each line.
    """
    spark = docs.sparkSession
    notices = [(name, text, True) for name, texts in (templates or TEMPLATES).items() for text in texts]
    notices += [] if templates else [(name, text, False) for name, texts in license_texts().items() for text in texts]
    pairs = _pairs(_normal(F.col("notice")))
    wanted = spark.createDataFrame([(i, *x) for i, x in enumerate(notices)], "number int, license string, notice string, short boolean").select(
        "number", "license", "short", F.size(pairs).alias("length"), F.array_distinct(pairs).alias("template")).where("length > 0")
    known = wanted.where("short").select("license", "template")
    # A template admits texts from its own size times t/(2-t) to its own size times (2-t)/t.
    size, ratio = F.size("template"), threshold / (2 - threshold)
    admitted = F.sequence(F.ceil(size * ratio - 1e-9).cast("int"), F.floor(size / ratio + 1e-9).cast("int"))
    known = known.withColumn("n", F.explode(admitted))
    least, most = known.agg(F.min("n"), F.max("n")).first()

    def candidates(lines: Column) -> Column:
        """The lines, and all of them as one text if there are several, that have enough words and not too many."""
        whole = F.when(F.size(lines) > 1, F.array_join(F.filter(lines, lambda x: x != ""), " ")).otherwise("")
        numbered = F.transform(F.concat(F.array(whole), lines), lambda x, i: F.struct((i - 1).alias("line"), x.alias("normal")))
        spaces = lambda x: F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit("")))
        return F.filter(numbered, lambda x: spaces(x["normal"]).between(least, most))

    # One-element arrays bind a value, so that no text is normalised twice.
    normal = F.transform(F.split("text", "\n"), _normal)
    found = F.explode(F.flatten(F.transform(F.array(normal), candidates))).alias("found")
    some = docs.select(*row_key(id_col, text_col), F.col(text_col).cast("string").alias("text")).select("doc_id", "text_key", found).select(
        "doc_id", "text_key", "found.line", _pairs(F.col("found.normal")).alias("pairs"))
    dice = 2 * F.size(F.array_intersect("pairs", "template")) / (F.size("pairs") + F.size("template"))
    compared = some.withColumn("n", F.size("pairs")).join(F.broadcast(known), "n").withColumn("dice", dice).where(F.col("dice") >= threshold)
    texts = docs.select(*row_key(id_col, text_col), normal.alias("lines"))
    compared = compared.select("doc_id", "text_key", "line", "license", "dice").union(_windows(texts, wanted.drop("short"), threshold))
    best = F.min(F.struct((-F.col("dice")).alias("rank"), F.col("license"))).alias("best")
    return compared.groupBy("doc_id", "text_key", "line").agg(best).select(
        "doc_id", "text_key", "line", "best.license", (-F.col("best.rank")).alias("dice"))
