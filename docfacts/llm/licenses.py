"""Find the licence of every file in a tree.

Each line of each file, and the whole of each licence file, is compared with
licence templates by the cosine of their TF-IDF vectors.  A file without a
notice of its own takes the licence of the nearest directory above it that has a
licence file.

A null path is a file without directories, a null or empty text has no notice,
files that repeat a path count as one, and an empty table gives an empty result.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Licence and the wording that announces it.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); "
                   "you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files, to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, "
                     "are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("proprietary", "All rights reserved"),
)
LEAST_COSINE = 0.7
_LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\.[a-z]+)?$"
# Words of the templates that any English text holds.
_COMMON = set("a all and any are be by for in is may not of or that the this to with you".split())
_TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"


def template_weights() -> tuple[dict[str, tuple[float, list[float]]], float]:
    """For each template term its IDF and its weight in every template; and the IDF of any other word."""
    counts = [Counter(re.findall(_TERM, text.lower())) for _, text in TEMPLATES]
    rest = math.log(1 + len(counts))
    idf = {t: math.log(1 + len(counts) / sum(t in c for c in counts)) for c in counts for t in c}
    norms = [math.sqrt(sum((n * idf[t]) ** 2 for t, n in c.items())) for c in counts]
    return {t: (w, [c[t] * w / n for c, n in zip(counts, norms, strict=True)]) for t, w in idf.items()}, rest


def telling_terms() -> set[str]:
    """Terms of which a text must hold one to reach ``LEAST_COSINE``.

    Terms of a template whose joint weight stays below that cosine cannot reach it
    by themselves; common words are the first to be left out, then light ones.
    """
    weights, _ = template_weights()
    telling = set()
    for k in range(len(TEMPLATES)):
        light = 0.0
        for _, w, term in sorted((t not in _COMMON, w[k], t) for t, (_, w) in weights.items() if w[k]):
            light += w * w
            if light >= LEAST_COSINE ** 2 - 1e-9:
                telling.add(term)
    return telling


def notices(texts: DataFrame) -> DataFrame:
    """Best template for each ``path`` and ``unit`` of ``texts`` that reaches the least cosine."""
    weights, rest = template_weights()
    rows = [{"t": t, "idf": idf, "w": w} for t, (idf, w) in weights.items()]
    table = texts.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(rows)), "array<struct<t:string,idf:double,w:array<double>>>")))
    telling = r"(?i)(?<![a-z0-9])(?:" + "|".join(map(re.escape, sorted(telling_terms()))) + r")(?![a-z0-9])"
    terms = (texts.filter(F.col("text").rlike(telling))
             .select("path", "unit", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_TERM), F.lit(0))).alias("term"))
             .groupBy("path", "unit", "term").agg(F.count("*").alias("tf"))
             .join(F.broadcast(table), F.col("term") == F.col("t"), "left"))  # a few hundred template terms
    weight = F.col("tf") * F.coalesce("idf", F.lit(rest))
    dots = [F.coalesce(F.sum(weight * F.col("w")[k]), F.lit(0.0)) for k in range(len(TEMPLATES))]
    scored = terms.groupBy("path", "unit").agg(
        F.array(*dots).alias("dots"), F.sqrt(F.sum(weight * weight)).alias("norm"))
    names = F.array(*[F.lit(name) for name, _ in TEMPLATES])
    best = F.array_max(F.zip_with("dots", names, lambda d, n: F.struct((d / F.col("norm")).alias("cosine"), n.alias("license"))))
    return scored.select("path", "unit", best.alias("best")).filter(F.col("best.cosine") >= LEAST_COSINE)


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def license_of_files(files: DataFrame) -> DataFrame:
    """``path``, ``license``, ``found`` (header, file, inherited or null) and ``cosine`` for every path."""
    files = files.select(F.coalesce("path", F.lit("")).alias("path"), "text")
    is_license = F.regexp_extract("path", "[^/]*$", 0).rlike(_LICENSE_FILE)
    lines = files.select("path", F.posexplode(F.split("text", "\n", -1)).alias("unit", "text"))
    whole = files.filter(is_license).select("path", F.lit(-1).alias("unit"), "text")
    own = notices(lines.unionByName(whole)).groupBy("path").agg(F.max("best").alias("best"))
    by_folder = (own.filter(is_license).groupBy(_folder(F.col("path")).alias("folder"))
                 .agg(F.max("best").alias("of_folder")))
    paths = files.select("path").distinct()
    parts = F.when(_folder(F.col("path")) == "", F.array().cast("array<string>")).otherwise(F.split(_folder(F.col("path")), "/"))
    above = paths.select("path", parts.alias("parts")).select("path", F.explode(F.transform(
        F.sequence(F.lit(0), F.size("parts")), lambda n: F.struct(
            n.alias("depth"), F.array_join(F.slice("parts", F.lit(1), n), "/").alias("folder")))).alias("f"))
    nearest = (above.join(by_folder, F.col("f.folder") == F.col("folder")).groupBy("path")
               .agg(F.max_by("of_folder", "f.depth").alias("inherited")))
    found = F.when(F.col("best").isNull(), F.when(F.col("inherited").isNotNull(), "inherited")).when(
        is_license, "file").otherwise("header")
    license = F.coalesce("best", "inherited")
    return paths.join(own, "path", "left").join(nearest, "path", "left").select(
        "path", license["license"].alias("license"), found.alias("found"), license["cosine"].alias("cosine"))
