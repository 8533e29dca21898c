"""Find the licence of every file of a tree, from its own notice or its directory's licence file.

Every sentence that sounds like a licence notice is compared with short
templates by the cosine of their TF-IDF vectors; document frequencies come from
all files, and a word that no template holds counts like the rarest. A reservation of
all rights says nothing about the licence, so it counts only where no other notice does. A file without a notice of
its own inherits from the nearest directory above it that has a licence file.

Defined results: null and empty texts have no notice; a null path has no
directory; of equally good templates the first in code point order wins; files
without any licence have null; repeated rows get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slitflow.session import materialize

# Short notices by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3",
    "Apache-1.1": "Licensed under the Apache License, Version 1.1",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0",
    "EPL-2.0": "Licensed under the Eclipse Public License, version 2.0",
    "GPL-2.0": "Licensed under the GNU General Public License, version 2",
    "GPL-3.0": "Licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3",
    "LicenseRef-proprietary": "All rights reserved",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "Subject to the terms of the Mozilla Public License, version 2.0",
}
RESERVED = "LicenseRef-proprietary"
CUES = r"(?i)licen[cs]e|rights reserved|public domain|creative commons|\bCC BY"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)(\.(txt|md|rst))?$"
SENTENCE_END = r"\n|(?<=[.!?])\s+(?=\p{Lu})"


def terms(text: Column) -> Column:
    """Lower-case words and version numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z0-9]+(?:[.-][a-z0-9]+)*"), F.lit(0))


def _template_terms(files: DataFrame) -> DataFrame:
    """Weight of each template's terms: template, term, weight (scaled to length 1) and idf."""
    spark = files.sparkSession
    rows = (spark.createDataFrame(sorted(TEMPLATES.items()), "template string, notice string")
            .select("template", F.explode(terms(F.col("notice"))).alias("term"))
            .groupBy("template", "term").agg(F.count("*").alias("tf")))
    vocabulary = F.array(*(F.lit(r[0]) for r in rows.select("term").distinct().orderBy("term").collect()))
    found = files.select(F.explode(F.array_append(F.array_intersect(terms(F.col("text")), vocabulary), "")).alias("term"))
    counts = found.groupBy("term").agg(F.count("*").alias("df"))  # the empty term counts the files
    total = counts.where("term = ''").select(F.col("df").alias("files"))
    idf = F.log((F.coalesce("files", F.lit(0)) + 1) / (F.coalesce("df", F.lit(0)) + 1)) + 1
    weighted = (rows.join(counts, "term", "left").join(F.broadcast(total.groupBy().agg(F.max("files").alias("files"))))
                .withColumn("idf", idf).withColumn("weight", F.col("tf") * F.col("idf")))
    norms = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return weighted.join(norms, "template").select("template", "term", "idf", (F.col("weight") / F.col("norm")).alias("weight"))


def notices(files: DataFrame, min_cosine: float = 0.75) -> DataFrame:
    """The best template of each file (row id _file) that has a notice: _file, licence, cosine."""
    templates = F.broadcast(materialize(_template_terms(files), "licence-terms"))  # one row per template word
    sentences = F.filter(F.split(F.coalesce("text", F.lit("")), SENTENCE_END), lambda s: s.rlike(CUES))
    words = (files.select("_file", F.posexplode(sentences).alias("place", "sentence"))
             .select("_file", "place", F.explode(terms(F.col("sentence"))).alias("term"))
             .groupBy("_file", "place", "term").agg(F.count("*").alias("tf")))
    idf = templates.select("term", "idf").distinct()
    rarest = F.coalesce("idf", F.lit(idf.agg(F.max("idf")).first()[0]))
    lengths = (words.join(F.broadcast(idf), "term", "left").withColumn("idf", rarest).groupBy("_file", "place")
               .agg(F.sqrt(F.sum((F.col("tf") * F.col("idf")) ** 2)).alias("length")))
    scores = (words.join(templates, "term").groupBy("_file", "place", "template")
              .agg(F.sum(F.col("tf") * F.col("idf") * F.col("weight")).alias("product"))
              .join(lengths, ["_file", "place"])
              .withColumn("cosine", F.col("product") / F.col("length")).where(F.col("cosine") >= min_cosine))
    best = F.min(F.struct((F.col("template") == RESERVED).alias("last"), (-F.round("cosine", 9)).alias("order"),
                          "template", "cosine"))
    return scores.groupBy("_file").agg(best.alias("best")).select(
        "_file", F.col("best.template").alias("licence"), F.col("best.cosine").alias("cosine"))


def scan_licences(files: DataFrame, path: str = "path", text: str = "text",
                  min_cosine: float = 0.75) -> DataFrame:
    """Add licence, cosine and origin ('own', 'inherited' or null) to a table of files, without the text."""
    kept = files.drop("licence", "cosine", "origin")
    rows = kept.withColumnsRenamed({text: "text"}).withColumn("_file", F.xxhash64(path, text))
    own = materialize(notices(rows.select("_file", "text"), min_cosine), "licence-notices")
    return _inherit(rows.drop("text"), own, path)


def _inherit(rows: DataFrame, own: DataFrame, path: str) -> DataFrame:
    folder = F.regexp_replace(F.col(path), r"/?[^/]*$", "")
    rows = rows.join(own, "_file", "left").withColumn("_folder", folder)
    licensed = (rows.where(F.col("licence").isNotNull() & F.substring_index(path, "/", -1).rlike(LICENCE_FILE))
                .groupBy(F.col("_folder").alias("_above")).agg(F.min("licence").alias("_licence")))
    # Every folder meets all folders above it; the longest one with a licence file is the nearest.
    parts = F.split("_folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (rows.select("_folder").where("_folder is not null").distinct()
               .withColumn("_above", F.explode(F.array_distinct(above))).join(licensed, "_above")
               .groupBy("_folder").agg(F.max_by("_licence", F.length("_above")).alias("_licence")))
    return (rows.join(nearest, "_folder", "left")
            .withColumn("origin", F.when(F.col("licence").isNotNull(), "own").when(F.col("_licence").isNotNull(), "inherited"))
            .withColumn("licence", F.coalesce("licence", "_licence")).drop("_file", "_folder", "_licence"))
