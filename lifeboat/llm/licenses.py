"""Licence scan by canonical digests.

A licence is known by the digest of its canonical text: lower case, no copyright lines, equivalent
spellings made one, and only letters, digits and single spaces. Documents are brought to the same
form, and whole texts are looked up: the document's own, and each of its lines, since short
notices stand on a line of their own.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeboat.llm.staging import Staging

#: Spellings taken as equal: pattern and the form it is brought to.
SPELLINGS = (
    ("licence", "license"),
    ("sub[ -]\n?license", "sublicense"),
    ("non[ -]\n?commercial", "noncommercial"),
    ("non[ -]?\n?infringement", "noninfringement"),
    ("merchantability", "merchantibility"),
    ("(owner|holder)s?", "holder"),
    ("https?://(www[.])?", ""),
    ("[(]c[)]|©", "copyright"),
)

#: One-line notices and the licence each one grants.
NOTICES = (
    ("Released under the MIT License.", "MIT"),
    ("Licensed under the MIT License.", "MIT"),
    ("This project is licensed under the MIT License.", "MIT"),
    ("SPDX-License-Identifier: MIT", "MIT"),
    ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
    ("Released under the Apache License, Version 2.0.", "Apache-2.0"),
    ("SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
    ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0-only"),
    ("Licensed under the GNU General Public License, version 3.", "GPL-3.0-only"),
    ("SPDX-License-Identifier: GPL-3.0-only", "GPL-3.0-only"),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0-only"),
    ("SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0-only"),
    ("Licensed under the BSD 3-Clause License.", "BSD-3-Clause"),
    ("SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
    ("Licensed under the Mozilla Public License, version 2.0.", "MPL-2.0"),
    ("SPDX-License-Identifier: MPL-2.0", "MPL-2.0"),
    ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
    ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
    ("This work is dedicated to the public domain.", "CC0-1.0"),
    ("All rights reserved.", "LicenseRef-all-rights-reserved"),
)

#: Lines that name a holder: they start with the word or sign, and a sign, year or placeholder follows.
_COPYRIGHT_LINE = r"(?m)^[\s/*#;-]*(copyright|copr[.]|[(]c[)]|\x{a9})(?=[\s:,]+([(]c[)]|[\x{a9}\d<\[])|.*\b(19|20)\d\d).*$"


def canonical(text: Column) -> Column:
    """Canonical form of a text, line by line; null stays null.

    A line keeps its line feed, so that the lines of the result can be taken apart again.
    """
    form = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, "")
    for pattern, spelling in SPELLINGS:
        form = F.regexp_replace(form, pattern, spelling)
    return F.regexp_replace(form, r"[^\p{L}\p{N}\n]+", " ")


def _joined(form: Column) -> Column:
    return F.trim(F.regexp_replace(form, r"\s+", " "))


def _digest(form: Column) -> Column:
    return F.unhex(F.sha2(form, 256))


def license_digests(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """(digest, license) of known licences, one row a digest.

    ``texts`` holds (text, licence name) pairs; by default the licences in this package's
    ``license_texts`` folder, named for their SPDX identifiers, and the one-line notices above. What follows
    an underscore in a file's name tells several texts of a licence apart.
    """
    if texts is None:
        folder = resources.files("lifeboat.llm") / "license_texts"
        texts = [(f.read_text(encoding="utf-8"), f.name.removesuffix(".txt").partition("_")[0]) for f in folder.iterdir() if f.name.endswith(".txt")]
        texts += NOTICES
    known = spark.createDataFrame([(t, n) for t, n in texts], "text string, license string")
    return known.select(_digest(_joined(canonical(F.col("text")))).alias("digest"), "license").groupBy("digest").agg(F.min("license").alias("license"))


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Find the known licences that a document consists of or names on a line of its own.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row for each input row:
    doc_id, text_license (the licence that the entire text is, or null), line_licenses (sorted names
    found on whole lines) and has_license.

    Null and empty texts have no licence. Repeated rows get equal results. ``known`` is a table of
    (digest, license); it is joined on the digest, and Spark broadcasts it if it is small. An empty table gives an empty result.
    """
    known = license_digests(docs.sparkSession) if known is None else known
    form = canonical(F.coalesce("text", F.lit("")))
    lines = F.array_remove(F.array_distinct(F.transform(F.split(F.col("form"), "\n"), lambda line: F.trim(line))), "")
    rows = Staging(docs.sparkSession).write(
        docs.select("doc_id", form.alias("form")).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", _digest(_joined(F.col("form"))).alias("digest"),
            F.transform(lines, _digest).alias("line_digests"),
        )
    )
    whole = known.withColumnRenamed("license", "text_license")
    by_line = (
        rows.select("row", F.explode("line_digests").alias("digest")).join(known, "digest")
        .groupBy("row").agg(F.sort_array(F.collect_set("license")).alias("line_licenses"))
    )
    return (
        rows.join(whole, "digest", "left").join(by_line, "row", "left")
        .withColumn("line_licenses", F.coalesce("line_licenses", F.array().cast("array<string>")))
        .select("doc_id", "text_license", "line_licenses",
                (F.col("text_license").isNotNull() | (F.size("line_licenses") > 0)).alias("has_license"))
    )
