"""Licence scan by canonical digests.

A text is reduced to a canonical form in which case, punctuation, copyright lines, a title
above the text and equivalent spellings no longer matter, and its SHA-256 digest is joined to the digests of
known licence texts.  Both the whole document and each of its lines are looked up, so a
one-line notice inside an article is found as well as a stored licence file.

Defined cases: a null or empty text, or one that is empty after reduction, matches
nothing; repeated rows are merged by ``doc_id``; other columns are ignored.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Licence texts by name; what follows an underscore tells variants of a licence apart.
TEXTS = Path(__file__).parent / "license_texts"
#: Some licences go on with advice on their use, which copies often leave out.
LAST_LINE = "END OF TERMS AND CONDITIONS"

#: One-line notices and the licences they name.
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
    "SPDX-License-Identifier: MIT": "MIT",
    "SPDX-License-Identifier: GPL-3.0-only": "GPL-3.0",
    "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
}

#: Spellings that count as equal: pattern and the form it is given.
SPELLINGS = (
    (r"\b(sub)?licenc", "$1licens"),
    (r"(\p{L}{3})is(e|ed|es|ing|ation|ations)\b", "$1iz$2"),
    (r"(\p{L}{3})our(s|ed|ite)?\b", "$1or$2"),
    (r"\bhttps\b", "http"),
)
COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n(©]*(?:copyright\s*(?:\(c\)|©|\d{4}|[\[{<])|\(c\)\s*\d{4}|©|all rights reserved).*$"

#: A licence's title in canonical form, and the first lines of a text in which it can stand.
TITLE = (r"^(?:the )?(?:mit|isc|apache|mozilla public|gnu (?:(?:lesser|library|affero) )?general public|gnu free documentation|"
         r"(?:(?:new|simplified|modified|revised|original) )?bsd(?: [234] clause)?|[234] clause bsd) license(?: (?:mit|isc|expat|x11))?(?: version [\d ]+)?$")
TITLE_LINES = 2
#: Wordings of BSD licences that count as equal, in whole texts: the owner's name, and what owners are called.
WORDINGS = (
    (r"neither the names? of .{1,200}? nor the names of ", "neither the name nor the names of "),
    (r"copyright owner or contributors", "copyright holder or contributors"),
)


def canonical_lines(text: Column) -> Column:
    """The non-empty lines of a text in canonical form."""
    reduced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINE, "")
    reduced = F.regexp_replace(reduced, r"[^\p{L}\p{N}\n]+", " ")
    for pattern, form in SPELLINGS:
        reduced = F.regexp_replace(reduced, pattern, form)
    lines = F.filter(F.transform(F.split(reduced, "\n"), lambda line: F.trim(line)), lambda line: line != "")
    return F.filter(lines, lambda line, i: (i >= TITLE_LINES) | ~line.rlike(TITLE))


def digest(lines: Column) -> Column:
    """The digest of a whole text, however it is wrapped into lines."""
    text = F.array_join(lines, " ")
    for pattern, form in WORDINGS:
        text = F.regexp_replace(text, pattern, form)
    return F.sha2(text, 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """``digest`` and ``license`` of every known text; a fixed list of a few dozen."""
    texts = {path.read_text(): path.stem.partition("_")[0] for path in sorted(TEXTS.glob("*.txt"))}
    terms = {text[:text.index(LAST_LINE) + len(LAST_LINE) * kept]: name for text, name in texts.items() if LAST_LINE in text for kept in (0, 1)}
    texts |= terms | NOTICES
    rows = F.array(*[F.struct(F.lit(text).alias("known"), F.lit(name).alias("license")) for text, name in texts.items()])
    return (
        spark.range(1).select(F.inline(rows))
        .select(digest(canonical_lines(F.col("known"))).alias("digest"), "license")
        .dropDuplicates(["digest"])
    )


def scan(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Per document: its canonical ``digest``, the ``license`` that the whole text is (or
    null), ``n_notices`` lines that are known texts, and the licences they name."""
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    whole = F.struct(F.lit(True).alias("whole"), digest(F.col("lines")).alias("digest"))
    each = F.transform("lines", lambda line: F.struct(F.lit(False).alias("whole"), F.sha2(line, 256).alias("digest")))
    units = lines.select("doc_id", F.inline(F.concat(F.array(whole), each)))
    return (
        units.join(F.broadcast(known), "digest", "left")
        .groupBy("doc_id")
        .agg(
            F.max(F.when(F.col("whole"), F.col("digest"))).alias("digest"),
            F.max(F.when(F.col("whole"), F.col("license"))).alias("license"),
            F.count(F.when(~F.col("whole"), F.col("license"))).alias("n_notices"),
            F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notice_licenses"),
        )
    )
