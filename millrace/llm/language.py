"""Language identification by rank-order profiles.

A language's profile is the list of its most frequent letter n-grams in order.  A
document's own list is compared with each profile: every n-gram costs the distance between
its two ranks, or the full profile length if the profile lacks it, and the language with
the least total wins.

Defined cases: a null text, or one without letters, is ``und`` with score 0; ties go to
the language first by code point; without labelled rows every document is ``und``;
repeated rows are scored alike; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from millrace.llm.slices import give_back, slices
from millrace.session import bound_batches

UNKNOWN = "und"
#: n-grams in a profile and in a document's list.
PROFILE_SIZE = 400
#: n-grams of documents that a task holds before it adds them up.
COUNTED_AT_ONCE = 1_000_000

PREDICTION = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])

#: Whether each code point is a letter.
_LETTER = np.array([chr(code).isalpha() for code in range(0x110000)])


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters (letters, and one blank between words)
    as packed code points, and how often each occurs; empty without letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
    letters = _LETTER[codes]
    if not letters.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.where(letters, codes, 32)
    codes = np.concatenate(([32], codes, [32]))
    blank = codes == 32
    codes = codes[~(blank & np.concatenate(([False], blank[:-1])))]
    two = codes[:-1] << 21 | codes[1:]
    three = two[:-1] << 21 | codes[2:]
    return np.unique(np.concatenate((codes[codes != 32], two, three)), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, in order; ties by code point."""
    return grams[np.lexsort((grams, -counts))[:PROFILE_SIZE]]


def learn(labelled: DataFrame) -> dict[str, list[int]]:
    """Profiles from all rows of (text, lang) that have a language.

    What comes back to the driver is a few hundred n-grams per language.
    """
    bound_batches(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        size = 0

        def sums():
            for lang, found in held.items():
                grams, place = np.unique(np.concatenate([grams for grams, _ in found]), return_inverse=True)
                n = np.bincount(place, np.concatenate([counts for _, counts in found]), len(grams))
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(grams)), pa.array(grams), pa.array(n.astype(np.int64))], ["lang", "gram", "n"])

        for part in slices(batches):
            for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist()):
                found = ngrams(text or "")
                held.setdefault(lang, []).append(found)
                size += len(found[0])
                if size > COUNTED_AT_ONCE:
                    yield from sums()
                    held.clear()
                    size = 0
        yield from sums()

    rows = labelled.select("lang", "text").where("lang is not null")
    counted = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counted.withColumn("place", F.row_number().over(best)).where(F.col("place") <= PROFILE_SIZE)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def predictor(profiles: dict[str, list[int]]):
    """A column function from text to ``lang`` and ``score``: 1 for an identical list of
    n-grams, 0 for one that shares none."""
    languages = sorted(profiles)
    tables = []
    for name in languages:
        grams = np.array(profiles[name], np.int64)
        order = np.argsort(grams)
        tables.append((grams[order], order))

    def guess(text: str | None) -> tuple[str, float]:
        own = ranked(*ngrams(text or ""))
        if not len(own) or not tables:
            return UNKNOWN, 0.0
        best, least = UNKNOWN, float("inf")
        places = np.arange(len(own))
        for name, (grams, ranks) in zip(languages, tables):
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            cost = np.where(grams[at] == own, np.minimum(np.abs(ranks[at] - places), PROFILE_SIZE), PROFILE_SIZE).sum()
            if cost < least:
                best, least = name, cost
        return best, float(1 - least / (PROFILE_SIZE * len(own)))

    @F.arrow_udf(PREDICTION)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        give_back()
        for texts in batches:
            found = [guess(text.as_py()) for text in texts]
            yield pa.StructArray.from_arrays([pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())], ["lang", "score"])
        give_back()

    return predict


def identify(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document."""
    found: Column = predictor(profiles)(F.col("text"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
