"""The operators applied to stored tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

import os
from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import extraction, jaccard, language, licenses, mixing, packing, quality, secret_scan, simhash, vector_codes
from millrace.llm.text import WORD
from millrace.sources.tables import read_table


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements, failure bits and verdict under the current policy."""
    rows = quality.ledger(read_table(spark, tables_dir, "documents"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "failures",
        (~quality.passes(F.col("failures"), "base")).alias("base_failed"),
        quality.passes(F.col("failures"), "v1").alias("kept"),
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence texts and notices in every document."""
    return licenses.scan(read_table(spark, tables_dir, "documents"), licenses.known_licenses(spark))


def held_out(doc_id: Column) -> Column:
    """A third of all documents, chosen by a checksum of the id, is kept out of training."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled two thirds."""
    docs = read_table(spark, tables_dir, "documents")
    profiles = language.learn(docs.where(~held_out(F.col("doc_id"))))
    found = language.identify(docs, profiles)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 2,048 tokens; one row per piece."""
    definition = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), definition, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def sized_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the number of words as ``size``."""
    return docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"))


def mix_targets(sizes: dict) -> dict:
    """Sources in order weigh 5, 2 and 1 in turn and share one and a half times all words;
    none is taken more than twice."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    return mixing.word_targets(sizes, dict(zip(names, cycle((5, 2, 1)))), 1.5 * sum(sizes.values()), 2)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from every document."""
    mixing.shared_dir(spark)
    sized = sized_documents(read_table(spark, tables_dir, "documents")).checkpoint()
    mix = mixing.plan(sized, F.array("source"), mix_targets, repeats=2)
    sources = spark.createDataFrame([(s, n, float(mix.targets[s])) for s, n in mix.sizes.items()], "name string, source_size long, target double")
    taken = mix.take(sized, F.array("source")).join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", extraction.extract_text("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: those in plain sight, counted and digested, and all spans."""
    found = read_table(spark, tables_dir, "documents").select("doc_id", secret_scan.secret_spans("text").alias("finds"))
    plain = F.filter("finds", lambda f: ~f["encoded"])
    told = lambda finds: F.array_join(F.transform(finds, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    count = lambda kind: F.size(F.filter("plain", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in secret_scan.KINDS]
    return found.select("*", plain.alias("plain")).select("doc_id", *counts, F.sha2(told("plain"), 256).alias("base_sha256"), told("finds").alias("spans"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard.similar_groups(read_table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash of every document and the group of documents that it links to."""
    found = simhash.near_copies(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def vector_code_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding as a code of 16 bytes, with what the code loses."""
    coded, books = vector_codes.compress(read_table(spark, tables_dir, "embeddings"))
    return coded.select("vec_id", "code", "error", "label_error", F.lit(vector_codes.books_digest(books)).alias("codebooks_sha256"))
