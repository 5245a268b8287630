"""From raw documents to packed training sequences.

Five stages run one after the other; each reads the Parquet table that the one before it
wrote.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import posixpath
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import jaccard, language, mixing, packing, queries, secret_scan
from millrace.session import job_dir

#: Documents that resemble every language less than this are no prose.
LEAST_SCORE = 0.25
#: Few, since the workers still hold memory from the stages before.
REMEMBERED_WORDS = 100_000


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language, labelled with it."""
    predict = language.predictor(language.learn(docs))
    found = docs.withColumn("_found", predict("text"))
    kept = found.where((F.col("_found.lang") != language.UNKNOWN) & (F.col("_found.score") >= LEAST_SCORE))
    return kept.withColumn("lang", F.col("_found.lang")).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies: the one with the smallest id."""
    return jaccard.keep_one(docs, jaccard.similar_groups(docs))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    return docs.withColumn("text", secret_scan.without_secrets("text")).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The weighted mix of sources; a document taken twice has two rows."""
    mix = mixing.plan(queries.sized_documents(docs).checkpoint(), F.array("source"), queries.mix_targets, repeats=2)
    taken = mix.take(docs, F.array("source")).where("copies > 0")
    return taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens, as pieces of documents with their token ids."""
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    return packing.pack(docs, definition, end_id=1, remember=REMEMBERED_WORDS)


STAGES = [
    ("language", known_language),
    ("near_copies", without_near_copies),
    ("secrets", without_secrets),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored ``documents`` and return the last one's table."""
    folder = job_dir(spark, "corpus")
    table = spark.read.parquet(posixpath.join(sf_dir, "documents.parquet"))
    for place, (name, stage) in enumerate(STAGES):
        path = posixpath.join(folder, f"{place}-{name}")
        stage(spark, table, sf_dir).write.parquet(path)
        table = spark.read.parquet(path)
    return table
