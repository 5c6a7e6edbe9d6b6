"""Prepares the ``documents`` table of a folder for language-model training.

Each stage takes what the one before kept. Between stages the documents are
written as Parquet under the session's checkpoint folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patent_tables.llm import language, lines, mixing, packing, simhash, token_counts
from patent_tables.llm.queries import SEQUENCE_TOKENS, documents
from patent_tables.session import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document the main language found in it; only those without a recognisable one go."""
    found = language.predict_language(docs, language.learn_profiles(docs), keep=("text", "source", "n_chars"))
    return found.where(F.col("lang_pred") != language.UNKNOWN).withColumnRenamed("lang_pred", "lang").select(*COLUMNS)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds; documents that lose all their text go."""
    cut = lines.drop_repeated_lines(docs)
    left = (F.col("n_dropped") == 0) | (F.trim("text") != "")
    return cut.where(left).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group.

    Rows that share an id are told apart by their texts; of wholly repeated
    rows one stays.
    """
    keyed = docs.select(*COLUMNS, F.struct("doc_id", F.xxhash64("text").alias("mark")).alias("key"))
    groups = simhash.near_duplicates(keyed, id="key")
    first = groups.where(F.col("key") == F.col("component_id")).select("key").distinct()
    return keyed.join(first.hint("shuffle_hash"), "key", "left_semi").dropDuplicates(["key"]).select(*COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and repeat documents to the target mix of sources, languages and topics."""
    copies = F.array_repeat(F.lit(0), F.col("copies").cast("int"))
    return mixing.mix(docs).select(*COLUMNS, F.explode(copies).alias("copy")).drop("copy")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return packing.pack_documents(docs, token_counts.read_tokenizer("word_bpe_49k.json"), SEQUENCE_TOKENS)


STAGES = [
    ("language", known_language),
    ("lines", without_repeated_lines),
    ("near duplicates", one_per_group),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``: the packed sequences."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
