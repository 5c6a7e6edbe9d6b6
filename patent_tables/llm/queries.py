"""The operators applied to the ``documents`` table of a folder.

Each query takes a session and the folder, covers the whole table and returns
one row per document, or per piece of a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (
    byte_passages,
    collocations,
    language,
    lines,
    mixing,
    packing,
    passages,
    perplexity,
    personal_data,
    simhash,
    token_counts,
    weighted_samples,
)

SEQUENCE_TOKENS = 4096


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and whether its perplexity fits its language."""
    return perplexity.judge_quality(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as token sequences of 4,096 places: where each piece lies, and a checksum of its ids."""
    tokenizer = token_counts.read_tokenizer("word_bpe_49k.json")
    packed = packing.pack_documents(documents(spark, folder), tokenizer, SEQUENCE_TOKENS)
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability and weight of each document under the mix of sources, languages and topics."""
    return mixing.mix(documents(spark, folder)).drop("text", "n_chars")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by at most two differing bits."""
    groups = simhash.near_duplicates(documents(spark, folder))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a sequence."""
    model = token_counts.read_tokenizer("piece_bpe_32k.model")
    return token_counts.count_tokens(documents(spark, folder), model, limit=SEQUENCE_TOKENS)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document loses to passages of 35 words found elsewhere as well."""
    cut = passages.remove_repeated_passages(documents(spark, folder))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document loses because an earlier document holds them."""
    docs = documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    cut = lines.drop_repeated_lines(docs.withColumn("n_lines", n_lines.cast("long")))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def held_out() -> Column:
    """A fixed fifth of the documents, which no language profile is learned from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from the labels of those not held out."""
    docs = documents(spark, folder)
    profiles = language.learn_profiles(docs.where(~held_out()))
    found = language.predict_language(docs, profiles)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, cards and phone numbers of each document, disguised ones included."""
    return personal_data.find_personal_data(documents(spark, folder))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint beside that of an edited copy and of its neighbour."""
    return weighted_samples.compare_with_edits(documents(spark, folder))


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together best."""
    return collocations.find_collocations(documents(spark, folder))


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that each document loses to strings of 400 bytes found elsewhere as well."""
    cut = byte_passages.remove_repeated_bytes(documents(spark, folder))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
