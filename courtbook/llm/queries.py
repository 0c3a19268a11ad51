"""The corpus operators applied to whole tables: ``query(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.llm import (
    best_positions,
    binary_codes,
    fill_in_middle,
    language_mix,
    line_blocks,
    line_windows,
    maxent_lm,
    packing,
    paragraphs,
    piece_transducer,
    quality_lines,
    simhash,
    warc_revisits,
)
from courtbook.llm.storage import stored
from courtbook.session import work_dir
from courtbook.sources.tables import read_table


def warc_revisit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, equal payloads once, and list the records read back from the archives."""
    pages = read_table(spark, data_dir, "pages").select(
        F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload"))
    folder = work_dir(spark, "warc")
    archives = stored(warc_revisits.write_archives(warc_revisits.resolve_revisits(pages), folder), "warc-list")
    return warc_revisits.read_archives(archives, folder).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document under a model learned from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return maxent_lm.score(docs, held_out).withColumnRenamed("id", "doc_id")


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of every document, with their number, checksum and whether they decode to the text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return piece_transducer.encode_and_check(read_table(spark, data_dir, "documents").select("doc_id", "text"), file.read())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    judged = quality_lines.judge(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *(f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_words_left")))


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of three or more lines that occurred before."""
    return line_windows.remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def repeated_paragraphs_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without paragraphs that equal or resemble an earlier one."""
    return paragraphs.remove_repeated_paragraphs(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return line_blocks.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return binary_codes.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    packed = packing.pack(read_table(spark, data_dir, "documents"), packing.tokenizer_ranks())
    return packed.withColumnRenamed("id", "doc_id")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut and arranged, with digests of the result and of the text restored from it."""
    arranged = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"))
    return fill_in_middle.restore_texts(arranged).drop("text").withColumnRenamed("id", "doc_id")


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best documents for each benchmark item."""
    found = best_positions.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return language_mix.learn_and_identify(read_table(spark, data_dir, "documents"), held_out).withColumnRenamed("id", "doc_id")
